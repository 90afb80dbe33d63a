"""Estimate the cost of running a batch cluster's workload on cloud spot instances, using Spark."""

__version__ = "0.1.0"

"""Cluster workload and utilization analysis, independent of pricing."""

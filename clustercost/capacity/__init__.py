"""Capacity planning: concurrent cluster demand and the cloud capacity needed to serve it."""

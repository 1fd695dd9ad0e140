"""Validate, mask and publish organisation-level indicator counts with Apache Spark."""

__version__ = "0.1.0"

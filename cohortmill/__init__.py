"""Spark pipelines for validating, publishing and analysing segments of raw assessment results."""

__version__ = "0.1.0"

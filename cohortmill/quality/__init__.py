"""Profiling, cleaning and auditing the raw results."""

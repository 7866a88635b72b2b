"""Descriptive statistics of test scores: norms, comparisons, drift and sittings."""

"""Readers and writers for input datasets, CSV files, date-partitioned snapshots and catalog tables."""

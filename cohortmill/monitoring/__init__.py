"""Monitoring of the daily runs, based on the request and event logs."""

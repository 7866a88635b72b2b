"""CSV files uploaded by test sites, stored as one row per file version."""

"""Multi-segment operations: tagging, sizing, overlap and churn."""

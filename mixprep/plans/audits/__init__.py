"""Audit jobs that show how data quality issues and matrix rules affect the metrics."""

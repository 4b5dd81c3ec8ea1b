"""Reporting jobs that summarise media purchases, timing and cost."""

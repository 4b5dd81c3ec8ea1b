"""Readers and writers for input tables, CSV files and published results."""

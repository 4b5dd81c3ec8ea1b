"""Idempotent, restartable jobs that keep stored tables up to date."""

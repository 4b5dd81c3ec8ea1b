"""Feature engineering and feature selection jobs over the daily data."""

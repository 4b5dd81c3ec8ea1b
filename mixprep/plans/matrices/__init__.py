"""Jobs that build and export regression matrices."""

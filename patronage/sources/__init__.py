"""Data source readers and table storage."""

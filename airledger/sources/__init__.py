"""Data sources: CSV directories, object storage and HTTP services."""

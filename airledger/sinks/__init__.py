"""Sinks for date-partitioned datasets, exports, mirrored files and incrementally updated tables."""

"""Models fitted on daily or hourly aggregates of the readings, never on raw rows."""

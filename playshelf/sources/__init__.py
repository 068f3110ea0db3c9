"""Data sources and sinks: input tables, landing folders, batch folders and named tables."""

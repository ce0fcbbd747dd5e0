"""Data sources and sinks: data folders, CSV exports and catalog tables."""

"""Aggregates over enriched calls: sentiment, volume, trends and quality checks."""

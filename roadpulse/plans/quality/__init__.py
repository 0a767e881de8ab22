"""Data quality jobs for the feed, sensors and lookup tables."""

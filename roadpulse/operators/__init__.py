"""Reusable DataFrame transformations for building jobs, independent of the data source."""

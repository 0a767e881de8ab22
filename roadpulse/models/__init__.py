"""Fitting, tuning, scoring and explaining the speed models with MLlib."""

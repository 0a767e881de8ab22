"""Jobs that transform raw readings into hourly features and labelled training data."""

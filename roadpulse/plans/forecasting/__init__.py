"""Jobs that train, evaluate and apply the speed models."""

"""Jobs that treat stations and segments as a road network."""

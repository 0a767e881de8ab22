"""Jobs that ingest source files into tables of raw readings."""

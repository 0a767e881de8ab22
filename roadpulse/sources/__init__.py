"""Readers and writers for input tables, source files, saved stages and persisted tables."""

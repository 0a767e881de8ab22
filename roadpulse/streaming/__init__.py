"""Structured Streaming consumers for the live feed.

Each consumer stores its checkpoints and tables in one folder and resumes from them on restart.
State is persisted in tables, which may grow for years.
"""

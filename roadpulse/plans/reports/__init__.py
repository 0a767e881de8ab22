"""Reporting jobs for traffic volume, speed and congestion."""

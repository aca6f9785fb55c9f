"""Operators over a flight DataFrame: reports, routes, profiling, cleaning, models."""

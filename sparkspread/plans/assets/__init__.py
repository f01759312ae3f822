"""Queries on pipes, refineries and their networks."""

"""Queries on landed provider responses."""

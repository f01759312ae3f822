"""Queries that run a streaming job over the landed files and return its persisted output."""

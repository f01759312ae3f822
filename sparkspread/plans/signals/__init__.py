"""Queries that score, validate, store and analyze trading signals."""

"""Queries that fit and apply statistical models."""

"""Queries across all tables."""

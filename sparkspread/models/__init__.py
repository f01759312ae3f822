"""Deterministic statistical models of the market."""

"""Queries on weekly supply and demand."""

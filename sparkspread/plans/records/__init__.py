"""Queries that conform raw records to their data models and maintain the catalog."""

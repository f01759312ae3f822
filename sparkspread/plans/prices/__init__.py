"""Queries on prices: loads, indicators, reports and data quality."""

"""Declared schemas, table readers, and parsers for JSON from providers and callers."""

"""Output sinks: keyed Parquet tables, reports, JSON Lines and shared scratch space."""

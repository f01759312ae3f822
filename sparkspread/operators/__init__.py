"""DataFrame transformations that process all commodities and assets at once.

Any table may be heavily skewed towards one key, so operators follow three rules. Reports are
deduplicated with aggregates, which allow partial aggregation before the shuffle. A window over a
whole key is applied only after reducing to one row per date, which bounds the partition size.
Event logs have no such bound, so they are sorted within slices (see `timelines`) and joined in a
way that lets Spark split skewed partitions (see `hot_keys`).
"""

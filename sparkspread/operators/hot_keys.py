"""Skew-resistant operators for data in which one key holds a large share of the rows."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_KEY_BUCKETS = 65_536

# Sorting this many price records takes a few hundred megabytes.
ROWS_PER_TASK = 2_000_000


def get_max_row_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest `order_by` values for each key, with nulls sorting lowest.

    Partial aggregation reduces a hot key to one row per task before the shuffle. All columns are
    shuffled, so select only the required ones first.
    """
    payload_cols = [name for name in rows.columns if name not in (*keys, *order_by)]
    max_rows = rows.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *payload_cols)).alias("winner")
    )
    return max_rows.select(
        *(name if name in keys else f"winner.{name}" for name in rows.columns)
    )


def skew_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join potentially skewed `rows` to a lookup table with few rows per key, using null-safe equality.

    Adaptive query execution splits a skewed partition only if both sides come directly from a
    shuffle and no downstream operator relies on the join's partitioning. Null-safe join keys hash
    differently from plain keys, which ensures both regardless of surrounding aggregates or windows.
    """
    key_aliases = {key: f"_{key}_twin" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(lookup.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )


def detect_skewed_keys(
    rows: DataFrame, keys: Sequence[str], min_excess_rows: int
) -> Column | None:
    """Return a predicate matching keys too large for one task, or None if there are none.

    Rows are counted per key hash bucket, which keeps the shuffle small and bounds the data
    collected to the driver. A bucket is skewed if it exceeds twice the mean bucket size by at
    least `min_excess_rows`. The predicate matches every key in a skewed bucket.
    """
    bucket = F.pmod(F.xxhash64(*keys), F.lit(_KEY_BUCKETS))
    bucket_counts = rows.groupBy(bucket.alias("bucket")).count()
    threshold = bucket_counts.agg(
        min_excess_rows + 2 * F.sum("count") / _KEY_BUCKETS
    ).scalar()
    skewed_buckets = [
        row.bucket
        for row in bucket_counts.filter(F.col("count") >= F.floor(threshold)).collect()
    ]
    return bucket.isin(skewed_buckets) if skewed_buckets else None


def preaggregate_skewed_keys(
    rows: DataFrame, keys: Sequence[str], agg_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Pre-aggregate skewed keys with `agg_fn` so that every key fits in one task; other rows pass through."""
    is_skewed = detect_skewed_keys(rows, keys, ROWS_PER_TASK // 10)
    return (
        rows
        if is_skewed is None
        else rows.filter(~is_skewed).unionByName(agg_fn(rows.filter(is_skewed)))
    )


def estimate_sort_partitions(rows: DataFrame) -> int | None:
    """Count the rows and return the number of partitions needed to sort them, or None if one is enough.

    Spark sizes tasks by compressed bytes, but price records are dozens of times larger in a sort.
    The result is a multiple of the core count, so no cores are idle in the last wave of tasks.
    """
    required_tasks = rows.count() / ROWS_PER_TASK
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return cores * math.ceil(required_tasks / cores) if required_tasks > 1 else None

"""Exact medians of groups too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkspread.operators.hot_keys import skew_join


def exact_median(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    accuracy: int = 10_000,
    **extra_aggs: Column,
) -> DataFrame:
    """Return each group's keys, the exact `median` of its non-null values, and any `extra_aggs`.

    Spark's built-in median holds a whole group in one task's memory. This instead bounds the median
    with approximate percentiles, counts the values below the lower bound, and sorts only the distinct
    values within the bounds, about 10/accuracy of the group. `accuracy` affects cost, never the result.
    """
    accuracy = max(accuracy, 10)
    margin = 5 / accuracy
    non_null_df = rows.filter(F.isnotnull(value))
    bounds = non_null_df.groupBy(*keys).agg(
        F.count("*").alias("_size"),
        F.percentile_approx(value, [0.5 - margin, 0.5 + margin], accuracy).alias(
            "_ends"
        ),
        *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
    )
    lower_bound = F.col("_ends")[0]
    upper_bound = F.col("_ends")[1]
    value_counts = (
        skew_join(non_null_df.select(*keys, value), bounds, keys, "inner")
        .filter(F.col(value) <= upper_bound)
        .groupBy(
            *keys, *extra_aggs, "_size", F.greatest(value, lower_bound).alias("_value")
        )
        .count()
    )
    ranked_df = value_counts.withColumn(
        "_rank", F.sum("count").over(Window.partitionBy(*keys).orderBy("_value"))
    )
    lower_median = F.expr("min(_value) FILTER (WHERE 2 * _rank >= _size)")
    upper_median = F.expr("min(_value) FILTER (WHERE 2 * _rank > _size)")
    medians = ranked_df.groupBy(*keys, *extra_aggs).agg(
        ((lower_median + upper_median) / 2).alias("median")
    )
    return medians.select(*keys, "median", *extra_aggs)

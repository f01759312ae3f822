"""Ordered window operations on event logs whose keys can be arbitrarily skewed.

A window partitioned by key alone would put all of a key's rows in one task. Instead, the log is
range-partitioned into slices of about equal size, regardless of how events are distributed in time.
Rows are sorted only within a slice, and per-slice aggregates carry state across slice boundaries.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkspread.functions.columns import fill_null
from sparkspread.operators.hot_keys import detect_skewed_keys
from sparkspread.sinks.scratch import Checkpoint


class _CumulativeAggregate(NamedTuple):
    """A sort direction, an aggregate function, and a function that merges two partial aggregates."""

    direction: Callable[[str], Column]
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[str, str], Column]


_PREFIX_MAX = _CumulativeAggregate(F.asc, F.max, F.greatest)
_SUFFIX_MIN = _CumulativeAggregate(F.desc, F.min, F.least)
_PREFIX_SUM = _CumulativeAggregate(
    F.asc,
    F.sum,
    lambda local_sum, offset: fill_null(local_sum, 0) + fill_null(offset, 0),
)


@dataclass(frozen=True)
class Timeline:
    """An ordered event log. Keys must be non-null, and the `order` columns must uniquely identify a key's rows.

    Create one with `Timeline.of`. Each `with_` method returns a new timeline with a column added to `rows`.
    """

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
    ) -> "Timeline":
        """Range-partition `df` into slices, checkpointed because Spark picks new ranges on every evaluation."""
        sliced = df.repartitionByRange(*keys, *order_cols).withColumn(
            "_slice", F.spark_partition_id()
        )
        return cls(Checkpoint(sliced).rows, keys, order_cols)

    @property
    def rows(self) -> DataFrame:
        """The events, with the columns added so far."""
        return self.sliced.drop("_slice")

    def with_greatest_before(self, name: str, value: Column) -> "Timeline":
        """Add the maximum non-null `value` over the key's preceding rows.

        Pass a struct that starts with the order columns to get a lag or an as-of lookup.
        """
        return self._with_running(name, value, _PREFIX_MAX)

    def with_least_after(self, name: str, value: Column) -> "Timeline":
        """Add the minimum non-null `value` over the key's following rows."""
        return self._with_running(name, value, _SUFFIX_MIN)

    def with_count_before(self, name: str, condition: Column) -> "Timeline":
        """Add the count of the key's preceding rows that satisfy `condition`."""
        return self._with_running(name, condition.cast("int"), _PREFIX_SUM)

    def _with_running(
        self, name: str, value: Column, agg_spec: _CumulativeAggregate
    ) -> "Timeline":
        slice_keys = [*self.keys, "_slice"]
        preceding_frame = (Window.unboundedPreceding, -1)
        cross_slice_window = (
            Window.partitionBy(*self.keys)
            .orderBy(agg_spec.direction("_slice"))
            .rowsBetween(*preceding_frame)
        )
        in_slice_window = (
            Window.partitionBy(*slice_keys)
            .orderBy(*map(agg_spec.direction, self.order))
            .rowsBetween(*preceding_frame)
        )
        prior_slice_aggs = (
            self.sliced.groupBy(*slice_keys)
            .agg(agg_spec.aggregate(value).alias("_summary"))
            .select(
                *slice_keys,
                agg_spec.aggregate("_summary")
                .over(cross_slice_window)
                .alias("_carried"),
            )
            .filter("_carried IS NOT NULL")
        )
        max_slices = int(
            self.sliced.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        result_df = (
            self.sliced.repartitionById(max_slices, "_slice")
            .withColumn("_own", agg_spec.aggregate(value).over(in_slice_window))
            # Safe to broadcast: only one key can span each boundary, so there are fewer rows than slices.
            .join(F.broadcast(prior_slice_aggs), slice_keys, "left")
            .select(
                *self.sliced.columns, agg_spec.combine("_own", "_carried").alias(name)
            )
        )
        return replace(self, sliced=result_df)


def build_version_history(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    skew_threshold: int = 10_000,
) -> DataFrame:
    """Build an SCD Type 2 history by collapsing a key's consecutive observations of the same value.

    An observation is the maximum value per key and time. Each output row has the keys, a 1-based `version`,
    the value, `valid_from`, `valid_to` (null for the current version) and an observation count, `sightings`.
    Range partitioning adds several shuffles, so it is used only for keys skewed by `skew_threshold` rows.
    """

    def deduplicate(events: DataFrame) -> DataFrame:
        return events.groupBy(*keys, time_col).agg(F.max(value_col).alias(value_col))

    is_skewed = detect_skewed_keys(df, keys, skew_threshold)
    non_skewed_df = df if is_skewed is None else df.filter(~is_skewed)
    versions = _build_versions_single_window(
        deduplicate(non_skewed_df.repartition(*keys)), keys, time_col, value_col
    )
    if is_skewed is None:
        return versions
    return versions.unionByName(
        _build_versions_across_slices(
            deduplicate(df.filter(is_skewed)), keys, time_col, value_col
        )
    )


def _build_versions_single_window(
    observations: DataFrame, keys: Sequence[str], time_col: str, value_col: str
) -> DataFrame:
    key_window = Window.partitionBy(*keys).orderBy(time_col)
    version_starts = observations.withColumns(
        {
            "_place": F.row_number().over(key_window),
            "_end": F.count("*").over(
                key_window.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            )
            + 1,
            "_changed": F.col(value_col) != F.lag(value_col).over(key_window),
        }
    ).filter("_changed IS NOT FALSE")
    return version_starts.select(
        *keys,
        F.row_number().over(key_window).alias("version"),
        value_col,
        F.col(time_col).alias("valid_from"),
        F.lead(time_col).over(key_window).alias("valid_to"),
        (F.coalesce(F.lead("_place").over(key_window), "_end") - F.col("_place")).alias(
            "sightings"
        ),
    )


def _build_versions_across_slices(
    observations: DataFrame, keys: Sequence[str], time_col: str, value_col: str
) -> DataFrame:
    is_new_version = ~F.col(value_col).eqNullSafe(F.col("_previous")[value_col])
    is_closing = F.col("_is_closing")
    numbered_df = (
        Timeline.of(observations, keys, [time_col])
        .with_greatest_before("_previous", F.struct(time_col, value_col))
        .with_count_before("_opened", is_new_version)
        .rows
    )
    # Duplicate the first row of each version so that the copy sets the previous version's `valid_to`.
    closing_flags = F.when(is_new_version, F.lit([False, True])).otherwise(
        F.lit([False])
    )
    version = (F.col("_opened") + (is_new_version & ~is_closing).cast("int")).cast(
        "int"
    )
    return (
        numbered_df.withColumn("_is_closing", F.explode(closing_flags))
        .groupBy(*keys, version.alias("version"))
        .agg(
            F.min_by(value_col, time_col).alias(value_col),
            F.min(time_col).alias("valid_from"),
            F.max(F.when(is_closing, F.col(time_col))).alias("valid_to"),
            F.count_if(~is_closing).alias("sightings"),
        )
        .filter("version > 0")
    )


def find_episodes(
    df: DataFrame,
    keys: Sequence[str],
    date: str,
    is_active: Column,
    metrics: Mapping[str, Column],
) -> DataFrame:
    """Aggregate `metrics` over each run of a key's consecutive rows where `is_active` is true (gaps and islands).

    The input has one row per key and date, so a plain window is bounded in size. Each episode has a
    `start_date`, an `end_date` and `ended_on`, the key's next date (null while the episode is ongoing).
    """
    key_window = Window.partitionBy(*keys).orderBy(date)
    numbered_df = df.withColumns(
        {
            "_spell": F.count_if(~is_active).over(key_window),
            "_next_date": F.lead(date).over(key_window),
        }
    )
    return (
        numbered_df.filter(is_active)
        .groupBy(*keys, "_spell")
        .agg(
            F.min(date).alias("start_date"),
            F.max(date).alias("end_date"),
            F.max_by("_next_date", date).alias("ended_on"),
            *(metric.alias(name) for name, metric in metrics.items()),
        )
        .drop("_spell")
    )

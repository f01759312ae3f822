"""Tests for partitioned timelines and exact medians against pure Python reference implementations."""

import itertools
import random
import statistics
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from sparkspread.operators.quantiles import exact_median
from sparkspread.operators.timelines import Timeline, build_version_history
from tests.support import assert_same_rows, utc, values


@pytest.fixture(autouse=True)
def many_slices(configure):
    """Disable AQE partition coalescing so these small inputs still span multiple partitions."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def generate_timestamps(rng: random.Random, count: int) -> list:
    """Generate sorted, distinct timestamps that are dense in some hours and sparse in others."""
    minutes = rng.sample([*range(300), *range(300, 30_000, 97)], count)
    return [utc("2025-03-09") + timedelta(minutes=minute) for minute in sorted(minutes)]


def test_running_min_and_max_span_partitions_and_ignore_nulls(spark):
    rng = random.Random(3)
    events = [
        (key, ts, seq, rng.choice([None, None, rng.randrange(1_000)]))
        for key, count in (("hot", 300), ("rare", 1))
        for ts in generate_timestamps(rng, count)
        for seq in range(2)
    ]
    df = spark.createDataFrame(
        events, "key string, at timestamp, serial int, value int"
    )
    timeline = (
        Timeline.of(df, ["key"], ["at", "serial"])
        .with_greatest_before("before", F.col("value"))
        .with_least_after("after", F.col("value"))
        .with_count_before("known_before", F.col("value") >= 0)
    )

    def get_non_null_values(key, rows):
        return [
            value
            for row_key, _, _, value in rows
            if row_key == key and value is not None
        ]

    expected = [
        (
            *event,
            max(get_non_null_values(event[0], events[:index]), default=None),
            min(get_non_null_values(event[0], events[index + 1 :]), default=None),
            len(get_non_null_values(event[0], events[:index])),
        )
        for index, event in enumerate(events)
    ]
    assert_same_rows(values(timeline.rows), expected)


def test_hot_key_with_identical_timestamps_is_distributed_across_tasks(spark):
    skewed_df = spark.range(8_000).selectExpr(
        "'hot' AS key", "timestamp_seconds(0) AS at", "id"
    )
    numbered_df = (
        Timeline.of(skewed_df, ["key"], ["at", "id"])
        .with_count_before("place", F.lit(True))
        .rows
    )
    actual = values(
        numbered_df.withColumn("task", F.spark_partition_id()), "id", "place", "task"
    )
    assert all(row_id == position for row_id, position, _ in actual)
    assert max(Counter(task for *_, task in actual).values()) < len(actual) / 5


@pytest.mark.parametrize("crowded_from", [1, 100, 10_000])
@pytest.mark.parametrize("change_share", [0.0, 0.05, 0.9])
def test_version_history_merges_consecutive_equal_values_across_partitions(
    spark, change_share, crowded_from
):
    rng, current_value, events, expected = random.Random(5), 0, [], []
    for key, count in (("hot", 400), ("rare", 1)):
        key_events = [
            (
                key,
                ts,
                current_value := (current_value + (rng.random() < change_share)) % 2,
            )
            for ts in generate_timestamps(rng, count)
        ]
        runs = [
            list(run)
            for _, run in itertools.groupby(key_events, lambda event: event[2])
        ]
        end_times = [run[0][1] for run in runs[1:]] + [None]
        expected += [
            (key, n + 1, run[0][2], run[0][1], end_times[n], len(run))
            for n, run in enumerate(runs)
        ]
        events += key_events + [
            (key, ts, value - rng.randrange(2)) for _, ts, value in key_events[::3]
        ]
    df = spark.createDataFrame(events, "key string, at timestamp, value int")
    assert_same_rows(
        values(build_version_history(df, ["key"], "at", "value", crowded_from)),
        expected,
    )


@pytest.mark.parametrize("accuracy", [1, 40, 10_000])
def test_median_is_exact_at_any_sketch_accuracy(spark, accuracy):
    rng = random.Random(8)
    groups = {
        "one": [4.0],
        "two": [1.0, 9.0],
        "two blocks": [1.0] * 500 + [2.0] * 500,
        "mostly ties": [100.0] * 700 + [rng.gauss(100, 1) for _ in range(301)],
        "large": [rng.lognormvariate(0, 3) for _ in range(20_000)],
    }
    rows = [
        (key, value) for key, samples in groups.items() for value in [*samples, None]
    ]
    medians = exact_median(
        spark.createDataFrame(rows, "key string, value double"),
        ["key"],
        "value",
        accuracy,
    )
    assert dict(values(medians)) == {
        key: statistics.median(samples) for key, samples in groups.items()
    }

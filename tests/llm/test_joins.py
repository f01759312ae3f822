"""Tests for broadcast size checks and salted joins."""

from pyspark.sql import functions as F

from sparkspread.llm.joins import fits_broadcast, salted_join
from tests.support import values


def test_fits_broadcast_only_within_size_threshold(spark):
    assert fits_broadcast(spark.range(0), F.lit(1 << 30))
    assert fits_broadcast(spark.range(16), F.lit(1 << 20))
    assert not fits_broadcast(spark.range(17), F.lit(1 << 20))


def test_salted_join_distributes_skewed_key_without_aqe(spark, configure):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    configure({"spark.sql.shuffle.partitions": "30"})
    skewed_df = spark.range(30_000).selectExpr(
        "id", "if(id % 3 = 0, NULL, id % 5000) AS key"
    )
    key_stats_df = skewed_df.groupBy("key").agg(
        F.count("*").alias("n_rows"), F.min("id").alias("first")
    )
    joined_df = salted_join(skewed_df, key_stats_df, "key", ["id"]).withColumn(
        "task", F.spark_partition_id()
    )
    actual_rows = values(joined_df, "id", "first", "task")
    assert [row[:2] for row in actual_rows] == values(
        skewed_df.selectExpr("id", "min(id) OVER (PARTITION BY key)")
    )
    assert (
        max(
            sum(row[2] == partition_id for row in actual_rows)
            for partition_id in range(30)
        )
        < 5_000
    )

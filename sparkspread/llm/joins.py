"""Join helpers that avoid shuffling long texts where possible and handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkspread.operators.hot_keys import skew_join

BROADCAST_BYTES_SETTING = "spark.sparkspread.llm.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 16 << 20

# The text hash distinguishes rows whose doc_id is null or duplicated.
DOCUMENT_KEY = ["doc_id", "text_hash"]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only the DOCUMENT_KEY columns and the text."""
    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join `docs` against a materialized DataFrame on DOCUMENT_KEY, preserving all columns."""
    keys = broadcast_if_small(excluded.select(*DOCUMENT_KEY), F.lit(32))
    join_condition = docs["doc_id"].eqNullSafe(keys["doc_id"]) & (
        F.xxhash64(docs["text"]) == keys["text_hash"]
    )
    return docs.join(keys, join_condition, "left_anti")


def fits_broadcast(df: DataFrame, row_bytes: Column) -> bool:
    """Return whether the sum of `row_bytes` over a materialized DataFrame is within BROADCAST_BYTES_SETTING."""
    limit = int(
        df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(_DEFAULT_BROADCAST_BYTES))
    )
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= limit


def broadcast_if_small(df: DataFrame, row_bytes: Column) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if it fits; larger ones fall back to a shuffle join."""
    return F.broadcast(df) if fits_broadcast(df, row_bytes) else df


def salted_join(
    df: DataFrame, lookup: DataFrame, join_key: str, salt_cols: Sequence[str]
) -> DataFrame:
    """Left-join a materialized lookup table to `df`, salting hot keys.

    `lookup` must have one row per key, with that key's row count in `n_rows`. A key with more rows
    than an average shuffle partition gets one salt per partition's worth of rows, assigned by
    hashing `salt_cols`. There are fewer hot keys than partitions, which bounds the broadcast size.
    """
    total_rows = lookup.agg(F.sum("n_rows")).first()[0] or 1
    n_salts = F.ceil(
        F.col("n_rows") * get_shuffle_partitions(df.sparkSession) / total_rows
    )
    hot_keys = lookup.select(join_key, n_salts.alias("_salts")).filter("_salts > 1")
    salted = skew_join(df, F.broadcast(hot_keys), [join_key]).withColumn(
        "_salt", F.pmod(F.xxhash64(*salt_cols), F.coalesce("_salts", F.lit(1)))
    )
    replicated = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return skew_join(salted, replicated, [join_key, "_salt"]).drop("_salt", "_salts")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))

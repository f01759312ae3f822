"""Find each commodity's most correlated peers within its energy type.

Comparing all pairs within a type would be quadratic. Instead, random-hyperplane locality-sensitive
hashing (LSH; Charikar, STOC 2002) partitions the profiles into bounded-size blocks across several hash
tables, so similar profiles tend to share a block. Each block emits only its members' top-k matches.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkspread.models.profiles import compute_centroids, offset_from_centroid
from sparkspread.operators.catalog import get_energy_types
from sparkspread.operators.hot_keys import skew_join
from sparkspread.sinks.scratch import Checkpoint

# Each signature bit separates some true peers; this many extra hash tables compensate for the lost recall.
_HASH_TABLES_PER_BIT = 3


def find_correlated_peers(
    profiles: DataFrame, catalog: DataFrame, n_peers: int = 3, block_size: int = 1_024
) -> DataFrame:
    """Return each commodity's top `n_peers` matches with their exact correlations.

    The search is exact for energy types with up to `block_size` commodities; in larger ones it may miss the best matches.
    """
    profiles_with_type = Checkpoint(
        profiles.join(get_energy_types(catalog), "commodity_code")
    ).rows
    matches = (
        _assign_lsh_blocks(profiles_with_type, block_size)
        .groupBy("energy_type", "deal", "cell", "block")
        .applyInPandas(
            lambda block: _find_top_peers(block, n_peers),
            "commodity_code string, peer_code string, correlation double",
        )
    )
    rank_window = Window.partitionBy("commodity_code").orderBy(
        F.desc("correlation"), "peer_code"
    )
    return (
        matches.repartition("commodity_code")
        .groupBy("commodity_code", "peer_code")
        .agg(F.max("correlation").alias("correlation"))
        .select(
            "commodity_code",
            F.row_number().over(rank_window).alias("peer_rank"),
            "peer_code",
            "correlation",
        )
        .where(F.col("peer_rank") <= n_peers)
    )


def _assign_lsh_blocks(profiles: DataFrame, block_size: int) -> DataFrame:
    """Return one row per profile and hash table (`deal`), with its LSH bucket (`cell`) and a `block` within that bucket.

    An oversized bucket, such as one full of identical series, is split by hash. Table 0 has a single
    bucket, so its blocks are well filled and every profile has candidates.
    """
    bucket_key = ["energy_type", "deal", "cell"]
    centroids = Checkpoint(compute_centroids(profiles, "energy_type"))
    n_bits = F.greatest(F.ceil(F.log2(F.col("members") / block_size)), F.lit(0))
    signature = F.pandas_udf(_compute_lsh_signatures, "long")(
        offset_from_centroid(), "deal"
    )
    bucketed = (
        skew_join(profiles, centroids.rows, ["energy_type"])
        .withColumn("halvings", n_bits.cast("int"))
        .withColumn(
            "deal",
            F.explode(F.sequence(F.lit(0), F.col("halvings") * _HASH_TABLES_PER_BIT)),
        )
        .withColumn(
            "cell", signature % F.expr("shiftleft(1L, if(deal = 0, 0, halvings))")
        )
        .select(*bucket_key, "commodity_code", "profile")
    )
    block_counts = bucketed.groupBy(*bucket_key).agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    block_id = F.pmod(F.xxhash64("commodity_code", "deal"), "blocks")
    return skew_join(bucketed, block_counts, bucket_key).withColumn("block", block_id)


def _compute_lsh_signatures(offsets: pd.Series, deals: pd.Series) -> pd.Series:
    """Return each vector's LSH signature: one sign bit per hyperplane, seeded by its hash table id in `deals`."""
    n_planes = 40
    vectors = np.stack(offsets)
    signatures = np.zeros(len(vectors), dtype=np.int64)
    for table_id in deals.unique():
        mask = (deals == table_id).to_numpy()
        normals = np.random.default_rng(table_id).standard_normal(
            (vectors.shape[1], n_planes)
        )
        signatures[mask] = (vectors[mask] @ normals > 0) @ (1 << np.arange(n_planes))
    return pd.Series(signatures)


def _find_top_peers(block: pd.DataFrame, n_peers: int) -> pd.DataFrame:
    block = block.sort_values("commodity_code")
    codes = block["commodity_code"].to_numpy()
    vectors = np.stack(block["profile"])
    k = min(n_peers, len(codes) - 1)
    correlations = np.clip(vectors @ vectors.T, -1.0, 1.0)
    np.fill_diagonal(correlations, -np.inf)
    top_indices = np.argpartition(-correlations, k, axis=1)[:, :k]
    return pd.DataFrame(
        {
            "commodity_code": np.repeat(codes, k),
            "peer_code": codes[top_indices].ravel(),
            "correlation": np.take_along_axis(
                correlations, top_indices, axis=1
            ).ravel(),
        }
    )

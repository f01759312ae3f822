"""Iterative graph algorithms implemented with joins and aggregations.

An edge table has the columns `network`, `source` and `target`; vertices of different networks
are never connected. Unbounded adjacency lists are never collected. Each iteration is checkpointed
to shared storage, which truncates lineage and limits the cost of a lost executor to one iteration.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkspread.operators.hot_keys import skew_join
from sparkspread.sinks.scratch import Checkpoint

VERTEX_KEY = ["network", "vertex"]
_ENDPOINT_COLUMNS = ("source", "target")

# Vertices of higher degree are not contracted, as that would add more edges than it removes. Shortcuts
# only save iterations and do not affect results: every original edge is still relaxed.
_LOW_DEGREE_THRESHOLD = 6

# A relative gain within 1e-12 is floating-point error from summation order, and is not worth an iteration.
_IS_BETTER_ROUTE = """route IS NULL OR (
    offer.distance < route.distance * (1 - 1e-12) OR offer.distance = route.distance AND offer.label < route.label
) IS TRUE"""


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each vertex of each network with `component`, the representative of its connected component.

    Uses randomised contraction (Bögeholz, Brand and Todor, ICDE 2020). Each iteration merges every
    vertex into the minimum-hash vertex it is connected to within a single batch of edges.
    The graph shrinks by a constant factor on average, so even a long chain takes O(log n)
    iterations, and one more is enough once the graph fits in a batch.
    """
    mappings: list[Checkpoint] = []
    contracted_graphs: list[Checkpoint] = []
    while not contracted_graphs or contracted_graphs[-1].count:
        mappings.append(Checkpoint(_choose_representatives(edges, seed=len(mappings))))
        contracted_graphs.append(Checkpoint(_contract_edges(edges, mappings[-1].rows)))
        edges = contracted_graphs[-1].rows

    # Compose the mappings in reverse, smallest first, to keep all but the final join small.
    labels = mappings[-1].rows
    for mapping in reversed(mappings[:-1]):
        label_lookup = labels.selectExpr(
            "network", "vertex AS leader", "leader AS final_leader"
        )
        labels = skew_join(
            mapping.rows, label_lookup, ["network", "leader"]
        ).selectExpr(*VERTEX_KEY, "coalesce(final_leader, leader) AS leader")
    components = Checkpoint(labels.withColumnRenamed("leader", "component"))
    for checkpoint in mappings + contracted_graphs:
        checkpoint.discard()
    return components.rows


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    hashes = {
        f"{endpoint}_hash": F.xxhash64(F.lit(seed), "network", endpoint)
        for endpoint in _ENDPOINT_COLUMNS
    }
    output_schema = edges.selectExpr(
        "network", "source AS vertex", "0L AS hash", "source AS leader"
    ).schema
    return (
        edges.select("network", *_ENDPOINT_COLUMNS)
        .withColumns(hashes)
        .mapInPandas(
            lambda batches: map(_find_batch_representatives, batches), output_schema
        )
        .groupBy(*VERTEX_KEY)
        .agg(F.min(F.struct("hash", "leader"))["leader"].alias("leader"))
    )


def _find_batch_representatives(batch: pd.DataFrame) -> pd.DataFrame:
    """Map each vertex in an edge batch to its minimum-hash connected vertex (`leader`) and that vertex's `hash`."""
    endpoints = pd.concat(
        batch[["network", endpoint, f"{endpoint}_hash"]].set_axis(
            [*VERTEX_KEY, "hash"], axis=1
        )
        for endpoint in _ENDPOINT_COLUMNS
    )
    # Assign IDs in hash order, so that each component's representative has its smallest ID.
    vertex_ids = endpoints.groupby(["hash", *VERTEX_KEY]).ngroup().to_numpy()
    vertices = endpoints.iloc[np.unique(vertex_ids, return_index=True)[1]]
    representatives = vertices.iloc[
        find_min_connected_ids(len(vertices), vertex_ids.reshape(2, -1))
    ]
    return vertices.assign(
        hash=representatives["hash"].to_numpy(),
        leader=representatives["vertex"].to_numpy(),
    )


def find_min_connected_ids(num_vertices: int, edge_index: np.ndarray) -> np.ndarray:
    """Return the smallest connected ID for each ID below `num_vertices`. `edge_index` has shape (2, num_edges)."""
    labels = np.arange(num_vertices)
    while np.diff(labels[edge_index], axis=0).any():
        np.minimum.at(
            labels, labels[edge_index].max(axis=0), labels[edge_index].min(axis=0)
        )
        labels = labels[labels]
    return labels


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    for endpoint in _ENDPOINT_COLUMNS:
        mapping = representatives.selectExpr(
            "network", f"vertex AS {endpoint}", f"leader AS new_{endpoint}"
        )
        edges = skew_join(edges, mapping, ["network", endpoint])
    return (
        edges.where("new_source != new_target")
        .selectExpr(
            "network",
            "least(new_source, new_target) AS source",
            "greatest(new_source, new_target) AS target",
        )
        .distinct()
    )


def shortest_paths(edges: DataFrame, start_vertices: DataFrame) -> DataFrame:
    """Compute each reachable vertex's `distance` from its nearest start vertex, with that start's `label`.

    Edges are directed and have a non-negative `length`; `start_vertices` has network, vertex and
    label columns. Ties are broken by the smallest label. Each iteration relaxes the outgoing edges
    of the vertices that improved in the previous one, until convergence. It also adds shortcuts
    around some low-degree vertices, as in contraction hierarchies (Geisberger et al., WEA 2008).
    Leaves are contracted first, and then a chain loses a third of its vertices per iteration, so
    it takes O(log n) iterations.
    """
    zero = F.lit(0).cast(edges.schema["length"].dataType)
    initial_route = F.struct(zero.alias("distance"), F.min("label").alias("label"))
    routes = Checkpoint(
        start_vertices.groupBy(*VERTEX_KEY).agg(
            initial_route.alias("route"), F.lit(True).alias("improved")
        )
    )
    graph = Checkpoint(_deduplicate_edges(edges.withColumn("is_live", F.lit(True))))
    is_shrinking = True
    while routes.count:
        routes = _replace_checkpoint(
            routes, _relax(routes.rows, graph.rows), counting="improved"
        )
        if is_shrinking and routes.count:
            previous_active_count = graph.count
            graph = _replace_checkpoint(
                graph,
                _with_shortcut_edges(graph.rows, seed=previous_active_count),
                counting="is_live",
            )
            is_shrinking = 0 < graph.count < previous_active_count
    graph.discard()
    return routes.rows.select(*VERTEX_KEY, "route.*")


def _replace_checkpoint(
    old_checkpoint: Checkpoint, df: DataFrame, counting: str
) -> Checkpoint:
    new_checkpoint = Checkpoint(df, F.col(counting))
    old_checkpoint.discard()
    return new_checkpoint


def _relax(routes: DataFrame, edges: DataFrame) -> DataFrame:
    frontier = routes.where("improved").withColumnRenamed("vertex", "source")
    candidate_routes = skew_join(
        edges, frontier, ["network", "source"], "inner"
    ).selectExpr(
        "network",
        "target AS vertex",
        "struct(route.distance + length AS distance, route.label) AS offer",
    )
    return (
        routes.select(*VERTEX_KEY, "route")
        .unionByName(candidate_routes, allowMissingColumns=True)
        .groupBy(*VERTEX_KEY)
        .agg(F.min("route").alias("route"), F.min("offer").alias("offer"))
        .withColumn("improved", F.expr(_IS_BETTER_ROUTE))
        .selectExpr(*VERTEX_KEY, "if(improved, offer, route) AS route", "improved")
    )


def _with_shortcut_edges(edges: DataFrame, seed: int) -> DataFrame:
    """Add shortcut edges around selected low-degree vertices. Their incident edges are kept but marked inactive."""
    active_edges = edges.where("is_live")
    vertices_to_contract = _find_independent_low_degree_vertices(active_edges, seed)
    for endpoint in _ENDPOINT_COLUMNS:
        endpoint_flags = vertices_to_contract.selectExpr(
            "network", f"vertex AS {endpoint}", f"true AS at_{endpoint}"
        )
        active_edges = skew_join(active_edges, endpoint_flags, ["network", endpoint])
    incoming = active_edges.where("at_target").selectExpr(
        "network", "source", "target AS via", "length AS first_length"
    )
    outgoing = active_edges.where("at_source").selectExpr(
        "network", "source AS via", "target", "length"
    )
    shortcuts = incoming.join(outgoing, ["network", "via"]).selectExpr(
        "network",
        *_ENDPOINT_COLUMNS,
        "first_length + length AS length",
        "true AS is_live",
    )
    updated_edges = active_edges.selectExpr(
        "network",
        *_ENDPOINT_COLUMNS,
        "length",
        "at_source IS NULL AND at_target IS NULL AS is_live",
    )
    return _deduplicate_edges(updated_edges.unionByName(shortcuts)).unionByName(
        edges.where("NOT is_live")
    )


def _find_independent_low_degree_vertices(edges: DataFrame, seed: int) -> DataFrame:
    """Select an independent set of low-degree vertices: those of locally minimal degree, with ties broken by hash."""
    bidirectional_edges = F.expr(
        "stack(2, source, target, target, source) AS (vertex, other)"
    )
    neighbour_window = Window.partitionBy(*VERTEX_KEY).orderBy("other")
    low_degree_vertices = (
        edges.select("network", bidirectional_edges)
        .withColumn("turn", F.dense_rank().over(neighbour_window))
        # One neighbour over the threshold is enough to exclude a vertex, and this limit is applied before the shuffle.
        .where(F.col("turn") <= _LOW_DEGREE_THRESHOLD + 1)
        .groupBy(*VERTEX_KEY)
        .agg(F.collect_set("other").alias("others"))
        .where(F.size("others") <= _LOW_DEGREE_THRESHOLD)
    )
    priority = F.struct(
        F.size("others"),
        F.xxhash64(F.lit(seed), *VERTEX_KEY),
        F.col("vertex").alias("claimant"),
    )
    return (
        low_degree_vertices.withColumn("claim", priority)
        .selectExpr(
            "network", "claim", "explode(array_append(others, vertex)) AS vertex"
        )
        .groupBy(*VERTEX_KEY)
        .agg(F.min("claim").alias("claim"))
        .where("claim.claimant = vertex")
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.where("source != target")
        .groupBy("network", *_ENDPOINT_COLUMNS, "is_live")
        .agg(F.min("length").alias("length"))
    )

"""Graph analyses of each commodity's current pipeline network, with hubs as vertices and pipelines as edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkspread.domain import PIPE_CLOSED
from sparkspread.functions.columns import is_in, is_filled, fill_null
from sparkspread.operators.assets import get_current_state, normalize_pipe_snapshots
from sparkspread.operators.graphs import connected_components, shortest_paths
from sparkspread.operators.hot_keys import skew_join
from sparkspread.sinks.scratch import Checkpoint


def find_pipe_systems(pipes: DataFrame) -> DataFrame:
    """Assign each hub to a system (connected component), identified by its lowest-sorting hub name."""
    edges = Checkpoint(_build_edges(pipes)).rows
    out_degrees = edges.groupBy("network", F.col("source").alias("vertex")).count()
    hubs = connected_components(edges).join(out_degrees, ["network", "vertex"], "left")
    component_keys = ["network", "component"]
    component_stats = hubs.groupBy(*component_keys).agg(
        F.min("vertex").alias("system_id"),
        F.count("*").alias("hub_count"),
        F.sum("count").alias("pipe_count"),
    )
    return skew_join(hubs, component_stats, component_keys).selectExpr(
        "network AS commodity", "vertex AS hub", "system_id", "hub_count", "pipe_count"
    )


def find_hubs_downstream_of_disruptions(pipes: DataFrame) -> DataFrame:
    """Return every hub reachable from a disrupted pipeline, with the nearest such pipeline and the hop count."""
    edges = Checkpoint(_build_edges(pipes, "is_disrupted")).rows
    disrupted_targets = edges.filter("is_disrupted").selectExpr(
        "network", "target AS vertex", "asset_id AS label"
    )
    return shortest_paths(
        edges.withColumn("length", F.lit(1).cast("long")), disrupted_targets
    ).selectExpr(
        "network AS commodity",
        "vertex AS hub",
        "int(distance) AS hops",
        "label AS nearest_pipeline_id",
    )


def compute_supply_distances(pipes: DataFrame) -> DataFrame:
    """Compute the distance in miles from the nearest source to each hub, with and without closed pipelines.

    A source is a hub with no inbound pipeline from another hub. Both scenarios run in a single
    shortest-path search over two copies of each network.
    """
    edges = Checkpoint(
        _build_edges(pipes, "status", "length_miles").filter("length_miles >= 0")
    ).rows
    hubs = (
        edges.selectExpr(
            "network AS commodity", "explode(array(source, target)) AS hub", "source"
        )
        .groupBy("commodity", "hub")
        .agg(F.expr("every(hub = source)").alias("is_source"))
    )
    scenario_flag = F.explode(F.lit([False, True]))
    scenario_edges = (
        edges.withColumn("open_only", scenario_flag)
        .filter(~(F.col("open_only") & is_in("status", PIPE_CLOSED)))
        .selectExpr(
            "struct(network AS commodity, open_only) AS network",
            "source",
            "target",
            "length_miles AS length",
        )
    )
    sources = (
        hubs.filter("is_source")
        .withColumn("open_only", scenario_flag)
        .selectExpr(
            "struct(commodity, open_only) AS network", "hub AS vertex", "0 AS label"
        )
    )
    distances = (
        shortest_paths(scenario_edges, sources)
        .groupBy("network.commodity", F.col("vertex").alias("hub"))
        .agg(
            F.min("distance").alias("normal_miles"),
            F.expr("min(distance) FILTER (WHERE network.open_only)").alias(
                "open_miles"
            ),
        )
    )
    return hubs.join(distances, ["commodity", "hub"], "left").selectExpr(
        "commodity",
        "hub",
        "normal_miles",
        "open_miles",
        "isnotnull(normal_miles) AND isnull(open_miles) AS is_cut_off",
    )


def compute_hub_dependence(pipes: DataFrame) -> DataFrame:
    """Compute each hub's total and offline inbound capacity, and its largest pipeline's share of the total."""
    inbound = _build_edges(pipes, "capacity_bpd", "estimated_offline_bpd").filter(
        "source != target AND capacity_bpd > 0"
    )
    return inbound.groupBy(
        F.col("network").alias("commodity"), F.col("target").alias("hub")
    ).agg(
        F.count("*").alias("inbound_pipes"),
        F.sum("capacity_bpd").alias("inbound_capacity_bpd"),
        fill_null(F.sum("estimated_offline_bpd"), 0.0).alias("offline_bpd"),
        (F.max("capacity_bpd") / F.sum("capacity_bpd")).alias("largest_pipe_share"),
    )


def _build_edges(pipes: DataFrame, *columns: str) -> DataFrame:
    """Build an edge list from current pipelines that have a commodity, origin and destination."""
    required_cols = ("commodity", "origin", "destination")
    current_pipes = get_current_state(
        normalize_pipe_snapshots(pipes), (*required_cols, *columns)
    )
    valid_pipes = current_pipes.filter(
        is_filled("commodity") & is_filled("origin") & is_filled("destination")
    )
    return valid_pipes.selectExpr(
        "commodity AS network",
        "origin AS source",
        "destination AS target",
        "asset_id",
        *columns
    )

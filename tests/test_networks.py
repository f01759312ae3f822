"""Tests for network queries against reference graph algorithms in pure Python."""

import heapq
import math
from collections import Counter, defaultdict

import pytest

from sparkspread.domain import PIPE_CLOSED, PIPE_DISRUPTED
from sparkspread.operators import graphs
from sparkspread.plans.assets import queries
from tests.rows import pipe
from tests.support import assert_same_rows, read_table_rows, values, write_tables


@pytest.fixture(scope="module")
def long_lines_dir(tmp_path_factory):
    """Write a 300-pipe chain, a 200-link bidirectional chain, a 64-pipe ring, a star and a self-loop.

    Every component except the star has one disrupted pipe.
    """
    edges = [(f"chain {n}", f"chain {n + 1}") for n in range(300)]
    edges += [
        ("inlet", "two-way 0"),
        *(
            (f"two-way {n + a}", f"two-way {n + 1 - a}")
            for n in range(200)
            for a in (0, 1)
        ),
    ]
    edges += [
        ("feeder", "ring 0"),
        *((f"ring {n}", f"ring {(n + 1) % 64}") for n in range(64)),
    ]
    edges += [("star", f"tip {n}") for n in range(200)] + [("loop", "loop")]
    statuses = {
        "chain 3": "Reduced Flow",
        "inlet": "Reduced Flow",
        "ring 40": "Shutdown",
        "loop": "Shutdown",
    }
    pipes = [
        pipe(
            n,
            f"P{n}",
            "2025-10-06",
            statuses.get(src),
            origin=src,
            destination=dst,
            length_miles=n % 7 / 10,
        )
        for n, (src, dst) in enumerate(edges)
    ]
    return write_tables(tmp_path_factory.mktemp("long_lines"), pipe_snapshots=pipes)


@pytest.fixture(params=["sample", "awkward", "long lines"])
def network_dir(request, sample_dir, awkward_dir, long_lines_dir):
    return {
        "sample": sample_dir("sf0.01"),
        "awkward": awkward_dir,
        "long lines": long_lines_dir,
    }[request.param]


def read_latest_edges(folder: str) -> list[dict]:
    snapshots = sorted(
        read_table_rows(folder, "pipe_snapshots"),
        key=lambda row: (row["snapshot_date"], row["report_id"]),
    )
    return [
        {
            **row,
            "from": (row["commodity"], row["origin"]),
            "to": (row["commodity"], row["destination"]),
        }
        for row in {row["pipeline_id"]: row for row in snapshots}.values()
        if row["commodity"] and row["origin"] and row["destination"]
    ]


def reference_shortest_paths(edges: list[tuple], sources: list[tuple]) -> dict:
    """Run multi-source Dijkstra from (hub, label) sources over (from, to, length) edges."""
    adjacency, settled = defaultdict(list), {}
    for origin, destination, length in edges:
        adjacency[origin].append((destination, length))
    queue = sorted((0, label, hub) for hub, label in sources)
    while queue:
        distance, label, hub = heapq.heappop(queue)
        if hub not in settled:
            settled[hub] = (distance, label)
            for destination, length in adjacency[hub]:
                heapq.heappush(queue, (distance + length, label, destination))
    return settled


@pytest.mark.parametrize("edges_per_batch", ["3", "10000"])
def test_connected_components_match_reference(
    spark, network_dir, configure, edges_per_batch
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": edges_per_batch})
    edges = read_latest_edges(network_dir)
    undirected = [
        (edge[a], edge[b], 0)
        for edge in edges
        for a, b in (("from", "to"), ("to", "from"))
    ]
    roots = {
        hub: label
        for hub, (_, label) in reference_shortest_paths(
            undirected, [(hub, hub) for hub, _, _ in undirected]
        ).items()
    }
    hub_counts = Counter(roots.values())
    pipe_counts = Counter(roots[edge["from"]] for edge in edges)
    expected = [
        (*hub, root[1], hub_counts[root], pipe_counts[root])
        for hub, root in roots.items()
    ]
    assert_same_rows(
        values(queries.pipe_network_components(spark, network_dir)), expected
    )


def test_disruption_downstream_reach_matches_reference(spark, network_dir):
    edges = read_latest_edges(network_dir)
    disrupted_outlets = [
        (edge["to"], edge["pipeline_id"])
        for edge in edges
        if edge["status"] in PIPE_DISRUPTED
    ]
    reachable = reference_shortest_paths(
        [(edge["from"], edge["to"], 1) for edge in edges], disrupted_outlets
    )
    expected = [(*hub, *route) for hub, route in reachable.items()]
    assert_same_rows(
        values(queries.disruption_downstream_reach(spark, network_dir)), expected
    )


def test_shortest_paths_converge_in_log_iterations_on_chain_with_branches_and_cycles(
    spark, monkeypatch
):
    edges = [(f"hub {n}", f"hub {n + 1}", 50 + n % 7) for n in range(300)]
    for n in range(300):
        branch_edges = [(f"hub {n}", f"spur {n}.{spur}") for spur in range(4)]
        branch_edges += [(f"spur {n}.0", f"tip {n}"), (f"spur {n}.1", f"spur {n}.2")]
        edges += [
            (*endpoints[::direction], 1)
            for endpoints in branch_edges
            for direction in (1, -1)
        ]
    relax_calls, original_relax = [], graphs._relax
    monkeypatch.setattr(
        graphs,
        "_relax",
        lambda *args: relax_calls.append(None) or original_relax(*args),
    )
    actual = graphs.shortest_paths(
        spark.createDataFrame(
            [(0, *edge) for edge in edges],
            "network int, source string, target string, length long",
        ),
        spark.createDataFrame(
            [(0, "hub 0", "")], "network int, vertex string, label string"
        ),
    )
    expected = {
        hub: distance
        for hub, (distance, _) in reference_shortest_paths(
            edges, [("hub 0", "")]
        ).items()
    }
    assert dict(values(actual, "vertex", "distance")) == expected
    assert len(relax_calls) <= 4 * math.log2(300)


def test_supply_route_detours_match_reference(spark, network_dir):
    edges = [
        edge
        for edge in read_latest_edges(network_dir)
        if edge["length_miles"] is not None
    ]
    edges = [edge for edge in edges if 0 <= edge["length_miles"] < math.inf]
    hubs = {edge[endpoint] for edge in edges for endpoint in ("from", "to")}
    sources = [
        (hub, "")
        for hub in hubs - {edge["to"] for edge in edges if edge["to"] != edge["from"]}
    ]

    def compute_distances(closed):
        open_edges = [
            (edge["from"], edge["to"], edge["length_miles"])
            for edge in edges
            if edge["status"] not in closed
        ]
        return {
            hub: float(distance)
            for hub, (distance, _) in reference_shortest_paths(
                open_edges, sources
            ).items()
        }

    baseline = compute_distances(())
    rerouted = compute_distances(PIPE_CLOSED)
    expected = [
        (
            *hub,
            baseline.get(hub),
            rerouted.get(hub),
            hub in baseline and hub not in rerouted,
        )
        for hub in hubs
    ]
    actual = values(queries.supply_route_detours(spark, network_dir))
    assert_same_rows(actual, expected)
    assert all(
        detour_miles is None or detour_miles >= baseline_miles
        for _, _, baseline_miles, detour_miles, _ in actual
    )

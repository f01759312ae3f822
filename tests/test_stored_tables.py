"""Tests for stored tables, reports and checkpoints: partition pruning, idempotency and crash recovery."""

import gzip
import json
import math
import os
from dataclasses import replace
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from sparkspread.jobs.prices import load_prices
from sparkspread.plans.prices.queries import price_table_load
from sparkspread.sinks import files, layouts
from sparkspread.sinks.files import move
from sparkspread.sinks.formats import FORMATS
from sparkspread.sinks.leases import TableBusyError
from sparkspread.sinks.scratch import Checkpoint, get_checkpoint_dir
from sparkspread.sinks.tables import IncompleteWriteError
from sparkspread.sinks.warehouse import Warehouse
from sparkspread.sources.tables import SchemaMismatchError, read_verified_table
from tests.rows import price
from tests.support import assert_same_rows, values, write_tables


def list_data_files(folder: str) -> set[Path]:
    return set(Path(folder).rglob("part-*"))


def read_stored_prices(warehouse) -> list[tuple]:
    return values(
        warehouse.table(layouts.PRICES).read(), "commodity_code", "price_value"
    )


def test_upsert_rewrites_only_affected_partitions(warehouse, table):
    load_prices(
        warehouse,
        table(
            "price_series", price("A", "2025-09-30", 1.0), price("B", "2025-10-01", 2.0)
        ),
    )
    files_before = list_data_files(warehouse.table(layouts.PRICES).path)
    load_prices(
        warehouse,
        table("price_series", price("B", "2025-10-01", 3.0, seen="2025-11-02")),
    )
    unchanged_files = files_before & list_data_files(
        warehouse.table(layouts.PRICES).path
    )
    assert [path.parent.name for path in unchanged_files] == [
        "partition_month=2025-09-01"
    ]
    assert read_stored_prices(warehouse) == [("A", 1.0), ("B", 3.0)]
    assert not list_data_files(warehouse.path("staging"))


def test_late_or_repeated_load_leaves_prices_unchanged(warehouse, table):
    newer = table(
        "price_series",
        price("A", "2025-10-01", 1.0, seen="2025-11-02"),
        price("A", None, 5.0),
    )
    older = table(
        "price_series",
        price("A", "2025-10-01", 9.0),
        price("A", "2025-10-01", math.nan, seen="2025-11-03"),
    )
    for batch in (newer, older, newer, older, table("price_series")):
        load_prices(warehouse, batch)
    assert read_stored_prices(warehouse) == [("A", 1.0)]
    assert values(warehouse.table(layouts.REJECTED_PRICES).read(), "reason") == [
        ("missing_date",),
        ("not_finite",),
    ]


@pytest.mark.parametrize("day", ["0001-01-01", "1582-10-10", "9999-12-31"])
def test_price_with_placeholder_date_can_be_revised(warehouse, table, day):
    load_prices(
        warehouse, table("price_series", price("A", day, 1.0), price("B", day, 2.0))
    )
    load_prices(
        warehouse, table("price_series", price("B", day, 3.0, seen="2025-11-02"))
    )
    assert read_stored_prices(warehouse) == [("A", 1.0), ("B", 3.0)]


def test_load_counts_written_and_newly_rejected_rows(warehouse, table):
    batch = table(
        "price_series",
        price("A", "2025-10-01", 1.0),
        price("A", "2025-10-01", 2.0),
        price("A", None, 5.0),
    )
    assert load_prices(warehouse, batch).counts == {"refused": 1, "written": 1}
    assert load_prices(warehouse, batch).counts == {"refused": 0, "written": 0}


def test_load_reads_input_once_and_rewrites_only_changed_partitions(
    spark, warehouse, table
):
    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    rows_read = spark.sparkContext.accumulator(0)
    path = warehouse.table(layouts.PRICES).path
    initial_rows = [
        price("A", "2025-09-30", 1.0),
        price("B", "2025-10-01", 2.0),
        price("B", None, 2.0),
    ]
    load_prices(warehouse, table("price_series", *initial_rows))
    files_before = list_data_files(path)
    load_prices(warehouse, table("price_series", *initial_rows))
    assert list_data_files(path) == files_before
    overlapping = table("price_series", *initial_rows, price("C", "2025-10-02", 3.0))
    load_prices(warehouse, overlapping.mapInArrow(count_rows, overlapping.schema))
    assert rows_read.value == 4
    assert [file.parent.name for file in files_before & list_data_files(path)] == [
        "partition_month=2025-09-01"
    ]


def test_prices_are_loaded_via_gzipped_json_lines_in_raw_zone(
    spark, warehouse, tmp_path_factory, monkeypatch
):
    monkeypatch.setattr(Warehouse, "fresh", lambda _: warehouse)
    records = [
        price("A", "2025-09-01", 1.0, seen="2025-09-02"),
        price("A", "2025-09-01", 2.0),
    ]
    loaded = price_table_load(
        spark, write_tables(tmp_path_factory.mktemp("prices"), price_series=records)
    )
    assert values(loaded, "price_value") == [(2.0,)]
    raw_json = b"".join(
        gzip.decompress(path.read_bytes())
        for path in list_data_files(warehouse.path("raw"))
    )
    assert sorted(
        json.loads(line)["price_value"] for line in raw_json.splitlines()
    ) == [1.0, 2.0]


def test_publish_moves_staged_files_and_retains_only_external_files(
    warehouse, table, monkeypatch
):
    def spy_move(*args):
        staged_files.update(
            path.name for path in list_data_files(warehouse.path("staging"))
        )
        move(*args)

    staged_files = set()
    prices = warehouse.table(layouts.PRICES)
    table("price_series", price("A", "2025-10-01", 0.0)).write.parquet(
        f"{prices.path}/partition_month=2025-10-01"
    )
    external_files = {path.name for path in list_data_files(prices.path)}
    monkeypatch.setattr(files, "move", spy_move)
    for value in (1.0, 2.0):
        load_prices(warehouse, table("price_series", price("A", "2025-10-01", value)))
    assert {path.name for path in list_data_files(prices.path)} < staged_files
    assert {
        path.name for path in list_data_files(warehouse.path("retired"))
    } == external_files


def test_concurrent_writer_fails_unless_lease_has_expired(warehouse, table):
    batch = table("price_series", price("A", "2025-10-01", 1.0))
    with warehouse.table(layouts.PRICES).writing(), pytest.raises(TableBusyError):
        load_prices(warehouse, batch)
    assert read_stored_prices(warehouse) == []
    expired_lease = Path(
        warehouse.root, "staging", layouts.PRICES.name, "writer-dead", "alive"
    )
    expired_lease.parent.mkdir()
    expired_lease.touch()
    os.utime(expired_lease, (0, 0))
    load_prices(warehouse, batch)
    assert read_stored_prices(warehouse) == [("A", 1.0)]


def test_quarantine_lookup_is_pruned_to_batch_partitions(warehouse, table):
    load_prices(
        warehouse, table("price_series", price("A", None, 1.0, seen="2025-08-01"))
    )
    for path in list_data_files(warehouse.table(layouts.REJECTED_PRICES).path):
        # Corrupt the file on purpose so that reading it would fail the test.
        path.write_bytes(b"unreadable")
    later_batch = table(
        "price_series",
        price("A", None, 1.0),
        price("B", "2025-10-01", 1.0, ingested_at=None),
    )
    assert [
        load_prices(warehouse, later_batch).counts["refused"] for _ in range(2)
    ] == [2, 0]


def test_read_months_prunes_partitions_outside_range(warehouse, table):
    days = ("2025-08-31", "2025-09-01", "2025-10-31", "2025-11-01")
    load_prices(
        warehouse, table("price_series", *(price(day, day, 1.0) for day in days))
    )
    prices = warehouse.table(layouts.PRICES)
    for path in list_data_files(f"{prices.path}/partition_month=2025-08-01"):
        # Corrupt the file on purpose so that reading it would fail the test.
        path.write_bytes(b"unreadable")
    recent = prices.read_months(date(2025, 9, 20), date(2025, 10, 20))
    assert values(recent, "commodity_code") == [("2025-09-01",), ("2025-10-31",)]


@pytest.mark.parametrize("partitioning", [None, layouts.PRICES.partitioning])
def test_compaction_merges_small_files_and_keeps_every_row(
    warehouse, table, partitioning
):
    price_table = warehouse.table(replace(layouts.PRICES, partitioning=partitioning))
    assert price_table.compact() == 0
    for value in (1.0, 1.0, 2.0):
        price_table.append(table("price_series", price("A", "2025-10-01", value)))
    assert price_table.compact(tolerated_files=3) == 0
    assert price_table.compact(tolerated_files=2) == 3
    assert len(list_data_files(price_table.path)) == 1
    assert read_stored_prices(warehouse) == [("A", 1.0), ("A", 1.0), ("A", 2.0)]


def test_crash_during_partition_swap_loses_no_data(warehouse, table, monkeypatch):
    load_prices(
        warehouse,
        table(
            "price_series", price("A", "2025-10-01", 1.0), price("B", "2025-10-01", 2.0)
        ),
    )

    def fail_after_moving_old_partition(*args):
        move(*args)
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(files, "move", fail_after_moving_old_partition)
        load_prices(
            warehouse,
            table("price_series", price("B", "2025-10-01", 3.0, seen="2025-11-02")),
        )
    with pytest.raises(IncompleteWriteError, match="run it again"):
        read_stored_prices(warehouse)

    load_prices(warehouse, table("price_series", price("C", "2025-10-02", 4.0)))
    # Data staged by the failed run must not be published again, which would overwrite newer rows.
    load_prices(warehouse, table("price_series", price("D", "2025-08-01", 5.0)))
    assert read_stored_prices(warehouse) == [
        ("A", 1.0),
        ("B", 3.0),
        ("C", 4.0),
        ("D", 5.0),
    ]


def test_incomplete_staging_data_is_ignored(warehouse, table):
    load_prices(warehouse, table("price_series", price("A", "2025-10-01", 1.0)))
    orphaned_path = f"{warehouse.root}/staging/{layouts.PRICES.name}/merge-unfinished/rows/partition_month=2025-10-01"
    table("price_series", price("Z", "2025-10-01", 0.0)).write.parquet(orphaned_path)
    load_prices(warehouse, table("price_series", price("B", "2025-10-01", 2.0)))
    assert read_stored_prices(warehouse) == [("A", 1.0), ("B", 2.0)]


@pytest.mark.parametrize("file_format", FORMATS)
def test_saved_rows_round_trip_exactly(warehouse, table, file_format):
    df = table(
        "price_series",
        price(
            " A ",
            "2025-10-01",
            math.nan,
            seen="2025-03-09T02:30:00.000001",
            commodity_name='a, "b"\n\\ é',
        ),
        price("", None, -math.inf, commodity_name=""),
        price("C", "2025-10-01", None),
    )
    saved = warehouse.save("reports/sample", df, file_format)
    assert saved.count == 3
    assert_same_rows(values(saved.rows), values(df))


def test_array_column_is_saved_to_csv_as_json(warehouse, table):
    df = table("run_requests", {"run_id": 1, "commodity_codes": ["WTI", None]})
    assert values(
        warehouse.save("reports/sample", df, "csv").rows, "commodity_codes"
    ) == [('["WTI",null]',)]


@pytest.mark.parametrize("name", ["", "..", "reports/../..", "/reports"])
def test_save_rejects_paths_that_are_not_warehouse_subfolders(warehouse, table, name):
    with pytest.raises(ValueError, match="subfolder"):
        warehouse.save(name, table("price_series"))


def test_checkpoint_files_remain_in_checkpoint_dir_until_discarded(spark):
    checkpoint = Checkpoint(spark.range(5))
    paths = [
        Path(name.removeprefix("file://")) for name in checkpoint.rows.inputFiles()
    ]
    assert checkpoint.count == 5
    assert paths and all(
        path.is_relative_to(spark.conf.get("spark.checkpoint.dir")) for path in paths
    )
    checkpoint.discard()
    assert not any(path.exists() for path in paths)


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_table_with_schema_drift_is_rejected(spark, table, tmp_path):
    drifted = table("price_series").selectExpr("commodity_code", "string(price_value)")
    drifted.write.parquet(f"{tmp_path}/price_series.parquet")
    with pytest.raises(
        SchemaMismatchError,
        match="price_date is missing.*price_value is string, expected double",
    ):
        read_verified_table(spark, str(tmp_path), "price_series")

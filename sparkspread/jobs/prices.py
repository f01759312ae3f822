"""Jobs that ingest, load and report on prices."""

from collections.abc import Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkspread.domain import SUPPLEMENTARY_SOURCE
from sparkspread.functions.columns import fill_null
from sparkspread.functions.dates import utc_date, utc_midnight
from sparkspread.jobs.status import RunStatus
from sparkspread.operators import feeds, price_reports
from sparkspread.operators.catalog import filter_by_codes, get_tracked_commodities
from sparkspread.operators.hot_keys import (
    estimate_sort_partitions,
    skew_join,
    preaggregate_skewed_keys,
)
from sparkspread.operators.prices import (
    PRICE_KEY,
    price_rejection_reason,
    winning_records,
)
from sparkspread.sinks import layouts, raw_zone
from sparkspread.sinks.scratch import Checkpoint, cached
from sparkspread.sinks.tables import TableLayout
from sparkspread.sinks.warehouse import WriteResult, Warehouse
from sparkspread.sources import payloads as decode

PRICE_REPORT_PATH = "reports/prices/stats"


def ingest_spot_prices(
    warehouse: Warehouse,
    payloads: DataFrame,
    catalog: DataFrame,
    codes: Sequence[str] | None = None,
    fetched_since: date | None = None,
    missing_value: float | None = None,
    gzipped: bool = False,
) -> RunStatus:
    """Write spot prices for the requested commodities to the raw zone as the 'records' output.

    Unknown codes and UTC days before `fetched_since` are skipped. Each fetch date that yields a
    record overwrites that date's data for the requested codes, so pass all of a day's payloads
    together. Nothing is written to the raw zone if there are no records. Failed payloads and invalid
    elements are quarantined, and `missing_value` fills missing prices. Uncompressed and `gzipped`
    partitions can coexist.
    """
    if fetched_since is not None:
        payloads = payloads.filter(
            F.col("fetched_at") >= utc_midnight(F.lit(fetched_since))
        )
    if codes is not None:
        payloads = skew_join(
            payloads,
            get_tracked_commodities(catalog, codes),
            ["series_id"],
            "left_semi",
        )
    with cached(feeds.parse_spot_elements(payloads, missing_value)) as elements:
        errors = decode.find_element_errors(elements)
        records = feeds.build_spot_price_records(elements, catalog, codes)
        records_per_day = dict(
            records.groupBy(utc_date("ingested_at")).count().collect()
        )
        writes = {}
        if not errors.isEmpty():
            writes["refused"] = partial(
                warehouse.table(layouts.PAYLOAD_ERRORS).insert_new, errors
            )
        if records_per_day and codes is None:
            writes["landed"] = partial(
                raw_zone.land_spot_prices, warehouse, records, gzipped
            )
        elif records_per_day:
            writes["landed"] = partial(
                raw_zone.land_some_codes,
                warehouse,
                records,
                codes,
                records_per_day,
                gzipped,
            )
        error_count = warehouse.write_together(**writes).get("refused", 0)
    count = sum(records_per_day.values())
    path = warehouse.path(raw_zone.SPOT_PRICES) if count else ""
    result = WriteResult(
        path,
        count,
        filter_by_codes(raw_zone.read_spot_prices(warehouse, records_per_day), codes),
    )
    return RunStatus(
        {"records": result}, {"records_fetched": count, "payload_errors": error_count}
    )


def review_failed_fetches(
    warehouse: Warehouse, payloads: DataFrame, now: datetime
) -> RunStatus:
    """Save the state of every failed fetch as 'failures', and those still open as 'replay_list'."""
    failures = warehouse.save(
        "reports/failed_fetches",
        feeds.classify_replay_states(decode.payload_outcomes(payloads), now),
    )
    open_failures = failures.rows.filter("state = 'open'").select(
        "payload_id", "feed", "series_id", "fetched_at"
    )
    return RunStatus(
        {
            "failures": failures,
            "replay_list": warehouse.save("exports/replay_list", open_failures, "json"),
        }
    )


def load_price_jsonl(warehouse: Warehouse, path: str) -> RunStatus:
    """Upsert price records from a JSON Lines folder into the price table."""
    return load_prices(warehouse, raw_zone.read_price_lines(warehouse.spark, path))


def load_prices(
    warehouse: Warehouse, records: DataFrame, layout: TableLayout = layouts.PRICES
) -> RunStatus:
    """Upsert records into a price table, keeping the latest record per code and date.

    Invalid records are quarantined and never overwrite a price. The input is read once into a
    checkpoint, which is used to estimate the number of sort partitions.
    """
    if "broken_line" not in records.columns:
        records = records.withColumn("broken_line", F.lit(None).cast("string"))
    is_malformed = F.expr(
        "broken_line IS NOT NULL OR commodity_code IS NULL OR source IS NULL OR ingested_at IS NULL"
    )
    validated = records.withColumn(
        "reason", F.when(is_malformed, "malformed").otherwise(price_rejection_reason())
    )
    checkpoint = Checkpoint(validated.select(*layouts.REJECTED_PRICES.columns))
    rejected_records = checkpoint.rows.filter("reason IS NOT NULL")
    valid_records = checkpoint.rows.filter("reason IS NULL").select(*layout.columns)
    if estimate_sort_partitions(checkpoint.rows):
        valid_records = preaggregate_skewed_keys(
            valid_records, PRICE_KEY, winning_records
        )
    counts = warehouse.write_together(
        refused=lambda: warehouse.table(layouts.REJECTED_PRICES).insert_new(
            rejected_records
        ),
        written=lambda: warehouse.table(layout).upsert(
            valid_records, partial(_deduplicate_for_write, layout=layout)
        ),
    )
    checkpoint.discard()
    return RunStatus(counts=counts)


def load_supplementary_prices(
    warehouse: Warehouse,
    payloads: DataFrame,
    catalog: DataFrame,
    raw_records: DataFrame,
) -> RunStatus:
    """Load the supplementary provider's prices from `payloads` and from its rows in `raw_records`.

    These go to a separate table that readers use to fill dates missing from the main price table,
    so they never overwrite another provider's price, regardless of load order.
    """
    with cached(decode.parse_supplementary_elements(payloads)) as elements:
        error_count = warehouse.table(layouts.PAYLOAD_ERRORS).insert_new(
            feeds.find_supplementary_errors(elements, catalog)
        )
        fetched_records = feeds.build_supplementary_price_records(elements, catalog)
        records = fetched_records.unionByName(
            raw_records.filter(F.col("source") == SUPPLEMENTARY_SOURCE)
        )
        load_status = load_prices(warehouse, records, layouts.SUPPLEMENTARY_PRICES)
    return RunStatus(counts={**load_status.counts, "payload_errors": error_count})


def append_points(warehouse: Warehouse, points: DataFrame) -> RunStatus:
    """Append price points, filling missing volumes with 0.

    This table is an append-only log that intentionally keeps duplicates, so unlike the others it grows on a rerun.
    """
    written_count = warehouse.table(layouts.PRICE_POINTS).append(
        points.withColumn("volume", fill_null("volume", 0.0))
    )
    return RunStatus(counts={"written": written_count})


def report_price_statistics(
    warehouse: Warehouse,
    records: DataFrame,
    catalog: DataFrame,
    as_of: date,
    days: int = price_reports.LOOKBACK_DAYS,
    codes: Sequence[str] | None = None,
    file_format: str = "parquet",
) -> RunStatus:
    """Save lookback statistics for the requested commodities as the 'report' output."""
    statistics = price_reports.compute_price_statistics(
        records, catalog, as_of, days, codes
    )
    report = warehouse.save(PRICE_REPORT_PATH, statistics, file_format)
    return RunStatus({"report": report}, {"commodities_processed": report.count})


def _deduplicate_for_write(records: DataFrame, layout: TableLayout) -> DataFrame:
    """Deduplicate records, range-partitioned by table partition, code and date.

    This lets the write reuse the same shuffle and sort.
    """
    partition_cols = (
        {layout.partitioning.name: layout.partitioning.value()}
        if layout.partitioning
        else {}
    )
    df = records.withColumns(partition_cols)
    sort_cols = [*partition_cols, *PRICE_KEY]
    num_partitions = estimate_sort_partitions(records)
    repartitioned = (
        df.repartitionByRange(num_partitions, *sort_cols)
        if num_partitions
        else df.repartitionByRange(*sort_cols)
    )
    return winning_records(repartitioned, apart_by=list(partition_cols))

"""Streaming queries that ingest prices and update price indicators."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sparkspread.jobs.status import Counts
from sparkspread.operators.feeds import build_spot_price_records
from sparkspread.operators.indicators import compute_latest_indicators
from sparkspread.operators.prices import (
    PRICE_KEY,
    daily_prices,
    filter_valid_prices,
    winning_records,
)
from sparkspread.sinks import layouts
from sparkspread.sinks.warehouse import Warehouse
from sparkspread.sources.payloads import (
    SPOT_FEED,
    find_element_errors,
    parse_series_elements,
)
from sparkspread.streaming.runner import Lookup, start_stream


def ingest_prices(
    warehouse: Warehouse, payloads: DataFrame, catalog: Lookup, every: str | None = None
) -> StreamingQuery:
    """Upsert incoming spot prices. A late-arriving payload can add dates but never overwrites a newer price."""

    def process_batch(batch_df: DataFrame) -> Counts:
        records_df = build_spot_price_records(batch_df, catalog())
        return warehouse.write_together(
            refused=lambda: warehouse.table(layouts.PAYLOAD_ERRORS).insert_new(
                find_element_errors(batch_df)
            ),
            written=lambda: warehouse.table(layouts.PRICES).upsert(
                records_df, winning_records
            ),
        )

    elements_df = parse_series_elements(payloads.filter(F.col("feed") == SPOT_FEED))
    return start_stream(warehouse, "price_ingest", elements_df, process_batch, every)


def track_indicators(
    warehouse: Warehouse, records: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain each commodity's latest price, return, moving average and volatility.

    State is bounded to the latest 31 daily prices per commodity, regardless of history length.
    Priced dates are never deleted, so a date that leaves this window cannot affect later results.
    """

    def update_indicators(state_df: DataFrame, new_prices_df: DataFrame) -> DataFrame:
        recent_prices_df = state_df.select("commodity_code", F.inline("recent_prices"))
        return compute_latest_indicators(
            daily_prices(recent_prices_df.unionByName(new_prices_df))
        )

    def process_batch(batch_df: DataFrame) -> Counts:
        return {
            "written": warehouse.table(layouts.INDICATORS).merge(
                batch_df, update_indicators
            )
        }

    prices_df = filter_valid_prices(records).select(
        *PRICE_KEY, "price_value", "ingested_at"
    )
    return start_stream(
        warehouse,
        "price_indicators",
        prices_df,
        process_batch,
        every,
        cache_batches=False,
    )

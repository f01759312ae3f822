"""Parse raw provider payloads and report on ingestion health."""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkspread.domain import BALANCE_MEASURES, MAIN_SOURCE, SUPPLEMENTARY_SOURCE
from sparkspread.functions import identifiers
from sparkspread.functions.dates import (
    timestamp_literal,
    shift_timestamp,
    utc_date,
    utc_hour,
)
from sparkspread.operators.catalog import get_tracked_commodities
from sparkspread.operators.hot_keys import get_max_row_per_key, skew_join
from sparkspread.operators.timelines import Timeline
from sparkspread.sources import payloads as decode

# Maps quote board columns to catalog codes. Henry Hub gas is labelled 'ng' on the board.
CRUDE_BOARD = {"wti": "WTI", "brent": "BRENT"}
GAS_BOARD = {"ng": "HH"}
FULL_BOARD = CRUDE_BOARD | GAS_BOARD

# How long after a failed fetch a successful one can still replace it.
REPLAY_WINDOW = timedelta(days=14)

_PAYLOAD_ORDER_COLUMNS = ("fetched_at", "payload_id")


def parse_spot_elements(
    payloads: DataFrame, missing_value: float | None = None
) -> DataFrame:
    """Parse the elements of every distinct spot-price payload."""
    return decode.parse_feed_elements(payloads, decode.SPOT_FEED, missing_value)


def build_spot_price_records(
    elements: DataFrame, catalog: DataFrame, codes: Sequence[str] | None = None
) -> DataFrame:
    """Build price records by joining valid elements to the requested commodities on series ID."""
    tracked = get_tracked_commodities(catalog, codes)
    matched = skew_join(
        decode.filter_valid_elements(elements), tracked, ["series_id"], "inner"
    )
    return _to_price_records(matched, MAIN_SOURCE)


def build_supplementary_price_records(
    elements: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Build a price record per valid element from the supplementary provider, whose series IDs are catalog codes."""
    catalog_lookup = catalog.selectExpr(
        "code AS series_id", "code AS commodity_code", "name AS commodity_name"
    )
    return _to_price_records(
        decode.filter_valid_elements(elements).join(catalog_lookup, "series_id"),
        SUPPLEMENTARY_SOURCE,
    )


def find_supplementary_errors(elements: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the supplementary provider's failed payloads, invalid elements and prices with an 'unknown_code'."""
    catalog_lookup = catalog.selectExpr("code AS series_id", "true AS is_listed")
    is_unknown_code = F.isnull("is_listed") & (
        F.col("position") != decode.WHOLE_PAYLOAD_POSITION
    )
    error_reason = F.coalesce("defect", F.when(is_unknown_code, "unknown_code"))
    return decode.find_element_errors(
        skew_join(elements, catalog_lookup, ["series_id"]).withColumn(
            "defect", error_reason
        )
    )


def _to_price_records(matched: DataFrame, source: str) -> DataFrame:
    return matched.withColumn("source", F.lit(source)).selectExpr(
        "commodity_code",
        "commodity_name",
        "price_date",
        "value AS price_value",
        "source",
        "fetched_at AS ingested_at",
    )


def parse_spot_points(payloads: DataFrame) -> DataFrame:
    """Return a price point per valid element of any series, using the series ID as the commodity code."""
    return decode.filter_valid_elements(parse_spot_elements(payloads)).select(
        "payload_id",
        "position",
        identifiers.series_id("series_id").alias("series_id"),
        F.col("series_id").alias("commodity_code"),
        F.lit(MAIN_SOURCE).alias("source"),
        F.lit("daily").alias("frequency"),
        "price_date",
        F.col("value").alias("price_value"),
        F.lit(0.0).alias("volume"),
        F.col("fetched_at").alias("added_at"),
    )


def parse_petroleum_supply(payloads: DataFrame) -> DataFrame:
    """Parse every element of the petroleum supply feed. Periods remain strings, since some are months."""
    return (
        decode.parse_feed_elements(payloads, decode.PETROLEUM_FEED)
        .filter(F.col("position") != decode.WHOLE_PAYLOAD_POSITION)
        .select("payload_id", "position", "series_id", "frequency", "period", "value")
    )


def parse_summary_balances(payloads: DataFrame, code: str = "WTI") -> DataFrame:
    """Build a balance row per weekly summary, with its latest value as production and all other measures 0."""
    elements = decode.parse_feed_elements(payloads, decode.SUMMARY_FEED)
    measures = dict.fromkeys(BALANCE_MEASURES, F.lit(0.0)) | {
        "production_mbd": F.col("value")
    }
    return decode.filter_valid_elements(elements.filter("position = 0")).select(
        "payload_id",
        identifiers.balance_id(F.lit(code), "period", "period").alias("balance_id"),
        F.lit(code).alias("commodity_code"),
        "period",
        F.col("price_date").alias("date"),
        *(value.alias(name) for name, value in measures.items()),
    )


def find_payload_errors(payloads: DataFrame) -> DataFrame:
    """Return failed payloads from any feed and invalid spot-price elements, deduplicated and with a reason."""
    errors = decode.find_element_errors(decode.parse_series_elements(payloads)).drop(
        "fetched_at"
    )
    return errors.filter(
        (F.col("position") == decode.WHOLE_PAYLOAD_POSITION)
        | (F.col("feed") == decode.SPOT_FEED)
    ).distinct()


def get_latest_quotes(payloads: DataFrame) -> DataFrame:
    """Return the price from each quote series' latest payload. Older payloads are not parsed."""
    quotes = payloads.filter(F.col("feed") == decode.QUOTE_FEED).select(
        "series_id", "payload_id", "fetched_at", "body"
    )
    return decode.with_quote(
        get_max_row_per_key(quotes, ["series_id"], _PAYLOAD_ORDER_COLUMNS)
    )


def build_quote_board(
    payloads: DataFrame, catalog: DataFrame, board: Mapping[str, str] = FULL_BOARD
) -> DataFrame:
    """Pivot end-of-day quotes into one row per fetch date and one column per commodity.

    Quotes are forward-filled on days with no payload for a commodity; a payload without a price resets it to null.
    """
    codes = list(board.values())
    fetches = payloads.filter(F.col("feed") == decode.QUOTE_FEED).withColumn(
        "board_date", utc_date("fetched_at")
    )
    # Safe to broadcast: at most one row per board column.
    series_lookup = F.broadcast(
        catalog.filter(F.col("code").isin(codes)).selectExpr(
            "code", "fred_series_id AS series_id"
        )
    )
    key_columns = ["code", "board_date"]
    closing_payloads = get_max_row_per_key(
        fetches.join(series_lookup, "series_id").select(
            *key_columns, *_PAYLOAD_ORDER_COLUMNS, "body"
        ),
        key_columns,
        _PAYLOAD_ORDER_COLUMNS,
    )
    date_code_grid = (
        fetches.select("board_date")
        .distinct()
        .withColumn("code", F.explode(F.lit(codes)))
    )
    forward_filled_price = F.max_by("latest_price", "fetched_at").over(
        Window.partitionBy("code").orderBy("board_date")
    )
    return (
        date_code_grid.join(decode.with_quote(closing_payloads), key_columns, "left")
        .withColumn("price", forward_filled_price)
        .groupBy("board_date")
        .agg(
            *(
                F.max(F.when(F.col("code") == code, F.col("price"))).alias(label)
                for label, code in board.items()
            )
        )
    )


def summarize_fetches(payloads: DataFrame, catalog: DataFrame) -> DataFrame:
    """Summarize the spot-price feed's payload counts, record counts and status by day and commodity."""
    counts = {
        # Every payload has exactly one row at WHOLE_PAYLOAD_POSITION or at position 0.
        "payloads": F.count_if(F.col("position") <= 0),
        "failed_payloads": F.count("failure"),
        "records_fetched": F.count_if(F.expr("position >= 0 AND defect IS NULL")),
        "records_rejected": F.count("defect"),
    }
    status = (
        F.when(F.expr("failed_payloads = payloads"), "error")
        .when(F.expr("failed_payloads + records_rejected > 0"), "partial")
        .otherwise("completed")
    )
    return (
        parse_spot_elements(payloads)
        .groupBy("series_id", utc_date("fetched_at").alias("run_date"))
        .agg(*(count.alias(name) for name, count in counts.items()))
        .join(get_tracked_commodities(catalog), "series_id")
        .select("run_date", "commodity_code", *counts, status.alias("status"))
    )


def classify_replay_states(
    outcomes: DataFrame, now: datetime, window: timedelta = REPLAY_WINDOW
) -> DataFrame:
    """Classify each failed payload as 'replaced' (by a successful fetch within `window`), 'expired' or 'open'."""
    # On timestamp ties, successful payloads sort after failed ones and so can replace them.
    attempts = outcomes.withColumn("succeeded", ~F.col("failed"))
    successful_fetch = F.when(F.col("succeeded"), F.struct("fetched_at", "payload_id"))
    within_window = F.col("next_good.fetched_at") <= shift_timestamp(
        "fetched_at", window
    )
    return (
        Timeline.of(
            attempts, ["feed", "series_id"], ["fetched_at", "succeeded", "payload_id"]
        )
        .with_least_after("next_good", successful_fetch)
        .rows.filter("failed")
        .select(
            "payload_id",
            "feed",
            "series_id",
            "fetched_at",
            F.when(within_window, F.col("next_good.payload_id")).alias("replaced_by"),
            F.when(within_window, "replaced")
            .when(F.col("fetched_at") < timestamp_literal(now - window), "expired")
            .otherwise("open")
            .alias("state"),
        )
    )


def compute_hourly_health(outcomes: DataFrame) -> DataFrame:
    """Compute payload and failure counts, failure rate and last successful fetch time per feed and UTC hour."""
    return outcomes.groupBy("feed", utc_hour("fetched_at").alias("hour_start")).agg(
        F.count("*").alias("payloads"),
        F.count_if("failed").alias("failed_payloads"),
        F.expr("count_if(failed) / count(*)").alias("failure_share"),
        F.expr("max(fetched_at) FILTER (WHERE NOT failed)").alias("last_good_at"),
    )

"""Parsers for landed provider responses.

Fetching happens upstream. These functions take rows of the provider_payloads table and
report a failure reason for an invalid body instead of raising.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkspread.functions.columns import is_filled, fill_null
from sparkspread.functions.dates import parse_date
from sparkspread.functions.numeric import finite_or_null, parse_decimal
from sparkspread.sources.documents import (
    NOT_JSON,
    is_json_string,
    with_columns_evaluated_once,
    with_document,
)

SPOT_FEED = "eia_spot"
PETROLEUM_FEED = "eia_petroleum"
SUMMARY_FEED = "eia_summary"
QUOTE_FEED = "fred"
SUPPLEMENTARY_FEED = "alphavantage"

# Sentinel position for a row that represents a whole payload rather than one of its elements.
WHOLE_PAYLOAD_POSITION = -1

# The fields parsed from each type of body. Maps distinguish a null value from a missing key.
_STATUS_FIELDS = "response struct<error string>"
_SERIES_FIELDS = "response struct<error string, data array<map<string, string>>>"
_QUOTE_FIELDS = "observations array<struct<value string>>"
_SUPPLEMENTARY_FIELDS = f"{_STATUS_FIELDS}, data array<map<string, string>>"

# Values that some providers send to mean "no error": an empty object or array, false, or zero.
_EMPTY_ERROR_PATTERN = r"\A(\{\s*\}|\[\s*\]|false|-?0(\.0+)?([eE][-+]?\d+)?)\z"


def parse_feed_elements(
    payloads: DataFrame, feed: str, default_value: float | None = None
) -> DataFrame:
    """Apply `parse_series_elements` to one feed and deduplicate elements from redelivered payloads.

    Bodies are parsed in the scan stage, so only the narrow element rows are shuffled.
    """
    return parse_series_elements(
        payloads.filter(F.col("feed") == feed), default_value
    ).distinct()


def with_failure_reason(payloads: DataFrame) -> DataFrame:
    """Add `failure`: 'empty_body', 'not_json', 'provider_error', or null for a valid payload."""
    return (
        with_document(payloads, _STATUS_FIELDS)
        .withColumn("failure", _failure_reason())
        .drop("document")
    )


def payload_outcomes(payloads: DataFrame) -> DataFrame:
    """Return one row per payload with a `failed` flag. Bodies are dropped before the shuffle."""
    return (
        with_failure_reason(payloads)
        .select(
            "payload_id",
            "feed",
            "series_id",
            "fetched_at",
            F.isnotnull("failure").alias("failed"),
        )
        .distinct()
    )


def parse_series_elements(
    payloads: DataFrame, default_value: float | None = None
) -> DataFrame:
    """Explode response.data into one row per element, or one at WHOLE_PAYLOAD_POSITION if none can be read.

    Each row has the payload's metadata columns, its `position`, the raw `period`, the parsed
    `price_date` and finite numeric `value` (each null if invalid), the payload-level `failure`
    with the provider's `detail`, and the element-level `defect`. An element without a value
    field is invalid unless `default_value` is provided.
    """
    return _explode_elements(
        with_document(payloads, _SERIES_FIELDS),
        "document.response.data",
        "period",
        default_value,
    )


def parse_supplementary_elements(payloads: DataFrame) -> DataFrame:
    """Like `parse_feed_elements`, for Alpha Vantage bodies: {"data": [{"date": ..., "value": ...}]}."""
    parsed_df = with_document(
        payloads.filter(F.col("feed") == SUPPLEMENTARY_FEED), _SUPPLEMENTARY_FIELDS
    )
    return _explode_elements(parsed_df, "document.data", "date").distinct()


def filter_valid_elements(elements: DataFrame) -> DataFrame:
    """Return the elements with a valid date and a finite value."""
    return elements.filter("price_date IS NOT NULL AND value IS NOT NULL")


def find_element_errors(elements: DataFrame) -> DataFrame:
    """Return one row per failed payload and per invalid element, with the reason."""
    reason = F.coalesce("failure", "defect").alias("reason")
    errors = elements.select(
        "payload_id", "position", "feed", "series_id", "fetched_at", reason, "detail"
    )
    return errors.filter("reason IS NOT NULL")


def with_quote(payloads: DataFrame) -> DataFrame:
    """Replace `body` with `latest_price`: the first (most recent) observation, or null if not a finite number."""
    latest_value = F.get("document.observations", 0)["value"]
    return (
        with_document(payloads, _QUOTE_FIELDS)
        .withColumn("latest_price", finite_or_null(parse_decimal(latest_value)))
        .drop("body", "document")
    )


def _failure_reason() -> Column:
    parse_failure = F.when(F.col("body").rlike(r"\S"), NOT_JSON).otherwise("empty_body")
    return F.when(F.isnull("document"), parse_failure).when(
        F.isnotnull(_provider_error()), "provider_error"
    )


def _provider_error() -> Column:
    """Return the text of response.error, or null if it is empty."""
    error = F.col("document.response.error")
    return F.when(
        is_filled(error),
        F.when(
            ~error.rlike(_EMPTY_ERROR_PATTERN) | is_json_string("$.response.error"),
            error,
        ),
    )


def _explode_elements(
    parsed_df: DataFrame,
    array_path: str,
    period_field: str,
    default_value: float | None = None,
) -> DataFrame:
    metadata_columns = [
        name for name in parsed_df.columns if name not in ("body", "document")
    ]
    error_columns = {"failure": _failure_reason(), "detail": _provider_error()}
    exploded_df = parsed_df.withColumns(error_columns).select(
        *metadata_columns,
        *error_columns,
        F.posexplode_outer(F.when(F.isnull("failure"), F.col(array_path))).alias(
            "position", "element"
        ),
    )
    period = F.col("element")[period_field]
    is_value_missing = ~F.map_contains_key("element", "value")
    typed_df = with_columns_evaluated_once(
        exploded_df,
        {"price_date": parse_date(period), "value": parse_decimal("element.value")},
    )
    defect = (
        F.when(F.col("position") == WHOLE_PAYLOAD_POSITION, None)
        .when(F.isnull("price_date"), "bad_period")
        .when(
            F.isnull("value"),
            F.when(is_value_missing, "missing_value").otherwise("bad_value"),
        )
    )
    return (
        typed_df.withColumn("position", fill_null("position", WHOLE_PAYLOAD_POSITION))
        .withColumn(
            "value",
            F.when(is_value_missing, default_value).otherwise(finite_or_null("value")),
        )
        .withColumns({"period": period, "defect": defect})
        .drop("element")
    )

"""Warehouse table definitions: the path, schema, key and partitioning of each table."""

from dataclasses import replace

from sparkspread.domain import BALANCE_MEASURES, SCORES
from sparkspread.sinks.tables import TableLayout, by_hash, by_month, by_utc_month
from sparkspread.sources import schemas
from sparkspread.sources.schemas import to_ddl, select_fields

_REASON_SCHEMA = {"reason": "string"}

# Commodities, prices and balances.

CATALOG = TableLayout("tables/catalog", schemas.CATALOG, ["code"])
PRICES = TableLayout(
    "tables/prices",
    schemas.PRICE_RECORDS,
    ["commodity_code", "price_date"],
    by_month("price_date"),
)
SUPPLEMENTARY_PRICES = replace(PRICES, name="tables/supplementary_prices")
PRICE_POINTS = TableLayout("tables/price_points", schemas.PRICE_POINTS)
INDICATORS = TableLayout(
    "tables/price_indicators",
    {
        "commodity_code": "string",
        "latest_date": "date",
        **dict.fromkeys(
            ("latest_price", "return_pct", "moving_avg", "volatility_pct"), "double"
        ),
        "recent_prices": "array<struct<price_date date, price_value double, ingested_at timestamp>>",
    },
    ["commodity_code"],
    by_hash("commodity_code", buckets=16),
)
BALANCES = TableLayout(
    "tables/balances",
    select_fields(
        schemas.BALANCE_REPORTS,
        "commodity_code",
        "period",
        "date",
        *BALANCE_MEASURES,
        "reported_at",
        "report_id",
    ),
    ["commodity_code", "date"],
    by_month("date"),
)

# Pipelines and refineries.

_ASSET_WEEK_SCHEMA = {
    "asset_type": "string",
    "asset_id": "string",
    "snapshot_date": "date",
}
_ASSET_STATUS_SCHEMA = {**_ASSET_WEEK_SCHEMA, "report_id": "bigint", "status": "string"}
_SUMMARY_TOTALS_SCHEMA = {
    "disrupted_pipelines": "bigint",
    "operational_pipelines": "bigint",
    "total_refinery_offline_bpd": "double",
    "operating_refineries": "bigint",
}

PIPES = TableLayout(
    "tables/pipes", {**schemas.PIPE_SNAPSHOTS, "first_seen": "date"}, ["pipeline_id"]
)
REFINERIES = TableLayout(
    "tables/refineries",
    {**schemas.REFINERY_SNAPSHOTS, "first_seen": "date"},
    ["refinery_id"],
)
UNKNOWN_STATUSES = TableLayout(
    "tables/unknown_statuses", _ASSET_STATUS_SCHEMA, ["asset_type", "report_id"]
)
SUMMARY_HISTORY = TableLayout(
    "tables/infrastructure_summary",
    {"commodity": "string", "computed_at": "timestamp", **_SUMMARY_TOTALS_SCHEMA},
    ["commodity", "computed_at"],
)
WEEKLY_SUMMARY = TableLayout(
    "tables/weekly_infrastructure_summary",
    {"snapshot_date": "date", "commodity": "string", **_SUMMARY_TOTALS_SCHEMA},
    ["snapshot_date"],
    by_month("snapshot_date"),
)
ALERTS = TableLayout(
    "tables/disruption_alerts",
    {
        **_ASSET_WEEK_SCHEMA,
        "alert": "string",
        "status": "string",
        "previous_status": "string",
        "is_withdrawn": "boolean",
    },
    list(_ASSET_WEEK_SCHEMA),
    by_month("snapshot_date"),
)

# Signals and their LLM-generated narratives.

SIGNALS = TableLayout(
    "tables/signals",
    {
        "signal_id": "string",
        **select_fields(
            schemas.SIGNAL_DRAFTS, "commodity_code", "generated_at", *SCORES
        ),
        **select_fields(
            schemas.SIGNAL_DRAFTS, "signal_rating", "ai_analysis", "confidence_score"
        ),
        "data_sources": "string",
    },
    ["signal_id"],
    by_utc_month("generated_at"),
)
REQUEST_SIGNALS = TableLayout(
    "tables/request_signals",
    {
        "request_id": "bigint",
        **dict.fromkeys(("signal_id", "commodity_code", "commodity_name"), "string"),
        **select_fields(
            schemas.SIGNAL_DRAFTS, "generated_at", *SCORES, "signal_rating"
        ),
    },
    ["request_id"],
    by_utc_month("generated_at"),
)
# Model call metadata stored with each response.
MODEL_CALL_SCHEMA = {
    **select_fields(schemas.MODEL_RESPONSES, "model"),
    "input_tokens": "bigint",
    "output_tokens": "bigint",
    "stop_reason": "string",
    **select_fields(schemas.MODEL_RESPONSES, "error", "attempt", "responded_at"),
}
_PROMPT_RESPONSE_SCHEMA = {
    "prompt": "string",
    "ai_analysis": "string",
    **MODEL_CALL_SCHEMA,
}

NARRATED_DRAFTS = TableLayout(
    "tables/narrated_drafts",
    {**schemas.SIGNAL_DRAFTS, **MODEL_CALL_SCHEMA},
    ["draft_id"],
)
OUTLOOKS = TableLayout(
    "tables/outlooks",
    {
        **select_fields(
            schemas.SIGNAL_DRAFTS,
            "draft_id",
            "commodity_code",
            "generated_at",
            "signal_rating",
        ),
        **_PROMPT_RESPONSE_SCHEMA,
    },
    ["draft_id"],
)
REQUEST_NARRATIVES = TableLayout(
    "tables/request_narratives",
    {
        **select_fields(
            schemas.MARKET_INPUTS, "request_id", "commodity_code", "requested_at"
        ),
        **select_fields(schemas.SIGNAL_DRAFTS, "composite_score", "signal_rating"),
        **_PROMPT_RESPONSE_SCHEMA,
    },
    ["request_id"],
)
REPLIES = TableLayout(
    "tables/conversation_replies",
    {"conv_id": "bigint", "reply": "string", **MODEL_CALL_SCHEMA},
    ["conv_id"],
)
ANSWERS = TableLayout(
    "tables/answers",
    {
        **select_fields(schemas.MODEL_RESPONSES, "response_id", "request_id", "model"),
        "content": "string",
        "input_tokens": "bigint",
        "output_tokens": "bigint",
        "stop_reason": "string",
    },
    ["response_id"],
)
MATCHES = TableLayout(
    "tables/narrative_matches",
    {
        "response_id": "bigint",
        **select_fields(
            schemas.MARKET_INPUTS, "request_id", "commodity_code", "requested_at"
        ),
        **select_fields(schemas.MODEL_RESPONSES, "responded_at", "attempt"),
        "ai_analysis": "string",
    },
    ["response_id"],
    by_utc_month("responded_at"),
)

# Validated inputs and feed health metrics.

ACCEPTED_PAYLOADS = TableLayout(
    "tables/accepted_payloads",
    schemas.PAYLOADS,
    ["payload_id"],
    by_utc_month("fetched_at"),
)
ACCEPTED_REQUESTS = TableLayout(
    "tables/accepted_requests",
    schemas.MARKET_INPUTS,
    ["request_id"],
    by_utc_month("requested_at"),
)
FEED_HEALTH = TableLayout(
    "tables/feed_health",
    {
        "feed": "string",
        "hour_start": "timestamp",
        "payloads": "bigint",
        "failed_payloads": "bigint",
        "failure_share": "double",
        "last_good_at": "timestamp",
    },
    ["feed", "hour_start"],
    by_utc_month("hour_start"),
)

# Rejected inputs, partitioned by arrival month. Price records have no ID, so their rejects are keyed on all columns.

_REJECTED_PRICE_SCHEMA = {
    **schemas.PRICE_RECORDS,
    "broken_line": "string",
    **_REASON_SCHEMA,
}

REJECTED_PRICES = TableLayout(
    "quarantine/prices",
    _REJECTED_PRICE_SCHEMA,
    list(_REJECTED_PRICE_SCHEMA),
    by_utc_month("ingested_at"),
)
REJECTED_BALANCES = TableLayout(
    "quarantine/balances",
    {**schemas.BALANCE_REPORTS, **_REASON_SCHEMA},
    ["report_id"],
    by_utc_month("reported_at"),
)
REJECTED_REQUESTS = TableLayout(
    "quarantine/requests",
    {**schemas.MARKET_INPUTS, **_REASON_SCHEMA},
    ["request_id"],
    by_utc_month("requested_at"),
)
REJECTED_DRAFTS = TableLayout(
    "quarantine/drafts",
    {**schemas.SIGNAL_DRAFTS, "field": "string", **_REASON_SCHEMA},
    ["draft_id"],
    by_utc_month("generated_at"),
)
REJECTED_RECORDS = TableLayout(
    "quarantine/records",
    {**schemas.INBOUND_RECORDS, **_REASON_SCHEMA, "bad_label": "string"},
    ["record_id"],
    by_utc_month("received_at"),
)
FAILED_CALLS = TableLayout(
    "quarantine/calls",
    {**schemas.MODEL_RESPONSES, **_REASON_SCHEMA},
    ["response_id"],
    by_utc_month("responded_at"),
)
PAYLOAD_ERRORS = TableLayout(
    "quarantine/payload_errors",
    {
        "payload_id": "bigint",
        "position": "int",
        **select_fields(schemas.PAYLOADS, "feed", "series_id", "fetched_at"),
        **_REASON_SCHEMA,
        "detail": "string",
    },
    ["feed", "payload_id", "position"],
    by_utc_month("fetched_at"),
)
DEAD_LETTERS = TableLayout(
    "quarantine/dead_letters",
    {
        "origin": "string",
        "input_id": "bigint",
        "arrived_at": "timestamp",
        **_REASON_SCHEMA,
        "payload": f"struct<{to_ddl(schemas.PAYLOADS)}>",
        "request": f"struct<{to_ddl(schemas.MARKET_INPUTS)}>",
    },
    ["origin", "input_id"],
    by_utc_month("arrived_at"),
)

# Streaming state persisted between micro-batches.

SUMMARY_STATE = TableLayout(
    "state/weekly_assets",
    {
        **_ASSET_STATUS_SCHEMA,
        "is_disrupted": "boolean",
        "commodity": "string",
        "capacity_offline_bpd": "double",
    },
    list(_ASSET_WEEK_SCHEMA),
    by_month("snapshot_date"),
)
ALERT_STATE = TableLayout(
    "state/weekly_statuses",
    {**_ASSET_STATUS_SCHEMA, "is_disrupted": "boolean"},
    list(_ASSET_WEEK_SCHEMA),
    by_month("snapshot_date"),
)
REPORTED_MONTHS = TableLayout(
    "state/reported_months",
    {"asset_type": "string", "asset_id": "string", "months": "array<date>"},
    ["asset_type", "asset_id"],
)
PAYLOAD_OUTCOMES = TableLayout(
    "state/payload_outcomes",
    {
        **select_fields(schemas.PAYLOADS, "payload_id", "feed", "fetched_at"),
        "failed": "boolean",
    },
    ["payload_id"],
    by_utc_month("fetched_at"),
)
# Requests and responses are buffered in one state table; request rows have a null response_id.
EXCHANGES = TableLayout(
    "state/requests_and_answers",
    {**MATCHES.columns, "happened_at": "timestamp"},
    ["request_id", "response_id"],
    by_utc_month("happened_at"),
)

ALL_LAYOUTS = tuple(
    value for value in dict(globals()).values() if isinstance(value, TableLayout)
)

"""Declared schemas for the input tables. Schemas are never inferred from the data."""

from collections.abc import Mapping

from sparkspread.domain import BALANCE_MEASURES, COMPONENTS, SCORES

# Ordered mapping of column names to Spark SQL types.
Schema = Mapping[str, str]

CATALOG: Schema = {
    "commodity_id": "string",
    "code": "string",
    "name": "string",
    "energy_type": "string",
    "current_price": "double",
    "unit": "string",
    "eia_series_id": "string",
    "fred_series_id": "string",
    "updated_at": "timestamp",
}

PRICE_RECORDS: Schema = {
    "commodity_code": "string",
    "commodity_name": "string",
    "price_date": "date",
    "price_value": "double",
    "source": "string",
    "ingested_at": "timestamp",
}

PRICE_POINTS: Schema = {
    "series_id": "string",
    "commodity_code": "string",
    "source": "string",
    "frequency": "string",
    "price_date": "date",
    "price_value": "double",
    "volume": "double",
    "added_at": "timestamp",
}

PAYLOADS: Schema = {
    "payload_id": "bigint",
    "feed": "string",
    "series_id": "string",
    "frequency": "string",
    "fetched_at": "timestamp",
    "body": "string",
}

BALANCE_REPORTS: Schema = {
    "report_id": "bigint",
    "commodity_code": "string",
    "period": "string",
    "date": "date",
    **dict.fromkeys(BALANCE_MEASURES, "double"),
    "reported_at": "timestamp",
}

PIPE_SNAPSHOTS: Schema = {
    "report_id": "bigint",
    "snapshot_date": "date",
    "pipeline_id": "string",
    "name": "string",
    "commodity": "string",
    "origin": "string",
    "destination": "string",
    "capacity_bpd": "double",
    "current_flow_bpd": "double",
    "status": "string",
    "length_miles": "double",
    "countries_crossed": "array<string>",
    "received_at": "timestamp",
}

REFINERY_SNAPSHOTS: Schema = {
    "report_id": "bigint",
    "snapshot_date": "date",
    "refinery_id": "string",
    "name": "string",
    "region": "string",
    "country": "string",
    "capacity_bpd": "double",
    "utilization_pct": "double",
    "status": "string",
    "crude_type": "string",
    "throughput_bpd": "double",
    "received_at": "timestamp",
}

MARKET_INPUTS: Schema = {
    "request_id": "bigint",
    "commodity_code": "string",
    "requested_at": "timestamp",
    "utilization_pct": "double",
    "inventory_days": "double",
    "return_30d": "double",
    "volatility": "double",
    "geopolitical_risk": "double",
    "opec_compliance": "double",
    "month": "int",
    "is_driving_season": "boolean",
    "is_heating_season": "boolean",
    **dict.fromkeys(COMPONENTS, "double"),
    "context": "string",
}

RUN_REQUESTS: Schema = {
    "run_id": "bigint",
    "requested_at": "timestamp",
    "commodity_codes": "array<string>",
    "utilization_pct": "string",
    "inventory_days": "string",
}

SIGNAL_DRAFTS: Schema = {
    "draft_id": "bigint",
    "commodity_code": "string",
    "generated_at": "timestamp",
    "status": "string",
    **dict.fromkeys(SCORES, "double"),
    "signal_rating": "string",
    "ai_analysis": "string",
    "confidence_score": "double",
    "data_sources": "array<string>",
}

MODEL_RESPONSES: Schema = {
    "response_id": "bigint",
    "request_id": "bigint",
    "attempt": "int",
    "model": "string",
    "responded_at": "timestamp",
    "body": "string",
    "error": "string",
}

INBOUND_RECORDS: Schema = {
    "record_id": "bigint",
    "kind": "string",
    "received_at": "timestamp",
    "body": "string",
}

CONVERSATIONS: Schema = {
    "conv_id": "bigint",
    "turn": "bigint",
    "role": "string",
    "text": "string",
}

INPUT_TABLES: Mapping[str, Schema] = {
    "energy_commodities": CATALOG,
    "price_series": PRICE_RECORDS,
    "price_points": PRICE_POINTS,
    "provider_payloads": PAYLOADS,
    "supplementary_payloads": PAYLOADS,
    "supply_demand_balance": BALANCE_REPORTS,
    "pipe_snapshots": PIPE_SNAPSHOTS,
    "refinery_snapshots": REFINERY_SNAPSHOTS,
    "market_inputs": MARKET_INPUTS,
    "run_requests": RUN_REQUESTS,
    "signal_drafts": SIGNAL_DRAFTS,
    "model_responses": MODEL_RESPONSES,
    "inbound_records": INBOUND_RECORDS,
    "conversations": CONVERSATIONS,
}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to the DDL string that Spark's readers accept."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def select_fields(schema: Schema, *names: str) -> Schema:
    """Return a schema with only the named columns, in the given order."""
    return {name: schema[name] for name in names}

"""Builders for individual input rows. All test data is synthetic."""

import json
from datetime import date

from tests.support import utc


def commodity(code: str, **overrides) -> dict:
    record = {
        "commodity_id": f"ID_{code}",
        "code": code,
        "name": code.title(),
        "eia_series_id": f"S.{code}",
    }
    return {**record, "updated_at": utc("2025-01-01"), **overrides}


def price(
    code: str,
    day: str | None,
    value: float | None,
    seen: str = "2025-11-01",
    **overrides,
) -> dict:
    record = {
        "commodity_code": code,
        "price_date": day and date.fromisoformat(day),
        "price_value": value,
    }
    return {**record, "source": "EIA", "ingested_at": utc(seen), **overrides}


def spot_payload(
    payload_id: int, code: str, fetched_ts: str, prices: dict, **overrides
) -> dict:
    body = {
        "response": {
            "data": [{"period": day, "value": value} for day, value in prices.items()]
        }
    }
    record = {
        "payload_id": payload_id,
        "feed": "eia_spot",
        "series_id": f"S.{code}",
        "fetched_at": utc(fetched_ts),
    }
    return {**record, "body": json.dumps(body), **overrides}


def balance(
    report_id: int,
    code: str,
    day: str | None,
    reported_ts: str = "2025-11-01",
    **measures,
) -> dict:
    record = {
        "report_id": report_id,
        "commodity_code": code,
        "date": day and date.fromisoformat(day),
    }
    return {**record, "reported_at": utc(reported_ts), **measures}


def pipe(
    report_id: int,
    pipeline_id: str,
    snapshot_week: str,
    status: str | None,
    **overrides,
) -> dict:
    record = {
        "report_id": report_id,
        "pipeline_id": pipeline_id,
        "snapshot_date": date.fromisoformat(snapshot_week),
    }
    return {
        **record,
        "status": status,
        "commodity": "Crude Oil",
        "received_at": utc(snapshot_week),
        **overrides,
    }


def refinery(
    report_id: int,
    refinery_id: str,
    snapshot_week: str,
    status: str | None,
    **overrides,
) -> dict:
    record = {
        "report_id": report_id,
        "refinery_id": refinery_id,
        "snapshot_date": date.fromisoformat(snapshot_week),
    }
    return {**record, "status": status, "received_at": utc(snapshot_week), **overrides}


def scoring_request(
    request_id: int, code: str = "WTI", at: str = "2025-10-01", **inputs
) -> dict:
    return {
        "request_id": request_id,
        "commodity_code": code,
        "requested_at": utc(at),
        **inputs,
    }


def draft(
    draft_id: int,
    code: str | None,
    status: str,
    at: str = "2025-10-01T07:00",
    **overrides,
) -> dict:
    return {
        "draft_id": draft_id,
        "commodity_code": code,
        "status": status,
        "generated_at": utc(at),
        **overrides,
    }


def inbound_record(
    record_id: int, kind: str, received_ts: str = "2025-10-01", **fields
) -> dict:
    return {
        "record_id": record_id,
        "kind": kind,
        "received_at": utc(received_ts),
        "body": json.dumps(fields),
    }

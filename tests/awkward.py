"""Generators for small input tables dominated by edge cases: ties, nulls, NaN, duplicates and one skewed key.

All data, including the malformed JSON and the chat turns, is synthetic.
"""

import json
import math
import random
from datetime import date, timedelta

from sparkspread import domain
from tests.support import utc

_CODES = [
    "WTI",
    "BRENT",
    "HH",
    "RBOB",
    "HO",
    "TWIN",
    "FLAT",
    "DIPS",
    "SHORT",
    "STALE",
    "UNPRICED",
    "URANIUM",
    "Öl 🛢",
]
_REQUESTED_CODES = [*_CODES, "WTI", "WTI", "WTI", "WTI", "wti", " HH", "", "STRAY"]
_EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -math.inf, 0.0, -1.0]
_EDGE_CASE_VALUES = [
    None,
    "",
    "NA",
    "NaN",
    "1,204.5",
    "1e999",
    "12d",
    "0x10",
    ".",
    True,
    [1],
    {"a": 1},
    "1e1",
    "+.5",
    0,
    -3.5,
]
_MALFORMED_BODIES = [
    None,
    "",
    " \n\t",
    "<html>busy</html>",
    "null",
    "12",
    '"text"',
    '[{"response": {}}]',
    "{'response': {}}",
    '{"response": {"data": [',
    '{"response": {}} trailing',
    '{"response": {}}}',
    '{"a": 1}{"b": 2}',
]
_EDGE_CASE_STRINGS = [
    None,
    "",
    "plain",
    'say "x", \\ it\'s\nnext\tline',
    "在庫 📈",
    "📈" * 4_001,
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate the rows of every input table, in arbitrary order."""
    rng = _RandomDataGenerator(seed)
    tables = {
        "price_series": _prices(rng),
        "price_points": _generate_price_points(rng),
        "provider_payloads": _generate_payloads(rng),
        "supply_demand_balance": _generate_balances(rng),
        "pipe_snapshots": _generate_pipes(rng),
        "refinery_snapshots": _generate_refineries(rng),
        "market_inputs": (requests := _generate_scoring_requests(rng)),
        "run_requests": _generate_runs(rng),
        "signal_drafts": _generate_drafts(rng),
        "model_responses": _generate_responses(rng, requests),
        "inbound_records": _generate_inbound_records(rng),
        "conversations": _generate_conversation_turns(rng),
    }
    for rows in tables.values():
        rows += rng.choices(rows, k=len(rows) // 8)
        rng.shuffle(rows)
    return {"energy_commodities": _generate_catalog(), **tables}


class _RandomDataGenerator(random.Random):
    def mostly(self, typical_value, edge_cases, edge_case_rate=0.2):
        return (
            self.choice(edge_cases) if self.random() < edge_case_rate else typical_value
        )

    def number(self, *typical_values):
        return self.mostly(float(self.choice(typical_values)), _EDGE_CASE_NUMBERS)

    def moment(self, start: str, days: int):
        """Return a random timestamp, biased toward day and hour boundaries and likely to produce ties."""
        seconds = self.choice(
            [0, 0, 0.000001, 59.5, 1_800, 3_599.999999, 3_600, 9_000, 86_399.999999]
        )
        return utc(start) + timedelta(days=self.randrange(days), seconds=seconds)

    def body(self, fields: dict):
        sampled_fields = {
            name: value for name, value in fields.items() if self.random() > 0.08
        }
        text = json.dumps(
            sampled_fields,
            ensure_ascii=self.random() < 0.5,
            indent=self.choice([None, 1]),
        )
        return self.mostly(text, _MALFORMED_BODIES)

    def numbered(self, id_column: str, rows: list[dict]):
        return [
            {id_column: row_id, **row}
            for row_id, row in zip(self.sample(range(-5, 99_999), len(rows)), rows)
        ]


def _generate_catalog():
    series_ids = {code: f"S.{code}" for code in _CODES} | {
        "TWIN": "S.WTI",
        "URANIUM": "",
        "STALE": None,
    }
    energy_types = {
        "HH": "Natural Gas",
        "RBOB": "Gasoline",
        "HO": "Heating Oil",
        "SHORT": None,
        "URANIUM": "Nuclear",
    }
    return [
        {
            "commodity_id": f"ID_{code}",
            "code": code,
            "name": None if code == "TWIN" else f"Grade {code}",
            "energy_type": energy_types.get(code, "Crude Oil"),
            "current_price": math.nan if code == "UNPRICED" else 1.0,
            "unit": {"DIPS": None, "WTI": "USD/barrel"}.get(code, "USD/unit"),
            "eia_series_id": series_ids[code],
            "fred_series_id": {"WTI": "S.WTI", "BRENT": "S.BRENT"}.get(code),
            "updated_at": utc("2025-10-03"),
        }
        for code in _CODES
    ]


def _prices(rng):
    day_offsets = {
        "SHORT": range(241, 242),
        "STALE": range(0, 230),
        "UNPRICED": range(0),
        "STRAY": range(200, 250),
    }
    rows = []
    for code in [*_CODES, "STRAY", "wti"]:
        base_price = 60.0
        for offset in day_offsets.get(code, range(252)):
            base_price = max(5.0, base_price * (1 + rng.gauss(0, 0.02)))
            if code not in ("WTI", "SHORT") and rng.random() < 0.12:
                continue
            day = date(2025, 3, 1) + timedelta(days=offset)
            for _ in range(rng.randint(2, 8) if code == "WTI" else rng.randint(1, 2)):
                price = {"FLAT": 2.675, "DIPS": float(rng.randint(-2, 6))}.get(
                    code, round(base_price, 2)
                )
                edge_case_prices = (
                    _EDGE_CASE_NUMBERS[:4]
                    if code == "FLAT"
                    else [*_EDGE_CASE_NUMBERS, price + 0.125, price + 1]
                )
                rows.append(
                    {
                        "commodity_code": code,
                        "commodity_name": rng.choice([None, "", "a", "B", "é"]),
                        "price_date": rng.mostly(day, [None], 0.02),
                        "price_value": rng.mostly(
                            price, edge_case_prices, 0.2 if code == "WTI" else 0.03
                        ),
                        "source": rng.mostly(
                            "EIA", ["FRED", "AlphaVantage", "eia"], 0.3
                        ),
                        "ingested_at": rng.moment(str(day), 1)
                        + timedelta(days=rng.mostly(1, [-2, 0, 40])),
                    }
                )
    return rows


def _generate_price_points(rng):
    return [
        {
            "series_id": rng.mostly(f"P{rng.randrange(4)}", [f"LONE{index}"], 0.05),
            "commodity_code": rng.choice(["WTI", "HH"]),
            "source": rng.choice(["EIA", "FRED"]),
            "frequency": rng.mostly("daily", ["Daily", "weekly"]),
            "price_date": rng.mostly(date(2025, 10, rng.randint(1, 20)), [None]),
            "price_value": rng.number(70, 70.5, 71),
            "volume": rng.number(0, 10, 25),
            "added_at": rng.moment("2025-10-21", 1),
        }
        for index in range(400)
    ]


def _generate_payloads(rng):
    edge_case_periods = [
        None,
        "",
        "2025-02-30",
        "2025-10",
        "2025-1-5",
        "10/01/2025",
        "2025-10-01 ",
        "0000-01-01",
        20251001,
    ]

    def generate_element():
        day = date(2025, 10, 25) + timedelta(days=rng.randrange(20))
        fields = {
            "period": rng.mostly(str(day), edge_case_periods),
            "value": rng.mostly(rng.choice([61.5, "62.25", 63]), _EDGE_CASE_VALUES),
            "units": {"per": "barrel"},
        }
        return rng.mostly(
            {name: value for name, value in fields.items() if rng.random() > 0.05},
            [None, 7, "x"],
            0.05,
        )

    def generate_payload():
        elements = rng.mostly(
            [generate_element() for _ in range(rng.randrange(5))],
            [None, {}, "none"],
            0.08,
        )
        response = {
            "data": elements,
            "error": rng.mostly(None, ["", 'bad "start"', " "], 0.25),
        }
        return {
            "feed": rng.choice(
                [
                    "eia_spot",
                    "eia_spot",
                    "eia_petroleum",
                    "eia_summary",
                    "fred",
                    "fred",
                    "Fred",
                ]
            ),
            "series_id": rng.choice(
                ["S.WTI", "S.WTI", "S.BRENT", "S.UNPRICED", "s.wti", ""]
            ),
            "frequency": rng.choice([None, "daily"]),
            "fetched_at": rng.moment(
                rng.choice(["2025-09-22", "2025-10-13", "2025-10-27", "2025-11-01"]), 2
            ),
            "body": rng.body(
                {
                    "response": rng.mostly(response, ["down", []], 0.05),
                    "observations": elements,
                }
            ),
        }

    return rng.numbered("payload_id", [generate_payload() for _ in range(500)])


def _generate_balances(rng):
    rows = []
    for code, n_weeks in {"WTI": 370, "HH": 90, "TWIN": 30, "STRAY": 3}.items():
        for week in rng.choices(range(n_weeks), k=2 * n_weeks):
            day = date(2025, 11, 7) - timedelta(
                weeks=week, days=rng.mostly(0, [1], 0.1)
            )
            measures = {
                name: rng.number(1.125, 2.5, 86, 96) for name in domain.BALANCE_MEASURES
            }
            measures["consumption_mbd"] = rng.number(10)
            measures["inventory_mmbl"] = rng.number(
                150, 199.6, 200, 250.5, 300, 500, 700
            )
            time_fields = {
                "date": rng.mostly(day, [None], 0.03),
                "reported_at": rng.moment("2025-09-30", 2),
            }
            rows.append(
                {
                    "commodity_code": code,
                    "period": rng.choice([None, "week"]),
                    **time_fields,
                    **measures,
                }
            )
    return rng.numbered("report_id", rows)


def _generate_snapshot(rng, statuses):
    return {
        "snapshot_date": date(2025, 8, 11) + timedelta(weeks=rng.randrange(12)),
        "name": rng.choice(_EDGE_CASE_STRINGS[:5]),
        "capacity_bpd": rng.number(1_000, 2_001, 590_000),
        "status": rng.mostly(
            rng.choice([statuses[0], *statuses]),
            [None, "shutdown", "Idle", "Force Majeure"],
            0.1,
        ),
        "received_at": rng.moment("2025-09-30", 2),
    }


def _generate_pipes(rng):
    hubs = [*"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "a", "Ö", "～", "📍"]
    rows = [
        {
            **_generate_snapshot(rng, domain.PIPE_STATUSES),
            "pipeline_id": f"X{rng.randrange(110)}",
            "commodity": rng.mostly(
                rng.choice(["Crude Oil", "Natural Gas"]),
                [None, "", "crude oil", "Unknown"],
                0.1,
            ),
            "origin": rng.mostly(rng.choice(hubs), [None, "", "A", "A"]),
            "destination": rng.mostly(rng.choice(hubs), [None, "", "A"], 0.1),
            "current_flow_bpd": rng.number(500.5, 1_500, 500_000),
            "length_miles": rng.number(0.1, 0.2, 10, 300),
            "countries_crossed": rng.mostly(
                rng.choices(["Ula", "ula", "Vor", "", " ", None], k=3), [None, []]
            ),
        }
        for _ in range(1_100)
    ]
    return rng.numbered("report_id", rows)


def _generate_refineries(rng):
    rows = [
        {
            **_generate_snapshot(rng, domain.REFINERY_STATUSES),
            "refinery_id": f"X{rng.randrange(40)}",
            "region": rng.choice([None, "Unknown", "All", "Coast"]),
            "country": rng.choice([None, "", "All", "Ula", "Wex"]),
            "utilization_pct": rng.number(50, 90.05, 104),
            "crude_type": rng.choice([None, "Light"]),
            "throughput_bpd": rng.number(900, 2_500),
        }
        for _ in range(400)
    ]
    return rng.numbered("report_id", rows)


def _generate_scoring_requests(rng):
    rows = [
        {
            "commodity_code": rng.choice(_REQUESTED_CODES),
            "requested_at": rng.moment("2025-02-20", 280),
            "utilization_pct": rng.number(
                74.9, 75, 85, 85.1, 90, 90.1, 95, 95.1, 100, 100.1
            ),
            "inventory_days": rng.number(24.9, 25, 34.9, 35, 60, 60.1, 365, 365.1),
            "return_30d": rng.number(-15.1, -15, -5.1, -5, 0.1, 5, 5.1, 15, 15.1),
            "volatility": rng.number(19.9, 20, 50, 50.1),
            "geopolitical_risk": rng.number(50, 50.1, 75, 75.1),
            "opec_compliance": rng.number(69.9, 70, 90, 90.1),
            "month": rng.choice([None, 8, 9, 11, 12, 13]),
            "is_driving_season": rng.choice([None, True, False]),
            "is_heating_season": rng.choice([None, True, False]),
            **{
                name: rng.mostly(None, [rng.number(-200, -0.4, 0.1, 62.5, 63.5, 1e7)])
                for name in domain.COMPONENTS
            },
            "context": rng.choice(
                [None, "", "{}", "{ }", '{"note": "100% %s 📈"}', "x" * 9_000]
            ),
        }
        for _ in range(600)
    ]
    return rng.numbered("request_id", rows)


def _generate_runs(rng):
    edge_case_inputs = [
        "",
        " ",
        "NaN",
        " -inf",
        "+Infinity",
        "28d",
        "61,5",
        "1e999",
        "-0",
        ".5",
        "5.",
        "1_0",
        "9.6e1",
        "92\n",
        "366",
    ]
    rows = [
        {
            "requested_at": rng.moment("2025-02-20", 300),
            "commodity_codes": rng.mostly(
                rng.choices([*_REQUESTED_CODES, None], k=4), [None, []]
            ),
            "utilization_pct": rng.mostly(
                rng.choice([None, "74", "75", " 90 ", "+95", "95.1", "100"]),
                edge_case_inputs,
                0.3,
            ),
            "inventory_days": rng.mostly(
                rng.choice([None, "0", "25", "60", "61", "365"]), edge_case_inputs, 0.3
            ),
        }
        for _ in range(200)
    ]
    return rng.numbered("run_id", rows)


def _generate_drafts(rng):
    edge_case_scores = [*_EDGE_CASE_NUMBERS, 1_000.0, 1_000.5, -1_000.5]
    rows = [
        {
            "commodity_code": rng.choice([*_REQUESTED_CODES, None]),
            "generated_at": rng.moment(
                rng.choice(["2025-02-27", "2025-03-08", "2025-10-31"]), 3
            ),
            "status": rng.mostly(
                rng.choice(["analyzed", "analyzed", "submitted"]),
                [None, "error", "Analyzed"],
                0.1,
            ),
            **{
                name: rng.mostly(rng.choice([40.0, 62.5, 63.5]), edge_case_scores, 0.08)
                for name in domain.SCORES
            },
            "signal_rating": rng.mostly(rng.choice(domain.RATINGS), [None, "buy"]),
            "ai_analysis": rng.choice(_EDGE_CASE_STRINGS),
            "confidence_score": rng.number(0.25, 1, 1, 1.01),
            "data_sources": rng.choice([None, [], ["EIA", None, "EIA"], ['é "📈"']]),
        }
        for _ in range(600)
    ]
    return rng.numbered("draft_id", rows)


def _generate_responses(rng, requests):
    def generate_response(request):
        blocks = [
            rng.mostly({"text": rng.choice(_EDGE_CASE_STRINGS)}, [{}, None])
            for _ in range(rng.randrange(4))
        ]
        fields = {
            "output": {
                "message": {
                    "content": rng.mostly(blocks, [None]),
                    "stopReason": rng.choice([None, "inner"]),
                }
            },
            "usage": {
                "inputTokens": rng.choice([None, 12, 3_000_000_000]),
                "outputTokens": rng.choice([None, 4]),
            },
            "stopReason": rng.choice([None, "", "end_turn"]),
        }
        return {
            "request_id": rng.mostly(request["request_id"], [-99], 0.05),
            "attempt": rng.randint(1, 3),
            "model": rng.choice(["small", "Small"]),
            "responded_at": request["requested_at"]
            + timedelta(seconds=rng.choice([-0.000001, 0, 5, 600, 600.000001])),
            "body": rng.body(fields),
            "error": rng.mostly(None, ["", "throttled"], 0.1),
        }

    return rng.numbered(
        "response_id",
        [generate_response(request) for request in rng.choices(requests, k=400)],
    )


def _generate_inbound_records(rng):
    def sample_text(*typical_values):
        return rng.mostly(
            rng.choice(typical_values), [None, "", " two  words ", "_edge_"], 0.3
        )

    def sample_number(*typical_values):
        return rng.mostly(rng.choice(typical_values), _EDGE_CASE_VALUES, 0.05)

    def sample_label(labels):
        return rng.mostly(rng.choice(labels), [None, "", labels[0].lower()])

    def generate_record():
        kind = rng.mostly(
            rng.choice(["commodity", "balance", "pipe", "refinery", "signal"]),
            ["Pipe", ""],
            0.04,
        )
        fields = {
            **{
                name: sample_text("", "", "GIVEN")
                for name in ("commodity_id", "balance_id", "pipeline_id", "refinery_id")
            },
            **{
                name: sample_text("Far North")
                for name in (
                    "name",
                    "region",
                    "origin",
                    "country",
                    "unit",
                    "period",
                    "date",
                )
            },
            **{
                name: sample_number(0, 10, "2.5", 199.6, -1)
                for name in domain.BALANCE_MEASURES
            },
            **{
                name: sample_number(0, 1_000, "500.5")
                for name in ("capacity_bpd", "current_flow_bpd", "throughput_bpd")
            },
            **{
                name: sample_number(0, 20, "62.5", 120.1)
                for name in (*domain.SCORES, "confidence_score", "current_price")
            },
            "signal_id": sample_text("", "GIVEN"),
            "code": sample_text(*_CODES, "NEW1", "NEW2"),
            "commodity_code": sample_text("WTI"),
            "energy_type": sample_label(domain.ENERGY_TYPES),
            "status": sample_label(
                domain.PIPE_STATUSES if kind == "pipe" else domain.REFINERY_STATUSES
            ),
            "signal_rating": sample_label(domain.RATINGS),
            "countries_crossed": rng.choice([None, [], ["Ula", "Ula", ""]]),
            "generated_at": sample_text(
                "2025-03-09T02:30:00",
                "2025-02-30T00:00:00",
                "2025-03-01",
                "2025-03-01 07:00:00",
            ),
        }
        return {
            "kind": kind,
            "received_at": rng.moment("2025-10-01", 3),
            "body": rng.body(fields),
        }

    return rng.numbered("record_id", [generate_record() for _ in range(700)])


def _generate_conversation_turns(rng):
    return [
        {
            "conv_id": rng.mostly(rng.randrange(60), [0], 0.33),
            "turn": rng.mostly(rng.randrange(3), [None], 0.1),
            "role": rng.mostly(
                rng.choice(["user", "assistant", "system"]), [None, "System", ""]
            ),
            "text": rng.choice(_EDGE_CASE_STRINGS),
        }
        for _ in range(300)
    ]

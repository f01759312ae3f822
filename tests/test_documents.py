"""Tests for JSON object parsing and validation. All bodies, including malformed ones, are synthetic."""

import json
import random

from sparkspread.operators.feeds import find_payload_errors, parse_spot_points
from sparkspread.sources.documents import with_document
from tests.rows import spot_payload
from tests.support import records, values

VALID_ELEMENT = '{"period": "2025-10-01", "value": 70}'
VALID_BODY = f'{{"response": {{"data": [{VALID_ELEMENT}]}}}}'


def decode(spark, bodies) -> dict:
    df = spark.createDataFrame([(body,) for body in bodies], "body string")
    return {
        row["body"]: row["document"]
        for row in records(with_document(df, "name string, sizes array<bigint>"))
    }


def test_valid_objects_parse_with_null_for_schema_mismatches(spark):
    expected = {
        " {}\n": {"name": None, "sizes": None},
        '{"name": "\\u00e9\\n", "sizes": [1, null], "extra": {"flaw": []}}': {
            "name": "é\n",
            "sizes": [1, None],
        },
        '{"name": "old", "name": "new"}': {"name": "new", "sizes": None},
        '{"sizes": {"a": 1}, "name": 7}': {"name": "7", "sizes": None},
        '{"sizes": [1, "many", 3], "name": "kept"}': {
            "name": "kept",
            "sizes": [1, None, 3],
        },
    }
    assert decode(spark, expected) == expected


def test_malformed_or_non_object_json_parses_to_null(spark):
    valid_body = '{"name": "a", "other": {"b": [1]}, "sizes": [1]}'
    truncated = [valid_body[:end] for end in range(len(valid_body))]
    with_trailing_data = [valid_body + suffix for suffix in ("}", "]", ",", " x", "{}")]
    non_standard = [
        "{'name': 'a'}",
        '{name: "a"}',
        '{"other": NaN}',
        '{"other": 01}',
        '{"name": "a",}',
        '{"b": "\n"}',
    ]
    non_objects = [None, "null", "1", '""', "[]", f"[{valid_body}]"]
    bodies = [*truncated, *with_trailing_data, *non_standard, *non_objects]
    assert decode(spark, bodies) == dict.fromkeys(bodies)


def test_validation_matches_strict_parser_on_fuzzed_bodies(spark):
    def is_object(body: str) -> bool:
        try:
            return isinstance(json.loads(body, parse_constant=int), dict)
        except ValueError:
            return False

    rng = random.Random(3)
    valid_bodies = [
        "{}",
        '{"name": "a \\"b\\": c", "sizes": [1, 2], "other": [{"x": null}, -1.5e3, true]}',
        '{"sizes": [1, "many", {"a": 1, "a": 2}], "name": {"x": 1}, "name": [], "_seal": 1}',
    ]
    fragments = [*'{}[],:" \\\n0-.e', "null", "NaN", "<html>502"]
    fragments += ["}]}", '"x":1', '{"a":1', '],"items":[{}', ',{"_seal":""}]}']
    bodies = set()
    for body in rng.choices(valid_bodies, k=6_000):
        offset = rng.choice(
            [
                0,
                len(body),
                len(body),
                rng.randrange(len(body)),
                rng.randrange(len(body)),
            ]
        )
        inserted = "".join(rng.choices(fragments, k=rng.randrange(4)))
        bodies.add(body[:offset] + inserted + body[offset + rng.randrange(2) :])
    validity_by_body = {
        body: document is not None for body, document in decode(spark, bodies).items()
    }
    assert validity_by_body == {body: is_object(body) for body in bodies}
    assert 100 < sum(validity_by_body.values()) < len(bodies) / 2


def parse_bodies(table, bodies) -> list[tuple]:
    """Return the parsed prices and error reasons for each body."""
    rows = (
        spot_payload(payload_id, "A", "2025-10-02", {}, body=body)
        for payload_id, body in enumerate(bodies)
    )
    payloads = table("provider_payloads", *rows)
    results = {
        "price_value": parse_spot_points(payloads),
        "reason": find_payload_errors(payloads),
    }
    collected = [
        values(result, "payload_id", column) for column, result in results.items()
    ]
    return [
        tuple([value for key, value in rows if key == n] for rows in collected)
        for n in range(len(bodies))
    ]


def test_body_with_trailing_data_is_rejected(table):
    bodies = [
        VALID_BODY + suffix for suffix in (',"x":1', "}]}", "}]} <html>502", '},{"a":1')
    ]
    assert parse_bodies(table, bodies) == [([], ["not_json"])] * 4


def test_only_invalid_element_is_rejected_when_body_has_duplicate_keys(table):
    bad_elements = ('"oops"', json.dumps(VALID_ELEMENT), f"[{VALID_ELEMENT}]")
    bodies = [
        f'{{"id": 1, "id": 2, "response": {{"data": [{VALID_ELEMENT}, {bad}]}}}}'
        for bad in bad_elements
    ]
    assert parse_bodies(table, bodies) == [([70.0], ["bad_period"])] * 3


def test_only_non_empty_error_field_fails_payload(table):
    empty = ("null", '""', "{ }", "[]", "false", "0")
    non_empty = ('"down"', '"false"', '"{}"', '{"code": 5}', "true", "503")
    bodies = [
        VALID_BODY.replace('"data"', f'"error": {error}, "data"')
        for error in empty + non_empty
    ]
    assert parse_bodies(table, bodies) == [([70.0], [])] * len(empty) + [
        ([], ["provider_error"])
    ] * len(non_empty)

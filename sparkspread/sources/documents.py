"""Strict JSON parsing against a declared schema."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

NOT_JSON = "not_json"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flaw",
}
_STRING_TAIL_PATTERN = r'(?:[^"\\]++|\\.)*+"'


def with_document(df: DataFrame, fields_ddl: str) -> DataFrame:
    """Parse the JSON object in `body` into a `document` struct with the fields in `fields_ddl`.

    The struct is null unless the body is exactly one complete JSON object. Undeclared fields are
    ignored, and a type mismatch nulls only that value. A body that matches the schema is parsed once.
    The parser cannot distinguish malformed JSON from a type mismatch, so any other body gets a
    syntax-only check and is then parsed one nesting level at a time.
    """
    is_object = F.isnotnull(_parse_complete_object("_seal string"))
    fallback_parse = F.when(
        is_object,
        _coerce_to_type(_mark_string_values("body"), StructType.fromDDL(fields_ddl)),
    )
    strict_parse = _parse_complete_object(
        f"_seal string, {fields_ddl}", dropping="_seal"
    )
    return with_columns_evaluated_once(
        df, {"document": F.coalesce(strict_parse, fallback_parse)}
    )


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add new columns that are expensive to compute, evaluating each once per row.

    The optimizer inlines a regular column's expression into every filter that references it.
    It cannot do that with a generator's output.
    """
    return df.select(
        "*",
        F.inline(
            F.array(F.struct(*(expr.alias(name) for name, expr in columns.items())))
        ),
    )


def is_json_string(path: str) -> Column:
    """Check whether `body` has a JSON string at a path such as '$.a.b'. Parsed as strings, "false" and false are equal."""
    return F.get_json_object(_mark_string_values("body"), path).startswith(" ")


def _parse_complete_object(fields_ddl: str, dropping: str | None = None) -> Column:
    """Parse `body` as a struct, or return null unless it is a single JSON object matching the declared types.

    The JSON parser stops after the first value, so the body is wrapped in an array between two sentinels,
    which must be the only other elements. They hold the body's own hash, so the body cannot forge them.
    """
    schema = f"items array<struct<{fields_ddl}>>, flaw string"

    def parse_with_sentinels(sentinel: Column) -> Column:
        parts = (
            F.lit('{"items":[{"_seal":"'),
            sentinel,
            F.lit('"},'),
            "body",
            F.lit(',{"_seal":"'),
            sentinel,
            F.lit('"}]}'),
        )
        return _evaluate_once(
            F.from_json(F.concat(*parts), schema, _STRICT_JSON_OPTIONS),
            lambda parsed: unwrap(parsed, sentinel),
        )

    def unwrap(parsed: Column, sentinel: Column) -> Column:
        before, body, after = (F.get(parsed["items"], index) for index in range(3))
        sentinels_match = (
            (F.size(parsed["items"]) == 3)
            & (before["_seal"] == sentinel)
            & (after["_seal"] == sentinel)
        )
        return F.when(
            F.isnull(parsed["flaw"]) & sentinels_match,
            body.dropFields(dropping) if dropping else body,
        )

    return _evaluate_once(F.md5("body"), parse_with_sentinels)


def _mark_string_values(json_column: str) -> Column:
    """Prefix each string value in valid JSON with a space, so that a value's first character identifies its type."""
    trimmed = F.ltrim(json_column, F.lit(" \t\r\n"))
    return F.regexp_replace(
        trimmed,
        rf'("{_STRING_TAIL_PATTERN}\s*:)|(")({_STRING_TAIL_PATTERN})',
        "$1$2 $3",
    )


def _coerce_to_type(marked_json: Column, dtype: DataType) -> Column:
    """Recursively coerce JSON with marked string values to `dtype`, nulling values that do not match."""
    if isinstance(dtype, StructType):
        raw_values = F.from_json(
            marked_json, ", ".join(f"`{name}` string" for name in dtype.names)
        )
        fields = _evaluate_once(
            raw_values,
            lambda raw: F.struct(
                *(_coerce_to_type(raw[f.name], f.dataType).alias(f.name) for f in dtype)
            ),
        )
        return F.when(marked_json.startswith("{"), fields)
    if isinstance(dtype, MapType):
        raw_values = F.from_json(marked_json, "map<string, string>")
        return F.when(
            marked_json.startswith("{"),
            F.transform_values(
                raw_values, lambda _, raw: _coerce_to_type(raw, dtype.valueType)
            ),
        )
    if isinstance(dtype, ArrayType):
        raw_values = F.from_json(marked_json, "array<string>")
        return F.when(
            marked_json.startswith("["),
            F.transform(
                raw_values, lambda raw: _coerce_to_type(raw, dtype.elementType)
            ),
        )
    text = F.regexp_replace(marked_json, "^ ", "")
    return text if isinstance(dtype, StringType) else text.try_cast(dtype)


def _evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `expr`, evaluating `expr` once regardless of how often `func` references it."""
    return F.transform(F.array(expr), func)[0]

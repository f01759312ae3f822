"""Parsing and validation of loosely typed JSON records, using one declared model per record kind."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkspread import domain
from sparkspread.functions.columns import is_in, map_lookup, fill_null
from sparkspread.functions.numeric import finite_or_null, parse_decimal
from sparkspread.sources.documents import NOT_JSON, with_document
from sparkspread.sources.schemas import Schema, to_ddl


@dataclass(frozen=True)
class RecordModel:
    """The fields of one record kind, with defaults for missing or null values."""

    kind: str
    texts: Mapping[str, str]
    numbers: Mapping[str, float]
    lists: Sequence[str] = ()
    label_field: str | None = None
    labels: Sequence[str] = ()

    def sent_fields(self) -> Schema:
        """Return the raw input schema. Numbers are parsed as strings because producers may quote them."""
        return {
            **dict.fromkeys([*self.texts, *self.numbers], "string"),
            **dict.fromkeys(self.lists, "array<string>"),
        }


def _empty_string_defaults(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "")


COMMODITY = RecordModel(
    "commodity",
    texts={
        **_empty_string_defaults("commodity_id", "code", "name", "eia_series_id"),
        "energy_type": domain.CRUDE_OIL,
        "unit": domain.DEFAULT_UNIT,
    },
    numbers={"current_price": 0.0},
    label_field="energy_type",
    labels=domain.ENERGY_TYPES,
)
BALANCE = RecordModel(
    "balance",
    texts=_empty_string_defaults("balance_id", "commodity_code", "period", "date"),
    numbers=dict.fromkeys(domain.BALANCE_MEASURES, 0.0),
)
PIPE = RecordModel(
    "pipe",
    texts={
        **_empty_string_defaults(
            "pipeline_id", "name", "commodity", "origin", "destination"
        ),
        "status": domain.PIPE_RUNNING,
    },
    numbers=dict.fromkeys(("capacity_bpd", "current_flow_bpd", "length_miles"), 0.0),
    lists=("countries_crossed",),
    label_field="status",
    labels=domain.PIPE_STATUSES,
)
REFINERY = RecordModel(
    "refinery",
    texts={
        **_empty_string_defaults(
            "refinery_id", "name", "region", "country", "crude_type"
        ),
        "status": domain.REFINERY_RUNNING,
    },
    numbers=dict.fromkeys(("capacity_bpd", "utilization_pct", "throughput_bpd"), 0.0),
    label_field="status",
    labels=domain.REFINERY_STATUSES,
)
SIGNAL = RecordModel(
    "signal",
    texts={
        **_empty_string_defaults(
            "signal_id", "commodity_code", "generated_at", "ai_analysis"
        ),
        "signal_rating": domain.NEUTRAL_RATING,
    },
    numbers={
        **dict.fromkeys(domain.SCORES, domain.NEUTRAL_SCORE),
        "confidence_score": 0.0,
    },
    label_field="signal_rating",
    labels=domain.RATINGS,
)
MODELS = (COMMODITY, BALANCE, PIPE, REFINERY, SIGNAL)


def validate_records(
    records: DataFrame, models: Sequence[RecordModel] = MODELS
) -> DataFrame:
    """Add the parsed `document`, the first applicable rejection `reason`, and any `bad_label`.

    The reasons, in order, are 'unknown_kind', 'not_json', 'bad_label' (not an allowed label)
    and 'bad_number' (a numeric field that is neither null nor a finite decimal).
    """
    fields = {
        name: data_type
        for model in models
        for name, data_type in model.sent_fields().items()
    }
    bad_label = map_lookup(
        "kind", {model.kind: _invalid_label(model) for model in models}
    )
    raw_numbers = map_lookup(
        "kind",
        {
            model.kind: F.array(*map(_document_field_path, model.numbers))
            for model in models
        },
    )
    reason = (
        F.when(~is_in("kind", [model.kind for model in models]), "unknown_kind")
        .when(F.isnull("document"), NOT_JSON)
        .when(F.isnotnull("bad_label"), "bad_label")
        .when(
            F.exists(
                raw_numbers,
                lambda raw: raw.isNotNull()
                & finite_or_null(parse_decimal(raw)).isNull(),
            ),
            "bad_number",
        )
    )
    return (
        with_document(records, to_ddl(fields))
        .withColumn("bad_label", bad_label)
        .withColumn("reason", reason)
    )


def validate_records_of_kind(records: DataFrame, model: RecordModel) -> DataFrame:
    """Filter records to the model's kind and validate them."""
    return validate_records(records.filter(F.col("kind") == model.kind), [model])


def get_accepted_records(validated_df: DataFrame, model: RecordModel) -> DataFrame:
    """Return one typed row per valid record of the model's kind, with defaults applied."""
    return (
        validated_df.filter(F.isnull("reason") & (F.col("kind") == model.kind))
        .select(
            "record_id",
            "received_at",
            *(
                fill_null(_document_field_path(name), default).alias(name)
                for name, default in model.texts.items()
            ),
            *(
                fill_null(
                    F.col(_document_field_path(name)).try_cast("double"), default
                ).alias(name)
                for name, default in model.numbers.items()
            ),
            *(
                F.coalesce(_document_field_path(name), F.array()).alias(name)
                for name in model.lists
            ),
        )
        .distinct()
    )


def get_rejected_records(validated_df: DataFrame) -> DataFrame:
    """Return the invalid records with their original columns, so they can be corrected and resubmitted."""
    return validated_df.filter("reason IS NOT NULL").drop("document")


def _document_field_path(field: str) -> str:
    return f"document.{field}"


def _invalid_label(model: RecordModel) -> Column:
    if model.label_field is None:
        return F.lit(None).cast("string")
    label = F.col(_document_field_path(model.label_field))
    return F.when(~label.isin(*model.labels), label)

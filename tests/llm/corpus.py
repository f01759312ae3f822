"""Builders for small test corpora. All text, including the insults, is synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sparkspread.llm.tables import SCHEMAS

INSULTS = ("numbskull", "dolt", "nitwit")

# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMN_NAMES = (
    "text_hash score label draw fingerprint first component_id n_rows words start size length position block chunk "
    "tokens host digest payload uri sentences lowered rank floor group n_words spans count _salt"
).split()

_SYLLABLES = ("an", "er", "th", "on", "re", "in", "st", "ou", "lé", "ü", "ka", "mi")


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )
    return " ".join(
        word + rng.choice(["", "", "", "", "", "", ",", "."]) for word in words
    ).capitalize()


def edge_case_documents(first_id: int) -> list[tuple]:
    """Return (doc_id, text) rows covering null, empty, blank and very long texts, null IDs and a duplicate row."""
    texts = [None, "", " \t\n", "one", "📈 İß", generate_text(-1, 60_000)]
    duplicate_row = (first_id + len(texts), generate_text(-2, 40))
    return [
        *enumerate(texts, first_id),
        duplicate_row,
        duplicate_row,
        (None, generate_text(-3, 30)),
        (None, generate_text(-4, 30)),
    ]


def to_arrow_table(name: str, rows: Iterable[Sequence]) -> pa.Table:
    """Convert rows to an Arrow table with the named corpus schema, filling missing trailing columns with null."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def create_corpus_df(
    spark: SparkSession, name: str, rows: Iterable[Sequence] = ()
) -> DataFrame:
    """Create a corpus DataFrame with three partitions and an extra column for each of CONFLICTING_COLUMN_NAMES."""
    extra_columns = dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra"))
    return (
        spark.createDataFrame(to_arrow_table(name, rows))
        .repartition(3)
        .withColumns(extra_columns)
    )


def write_corpus(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write every corpus table to `folder` as Parquet. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            to_arrow_table(name, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)

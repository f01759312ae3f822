"""Helpers for passing text to Python workers through Arrow UDFs and for hashing words."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type


def encode_utf8(text: Column | str) -> Column:
    """Cast text to binary, with null as empty bytes. Unlike strings, bytes reach Python even if they are invalid UTF-8."""
    return F.coalesce(text, F.lit("")).cast("binary")


def map_texts(
    func: Callable[[bytes], object], text: Column | str, return_type: pa.DataType
) -> Column:
    """Apply a function to the bytes of each full text, in Arrow batches."""

    def map_batch(texts: pa.Array) -> pa.Array:
        return pa.array([func(value.as_py()) for value in texts], return_type)

    return F.arrow_udf(map_batch, from_arrow_type(return_type))(encode_utf8(text))


def hash_words(words: Sequence[str]) -> np.ndarray:
    """Return an unsigned 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))

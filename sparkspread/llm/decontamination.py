"""Find benchmark passages in training documents by winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003).

A window is `window_words` consecutive words of a benchmark item, or the whole item if it is shorter.
Both sides hash their k-grams and select the minimum of each sliding run of hashes. A run spans no
more words than a window, so wherever a window occurs, both sides select the same k-gram from it.
After a join on these fingerprints, each candidate is extended to its full window and verified word
for word, and overlapping windows are merged into spans. There are no false negatives, and hash
collisions cannot cause false positives.

Full texts are not shuffled to find spans. A bitmap of benchmark fingerprints filters out most
non-matches in the scan task, and each candidate carries only a short excerpt of surrounding words.

Only built-in Spark functions are used. Words are runs of ASCII letters, digits and non-ASCII
characters, with A to Z lowercased. A null text has no words. Rows that share an item_id count as one
item; an item with a null ID still matches words but is not listed. Other columns are ignored.
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkspread.functions.columns import case_when
from sparkspread.llm.joins import (
    DOCUMENT_KEY,
    broadcast_if_small,
    select_keyed_texts,
    exclude_documents,
)
from sparkspread.operators.hot_keys import skew_join
from sparkspread.sinks.scratch import Checkpoint

_SEPARATORS = "".join(chr(code) for code in range(128) if not chr(code).isalnum())
# Supported k-gram sizes, each double the previous one. Each reach uses the largest size that fits.
_GRAM_SIZES = (1, 2, 4)
# Number of 64-bit cells. Caps the bitmap size regardless of benchmark size.
_BITMAP_CELLS = 1 << 19


def measure_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    threshold_percent: int = 5,
) -> DataFrame:
    """Return doc_id, text_hash, n_words, n_hit, the matched `item_ids` and `contaminated` for each row.

    A document is contaminated if benchmark windows cover at least one word and at least
    `threshold_percent` percent of its words. Duplicate rows are preserved.
    """
    hits = (
        find_overlap_spans(docs, benchmark, window_words)
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.sum("span_words").alias("n_hit"),
            F.flatten(F.collect_set("item_ids")).alias("item_ids"),
        )
    )
    # List each character: Java regex matches such a class by table lookup, which is much faster than ranges.
    separator_pattern = (
        "[" + "".join(rf"\x{ord(character):02X}" for character in _SEPARATORS) + "]"
    )
    n_words = F.size(
        F.array_remove(F.split(F.coalesce("text", F.lit("")), separator_pattern), "")
    ).cast("long")
    return (
        skew_join(
            select_keyed_texts(docs).select(*DOCUMENT_KEY, n_words.alias("n_words")),
            hits,
            DOCUMENT_KEY,
        )
        .fillna({"n_hit": 0})
        .withColumn(
            "item_ids",
            F.sort_array(F.array_distinct(F.coalesce("item_ids", F.array()))),
        )
        .withColumn("contaminated", _is_contaminated(threshold_percent))
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    threshold_percent: int = 5,
) -> DataFrame:
    """Drop the rows that `measure_contamination` would flag, preserving all columns."""
    spans = find_overlap_spans(docs, benchmark, window_words)
    hits = spans.groupBy(*DOCUMENT_KEY, "n_words").agg(
        F.sum("span_words").alias("n_hit")
    )
    flagged = hits.filter(_is_contaminated(threshold_percent))
    return exclude_documents(docs, Checkpoint(flagged.select(*DOCUMENT_KEY)).rows)


def find_overlap_spans(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 13
) -> DataFrame:
    """Return maximal spans covered by windows: first_word (0-based), span_words, item_ids and the text's n_words."""
    windows = Checkpoint(_build_benchmark_windows(benchmark, window_words)).rows
    reaches = sorted(
        row.reach for row in windows.select("reach").distinct().collect()
    ) or [window_words]
    anchors = broadcast_if_small(
        windows.select("fingerprint", "offset", "length").distinct(), F.lit(40)
    )
    phrases = broadcast_if_small(
        windows.select("phrase", "item_id").distinct(), F.octet_length("phrase") + 40
    )

    prefix_length = F.least("position", F.lit(window_words - 1))
    excerpts = _prefilter_by_bitmap(winnow_fingerprints(docs, reaches), windows).select(
        *DOCUMENT_KEY,
        "fingerprint",
        "position",
        F.size("words").alias("n_words"),
        prefix_length.alias("lead"),
        F.slice(
            "words", F.col("position") - prefix_length + 1, prefix_length + window_words
        ).alias("words"),
    )
    candidates = (
        skew_join(excerpts, anchors, ["fingerprint"], "inner")
        .filter("lead >= offset")
        .withColumns(
            {
                "first_word": F.expr("position - offset"),
                "phrase": _extract_phrase(F.expr("lead - offset")),
            }
        )
    )
    return _merge_overlapping_spans(skew_join(candidates, phrases, ["phrase"], "inner"))


def winnow_fingerprints(docs: DataFrame, reaches: Sequence[int]) -> DataFrame:
    """Return the `fingerprint` and `position` of the k-grams selected by winnowing.

    Each reach is a guarantee threshold: any run of that many words contains a selected k-gram.
    Every row also references its text's full `words` array, so slice or drop it before any shuffle.
    """
    schemes = [
        F.struct(
            _gram_count(reach).alias("run_length"),
            _select_gram_hashes(reach).alias("grams"),
        )
        for reach in map(F.lit, reaches)
    ]
    runs = (
        select_keyed_texts(docs)
        .select(*DOCUMENT_KEY, _tokenize("text").alias("words"))
        .transform(_with_gram_hashes)
        .select(*DOCUMENT_KEY, "words", F.inline(F.array(*schemes)))
        .withColumn("start", F.explode(_window_starts("grams", F.col("run_length"))))
    )
    # The sliding minimum can change only if the outgoing or incoming hash is no greater than the rest.
    boundary_min = F.least(
        F.get("grams", F.col("start") - 1),
        F.get("grams", F.col("start") + F.col("run_length") - 1),
    )
    overlap_min = F.array_min(_slice_gram_window(F.col("run_length") - 1))
    return (
        runs.filter(
            (F.col("start") == 0)
            | (F.col("run_length") == 1)
            | (boundary_min <= overlap_min)
        )
        .withColumn("fingerprint", F.array_min(_slice_gram_window(F.col("run_length"))))
        .select(
            *DOCUMENT_KEY,
            "words",
            "fingerprint",
            (F.col("start") + _fingerprint_offset()).alias("position"),
        )
    )


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each window's `phrase` and `length`, and the `fingerprint` and `offset` from its first `reach` words.

    The reach of a short item is rounded down to a power of two, so documents need only a few
    fingerprint sets regardless of the number of distinct item lengths.
    """
    length = F.least(F.size("words"), F.lit(window_words))
    rounded = F.greatest(
        F.lit(1),
        *(
            F.when(length >= 1 << bit, 1 << bit)
            for bit in range(window_words.bit_length())
        ),
    )
    return (
        benchmark.select("item_id", _tokenize("text").alias("words"))
        .withColumns(
            {
                "length": length,
                "reach": F.when(length == window_words, length).otherwise(rounded),
            }
        )
        .transform(_with_gram_hashes)
        .withColumns(
            {
                "run_length": _gram_count(F.col("reach")),
                "grams": _select_gram_hashes(F.col("reach")),
            }
        )
        .withColumn(
            "start", F.explode(_window_starts("words", F.greatest("length", F.lit(1))))
        )
        .withColumn("fingerprint", F.array_min(_slice_gram_window(F.col("run_length"))))
        .withColumns(
            {"offset": _fingerprint_offset(), "phrase": _extract_phrase(F.col("start"))}
        )
        .select("item_id", "phrase", "length", "reach", "fingerprint", "offset")
    )


def _prefilter_by_bitmap(fingerprints: DataFrame, windows: DataFrame) -> DataFrame:
    """Filter by a bitmap of the windows' fingerprints, keeping all matches and a few false positives."""
    cell = F.pmod(F.shiftright("fingerprint", 6), F.lit(_BITMAP_CELLS))
    mask = F.expr("shiftleft(1L, int(fingerprint & 63))")
    bitmap = windows.groupBy(cell.alias("cell")).agg(F.bit_or(mask).alias("bits"))
    return (
        fingerprints.withColumn("cell", cell)
        .join(F.broadcast(bitmap), "cell")
        .filter(mask.bitwiseAND(F.col("bits")) != 0)
    )


def _merge_overlapping_spans(matches: DataFrame) -> DataFrame:
    doc_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("first_word")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        matches.groupBy(*DOCUMENT_KEY, "n_words", "first_word")
        .agg(
            F.expr("first_word + max(length)").alias("end"),
            F.sort_array(F.collect_set("item_id")).alias("items"),
        )
        .withColumn("follows_gap", F.col("first_word") > prev_max_end)
        .withColumn("span", F.count_if("follows_gap").over(doc_window))
        .groupBy(*DOCUMENT_KEY, "n_words", "span")
        .agg(
            F.min("first_word").alias("first_word"),
            (F.max("end") - F.min("first_word")).alias("span_words"),
            F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias(
                "item_ids"
            ),
        )
        .drop("span")
    )


def _is_contaminated(threshold_percent: int) -> Column:
    return (F.col("n_hit") > 0) & (
        100 * F.col("n_hit") >= threshold_percent * F.col("n_words").cast("long")
    )


def _tokenize(text_col: str) -> Column:
    translation = (
        string.ascii_uppercase + _SEPARATORS,
        string.ascii_lowercase + " " * len(_SEPARATORS),
    )
    return F.array_remove(
        F.split(F.translate(F.coalesce(text_col, F.lit("")), *translation), " "), ""
    )


def _extract_phrase(first_word: Column) -> Column:
    return F.array_join(F.slice("words", first_word + 1, F.col("length")), " ")


def _window_starts(array_col: str, length: Column) -> Column:
    """Return the start index of every sliding window of `length` elements, or null if the array is too short."""
    return F.when(
        F.size(array_col) >= length, F.sequence(F.lit(0), F.size(array_col) - length)
    )


def _with_gram_hashes(texts: DataFrame) -> DataFrame:
    """Add `grams_<k>`, the hash of each k-gram of `words`. Words are hashed once, then combined by shift and XOR."""
    texts = texts.withColumn(
        "grams_1", F.transform("words", lambda word: F.xxhash64(word))
    )
    for k in _GRAM_SIZES[:-1]:
        count = F.greatest(F.size(f"grams_{k}") - k, F.lit(0))
        halves = (F.slice(f"grams_{k}", start, count) for start in (1, 1 + k))
        combined = F.zip_with(
            *halves, lambda left, right: left.bitwiseXOR(F.shiftleft(right, k))
        )
        texts = texts.withColumn(f"grams_{2 * k}", combined)
    return texts


def _select_gram_hashes(reach: Column) -> Column:
    return case_when((reach >= k, F.col(f"grams_{k}")) for k in reversed(_GRAM_SIZES))


def _gram_count(reach: Column) -> Column:
    """Return the number of k-grams in `reach` words."""
    return case_when((reach >= k, reach - k + 1) for k in reversed(_GRAM_SIZES))


def _slice_gram_window(length: Column) -> Column:
    return F.slice("grams", F.col("start") + 1, length)


def _fingerprint_offset() -> Column:
    """Return the fingerprint's 0-based offset within its run, using the first occurrence on ties."""
    return (
        F.array_position(_slice_gram_window(F.col("run_length")), F.col("fingerprint"))
        - 1
    ).cast("int")

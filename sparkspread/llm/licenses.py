"""Detect document licenses by sentence matching (German, Manabe and Inoue, ASE 2010).

Each text is split into sentences. Those containing a legal keyword are normalised and mapped to the
identifier of a known license sentence, or to 'unknown'. The sequence of identifiers is then matched
against ordered rules, so a license with a missing, moved or added clause is not mistaken for the
standard one. The sentence patterns and rules are defined in `license_rules`.

The scan is a single pass of built-in Spark functions over whole texts, with no shuffle. A null or
empty text has no sentences. Duplicate rows are preserved, and other columns are ignored.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkspread.llm.license_rules import (
    CATEGORIES,
    GRANT_PATTERN,
    LEGAL_KEYWORDS,
    LICENSES,
    RULES,
    SENTENCE_PATTERNS,
)

# A sentence ends at terminal punctuation (except in 'v. 2.0'), a colon at the end of a line, or a line without words.
_SENTENCE_END_PATTERN = r"[.!?](?<!\bv\.)\s+|:[ \t\r]*\n|\n[^\p{L}\p{N}\n]*\n"

_NORMALISATIONS = (
    ("licenc", "licens"),
    ("©", " copyright "),
    (r"[^\p{L}\p{N}.]+|(?<!\d)\.|\.(?!\d)", " "),
    (r"(\b(version|ver|v)|(?<=gpl)v?) *(?=\d)", " "),
    (r"(?<=\d)\.0\b", ""),
    (" +", " "),
)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Return each row's doc_id, its `licenses` and legal `sentences` in order of appearance, and its `category`.

    The category is that of the most restrictive license. If no license matches, it is 'public-domain'
    or 'reserved' when the text says so, 'unknown' when it has other legal sentences, and 'none' otherwise.
    """
    return (
        docs.select("doc_id", F.lower(F.coalesce("text", F.lit(""))).alias("lowered"))
        .select(
            "doc_id", _classify_legal_sentences(F.col("lowered")).alias("sentences")
        )
        .withColumn("licenses", _apply_license_rules(F.col("sentences")))
        .select(
            "doc_id",
            "licenses",
            _resolve_category(F.col("licenses"), F.col("sentences")).alias("category"),
            "sentences",
        )
    )


def _classify_legal_sentences(lowered: Column) -> Column:
    # Most texts contain no legal keyword, so skip splitting those.
    sentences = F.when(
        _has_legal_keyword(lowered), F.split(lowered, _SENTENCE_END_PATTERN)
    ).otherwise(F.array())
    return F.transform(
        F.transform(F.filter(sentences, _has_legal_keyword), _normalise_sentence),
        _classify_sentence,
    )


def _has_legal_keyword(lowered: Column) -> Column:
    """Check whether a text contains a legal keyword, allowing line breaks and comment markers between its words."""

    def contains_keyword(words: list[str]) -> Column:
        has_longest = lowered.contains(max(words, key=len))
        return (
            has_longest & lowered.rlike(r"\W+".join(words))
            if len(words) > 1
            else has_longest
        )

    return reduce(
        or_, (contains_keyword(keyword.split()) for keyword in LEGAL_KEYWORDS)
    )


def _normalise_sentence(sentence: Column) -> Column:
    """Normalise a sentence, padding both ends so that patterns can use spaces as word boundaries."""
    padded = F.concat(F.lit(" "), sentence, F.lit(" "))
    return reduce(
        lambda text, substitution: F.regexp_replace(text, *substitution),
        _NORMALISATIONS,
        padded,
    )


def _classify_sentence(sentence: Column) -> Column:
    patterns = {
        f"under-{name}": f"{GRANT_PATTERN} ({name_pattern}) "
        for name, (_, name_pattern) in LICENSES.items()
    }
    patterns |= {
        identifier: f" ({pattern}) "
        for identifier, pattern in SENTENCE_PATTERNS.items()
    }
    return F.coalesce(
        *(F.when(sentence.rlike(pattern), name) for name, pattern in patterns.items()),
        F.lit("unknown"),
    )


def _apply_license_rules(sentences: Column) -> Column:
    """Return the matched licenses. Each rule in turn replaces its <identifiers> with [license], consuming them."""
    sequence = F.concat(F.lit("<"), F.array_join(sentences, "><"), F.lit(">"))
    rewrites = F.array(
        *(
            F.lit([f"<{'><'.join(rule.sentences)}>", f"[{rule.license}]"])
            for rule in RULES
        )
    )
    rewritten = F.aggregate(
        rewrites,
        sequence,
        lambda text, rewrite: F.replace(text, rewrite[0], rewrite[1]),
    )
    licenses = F.array_distinct(F.regexp_extract_all(rewritten, F.lit(r"\[(.*?)\]"), 1))
    return F.when(F.size(sentences) > 0, licenses).otherwise(F.array())


def _resolve_category(licenses: Column, sentences: Column) -> Column:
    category_matches = (
        F.when(
            F.arrays_overlap(
                licenses,
                F.lit([name for name in LICENSES if LICENSES[name][0] == category]),
            ),
            category,
        )
        for category in reversed(CATEGORIES)
    )
    return F.coalesce(
        *category_matches,
        F.when(F.array_contains(sentences, "rights-reserved"), "reserved"),
        F.when(F.array_contains(sentences, "dedication"), "public-domain"),
        F.when(F.size(sentences) > 0, "unknown"),
        F.lit("none"),
    )

"""Queries that run each corpus operator on a full table, with the signature (spark, data_dir)."""

from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkspread.llm import recipe
from sparkspread.llm.capture_index import CaptureIndex
from sparkspread.llm.cross_entropy import cross_entropy_difference
from sparkspread.llm.decontamination import measure_contamination
from sparkspread.llm.joins import broadcast_if_small
from sparkspread.llm.licenses import scan_licenses
from sparkspread.llm.search import quantize_vector, top_inner_products
from sparkspread.llm.simhash import find_near_duplicate_groups
from sparkspread.llm.tables import read_corpus_table
from sparkspread.llm.templates import extract_main_text
from sparkspread.llm.training import Fold
from sparkspread.llm.warc import read_records, write_archives
from sparkspread.sinks.scratch import ScratchDirectory


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return _classify_documents(
        docs, recipe.quality_score(docs, labels), recipe.QUALITY_HELD_OUT
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return _classify_documents(
        docs, recipe.toxicity_score(docs, labels), recipe.TOXICITY_HELD_OUT
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing site template boilerplate."""
    extracted = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id",
        "url",
        "text",
        F.length("text").cast("long").alias("n_chars"),
        "template_chars",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count in the training mix, with its source's size and target."""
    word_counts = recipe.build_training_mix(
        read_corpus_table(spark, data_dir, "documents")
    ).words_taken()
    return word_counts.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with benchmark passages and summarize the matching items."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return measure_contamination(
        docs, benchmark, recipe.BENCHMARK_WINDOW_WORDS, recipe.CONTAMINATED_PERCENT
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest doc_id in its near-duplicate group."""
    docs = read_corpus_table(spark, data_dir, "documents")
    groups = find_near_duplicate_groups(
        docs, recipe.SHINGLE_WORDS, recipe.SIMHASH_RADIUS
    )
    return groups.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def cross_entropy_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by cross-entropy difference; lower is closer to the high-quality set, relative to the corpus."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    high_quality_ids = labels.filter(
        (F.col("quality") == 1) & ~recipe.QUALITY_HELD_OUT.holds()
    ).select("doc_id")
    return cross_entropy_difference(
        docs,
        docs.join(
            broadcast_if_small(high_quality_ids, F.lit(24)), "doc_id", "left_semi"
        ),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses each document declares and categorize them by permissiveness."""
    return scan_licenses(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.array_join("licenses", ",").alias("licenses"),
        "category",
        F.array_join("sentences", ",").alias("sentences"),
    )


def best_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbors by inner product for every 100th embedding, quantized to steps of 1/1024."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize_vector("embedding", scale=1024).alias("vector")
    )
    return top_inner_products(
        vectors,
        vectors.filter("vec_id % 100 = 0").withColumnRenamed("vec_id", "query_id"),
        k=10,
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive and index all pages, then look up each URL and return metadata for the records read back."""
    pages = read_corpus_table(spark, data_dir, "pages")
    scratch_dir = ScratchDirectory(spark, "crawl").path
    index = CaptureIndex(spark, f"{scratch_dir}/index")
    index.build(
        write_archives(
            pages, f"{scratch_dir}/archives", datetime.now(UTC), min_revisit_bytes=100
        )
    )
    return read_records(index.find_urls(pages), f"{scratch_dir}/archives").select(
        "page_id",
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def read_sql_definition(name: str) -> str:
    """Read the DuckDB SQL that defines a query's result from this module's directory."""
    return Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")


def _classify_documents(docs: DataFrame, score: Column, held_out: Fold) -> DataFrame:
    scored = docs.select(
        "doc_id", held_out.holds().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= recipe.DECISION_THRESHOLD).cast("int")
    )

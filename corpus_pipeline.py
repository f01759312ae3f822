"""Build a training mix from raw documents: filter by quality and toxicity, deduplicate, decontaminate and mix.

Each stage consumes the full output of the previous one, and all but the last preserve the input
schema. Each classifier is trained on the labelled documents in its stage's input. Null text is
treated as empty, extra columns pass through regardless of name, and empty input produces no
blocks. The near-duplicate stage also reduces exact duplicate rows to one.
"""

from pyspark.sql import DataFrame, SparkSession

from sparkspread.llm import recipe
from sparkspread.llm.decontamination import drop_contaminated
from sparkspread.llm.simhash import drop_near_duplicates
from sparkspread.llm.tables import read_corpus_table
from sparkspread.sinks.scratch import Checkpoint


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents accepted by the quality classifier, or all documents if none are labelled."""
    labels = read_corpus_table(spark, sf_dir, "labels")
    return docs.filter(recipe.quality_score(docs, labels) >= recipe.DECISION_THRESHOLD)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by the toxicity classifier. Nothing is dropped if none are labelled."""
    labels = read_corpus_table(spark, sf_dir, "labels")
    return docs.filter(recipe.toxicity_score(docs, labels) < recipe.DECISION_THRESHOLD)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest doc_id in each near-duplicate cluster."""
    return drop_near_duplicates(docs, recipe.SHINGLE_WORDS, recipe.SIMHASH_RADIUS)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated by benchmark passages."""
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return drop_contaminated(
        docs, benchmark, recipe.BENCHMARK_WINDOW_WORDS, recipe.CONTAMINATED_PERCENT
    )


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Return the training mix blocks, each with its shard, position, text and source doc_ids."""
    blocks = recipe.build_training_mix(docs).blocks
    return blocks.withColumn("doc_ids", blocks["spans"]["doc_id"])


STAGES = [
    ("quality", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_target_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, checkpointing each result to the shared directory as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_checkpoint = None
    for _, stage in STAGES:
        checkpoint = Checkpoint(stage(spark, docs, sf_dir))
        if previous_checkpoint:
            previous_checkpoint.discard()
        docs = checkpoint.rows
        previous_checkpoint = checkpoint
    return docs

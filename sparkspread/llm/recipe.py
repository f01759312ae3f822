"""Production corpus settings shared by the named queries and the pipeline."""

from pyspark.sql import Column, DataFrame

from sparkspread.llm.mixing import Mix, mix_sources
from sparkspread.llm.quality import fit_quality_network
from sparkspread.llm.toxicity import fit_toxicity_model
from sparkspread.llm.training import Fold

# Folds held out from training so that each classifier's accuracy can be evaluated on them.
QUALITY_HELD_OUT = Fold(modulus=3, remainder=1)
TOXICITY_HELD_OUT = Fold(modulus=5, remainder=0)
DECISION_THRESHOLD = 0.5

SHINGLE_WORDS = 3
SIMHASH_RADIUS = 2

BENCHMARK_WINDOW_WORDS = 13
CONTAMINATED_PERCENT = 5


def quality_score(docs: DataFrame, labels: DataFrame) -> Column:
    """Train the quality network on `docs` and return a column with the probability that `text` is high quality."""
    return fit_quality_network(docs, labels.filter(~QUALITY_HELD_OUT.holds())).score(
        "text"
    )


def toxicity_score(docs: DataFrame, labels: DataFrame) -> Column:
    """Train the toxicity model on `docs` and return a column with the probability that `text` is toxic."""
    return fit_toxicity_model(docs, labels.filter(~TOXICITY_HELD_OUT.holds())).score(
        "text"
    )


def build_training_mix(docs: DataFrame) -> Mix:
    """Build a mix 1.5 times the corpus size, cycling source weights 3, 1 and 2, with at most two epochs per source."""
    return mix_sources(docs, weights=(3, 1, 2), total_share=1.5, max_epochs=2)

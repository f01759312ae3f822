"""Signal rating analysis: input contributions, recommended actions, transitions and backtests."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkspread.domain import (
    ANALYZED,
    COMPONENT_WEIGHTS,
    NEUTRAL_RATING,
    RATING_ACTIONS,
    RATINGS,
)
from sparkspread.functions.columns import map_lookup
from sparkspread.functions.dates import month_start, utc_date
from sparkspread.functions.numeric import is_finite
from sparkspread.functions.scores import STANDARD_SCORECARD
from sparkspread.operators.point_in_time import with_price_move
from sparkspread.operators.signals import request_signals
from sparkspread.operators.timelines import Timeline

# The entry price is the latest in the week ending on the signal date; the exit uses the same rule 30 days later.
ENTRY_DAYS = (-6, 0)
EXIT_DAYS = (24, 30)


def get_current_actions(drafts: DataFrame) -> DataFrame:
    """Return each commodity's latest rating, recommended action and previous rating."""
    recency_window = Window.partitionBy("commodity_code").orderBy(
        F.desc("generated_at"), F.desc("draft_id")
    )
    # Spark applies the rank limit within each task, so even a skewed code shuffles few rows.
    latest_two = (
        _filter_rated_drafts(drafts)
        .withColumn("age", F.row_number().over(recency_window))
        .filter("age <= 2")
    )
    return (
        latest_two.withColumn(
            "previous_rating", F.lead("signal_rating").over(recency_window)
        )
        .filter("age = 1")
        .withColumn("action", map_lookup("signal_rating", RATING_ACTIONS))
        .select(
            "commodity_code",
            "generated_at",
            "signal_rating",
            "action",
            "previous_rating",
        )
    )


def build_transition_matrix(drafts: DataFrame) -> DataFrame:
    """Count transitions between consecutive ratings of the same commodity, including self-transitions."""
    order_cols = ("generated_at", "draft_id")
    return (
        Timeline.of(_filter_rated_drafts(drafts), ["commodity_code"], order_cols)
        .with_greatest_before("previous", F.struct(*order_cols, "signal_rating"))
        .rows.filter("previous IS NOT NULL")
        .groupBy(
            F.col("previous.signal_rating").alias("from_rating"),
            F.col("signal_rating").alias("to_rating"),
        )
        .agg(
            F.count("*").alias("transitions"),
            F.count_distinct("commodity_code").alias("code_count"),
        )
        .withColumn(
            "share",
            F.col("transitions")
            / F.sum("transitions").over(Window.partitionBy("from_rating")),
        )
    )


def compute_input_contributions(requests: DataFrame) -> DataFrame:
    """Compute how often and by how much each input changed the composite score, by rating.

    An input has no effect where the caller overrode its component.
    """
    effects = [
        F.when(is_finite(component), 0.0)
        .otherwise(factor.points() * COMPONENT_WEIGHTS[component])
        .alias(factor.name)
        for component, factors in STANDARD_SCORECARD.items()
        for factor in factors
    ]
    return (
        request_signals(requests.withColumn("effects", F.struct(*effects)), "effects")
        .select("signal_rating", "effects.*")
        .unpivot("signal_rating", None, "input", "effect")
        .groupBy("signal_rating", "input")
        .agg(
            F.count("*").alias("signals"),
            F.count_if(F.col("effect") > 0).alias("raised"),
            F.count_if(F.col("effect") < 0).alias("lowered"),
            F.avg("effect").alias("mean_effect"),
        )
    )


def compute_signal_outcomes(requests: DataFrame, daily_df: DataFrame) -> DataFrame:
    """Return each request's signal with its commodity's 30-day forward return (`move_pct`), where prices exist."""
    return with_price_move(
        request_signals(requests),
        utc_date("requested_at"),
        daily_df,
        ENTRY_DAYS,
        EXIT_DAYS,
    )


def backtest_signals(requests: DataFrame, daily_df: DataFrame) -> DataFrame:
    """Compute the mean forward return and the share of positive returns by month and rating."""
    return (
        compute_signal_outcomes(requests, daily_df)
        .groupBy(
            month_start(utc_date("requested_at")).alias("month_start"), "signal_rating"
        )
        .agg(
            F.count("*").alias("signals"),
            F.count("move_pct").alias("evaluated"),
            F.avg("move_pct").alias("mean_return_pct"),
            F.expr("avg(int(move_pct > 0))").alias("up_share"),
        )
    )


def _filter_rated_drafts(drafts: DataFrame) -> DataFrame:
    return (
        drafts.fillna({"signal_rating": NEUTRAL_RATING})
        .filter(
            (F.col("status") == ANALYZED)
            & F.isnotnull("commodity_code")
            & F.col("signal_rating").isin(*RATINGS)
        )
        .select("draft_id", "commodity_code", "generated_at", "signal_rating")
        .distinct()
    )

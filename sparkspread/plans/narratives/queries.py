"""LLM-related queries. Those that call a model use an offline client by default."""

from pyspark.sql import DataFrame, SparkSession
from sparkspread.narration.call_log import aggregate_monthly_usage
from sparkspread.operators.prices import build_daily_history
from sparkspread.sinks import layouts
from sparkspread.sinks.warehouse import Warehouse
from sparkspread.sources.responses import decode_responses
from sparkspread.sources.tables import read_table


def model_usage_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly calls, failures, tokens and cost for each LLM."""
    return aggregate_monthly_usage(
        decode_responses(read_table(spark, data_dir, "model_responses"))
    )

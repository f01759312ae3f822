"""Usage and cost reporting for logged LLM calls, and matching of responses to requests."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkspread.functions.dates import month_start, shift_timestamp, utc_date
from sparkspread.operators.hot_keys import skew_join
from sparkspread.sources.schemas import MODEL_RESPONSES

# US dollars per million tokens.
INPUT_TOKEN_PRICE = 0.06
OUTPUT_TOKEN_PRICE = 0.24

# Responses that take longer than this are too late to be published with the signal.
RESPONSE_TIMEOUT = timedelta(minutes=10)


def aggregate_monthly_usage(
    parsed_responses: DataFrame,
    input_price: float = INPUT_TOKEN_PRICE,
    output_price: float = OUTPUT_TOKEN_PRICE,
) -> DataFrame:
    """Aggregate calls, retries, failures, tokens and cost by month and model. Failed calls cost nothing."""
    token_columns = ("input_tokens", "output_tokens")
    calls = parsed_responses.select(
        month_start(utc_date("responded_at")).alias("month_start"),
        "model",
        "response_id",
        "request_id",
        "attempt",
        "reason",
        *(
            F.when(F.isnull("reason"), F.col(name)).otherwise(0).alias(name)
            for name in token_columns
        ),
    ).distinct()
    return (
        calls.groupBy("month_start", "model")
        .agg(
            F.count("*").alias("calls"),
            F.count_distinct("request_id").alias("requests"),
            F.count_if(F.col("attempt") > 1).alias("retries"),
            F.count("reason").alias("failed_calls"),
            *(F.sum(name).alias(name) for name in token_columns),
        )
        .withColumn(
            "cost_usd",
            (
                F.col("input_tokens") * input_price
                + F.col("output_tokens") * output_price
            )
            / 1e6,
        )
    )


def to_call_log(narratives: DataFrame) -> DataFrame:
    """Convert stored request narratives to the model_responses log schema."""
    message = F.struct(
        F.array(F.struct(F.col("ai_analysis").alias("text"))).alias("content")
    )
    body = F.struct(
        F.struct(message.alias("message")).alias("output"),
        F.expr(
            "struct(input_tokens AS inputTokens, output_tokens AS outputTokens) AS usage"
        ),
        F.col("stop_reason").alias("stopReason"),
    )
    return narratives.withColumns(
        {
            "response_id": F.col("request_id"),
            "body": F.when(F.isnull("error"), F.to_json(body)),
        }
    ).select(*MODEL_RESPONSES)


def join_responses_within_timeout(
    requests: DataFrame, responses: DataFrame
) -> DataFrame:
    """Join responses to their requests, keeping those received between the request time and its timeout."""
    within_timeout = F.col("responded_at").between(
        F.col("requested_at"), shift_timestamp("requested_at", RESPONSE_TIMEOUT)
    )
    return skew_join(responses, requests, ["request_id"], "inner").filter(
        within_timeout
    )

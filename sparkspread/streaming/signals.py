"""Streaming queries that score requests and join them to the text model's responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sparkspread.functions.dates import shift_timestamp
from sparkspread.jobs.signals import score_requests
from sparkspread.jobs.status import Counts
from sparkspread.narration.call_log import (
    RESPONSE_TIMEOUT,
    join_responses_within_timeout,
)
from sparkspread.operators.validation import stored_analysis
from sparkspread.sinks import layouts
from sparkspread.sinks.scratch import cached
from sparkspread.sinks.warehouse import Warehouse
from sparkspread.sources.responses import decode_responses
from sparkspread.streaming.runner import Lookup, start_stream

_REQUEST_COLUMNS = ("request_id", "commodity_code", "requested_at")
_ANSWER_COLUMNS = (
    "response_id",
    "request_id",
    "responded_at",
    "attempt",
    "ai_analysis",
)


def refresh_signals(
    warehouse: Warehouse, requests: DataFrame, catalog: Lookup, every: str | None = None
) -> StreamingQuery:
    """Append one signal per valid request, and store rejected requests with their rejection reason."""

    def process_batch(batch_df: DataFrame) -> Counts:
        return score_requests(warehouse, batch_df, catalog()).counts

    return start_stream(
        warehouse, "signal_refresh", requests, process_batch, every, cache_batches=False
    )


def match_narratives(
    warehouse: Warehouse,
    requests: DataFrame,
    responses: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Join requests to valid responses within the timeout and append the matches, regardless of arrival order.

    Matching events are only minutes apart, so history is read only for the months around the batch's event times.
    """
    exchanges_table = warehouse.table(layouts.EXCHANGES)

    def join_events(
        request_side_df: DataFrame, response_side_df: DataFrame
    ) -> DataFrame:
        request_events_df = request_side_df.filter("response_id IS NULL").select(
            *_REQUEST_COLUMNS
        )
        return join_responses_within_timeout(
            request_events_df,
            response_side_df.filter("response_id IS NOT NULL").select(*_ANSWER_COLUMNS),
        )

    def process_batch(batch_df: DataFrame) -> Counts:
        with cached(batch_df.distinct()) as deduped_df:
            matched_df = join_events(deduped_df, deduped_df)
            if exchanges_table.exists():
                time_bounds = F.array(
                    shift_timestamp("happened_at", -RESPONSE_TIMEOUT),
                    shift_timestamp("happened_at", RESPONSE_TIMEOUT),
                )
                history_df = exchanges_table.read_near(
                    deduped_df.select(F.explode(time_bounds).alias("happened_at"))
                )
                matched_df = matched_df.unionByName(
                    join_events(history_df, deduped_df)
                ).unionByName(join_events(deduped_df, history_df))
            return warehouse.write_together(
                arrived=lambda: exchanges_table.insert_new(deduped_df),
                written=lambda: warehouse.table(layouts.MATCHES).insert_new(matched_df),
            )

    valid_responses_df = (
        decode_responses(responses)
        .filter("reason IS NULL")
        .withColumn("ai_analysis", stored_analysis("content"))
    )
    events_df = (
        requests.select(*_REQUEST_COLUMNS)
        .unionByName(
            valid_responses_df.select(*_ANSWER_COLUMNS), allowMissingColumns=True
        )
        .withColumn("happened_at", F.coalesce("responded_at", "requested_at"))
    )
    return start_stream(
        warehouse,
        "narrative_match",
        events_df,
        process_batch,
        every,
        cache_batches=False,
    )

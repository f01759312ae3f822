"""Streaming queries for feed health monitoring and dead-letter routing of ingest and scoring inputs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sparkspread.jobs.status import Counts
from sparkspread.operators.feeds import compute_hourly_health
from sparkspread.operators.validation import screen_requests
from sparkspread.sinks import layouts
from sparkspread.sinks.warehouse import Warehouse
from sparkspread.sources.payloads import with_failure_reason
from sparkspread.sources.schemas import MARKET_INPUTS, PAYLOADS
from sparkspread.streaming.runner import Lookup, start_stream


def watch_feeds(
    warehouse: Warehouse, payloads: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain each feed's hourly failure rate. Hours are recomputed from stored outcomes, so replays are idempotent."""
    outcomes_table = warehouse.table(layouts.PAYLOAD_OUTCOMES)

    def process_batch(batch_df: DataFrame) -> Counts:
        outcomes_table.insert_new(batch_df)
        return {
            "written": warehouse.table(layouts.FEED_HEALTH).replace(
                compute_hourly_health(outcomes_table.read_near(batch_df))
            )
        }

    outcomes_df = (
        with_failure_reason(payloads)
        .withColumn("failed", F.isnotnull("failure"))
        .select(*outcomes_table.layout.columns)
    )
    return start_stream(warehouse, "feed_health", outcomes_df, process_batch, every)


def sort_inputs(
    warehouse: Warehouse,
    payloads: DataFrame,
    requests: DataFrame,
    catalog: Lookup,
    every: str | None = None,
) -> StreamingQuery:
    """Route valid payloads and requests to their accepted tables, and invalid ones intact to the dead-letter table.

    A request's first validation result is final, even if the catalog changes before a duplicate arrives.
    """
    dead_letters = warehouse.table(layouts.DEAD_LETTERS)
    accepted_payloads = warehouse.table(layouts.ACCEPTED_PAYLOADS)
    accepted_requests = warehouse.table(layouts.ACCEPTED_REQUESTS)

    def process_batch(batch_df: DataFrame) -> Counts:
        batch_payloads_df = batch_df.filter("payload IS NOT NULL").selectExpr(
            "*",
            "payload.*",
            "'ingest' AS origin",
            "payload.payload_id AS input_id",
            "payload.fetched_at AS arrived_at",
        )
        batch_requests_df = batch_df.filter("request IS NOT NULL").select(
            "request", "request.*"
        )
        screened_requests_df = screen_requests(batch_requests_df, catalog()).selectExpr(
            "*",
            "'scoring' AS origin",
            "request_id AS input_id",
            "requested_at AS arrived_at",
        )
        is_invalid = F.isnotnull("reason")
        rejected_df = accepted_requests.unseen(
            screened_requests_df.filter(is_invalid).dropDuplicates(["request_id"])
        )
        accepted_df = dead_letters.unseen(
            screened_requests_df.filter(~is_invalid).dropDuplicates(["request_id"])
        )
        dead_letters_df = batch_payloads_df.filter(is_invalid).unionByName(
            rejected_df, allowMissingColumns=True
        )
        return warehouse.write_together(
            refused=lambda: dead_letters.insert_new(dead_letters_df),
            payloads=lambda: accepted_payloads.insert_new(
                batch_payloads_df.filter(~is_invalid)
            ),
            requests=lambda: accepted_requests.insert_new(accepted_df),
        )

    payload_structs_df = with_failure_reason(payloads).select(
        F.struct(*PAYLOADS).alias("payload"), F.col("failure").alias("reason")
    )
    inputs_df = payload_structs_df.unionByName(
        requests.select(F.struct(*MARKET_INPUTS).alias("request")),
        allowMissingColumns=True,
    )
    return start_stream(warehouse, "quarantine", inputs_df, process_batch, every)

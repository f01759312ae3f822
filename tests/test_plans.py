"""Tests for the physical plan properties required to run at scale."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from sparkspread.jobs.prices import load_prices
from sparkspread.jobs.recent_prices import recent_prices
from sparkspread.operators import hot_keys
from sparkspread.operators.feeds import build_spot_price_records
from sparkspread.operators.prices import daily_prices, winning_records
from sparkspread.operators.ratings import backtest_signals, build_transition_matrix
from sparkspread.plans.registry import discover_queries
from sparkspread.sinks import layouts
from sparkspread.sources.payloads import with_failure_reason
from sparkspread.sources.tables import read_table
from tests.support import assert_matches_sql, values, write_tables

QUERIES = discover_queries()

# Simulate cluster-scale data: disable auto-broadcast and lower the threshold for skewed partitions.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def final_plan(df: DataFrame) -> str:
    df.toArrow()
    return physical_plan(df).split("\n+- == Initial Plan ==")[0]


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame written during a test, including micro-batches."""
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer, df):
        plans.append(physical_plan(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_plan)
    return plans


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_avoids_cartesian_joins_and_single_partition_sorts(
    spark, sample_dir, written_plans, name
):
    plan = "\n".join(
        [physical_plan(QUERIES[name](spark, sample_dir("sf0.001"))), *written_plans]
    )
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )
    # Spark exposes each streaming micro-batch as an RDD.
    assert ("ExistingRDD" in plan) == name.startswith("stream_")
    # Only partial aggregates (one row per task) may be shuffled to a single partition.
    assert all(
        "partial_" in child
        for child in re.findall(r"Exchange SinglePartition.*\n(.*)", plan)
    )


def test_spot_ingest_does_not_shuffle_payload_bodies(
    spark, sample_dir, configure, written_plans
):
    configure({"spark.sql.debug.maxToStringFields": "1000"})
    QUERIES["spot_price_ingest"](spark, sample_dir("sf0.01"))
    exchanges = re.findall(r"Exchange .*\n.*", "\n".join(written_plans))
    assert exchanges and not any(
        "body" in exchange_and_input for exchange_and_input in exchanges
    )


@pytest.mark.parametrize("name", ["stream_price_ingest", "stream_feed_health"])
def test_stream_decodes_payload_bodies_before_any_shuffle(
    spark, sample_dir, monkeypatch, name
):
    def check_plan(_writer, df):
        assert "body" not in df.columns
        plan = df._jdf.queryExecution().analyzed().toString()
        assert not re.search("Repartition|Rebalance|Aggregate|Deduplicate", plan)
        raise InterruptedError

    monkeypatch.setattr(DataStreamWriter, "__init__", check_plan)
    with pytest.raises(InterruptedError):
        QUERIES[name](spark, sample_dir("sf0.001"))


@pytest.mark.parametrize(
    "name",
    ["price_dashboard", "price_stats_job", "lookback_price_detail", "price_spread"],
)
def test_lookback_filter_is_pushed_down_to_scan(spark, sample_dir, configure, name):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    for scan in re.findall(
        r"FileScan.*price_series.*",
        physical_plan(QUERIES[name](spark, sample_dir("sf0.001"))),
    ):
        assert "GreaterThanOrEqual(price_date,2025-10-01)" in scan
        assert "commodity_name" not in scan


@pytest.mark.parametrize(
    "name",
    [
        "period_return",
        "rolling_volatility",
        "moving_average_crossovers",
        "monthly_price_bars",
        "price_spikes",
    ],
)
def test_indicators_add_one_shuffle_and_one_sort_after_daily_prices(
    spark, sample_dir, name
):
    plan = physical_plan(QUERIES[name](spark, sample_dir("sf0.001")))
    window_stage, _, first_stage = plan.split("Exchange")
    assert window_stage.count("Sort [") == 1
    assert "partial_max" in first_stage


@pytest.mark.parametrize(
    "name",
    ["spot_series_points", "payload_errors", "ingest_run_summary", "model_usage_cost"],
)
def test_each_body_is_decoded_once(spark, sample_dir, name):
    def count_md5_calls(df: DataFrame) -> int:
        return df._jdf.queryExecution().optimizedPlan().toString().count("md5(")

    decoded_once = with_failure_reason(
        read_table(spark, sample_dir("sf0.001"), "provider_payloads")
    )
    assert (
        count_md5_calls(QUERIES[name](spark, sample_dir("sf0.001")))
        == count_md5_calls(decoded_once)
        > 0
    )


@pytest.mark.parametrize("name", ["seasonal_price_profile"])
def test_query_branches_share_one_scan(spark, sample_dir, configure, name):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    assert (
        final_plan(QUERIES[name](spark, sample_dir("sf0.001"))).count(
            "price_series.parquet"
        )
        == 1
    )


def test_rating_transitions_read_each_draft_once_across_jobs(spark, sample_dir):
    drafts = read_table(spark, sample_dir("sf0.001"), "signal_drafts")
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    build_transition_matrix(drafts.mapInArrow(count_rows, drafts.schema)).collect()
    assert rows_read.value == drafts.count()


def test_backtest_uses_skew_join_for_hot_key(spark, sample_dir, configure):
    configure(LARGE_DATA_CONF)
    requests = spark.range(150_000, numPartitions=8).selectExpr(
        "id AS request_id",
        "if(id % 3 = 0, 'WTI', string(id % 1000)) AS commodity_code",
        "timestamp_micros(1759320000000000 + abs(xxhash64(id)) % 1000000000) AS requested_at",
    )
    daily = daily_prices(read_table(spark, sample_dir("sf0.001"), "price_series"))
    assert "skew=true" in final_plan(backtest_signals(requests, daily))


def test_large_month_partition_is_written_by_multiple_tasks(
    spark, warehouse, configure
):
    configure(LARGE_DATA_CONF)
    prices = spark.range(50_000).selectExpr(
        "string(id) AS commodity_code",
        "'' AS commodity_name",
        "double(id) AS price_value",
        "'EIA' AS source",
        "timestamp_seconds(id) AS ingested_at",
    )
    load_prices(warehouse, prices.withColumn("price_date", F.lit(date(2025, 10, 1))))
    assert len(warehouse.table(layouts.PRICES).read().inputFiles()) > 1


def make_skewed_price_revisions(spark, num_rows: int) -> DataFrame:
    """Generate records for 50 codes over two months, with a third of the rows on one hot (code, date) key."""
    return spark.range(num_rows).selectExpr(
        "if(id % 3 = 0, 'WTI', string(id % 50)) AS commodity_code",
        "nullif(string(id % 7), '0') AS commodity_name",
        "date_add('2025-09-20', if(id % 3 = 0, 0, int(id % 41))) AS price_date",
        "double(1 + id % 11) AS price_value",
        "'EIA' AS source",
        "timestamp_seconds(id % 13) AS ingested_at",
    )


def test_large_load_sorts_once_in_partitions_sized_by_row_count(
    spark, warehouse, written_plans, monkeypatch
):
    monkeypatch.setattr(hot_keys, "ROWS_PER_TASK", 200)
    records = make_skewed_price_revisions(spark, 6_000)
    price_table = warehouse.table(layouts.PRICES)
    load_prices(warehouse, records.filter("commodity_code != 'WTI'"))
    (plan,) = (plan for plan in written_plans if "partial_min" in plan)
    write_stage, scan_stage = plan.split("Exchange")
    assert (write_stage.count("Sort ["), scan_stage.count("Sort [")) == (1, 0)
    assert int(re.search(r"(\d+)\), REPARTITION_BY_NUM", scan_stage)[1]) >= 4_000 / 200
    assert load_prices(warehouse, records).counts == {"refused": 0, "written": 1}
    assert values(price_table.read()) == values(winning_records(records))


def test_only_skewed_keys_are_preaggregated_before_shuffle(spark, monkeypatch):
    monkeypatch.setattr(hot_keys, "ROWS_PER_TASK", 200)
    df = hot_keys.preaggregate_skewed_keys(
        make_skewed_price_revisions(spark, 6_000),
        ["commodity_code", "price_date"],
        winning_records,
    )
    assert df.count() == 4_001


def test_recent_prices_are_sorted_in_partitions_sized_by_row_count(
    spark, warehouse, written_plans, monkeypatch
):
    load_prices(warehouse, make_skewed_price_revisions(spark, 6_000))
    monkeypatch.setattr(hot_keys, "ROWS_PER_TASK", 200)
    recent = recent_prices(warehouse, date(2025, 10, 25))
    *_, scan_stage = written_plans[-1].split("Exchange")
    assert "REPARTITION_BY_NUM" in scan_stage and "Sort [" not in scan_stage
    date_ranges = recent.groupBy("commodity_code").agg(
        F.min("price_date"), F.max("price_date"), F.count("*")
    )
    assert set(values(date_ranges.drop("commodity_code"))) == {
        (date(2025, 9, 20), date(2025, 9, 20), 1),
        (date(2025, 9, 25), date(2025, 10, 30), 36),
    }


def test_top_movers_shuffles_large_history_once_into_partitions_sized_by_row_count(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(hot_keys, "ROWS_PER_TASK", 1_000)
    input_dir = write_tables(
        tmp_path,
        price_series=make_skewed_price_revisions(spark, 6_000).toArrow().to_pylist(),
    )
    movers = QUERIES["top_movers"](spark, input_dir)
    _, window_stage, code_exchange, *_ = physical_plan(movers).split(
        "Exchange hashpartitioning"
    )
    assert (
        "partial_max" in window_stage
        and window_stage.count("Sort [commodity_code") == 1
    )
    assert (
        int(
            re.match(
                r"\(commodity_code#\d+, (\d+)\), REPARTITION_BY_NUM", code_exchange
            )[1]
        )
        >= 6_000 / 1_000
    )
    assert assert_matches_sql(movers, "top_movers", input_dir) == 40 * 5

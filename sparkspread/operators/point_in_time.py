"""Prices as of the date or the moment of rows in another table.

A plain range join would pair every request for a code with that code's whole history. Instead,
each distinct code and date is looked up once, and only in the few periods that its span touches.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkspread.functions.columns import fill_null
from sparkspread.functions.dates import utc_midnight
from sparkspread.functions.numeric import (
    annualized_pct,
    positive_percent_change,
    round_half_away,
)
from sparkspread.operators.hot_keys import skew_join
from sparkspread.operators.prices import (
    PRICE_KEY,
    RETURN_LOOKBACK_DAYS,
    build_daily_history,
    filter_valid_prices,
)
from sparkspread.operators.timelines import Timeline

VOLATILITY_LOOKBACK_DAYS = 25

# A span of calendar days relative to a date, both ends included; negative days lie before it.
DaySpan = tuple[int, int]

_LOOKUP_KEY = ["commodity_code", "_day"]
_PERIOD_DAYS = 16


def with_price_features(rows: DataFrame, day: Column, daily: DataFrame) -> DataFrame:
    """Add `latest_price`, `return_30d_pct` and `annualized_volatility_pct` as of each row's day.

    The return is from the oldest price of the last 35 days. The volatility is that of price
    levels, not returns, over the last 25. Both are 0 where they cannot be worked out.
    """
    dated = rows.withColumn("_day", day)
    asked = dated.select(*_LOOKUP_KEY).distinct()
    measures = {
        "_base": F.min_by("price_value", "_offset"),
        "_deviation": F.stddev_samp(
            F.when(F.col("_offset") >= -VOLATILITY_LOOKBACK_DAYS, F.col("price_value"))
        ),
    }
    recent = _aggregate_over_span(asked, daily, (-RETURN_LOOKBACK_DAYS, 0), measures)
    answers = _get_prices_as_of(asked, daily).join(recent, _LOOKUP_KEY, "left")
    return skew_join(dated, answers, _LOOKUP_KEY).select(
        *rows.columns,
        "latest_price",
        fill_null(
            round_half_away(positive_percent_change("latest_price", "_base")), 0.0
        ).alias("return_30d_pct"),
        fill_null(round_half_away(annualized_pct("_deviation")), 0.0).alias(
            "annualized_volatility_pct"
        ),
    )


def with_price_move(
    rows: DataFrame, day: Column, daily: DataFrame, start: DaySpan, end: DaySpan
) -> DataFrame:
    """Add `move_pct`, from the newest price in the span `start` to the newest in the later span `end`.

    It is null unless both exist and are positive.
    """
    dated = rows.withColumn("_day", day)
    offset = F.col("_offset")
    measures = {
        name: F.max_by("price_value", F.when(offset.between(*span), offset))
        for name, span in {"_start": start, "_end": end}.items()
    }
    ends = _aggregate_over_span(
        dated.select(*_LOOKUP_KEY).distinct(), daily, (start[0], end[1]), measures
    )
    return skew_join(dated, ends, _LOOKUP_KEY).select(
        *rows.columns, positive_percent_change("_end", "_start").alias("move_pct")
    )


def _aggregate_over_span(
    asked: DataFrame, daily: DataFrame, span: DaySpan, measures: Mapping[str, Column]
) -> DataFrame:
    """Aggregates of `price_value` and its `_offset` in days, over the span around each asked day."""

    def period(date: Column | str) -> Column:
        return F.floor(F.unix_date(date) / _PERIOD_DAYS)

    periods = F.sequence(*(period(F.date_add("_day", offset)) for offset in span))
    return (
        # As it cannot be null, the period adds no filter that would keep `daily` from being shared.
        daily.withColumn("_period", fill_null(period("price_date"), 0))
        .join(
            asked.withColumn("_period", F.explode(periods)),
            ["commodity_code", "_period"],
        )
        .withColumn("_offset", F.datediff("price_date", "_day"))
        .filter(F.col("_offset").between(*span))
        .groupBy(*_LOOKUP_KEY)
        .agg(*(measure.alias(name) for name, measure in measures.items()))
    )


def _get_prices_as_of(asked: DataFrame, daily: DataFrame) -> DataFrame:
    """The newest price up to each asked day, however old, from slotting those days in among the prices."""
    prices = daily.filter("commodity_code IS NOT NULL").selectExpr(
        "commodity_code", "price_date AS _day", "price_value"
    )
    so_far = Window.partitionBy("commodity_code").orderBy("_day")
    return (
        prices.unionByName(asked, allowMissingColumns=True)
        .withColumn(
            "latest_price", F.last("price_value", ignorenulls=True).over(so_far)
        )
        .filter("price_value IS NULL")
        .drop("price_value")
    )


def get_point_in_time_prices(requests: DataFrame, records: DataFrame) -> DataFrame:
    """For each request, the newest price known at its moment and what that price finally became.

    A record counts as known once it has been ingested and its own date has begun.
    """
    version = F.struct("price_date", "ingested_at", "price_value")
    arrivals = (
        filter_valid_prices(records)
        .groupBy(
            "commodity_code",
            F.greatest("ingested_at", utc_midnight("price_date")).alias("moment"),
        )
        .agg(F.max(version).alias("quote"))
    )
    asked = requests.selectExpr(
        "request_id", "commodity_code", "requested_at AS moment"
    ).distinct()
    # Arrivals have no request id, so they sort ahead of the requests made at the same moment.
    events = arrivals.unionByName(asked, allowMissingColumns=True)
    known = (
        Timeline.of(events, ["commodity_code"], ["moment", "request_id"])
        .with_greatest_before("known", F.col("quote"))
        .rows.filter("request_id IS NOT NULL")
        .selectExpr(
            "request_id",
            "commodity_code",
            "known.price_date",
            "known.price_value AS known_price",
        )
    )
    final = build_daily_history(records).selectExpr(
        *PRICE_KEY, "price_value AS final_price"
    )
    return skew_join(known, final, PRICE_KEY).withColumn(
        "is_revised", F.expr("known_price != final_price")
    )

"""CLI commands. Each command's keyword parameters define its command-line options."""

import inspect
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkspread.domain import CRUDE_OIL
from sparkspread.functions.dates import utc_midnight
from sparkspread.functions.scores import (
    SCHEDULED_INVENTORY_DAYS,
    SCHEDULED_UTILIZATION_PCT,
)
from sparkspread.jobs import assets, balances, narratives, prices, records, signals
from sparkspread.jobs.daily_run import DailyRun
from sparkspread.jobs.refresh import REFRESH_STEPS, WarehouseRefresh
from sparkspread.jobs.status import RunStatus
from sparkspread.narration.clients import (
    CONVERSATION_SETTINGS,
    CallSettings,
    ClientFactory,
)
from sparkspread.operators.price_reports import LOOKBACK_DAYS
from sparkspread.operators.prices import fill_price_gaps
from sparkspread.operators.views import register_views
from sparkspread.plans.registry import discover_queries
from sparkspread.sinks import files, layouts
from sparkspread.sinks.tables import StoredTable
from sparkspread.sinks.warehouse import Warehouse
from sparkspread.sources.schemas import INPUT_TABLES
from sparkspread.sources.tables import read_verified_table, stream_table
from sparkspread.streaming.assets import raise_alerts, summarize_weeks
from sparkspread.streaming.feeds import sort_inputs, watch_feeds
from sparkspread.streaming.prices import ingest_prices, track_indicators
from sparkspread.streaming.signals import match_narratives, refresh_signals

_CATALOG_TABLE = "energy_commodities"
_SNAPSHOT_TABLES = ("pipe_snapshots", "refinery_snapshots")

# Target warehouse table for each input table.
_TARGET_LAYOUTS = {
    _CATALOG_TABLE: layouts.CATALOG,
    "price_series": layouts.PRICES,
    "supply_demand_balance": layouts.BALANCES,
    "pipe_snapshots": layouts.PIPES,
    "refinery_snapshots": layouts.REFINERIES,
}

# Stream name -> (start function, streaming source tables, lookup tables).
STREAMS = {
    "price-ingest": (ingest_prices, ["provider_payloads"], [_CATALOG_TABLE]),
    "price-indicators": (track_indicators, ["price_series"], []),
    "signal-refresh": (refresh_signals, ["market_inputs"], [_CATALOG_TABLE]),
    "narrative-match": (match_narratives, ["market_inputs", "model_responses"], []),
    "infrastructure-summary": (summarize_weeks, _SNAPSHOT_TABLES, []),
    "disruption-alerts": (raise_alerts, _SNAPSHOT_TABLES, []),
    "feed-health": (watch_feeds, ["provider_payloads"], []),
    "quarantine": (
        sort_inputs,
        ["provider_payloads", "market_inputs"],
        [_CATALOG_TABLE],
    ),
}


@dataclass(frozen=True)
class Commands:
    """CLI commands bound to an input directory and a warehouse.

    Loads read from the landing zone. Reports and lookups read the union of the warehouse tables and
    the landing zone, so rows present in only one are still included. Set `stored_only` to have them
    skip the landing zone when the warehouse is kept up to date.
    """

    data_dir: str
    warehouse: Warehouse
    stored_only: bool = False

    def query(
        self,
        query: str,
        as_of: date,
        run_at: datetime,
        learn_until: date | None = None,
        file_format: str = "parquet",
    ) -> RunStatus:
        """Run a named query over the input tables and save its result."""
        query_fn = discover_queries()[query]
        date_args = {"as_of": as_of, "run_at": run_at, "learn_until": learn_until}
        kwargs = {
            name: date_args[name]
            for name in inspect.signature(query_fn).parameters
            if date_args.get(name)
        }
        result = query_fn(self.warehouse.spark, self.data_dir, **kwargs)
        return RunStatus(
            {"result": self.warehouse.save(f"results/{query}", result, file_format)}
        )

    def sql(
        self, statement: str, as_of: date, file_format: str = "parquet"
    ) -> RunStatus:
        """Run SQL over the three views and the stored tables (prices, quarantine_prices, ...) and save its result."""
        recent_prices = self._prices(as_of - timedelta(LOOKBACK_DAYS), as_of)
        register_views(
            lambda name: (
                recent_prices if name == "price_series" else self._current(name)
            ),
            as_of,
        )
        for layout in layouts.ALL_LAYOUTS:
            view_name = layout.name.removeprefix("tables/").replace("/", "_")
            # Reading a table triggers a file listing, so only register tables the statement may reference.
            if view_name in statement.lower():
                self.warehouse.table(layout).read().createOrReplaceTempView(view_name)
        result = self.warehouse.spark.sql(statement)
        return RunStatus(
            {"result": self.warehouse.save("results/sql", result, file_format)}
        )

    def stream(
        self, stream: str, every: str | None = None, files_per_batch: int | None = None
    ) -> RunStatus:
        """Stream new input files into the warehouse, either until caught up or on a trigger interval."""
        start, source_tables, lookup_tables = STREAMS[stream]
        sources = [
            stream_table(self.warehouse.spark, self.data_dir, name, files_per_batch)
            for name in source_tables
        ]
        lookups = [partial(self._current, name) for name in lookup_tables]
        start(self.warehouse, *sources, *lookups, every=every).awaitTermination()
        return RunStatus()

    def refresh(
        self, as_of: date, run_at: datetime, resume_at: str = REFRESH_STEPS[0]
    ) -> RunStatus:
        """Load the catalog, prices, balances and assets, then run the three reports on the stored tables."""
        return WarehouseRefresh(self.warehouse, self._landed, as_of, run_at).run(
            resume_at
        )

    def daily_run(
        self,
        run_at: datetime,
        client: ClientFactory,
        calls_in_flight: int | None = None,
        step: str | None = None,
        codes: Sequence[str] | None = None,
        fetched_since: date | None = None,
        utilization_pct: float = SCHEDULED_UTILIZATION_PCT,
        inventory_days: float = SCHEDULED_INVENTORY_DAYS,
    ) -> RunStatus:
        """Run the daily signal pipeline (ingest, score, narrate, write) or a single step of it."""
        price_history = next(iter(self._if_landed("price_series")), None)
        if price_history is not None and fetched_since is not None:
            price_history = price_history.filter(
                F.col("ingested_at") >= utc_midnight(F.lit(fetched_since))
            )
        return DailyRun(
            self.warehouse,
            self._landed("provider_payloads"),
            self._current(_CATALOG_TABLE),
            run_at,
            client,
            price_history,
            codes=codes,
            fetched_since=fetched_since,
            utilization_pct=utilization_pct,
            inventory_days=inventory_days,
            call_settings=CallSettings(calls_in_flight=calls_in_flight),
        ).run(step)

    def ingest_spot_prices(
        self, codes: Sequence[str] | None = None, fetched_since: date | None = None
    ) -> RunStatus:
        """Ingest spot-price responses into the raw zone."""
        payloads = self._landed("provider_payloads")
        catalog = self._current(_CATALOG_TABLE)
        return prices.ingest_spot_prices(
            self.warehouse, payloads, catalog, codes, fetched_since
        )

    def review_failed_fetches(self, run_at: datetime) -> RunStatus:
        """Write the list of failed fetches that still need replaying."""
        return prices.review_failed_fetches(
            self.warehouse, self._landed("provider_payloads"), run_at
        )

    def load_prices(self, json_lines: str | None = None) -> RunStatus:
        """Upsert price records into the price table."""
        if json_lines:
            return prices.load_price_jsonl(self.warehouse, json_lines)
        return prices.load_prices(self.warehouse, self._landed("price_series"))

    def load_supplementary_prices(self) -> RunStatus:
        """Upsert the supplementary provider's prices, which reports use to fill gaps in the primary feeds."""
        payloads = self._landed("provider_payloads")
        payloads = reduce(
            DataFrame.unionByName, self._if_landed("supplementary_payloads"), payloads
        )
        catalog = self._current(_CATALOG_TABLE)
        input_prices = self._landed("price_series")
        return prices.load_supplementary_prices(
            self.warehouse, payloads, catalog, input_prices
        )

    def load_balances(self) -> RunStatus:
        """Upsert weekly reports into the balance table."""
        return balances.load_balances(
            self.warehouse, self._landed("supply_demand_balance")
        )

    def load_assets(self) -> RunStatus:
        """Upsert snapshots into the current pipe and refinery tables."""
        return assets.merge_snapshots(
            self.warehouse, *map(self._landed, _SNAPSHOT_TABLES)
        )

    def load_responses(self) -> RunStatus:
        """Flatten and store the logged LLM responses."""
        return narratives.load_responses(
            self.warehouse, self._landed("model_responses")
        )

    def report_prices(
        self,
        as_of: date,
        days: int = LOOKBACK_DAYS,
        codes: Sequence[str] | None = None,
        file_format: str = "parquet",
    ) -> RunStatus:
        """Save price statistics for the lookback window."""
        prices_df = self._prices(as_of - timedelta(days), as_of)
        catalog = self._current(_CATALOG_TABLE)
        return prices.report_price_statistics(
            self.warehouse, prices_df, catalog, as_of, days, codes, file_format
        )

    def report_supply_demand(
        self,
        run_at: datetime,
        codes: Sequence[str] | None = None,
        file_format: str = "parquet",
    ) -> RunStatus:
        """Save the last 52 weeks of supply and demand balances."""
        reports = self._current("supply_demand_balance")
        return balances.report_supply_demand(
            self.warehouse, reports, run_at, codes, file_format
        )

    def report_infrastructure(
        self,
        run_at: datetime,
        commodity: str = CRUDE_OIL,
        pipes: bool = True,
        refineries: bool = True,
        file_format: str = "parquet",
    ) -> RunStatus:
        """Save the pipe and refinery reports and add to the summary history."""
        tables = map(self._current, _SNAPSHOT_TABLES)
        return assets.report_infrastructure(
            self.warehouse, *tables, run_at, commodity, pipes, refineries, file_format
        )

    def seed_catalog(self, run_at: datetime) -> RunStatus:
        """Import the input catalog, if present, and insert any of the six built-in commodities that are missing."""
        self._import_catalog()
        return records.seed_catalog(self.warehouse, run_at)

    def merge_catalog(self) -> RunStatus:
        """Merge the input catalog and the raw inbound commodity records into the stored catalog."""
        self._import_catalog()
        return records.merge_commodity_records(
            self.warehouse, self._landed("inbound_records")
        )

    def refresh_catalog(self, as_of: date, run_at: datetime) -> RunStatus:
        """Import new entries from the input catalog and update each stored entry with its latest price."""
        self._import_catalog()
        return records.refresh_catalog_prices(
            self.warehouse, self._prices(), as_of, run_at
        )

    def conform(self, kind: str) -> RunStatus:
        """Conform raw inbound records of the given kind to their schema and export them."""
        return records.conform_records(
            self.warehouse, self._landed("inbound_records"), kind
        )

    def narrate_drafts(
        self, client: ClientFactory, calls_in_flight: int | None = None
    ) -> RunStatus:
        """Enrich each submitted draft with an LLM analysis and store it."""
        settings = CallSettings(calls_in_flight=calls_in_flight)
        return narratives.narrate_drafts(
            self.warehouse, self._landed("signal_drafts"), client, settings
        )

    def write_outlooks(
        self, client: ClientFactory, calls_in_flight: int | None = None
    ) -> RunStatus:
        """Generate and store an LLM market outlook for each submitted draft."""
        drafts = self._landed("signal_drafts")
        settings = CallSettings(calls_in_flight=calls_in_flight)
        return narratives.write_outlooks(
            self.warehouse, drafts, self._prices(), client, settings
        )

    def narrate_requests(
        self, client: ClientFactory, calls_in_flight: int | None = None
    ) -> RunStatus:
        """Generate and store an LLM analysis of each scoring request and its context."""
        settings = CallSettings(calls_in_flight=calls_in_flight)
        return narratives.narrate_requests(
            self.warehouse, self._landed("market_inputs"), client, settings
        )

    def answer_conversations(
        self, client: ClientFactory, calls_in_flight: int | None = None
    ) -> RunStatus:
        """Generate and store an LLM reply to each conversation."""
        settings = CONVERSATION_SETTINGS._replace(calls_in_flight=calls_in_flight)
        return narratives.answer_conversations(
            self.warehouse, self._landed("conversations"), client, settings
        )

    def report_narrative_costs(self, file_format: str = "parquet") -> RunStatus:
        """Save monthly LLM call counts, token usage and cost for the narrated requests."""
        return narratives.report_own_costs(self.warehouse, file_format)

    def write_signals(self) -> RunStatus:
        """Append the analyzed drafts that pass validation to the signals table."""
        return signals.write_signals(
            self.warehouse, self._landed("signal_drafts"), self._current(_CATALOG_TABLE)
        )

    def replay_requests(self) -> RunStatus:
        """Score the quarantined requests that pass validation against the current catalog."""
        return signals.replay_requests(self.warehouse, self._current(_CATALOG_TABLE))

    def backfill_signals(self) -> RunStatus:
        """Backfill signals for every day with price data."""
        price_history = self._prices()
        reports = self._current("supply_demand_balance")
        return signals.backfill_signals(self.warehouse, price_history, reports)

    def compact(self) -> RunStatus:
        """Compact the small files created by appends to the stored tables. Stop their writers first."""
        row_counts = {
            layout.name: self.warehouse.table(layout).compact()
            for layout in layouts.ALL_LAYOUTS
        }
        return RunStatus(
            counts={name: count for name, count in row_counts.items() if count}
        )

    def _landed(self, name: str) -> DataFrame:
        return read_verified_table(self.warehouse.spark, self.data_dir, name)

    def _if_landed(self, name: str) -> list[DataFrame]:
        """Return an optional input table as a single-element list, or an empty list if it does not exist."""
        return (
            [self._landed(name)]
            if files.exists(self.warehouse.spark, f"{self.data_dir}/{name}.parquet")
            else []
        )

    def _import_catalog(self) -> None:
        for catalog in self._if_landed(_CATALOG_TABLE):
            records.import_catalog(self.warehouse, catalog)

    def _current(
        self, name: str, read: Callable[[StoredTable], DataFrame] = StoredTable.read
    ) -> DataFrame:
        """Union stored and input rows. Reports keep the latest row per key; stored catalog rows take precedence."""
        table = self.warehouse.table(_TARGET_LAYOUTS[name])
        stored_df = read(table).select(*INPUT_TABLES[name])
        input_dfs = [] if self.stored_only else self._if_landed(name)
        if not input_dfs and not table.exists():
            raise FileNotFoundError(
                f"Nothing has been loaded into {table.path}, and no input table {name} is read."
            )
        if name == _CATALOG_TABLE:
            input_dfs = [df.join(stored_df, "code", "left_anti") for df in input_dfs]
        return reduce(DataFrame.unionByName, input_dfs, stored_df)

    def _prices(self, first: date = date.min, last: date = date.max) -> DataFrame:
        """Return current price records covering at least `first` to `last`, filling gaps with supplementary prices."""
        read = partial(StoredTable.read_months, first=first, last=last)
        primary = self._current("price_series", read)
        supplementary = self.warehouse.table(layouts.SUPPLEMENTARY_PRICES)
        return (
            fill_price_gaps(primary, read(supplementary))
            if supplementary.exists()
            else primary
        )

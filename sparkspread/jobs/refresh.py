"""Full refresh: load all inputs into one warehouse, then build the reports from its tables."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkspread.domain import ALL, CRUDE_OIL
from sparkspread.jobs import assets, balances, prices, records
from sparkspread.jobs.status import RunStatus, StepFailedError
from sparkspread.operators.price_reports import LOOKBACK_DAYS
from sparkspread.sinks import layouts
from sparkspread.sinks.warehouse import Warehouse

_log = logging.getLogger(__name__)

REFRESH_STEPS = (
    "catalog",
    "prices",
    "balances",
    "assets",
    "catalog_prices",
    "price_report",
    "supply_report",
    "infrastructure_report",
)


@dataclass(frozen=True)
class WarehouseRefresh:
    """A warehouse refresh from the input tables, which `landed` returns by name.

    Each step reads the output of earlier steps. All writes are keyed or overwrite their previous
    version, so rerunning or resuming from any step is idempotent.
    """

    warehouse: Warehouse
    landed: Callable[[str], DataFrame]
    as_of: date
    run_at: datetime

    def run(self, resume_at: str = REFRESH_STEPS[0]) -> RunStatus:
        """Run REFRESH_STEPS starting at `resume_at`. An exception in any step fails the run."""
        steps = {}
        for step in REFRESH_STEPS[REFRESH_STEPS.index(resume_at) :]:
            try:
                steps[step] = getattr(self, f"_{step}")()
            except Exception as error:
                raise StepFailedError(
                    f"Step {step!r} failed; the refresh can be resumed there."
                ) from error
            _log.info("Step %s: %s", step, steps[step].summary())
        return RunStatus.of_steps(steps)

    def coverage(self) -> DataFrame:
        """Return data coverage and report metrics for each code in the stored catalog, prices or balances."""
        catalog, stored_prices, stored_balances = map(
            self._stored, (layouts.CATALOG, layouts.PRICES, layouts.BALANCES)
        )
        price_report, supply_report = (
            self.warehouse.spark.read.parquet(self.warehouse.path(report_path))
            for report_path in (prices.PRICE_REPORT_PATH, balances.SUPPLY_REPORT_PATH)
        )
        latest_risk = F.max_by("drawdown_risk", "date").alias("drawdown_risk")
        join_key = "commodity_code"
        return (
            catalog.select(
                F.col("code").alias(join_key),
                F.lit(True).alias("in_catalog"),
                "current_price",
            )
            .join(
                stored_prices.groupBy(join_key).agg(F.count("*").alias("price_days")),
                join_key,
                "full",
            )
            .join(
                stored_balances.groupBy(join_key).agg(
                    F.count("*").alias("balance_weeks")
                ),
                join_key,
                "full",
            )
            .join(
                price_report.select(join_key, f"avg_price_{LOOKBACK_DAYS}d"),
                join_key,
                "left",
            )
            .join(supply_report.groupBy(join_key).agg(latest_risk), join_key, "left")
            .fillna({"in_catalog": False, "price_days": 0, "balance_weeks": 0})
        )

    def _catalog(self) -> RunStatus:
        import_status = records.import_catalog(
            self.warehouse, self.landed("energy_commodities")
        )
        merge_status = records.merge_commodity_records(
            self.warehouse, self.landed("inbound_records")
        )
        return RunStatus(
            merge_status.outputs,
            {"imported": import_status.counts["written"], **merge_status.counts},
        )

    def _prices(self) -> RunStatus:
        payloads = self.landed("provider_payloads")
        catalog = self._stored(layouts.CATALOG)
        ingest_status = prices.ingest_spot_prices(
            self.warehouse, payloads, catalog, gzipped=True
        )
        spot_records = ingest_status.outputs["records"].rows.drop("run_date")
        load_status = prices.load_prices(
            self.warehouse, self.landed("price_series").unionByName(spot_records)
        )
        return RunStatus(
            ingest_status.outputs, {**ingest_status.counts, **load_status.counts}
        )

    def _balances(self) -> RunStatus:
        return balances.load_balances(
            self.warehouse, self.landed("supply_demand_balance")
        )

    def _assets(self) -> RunStatus:
        return assets.merge_snapshots(
            self.warehouse,
            self.landed("pipe_snapshots"),
            self.landed("refinery_snapshots"),
        )

    def _catalog_prices(self) -> RunStatus:
        return records.refresh_catalog_prices(
            self.warehouse, self._stored(layouts.PRICES), self.as_of, self.run_at
        )

    def _price_report(self) -> RunStatus:
        recent = self.warehouse.table(layouts.PRICES).read_months(
            self.as_of - timedelta(LOOKBACK_DAYS), self.as_of
        )
        return prices.report_price_statistics(
            self.warehouse, recent, self._stored(layouts.CATALOG), self.as_of
        )

    def _supply_report(self) -> RunStatus:
        return balances.report_supply_demand(
            self.warehouse, self._stored(layouts.BALANCES), self.run_at
        )

    def _infrastructure_report(self) -> RunStatus:
        asset_tables = map(self._stored, (layouts.PIPES, layouts.REFINERIES))
        return assets.report_commodities(
            self.warehouse, *asset_tables, self.run_at, (CRUDE_OIL, ALL)
        )

    def _stored(self, layout: layouts.TableLayout) -> DataFrame:
        return self.warehouse.table(layout).read()

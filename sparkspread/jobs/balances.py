"""Jobs that load and report on supply and demand balances."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkspread.jobs.status import RunStatus
from sparkspread.operators.balances import build_recent_balance_report, weekly_balances
from sparkspread.operators.catalog import filter_by_codes
from sparkspread.sinks import layouts
from sparkspread.sinks.warehouse import Warehouse

SUPPLY_REPORT_PATH = "reports/supply_demand"


def load_balances(warehouse: Warehouse, reports: DataFrame) -> RunStatus:
    """Upsert weekly reports and quarantine those with a null date. A revision replaces the entire row for its week."""
    rejected_df = reports.filter("date IS NULL").withColumn(
        "reason", F.lit("missing_date")
    )
    counts = warehouse.write_together(
        refused=lambda: warehouse.table(layouts.REJECTED_BALANCES).insert_new(
            rejected_df
        ),
        written=lambda: warehouse.table(layouts.BALANCES).upsert(
            reports.filter("date IS NOT NULL"), weekly_balances
        ),
    )
    return RunStatus(counts=counts)


def report_supply_demand(
    warehouse: Warehouse,
    reports: DataFrame,
    run_at: datetime,
    codes: Sequence[str] | None = None,
    file_format: str = "parquet",
) -> RunStatus:
    """Save the last 52 weeks of balances for the requested commodities as the 'report' output."""
    recent_balances = build_recent_balance_report(
        filter_by_codes(reports, codes), run_at
    )
    report = warehouse.save(SUPPLY_REPORT_PATH, recent_balances, file_format)
    commodity_count = report.rows.select("commodity_code").distinct().count()
    return RunStatus({"report": report}, {"commodities_processed": commodity_count})

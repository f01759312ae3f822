"""Jobs that conform semi-structured records to their models and maintain the catalog."""

from collections.abc import Callable, Mapping
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkspread.functions.columns import fill_null
from sparkspread.jobs.status import RunStatus, StepFailedError
from sparkspread.operators import conformance
from sparkspread.operators.catalog import merge_entries, refresh_prices
from sparkspread.operators.prices import get_boundary_prices
from sparkspread.sinks import layouts
from sparkspread.sinks.scratch import cached
from sparkspread.sinks.warehouse import Warehouse
from sparkspread.sources import records as loose
from sparkspread.sources.built_in import create_built_in_catalog

_CONFORMERS: Mapping[
    str, tuple[loose.RecordModel, Callable[[DataFrame], DataFrame]]
] = {
    "balance": (loose.BALANCE, conformance.conformed_balances),
    "pipe": (loose.PIPE, conformance.conformed_pipes),
    "refinery": (loose.REFINERY, conformance.conformed_refineries),
    "signal": (loose.SIGNAL, conformance.conformed_signals),
}
CONFORMED_KINDS = tuple(_CONFORMERS)


def conform_records(warehouse: Warehouse, records: DataFrame, kind: str) -> RunStatus:
    """Conform records of `kind` (one of CONFORMED_KINDS) to their model and quarantine the invalid ones.

    The 'conformed' output has every column; 'export' is flat JSON Lines without the array columns.
    """
    model, conform = _CONFORMERS[kind]
    with cached(loose.validate_records_of_kind(records, model)) as validated:
        rejected_count, conformed = warehouse.write_together(
            refused=lambda: _quarantine(warehouse, validated),
            conformed=lambda: warehouse.save(
                f"conformed/{kind}",
                conform(loose.get_accepted_records(validated, model)),
            ),
        ).values()
    export = warehouse.save(
        f"exports/{kind}", conformed.rows.drop(*model.lists), "json"
    )
    return RunStatus(
        {"conformed": conformed, "export": export}, {"refused": rejected_count}
    )


def quarantine_records(warehouse: Warehouse, records: DataFrame) -> RunStatus:
    """Quarantine records of any kind that fail model validation, with their bodies and rejection reasons."""
    return RunStatus(
        counts={"refused": _quarantine(warehouse, loose.validate_records(records))}
    )


def seed_catalog(warehouse: Warehouse, run_at: datetime) -> RunStatus:
    """Insert any of the six built-in commodities that are missing from the stored catalog."""
    return import_catalog(warehouse, create_built_in_catalog(warehouse.spark, run_at))


def import_catalog(warehouse: Warehouse, catalog: DataFrame) -> RunStatus:
    """Insert entries from `catalog` whose codes are not yet in the stored catalog."""
    return RunStatus(
        counts={"written": warehouse.table(layouts.CATALOG).insert_new(catalog)}
    )


def merge_commodity_records(warehouse: Warehouse, records: DataFrame) -> RunStatus:
    """Upsert semi-structured commodity records into the catalog and write the full catalog as the 'export' output."""
    catalog = warehouse.table(layouts.CATALOG)
    reason = F.coalesce(
        "reason", F.when(fill_null("document.code", "") == "", "missing_code")
    )
    with cached(
        loose.validate_records_of_kind(records, loose.COMMODITY).withColumn(
            "reason", reason
        )
    ) as validated:
        updates = conformance.build_catalog_updates(
            loose.get_accepted_records(validated, loose.COMMODITY)
        )
        counts = warehouse.write_together(
            refused=lambda: _quarantine(warehouse, validated),
            written=lambda: catalog.merge(updates, merge_entries),
        )
    return RunStatus(
        {"export": warehouse.save("exports/catalog", catalog.read(), "json")}, counts
    )


def refresh_catalog_prices(
    warehouse: Warehouse, records: DataFrame, as_of: date, run_at: datetime
) -> RunStatus:
    """Update each catalog entry with its latest price. The 'report' output also includes the previous price."""
    catalog = warehouse.table(layouts.CATALOG)
    if not catalog.exists():
        raise StepFailedError(
            "There is no stored catalog to refresh; import or seed one first."
        )
    with catalog.writing():
        refreshed = refresh_prices(
            catalog.read(), get_boundary_prices(records, as_of), run_at
        )
        report = warehouse.save("reports/catalog_refresh", refreshed)
        catalog.merge(report.rows, lambda _existing, updates: updates)
    return RunStatus({"report": report})


def _quarantine(warehouse: Warehouse, validated: DataFrame) -> int:
    return warehouse.table(layouts.REJECTED_RECORDS).insert_new(
        loose.get_rejected_records(validated)
    )

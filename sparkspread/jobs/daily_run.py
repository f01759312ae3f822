"""Daily pipeline that turns provider responses into stored signals."""

import itertools
import logging
import time
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkspread.domain import SCORES
from sparkspread.functions.dates import to_utc
from sparkspread.functions.scores import (
    SCHEDULED_INVENTORY_DAYS,
    SCHEDULED_UTILIZATION_PCT,
)
from sparkspread.jobs.prices import ingest_spot_prices, load_prices
from sparkspread.jobs.recent_prices import recent_prices
from sparkspread.jobs.signals import write_signals
from sparkspread.jobs.status import Counts, RunStatus, StepFailedError
from sparkspread.narration.clients import CallSettings, ClientFactory
from sparkspread.narration.generation import store_analyses
from sparkspread.narration.prompts import market_prompt
from sparkspread.operators.catalog import filter_by_codes, get_tracked_commodities
from sparkspread.operators.signals import market_signals
from sparkspread.operators.validation import screen_requests
from sparkspread.sinks import files, layouts
from sparkspread.sinks.tables import StoredTable, TableLayout
from sparkspread.sinks.warehouse import Warehouse
from sparkspread.sources.schemas import SIGNAL_DRAFTS, Schema, select_fields

_log = logging.getLogger(__name__)

STEPS = ("ingest", "score", "narrate", "write")

_PRICE_METRICS = ("latest_price", "return_30d", "volatility")
_SIGNAL_SCHEMA = select_fields(
    SIGNAL_DRAFTS, "commodity_code", "generated_at", *SCORES, "signal_rating"
)
_STEP_OUTPUT_SCHEMAS: dict[str, Schema] = {
    "score": {**_SIGNAL_SCHEMA, **dict.fromkeys(_PRICE_METRICS, "double")},
    "narrate": {
        **_SIGNAL_SCHEMA,
        **select_fields(SIGNAL_DRAFTS, "status", "ai_analysis"),
        **layouts.MODEL_CALL_SCHEMA,
    },
}


@dataclass(frozen=True)
class DailyRun:
    """A run identified by `run_at`. Steps exchange data through the warehouse, so each can run separately.

    `codes` selects the commodities to process and defaults to all tracked ones. `history` holds extra
    price records to load with the fetched ones. If `fetched_since` is set, payloads from earlier
    UTC days are assumed to be loaded already, so the cost of a run depends only on the new days.
    """

    warehouse: Warehouse
    payloads: DataFrame
    catalog: DataFrame
    run_at: datetime
    client_factory: ClientFactory
    history: DataFrame | None = None
    codes: Sequence[str] | None = None
    fetched_since: date | None = None
    utilization_pct: float = SCHEDULED_UTILIZATION_PCT
    inventory_days: float = SCHEDULED_INVENTORY_DAYS
    call_settings: CallSettings = CallSettings()
    attempts: int = 3
    first_wait_seconds: float = 5.0

    def run(self, step: str | None = None) -> RunStatus:
        """Run all STEPS in order, or only the given step. Rerunning a step writes no duplicates."""
        if step is not None and step not in STEPS:
            raise ValueError(
                f"There is no step {step!r}; choose from {', '.join(STEPS)}."
            )
        counts = {}
        for name in STEPS if step is None else [step]:
            counts |= {
                f"{name}.{metric}": count
                for metric, count in self._run_with_retries(name).items()
            }
            files.touch(self.warehouse.spark, self._done_marker(name))
            _log.info("Step %s of the run at %s is done", name, self.run_at)
        return RunStatus(counts=counts)

    def _run_with_retries(self, step: str) -> Counts:
        action = {
            "ingest": self._ingest,
            "score": self._score,
            "narrate": self._narrate,
            "write": self._write,
        }[step]
        for attempt in itertools.count(1):
            try:
                return action()
            except StepFailedError:
                raise
            except Exception as error:
                if attempt >= self.attempts:
                    raise StepFailedError(
                        f"Step {step!r} failed {attempt} times."
                    ) from error
                _log.warning(
                    "Step %s failed on attempt %d and will be tried again: %s",
                    step,
                    attempt,
                    error,
                )
                time.sleep(self.first_wait_seconds * 2 ** (attempt - 1))

    def _ingest(self) -> Counts:
        ingest_status = ingest_spot_prices(
            self.warehouse,
            self.payloads,
            self.catalog,
            self.codes,
            self.fetched_since,
            gzipped=True,
        )
        records = ingest_status.outputs["records"].rows.drop("run_date")
        load_status = load_prices(
            self.warehouse,
            records if self.history is None else self.history.unionByName(records),
        )
        return {**ingest_status.counts, **load_status.counts}

    def _score(self) -> Counts:
        metrics = {
            "utilization_pct": self.utilization_pct,
            "inventory_days": self.inventory_days,
        }
        requests = self._wanted().withColumns(
            {name: F.lit(value).cast("double") for name, value in metrics.items()}
        )
        validated = screen_requests(requests, self.catalog)
        prices = filter_by_codes(
            recent_prices(self.warehouse, to_utc(self.run_at).date()), self.codes
        )
        signals = market_signals(
            validated.filter("reason IS NULL"), prices, self.run_at
        )
        return self.warehouse.write_together(
            refused=lambda: self.warehouse.save(
                f"{self._folder}/refused", validated.filter("reason IS NOT NULL")
            ).count,
            written=lambda: self._result_table("score").replace(signals),
        )

    def _narrate(self) -> Counts:
        output_table = self._result_table("narrate")
        pending = output_table.unseen(self._result_of("score")).withColumn(
            "prompt", market_prompt(*_PRICE_METRICS)
        )
        return {
            "written": store_analyses(
                output_table, pending, self.client_factory, self.call_settings
            )
        }

    def _write(self) -> Counts:
        drafts = self._result_of("narrate").withColumns(
            {
                "draft_id": F.xxhash64("commodity_code", "generated_at"),
                "confidence_score": F.lit(None).cast("double"),
                "data_sources": F.array().cast("array<string>"),
            }
        )
        return write_signals(self.warehouse, drafts, self.catalog).counts

    def _wanted(self) -> DataFrame:
        if self.codes is None:
            return get_tracked_commodities(self.catalog).select("commodity_code")
        return self.warehouse.spark.createDataFrame(
            [(code,) for code in set(self.codes)], "commodity_code string"
        )

    @property
    def _folder(self) -> str:
        return f"runs/{to_utc(self.run_at):%Y%m%d_%H%M%S}"

    def _done_marker(self, step: str) -> str:
        return self.warehouse.path(f"{self._folder}/{step}.done")

    def _result_table(self, step: str) -> StoredTable:
        return self.warehouse.table(
            TableLayout(
                f"{self._folder}/{step}", _STEP_OUTPUT_SCHEMAS[step], ["commodity_code"]
            )
        )

    def _result_of(self, step: str) -> DataFrame:
        if not files.exists(self.warehouse.spark, self._done_marker(step)):
            raise StepFailedError(
                f"Step {step!r} has not been run to its end for {self.run_at} yet."
            )
        return self._result_table(step).read()

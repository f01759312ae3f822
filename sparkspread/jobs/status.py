"""Run status and error types reported by jobs."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from sparkspread.sinks.warehouse import WriteResult

# Row counts by metric name. 'refused' counts newly quarantined rows. 'written' counts inserted
# or updated rows.
Counts = Mapping[str, int]


class StepFailedError(RuntimeError):
    """Raised when a step fails permanently or its upstream step has not been run."""


@dataclass(frozen=True)
class RunStatus:
    """The outputs, additional row counts and partial failures of a run."""

    outputs: Mapping[str, WriteResult] = field(default_factory=dict)
    counts: Counts = field(default_factory=dict)
    errors: Mapping[str, str] = field(default_factory=dict)
    steps: Mapping[str, "RunStatus"] = field(default_factory=dict)

    @classmethod
    def of_steps(cls, steps: Mapping[str, "RunStatus"]) -> "RunStatus":
        """Build the status of a multi-step run, propagating each step's errors."""
        errors = {
            f"{name}.{part}": error
            for name, step in steps.items()
            for part, error in step.errors.items()
        }
        return cls(errors=errors, steps=steps)

    def raise_if_partial(self) -> None:
        """Raise StepFailedError if any part failed, for callers that cannot otherwise report a partial failure."""
        if self.errors:
            raise StepFailedError(
                "; ".join(
                    f"{part} failed: {error}" for part, error in self.errors.items()
                )
            )

    @property
    def status(self) -> str:
        """Return 'completed', or 'partial' if any part failed. A run that fails entirely raises instead."""
        return "partial" if self.errors else "completed"

    def summary(self) -> dict[str, object]:
        """Return the status as a plain dict for logging."""
        outputs = {
            name: {"path": result.path, "rows": result.count}
            for name, result in self.outputs.items()
        }
        steps = (
            {"steps": {name: step.summary() for name, step in self.steps.items()}}
            if self.steps
            else {}
        )
        return {
            "status": self.status,
            **self.counts,
            "outputs": outputs,
            "errors": dict(self.errors),
            **steps,
        }

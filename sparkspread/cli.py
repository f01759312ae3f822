"""Command-line interface with one subcommand per job. Each job prints its final status as a JSON line."""

import argparse
import inspect
import json
import logging
import pkgutil
from collections.abc import Sequence
from datetime import UTC, date, datetime

from sparkspread.commands import STREAMS, Commands
from sparkspread.jobs.daily_run import STEPS
from sparkspread.jobs.records import CONFORMED_KINDS
from sparkspread.jobs.refresh import REFRESH_STEPS
from sparkspread.plans.registry import discover_queries
from sparkspread.session import build_session
from sparkspread.sinks.formats import FORMATS
from sparkspread.sinks.warehouse import Warehouse


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code, which is 0 only if every step succeeded."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command").replace("-", "_")
    if command == "list":
        for name, query in sorted(discover_queries().items()):
            print(f"{name}: {inspect.getdoc(query)}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("sparkspread").setLevel(logging.INFO)
    warehouse = Warehouse(build_session(), options.pop("warehouse"))
    commands = Commands(
        options.pop("data"), warehouse, options.pop("stored_only", False)
    )
    status = getattr(commands, command)(**options)
    print(json.dumps(status.summary()))
    return 1 if status.errors else 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="sparkspread", description="Energy-market analytics on PySpark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    subparsers.add_parser("list", help="List the named queries.")
    option_specs = _build_option_specs(datetime.now(UTC).replace(microsecond=0))
    for name, method in vars(Commands).items():
        if name.startswith("_") or not callable(method):
            continue
        subparser = subparsers.add_parser(
            name.replace("_", "-"),
            help=method.__doc__,
            description=method.__doc__,
            argument_default=argparse.SUPPRESS,
        )
        subparser.add_argument("--data", required=True, help="folder of input tables")
        subparser.add_argument(
            "--warehouse",
            required=True,
            help="folder for tables, reports and stream progress",
        )
        subparser.add_argument(
            "--stored-only",
            action="store_true",
            help="look things up in loaded tables alone",
        )
        for parameter in list(inspect.signature(method).parameters)[1:]:
            flag, kwargs = option_specs[parameter]
            subparser.add_argument(flag, **kwargs)
    return parser


def _build_option_specs(now: datetime) -> dict[str, tuple[str, dict]]:
    """Map each command parameter to its CLI argument name and `add_argument` keyword arguments."""
    toggle = {
        "action": argparse.BooleanOptionalAction,
        "help": "whether to write this report",
    }
    return {
        "query": (
            "query",
            {
                "choices": sorted(discover_queries()),
                "metavar": "query",
                "help": "see the list command",
            },
        ),
        "statement": ("statement", {"help": "Spark SQL text"}),
        "stream": ("stream", {"choices": STREAMS}),
        "kind": ("kind", {"choices": CONFORMED_KINDS}),
        "file_format": ("--file-format", {"choices": FORMATS}),
        "as_of": (
            "--as-of",
            {
                "type": date.fromisoformat,
                "default": now.date(),
                "help": "last day; default today",
            },
        ),
        "run_at": (
            "--run-at",
            {
                "type": datetime.fromisoformat,
                "default": now,
                "help": "UTC run time; default now",
            },
        ),
        "fetched_since": (
            "--fetched-since",
            {"type": date.fromisoformat, "help": "first UTC day; default all"},
        ),
        "learn_until": (
            "--learn-until",
            {"type": date.fromisoformat, "help": "last day that a model learns from"},
        ),
        "days": ("--days", {"type": int, "help": "length of the lookback"}),
        "codes": ("--codes", {"nargs": "+", "help": "commodity codes; default all"}),
        "commodity": ("--commodity", {"help": "energy type of the pipes, or All"}),
        "pipes": ("--pipes", toggle),
        "refineries": ("--refineries", toggle),
        "step": ("--step", {"choices": STEPS, "help": "run only this step"}),
        "resume_at": (
            "--resume-at",
            {"choices": REFRESH_STEPS, "help": "skip the steps before this one"},
        ),
        "utilization_pct": ("--utilization-pct", {"type": float}),
        "inventory_days": ("--inventory-days", {"type": float}),
        "client": (
            "--client",
            {
                "type": pkgutil.resolve_name,
                "required": True,
                "help": "factory, as module:name",
            },
        ),
        "calls_in_flight": (
            "--calls-in-flight",
            {"type": int, "help": "model calls at once; default one per core"},
        ),
        "json_lines": (
            "--json-lines",
            {"help": "load this JSON Lines folder instead of the input table"},
        ),
        "every": (
            "--every",
            {"help": "keep running at this interval, such as '5 minutes'"},
        ),
        "files_per_batch": ("--files-per-batch", {"type": int}),
    }

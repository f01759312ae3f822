"""File-based leases that enforce a single writer per table."""

import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from sparkspread.sinks import files
from sparkspread.sinks.scratch import ScratchDirectory

# A lease expires after this long without renewal, and its holder is assumed to have crashed.
LEASE_SECONDS = 300


class TableBusyError(RuntimeError):
    """Raised when another run is writing to the table."""


@contextmanager
def sole_writer(spark: SparkSession, folder: str) -> Iterator[None]:
    """Hold an exclusive lease in `folder` within the context, or raise TableBusyError if one is already held.

    Each writer creates its lease before checking for others, so two writers can never both proceed.
    """
    lease_dir = ScratchDirectory(spark, "writer", folder)
    stop_event = threading.Event()
    heartbeat_path = f"{lease_dir.path}/alive"

    def send_heartbeats() -> None:
        while not stop_event.wait(LEASE_SECONDS / 10):
            files.write_text(spark, heartbeat_path, "")

    files.write_text(spark, heartbeat_path, "")
    heartbeat_thread = threading.Thread(target=send_heartbeats, daemon=True)
    heartbeat_thread.start()
    try:
        heartbeat_times = files.get_modification_times(
            spark, f"{folder}/writer-*/alive"
        )
        if (
            sum(
                time.time() - heartbeat_time < LEASE_SECONDS
                for heartbeat_time in heartbeat_times
            )
            > 1
        ):
            raise TableBusyError(
                f"Another run holds a lease in {folder}. If that run has died, try again in {LEASE_SECONDS} seconds."
            )
        yield
    finally:
        stop_event.set()
        heartbeat_thread.join()
        lease_dir.discard()

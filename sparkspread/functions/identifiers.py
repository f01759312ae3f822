"""ID generation for records that arrive without an ID."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparkspread.functions.columns import ColumnOrName, to_column, is_filled
from sparkspread.functions.dates import format_utc_timestamp


def coalesce_id(source_id: ColumnOrName, generated_id: Column) -> Column:
    """Return `source_id`, falling back to `generated_id` if it is null or empty."""
    return F.when(is_filled(source_id), to_column(source_id)).otherwise(generated_id)


def commodity_id(code: ColumnOrName) -> Column:
    """Build a commodity ID as NRG_<code>."""
    return F.concat(F.lit("NRG_"), code)


def series_id(code: ColumnOrName) -> Column:
    """Build a price series ID as PS_<code>."""
    return F.concat(F.lit("PS_"), code)


def balance_id(
    code: ColumnOrName, period: ColumnOrName, date_col: ColumnOrName
) -> Column:
    """Build a balance ID as SD_<code>_<period>_<date>, trimming trailing underscores."""
    return _build_id("SD", code, period, date_col)


def pipe_id(name: ColumnOrName) -> Column:
    """Build a pipe ID as PIPE_<name>, replacing spaces with underscores and trimming trailing underscores."""
    return _build_id("PIPE", F.translate(name, " ", "_"))


def refinery_id(name: ColumnOrName, region: ColumnOrName) -> Column:
    """Build a refinery ID as REF_<name>_<region>, replacing spaces with underscores in the name only."""
    return _build_id("REF", F.translate(name, " ", "_"), region)


def signal_id(code: ColumnOrName, generated_at: ColumnOrName) -> Column:
    """Build a signal ID as <code>_<yyyyMMdd_HHmmss> in UTC, using 'signal' if the code is null or empty."""
    return F.concat_ws(
        "_", coalesce_id(code, F.lit("signal")), format_utc_timestamp(generated_at)
    )


def _build_id(prefix: str, *parts: ColumnOrName) -> Column:
    return F.btrim(F.concat_ws("_", F.lit(prefix), *parts), F.lit("_"))

"""Row counts observed during a write, avoiding a second pass over the data."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


def write_and_count(
    df: DataFrame,
    write_fn: Callable[[DataFrame], None],
    count_condition: Column | None = None,
) -> int:
    """Write `df` and return its row count, or the number of rows matching `count_condition` if given."""
    observation = Observation()
    metric = F.count("*") if count_condition is None else F.count_if(count_condition)
    write_fn(df.observe(observation, metric.alias("rows")))
    return observation.get["rows"]

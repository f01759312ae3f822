"""Column expressions for pipe and refinery metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparkspread.domain import PIPE_CLOSED, PIPE_DISRUPTED, REFINERY_DISRUPTED
from sparkspread.functions.columns import is_in
from sparkspread.functions.numeric import round_half_away

# Fraction of refinery capacity assumed to be offline during maintenance.
MAINTENANCE_LOSS_FRACTION = 0.5


def pipe_utilization_pct() -> Column:
    """Compute flow as an uncapped percentage of capacity, rounded to one decimal. Null if capacity is zero."""
    return round_half_away(F.try_divide("current_flow_bpd", "capacity_bpd") * 100, 1)


def pipe_is_disrupted() -> Column:
    """Flag unplanned loss of flow. Planned maintenance and unknown statuses are not disruptions."""
    return is_in("status", PIPE_DISRUPTED)


def pipe_offline_estimate() -> Column:
    """Estimate offline barrels per day: full capacity if closed, the shortfall under reduced flow, else zero."""
    status = F.col("status")
    capacity = F.col("capacity_bpd")
    return (
        F.when(status.isin(*PIPE_CLOSED), capacity)
        .when(status == "Reduced Flow", capacity - F.col("current_flow_bpd"))
        .otherwise(0.0)
    )


def refinery_throughput() -> Column:
    """Compute throughput in barrels per day from capacity and utilization, regardless of status."""
    return F.expr("capacity_bpd * (utilization_pct / 100)")


def refinery_unused_capacity() -> Column:
    """Compute capacity minus throughput, in barrels per day."""
    return F.expr("capacity_bpd - throughput_bpd")


def refinery_is_disrupted() -> Column:
    """Flag refineries that are shut down or under maintenance. Idle refineries are not disrupted."""
    return is_in("status", REFINERY_DISRUPTED)


def refinery_offline_estimate() -> Column:
    """Estimate offline barrels per day: full capacity if shut down, half under maintenance, else zero."""
    status = F.col("status")
    capacity = F.col("capacity_bpd")
    return (
        F.when(status == "Shutdown", capacity)
        .when(status == "Maintenance", capacity * MAINTENANCE_LOSS_FRACTION)
        .otherwise(0.0)
    )

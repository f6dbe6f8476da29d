"""Column-level helpers shared by the operators."""

from barsmith.functions.numeric import nan_to_null, pct, round2, safe_div
from barsmith.functions.time import (
    Session,
    NEW_YORK,
    local_wall_time,
    seconds_of_day,
    to_seconds,
    utc_date,
    utc_wall_time,
)

__all__ = [
    "NEW_YORK",
    "Session",
    "local_wall_time",
    "nan_to_null",
    "pct",
    "round2",
    "safe_div",
    "seconds_of_day",
    "to_seconds",
    "utc_date",
    "utc_wall_time",
]

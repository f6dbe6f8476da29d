"""Time helpers: exchange-local wall time, trading dates and session bounds.

Stored bar times are instants (``TIMESTAMP``). Local wall time is derived
from the instant's microseconds, never through the session time zone, so the
results are the same whatever ``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

NEW_YORK = "America/New_York"

# Session bounds of the US equity market, New York wall-clock time:
# pre-market opens 04:00, regular trading hours run 09:30 to 16:00.
PREMARKET_OPEN = "04:00:00"
RTH_OPEN = "09:30:00"
RTH_CLOSE = "16:00:00"


def to_seconds(hms: str) -> int:
    """``"HH:MM[:SS]"`` to seconds since midnight."""
    parts = [int(p) for p in hms.split(":")]
    while len(parts) < 3:
        parts.append(0)
    h, m, s = parts
    return h * 3600 + m * 60 + s


@dataclass(frozen=True)
class Session:
    """Exchange time zone and session bounds (seconds since local midnight)."""

    tz: str = NEW_YORK
    premarket_open: int = to_seconds(PREMARKET_OPEN)
    rth_open: int = to_seconds(RTH_OPEN)
    rth_close: int = to_seconds(RTH_CLOSE)


def utc_wall_time(ts: Column) -> Column:
    """The instant ``ts`` as a zone-less UTC wall-clock timestamp."""
    return F.timestamp_add(
        "MICROSECOND",
        F.unix_micros(ts),
        F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"),
    )


def local_wall_time(ts: Column, tz: str = NEW_YORK) -> Column:
    """The instant ``ts`` as a zone-less wall-clock timestamp in ``tz``.

    Daylight saving is followed: New York is UTC-5 in winter and UTC-4 in summer.
    """
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall_time(ts))


def utc_date(ts: Column) -> Column:
    """Calendar date of the instant ``ts`` in UTC."""
    return F.to_date(utc_wall_time(ts))


def seconds_of_day(wall: Column) -> Column:
    """Seconds since midnight of a zone-less wall-clock timestamp."""
    return F.hour(wall) * 3600 + F.minute(wall) * 60 + F.second(wall)

"""Canonical bars: typed, one row per (symbol, ts), with local time columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.functions.numeric import nan_to_null
from barsmith.functions.time import Session, local_wall_time, seconds_of_day, to_seconds
from barsmith.sources.schemas import PRICE_COLUMNS

BAR_KEY = ("symbol", "ts")
#: The version of a bar that counts has the highest volume, then the highest close, and so on.
VERSION_ORDER = ("volume", "close", "high", "low", "open")


def best_version(df: DataFrame, keys: list[str], order: list[str], carry: list[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row with the largest ``order`` tuple, NULL lowest.

    Exact copies collapse to one row and differing versions of a key keep the
    highest value of the first ``order`` column, ties broken by the next. The
    choice depends only on the values, never on input order. ``carry`` columns
    ride along with the winning row.

    The grouping key is the fine-grained bar key, so duplicate fetches of a hot
    symbol spread over all tasks and are partially combined before the shuffle.
    """
    carry = carry or []
    best = F.max(F.struct(*[F.col(c) for c in order + carry])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in order + carry])


def clean_prices(bars: DataFrame) -> DataFrame:
    """NaN prices to NULL, so NaN ranks with NULL below every number."""
    return bars.select(*[nan_to_null(F.col(c)).alias(c) if c in PRICE_COLUMNS else F.col(c) for c in bars.columns])


def typed_bars(stored: DataFrame) -> DataFrame:
    """Stored rows to bar columns: lower-case names, ``ts`` for the bar time, typed."""
    return stored.select(
        F.col("symbol").cast("string").alias("symbol"),
        F.col("DATETIME").cast("timestamp").alias("ts"),
        F.col("OPEN").cast("double").alias("open"),
        F.col("HIGH").cast("double").alias("high"),
        F.col("LOW").cast("double").alias("low"),
        F.col("CLOSE").cast("double").alias("close"),
        F.col("VOLUME").cast("long").alias("volume"),
    )


def canonical_bars(stored: DataFrame) -> DataFrame:
    """One bar per (symbol, ts) from the stored table.

    Repeated keys keep the highest volume, then the highest close, high, low
    and open; NULL ranks lowest.
    """
    bars = typed_bars(stored)
    return best_version(bars, list(BAR_KEY), list(VERSION_ORDER)).select(
        "symbol", "ts", "open", "high", "low", "close", "volume"
    )


def latest_bars(stored: DataFrame) -> DataFrame:
    """The most recent bar of each symbol, in its best version.

    The time and the version are picked by one maximum, which tasks form before the
    shuffle: at most one row per symbol leaves each of them.
    """
    return best_version(typed_bars(stored), ["symbol"], ["ts", *VERSION_ORDER]).select(
        "symbol", "ts", "open", "high", "low", "close", "volume"
    )


def newest_bars(stored: DataFrame, limit: int) -> DataFrame:
    """The ``limit`` most recent bars of all symbols, newest first, then by symbol.

    The ``limit`` latest bar times hold that many bars at least. They are found first, from
    one column, and only rows from the earliest of them on are read whole.
    """
    times = stored.select("DATETIME").distinct().orderBy(F.col("DATETIME").desc_nulls_last()).limit(limit)
    since = times.agg(F.min(F.unix_micros("DATETIME"))).first()[0]
    recent = stored if since is None else stored.filter(F.col("DATETIME") >= F.timestamp_micros(F.lit(since)))
    return canonical_bars(recent).orderBy(F.col("ts").desc(), "symbol").limit(limit)


def localize(bars: DataFrame, session: Session = Session()) -> DataFrame:
    """Add ``local_time`` (exchange wall clock, no zone), ``trading_date`` and ``tod``.

    ``tod`` is the local time of day in seconds. A bar at 01:00 UTC belongs to
    the previous New York day.
    """
    local = local_wall_time(F.col("ts"), session.tz)
    return (
        bars.withColumn("local_time", local)
        .withColumn("trading_date", F.to_date(F.col("local_time")))
        .withColumn("tod", seconds_of_day(F.col("local_time")))
    )


def at_time_of_day(df: DataFrame, at: str = "04:00:00", session: Session = Session(), wall: str = "local_time") -> DataFrame:
    """Keep rows whose local time of day is exactly ``at`` (default: pre-market open).

    ``wall`` names a local wall-clock column; without one it is derived from ``ts``.
    """
    if wall not in df.columns:
        df = localize(df, session)
        wall = "local_time"
    return df.filter(seconds_of_day(F.col(wall)) == F.lit(to_seconds(at)))

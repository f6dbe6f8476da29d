"""Which followed symbols lack data, or have fallen behind the rest of the market."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions.time import Session, local_wall_time, utc_wall_time


def ticker(symbol: Column) -> Column:
    """A symbol without surrounding spaces, in upper case."""
    return F.upper(F.trim(symbol))


def followed(watchlist: DataFrame) -> DataFrame:
    """One row per followed symbol, with the longest look-back that its active rows name."""
    active = watchlist.filter(F.col("active"))
    return active.groupBy(ticker(F.col("symbol")).alias("symbol")).agg(F.max("lookback_days").alias("lookback_days"))


def bar_days(landed: DataFrame, stored: DataFrame, session: Session = Session()) -> DataFrame:
    """(symbol, day, last_bar, last_fetch): the trading dates on which each symbol has a bar, landed or stored."""
    fetched = landed.select(ticker(F.col("symbol")).alias("symbol"), F.col("datetime").alias("ts"), "fetched_at")
    kept = stored.select(ticker(F.col("symbol")).alias("symbol"), F.col("DATETIME").alias("ts"))
    return (
        fetched.unionByName(kept, allowMissingColumns=True)
        .groupBy("symbol", F.to_date(local_wall_time(F.col("ts"), session.tz)).alias("day"))
        .agg(F.max("ts").alias("last_bar"), F.max("fetched_at").alias("last_fetch"))
    )


def calendar_of(days: DataFrame) -> Column:
    """All trading dates of :func:`bar_days`, as one array that a scalar subquery hands to every row."""
    return days.select(F.coalesce(F.collect_set("day"), F.array().cast("array<date>"))).scalar()


def backfill_plan(watchlist: DataFrame, landed: DataFrame, stored: DataFrame, reach_days: int = 60,
                  session: Session = Session()) -> DataFrame:
    """Holes in each followed symbol's history, and from which date on each can still be requested.

    A hole is a run of trading dates without a bar of the symbol. The vendor gives the last
    ``reach_days`` days of 24 hours before the latest fetch, and refuses requests that start earlier.
    """
    days = bar_days(landed, stored, session)
    held = days.groupBy("symbol").agg(F.collect_set("day").alias("held"))
    mine = followed(watchlist).select("symbol").join(held, "symbol", "left").withColumn("calendar", F.sort_array(calendar_of(days)))
    dates = mine.select("symbol", "held", F.posexplode("calendar").alias("place", "day"))
    missing = dates.filter(~F.coalesce(F.array_contains("held", F.col("day")), F.lit(False)))
    # Within a hole, the place in the calendar and the number among the missing dates rise together.
    number = F.row_number().over(Window.partitionBy("symbol").orderBy("day"))
    as_of = landed.select(F.max(F.unix_micros("fetched_at"))).scalar()
    midnight = F.convert_timezone(F.lit(session.tz), F.lit("UTC"), F.col("day").cast("timestamp_ntz"))
    reached = midnight >= utc_wall_time(F.timestamp_micros(as_of - F.lit(reach_days * 86_400_000_000)))
    return missing.withColumn("hole", F.col("place") - number).groupBy("symbol", "hole").agg(
        F.min("day").alias("from_date"),
        F.max("day").alias("to_date"),
        F.count(F.lit(1)).alias("missing_days"),
        F.min(F.when(reached, F.col("day"))).alias("request_from"),
    ).drop("hole")


def watchlist_coverage(watchlist: DataFrame, landed: DataFrame, stored: DataFrame,
                       session: Session = Session()) -> DataFrame:
    """Per followed symbol: its last fetch, its last bar and the trading dates it has missed since.

    A trading date is a day on which any symbol has a bar, landed or stored. Rows are first
    reduced to one per symbol and day. The calendar is one array, as long as there are
    trading dates, that a scalar subquery hands to every symbol.
    """
    def day(ts: Column) -> Column:
        return F.to_date(local_wall_time(ts, session.tz))

    days = bar_days(landed, stored, session)
    calendar = calendar_of(days)
    latest = days.groupBy("symbol").agg(F.max("last_fetch").alias("last_fetch"), F.max("last_bar").alias("last_bar"))
    missed = F.filter("calendar", lambda d: F.col("last_bar").isNull() | (d > day(F.col("last_bar"))))
    mine = followed(watchlist).select("symbol").join(latest, "symbol", "left")
    return mine.withColumn("calendar", calendar).select(
        "symbol", "last_fetch", "last_bar", F.size(missed).cast("long").alias("missed_days")
    )

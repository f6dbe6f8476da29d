"""How long a bar gap stays open: the first later bar that trades back to the previous close.

A gap may close the same minute or years later, so neither a fixed window nor a join with
all later bars will do. The search goes by month. A running extreme from the end of each
month tells whether the gap closes in its own month; if not, a short list of monthly
extremes per symbol names the month. The bar itself is then looked up among that
month's bars only, so no task holds more than one month of one symbol.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions.time import Session, local_wall_time, utc_date
from barsmith.operators import series
from barsmith.operators.bars import clean_prices
from barsmith.operators.gaps import prev_bar_close, reversion_gap, significant_gaps

MONTH_KEY = ["symbol", "month"]


def first_at_most(values: np.ndarray, starts: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """For each query, the first position from its start whose value is at most its limit; ``len(values)`` if none.

    Minima over spans of 1, 2, 4, ... values let each query skip the longest spans that
    stay above its limit first. NaN values never match.
    """
    n = len(values)
    spans = [np.append(np.where(np.isnan(values), np.inf, values), -np.inf)]
    while 1 << len(spans) <= n:
        half = 1 << (len(spans) - 1)
        last = spans[-1]
        spans.append(np.minimum(last, np.append(last[half:], np.full(half, -np.inf))))
    at = starts.copy()
    for k in reversed(range(len(spans))):
        at = np.where(spans[k][np.minimum(at, n)] > limits, at + (1 << k), at)
    return np.minimum(at, n)


def _closing_bars(gaps: pd.DataFrame, bars: pd.DataFrame) -> pd.DataFrame:
    """``fill_ts`` of gaps that close within the month of ``bars``; no rows for a month without such gaps."""
    if gaps.empty:
        return gaps[["symbol", "ts"]].assign(fill_ts=gaps["ts"])
    bars = bars.sort_values("ts")
    times = bars["ts"].to_numpy()
    starts = np.searchsorted(times, gaps["ts"].to_numpy())
    target, up = gaps["prev_close"].to_numpy(), gaps["up"].to_numpy()
    at = np.where(
        up,
        first_at_most(bars["low"].to_numpy(float), starts, target),
        first_at_most(-bars["high"].to_numpy(float), starts, -target),
    )
    return gaps[["symbol", "ts"]].assign(fill_ts=times[at])


def gap_fill_time(bars: DataFrame, min_abs_pct: float = 0.5, session: Session = Session()) -> DataFrame:
    """Minutes from each significant bar gap until price first returns to the previous close.

    The gap bar itself counts, and so does any later day. A gap up closes at a low at or
    below the previous close, a gap down at a high at or above it. Gaps never closed keep
    NULL times. ``gap_pct`` is rounded and positive when the bar opened lower. NaN prices
    count as missing: no gap closes there.
    """
    bars = clean_prices(bars)
    priced = prev_bar_close(series.pruned(bars, "symbol", "ts", "open", "high", "low", "close"))
    by_month = priced.withColumn("month", F.trunc(utc_date(F.col("ts")), "month"))
    onward = Window.partitionBy(*MONTH_KEY).orderBy(F.col("ts").desc()).rowsBetween(Window.unboundedPreceding, 0)
    view = reversion_gap(
        by_month.withColumn("_low", F.min("low").over(onward)).withColumn("_high", F.max("high").over(onward))
    )
    gaps = significant_gaps(view, min_abs_pct).select(
        *MONTH_KEY, "ts", "gap_pct", "prev_close", "_low", "_high", (F.col("open") > F.col("prev_close")).alias("up")
    )

    # Renamed to themselves, so that Spark can tell these columns from those of the gaps.
    plain = bars.select(
        F.trunc(utc_date(F.col("ts")), "month").alias("month"), *[F.col(c).alias(c) for c in ("symbol", "ts", "low", "high")]
    )
    # One entry per month with bars, so a symbol's list is bounded by the calendar.
    extremes = (
        plain.groupBy(*MONTH_KEY).agg(F.min("low").alias("low"), F.max("high").alias("high"))
        .groupBy("symbol").agg(F.collect_list(F.struct("month", "low", "high")).alias("_months"))
    )

    def closes(low, high):
        return F.when(F.col("up"), low <= F.col("prev_close")).otherwise(high >= F.col("prev_close"))

    later = F.filter("_months", lambda m: (m["month"] > F.col("month")) & closes(m["low"], m["high"]))
    fill_month = F.when(closes(F.col("_low"), F.col("_high")), F.col("month")).otherwise(
        F.array_min(F.transform(later, lambda m: m["month"]))
    )
    placed = gaps.join(extremes, "symbol").select("symbol", "ts", "prev_close", "up", fill_month.alias("month"))
    found = (
        placed.filter(F.col("month").isNotNull()).groupBy(*MONTH_KEY)
        .cogroup(plain.groupBy(*MONTH_KEY))
        .applyInPandas(_closing_bars, "symbol string, ts timestamp, fill_ts timestamp")
    )
    minutes = (F.unix_micros("fill_ts") - F.unix_micros("ts")) / F.lit(60_000_000)
    same_day = F.to_date(local_wall_time(F.col("fill_ts"), session.tz)) == F.to_date(local_wall_time(F.col("ts"), session.tz))
    return gaps.join(found, ["symbol", "ts"], "left").select(
        "symbol",
        "ts",
        "gap_pct",
        "prev_close",
        "fill_ts",
        minutes.cast("double").alias("minutes_to_fill"),
        F.coalesce(same_day, F.lit(False)).alias("filled_same_day"),
    )

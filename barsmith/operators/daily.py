"""Daily sessions: roll bars up to exchange trading days and derive day features.

All daily aggregates of a day are computed in one grouped aggregation keyed
by (symbol, trading_date), a hash aggregate with partial combining before the
shuffle. The daily table is small (symbols x days), and its moving averages
are windows partitioned by symbol.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions.numeric import pct, safe_div
from barsmith.functions.time import Session
from barsmith.operators.bars import localize

DAY_KEY = ("symbol", "trading_date")


def _localized(bars: DataFrame, session: Session) -> DataFrame:
    return bars if "tod" in bars.columns else localize(bars, session)


def daily_session_summary(bars: DataFrame, session: Session = Session()) -> DataFrame:
    """One row per (symbol, trading_date) with bars.

    - ``pre_market_open``: open of the earliest bar at or after the pre-market
      open (04:00 local), NULL if there is none.
    - ``regular_close``: close of the latest bar at or before the regular close
      (16:00 local), normally the bar starting at 16:00.
    - ``daily_total_volume`` and ``daily_raw_vwap`` over all of the day's bars;
      the VWAP is NULL when the volume sum is 0 or NULL.
    - ``rth_high`` / ``rth_low`` over bars from 09:30 to 16:00 inclusive.
    """
    b = _localized(bars, session)
    tod = F.col("tod")
    in_rth = (tod >= session.rth_open) & (tod <= session.rth_close)
    return b.groupBy(*DAY_KEY).agg(
        F.min_by("open", F.when(tod >= session.premarket_open, F.col("ts"))).alias("pre_market_open"),
        F.max_by("close", F.when(tod <= session.rth_close, F.col("ts"))).alias("regular_close"),
        F.sum("volume").alias("daily_total_volume"),
        safe_div(F.sum(F.col("close") * F.col("volume")), F.sum("volume")).alias("daily_raw_vwap"),
        F.max(F.when(in_rth, F.col("high"))).alias("rth_high"),
        F.min(F.when(in_rth, F.col("low"))).alias("rth_low"),
    )


def _by_day(n: int | None = None):
    w = Window.partitionBy("symbol").orderBy("trading_date")
    return w if n is None else w.rowsBetween(-(n - 1), 0)


def daily_moving_averages(daily: DataFrame, n: int = 20) -> DataFrame:
    """20-row means of regular close, day volume and day VWAP per symbol (NULLs skipped)."""
    w = _by_day(n)
    return daily.select(
        "*",
        F.avg("regular_close").over(w).alias(f"daily_sma_{n}"),
        F.avg("daily_total_volume").over(w).alias(f"daily_vol_ma_{n}"),
        F.avg("daily_raw_vwap").over(w).alias(f"daily_vwap_{n}"),
    )


def prior_day_features(daily: DataFrame, n: int = 20) -> DataFrame:
    """Daily moving averages and their values on the previous row (previous day with bars).

    The previous row is the previous day that has bars, not the previous
    calendar day; the first day of a symbol has NULL previous values.
    """
    ma = daily_moving_averages(daily, n)
    w = _by_day()
    return ma.select(
        "*",
        F.lag("regular_close").over(w).alias("prev_regular_close"),
        F.lag(f"daily_sma_{n}").over(w).alias(f"prev_daily_sma_{n}"),
        F.lag(f"daily_vol_ma_{n}").over(w).alias(f"prev_daily_vol_ma_{n}"),
        F.lag(f"daily_vwap_{n}").over(w).alias(f"prev_daily_vwap_{n}"),
    )


def overnight_gap(daily: DataFrame) -> DataFrame:
    """``gap_value`` and ``gap_percentage`` of the pre-market open over the previous regular close.

    Days missing either price are dropped; the percentage is NULL at a zero close.
    """
    open_, prev = F.col("pre_market_open"), F.col("prev_regular_close")
    return (
        daily.filter(prev.isNotNull() & open_.isNotNull())
        .withColumn("gap_value", open_ - prev)
        .withColumn("gap_percentage", pct(open_ - prev, prev))
    )


def above_ma(daily: DataFrame) -> DataFrame:
    """``is_above_ma_20``: 1 if the open is strictly above the prior day's 20-day average, else 0."""
    sma = F.col("sma_20_daily")
    return daily.withColumn("is_above_ma_20", F.when(F.col("pre_market_open") > sma, F.lit(1)).otherwise(F.lit(0)))


def daily_trend(daily: DataFrame) -> DataFrame:
    """``daily_trend``: UPWARD if the previous close is strictly above the prior 20-day average, else DOWNWARD."""
    up = F.col("prev_regular_close") > F.col("sma_20_daily")
    return daily.withColumn("daily_trend", F.when(up, F.lit("UPWARD")).otherwise(F.lit("DOWNWARD")))


def gap_filled(daily: DataFrame) -> DataFrame:
    """``gap_filled_flag``: 1 when regular hours traded back to the previous close.

    A gap up fills when the RTH low reaches the previous close, a gap down when
    the RTH high does. A zero gap, or a day without RTH bars, did not fill.
    """
    open_, prev = F.col("pre_market_open"), F.col("prev_regular_close")
    flag = (
        F.when((open_ > prev) & (F.col("rth_low") <= prev), F.lit(1))
        .when((open_ < prev) & (F.col("rth_high") >= prev), F.lit(1))
        .otherwise(F.lit(0))
    )
    return daily.withColumn("gap_filled_flag", flag)


GOLD_COLUMNS = (
    "symbol",
    "trading_date",
    "pre_market_open",
    "prev_regular_close",
    "gap_value",
    "gap_percentage",
    "sma_20_daily",
    "is_above_ma_20",
    "daily_trend",
    "gap_filled_flag",
    "prev_daily_vol_ma_20",
    "prev_daily_vwap_20",
)


def gap_features(features: DataFrame) -> DataFrame:
    """Overnight gap, trend, position against the average and whether the gap filled.

    Works on the output of :func:`prior_day_features` and keeps only days with a
    pre-market open and a previous regular close. Dropped days have already
    filled their slots in the moving-average frames. NULL comparisons count as
    false, so ties and NULLs take the else branch.
    """
    days = features.withColumn("sma_20_daily", F.col("prev_daily_sma_20"))
    out = gap_filled(daily_trend(above_ma(overnight_gap(days))))
    return out.select(*GOLD_COLUMNS)


def gold_gap_signals(bars: DataFrame, session: Session = Session()) -> DataFrame:
    """Daily gap table: per symbol and trading day, the overnight gap and its features."""
    return gap_features(prior_day_features(daily_session_summary(bars, session)))


def traded_daily_vwap(bars: DataFrame, session: Session = Session()) -> DataFrame:
    """Daily VWAP over bars with positive volume; days without traded volume disappear."""
    b = _localized(bars, session).filter(F.col("volume") > 0)
    return b.groupBy("symbol", F.col("trading_date").alias("trade_date")).agg(
        safe_div(F.sum(F.col("close") * F.col("volume")), F.sum("volume")).alias("vwap")
    )


def daily_vwma(daily_vwap: DataFrame, n: int = 20) -> DataFrame:
    """``vwma_20d``: plain mean of the last ``n`` daily VWAPs per symbol."""
    w = Window.partitionBy("symbol").orderBy("trade_date").rowsBetween(-(n - 1), 0)
    return daily_vwap.select("symbol", "trade_date", "vwap", F.avg("vwap").over(w).alias(f"vwma_{n}d"))


def attach_daily_features(bars: DataFrame, features: DataFrame, session: Session = Session()) -> DataFrame:
    """Give every bar the prior day's 20-day close and volume averages of its trading day.

    ``features`` is :func:`prior_day_features` output (before any gap filter).
    The daily side is one row per symbol and day, far smaller than the bars,
    and the join is an equi-join on (symbol, trading_date).
    """
    b = _localized(bars, session)
    f = features.select(
        "symbol",
        "trading_date",
        F.col("prev_daily_sma_20").alias("sma_20_daily"),
        F.col("prev_daily_vol_ma_20").alias("vol_ma_20_daily"),
    )
    return b.join(f, list(DAY_KEY), "left")

"""Trade signals and gap-up screens."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions.numeric import pct, safe_div
from barsmith.functions.time import Session, local_wall_time, seconds_of_day, to_seconds, utc_date

SHORT = "SHORT"
LONG = "LONG"
NONE = "NONE"


def gap_signal(gold: DataFrame, threshold: float = 1.0) -> DataFrame:
    """Add ``signal``: fade the overnight gap when it exceeds ``threshold`` percent.

    SHORT a gap up, LONG a gap down; NONE at or below the threshold or when the
    gap percentage is NULL. Exactly ``threshold`` is NONE.
    """
    big = F.abs(F.col("gap_percentage")) > F.lit(threshold)
    signal = F.when(big & (F.col("gap_value") > 0), F.lit(SHORT)).when(big, F.lit(LONG)).otherwise(F.lit(NONE))
    return gold.withColumn("signal", signal)


def latest_per_symbol(df: DataFrame, by: str, k: int = 1) -> DataFrame:
    """The ``k`` most recent rows of each symbol by column ``by``.

    A rank filter over a descending window; Spark inserts a partial group limit
    before the shuffle, so at most ``k`` rows per symbol leave each task.
    """
    w = Window.partitionBy("symbol").orderBy(F.col(by).desc())
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= k).drop("_rn")


def newest_first(df: DataFrame, by: str, limit: int | None = None) -> DataFrame:
    """Sort by ``by`` descending then symbol; optionally keep the first ``limit`` rows."""
    out = df.orderBy(F.col(by).desc_nulls_first(), F.col("symbol").asc())
    return out.limit(limit) if limit is not None else out


def scan_signals(gold: DataFrame, threshold: float = 1.0) -> DataFrame:
    """Signal for each symbol's latest gap day, with its trading date.

    The latest row is not checked against today; an empty gap table gives no rows.
    """
    latest = latest_per_symbol(gold, "trading_date")
    return gap_signal(latest, threshold).select(
        "symbol", "trading_date", "gap_value", "gap_percentage", "sma_20_daily", "signal"
    )


def signal_history(gold: DataFrame, threshold: float = 1.0) -> DataFrame:
    """The signal decision for every gap day, for study of past signals."""
    return gap_signal(gold, threshold).select(
        "symbol", "trading_date", "gap_value", "gap_percentage", "gap_filled_flag", "signal"
    )


def proven_signals(history: DataFrame, target_pct: float = 70.0) -> DataFrame:
    """LONG and SHORT signals whose symbol and direction had filled often enough on earlier days.

    ``history`` is :func:`signal_history`. A direction's first signal has no past and is left out.
    """
    earlier = Window.partitionBy("symbol", "signal").orderBy("trading_date").rowsBetween(Window.unboundedPreceding, -1)
    past = history.filter(F.col("signal") != NONE).select(
        "symbol",
        "trading_date",
        "signal",
        "gap_percentage",
        F.count(F.lit(1)).over(earlier).alias("past_signals"),
        F.count_if(F.col("gap_filled_flag") == 1).over(earlier).alias("past_filled"),
    )
    rate = F.try_divide(F.col("past_filled") * 100, F.col("past_signals")).cast("double")
    return past.withColumn("past_fill_rate_pct", rate).filter(F.col("past_fill_rate_pct") >= target_pct)


def gap_up_signals(gold: DataFrame, daily: DataFrame, lo: float = 2.0, hi: float = 5.0, vol_mult: float = 1.2) -> DataFrame:
    """Historical screen of gap-up days.

    Gap between ``lo`` and ``hi`` percent (inclusive), open above the prior
    20-day average close, whole-day volume above ``vol_mult`` times its prior
    20-day average. Whole-day volume is known only after the close, so this is
    a look-back screen.
    """
    vols = daily.select("symbol", "trading_date", "daily_total_volume")
    j = gold.join(vols, ["symbol", "trading_date"], "inner")
    keep = (
        F.col("gap_percentage").between(lo, hi)
        & (F.col("pre_market_open") > F.col("sma_20_daily"))
        & (F.col("daily_total_volume") > F.lit(vol_mult) * F.col("prev_daily_vol_ma_20"))
    )
    return j.filter(keep).select(
        "symbol",
        "trading_date",
        "gap_percentage",
        "pre_market_open",
        "sma_20_daily",
        "daily_total_volume",
        "prev_daily_vol_ma_20",
    )


def sma_deviation(bars_with_features: DataFrame) -> DataFrame:
    """Close minus the prior day's 20-day average close, in dollars and as a percent of the average."""
    dev = F.col("close") - F.col("sma_20_daily")
    return bars_with_features.withColumn("deviation_val", dev).withColumn(
        "deviation_pct", pct(dev, F.col("sma_20_daily"))
    )


SCREEN_COLUMNS = ("symbol", "ts", "open", "high", "low", "close", "volume", "gap_pct", "sma_20_daily", "vol_ma_20_daily")


def gap_up_screen(bars_with_features: DataFrame, lo: float = 1.0, hi: float = 10.0, at: str | None = None,
                  session: Session = Session()) -> DataFrame:
    """Bars that opened ``lo``-``hi`` percent above the previous close and closed above the prior 20-day average.

    Input: bars with ``gap_pct`` (unrounded, positive up), ``sma_20_daily`` and
    ``vol_ma_20_daily``. Every bar of the day qualifies unless ``at`` names one
    local time of day. A NULL in any tested value drops the bar.
    """
    keep = F.col("gap_pct").between(lo, hi) & (F.col("close") > F.col("sma_20_daily"))
    out = bars_with_features.filter(keep)
    if at is not None:
        out = out.filter(seconds_of_day(local_wall_time(F.col("ts"), session.tz)) == F.lit(to_seconds(at)))
    return out.select(*SCREEN_COLUMNS)


def screen_refinements(screen: DataFrame, vol_mult: float | None = None, since: Column | None = None,
                       max_range: float | None = None) -> DataFrame:
    """Optional extra screen filters, one per argument given.

    - ``vol_mult``: bar volume above ``vol_mult`` times the prior day's 20-day
      average day volume (one bar against a whole day, so it rarely passes).
    - ``since``: bars at or after this instant.
    - ``max_range``: ``(high - low) / sma_20_daily`` strictly below this.
    """
    out = screen
    if vol_mult is not None:
        out = out.filter(F.col("volume") > F.lit(vol_mult) * F.col("vol_ma_20_daily"))
    if since is not None:
        out = out.filter(F.col("ts") >= since)
    if max_range is not None:
        out = out.filter(safe_div(F.col("high") - F.col("low"), F.col("sma_20_daily")) < F.lit(max_range))
    return out


def recent_cutoff(as_of: Column) -> Column:
    """Start of the UTC date of ``as_of`` minus one day, as an instant."""
    day = F.date_sub(utc_date(as_of), 1)
    return F.timestamp_seconds(F.unix_date(day).cast("long") * F.lit(86400))

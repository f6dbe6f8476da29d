"""Daily-session jobs over the stored bar table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.operators import daily
from barsmith.operators.bars import localize
from barsmith.plans.context import stored_bars
from barsmith.sources.sinks import publish
from barsmith.sources.workspace import run_dir


def localize_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored bar with its New York wall-clock time and trading date."""
    return localize(stored_bars(spark, tables_dir)).select("symbol", "ts", "local_time", "trading_date")


def daily_session_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol and New York trading day: pre-market open, regular close, volume, VWAP, RTH range."""
    return daily.daily_session_summary(stored_bars(spark, tables_dir))


def prior_day_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trading day, the 20-day moving averages and the previous day's values."""
    f = daily.prior_day_features(daily.daily_session_summary(stored_bars(spark, tables_dir)))
    return f.select(
        "symbol",
        "trading_date",
        "daily_sma_20",
        "daily_vol_ma_20",
        "daily_vwap_20",
        "prev_regular_close",
        "prev_daily_sma_20",
        "prev_daily_vol_ma_20",
        "prev_daily_vwap_20",
    )


def gold_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily gap table over the stored bars, not yet published."""
    return daily.gold_gap_signals(stored_bars(spark, tables_dir))


def gold_gap_signals(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Build the daily gap table and publish it, replacing the previous version.

    Returns the published table. ``out_root`` defaults to a fresh folder in the
    cluster's shared folder.
    """
    root = out_root or run_dir(spark, "gold")
    return publish(gold_table(spark, tables_dir), root, "gold_gap_signals")


def daily_vwma(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily VWAP over traded bars and its 20-day plain moving average."""
    return daily.daily_vwma(daily.traded_daily_vwap(stored_bars(spark, tables_dir)))


def daily_features_per_bar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bar with the prior day's 20-day close and volume averages of its trading day."""
    bars = localize(stored_bars(spark, tables_dir))
    feats = daily.prior_day_features(daily.daily_session_summary(bars))
    return daily.attach_daily_features(bars, feats).select(
        "symbol", "ts", "open", "high", "low", "close", "volume", "trading_date", "sma_20_daily", "vol_ma_20_daily"
    )


def cumulative_volume_local(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running volume per symbol that resets at each New York trading date."""
    from barsmith.operators.indicators import cumulative_volume

    bars = localize(stored_bars(spark, tables_dir))
    out = cumulative_volume(bars, date_col=F.col("trading_date"), name="cumulative_volume")
    return out.select("symbol", "ts", "trading_date", "volume", "cumulative_volume")

"""Printable review copies of screens and the daily gap table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.functions.numeric import round2
from barsmith.functions.time import utc_wall_time

REPORT_NUMBERS = ("open", "high", "low", "close", "volume", "gap_pct", "sma_20_daily", "vol_ma_20_daily")


def format_bar_report(screen: DataFrame) -> DataFrame:
    """Bar time as ``yyyy-MM-dd HH:mm`` (UTC) and eight numeric columns rounded to 2 places."""
    return screen.select(
        "symbol",
        F.date_format(utc_wall_time(F.col("ts")), "yyyy-MM-dd HH:mm").alias("timestamp"),
        *[round2(F.col(c).cast("double")).alias(c) for c in REPORT_NUMBERS],
    )


def format_gold_report(gold: DataFrame) -> DataFrame:
    """Daily gap table for review: rounded prices and gaps, no average column, newest day first.

    Flags and trend keep the values computed before rounding.
    """
    return gold.select(
        "symbol",
        "trading_date",
        "pre_market_open",
        round2(F.col("prev_regular_close")).alias("prev_regular_close"),
        round2(F.col("gap_value")).alias("gap_value"),
        round2(F.col("gap_percentage")).alias("gap_percentage"),
        "is_above_ma_20",
        "daily_trend",
        "gap_filled_flag",
        "prev_daily_vol_ma_20",
        round2(F.col("prev_daily_vwap_20")).alias("prev_daily_vwap_20"),
    ).orderBy(F.col("trading_date").desc(), F.col("symbol").asc())

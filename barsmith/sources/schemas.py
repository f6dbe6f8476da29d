"""Declared schemas of the bar tables. Nothing is inferred on read."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

PRICE_COLUMNS = ("open", "high", "low", "close")
BAR_COLUMNS = ("open", "high", "low", "close", "volume")

# Raw vendor fetches as landed: one row per bar per fetch.
LANDED = StructType(
    [
        StructField("batch_id", LongType()),
        StructField("fetched_at", TimestampType()),
        StructField("symbol", StringType()),
        StructField("datetime", TimestampType()),
        StructField("open", DoubleType()),
        StructField("high", DoubleType()),
        StructField("low", DoubleType()),
        StructField("close", DoubleType()),
        StructField("volume", LongType()),
        StructField("dividends", DoubleType()),
        StructField("stock_splits", DoubleType()),
    ]
)

# The stored (bronze) bar table. EXTRACTED_AT is the legacy name of LOAD_TIME;
# older rows carry only it, so a reader folds it into LOAD_TIME.
STORED = StructType(
    [
        StructField("symbol", StringType()),
        StructField("DATETIME", TimestampType()),
        StructField("OPEN", DoubleType()),
        StructField("HIGH", DoubleType()),
        StructField("LOW", DoubleType()),
        StructField("CLOSE", DoubleType()),
        StructField("VOLUME", LongType()),
        StructField("LOAD_TIME", TimestampType()),
        StructField("EXTRACTED_AT", TimestampType()),
    ]
)

# What an ingest run appends to the stored table.
APPENDED = StructType([f for f in STORED.fields if f.name != "EXTRACTED_AT"])

# The latest stored bar time of each symbol.
MARKS = StructType([StructField("symbol", StringType()), StructField("hwm", TimestampType())])

WATCHLIST = StructType(
    [
        StructField("symbol", StringType()),
        StructField("display_name", StringType()),
        StructField("exchange", StringType()),
        StructField("added_at", TimestampType()),
        StructField("lookback_days", IntegerType()),
        StructField("active", BooleanType()),
        StructField("removed_at", TimestampType()),
    ]
)

# Canonical typed bars, the input of every analytic operator.
BARS = StructType(
    [
        StructField("symbol", StringType()),
        StructField("ts", TimestampType()),
        StructField("open", DoubleType()),
        StructField("high", DoubleType()),
        StructField("low", DoubleType()),
        StructField("close", DoubleType()),
        StructField("volume", LongType()),
    ]
)

TABLE_SCHEMAS = {
    "landed_bars": LANDED,
    "bronze_bars": STORED,
    "watchlist": WATCHLIST,
}

# The indicator table.
SILVER = StructType(
    [
        *BARS.fields,
        StructField("sma_20", DoubleType()),
        StructField("vol_ma_20", DoubleType()),
        StructField("vwap_20", DoubleType()),
        StructField("daily_cumulative_vol", LongType()),
        StructField("ema_20", DoubleType()),
    ]
)

# Derived daily tables, as published.
DAILY = StructType(
    [
        StructField("symbol", StringType()),
        StructField("trading_date", DateType()),
        StructField("pre_market_open", DoubleType()),
        StructField("regular_close", DoubleType()),
        StructField("daily_total_volume", LongType()),
        StructField("daily_raw_vwap", DoubleType()),
        StructField("rth_high", DoubleType()),
        StructField("rth_low", DoubleType()),
    ]
)

GOLD = StructType(
    [
        StructField("symbol", StringType()),
        StructField("trading_date", DateType()),
        StructField("pre_market_open", DoubleType()),
        StructField("prev_regular_close", DoubleType()),
        StructField("gap_value", DoubleType()),
        StructField("gap_percentage", DoubleType()),
        StructField("sma_20_daily", DoubleType()),
        StructField("is_above_ma_20", IntegerType()),
        StructField("daily_trend", StringType()),
        StructField("gap_filled_flag", IntegerType()),
        StructField("prev_daily_vol_ma_20", DoubleType()),
        StructField("prev_daily_vwap_20", DoubleType()),
    ]
)

SIGNALS = StructType(
    [
        StructField("symbol", StringType()),
        StructField("trading_date", DateType()),
        StructField("gap_value", DoubleType()),
        StructField("gap_percentage", DoubleType()),
        StructField("sma_20_daily", DoubleType()),
        StructField("signal", StringType()),
    ]
)

TRADES = StructType(
    [
        StructField("symbol", StringType()),
        StructField("trading_date", DateType()),
        StructField("signal", StringType()),
        StructField("entry_price", DoubleType()),
        StructField("exit_ts", TimestampType()),
        StructField("exit_price", DoubleType()),
        StructField("exit_reason", StringType()),
        StructField("return_pct", DoubleType()),
    ]
)

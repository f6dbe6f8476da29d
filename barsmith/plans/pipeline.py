"""The scheduled daily run: ingest, update indicators and gap table, emit signals.

Stages run in order and each starts only after the previous one has
succeeded (an exception stops the run). Every stage is idempotent: ingest
appends only bars after the marks, and the tables take in what the store has
gained since they were last updated, also by a run that was stopped.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.operators import daily, indicators
from barsmith.operators.bars import canonical_bars
from barsmith.operators.coverage import followed, ticker
from barsmith.operators.ingest import MICROS_PER_DAY
from barsmith.plans.bar_jobs import SILVER_COLUMNS
from barsmith.plans.daily_tables import DailyTables
from barsmith.plans.ingest_jobs import ingest_into_store
from barsmith.sources.sinks import publish
from barsmith.sources.store import BarStore
from barsmith.sources.tables import read_landed, read_watchlist, table_path
from barsmith.sources.workspace import run_dir


@dataclass(frozen=True)
class RunResult:
    appended: DataFrame
    silver: DataFrame
    gold: DataFrame
    signals: DataFrame


def listed_symbols(watchlist: DataFrame) -> DataFrame:
    """Active watchlist symbols, trimmed and upper-cased."""
    return watchlist.filter(F.col("active")).select(F.upper(F.trim(F.col("symbol"))).alias("symbol")).distinct()


def publish_tables(bars: DataFrame, out_root: str) -> tuple[DataFrame, DataFrame]:
    """Publish the indicator table and the gap table over ``bars``."""
    silver = publish(indicators.silver_indicators(bars).select(*SILVER_COLUMNS), out_root, "silver_indicators")
    return silver, publish(daily.gold_gap_signals(bars), out_root, "gold_gap_signals")


def run_daily(spark: SparkSession, landed: DataFrame, watchlist: DataFrame, store: BarStore, out_root: str,
              now: dt.datetime | Column | None = None) -> RunResult:
    """One scheduled run over ``store``; tables are published under ``out_root``."""
    listed = listed_symbols(watchlist)
    mine = landed.join(listed, "symbol", "left_semi")
    appended = ingest_into_store(spark, mine, store, now)

    tables = DailyTables(out_root)
    tables.update(spark, store)
    gold = tables.gaps.read(spark, "gold_gap_signals")
    latest = tables.gaps.read(spark, "signals").join(listed, "symbol", "left_semi")
    return RunResult(appended, tables.indicators(spark), gold, publish(latest, out_root, "signals"))


def daily_run(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Run the daily pipeline on a store continuing the given stored table; returns the signals."""
    root = out_root or run_dir(spark, "daily")
    store = BarStore(f"{root}/store", (table_path(tables_dir, "bronze_bars"),))
    landed = read_landed(spark, tables_dir)
    return run_daily(spark, landed, read_watchlist(spark, tables_dir), store, root).signals


def first_window(landed: DataFrame, watchlist: DataFrame, lookback_days: int = 60) -> DataFrame:
    """Landed rows of followed symbols within each symbol's look-back before the latest fetch.

    Symbols match whatever their case and surrounding spaces. A day has 24 hours.
    """
    as_of = landed.select(F.max("fetched_at")).scalar()
    look = followed(watchlist).select(F.col("symbol").alias("_ticker"), "lookback_days")
    days = F.coalesce("lookback_days", F.lit(lookback_days)).cast("long")
    since = F.timestamp_micros(F.unix_micros(as_of) - days * MICROS_PER_DAY)
    mine = landed.join(look, ticker(landed["symbol"]) == F.col("_ticker"))
    return mine.filter(F.col("datetime") >= since).select(*landed.columns)


def first_run(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Load the look-back window into a new store and build every table; returns the gap table.

    Run again over the same fetches, it finds the store, adds nothing and publishes the same rows.
    """
    root = out_root or run_dir(spark, "first")
    store = BarStore(f"{root}/store")
    ingest_into_store(spark, first_window(read_landed(spark, tables_dir), read_watchlist(spark, tables_dir)), store)
    return publish_tables(canonical_bars(store.read(spark)), root)[1]

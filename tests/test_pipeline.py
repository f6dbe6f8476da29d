"""The daily run is repeatable: a second run appends nothing and returns the same signals."""

import os

from pyspark.sql import functions as F

from barsmith.operators.bars import canonical_bars
from barsmith.operators.daily import gold_gap_signals
from barsmith.operators.indicators import silver_indicators
from barsmith.plans import daily_tables
from barsmith.plans.ingest_jobs import ingest_into_store
from barsmith.plans.pipeline import listed_symbols, run_daily
from barsmith.sources.store import BarStore
from barsmith.sources.tables import read_landed, read_watchlist
from tests.conftest import data_root
from tests.frames import assert_same_rows


def test_rerun_adds_nothing(spark, scratch):
    tables = os.path.join(data_root(), "sf0.001")
    store = BarStore(f"{scratch}/store", (f"{tables}/bronze_bars.parquet",))
    landed, watch = read_landed(spark, tables), read_watchlist(spark, tables)
    listed = listed_symbols(watch)

    first = run_daily(spark, landed, watch, store, f"{scratch}/out")
    appended = first.appended.count()
    unlisted = first.appended.join(listed, "symbol", "left_anti").count()
    signals_1 = sorted(tuple(r) for r in first.signals.collect())
    stored_1 = store.read(spark).count()

    second = run_daily(spark, landed, watch, store, f"{scratch}/out")
    assert appended > 0 and unlisted == 0
    assert second.appended.count() == 0
    assert store.read(spark).count() == stored_1
    assert sorted(tuple(r) for r in second.signals.collect()) == signals_1
    assert {r[0] for r in signals_1} <= {r["symbol"] for r in listed.collect()}

    silver = second.silver
    assert silver.count() == silver.select("symbol", "ts").distinct().count()
    assert silver.filter(F.col("ema_20") != F.col("close")).count() == 0


def test_updated_tables_equal_a_full_rebuild(spark, scratch, monkeypatch):
    monkeypatch.setattr(daily_tables, "MOST_PIECES", 3)
    tables = os.path.join(data_root(), "sf0.001")
    store = BarStore(f"{scratch}/store", (f"{tables}/bronze_bars.parquet",))
    landed, watch = read_landed(spark, tables), read_watchlist(spark, tables)
    # A first run over nothing, then parts of the day and whole days; the last run's tables catch up with two ingests.
    cuts = ["2026-01-01", "2026-03-02 15:00", "2026-03-02 18:30", "2026-03-03 10:00", "2026-03-20", "2026-04-10 16:00"]
    for cut in cuts:
        run = run_daily(spark, landed.filter(F.col("datetime") < F.lit(cut).cast("timestamp")), watch, store, f"{scratch}/out")
    ingest_into_store(spark, landed.filter(F.col("datetime") < F.lit("2026-04-20").cast("timestamp")), store)
    run = run_daily(spark, landed, watch, store, f"{scratch}/out")

    bars = canonical_bars(store.read(spark))
    full = silver_indicators(bars).toPandas()
    assert_same_rows(run.silver, full, ["symbol", "ts"])
    assert_same_rows(run.gold, gold_gap_signals(bars).toPandas(), ["symbol", "trading_date"])
    store.replace_days(store.read(spark).filter("symbol = 'none'"))
    assert run_daily(spark, landed, watch, store, f"{scratch}/out").silver.count() == len(full)


def test_all_tables_are_built_from_one_pass_over_the_store(spark, scratch, monkeypatch):
    reads, plain = [], BarStore.read
    monkeypatch.setattr(BarStore, "read", lambda *a: reads.append(1) or plain(*a))
    store = BarStore(f"{scratch}/store", (os.path.join(data_root(), "sf0.001", "bronze_bars.parquet"),))
    daily_tables.DailyTables(f"{scratch}/out").update(spark, store)
    assert len(reads) == 1

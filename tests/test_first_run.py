"""The first run, the move to a managed table, and the replay, over the smallest tables."""

import os

import pytest
from pyspark.sql import functions as F

from barsmith.operators import signals, trades
from barsmith.operators.bars import canonical_bars
from barsmith.operators.daily import gold_gap_signals
from barsmith.plans.context import read_landed, read_stored
from barsmith.plans.ingest_jobs import migrate_stored_bars
from barsmith.plans.pipeline import first_run, first_window
from barsmith.sources.named_tables import create_namespace, drop_table, reload_table
from barsmith.sources.schemas import WATCHLIST
from barsmith.sources.store import BarStore, high_water_marks
from barsmith.streaming.ingest_stream import ingest_fetches, signal_replay, stream_trade_exits
from tests.conftest import data_root
from tests.landed_fixture import landed_rows


@pytest.fixture(scope="module")
def tables():
    return os.path.join(data_root(), "sf0.001")


def test_a_second_first_run_adds_nothing(spark, tables, scratch):
    first = sorted(map(str, first_run(spark, tables, scratch).collect()))
    stored = BarStore(f"{scratch}/store").read(spark).count()
    assert first and stored
    assert sorted(map(str, first_run(spark, tables, scratch).collect())) == first
    assert BarStore(f"{scratch}/store").read(spark).count() == stored


def test_first_window_follows_each_symbols_look_back(spark):
    def item(symbol, days, active=True):
        return tuple({"symbol": symbol, "active": active, "lookback_days": days}.get(f.name) for f in WATCHLIST.fields)

    watchlist = spark.createDataFrame(
        [item(" abcd", 1), item("ABCD", 2), item("ABCD", 90, False), item("WXYZ", None)], WATCHLIST)
    landed = landed_rows(spark, [
        (1, "2026-03-23 12:00", "Abcd", "2026-03-21 12:00", 1.0, 1.0, 1.0, 1.0, 1),
        (1, "2026-03-23 12:00", "Abcd", "2026-03-21 11:59", 1.0, 1.0, 1.0, 1.0, 2),
        (2, "2026-03-23 11:00", "WXYZ", "2026-01-22 12:00", 1.0, 1.0, 1.0, 1.0, 3),
        (2, "2026-03-23 11:00", "WXYZ", "2026-01-22 11:59", 1.0, 1.0, 1.0, 1.0, 4),
        (3, "2026-03-23 11:00", "OTHER", "2026-03-23 10:00", 1.0, 1.0, 1.0, 1.0, 5),
    ])
    assert sorted(r["volume"] for r in first_window(landed, watchlist).collect()) == [1, 3]


def test_moving_the_stored_bars_twice_gives_the_same_table(spark, tables):
    first = sorted(map(str, migrate_stored_bars(spark, tables).collect()))
    assert len(first) == read_stored(spark, tables).select("symbol", "DATETIME").distinct().count()
    assert sorted(map(str, migrate_stored_bars(spark, tables).collect())) == first
    assert [t.name for t in spark.catalog.listTables("bars") if not t.isTemporary] == ["stored_bars"]


def test_a_table_can_be_reloaded_from_itself(spark, scratch):
    create_namespace(spark, "reloads", scratch)
    reload_table(spark.range(5), "reloads.numbers")
    assert reload_table(spark.table("reloads.numbers").where("id > 2"), "reloads.numbers").count() == 2
    drop_table(spark, "reloads.numbers")
    drop_table(spark, "reloads.numbers")
    assert not spark.catalog.tableExists("reloads.numbers")


def test_replay_ends_with_todays_scan(spark, tables):
    landed, stored = read_landed(spark, tables), read_stored(spark, tables)
    bars = canonical_bars(stored.unionByName(ingest_fetches(landed, high_water_marks(stored)), allowMissingColumns=True))
    scan = {r["symbol"]: (r["trading_date"], r["signal"]) for r in signals.scan_signals(gold_gap_signals(bars)).collect()}
    last = signal_replay(spark, tables).groupBy("symbol").agg(
        F.max_by(F.struct("trading_date", "signal"), F.struct("fetched_at", "batch_id")).alias("s"))
    got = {r["symbol"]: tuple(r["s"]) for r in last.collect()}
    assert got and got == {s: scan[s] for s in got}


def test_streamed_trades_equal_a_backtest(spark, tables, scratch):
    landed, stored = read_landed(spark, tables), read_stored(spark, tables)
    bars = canonical_bars(stored.unionByName(ingest_fetches(landed, high_water_marks(stored)), allowMissingColumns=True))
    batch = trades.gap_trades(bars, gold_gap_signals(bars)).select(*trades.TRADE_COLUMNS)
    expected = sorted(map(str, batch.collect()))
    assert expected and sorted(map(str, stream_trade_exits(spark, tables, scratch).collect())) == expected
    assert sorted(map(str, stream_trade_exits(spark, tables, scratch).collect())) == expected

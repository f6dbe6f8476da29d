"""The bar store under many runs, compaction and stops; tables that are replaced."""

import pytest
from pyspark.sql import functions as F

from barsmith.operators.bars import latest_bars, newest_bars
from barsmith.operators import indicators
from barsmith.sources import sinks, store as store_module
from barsmith.sources.store import BarStore, high_water_marks
from tests.bars_fixture import GOLDEN_BARS, stored_frame


def rows_of(store, spark):
    return sorted(map(str, store.read(spark).collect()))


def marks_of(frame):
    return {r["symbol"]: r["hwm"] for r in frame.collect()}


def test_compaction_keeps_every_row_and_run(spark, scratch):
    store = BarStore(f"{scratch}/store")
    for i in range(4):
        store.append(stored_frame(spark, GOLDEN_BARS[i:i + 9], f"S{i % 2}"), f"run-{i}")
    before, marks = rows_of(store, spark), marks_of(store.marks(spark))
    assert len(before) == 36 and marks == marks_of(high_water_marks(store.read(spark)))
    slow_reader = store.read(spark)
    store.compact(spark)
    assert all(len(runs) == 1 for runs in store.state(spark)["days"].values())
    assert rows_of(store, spark) == before == sorted(map(str, slow_reader.collect()))
    assert marks_of(store.marks(spark)) == marks
    commits = store.commits(spark)
    store.compact(spark)
    store.append(stored_frame(spark, GOLDEN_BARS), "run-2")
    assert store.commits(spark) == commits
    store.append(stored_frame(spark, GOLDEN_BARS[:1], "NEW"))
    assert len(rows_of(store, spark)) == 37 and "NEW" in marks_of(store.marks(spark))


def test_a_stop_while_compacting_changes_nothing(spark, scratch, monkeypatch):
    store = BarStore(f"{scratch}/store")
    for _ in range(2):
        store.append(stored_frame(spark, GOLDEN_BARS[:3]))
    before = rows_of(store, spark)
    with monkeypatch.context() as patch:
        patch.setattr(store_module, "write_small", lambda *_: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError):
            store.compact(spark)
    assert rows_of(store, spark) == before
    store.compact(spark)
    assert rows_of(store, spark) == before


def test_days_in_many_pieces_are_compacted_by_appends(spark, scratch, monkeypatch):
    monkeypatch.setattr(store_module, "MOST_PIECES", 2)
    store = BarStore(f"{scratch}/store")
    for _ in range(6):
        store.append(stored_frame(spark, GOLDEN_BARS[:1]))
    assert len(rows_of(store, spark)) == 6 and max(map(len, store.state(spark)["days"].values())) <= 2


def test_a_stopped_publication_leaves_the_old_table(spark, scratch):
    path = f"{scratch}/numbers"
    sinks.overwrite_table(spark.range(3), path)
    broken = spark.range(5).select(F.when(F.col("id") == 4, F.raise_error(F.lit("stopped")).cast("long")).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="stopped"):
        sinks.overwrite_table(broken, path)
    old = sinks.read_overwritten(spark, path)
    assert old.count() == 3
    sinks.overwrite_table(old.filter("id > 0"), path)  # a table may be made from itself
    assert sinks.read_overwritten(spark, path).count() == 2 and old.count() == 3


def test_latest_and_newest_bars_pick_the_best_version(spark):
    rows = [("2026-03-05 10:00", 1, 1, 1, 1, 5), ("2026-03-05 10:05", 1, 1, 1, 2, 5), ("2026-03-05 10:05", 1, 1, 1, 3, 5),
            ("2026-03-05 10:05", 1, 1, 1, 9, 4)]
    stored = stored_frame(spark, rows, "A").unionByName(stored_frame(spark, rows[:1], "B"))
    assert {r["symbol"]: r["close"] for r in latest_bars(stored).collect()} == {"A": 3.0, "B": 1.0}
    assert [(r["symbol"], r["close"]) for r in newest_bars(stored, 2).collect()] == [("A", 3.0), ("A", 1.0)]
    assert newest_bars(stored.limit(0), 2).count() == 0


def test_average_carries_over_many_groups(spark, monkeypatch):
    monkeypatch.setattr(indicators, "EMA_GROUP", 3)
    monkeypatch.setattr(indicators, "EMA_LEVELS", 12)
    closes = [None, None, *[10 + (i * 7) % 5 for i in range(60)]]
    bars = spark.createDataFrame([("X", i * 5400, float(c) if c else None) for i, c in enumerate(closes)], "symbol string, s long, close double")
    got = indicators.ema(bars.select("symbol", F.timestamp_seconds("s").alias("ts"), "close")).orderBy("ts").collect()
    value = None
    for r, c in zip(got, closes):
        value = c if value is None else value + 2 / 21 * (c - value)
        assert r["ema_20"] is value is None or abs(r["ema_20"] - value) < 1e-9

"""Ingest scenarios: first load, incremental runs, replays, revisions and audits."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from barsmith.operators import ingest
from barsmith.plans.ingest_jobs import high_water_marks, ingest_into_store, ingest_landed_bars, merge_into_store
from barsmith.sources.schemas import LANDED
from barsmith.sources.store import BarStore, for_writing
from tests.bars_fixture import stored_frame
from tests.landed_fixture import BATCH_1, BATCH_2, landed_rows, naive

RUN = dt.datetime(2026, 3, 23, 17, 5, tzinfo=dt.timezone.utc)


def _volumes(store, spark):
    return {r["DATETIME"]: r["VOLUME"] for r in store.read(spark).collect()}


def test_first_load_then_incremental(spark, scratch):
    store = BarStore(f"{scratch}/store")
    first = ingest_into_store(spark, landed_rows(spark, BATCH_1), store, RUN)
    assert first.count() == 3
    assert first.select("LOAD_TIME").distinct().count() == 1
    assert set(first.columns) == {"symbol", "DATETIME", "OPEN", "HIGH", "LOW", "CLOSE", "VOLUME", "LOAD_TIME"}

    second = ingest_into_store(spark, landed_rows(spark, BATCH_2), store, RUN)
    assert [r["DATETIME"] for r in second.collect()] == [naive("2026-03-23 17:00")]
    assert _volumes(store, spark)[naive("2026-03-23 16:55")] == 300

    again = ingest_into_store(spark, landed_rows(spark, BATCH_2), store, RUN)
    empty = ingest_into_store(spark, spark.createDataFrame([], LANDED), store, RUN)
    assert again.count() == 0 and empty.count() == 0
    assert store.read(spark).count() == 4


def test_both_batches_as_one_first_load(spark, scratch):
    store = BarStore(f"{scratch}/store")
    out = ingest_into_store(spark, landed_rows(spark, BATCH_1 + BATCH_2), store, RUN)
    assert out.count() == 4
    assert _volumes(store, spark)[naive("2026-03-23 16:55")] == 800


def test_marks_are_per_symbol(spark, scratch):
    store = BarStore(f"{scratch}/store")
    ingest_into_store(spark, landed_rows(spark, BATCH_1), store, RUN)
    older = [(3, "2026-03-23 17:02", "OTHR", "2026-03-02 15:00", 1.0, 1.0, 1.0, 1.0, 5)]
    out = ingest_into_store(spark, landed_rows(spark, older), store, RUN)
    assert out.count() == 1


def test_version_choice_ignores_order_and_nan(spark):
    # Made-up versions of one bar: a NaN placeholder, a partial and a final one.
    rows = [
        (1, "2026-03-23 17:00", "AB", "2026-03-23 16:55", float("nan"), float("nan"), float("nan"), float("nan"), 0),
        (1, "2026-03-23 17:00", "AB", "2026-03-23 16:55", 5.0, 5.5, 4.5, 5.2, 300),
        (2, "2026-03-23 17:03", "AB", "2026-03-23 16:55", 5.0, 5.5, 4.5, 5.3, 300),
        (2, "2026-03-23 17:03", "AB", "2026-03-23 16:55", 5.0, 5.5, 4.5, 5.3, 300),
    ]
    df = landed_rows(spark, rows)
    a = ingest.pick_versions(df).collect()
    b = ingest.pick_versions(df.orderBy(F.rand(7)).repartition(3)).collect()
    assert len(a) == 1 and a == b
    assert a[0]["close"] == 5.3


def test_conform_feed_drops_missing_columns(spark):
    df = landed_rows(spark, BATCH_1).drop("volume").withColumnRenamed("stock_splits", "Stock Splits")
    out = ingest.conform_feed(df, RUN)
    assert out.columns == ["symbol", "DATETIME", "OPEN", "HIGH", "LOW", "CLOSE", "LOAD_TIME"]


def test_batch_move_needs_two_bar_times(spark):
    one = landed_rows(spark, BATCH_1[:1])
    assert ingest.batch_move(one).count() == 0
    two = ingest.batch_move(landed_rows(spark, BATCH_2)).collect()[0]
    assert two["first_close"] == two["last_close"] and two["move_pct"] == 0.0


def test_dropped_rows_add_up(spark, scratch):
    store = BarStore(f"{scratch}/store")
    ingest_into_store(spark, landed_rows(spark, BATCH_1), store, RUN)
    landed = landed_rows(spark, BATCH_2 + BATCH_2)
    audit = {r["reason"]: r["rows"] for r in ingest.dropped_bar_audit(landed, store.read(spark)).collect()}
    appended = ingest_into_store(spark, landed, store, RUN).count()
    assert appended + sum(audit.values()) == 4
    assert audit == {"at_or_before_mark": 2, "duplicate": 1}


def test_merge_takes_latest_fetch_and_is_idempotent(spark, scratch):
    store = BarStore(f"{scratch}/store")
    legacy = ingest.conform_feed(landed_rows(spark, BATCH_1), RUN).withColumn("EXTRACTED_AT", F.lit(None).cast("timestamp"))
    merge_into_store(spark, landed_rows(spark, BATCH_2), store, legacy, RUN)
    first = sorted(tuple(r) for r in store.read(spark).drop("EXTRACTED_AT").collect())
    merge_into_store(spark, landed_rows(spark, BATCH_2), store, legacy, dt.datetime(2027, 1, 1))
    second = sorted(tuple(r) for r in store.read(spark).drop("EXTRACTED_AT").collect())
    assert first == second
    vols = _volumes(store, spark)
    assert vols[naive("2026-03-23 16:55")] == 800 and len(vols) == 4


def test_conformed_feed_over_landed_table(spark):
    import os

    from barsmith.plans.ingest_jobs import conform_feed_columns
    from tests.conftest import data_root

    out = conform_feed_columns(spark, os.path.join(data_root(), "odd"))
    assert out.columns == ["symbol", "DATETIME", "OPEN", "HIGH", "LOW", "CLOSE", "VOLUME", "LOAD_TIME"]
    rows = out.agg(
        F.count(F.lit(1)).alias("n"),
        F.countDistinct("LOAD_TIME").alias("stamps"),
        F.sum(F.isnan("OPEN").cast("int") + F.isnan("CLOSE").cast("int")).alias("nans"),
    ).collect()[0]
    landed = spark.read.parquet(os.path.join(data_root(), "odd", "landed_bars.parquet")).count()
    assert rows["n"] == landed and rows["stamps"] == 1 and rows["nans"] == 0


def test_load_window_uses_watchlist_lookback(spark):
    from barsmith.sources.schemas import STORED, WATCHLIST

    as_of = dt.datetime(2026, 3, 31, 12, 0, tzinfo=dt.timezone.utc)
    # Made-up watchlist rows typed the way people enter them: padded and lower case.
    watch = spark.createDataFrame(
        [
            ("  abcd ", "Abcd Holdings", None, as_of, 5, True, None),
            ("efgh", "Efgh Corp", "XNAS", as_of, None, True, None),
        ],
        WATCHLIST,
    )
    rows = [
        (1, "2026-03-31 11:00", "ABCD", "2026-03-20 15:00", 1.0, 1.0, 1.0, 1.0, 1),
        (1, "2026-03-31 11:00", "ABCD", "2026-03-28 15:00", 1.0, 1.0, 1.0, 1.0, 1),
        (2, "2026-03-31 11:00", "EFGH", "2026-01-20 15:00", 1.0, 1.0, 1.0, 1.0, 1),
        (2, "2026-03-31 11:00", "EFGH", "2026-03-28 15:00", 1.0, 1.0, 1.0, 1.0, 1),
        (3, "2026-03-31 11:00", "IJKL", "2026-03-28 15:00", 1.0, 1.0, 1.0, 1.0, 1),
        (3, "2026-03-31 11:00", "IJKL", "2026-03-29 15:00", 1.0, 1.0, 1.0, 1.0, 1),
    ]
    stored = spark.createDataFrame(
        [("IJKL", dt.datetime(2026, 3, 29, 15, 0, tzinfo=dt.timezone.utc), 1.0, 1.0, 1.0, 1.0, 1, None, None)], STORED
    )
    out = ingest.load_window(landed_rows(spark, rows), ingest.high_water_marks(stored), watch, F.lit(as_of))
    kept = sorted((r["symbol"], r["datetime"].day) for r in out.collect())
    assert kept == [("ABCD", 28), ("EFGH", 28), ("IJKL", 29)]


def test_missing_stored_table_is_a_first_load(spark, scratch):
    rows = landed_rows(spark, BATCH_1)
    rows.write.parquet(f"{scratch}/tables/landed_bars.parquet")
    assert high_water_marks(spark, f"{scratch}/tables").count() == 0
    assert ingest_landed_bars(spark, f"{scratch}/tables", f"{scratch}/out").count() == 3


@pytest.mark.parametrize("scheme", ["", "file:"])
def test_stopped_runs_are_invisible_and_a_rerun_completes(spark, scratch, scheme):
    store = BarStore(f"{scheme}{scratch}/store")
    ingest_into_store(spark, landed_rows(spark, BATCH_1), store, RUN)
    before = sorted(map(tuple, store.read(spark).collect()))
    # A run that stopped after some of its files and before its commit record.
    late = ingest.ingest_batch(landed_rows(spark, BATCH_2), store.marks(spark), RUN)
    for_writing(late).write.partitionBy("bar_date").parquet(f"{store.path}/run=append-00000001")
    assert sorted(map(tuple, store.read(spark).collect())) == before
    assert ingest_into_store(spark, landed_rows(spark, BATCH_2), store, RUN).count() == 1
    assert ingest_into_store(spark, landed_rows(spark, BATCH_2), store, RUN).count() == 0
    assert store.read(spark).count() == 4


def test_bars_are_shuffled_once_from_feed_to_store(spark, scratch, capsys):
    stored_frame(spark, [("2026-03-23 16:50", 1, 1, 1, 1, 1)], "ABCD").write.parquet(f"{scratch}/known")
    store = BarStore(f"{scratch}/store", (f"{scratch}/known",))
    new = ingest.ingest_batch(landed_rows(spark, BATCH_1 + BATCH_2), store.marks(spark), RUN)
    for_writing(new, by_time=True).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange rangepartitioning") == 1 and "Exchange hashpartitioning" not in plan
    assert "BroadcastHashJoin" in plan


def test_look_back_days_have_24_hours(spark):
    # Sixty days before this New York evening lies the change to daylight time.
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        edge = [(1, "2026-04-01 00:00", "AB", t, 1.0, 1.0, 1.0, 1.0, 1) for t in ("2026-01-30 23:30", "2026-01-31 00:00")]
        marks = spark.createDataFrame([], "symbol string, hwm timestamp")
        out = ingest.load_window(landed_rows(spark, edge), marks, spark.createDataFrame([], "symbol string, lookback_days int"))
        assert out.count() == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)

"""Holes in the history, split-adjusted prices, and bars that arrive as text."""

import os

import pytest
from pyspark.sql import functions as F

from barsmith.operators.coverage import backfill_plan
from barsmith.operators.splits import split_adjusted_bars
from barsmith.plans.ingest_jobs import ingest_text_feed
from barsmith.sources.schemas import LANDED, STORED, WATCHLIST
from barsmith.sources.store import BarStore
from barsmith.sources.text_feed import BAD_VALUE, MALFORMED, read_text_feed
from tests.bars_fixture import stored_frame, utc
from tests.landed_fixture import landed_rows, naive


def test_holes_skip_weekends_and_end_where_the_vendor_does(spark):
    def item(symbol, active=True):
        return tuple({"symbol": symbol, "active": active}.get(f.name) for f in WATCHLIST.fields)

    watchlist = spark.createDataFrame([item(" test"), item("NONE"), item("FULL"), item("OFF", False)], WATCHLIST)
    days = ["2026-01-02", "2026-01-05", "2026-01-06", "2026-01-07"]  # Friday to Wednesday
    stored = stored_frame(spark, [("2026-01-06 15:00", 1, 1, 1, 1, 1)]).unionByName(
        stored_frame(spark, [(f"{d} 15:00", 1, 1, 1, 1, 1) for d in days], "full"))
    landed = landed_rows(spark, [(1, "2026-03-06 05:00", "FULL", "2026-01-07 15:00", None, None, None, None, None)])
    got = {(r["symbol"], r["from_date"].day): (r["to_date"].day, r["missing_days"], r["request_from"] and r["request_from"].day)
           for r in backfill_plan(watchlist, landed, stored).collect()}
    # 60 days before the fetch is midnight of 5 January in New York, exactly.
    assert got == {("TEST", 2): (5, 2, 5), ("TEST", 7): (7, 1, 7), ("NONE", 2): (7, 4, 5)}


def test_only_splits_after_the_fetch_adjust_a_bar(spark):
    fetched = "2026-01-10 00:00"
    landed = landed_rows(spark, [
        (1, fetched, "X", "2026-01-05 15:00", 100.0, 100.0, float("nan"), 100.0, 3),
        (2, "2026-01-20 00:00", "X", "2026-01-06 15:00", 50.0, 50.0, 50.0, 50.0, 7),
        (3, "2026-01-12 00:00", "X", "2026-01-11 09:00", 1.0, 1.0, 1.0, 1.0, 1),
        (4, "2026-01-13 00:00", "X", "2026-01-11 09:00", 1.0, 1.0, 1.0, 1.0, 1),
    ]).withColumn("stock_splits", F.when(F.col("batch_id") == 3, 3.0).when(F.col("batch_id") == 4, 1.5).otherwise(float("nan")))
    stored = spark.createDataFrame(
        [("X", utc("2026-01-05 15:00"), 9.0, 9.0, 9.0, 9.0, 9, None, utc("2026-01-06 00:00")),
         ("X", utc("2026-01-04 15:00"), 3.0, 3.0, 3.0, 3.0, 1, None, None), ("Y", utc("2026-01-04 15:00"), 3.0, 3.0, 3.0, None, None, None, None)], STORED)
    got = {(r["symbol"], r["ts"].day): (r["open"], r["low"], r["volume"], r["factor"]) for r in split_adjusted_bars(landed, stored).collect()}
    assert got == {("X", 5): (100 / 1.5, None, 5, 1.5), ("X", 6): (50.0, 50.0, 7, 1.0), ("X", 4): (2.0, 2.0, 2, 1.5),
                   ("X", 11): (1.0, 1.0, 1, 1.0), ("Y", 4): (3.0, 3.0, None, 1.0)}


@pytest.mark.parametrize("fmt", ["json", "csv"])
def test_bad_lines_are_set_aside_with_a_reason(spark, scratch, fmt):
    # Made-up lines with odd symbols; one is cut off and one has no number for its volume.
    symbols = ['A"B,', "é\\n", "CUT", "BAD"]
    rows = [(i, utc("2026-01-06 12:00"), s, utc(f"2026-01-06 10:0{i}"), 1.5, float("nan"), 0.1 + 0.2, None, 7, None, None) for i, s in enumerate(symbols)]
    frame = spark.createDataFrame(rows, LANDED).coalesce(1)
    style = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    write = {"json": F.to_json, "csv": F.to_csv}[fmt]
    lines = [r[0] for r in frame.orderBy("batch_id").select(write(F.struct(*LANDED.names), style)).collect()]
    lines[2], lines[3] = lines[2][:len(lines[2]) // 2], lines[3].replace("7,", "n/a," if fmt == "csv" else '"n/a",').replace(":7}", ':"n/a"}')
    os.makedirs(f"{scratch}/feed")
    with open(f"{scratch}/feed/lines.txt", "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")

    got = {r["symbol"] or r["reason"]: r for r in read_text_feed(spark, f"{scratch}/feed", fmt).collect()}
    assert set(got) == {*symbols[:2], MALFORMED, BAD_VALUE}
    for s in symbols[:2]:
        assert (got[s]["open"], got[s]["high"], got[s]["low"], got[s]["close"], got[s]["volume"], got[s]["line"]) == (1.5, None, 0.1 + 0.2, None, 7, None)
    assert got[MALFORMED]["line"] == lines[2] and got[BAD_VALUE]["line"] == lines[3] and got[BAD_VALUE]["batch_id"] is None

    store = BarStore(f"{scratch}/store")
    for _ in range(2):
        ingest_text_feed(spark, f"{scratch}/feed", store, f"{scratch}/quarantine", "monday", fmt)
        assert store.read(spark).count() == 2
        assert sorted(r["reason"] for r in spark.read.parquet(f"{scratch}/quarantine").collect()) == [BAD_VALUE, MALFORMED]
    assert {r["DATETIME"] for r in store.read(spark).collect()} == {naive("2026-01-06 10:00"), naive("2026-01-06 10:01")}

"""Readers, sinks and the bar store."""

import os

from pyspark.sql import functions as F

from barsmith.operators.bars import at_time_of_day, canonical_bars
from barsmith.operators.signals import newest_first
from barsmith.sources.schemas import LANDED, STORED
from barsmith.sources.sinks import materialize, path_exists, read_or_empty
from barsmith.sources.store import BarStore
from barsmith.sources.tables import read_feed, table_path
from tests.bars_fixture import GOLDEN_BARS, stored_frame
from tests.conftest import data_root


def test_empty_feed_folder_gives_empty_frame(spark, scratch):
    os.makedirs(f"{scratch}/landing")
    df = read_feed(spark, f"{scratch}/landing")
    assert df.schema == LANDED and df.count() == 0


def test_table_path_finds_files_and_folders(scratch):
    assert table_path(os.path.join(data_root(), "sf0.001"), "bronze_bars").endswith("bronze_bars.parquet")
    os.makedirs(f"{scratch}/stored")
    assert table_path(scratch, "stored") == f"{scratch}/stored"


def test_materialize_view_and_table(spark, scratch):
    df = stored_frame(spark, GOLDEN_BARS)
    view = materialize(df, "golden_view", kind="view")
    assert spark.sql("SELECT count(*) AS n FROM golden_view").collect()[0]["n"] == len(GOLDEN_BARS)
    assert view is df
    table = materialize(df, "golden", kind="table", root=scratch, namespace="bars")
    assert path_exists(spark, f"{scratch}/bars/golden") and table.count() == len(GOLDEN_BARS)
    again = materialize(df.limit(3), "golden", kind="table", root=scratch, namespace="bars")
    assert again.count() == 3


def test_missing_store_reads_empty(spark, scratch):
    store = BarStore(f"{scratch}/nothing")
    assert not store.exists(spark)
    assert store.read(spark).count() == 0
    assert read_or_empty(spark, f"{scratch}/nothing", STORED).count() == 0


def test_store_replaces_only_given_days(spark, scratch):
    store = BarStore(f"{scratch}/store")
    store.append(stored_frame(spark, GOLDEN_BARS))
    one_day = stored_frame(spark, [r for r in GOLDEN_BARS if r[0].startswith("2026-03-09")]).withColumn(
        "VOLUME", F.lit(7).cast("long")
    )
    staged_path = f"{scratch}/staged"
    one_day.write.parquet(staged_path)
    store.replace_days(spark.read.schema(STORED).parquet(staged_path))
    rows = store.read(spark).collect()
    assert len(rows) == len(GOLDEN_BARS)
    assert {r["VOLUME"] for r in rows if r["DATETIME"].day == 9} == {7}
    assert any(r["VOLUME"] != 7 for r in rows if r["DATETIME"].day != 9)


def test_time_of_day_and_newest_first(spark):
    bars = canonical_bars(stored_frame(spark, GOLDEN_BARS))
    opens = at_time_of_day(bars, "04:00:00").collect()
    assert len(opens) == 4
    top = newest_first(bars, "ts", limit=2).collect()
    assert [r["ts"].day for r in top] == [12, 12] and top[0]["ts"] > top[1]["ts"]

"""Series windows give the same result however the series is cut into chunks."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from barsmith.operators import indicators, series
from barsmith.operators.bars import canonical_bars
from barsmith.plans.context import read_stored, stored_bars
from tests.conftest import data_root
from tests.frames import assert_same_rows


@pytest.fixture()
def small_chunks(monkeypatch):
    monkeypatch.setattr(series, "CHUNK_BARS", 64)


def test_running_sum_frames_match_sliding_frames(spark, small_chunks):
    bars = stored_bars(spark, os.path.join(data_root(), "sf0.001")).select("symbol", "ts", "close", "volume")
    got = indicators.long_rolling(bars, 50).select("symbol", "ts", "sma_50", "weighted_sum_50", "total_vol_50")
    w = Window.partitionBy("symbol").orderBy("ts").rowsBetween(-49, 0)
    expected = bars.select(
        "symbol",
        "ts",
        F.avg("close").over(w).alias("sma_50"),
        F.sum(F.col("close") * F.col("volume")).over(w).alias("weighted_sum_50"),
        F.sum("volume").over(w).alias("total_vol_50"),
    )
    assert_same_rows(got, expected.toPandas(), rtol=1e-9, atol=1e-6)


def test_lookback_must_fit_a_chunk(spark, small_chunks):
    bars = stored_bars(spark, os.path.join(data_root(), "sf0.001"))
    with pytest.raises(ValueError):
        series.chunked(bars, 64)


def test_numbered_bars_are_the_canonical_bars(spark):
    stored = read_stored(spark, os.path.join(data_root(), "odd"))
    bars = canonical_bars(stored)
    numbered = series.numbered_bars(stored)
    assert numbered.select(bars.columns).exceptAll(bars).isEmpty() and numbered.count() == bars.count()
    expected = bars.withColumn("_g", F.row_number().over(Window.partitionBy("symbol").orderBy("ts")) - 1)
    assert numbered.select("symbol", "ts", "_g").exceptAll(expected.select("symbol", "ts", "_g")).isEmpty()

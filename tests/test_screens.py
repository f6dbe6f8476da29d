"""Screens, reports and daily features against hand-worked rows, at and beside every bound."""

import datetime as dt

from pyspark.sql import functions as F

from barsmith.operators import daily, gaps, reports, signals
from barsmith.operators.bars import canonical_bars
from tests.bars_fixture import stored_frame, utc
from tests.landed_fixture import naive

BARS = ("symbol string, ts timestamp, open double, high double, low double, close double, volume long, "
        "gap_pct double, sma_20_daily double, vol_ma_20_daily double")


def screened(spark, rows):
    """Bars named by ``symbol``, from (symbol, UTC time, high, low, close, volume, gap_pct, sma, volume average)."""
    return spark.createDataFrame([(s, utc(t), 100.0, h, lo, c, v, g, m, vm) for s, t, h, lo, c, v, g, m, vm in rows], BARS)


def symbols(frame):
    return sorted(r["symbol"] for r in frame.collect())


AT_OPEN = "2026-01-06 09:00"  # 04:00 in New York


def test_gap_up_screen_bounds(spark):
    rows = screened(spark, [
        ("least", AT_OPEN, 101.0, 99.0, 100.0, 10, 1.0, 99.0, 5.0),
        ("most", "2026-01-06 09:05", 101.0, 99.0, 100.0, 10, 10.0, 99.0, 5.0),
        ("below", AT_OPEN, 101.0, 99.0, 100.0, 10, 0.999, 99.0, 5.0),
        ("above", AT_OPEN, 101.0, 99.0, 100.0, 10, 10.001, 99.0, 5.0),
        ("on average", AT_OPEN, 101.0, 99.0, 100.0, 10, 5.0, 100.0, 5.0),
        ("no average", AT_OPEN, 101.0, 99.0, 100.0, 10, 5.0, None, 5.0),
        ("no gap", AT_OPEN, 101.0, 99.0, 100.0, 10, None, 99.0, 5.0),
    ])
    assert symbols(signals.gap_up_screen(rows)) == ["least", "most"]
    assert symbols(signals.gap_up_screen(rows, at="04:00:00")) == ["least"]
    assert signals.gap_up_screen(rows).columns == list(signals.SCREEN_COLUMNS)


def test_screen_refinement_bounds(spark):
    rows = screened(spark, [
        ("a", "2026-01-06 00:00", 105.0, 100.0, 104.0, 12, 2.0, 100.0, 10.0),  # range exactly 5%, volume exactly 1.2 times
        ("b", "2026-01-05 23:59", 104.0, 100.0, 104.0, 13, 2.0, 100.0, 10.0),
        ("c", "2026-01-07 12:00", None, 100.0, 104.0, None, 2.0, 100.0, None),
        ("d", "2026-01-07 12:00", 104.0, 100.0, 104.0, 13, 2.0, 0.0, 10.0),
    ])
    assert symbols(signals.screen_refinements(rows)) == ["a", "b", "c", "d"]
    assert symbols(signals.screen_refinements(rows, max_range=0.05)) == ["b"]
    assert symbols(signals.screen_refinements(rows, vol_mult=1.2)) == ["b", "d"]
    cutoff = signals.recent_cutoff(F.lit(utc("2026-01-07 12:00")))
    assert symbols(signals.screen_refinements(rows, since=cutoff)) == ["a", "c", "d"]


def test_gap_up_signals_bounds(spark):
    day = dt.date(2026, 1, 6)
    rows = [("least", 2.0, 101.0, 100.0, 10.0, 13), ("most", 5.0, 101.0, 100.0, 10.0, 13), ("small", 1.99, 101.0, 100.0, 10.0, 13),
            ("large", 5.01, 101.0, 100.0, 10.0, 13), ("on average", 3.0, 100.0, 100.0, 10.0, 13), ("quiet", 3.0, 101.0, 100.0, 10.0, 12),
            ("new", 3.0, 101.0, None, None, 13), ("no volume", 3.0, 101.0, 100.0, 10.0, None)]
    gold = spark.createDataFrame([(s, day, g, o, m, v) for s, g, o, m, v, _ in rows],
                                 "symbol string, trading_date date, gap_percentage double, pre_market_open double, "
                                 "sma_20_daily double, prev_daily_vol_ma_20 double")
    volumes = spark.createDataFrame([(r[0], day, r[5]) for r in rows], "symbol string, trading_date date, daily_total_volume long")
    assert symbols(signals.gap_up_signals(gold, volumes)) == ["least", "most"]


def test_reports_round_halves_away_from_zero(spark):
    row = screened(spark, [("x", "2026-01-06 09:07", 2.675, None, -0.005, 3, 1.125, 0.004, -1.255)])
    (got,) = reports.format_bar_report(row).collect()
    assert tuple(got) == ("x", "2026-01-06 09:07", 100.0, 2.68, None, -0.01, 3.0, 1.13, 0.0, -1.26)
    days = [("b", 6, 1.005), ("a", 6, -1.005), ("c", 7, None)]
    gold = spark.createDataFrame([(s, dt.date(2026, 1, d), 1.2345, v, v, v, 9.0, 1, "UPWARD", 0, 7.777, v) for s, d, v in days],
                                 "symbol string, trading_date date, pre_market_open double, prev_regular_close double, gap_value double, "
                                 "gap_percentage double, sma_20_daily double, is_above_ma_20 int, daily_trend string, gap_filled_flag int, "
                                 "prev_daily_vol_ma_20 double, prev_daily_vwap_20 double")
    got = [tuple(r) for r in reports.format_gold_report(gold).collect()]
    assert [r[0] for r in got] == ["c", "a", "b"] and "sma_20_daily" not in reports.format_gold_report(gold).columns
    assert got[2][2:] == (1.2345, 1.01, 1.01, 1.01, 1, "UPWARD", 0, 7.777, 1.01) and got[1][3] == -1.01 and got[0][3] is None


def test_every_bar_gets_its_trading_days_features(spark):
    bars = canonical_bars(stored_frame(spark, [("2026-01-06 15:00", 1, 1, 1, 12, 1), ("2026-01-07 03:00", 1, 1, 1, 9, 1),
                                               ("2026-01-07 05:00", 1, 1, 1, 9, 1), ("2026-01-08 15:00", 1, 1, 1, 9, 1)]))
    features = spark.createDataFrame([("TEST", dt.date(2026, 1, 6), 10.0, 100.0), ("TEST", dt.date(2026, 1, 7), 0.0, 200.0)],
                                     "symbol string, trading_date date, prev_daily_sma_20 double, prev_daily_vol_ma_20 double")
    joined = daily.attach_daily_features(bars, features)
    got = signals.sma_deviation(joined).orderBy("ts").select("ts", "sma_20_daily", "vol_ma_20_daily", "deviation_val", "deviation_pct")
    assert [tuple(r) for r in got.collect()] == [
        (naive("2026-01-06 15:00"), 10.0, 100.0, 2.0, 20.0),
        (naive("2026-01-07 03:00"), 10.0, 100.0, -1.0, -10.0),  # still the evening of the 6th in New York
        (naive("2026-01-07 05:00"), 0.0, 200.0, 9.0, None),
        (naive("2026-01-08 15:00"), None, None, None, None),
    ]


def test_fill_rates_by_group_and_gap_streaks(spark):
    rows = [(1, 1.0, 1), (2, 2.0, 0), (3, -1.0, 1), (4, 0.0, 0), (5, -1.0, 0), (6, -2.0, 1), (7, None, 1)]
    gold = spark.createDataFrame([("x", dt.date(2026, 1, d), g, g, f) for d, g, f in rows],
                                 "symbol string, trading_date date, gap_value double, gap_percentage double, gap_filled_flag int")
    sized = gold.filter("gap_percentage IS NOT NULL").withColumn("size", gaps.gap_size_bucket(F.col("gap_percentage")))
    rates = {r["size"]: tuple(r)[2:] for r in gaps.fill_rate(sized, F.col("gap_filled_flag") == 1, ("size",)).collect()}
    assert rates == {"0-1%": (1, 0, 0.0, False), "1-2%": (3, 2, 200 / 3, False), "2-5%": (2, 1, 50.0, False)}
    streaks = gaps.gap_streaks(gold).orderBy("start_date").collect()
    assert [(r["direction"], r["start_date"].day, r["end_date"].day, r["days"], r["filled"], r["next_gap_filled"]) for r in streaks] == [
        ("UP", 1, 2, 2, 1, 1), ("DOWN", 3, 3, 1, 1, 0), ("DOWN", 5, 6, 2, 1, 1)]

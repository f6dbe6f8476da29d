"""Hand-worked values for a 15-bar series that crosses the daylight-saving change."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from barsmith.operators import daily, gaps, indicators, signals
from barsmith.operators.bars import canonical_bars, localize
from tests.bars_fixture import GOLDEN_BARS, stored_frame

TOL = 1e-6


@pytest.fixture(scope="module")
def bars(spark):
    return canonical_bars(stored_frame(spark, GOLDEN_BARS))


def _rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, str) or isinstance(b, str):
        return a == b
    return abs(float(a) - float(b)) <= TOL


def _check(got, expected):
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        assert all(_close(x, y) for x, y in zip(g, e)), (g, e)


def test_first_five_indicators(bars):
    silver = indicators.silver_indicators(bars).orderBy("ts")
    got = _rows(silver.limit(5), "sma_20", "vol_ma_20", "vwap_20", "daily_cumulative_vol", "ema_20", "close")
    expected = [
        (10, 0, None, 0),
        (10.125, 50, 10.25, 100),
        (10.083333, 66.666667, 10.125, 200),
        (10.0625, 62.5, 10.1, 50),
        (10.15, 50, 10.1, 50),
    ]
    _check([g[:4] for g in got], expected)
    assert all(g[4] == g[5] for g in got)


def test_running_volume_resets_on_new_york_day(bars):
    b = localize(bars)
    out = indicators.cumulative_volume(b, date_col=F.col("trading_date"), name="cv").orderBy("ts")
    assert [r["cv"] for r in out.limit(5).collect()] == [0, 100, 200, 250, 0]


def test_true_ema(bars):
    out = indicators.ema(bars.select("symbol", "ts", "close")).orderBy("ts")
    got = [(r["ema_20"],) for r in out.limit(5).collect()]
    _check(got, [(10,), (10.023810,), (10.021542,), (10.019490,), (10.065253,)])


def test_daily_summary(bars):
    out = daily.daily_session_summary(bars).orderBy("trading_date")
    got = _rows(out, "pre_market_open", "regular_close", "daily_total_volume", "daily_raw_vwap", "rth_high", "rth_low")
    expected = [
        (10, 10, 250, 10.1, 10.5, 9.5),
        (10.5, 12, 320, 11.890625, 12, 10),
        (11.25, 11, 120, 11.020833, 11.5, 11),
        (11, None, 0, None, None, None),
        (11, 12.5, 100, 12.5, 12.5, 11),
        (12.625, 12.5, 20, 12.5625, None, None),
    ]
    _check(got, expected)
    dates = [r["trading_date"] for r in out.collect()]
    assert dates == [dt.date(2026, 3, d) for d in (5, 6, 9, 10, 11, 12)]


def test_gold_and_signals(bars):
    gold = daily.gold_gap_signals(bars)
    hist = signals.signal_history(gold).select("trading_date", "signal")
    out = gold.join(hist, "trading_date").orderBy("trading_date")
    got = _rows(
        out,
        "prev_regular_close",
        "gap_value",
        "gap_percentage",
        "sma_20_daily",
        "is_above_ma_20",
        "daily_trend",
        "gap_filled_flag",
        "prev_daily_vol_ma_20",
        "prev_daily_vwap_20",
        "signal",
    )
    expected = [
        (10, 0.5, 5, 10, 1, "DOWNWARD", 1, 250, 10.1, "SHORT"),
        (12, -0.75, -6.25, 11, 1, "UPWARD", 0, 285, 10.995313, "LONG"),
        (11, 0, 0, 11, 0, "DOWNWARD", 0, 230, 11.003819, "NONE"),
        (12.5, 0.125, 1, 11.375, 1, "UPWARD", 0, 158, 11.377865, "NONE"),
    ]
    _check(got, expected)
    assert [r["trading_date"].day for r in out.collect()] == [6, 9, 10, 12]
    latest = signals.scan_signals(gold).collect()
    assert len(latest) == 1 and latest[0]["trading_date"] == dt.date(2026, 3, 12) and latest[0]["signal"] == "NONE"


def test_gap_outcomes(bars):
    out = gaps.gap_outcome_view(bars).orderBy("gap_time")
    got = _rows(out, "gap_pct", "pct_of_gap_filled", "result", "category_percentage")
    expected = [
        (-5, 50, "PARTIAL FILL", 33.33),
        (6.25, -33.333333, "FAILED", 33.33),
        (-1, 100, "FULL FILL", 33.33),
    ]
    _check(got, expected)
    times = [r["gap_time"] for r in out.collect()]
    assert times == [dt.datetime(2026, 3, d, 4, 0) for d in (6, 9, 12)]
    rate = gaps.fill_rate(out, F.col("result").isin("FULL FILL", "PARTIAL FILL"), count_name="gaps").collect()[0]
    assert rate["gaps"] == 3 and rate["filled"] == 2 and not rate["meets_target"]


def test_traded_vwap_skips_zero_volume_days(bars):
    out = daily.traded_daily_vwap(bars).orderBy("trade_date")
    assert [r["trade_date"].day for r in out.collect()] == [5, 6, 9, 11, 12]


def test_horizons_outside_a_day_are_rejected(bars):
    with pytest.raises(ValueError):
        gaps.prices_at_horizons(gaps.bar_gap_view(bars), (0, 60))
    with pytest.raises(ValueError):
        gaps.prices_at_horizons(gaps.bar_gap_view(bars), (60, 24 * 60))

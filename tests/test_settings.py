"""Exit rules, the walk through time, proven signals and the opening forecast against plain loops."""

import datetime as dt
import os

import pytest

from barsmith.operators import daily, forecast, settings, signals, trades
from barsmith.plans.context import stored_bars
from tests.conftest import data_root


@pytest.fixture(scope="module")
def bars(spark):
    return stored_bars(spark, os.path.join(data_root(), "sf0.001")).checkpoint()


@pytest.fixture(scope="module")
def gold(bars):
    return daily.gold_gap_signals(bars).checkpoint()


@pytest.fixture(scope="module")
def settled(bars, gold):
    return settings.trades_by_setting(bars, gold).checkpoint()


def test_the_usual_setting_gives_the_usual_trades(bars, gold, settled):
    usual = settled.filter("min_gap_pct = 1 AND exit_share = 1").select(*trades.TRADE_COLUMNS)
    expected = trades.gap_trades(bars, gold).filter("return_pct IS NOT NULL").select(*trades.TRADE_COLUMNS)
    assert sorted(map(str, usual.collect())) == sorted(map(str, expected.collect())) != []


def test_partial_exits_come_no_later_than_full_ones(settled):
    rows = {(r["symbol"], r["trading_date"], r["min_gap_pct"], r["exit_share"]): r for r in settled.collect()}
    for (symbol, day, gap, share), r in rows.items():
        assert abs(r["gap_percentage"]) > gap
        full = rows[symbol, day, gap, 1.0]
        assert r["exit_ts"] <= full["exit_ts"]
        if r["exit_reason"] == trades.FULL_REVERSION and share < 1 and full["exit_reason"] == trades.FULL_REVERSION:
            assert abs(r["exit_price"] - r["entry_price"] - share * (full["exit_price"] - r["entry_price"])) < 1e-9


def test_walk_forward_equals_a_loop_over_dates(settled):
    rows = settled.collect()
    capital, peak, expected = 1.0, 1.0, []
    for day in sorted({r["trading_date"] for r in rows}):
        means = {}
        for r in rows:
            if r["trading_date"] < day:
                means.setdefault((r["min_gap_pct"], r["exit_share"]), []).append(r["return_pct"])
        if not means:
            continue
        gap, share = max(means, key=lambda s: (round(sum(means[s]) / len(means[s]), 6), -s[0], s[1]))
        today = [r["return_pct"] for r in rows if (r["trading_date"], r["min_gap_pct"], r["exit_share"]) == (day, gap, share)]
        earned = sum(today) / len(today) if today else 0.0
        capital *= 1 + earned / 100
        peak = max(peak, capital)
        expected.append((day, gap, share, len(today), earned, capital, peak))
    got = [tuple(r) for r in settings.walk_forward(settled).orderBy("trading_date").collect()]
    assert [r[:4] for r in got] == [r[:4] for r in expected] != []
    assert all(abs(a - b) < 1e-9 for g, e in zip(got, expected) for a, b in zip(g[4:], e[4:]))


def test_no_trades_give_no_rows(settled):
    none = settled.limit(0)
    assert settings.exit_rule_sweep(none).count() == 0 and settings.walk_forward(none).count() == 0


def test_signals_are_proven_by_earlier_days_only(spark):
    days = [("x", 1, "SHORT", 1), ("x", 2, "SHORT", 0), ("x", 3, "SHORT", 1), ("x", 4, "SHORT", 1), ("x", 5, "NONE", 1),
            ("x", 6, "SHORT", 0), ("x", 7, "LONG", 0), ("y", 8, "SHORT", 1)]
    history = spark.createDataFrame([(s, dt.date(2026, 1, d), 2.0, 2.0, f, signal) for s, d, signal, f in days],
                                    "symbol string, trading_date date, gap_value double, gap_percentage double, gap_filled_flag int, signal string")
    got = signals.proven_signals(history).orderBy("trading_date").collect()
    assert [(r["trading_date"].day, r["past_signals"], r["past_filled"], r["past_fill_rate_pct"]) for r in got] == [
        (2, 1, 1, 100.0), (6, 4, 3, 75.0)]


def test_forecast_starts_after_fifty_days_and_follows_the_past(spark):
    start = dt.date(2026, 1, 1)
    rows = [(f"s{i % 6}", start + dt.timedelta(days=i // 6), 3.0 if i % 2 else -0.2, 1.0, bool(i % 2)) for i in range(300)]
    days = spark.createDataFrame(rows, "symbol string, trading_date date, gap_percentage double, vwap_distance_pct double, reverted boolean")
    got = forecast.reversion_forecast(days).collect()
    assert len(got) == 300
    for r in got:
        past = 6 * (r["trading_date"] - start).days
        if past < forecast.LEAST_PAST:
            assert r["probability"] is None
        else:
            # Half of all days went back, and all or none of this kind.
            assert abs(r["probability"] - (50 + (past / 2 if r["reverted"] else 0)) / (past / 2 + 100)) < 1e-9

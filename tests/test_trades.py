"""Gap trades, gap fill times, coverage and replay, against hand-worked rows and plain loops."""

import datetime as dt
import random

from pyspark.sql import functions as F

from barsmith.operators import daily, trades
from barsmith.operators.bars import canonical_bars
from barsmith.operators.coverage import watchlist_coverage
from barsmith.operators.fill_time import gap_fill_time
from barsmith.operators.gaps import prev_bar_close, reversion_gap
from barsmith.operators.replay import signal_replay
from barsmith.sources.schemas import WATCHLIST
from tests.bars_fixture import stored_frame, utc
from tests.landed_fixture import landed_rows, naive

# Made-up bars in January, when New York is five hours behind UTC. Each day opens at 09:00 UTC.
TRADED = [
    ("2026-01-05 20:00", 100, 100, 100, 100, 10),
    ("2026-01-06 09:00", 102, 102, 99, 102, 10),    # gap up; its low does not count before 09:30
    ("2026-01-06 14:30", 102, 103, 101, 101, 10),
    ("2026-01-06 15:00", 101, 101, 100, 100.5, 10),  # touches the previous close
    ("2026-01-06 20:00", 100.5, 101, 100.5, 100, 10),
    ("2026-01-07 09:00", 95, 95, 95, 95, 10),        # gap down, never back at 100
    ("2026-01-07 14:30", 95, 96, 95, 96, 10),
    ("2026-01-07 21:00", 96, 99, 96, 98, 10),        # the 16:00 bar is the last that counts
    ("2026-01-07 21:05", 98, 101, 98, 101, 10),
    ("2026-01-08 09:00", 98.5, 98.5, 98.5, 98.5, 10),  # half a percent: no signal
    ("2026-01-09 09:00", 110, 110, 110, 110, 10),    # a signal day without regular hours
]


def test_each_signal_day_is_one_trade(spark):
    bars = canonical_bars(stored_frame(spark, TRADED))
    got = trades.gap_trades(bars, daily.gold_gap_signals(bars)).orderBy("trading_date")
    rows = [tuple(r) for r in got.select(*trades.TRADE_COLUMNS[1:]).collect()]
    assert [r[:6] for r in rows] == [
        (dt.date(2026, 1, 6), "SHORT", 102.0, naive("2026-01-06 15:00"), 100.0, trades.FULL_REVERSION),
        (dt.date(2026, 1, 7), "LONG", 95.0, naive("2026-01-07 21:00"), 98.0, trades.TIME_EXIT),
        (dt.date(2026, 1, 9), "SHORT", 110.0, None, None, trades.NO_EXIT),
    ]
    assert abs(rows[0][6] - 200 / 102) < 1e-9 and abs(rows[1][6] - 300 / 95) < 1e-9 and rows[2][6] is None


def test_performance_leaves_out_open_trades_and_counts_zero_as_no_win(spark):
    rows = [("SHORT", "UPWARD", 1, 2.0), ("SHORT", "UPWARD", 1, 0.0), ("SHORT", "UPWARD", 1, -5.0),
            ("SHORT", "UPWARD", 1, None), ("LONG", "UPWARD", 0, None)]
    frame = spark.createDataFrame(rows, "signal string, daily_trend string, is_above_ma_20 int, return_pct double")
    (row,) = trades.performance_by_condition(frame).collect()
    assert tuple(row)[:5] == ("SHORT", "UPWARD", 1, 3, 1)
    assert abs(row["win_rate_pct"] - 100 / 3) < 1e-9
    assert (row["mean_return_pct"], row["worst_return_pct"]) == (-1.0, -5.0)


def test_fill_time_equals_a_plain_search(spark):
    rng, price, rows = random.Random(4), 100.0, []
    start = utc("2026-01-20 14:00")
    for i in range(600):
        opened = price * (1 + rng.choice([0, 0, 0.01, -0.01, 0.03, -0.03]) * rng.random())
        price = opened * (1 + rng.uniform(-0.004, 0.004))
        low, high = min(opened, price) * 0.999, max(opened, price) * 1.001
        at = (start + dt.timedelta(hours=3 * i)).strftime("%Y-%m-%d %H:%M")
        rows.append((at, opened, high, low, price, 5))
    # A missing low closes nothing.
    stored = stored_frame(spark, rows).withColumn("LOW", F.when(F.dayofmonth("DATETIME") != 3, F.col("LOW")))
    bars = canonical_bars(stored)
    series = reversion_gap(prev_bar_close(bars)).orderBy("ts").collect()
    expected = {}
    for i, b in enumerate(series):
        if b["gap_pct"] is not None and abs(b["gap_pct"]) > 0.5:
            up = b["open"] > b["prev_close"]
            expected[b["ts"]] = next(
                (x["ts"] for x in series[i:] if (x["low"] is not None and x["low"] <= b["prev_close"] if up
                                                else x["high"] >= b["prev_close"])), None)
    got = {r["ts"]: r for r in gap_fill_time(bars).collect()}
    assert {k: r["fill_ts"] for k, r in got.items()} == expected
    assert None in expected.values() and any(v and v.month != k.month for k, v in expected.items())
    for ts, r in got.items():
        took = None if r["fill_ts"] is None else (r["fill_ts"] - ts).total_seconds() / 60
        assert r["minutes_to_fill"] == took
        assert r["filled_same_day"] or took != 0


def test_fill_time_of_quiet_months_and_missing_prices(spark):
    rows = [("2026-01-30 20:00", 100, 100, 100, 100, 5), ("2026-01-30 20:05", 104, 104, 103, 104, 5),
            ("2026-02-02 20:00", 104, 104, 103, 104, 5),  # all of February has no gap
            ("2026-03-02 20:00", 104, 104, 99, 104, 5),
            ("2026-03-03 20:00", 90, float("nan"), 90, 90, 5)]  # a gap down whose bar has no high
    got = gap_fill_time(canonical_bars(stored_frame(spark, rows))).orderBy("ts").collect()
    assert [(r["ts"], r["fill_ts"]) for r in got] == [
        (naive("2026-01-30 20:05"), naive("2026-03-02 20:00")), (naive("2026-03-03 20:00"), None)]
    calm = canonical_bars(stored_frame(spark, rows[2:3]))
    assert gap_fill_time(calm).count() == 0


def test_coverage_counts_trading_dates_after_the_last_bar(spark):
    def item(symbol, active=True):
        return tuple({"symbol": symbol, "active": active}.get(f.name) for f in WATCHLIST.fields)

    watchlist = spark.createDataFrame([item("TEST"), item(" test "), item("ABCD"), item("NONE"), item("OFF", False)], WATCHLIST)
    stored = stored_frame(spark, [("2026-01-05 20:00", 1, 1, 1, 1, 1), ("2026-01-07 03:00", 1, 1, 1, 1, 1)])
    landed = landed_rows(spark, [(1, "2026-01-08 20:00", "abcd ", "2026-01-08 15:00", None, None, None, None, None)])
    got = {r["symbol"]: tuple(r)[1:] for r in watchlist_coverage(watchlist, landed, stored).collect()}
    # 03:00 UTC is still the day before in New York: the trading dates are 5, 6 and 8 January.
    assert got == {
        "TEST": (None, naive("2026-01-07 03:00"), 1),
        "ABCD": (naive("2026-01-08 20:00"), naive("2026-01-08 15:00"), 0),
        "NONE": (None, None, 3),
    }


def test_replay_sees_only_what_was_stored(spark):
    bars = canonical_bars(stored_frame(spark, TRADED))
    fetches = spark.createDataFrame(
        [(1, "TEST", utc("2026-01-05 21:00"), utc("2026-01-05 20:00")),
         (2, "TEST", utc("2026-01-06 09:01"), utc("2026-01-06 09:00")),
         (3, "TEST", utc("2026-01-07 08:00"), utc("2026-01-06 20:00")),
         (4, "TEST", utc("2026-01-07 16:00"), utc("2026-01-07 14:30"))],
        "batch_id long, symbol string, fetched_at timestamp, reached timestamp")
    got = signal_replay(fetches, bars).orderBy("batch_id").collect()
    assert [(r["batch_id"], r["trading_date"].day, r["signal"], r["is_current"]) for r in got] == [
        (2, 6, "SHORT", True), (3, 6, "SHORT", False), (4, 7, "LONG", True)]

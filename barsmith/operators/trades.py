"""Trades that fade an overnight gap: how each would have ended, and what it returned."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.functions.numeric import pct
from barsmith.functions.time import Session
from barsmith.operators.bars import localize
from barsmith.operators.daily import DAY_KEY
from barsmith.operators.signals import LONG, NONE, SHORT, gap_signal

FULL_REVERSION = "FULL REVERSION"
TIME_EXIT = "TIME EXIT"
NO_EXIT = "NO EXIT"

TRADE_COLUMNS = ("symbol", "trading_date", "signal", "entry_price", "exit_ts", "exit_price", "exit_reason", "return_pct")


def trades_by_exit(bars: DataFrame, gold: DataFrame, threshold: float = 1.0, exit_shares: tuple[float, ...] = (1.0,),
                   session: Session = Session()) -> DataFrame:
    """Trades as in :func:`gap_trades`, one per signal day and ``exit_share``.

    A trade aims for that share of the way back to the previous close. All shares are
    looked for in the same pass over the bars of signal days, in one aggregation per
    (symbol, day). The day's gap, trend and position against the 20-day average ride along.
    """
    entry, previous = F.col("pre_market_open"), F.col("prev_regular_close")
    targets = {i: previous if share == 1 else entry + F.lit(share) * (previous - entry) for i, share in enumerate(exit_shares)}
    entries = gap_signal(gold, threshold).filter(F.col("signal") != NONE).select(
        *DAY_KEY, "signal", entry.alias("entry_price"), "gap_percentage", "daily_trend", "is_above_ma_20",
        *[target.alias(f"_target_{i}") for i, target in targets.items()],
    )
    hours = localize(bars, session).filter(F.col("tod").between(session.rth_open, session.rth_close))
    closed = F.when(F.col("close").isNotNull(), F.col("ts"))

    def reached(i: int) -> Column:
        short = F.col("signal") == SHORT
        return F.when(short, F.col("low") <= F.col(f"_target_{i}")).otherwise(F.col("high") >= F.col(f"_target_{i}"))

    exits = (
        hours.select(*DAY_KEY, "ts", "high", "low", "close")
        .join(entries.select(*DAY_KEY, "signal", *[f"_target_{i}" for i in targets]), list(DAY_KEY))
        .groupBy(*DAY_KEY)
        .agg(
            F.max(closed).alias("_last"),
            F.max_by("close", closed).alias("_last_close"),
            *[F.min(F.when(reached(i), F.col("ts"))).alias(f"_reached_{i}") for i in targets],
        )
    )
    aims = F.array(*[
        F.struct(F.lit(share).alias("exit_share"), F.col(f"_target_{i}").alias("_target"), F.col(f"_reached_{i}").alias("_reached"))
        for i, share in enumerate(exit_shares)
    ])
    each = entries.join(exits, list(DAY_KEY), "left").select("*", F.inline(aims))
    full = F.col("_reached").isNotNull()
    trades = each.select(
        *DAY_KEY, "signal", "entry_price", "gap_percentage", "daily_trend", "is_above_ma_20", "exit_share",
        F.coalesce("_reached", "_last").alias("exit_ts"),
        F.when(full, F.col("_target")).otherwise(F.col("_last_close")).alias("exit_price"),
        F.when(full, FULL_REVERSION).when(F.col("_last").isNotNull(), TIME_EXIT).otherwise(NO_EXIT).alias("exit_reason"),
    )
    gain = F.col("exit_price") - F.col("entry_price")
    gain = F.when(F.col("signal") == LONG, gain).otherwise(F.col("entry_price") - F.col("exit_price"))
    return trades.withColumn("return_pct", pct(gain, F.col("entry_price")))


def gap_trades(bars: DataFrame, gold: DataFrame, threshold: float = 1.0, session: Session = Session()) -> DataFrame:
    """One trade per LONG or SHORT day of the gap table, entered at the pre-market open.

    The first regular-hours bar that reaches the previous close ends the trade at that
    price. Otherwise it ends at the last close of regular hours; a day without one has
    no exit and no return. ``return_pct`` is positive when the trade gained.
    """
    return trades_by_exit(bars, gold, threshold, (1.0,), session).select(*TRADE_COLUMNS, "daily_trend", "is_above_ma_20")


def performance_by_condition(trades: DataFrame) -> DataFrame:
    """Win rate and returns per signal, trend and position against the 20-day average, over all symbols.

    Trades without a return are left out. A return of exactly 0 is no win.
    """
    done = trades.filter(F.col("return_pct").isNotNull())
    out = done.groupBy("signal", "daily_trend", "is_above_ma_20").agg(
        F.count(F.lit(1)).alias("trades"),
        F.count_if(F.col("return_pct") > 0).alias("wins"),
        F.avg("return_pct").alias("mean_return_pct"),
        F.min("return_pct").alias("worst_return_pct"),
    )
    rate = (F.col("wins") * F.lit(100) / F.col("trades")).cast("double")
    return out.withColumn("win_rate_pct", rate).select(
        "signal", "daily_trend", "is_above_ma_20", "trades", "wins", "win_rate_pct", "mean_return_pct", "worst_return_pct"
    )

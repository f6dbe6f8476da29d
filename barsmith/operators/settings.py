"""Which gap threshold and exit rule pay: all settings side by side, and chosen day by day from the past alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions.time import Session
from barsmith.operators.trades import FULL_REVERSION, trades_by_exit

MIN_GAPS = (0.5, 1.0, 2.0, 5.0)
EXIT_SHARES = (0.25, 0.5, 0.75, 1.0)
SETTING = ["min_gap_pct", "exit_share"]


def trades_by_setting(bars: DataFrame, gold: DataFrame, min_gaps: tuple[float, ...] = MIN_GAPS,
                      exit_shares: tuple[float, ...] = EXIT_SHARES, session: Session = Session()) -> DataFrame:
    """Every trade that has a return, once per setting under which it is made.

    A trade of a larger gap is also one of every lower threshold, so exits are found once.
    """
    trades = trades_by_exit(bars, gold, min(min_gaps), exit_shares, session).filter(F.col("return_pct").isNotNull())
    met = F.filter(F.array(*map(F.lit, min_gaps)), lambda least: F.abs(F.col("gap_percentage")) > least)
    return trades.withColumn("min_gap_pct", F.explode(met))


def exit_rule_sweep(settled: DataFrame) -> DataFrame:
    """Trades, full exits, wins and mean return of each setting, over the trades of :func:`trades_by_setting`."""
    return settled.groupBy(*SETTING).agg(
        F.count(F.lit(1)).alias("trades"),
        F.count_if(F.col("exit_reason") == FULL_REVERSION).alias("reverted"),
        F.count_if(F.col("return_pct") > 0).alias("wins"),
        F.avg("return_pct").alias("mean_return_pct"),
    )


def walk_forward(settled: DataFrame) -> DataFrame:
    """Trade each date with the setting that did best on earlier dates, and follow the capital.

    The best setting has the highest mean return, to six places, then the lower threshold,
    then the larger exit share. Trades are first summed per setting and date, so what
    follows is as long as the calendar, however many symbols trade.
    """
    daily = settled.groupBy(*SETTING, "trading_date").agg(F.count(F.lit(1)).alias("n"), F.sum("return_pct").alias("total"))
    # Settings also need a row on dates when only others traded: one list of dates per setting.
    dates = daily.select(F.array_sort(F.collect_set("trading_date"))).scalar()
    own = F.map_from_entries(F.collect_list(F.struct("trading_date", F.struct("n", "total"))))
    grid = daily.groupBy(*SETTING).agg(own.alias("own")).withColumn("trading_date", F.explode(dates))
    earlier = Window.partitionBy(*SETTING).orderBy("trading_date").rowsBetween(Window.unboundedPreceding, -1)
    today = F.try_element_at("own", F.col("trading_date"))
    known = grid.select(*SETTING, "trading_date", F.coalesce(today["n"], F.lit(0)).alias("n"), F.coalesce(today["total"], F.lit(0.0)).alias("total"))
    mean = F.round(F.try_divide(F.sum("total").over(earlier), F.sum("n").over(earlier)), 6)
    rank = F.struct("mean", -F.col("min_gap_pct"), "exit_share")
    chosen = known.withColumn("mean", mean).filter(F.col("mean").isNotNull()).groupBy("trading_date").agg(
        F.max_by(F.struct(*SETTING, F.col("n").alias("trades"), F.coalesce(F.try_divide("total", "n"), F.lit(0.0)).alias("day_return_pct")), rank).alias("best")
    )
    days = chosen.select(F.array_sort(F.collect_list(F.struct("trading_date", "best.*"))).alias("days"))
    grown = F.aggregate(
        "days",
        F.array(F.lit(1.0)),
        lambda capital, day: F.concat(capital, F.array(F.element_at(capital, -1) * (1 + day["day_return_pct"] / 100))),
    )
    rows = days.withColumn("capital", grown).select("capital", F.posexplode("days").alias("i", "day"))
    return rows.select(
        "day.*",
        F.col("capital")[F.col("i") + 1].alias("capital"),
        F.array_max(F.slice("capital", F.lit(1), F.col("i") + 2)).alias("peak_capital"),
    )

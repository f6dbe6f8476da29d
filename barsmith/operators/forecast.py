"""Forecast, before the regular open, whether price returns to the previous close soon after it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions.numeric import pct
from barsmith.functions.time import Session
from barsmith.operators.bars import localize
from barsmith.operators.daily import DAY_KEY

#: Days before which there is no forecast.
LEAST_PAST = 50
#: How many past days of a kind weigh as much as the share over all kinds.
WEIGHT_OF_ALL = 100
#: Where the kinds of days part: the size of the gap, and the distance from the 20-day average price, in percent.
GAP_STEPS = (0.5, 1.0, 2.0, 4.0)
DISTANCE_STEPS = (-5.0, 0.0, 5.0)


def opening_days(bars: DataFrame, gold: DataFrame, minutes: int = 30, session: Session = Session()) -> DataFrame:
    """Gap days with bars before and after the open, and whether the first ``minutes`` saw the previous close."""
    opening = F.col("tod").between(session.rth_open, session.rth_open + 60 * minutes - 1)
    before = F.col("tod").between(session.premarket_open, session.rth_open)
    days = localize(bars, session).groupBy(*DAY_KEY).agg(
        F.max(before).alias("_before"),
        F.max(opening).alias("_opened"),
        F.min(F.when(opening, F.col("low"))).alias("_low"),
        F.max(F.when(opening, F.col("high"))).alias("_high"),
    )
    previous = F.col("prev_regular_close")
    back = F.when(F.col("gap_value") > 0, F.col("_low") <= previous).otherwise(F.col("_high") >= previous)
    return gold.filter(F.col("gap_value") != 0).join(days.filter("_before AND _opened"), list(DAY_KEY)).select(
        *DAY_KEY,
        "gap_percentage",
        pct(F.col("pre_market_open") - F.col("prev_daily_vwap_20"), F.col("prev_daily_vwap_20")).alias("vwap_distance_pct"),
        F.coalesce(back, F.lit(False)).alias("reverted"),
    )


def reversion_forecast(days: DataFrame) -> DataFrame:
    """Add ``probability``: how often price returned on earlier dates after a gap of the same kind.

    A kind is a range of gap sizes, its direction, and a range of distances from the
    volume-weighted average, measured along the gap. Kinds with few past days lean on the
    share over all kinds. Days are counted per date first, so nothing grows with the symbols
    but the final lookup. NULL before 50 past days.
    """
    along = F.when(F.col("gap_percentage") < 0, -F.col("vwap_distance_pct")).otherwise(F.col("vwap_distance_pct"))

    def step(value, steps):
        return sum(F.coalesce((value > s).cast("int"), F.lit(0)) for s in steps)

    kind = F.struct(step(F.abs("gap_percentage"), GAP_STEPS), F.col("gap_percentage") > 0, step(along, DISTANCE_STEPS))
    kinds = days.withColumn("kind", F.to_json(kind))
    per_date = kinds.groupBy("kind", "trading_date").agg(F.count(F.lit(1)).alias("n"), F.count_if("reverted").alias("back"))

    def past(keys: list[str], n: str, back: str) -> DataFrame:
        earlier = Window.partitionBy(*keys).orderBy("trading_date").rowsBetween(Window.unboundedPreceding, -1)
        sums = per_date.groupBy(*keys, "trading_date").agg(F.sum("n").alias("n"), F.sum("back").alias("back"))
        return sums.select(*keys, "trading_date", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(a) for c, a in (("n", n), ("back", back))])

    of_all = past([], "_all", "_all_back")
    known = past(["kind"], "_n", "_back").join(of_all, "trading_date")
    share = F.try_divide("_all_back", "_all")
    leaning = (F.col("_back") + WEIGHT_OF_ALL * share) / (F.col("_n") + WEIGHT_OF_ALL)
    forecast = known.select("kind", "trading_date", F.when(F.col("_all") >= LEAST_PAST, leaning).alias("probability"))
    return kinds.join(forecast, ["kind", "trading_date"]).select(
        *DAY_KEY, "gap_percentage", "vwap_distance_pct", "reverted", "probability"
    )

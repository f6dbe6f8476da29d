"""What the signal scan would have said after each past fetch."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions.time import Session, local_wall_time
from barsmith.operators import daily, signals
from barsmith.operators.bars import localize


def signal_replay(fetches: DataFrame, bars: DataFrame, session: Session = Session()) -> DataFrame:
    """The latest signal per fetch, as the bars stored by then gave it.

    ``fetches`` holds ``batch_id``, ``symbol``, ``fetched_at`` and ``reached``: the symbol's
    latest stored bar time once the fetch was applied. ``bars`` are all bars stored in
    the end. Since ingest only ever adds bars after the latest one, what was stored at a
    fetch is exactly the bars up to ``reached``.

    A gap day is known from its pre-market opening bar on, and its gap never changes after
    that: the close it is measured from belongs to a finished day. So each fetch takes
    the last gap day whose opening bar it had reached. Gap days and fetches of a symbol
    meet in one running window, with one row per day and per fetch.
    """
    b = localize(bars, session)
    opened = b.filter(F.col("tod") >= session.premarket_open).groupBy(*daily.DAY_KEY).agg(F.min("ts").alias("at"))
    days = signals.gap_signal(daily.gold_gap_signals(b, session)).join(opened, list(daily.DAY_KEY))
    known = days.select("symbol", "at", F.struct("trading_date", "gap_value", "gap_percentage", "signal").alias("day"))
    asked = fetches.select("symbol", F.col("reached").alias("at"), F.struct("batch_id", "fetched_at").alias("fetch"))
    so_far = Window.partitionBy("symbol").orderBy("at").rangeBetween(Window.unboundedPreceding, 0)
    seen = known.unionByName(asked, allowMissingColumns=True).withColumn("day", F.last("day", ignorenulls=True).over(so_far))
    today = F.to_date(local_wall_time(F.col("fetch.fetched_at"), session.tz))
    return seen.filter(F.col("fetch").isNotNull() & F.col("day").isNotNull()).select(
        "fetch.batch_id",
        "symbol",
        "fetch.fetched_at",
        "day.trading_date",
        "day.gap_value",
        "day.gap_percentage",
        "day.signal",
        (F.col("day.trading_date") == today).alias("is_current"),
    )

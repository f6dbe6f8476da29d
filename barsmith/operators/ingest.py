"""Ingest operators: conform landed vendor fetches and decide what the store keeps.

A symbol's high-water mark is its latest stored bar time. An incremental run
fetches from the mark (inclusive) but stores only bars strictly after it, so
bars revised or delivered late at or before the mark are not stored again.
Within a batch one row per (symbol, datetime) is kept: the highest volume,
then the highest close, high, low and open, NULL and NaN lowest. All
per-bar decisions are keyed by (symbol, datetime), a key fine enough to
spread a heavily polled symbol's overlapping fetches over every task, and
identical copies collapse in the partial aggregation before any shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions.numeric import nan_to_null, pct
from barsmith.operators.bars import best_version, clean_prices
from barsmith.operators.coverage import ticker
from barsmith.sources.schemas import PRICE_COLUMNS
from barsmith.sources.store import high_water_marks

LANDED_KEY = ["symbol", "datetime"]
VERSION_ORDER = ["volume", "close", "high", "low", "open"]
STORED_BAR_COLUMNS = ["DATETIME", "OPEN", "HIGH", "LOW", "CLOSE", "VOLUME"]
LEGACY_RENAMES = {"EXTRACTED_AT": "LOAD_TIME"}


#: A look-back day has 24 hours, also where clocks change.
MICROS_PER_DAY = 86_400_000_000


def _now(now: dt.datetime | Column | None) -> Column:
    if now is None:
        return F.current_timestamp()
    if isinstance(now, Column):
        return now
    return F.lit(now).cast("timestamp")


# --- conforming the feed -------------------------------------------------


def normalize_columns(df: DataFrame, renames: dict[str, str] | None = None, keep: tuple[str, ...] = ("symbol",)) -> DataFrame:
    """Upper-case column names, spaces to underscores, legacy names renamed.

    ``EXTRACTED_AT`` becomes ``LOAD_TIME``; when both exist the legacy value
    fills the gaps of the new one. Columns in ``keep`` keep their names.
    """
    renames = LEGACY_RENAMES if renames is None else renames
    names = [c if c in keep else c.upper().replace(" ", "_") for c in df.columns]
    out = df.toDF(*names)
    for old, new in renames.items():
        if old in out.columns and new in out.columns:
            out = out.withColumn(new, F.coalesce(F.col(new), F.col(old))).drop(old)
        elif old in out.columns:
            out = out.withColumnRenamed(old, new)
    return out


def keep_bar_columns(df: DataFrame) -> DataFrame:
    """Keep ``symbol`` and the six bar columns that are present, in order; NaN prices become NULL.

    A missing bar column is left out, not invented.
    """
    cols = [F.col("symbol")]
    for c in STORED_BAR_COLUMNS:
        if c in df.columns:
            cols.append(nan_to_null(F.col(c)).alias(c) if c.lower() in PRICE_COLUMNS else F.col(c))
    return df.select(*cols)


def stamp_load_time(df: DataFrame, now: dt.datetime | Column | None = None) -> DataFrame:
    """Add ``LOAD_TIME``, one value for the whole batch (the query start time by default)."""
    return df.withColumn("LOAD_TIME", _now(now))


def conform_feed(df: DataFrame, now: dt.datetime | Column | None = None) -> DataFrame:
    """Bring a drifting vendor feed to the stored bar layout."""
    return stamp_load_time(keep_bar_columns(normalize_columns(df)), now)


# --- marks and selection -------------------------------------------------


def with_marks(landed: DataFrame, marks: DataFrame) -> DataFrame:
    """Attach each landed row's symbol mark (NULL for a first load).

    The mark table has one row per symbol; adaptive execution broadcasts it
    once its measured size is under the broadcast threshold and otherwise
    keeps a shuffle join, whose skewed partitions it splits.
    """
    return landed.join(marks, "symbol", "left")


def new_bars_only(landed: DataFrame, marks: DataFrame) -> DataFrame:
    """Landed rows strictly after their symbol's mark, or all rows of symbols without one."""
    out = with_marks(landed, marks)
    return out.filter(F.col("hwm").isNull() | (F.col("datetime") > F.col("hwm"))).select(*landed.columns)


def load_window(landed: DataFrame, marks: DataFrame, watchlist: DataFrame, as_of: Column | None = None,
                lookback_days: int = 60) -> DataFrame:
    """Landed rows an incremental run may consider.

    From the symbol's mark onward (inclusive, as the fetch starts there), or
    for a first load from ``as_of`` minus the symbol's look-back in days of 24
    hours (watchlist ``lookback_days``, else ``lookback_days``). ``as_of``
    defaults to the latest fetch time of the landed rows.
    """
    if as_of is None:
        as_of = landed.select(F.max("fetched_at")).scalar()
    look = watchlist.groupBy(ticker(F.col("symbol")).alias("symbol")).agg(F.max("lookback_days").alias("_lookback"))
    days = F.coalesce(F.col("_lookback"), F.lit(lookback_days))
    start = F.coalesce(F.col("hwm"), F.timestamp_micros(F.unix_micros(as_of) - days.cast("long") * MICROS_PER_DAY))
    out = with_marks(landed, marks).join(look, "symbol", "left")
    return out.filter(F.col("datetime") >= start).select(*landed.columns)


def pick_versions(landed: DataFrame) -> DataFrame:
    """One row per (symbol, datetime): highest volume, then close, high, low, open; NaN as NULL."""
    return best_version(clean_prices(landed), LANDED_KEY, VERSION_ORDER)


def unique_bars(landed: DataFrame, stored: DataFrame) -> DataFrame:
    """One candidate bar per (symbol, datetime), excluding keys already stored.

    Versions are picked first, which collapses the overlapping fetches before
    the anti-join; both sides are then partitioned by the same key.
    """
    keys = stored.select("symbol", F.col("DATETIME").alias("datetime"))
    picked = pick_versions(landed.select("symbol", "datetime", *PRICE_COLUMNS, "volume"))
    return picked.join(keys, LANDED_KEY, "left_anti").select("symbol", "datetime", *PRICE_COLUMNS, "volume")


def to_stored_names(bars: DataFrame) -> DataFrame:
    return bars.select(
        "symbol",
        F.col("datetime").alias("DATETIME"),
        F.col("open").alias("OPEN"),
        F.col("high").alias("HIGH"),
        F.col("low").alias("LOW"),
        F.col("close").alias("CLOSE"),
        F.col("volume").alias("VOLUME"),
    )


def ingest_batch(landed: DataFrame, marks: DataFrame, now: dt.datetime | Column | None = None) -> DataFrame:
    """The rows an ingest run appends: new bars only, one version per key, stored names, one load time.

    ``dividends``, ``stock_splits``, ``batch_id`` and ``fetched_at`` are not stored.

    Each task gets a span of time. So the versions of a bar meet in one task and the bars of
    a day in few, and one shuffle serves both the choice and a write by day.
    """
    fresh = new_bars_only(landed.select("symbol", "datetime", *PRICE_COLUMNS, "volume"), marks)
    spans = fresh.repartitionByRange("datetime", "symbol")
    return stamp_load_time(to_stored_names(pick_versions(spans)), now)


# --- fetch reports ------------------------------------------------------------


def batch_move(landed: DataFrame) -> DataFrame:
    """Per fetch with more than one distinct bar time: first and last close and the move in percent."""
    b = clean_prices(landed.select("batch_id", "symbol", "datetime", "close"))
    agg = b.groupBy("batch_id").agg(
        F.min("symbol").alias("symbol"),
        F.min("datetime").alias("_first"),
        F.max("datetime").alias("_last"),
        F.min_by("close", "datetime").alias("first_close"),
        F.max_by("close", "datetime").alias("last_close"),
    )
    return agg.filter(F.col("_first") < F.col("_last")).select(
        "batch_id",
        "symbol",
        "first_close",
        "last_close",
        pct(F.col("last_close") - F.col("first_close"), F.col("first_close")).alias("move_pct"),
    )


def _fetch_order():
    return Window.partitionBy("symbol").orderBy("fetched_at", "batch_id")


def landed_quality_checks(landed: DataFrame) -> DataFrame:
    """Validate each fetch: repeated, blank-price, NULL-volume, inverted and late rows.

    A row is late when its bar time is earlier than the latest bar of any
    earlier fetch of the symbol (earlier: smaller fetched_at, then batch_id).
    The per-fetch table is one row per fetch, so its running maximum per
    symbol is a small window; rows then meet it through a join on batch_id.
    """
    fetches = landed.groupBy("batch_id").agg(
        F.min("symbol").alias("symbol"),
        F.min("fetched_at").alias("fetched_at"),
        F.max("datetime").alias("_max_dt"),
    )
    prior = fetches.withColumn(
        "_prior_max", F.max("_max_dt").over(_fetch_order().rowsBetween(Window.unboundedPreceding, -1))
    ).select("batch_id", "symbol", "fetched_at", "_prior_max")

    prices = [nan_to_null(F.col(c)) for c in PRICE_COLUMNS]
    missing = F.lit(False)
    for p in prices:
        missing = missing | p.isNull()
    high, low = nan_to_null(F.col("high")), nan_to_null(F.col("low"))
    rows = (
        landed.select("batch_id", "datetime", "open", "high", "low", "close", "volume")
        .join(prior.select("batch_id", "_prior_max"), "batch_id")
        .groupBy("batch_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(missing).alias("missing_price_rows"),
            F.count_if(F.col("volume").isNull()).alias("null_volume_rows"),
            F.count_if(F.coalesce(high < low, F.lit(False))).alias("inverted_rows"),
            F.count_if(F.coalesce(F.col("datetime") < F.col("_prior_max"), F.lit(False))).alias("late_rows"),
        )
    )
    repeated = (
        landed.groupBy(*landed.columns)
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("batch_id")
        .agg(F.sum(F.col("_n") - 1).alias("repeated_rows"))
    )
    return (
        prior.join(rows, "batch_id")
        .join(repeated, "batch_id")
        .select(
            "batch_id",
            "symbol",
            "fetched_at",
            "rows",
            "repeated_rows",
            "missing_price_rows",
            "null_volume_rows",
            "inverted_rows",
            "late_rows",
        )
    )


def dropped_bar_audit(landed: DataFrame, stored: DataFrame) -> DataFrame:
    """Per symbol and reason, the landed rows an ingest run does not store.

    ``at_or_before_mark``: at or before the symbol's mark. ``duplicate``: every
    row of a new (symbol, datetime) except the one version kept. Per symbol,
    landed rows = appended rows + these counts. Rows are first counted per
    (symbol, datetime), so copies collapse before the join to the marks.
    """
    per_key = landed.groupBy("symbol", "datetime").agg(F.count(F.lit(1)).alias("_rows"))
    marked = with_marks(per_key, high_water_marks(stored))
    old = F.coalesce(F.col("datetime") <= F.col("hwm"), F.lit(False))
    per_symbol = marked.groupBy("symbol").agg(
        F.sum(F.when(old, F.col("_rows")).otherwise(F.lit(0))).alias("at_or_before_mark"),
        F.sum(F.when(old, F.lit(0)).otherwise(F.col("_rows") - 1)).alias("duplicate"),
    )
    long = per_symbol.select(
        "symbol",
        F.explode(
            F.array(
                F.struct(F.lit("at_or_before_mark").alias("reason"), F.col("at_or_before_mark").alias("rows")),
                F.struct(F.lit("duplicate").alias("reason"), F.col("duplicate").alias("rows")),
            )
        ).alias("_r"),
    )
    return long.select("symbol", "_r.reason", F.col("_r.rows").cast("long").alias("rows")).filter(F.col("rows") > 0)


# --- revisions and merge ----------------------------------------------------


def landed_versions(landed: DataFrame) -> DataFrame:
    """Distinct (open, high, low, close, volume) versions per landed (symbol, datetime); NaN as NULL."""
    return clean_prices(landed.select("symbol", "datetime", *PRICE_COLUMNS, "volume")).distinct()


def stored_bar_revisions(landed: DataFrame, bars: DataFrame) -> DataFrame:
    """Stored bars that some landed row for the same key contradicts.

    ``bars`` are canonical stored bars. A version differs when any of open,
    high, low, close or volume differs, NaN and NULL counting as equal.
    """
    versions = landed_versions(landed).withColumnRenamed("datetime", "ts")
    stored = clean_prices(bars.select("symbol", "ts", *PRICE_COLUMNS, "volume")).select(
        "symbol", "ts", *[F.col(c).alias(f"_s_{c}") for c in (*PRICE_COLUMNS, "volume")]
    )
    j = versions.join(stored, ["symbol", "ts"], "inner")
    differs = F.lit(False)
    for c in (*PRICE_COLUMNS, "volume"):
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"_s_{c}"))
    out = j.groupBy("symbol", "ts").agg(
        F.first("_s_volume").alias("stored_volume"),
        F.max("volume").alias("landed_max_volume"),
        F.count(F.lit(1)).alias("versions"),
        F.max(differs).alias("_differs"),
    )
    return out.filter(F.col("_differs")).drop("_differs")


def latest_landed_versions(landed: DataFrame) -> DataFrame:
    """Per (symbol, datetime): the best version among the rows of its latest fetch."""
    order = ["fetched_at", "batch_id", *VERSION_ORDER]
    cols = landed.select("symbol", "datetime", "fetched_at", "batch_id", *PRICE_COLUMNS, "volume")
    return best_version(clean_prices(cols), LANDED_KEY, order)


def stored_rows(stored: DataFrame) -> DataFrame:
    """Stored rows, one per (symbol, DATETIME), with the legacy load time folded in; the latest among equal bars."""
    folded = stored.select(
        "symbol", *STORED_BAR_COLUMNS, F.coalesce(F.col("LOAD_TIME"), F.col("EXTRACTED_AT")).alias("LOAD_TIME")
    )
    return best_version(folded, ["symbol", "DATETIME"], ["VOLUME", "CLOSE", "HIGH", "LOW", "OPEN"], carry=["LOAD_TIME"])


def merge_revisions(stored: DataFrame, landed: DataFrame, now: dt.datetime | Column | None = None) -> DataFrame:
    """Upsert the latest landed version of each bar into the stored rows.

    A landed version replaces a stored bar whose values differ, or is inserted
    when the key is not stored; it takes the run's load time. Stored keys
    absent from the landed rows, and bars the landed version repeats exactly,
    stay as they are, so merging the same input twice changes nothing.
    Output: one row per (symbol, DATETIME) in the stored layout.
    """
    values = ["OPEN", "HIGH", "LOW", "CLOSE", "VOLUME"]
    s = stored_rows(stored).withColumn("_s", F.lit(True))
    fresh = latest_landed_versions(landed).select(
        "symbol",
        F.col("datetime").alias("DATETIME"),
        *[F.col(c.lower()).alias(f"_l_{c}") for c in values],
        F.lit(True).alias("_l"),
    )
    j = s.join(fresh, ["symbol", "DATETIME"], "full_outer")
    same = F.lit(True)
    for c in values:
        same = same & F.col(c).eqNullSafe(F.col(f"_l_{c}"))
    take = F.col("_l").isNotNull() & ~(F.col("_s").isNotNull() & same)
    return j.select(
        "symbol",
        "DATETIME",
        *[F.when(take, F.col(f"_l_{c}")).otherwise(F.col(c)).alias(c) for c in values],
        F.when(take, _now(now)).otherwise(F.col("LOAD_TIME")).alias("LOAD_TIME"),
    )

"""Landed fetch rows for tests, in the landed layout."""

import datetime as dt

from barsmith.sources.schemas import LANDED

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M").replace(tzinfo=UTC)


def landed_rows(spark, rows):
    """rows: (batch_id, fetched_at, symbol, datetime, open, high, low, close, volume)."""
    data = [
        (b, ts(f), s, ts(d), o, h, lo, c, v, 0.0, 0.0)
        for b, f, s, d, o, h, lo, c, v in rows
    ]
    return spark.createDataFrame(data, LANDED)


# Two fetches of one made-up symbol, three minutes apart, with made-up prices. The 16:55
# bar was still forming in the first fetch: the second returns its final volume.
BATCH_1 = [
    (1, "2026-03-23 16:58", "ABCD", "2026-03-17 13:30", 20.5, 21.0, 20.25, 20.75, 9000),
    (1, "2026-03-23 16:58", "ABCD", "2026-03-23 16:50", 22.0, 22.5, 21.75, 22.25, 700),
    (1, "2026-03-23 16:58", "ABCD", "2026-03-23 16:55", 22.25, 22.5, 22.0, 22.5, 300),
]
BATCH_2 = [
    (2, "2026-03-23 17:01", "ABCD", "2026-03-23 16:55", 22.25, 22.5, 22.0, 22.5, 800),
    (2, "2026-03-23 17:01", "ABCD", "2026-03-23 17:00", 22.5, 22.75, 22.5, 22.5, 100),
]


def naive(text: str) -> dt.datetime:
    """The same UTC time as Spark collects it under a UTC session."""
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M")

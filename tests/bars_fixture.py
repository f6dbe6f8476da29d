"""Small hand-made bar series for tests."""

import datetime as dt

from barsmith.sources.schemas import STORED

UTC = dt.timezone.utc

# One symbol, 15 bars around the 2026 change to daylight saving time in New
# York (UTC-5 until 8 March, UTC-4 after). Times are UTC bar starts.
GOLDEN_BARS = [
    ("2026-03-05 09:00", 10, 10, 10, 10, 0),
    ("2026-03-05 14:30", 10, 10.5, 9.5, 10.25, 100),
    ("2026-03-05 21:00", 10.25, 10.25, 10, 10, 100),
    ("2026-03-06 00:30", 10, 10, 10, 10, 50),
    ("2026-03-06 09:00", 10.5, 10.5, 10.5, 10.5, 0),
    ("2026-03-06 10:00", 10.5, 10.5, 10.25, 10.25, 20),
    ("2026-03-06 14:30", 10.25, 12, 10, 12, 200),
    ("2026-03-06 20:55", 12, 12, 12, 12, 100),
    ("2026-03-09 08:00", 11.25, 11.25, 11.25, 11.25, 10),
    ("2026-03-09 09:00", 11.25, 11.25, 11, 11, 10),
    ("2026-03-09 13:30", 11, 11.5, 11, 11, 100),
    ("2026-03-10 21:00", 11, 11, 11, 11, 0),
    ("2026-03-11 13:30", 11, 12.5, 11, 12.5, 100),
    ("2026-03-12 08:00", 12.625, 12.625, 12.625, 12.625, 10),
    ("2026-03-12 09:00", 12.625, 12.625, 12.5, 12.5, 10),
]


def utc(text: str) -> dt.datetime:
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M").replace(tzinfo=UTC)


def stored_frame(spark, rows, symbol="TEST"):
    """Stored-table rows from (utc time, open, high, low, close, volume) tuples."""
    data = [
        (symbol, utc(t), float(o), float(h), float(lo), float(c), int(v), None, None)
        for t, o, h, lo, c, v in rows
    ]
    return spark.createDataFrame(data, STORED)

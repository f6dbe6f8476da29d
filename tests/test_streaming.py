"""Streaming ingest equals applying fetches one at a time; derived tables equal a batch rebuild."""

import datetime as dt
import math
import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from barsmith.operators import daily
from barsmith.operators.bars import canonical_bars
from barsmith.sources.store import BarStore, high_water_marks
from barsmith.streaming.gap_tables import GapTables, earlier_rows
from barsmith.streaming.ingest_stream import ingest_fetches, stream_ingest
from tests.conftest import data_root
from tests.frames import assert_same_rows

T0 = dt.datetime(2026, 3, 2, 14, 30)
ARROW = pa.schema(
    [
        ("batch_id", pa.int64()),
        ("fetched_at", pa.timestamp("us", tz="UTC")),
        ("symbol", pa.string()),
        ("datetime", pa.timestamp("us", tz="UTC")),
        ("open", pa.float64()),
        ("high", pa.float64()),
        ("low", pa.float64()),
        ("close", pa.float64()),
        ("volume", pa.int64()),
        ("dividends", pa.float64()),
        ("stock_splits", pa.float64()),
    ]
)


def make_fetches(seed: int):
    """Made-up vendor fetches: overlapping windows, revised and late bars, NaN placeholders, double landings."""
    rng = random.Random(seed)
    fetches = []
    batch = 0
    for k in range(10):
        fetched = T0 + dt.timedelta(minutes=15 * (k + 1))
        for sym in ("AAA", "BBB", "CCC"):
            if rng.random() < 0.3:
                continue
            batch += 1
            last = (k + 1) * 3
            first = max(0, last - rng.randint(1, 8))
            rows = []
            for i in range(first, last + 1):
                if rng.random() < 0.15:
                    continue
                px = round(10 + rng.random(), 2)
                vol = rng.randint(0, 5) * 100 if i < last else rng.randint(0, 2) * 10
                bar = T0 + dt.timedelta(minutes=5 * i)
                if rng.random() < 0.05:
                    rows.append((batch, fetched, sym, bar, math.nan, math.nan, math.nan, math.nan, 0))
                rows.append((batch, fetched, sym, bar, px, px + 0.1, px - 0.1, px, vol))
                if rng.random() < 0.1:
                    rows.append(rows[-1])
            fetches.append(rows)
            if rng.random() < 0.15:
                fetches.append(list(rows))
    return fetches


def write_fetch(folder: str, n: int, rows) -> None:
    cols = list(zip(*rows)) if rows else [[] for _ in range(9)]
    utc = dt.timezone.utc
    data = {
        "batch_id": list(cols[0]),
        "fetched_at": [t.replace(tzinfo=utc) for t in cols[1]],
        "symbol": list(cols[2]),
        "datetime": [t.replace(tzinfo=utc) for t in cols[3]],
        "open": list(cols[4]),
        "high": list(cols[5]),
        "low": list(cols[6]),
        "close": list(cols[7]),
        "volume": list(cols[8]),
        "dividends": [0.0] * len(rows),
        "stock_splits": [0.0] * len(rows),
    }
    path = os.path.join(folder, f"fetch-{n:04d}.parquet")
    pq.write_table(pa.table(data, schema=ARROW), path)
    os.utime(path, (1_700_000_000 + n, 1_700_000_000 + n))


def sequential(fetches, marks=None):
    """Apply fetches one at a time in (fetched_at, batch_id) order, the plain way."""
    marks = dict(marks or {})
    stored = {}
    seen = set()
    order = sorted({(r[1], r[0]) for f in fetches for r in f})
    by_id = {}
    for f in fetches:
        for r in f:
            by_id.setdefault(r[0], []).append(r)
    for _, bid in order:
        if bid in seen:
            continue
        seen.add(bid)
        rows = by_id[bid]
        best = {}
        for r in rows:
            sym, bar = r[2], r[3]
            if sym in marks and bar <= marks[sym]:
                continue
            vals = tuple(None if (isinstance(x, float) and math.isnan(x)) else x for x in r[4:9])
            rank = tuple((v is not None, v if v is not None else 0) for v in (vals[4], vals[3], vals[1], vals[2], vals[0]))
            key = (sym, bar)
            if key not in best or rank > best[key][0]:
                best[key] = (rank, vals)
        for (sym, bar), (_, vals) in best.items():
            stored[(sym, bar)] = vals
            marks[sym] = max(marks.get(sym, bar), bar)
    return stored


def _stream_result(spark, store):
    out = {}
    for r in store.read_own(spark).collect():
        out[(r["symbol"], r["DATETIME"])] = (r["OPEN"], r["HIGH"], r["LOW"], r["CLOSE"], r["VOLUME"])
    return out


@pytest.mark.parametrize("per_trigger", [1, None])
def test_stream_equals_sequential(spark, scratch, per_trigger):
    fetches = make_fetches(11)
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    for n, rows in enumerate(fetches):
        write_fetch(landing, n, rows)
    store = BarStore(f"{scratch}/store")
    stream_ingest(spark, landing, store, f"{scratch}/ck", max_files_per_trigger=per_trigger)
    assert _stream_result(spark, store) == sequential(fetches)


def test_restart_and_replay_change_nothing(spark, scratch):
    fetches = make_fetches(5)
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    half = len(fetches) // 2
    for n, rows in enumerate(fetches[:half]):
        write_fetch(landing, n, rows)
    store = BarStore(f"{scratch}/store")
    args = (spark, landing, store, f"{scratch}/ck")
    stream_ingest(*args, max_files_per_trigger=1)
    for n, rows in enumerate(fetches[half:], start=half):
        write_fetch(landing, n, rows)
    stream_ingest(*args, max_files_per_trigger=2)
    stream_ingest(*args)
    result = _stream_result(spark, store)
    assert result == sequential(fetches)
    assert store.read_own(spark).count() == len(result)


def test_stream_gap_table_equals_batch_rebuild(spark, scratch):
    tables_dir = os.path.join(data_root(), "sf0.001")
    store = BarStore(f"{scratch}/store", (f"{tables_dir}/bronze_bars.parquet",))
    tables = GapTables(f"{scratch}/tables")
    tables.rebuild(spark, store)

    def refresh(appended, epoch_id):
        tables.refresh(spark, store, appended, f"epoch={epoch_id}")

    stream_ingest(spark, f"{tables_dir}/landed_bars.parquet", store, f"{scratch}/ck", refresh)
    bars = canonical_bars(store.read(spark))
    expected = daily.gold_gap_signals(bars).toPandas()
    got = tables.read(spark, "gold_gap_signals")
    assert_same_rows(got, expected[got.columns])
    latest = tables.read(spark, "signals")
    assert latest.count() == got.select("symbol").distinct().count()


def test_many_micro_batches_and_restart_keep_tables_equal_to_rebuild(spark, scratch):
    tables_dir = os.path.join(data_root(), "sf0.001")
    landed = pq.read_table(os.path.join(tables_dir, "landed_bars.parquet"))
    fetches = landed.group_by(["batch_id", "fetched_at"]).aggregate([]).sort_by([("fetched_at", "ascending"), ("batch_id", "ascending")])
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    ids = fetches.column("batch_id").to_pylist()
    for n, bid in enumerate(ids):
        part = landed.filter(pa.compute.equal(landed.column("batch_id"), bid))
        path = os.path.join(landing, f"fetch-{n:05d}.parquet")
        pq.write_table(part, path)
        os.utime(path, (1_700_000_000 + n, 1_700_000_000 + n))
        if n == len(ids) // 2:
            break
    store = BarStore(f"{scratch}/store", (f"{tables_dir}/bronze_bars.parquet",))
    tables = GapTables(f"{scratch}/tables")
    tables.rebuild(spark, store)

    def refresh(appended, epoch_id):
        tables.refresh(spark, store, appended, f"epoch={epoch_id}")

    args = (spark, landing, store, f"{scratch}/ck", refresh)
    stream_ingest(*args, max_files_per_trigger=250)
    for n, bid in enumerate(ids[len(ids) // 2 + 1:], start=len(ids) // 2 + 1):
        part = landed.filter(pa.compute.equal(landed.column("batch_id"), bid))
        path = os.path.join(landing, f"fetch-{n:05d}.parquet")
        pq.write_table(part, path)
        os.utime(path, (1_700_000_000 + n, 1_700_000_000 + n))
    stream_ingest(*args, max_files_per_trigger=250)

    bars = canonical_bars(store.read(spark))
    gold = daily.gap_features(daily.prior_day_features(daily.daily_session_summary(bars)))
    assert_same_rows(tables.read(spark, "gold_gap_signals"), gold.toPandas())
    from barsmith.operators import signals

    assert_same_rows(tables.read(spark, "signals"), signals.scan_signals(gold).toPandas())
    summary = daily.daily_session_summary(bars).toPandas()
    got = tables.read(spark, "daily_session_summary")
    assert_same_rows(got, summary[got.columns])


def test_new_bars_are_not_among_those_to_compare(spark, scratch):
    store = BarStore(f"{scratch}/store")
    first, columns = dt.datetime(2026, 3, 2, 15, tzinfo=dt.timezone.utc), "symbol string, DATETIME timestamp, CLOSE double"
    store.append(spark.createDataFrame([("A", first, 1.0), ("B", first, 2.0)], columns), "one")
    later = [("A", first + dt.timedelta(minutes=5), 3.0), ("A", first + dt.timedelta(days=1), 4.0)]
    store.append(spark.createDataFrame(later, columns), "two")
    assert sorted(r["CLOSE"] for r in earlier_rows(spark, store, store.read_run(spark, "two")).collect()) == [1.0, 2.0]


def test_bars_are_not_shuffled_to_meet_their_fetch(spark, capsys):
    tables_dir = os.path.join(data_root(), "sf0.001")
    marks = high_water_marks(spark.read.parquet(f"{tables_dir}/bronze_bars.parquet"))
    ingest_fetches(spark.read.parquet(f"{tables_dir}/landed_bars.parquet"), marks).explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan

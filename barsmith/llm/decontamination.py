"""Benchmark passages in training text, found with a full-text index over each shard.

Documents are indexed in shards of a bounded size. A shard's words form one sequence, of
which the Burrows-Wheeler transform is kept in a wavelet tree. All test phrases are then
searched backwards at once through the tree's ranks, their occurrences are located by
walking to sampled suffix positions, and overlapping ones merge into spans to remove.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barsmith.llm.tables import WORD, read, slices, utf8
from barsmith.sources.workspace import shared_dir

WINDOW = 13
#: One hit word in this many makes a document contaminated.
SHARE = 20
SHARD_BYTES = 8_000_000
#: Phrase words searched in one pass over the documents; more phrases take more passes.
PASS_WORDS = 2_000_000
SAMPLED = 16


def words_of(text: bytes) -> list[bytes]:
    """The text's words, A-Z lower-cased."""
    return WORD.findall(text.lower())


@dataclass
class Phrases:
    """Distinct windows of the test items, as rows of word numbers padded with zeros."""

    words: dict[bytes, int]
    windows: np.ndarray
    lengths: np.ndarray
    window_items: list[list[str]]

    @classmethod
    def of(cls, items: list[tuple[str, list[bytes]]], size: int) -> Phrases:
        """Every run of ``size`` consecutive words of an item, or a shorter item as a whole."""
        numbers: dict[bytes, int] = {}
        found: dict[tuple[int, ...], dict[str, None]] = {}
        for item, words in items:
            ids = [numbers.setdefault(w, len(numbers) + 1) for w in words]
            for i in range(max(1, len(ids) - size + 1)):
                found.setdefault(tuple(ids[i : i + size]), {})[item] = None
        lengths = np.array([len(w) for w in found], np.int64)
        windows = np.zeros((len(found), size), np.int64)
        for row, w in enumerate(found):
            windows[row, : len(w)] = w
        return cls(numbers, windows, lengths, [list(x) for x in found.values()])


def blocks(benchmark: DataFrame, size: int, key: str, text: str) -> Iterator[Phrases]:
    """The benchmark in blocks of at most about ``PASS_WORDS`` words. A task holds one of
    them at a time, and the driver two."""
    items, held = [], 0
    for row in benchmark.select(F.col(key).cast("string"), F.col(text).cast("string")).toLocalIterator():
        words = words_of((row[1] or "").encode())
        if words:
            items.append((row[0] or "", words))
            held += len(words)
        if held > PASS_WORDS:
            yield Phrases.of(items, size)
            items, held = [], 0
    if items:
        yield Phrases.of(items, size)


class WaveletTree:
    """Counts how often a symbol occurs before a position, for many of both at once."""

    def __init__(self, symbols: np.ndarray):
        self.levels = []
        for bit in reversed(range(max(1, int(symbols.max(initial=0)).bit_length()))):
            ones = symbols >> bit & 1
            before = np.concatenate([[0], np.cumsum(ones, dtype=np.int32)])
            self.levels.append((bit, before, len(ones) - int(before[-1])))
            symbols = np.concatenate([symbols[ones == 0], symbols[ones == 1]])

    def rank(self, symbols: np.ndarray, *ends: np.ndarray) -> list[np.ndarray]:
        start, places = np.zeros(len(symbols), np.int64), list(ends)
        for bit, before, zeros in self.levels:
            one = symbols >> bit & 1 == 1
            start, *places = (np.where(one, zeros + before[p], p - before[p]) for p in (start, *places))
        return [p - start for p in places]


class ShardIndex:
    """Full-text index over stretches of words, each ended by a zero."""

    def __init__(self, text: np.ndarray):
        # The zeros count as different symbols, so no suffix is compared beyond its stretch.
        ends = text == 0
        rank = np.where(ends, np.cumsum(ends) - 1, text + ends.sum()).astype(np.int64)
        n, step = len(text), 1
        _, rank = np.unique(rank, return_inverse=True)
        while True:
            pair = rank * (n + 1) + np.concatenate([rank[step:] + 1, np.zeros(min(step, n), np.int64)])
            suffixes = np.argsort(pair, kind="stable")
            ordered = pair[suffixes]
            rank[suffixes] = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
            if rank[suffixes[-1]] == n - 1:
                break
            step *= 2
        self.last = text[suffixes - 1]
        self.tree = WaveletTree(self.last)
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text))])
        # Positions are kept for every 16th suffix, and where a stretch begins.
        self.position = np.where((suffixes % SAMPLED == 0) | (self.last == 0), suffixes, -1)

    def search(self, windows: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The windows that occur, and the range of suffixes that start with each."""
        which = np.flatnonzero(lengths > 0)
        low, high = np.zeros(len(which), np.int64), np.full(len(which), len(self.last), np.int64)
        done = []
        for back in range(1, windows.shape[1] + 1):
            symbol = windows[which, lengths[which] - back]
            inside = symbol < len(self.first) - 1
            which, low, high, symbol = (x[inside] for x in (which, low, high, symbol))
            low, high = (self.first[symbol] + r for r in self.tree.rank(symbol, low, high))
            over = (high > low) & (lengths[which] == back)
            done.append((which[over], low[over], high[over]))
            on = (high > low) & ~over
            which, low, high = which[on], low[on], high[on]
        return tuple(np.concatenate(x) for x in zip(*done))

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes, by stepping back to the nearest one with a known position."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        while len(far := np.flatnonzero(self.position[rows] < 0)):
            symbol = self.last[rows[far]]
            rows[far] = self.first[symbol] + self.tree.rank(symbol, rows[far])[0]
            steps[far] += 1
        return self.position[rows] + steps


def shard_hits(texts: list[list[bytes]], phrases: Phrases) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """For a shard of documents: hit words as (document, word) arrays sorted by both, and each document's windows.

    Words that no phrase has end a stretch, and stretches shorter than the shortest
    window hold no occurrence; neither is indexed.
    """
    sizes = np.array([len(t) for t in texts])
    every = chain.from_iterable(chain.from_iterable(zip(texts, repeat([b""]))))
    ids = np.fromiter(map(phrases.words.get, every, repeat(0)), np.int64, int(sizes.sum()) + len(texts))
    owner = np.repeat(np.arange(len(texts)), sizes + 1)
    word = np.arange(len(ids)) - np.repeat(np.cumsum(sizes + 1) - sizes - 1, sizes + 1)
    gaps = np.flatnonzero(ids == 0)
    length = np.diff(gaps, prepend=-1) - 1
    keep = np.repeat(length >= phrases.lengths.min(), length + 1)
    ids, owner, word = ids[keep], owner[keep], word[keep]
    none = np.zeros(0, np.int64)
    if not len(ids):
        return none, none, [none] * len(texts)
    index = ShardIndex(ids)
    which, low, high = index.search(phrases.windows, phrases.lengths)
    count = high - low
    rows = np.repeat(low, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    at, which = index.locate(rows), np.repeat(which, count)
    cover = np.bincount(at, minlength=len(ids) + 1) - np.bincount(at + phrases.lengths[which], minlength=len(ids) + 1)
    hit = np.flatnonzero(np.cumsum(cover)[:-1])
    pairs = np.unique(owner[at] * len(phrases.lengths) + which)
    by_doc = np.split(pairs % len(phrases.lengths), np.searchsorted(pairs // len(phrases.lengths), np.arange(1, len(texts))))
    return owner[hit], word[hit], by_doc


def spans_of(text: bytes, hit: np.ndarray) -> list[dict[str, int]]:
    """Code point spans from the first to the last word of each run of hit words."""
    places = [m.span() for m in WORD.finditer(text.lower())]
    cuts = np.flatnonzero(np.diff(hit) != 1) + 1
    out = []
    for run in np.split(hit, cuts):
        start, end = places[run[0]][0], places[run[-1]][1]
        out.append({"start": len(text[:start].decode()), "end": len(text[:end].decode())})
    return out


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, key: str = "doc_id", text: str = "text",
                  item: str = "item_id") -> DataFrame:
    """Benchmark passages of every document: (key, n_words, n_hit, items, spans).

    A passage is any run of ``window`` consecutive words of a benchmark text, or all of a
    shorter one. ``n_hit`` counts the document's words inside passages, ``items`` are the
    benchmark items found, sorted as strings, and ``spans`` the merged character spans to
    remove, end exclusive. There is one row per input row, repeated ones included. NULL,
    empty and wordless texts have no words and no hits; an empty benchmark hits nothing.
    Items that repeat are named once; an item without an id is named by an empty string.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    fields = "{}n_words long, hit array<int>, items array<string>, spans array<struct<start:int,end:int>>"
    passes = blocks(benchmark, window, item, text)

    def scan(shared, first: bool, last: bool):
        def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, most=SHARD_BYTES):
                texts = utf8(batch)
                words = [words_of(t) for t in texts]
                hits = [np.zeros(0, np.int64)] * len(texts)
                items: list[set[str]] = [set() for _ in texts]
                if not first:
                    hits = [np.array(h, np.int64) for h in batch.column("hit").to_pylist()]
                    items = [set(x) for x in batch.column("items").to_pylist()]
                if shared:
                    phrases = shared.value
                    owner, word, windows = shard_hits(words, phrases)
                    for d in np.unique(owner).tolist():
                        lo, hi = np.searchsorted(owner, [d, d + 1])
                        hits[d] = np.union1d(hits[d], word[lo:hi])
                        items[d].update(i for w in windows[d].tolist() for i in phrases.window_items[w])
                columns = {
                    "key": batch.column("key"), "text": batch.column("text"),
                    "n_words": pa.array([len(w) for w in words], pa.int64()), "hit": pa.array(hits, pa.list_(pa.int32())),
                    "items": pa.array([sorted(x) for x in items], pa.list_(pa.string())),
                    "spans": pa.array([spans_of(t, h) if last and len(h) else [] for t, h in zip(texts, hits)],
                                      pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))),
                }
                if last:
                    del columns["text"]
                yield pa.RecordBatch.from_pydict(columns)
        return shards

    block, first = next(passes, None), True
    while True:
        following = next(passes, None)
        last = following is None
        shared = spark.sparkContext.broadcast(block) if block else None
        found = StructType.fromDDL(fields.format("" if last else "text string, "))
        rows = rows.mapInArrow(scan(shared, first, last), StructType([rows.schema["key"], *found]))
        if last:
            break
        # Passes must not run in one stage, where every worker would hold its own block at once.
        shared_dir(spark)
        rows = rows.checkpoint()
        shared.unpersist()
        block, first = following, False
    return rows.select(F.col("key").alias(key), "n_words", F.size("hit").cast("long").alias("n_hit"), "items", "spans")


def contamination(found: DataFrame) -> DataFrame:
    """Adds ``contaminated``: at least one word in ``SHARE`` lies in a benchmark passage."""
    return found.withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * SHARE >= F.col("n_words")))


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contamination of all documents with passages of the benchmark, and a digest of the items found."""
    found = find_passages(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
    return contamination(found).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated", "spans",
    )


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the contaminated ones. Each row is carried through the search, so ids do not matter."""
    rows = docs.select(F.struct("*").alias("doc"), "text")
    return contamination(find_passages(rows, benchmark, key="doc")).where("NOT contaminated").select("doc.*")

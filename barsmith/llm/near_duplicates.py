"""Near-duplicate documents by SimHash fingerprints, searched with vantage-point trees.

Two 64-bit fingerprints that differ in at most three bits differ in at most one bit of
their upper or of their lower half. So each half gets a vantage-point tree: every inner
node splits the fingerprints by their Hamming distance from a vantage point, and the
leaves are the shards of the search. A fingerprint is stored in one leaf of each tree and
is looked up in the leaves that the triangle inequality leaves open for its search radius,
which are its own and those just across a boundary. There, all 64 bits are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.columns import digest
from barsmith.llm.components import components, look_up
from barsmith.llm.tables import read, slices, utf8
from barsmith.sources.workspace import shared_dir

SHINGLE_WORDS = 3
MOST_BITS = 3
HALVES = 2
#: Fingerprints in a leaf that the trees aim at, and those compared in one piece.
LEAF, BLOCK = 1_000, 4_096
#: Fingerprints that the trees are fitted on: a bound for the driver's memory. Every
#: fingerprint is stored and searched; the sample only decides where the boundaries lie.
SAMPLE = 100_000
BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1)


def shingle_hashes(text: bytes, size: int = SHINGLE_WORDS) -> list[int]:
    """XXH64 (seed 42) of every run of ``size`` words, A-Z lower-cased; of all words if there are fewer."""
    words = text.lower().split()
    if len(words) <= size:
        return [xxhash.xxh64_intdigest(b" ".join(words), 42)] if words else []
    return [xxhash.xxh64_intdigest(s, 42) for s in map(b" ".join, zip(*(words[i:] for i in range(size))))]


def simhashes(hashes: list[list[int]]) -> np.ndarray:
    """Each text's fingerprint: the bits set in over half of its hashes; zero if it has none."""
    out = np.zeros(len(hashes), np.uint64)
    for lo in range(0, len(hashes), 256):
        part = hashes[lo : lo + 256]
        sizes = np.array([len(h) for h in part])
        flat = np.array([x for h in part for x in h], np.uint64).astype(">u8").view(np.uint8).reshape(-1, 8)
        cell = (np.repeat(np.arange(len(part)), sizes)[:, None] * 8 + np.arange(8)) * 256 + flat
        seen = np.bincount(cell.ravel(), minlength=len(part) * 2048).reshape(len(part), 8, 256)
        ones = (seen.astype(np.float64) @ BITS.astype(np.float64)).reshape(len(part), 64)
        out[lo : lo + 256] = np.packbits(ones * 2 > sizes[:, None], axis=1).view(">u8").ravel()
    return out


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: (key, fp), ``fp`` being the fingerprint's 64 bits as a signed long."""
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most=2_000_000):
            found = simhashes([shingle_hashes(t, shingle_words) for t in utf8(batch)])
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(found.view(np.int64))], ["key", "fp"])

    return rows.mapInArrow(hashed, f"key {rows.schema['key'].dataType.simpleString()}, fp long").withColumnRenamed("key", key)


def half(fps: np.ndarray, which: int) -> np.ndarray:
    return (fps >> np.uint64(32 * (1 - which))).astype(np.uint32)


@dataclass
class VantageTree:
    """A complete binary tree over 32-bit codes; node ``i`` has the children ``2i+1`` (near) and ``2i+2`` (far)."""

    points: np.ndarray
    radius: np.ndarray
    depth: int

    @classmethod
    def fit(cls, sample: np.ndarray, depth: int, seed: int) -> VantageTree:
        """Boundaries at the median distance from vantage points drawn from the sample."""
        rng = np.random.default_rng(seed)
        points, radius = np.zeros(2**depth - 1, np.uint32), np.full(2**depth - 1, 16, np.uint8)
        parts = [sample]
        for node in range(len(points)):
            part = parts[node]
            points[node] = rng.choice(part) if len(part) else rng.integers(2**32)
            away = np.bitwise_count(part ^ points[node])
            if len(part):
                # Of the two distances around the median, the one that halves the part better.
                mid = int(np.median(away))
                radius[node] = min((mid - 1, mid), key=lambda r: abs(np.count_nonzero(away <= r) * 2 - len(part))) if mid else 0
            parts += [part[away <= radius[node]], part[away > radius[node]]]
            parts[node] = None
        return cls(points, radius, depth)

    def leaf(self, codes: np.ndarray) -> np.ndarray:
        """The leaf in which each code is stored."""
        node = np.zeros(len(codes), np.int64)
        for _ in range(self.depth):
            node = 2 * node + 1 + (np.bitwise_count(codes ^ self.points[node]) > self.radius[node])
        return node - len(self.points)

    def visits(self, codes: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
        """(index of the code, leaf) for every leaf that can hold codes within ``reach`` bits."""
        who, node = np.arange(len(codes)), np.zeros(len(codes), np.int64)
        for _ in range(self.depth):
            away = np.bitwise_count(codes[who] ^ self.points[node]).astype(np.int16)
            near, far = away - reach <= self.radius[node], away + reach > self.radius[node]
            who, node = np.concatenate([who[near], who[far]]), np.concatenate([2 * node[near] + 1, 2 * node[far] + 2])
        return who, node - len(self.points)


def fit_trees(distinct: DataFrame, seed: int = 7) -> list[VantageTree]:
    """One tree for each half, fitted on a sample of at most about ``SAMPLE`` fingerprints."""
    total = distinct.count()
    rows = distinct.select("fp").sample(min(1.0, SAMPLE / max(total, 1)), seed).toArrow()
    sample = rows.column("fp").to_numpy().view(np.uint64)
    depth = int(np.clip(np.ceil(np.log2(max(total, 1) / LEAF)), 0, np.log2(SAMPLE / 16)))
    return [VantageTree.fit(half(sample, h), depth, seed + h) for h in range(HALVES)]


def block_links(homes: np.ndarray, near: np.ndarray, guests: np.ndarray, most_bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that join each guest and home to what they reach through matches.

    ``near`` holds the smallest fingerprint known to be connected with each home, and is
    lowered in place. For a group of many close fingerprints this gives a few links each
    instead of all pairs, and still connects whatever the pairs connect.
    """
    away = np.bitwise_count(guests[:, None] ^ homes[None, :])
    match = (away <= most_bits) & (away > 0)
    g, h = np.flatnonzero(match.any(1)), np.flatnonzero(match.any(0))
    if not len(g):
        return []
    match, before = match[np.ix_(g, h)], near[h]
    top = np.uint64(2**64 - 1)
    while True:
        of_guest = np.minimum(np.where(match, near[h][None, :], top).min(1), guests[g])
        of_home = np.minimum(near[h], np.where(match, of_guest[:, None], top).min(0))
        if np.array_equal(of_home, near[h]):
            break
        near[h] = of_home
    return [(guests[g], of_guest), (before, near[h])]


def links(distinct: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Edges (a, b) that connect exactly the fingerprints which pairs within ``most_bits`` bits connect.

    A leaf with more than ``BLOCK`` fingerprints is cut into pieces that go to different
    tasks, each of which gets all that is looked up in the leaf. A task holds one piece
    and one Arrow batch at a time.
    """
    spark = distinct.sparkSession
    trees = spark.sparkContext.broadcast(fit_trees(distinct))
    reach = most_bits // HALVES

    def stored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = batch.column("fp").to_numpy().view(np.uint64)
            for h, tree in enumerate(trees.value):
                yield pa.RecordBatch.from_arrays([pa.array(tree.leaf(half(fps, h)) * HALVES + h)], ["leaf"])

    large = distinct.select("fp").mapInArrow(stored, "leaf long").groupBy("leaf").count().where(F.col("count") > BLOCK).collect()
    cut = {r["leaf"]: -(-r["count"] // BLOCK) for r in large}

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = batch.column("fp").to_numpy().view(np.uint64)
            for h, tree in enumerate(trees.value):
                codes = half(fps, h)
                own = tree.leaf(codes)
                who, leaf = tree.visits(codes, reach)
                # Either of a pair finds the other; the one in the earlier leaf does it.
                keep = leaf >= own[who]
                who, leaf = who[keep], leaf[keep] * HALVES + h
                own = own * HALVES + h
                pieces = np.array([cut.get(x, 1) for x in own.tolist()])
                piece = (fps * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)).astype(np.int64) % pieces
                times = np.array([cut.get(x, 1) for x in leaf.tolist()])
                every = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.concatenate([own, np.repeat(leaf, times)])),
                        pa.array(np.concatenate([piece, every])),
                        pa.array(np.concatenate([np.zeros(len(own), bool), np.ones(len(every), bool)])),
                        pa.array(np.concatenate([fps, np.repeat(fps[who], times)]).view(np.int64)),
                    ],
                    ["leaf", "piece", "guest", "fp"],
                )

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, homes, near = None, np.zeros(0, np.uint64), np.zeros(0, np.uint64)
        for batch in batches:
            leaf, piece = batch.column("leaf").to_numpy(), batch.column("piece").to_numpy()
            guest = batch.column("guest").to_numpy(zero_copy_only=False)
            fps = batch.column("fp").to_numpy().view(np.uint64)
            cuts = np.flatnonzero((np.diff(leaf) != 0) | (np.diff(piece) != 0) | np.diff(guest)) + 1
            found = []
            for lo, hi in zip([0, *cuts], [*cuts, len(fps)]):
                if (leaf[lo], piece[lo]) != here:
                    here, homes, near = (leaf[lo], piece[lo]), fps[:0], fps[:0]
                if not guest[lo]:
                    homes = np.concatenate([homes, fps[lo:hi]])
                    near = homes.copy()
                elif len(homes):
                    for at in range(lo, hi, 512):
                        found += block_links(homes, near, fps[at : min(at + 512, hi)], most_bits)
            if found:
                a, b = (np.concatenate(x).view(np.int64) for x in zip(*found))
                yield pa.RecordBatch.from_arrays([pa.array(a[a != b]), pa.array(b[a != b])], ["a", "b"])

    return (
        distinct.select("fp").mapInArrow(placed, "leaf long, piece long, guest boolean, fp long")
        .repartition("leaf", "piece").sortWithinPartitions("leaf", "piece", "guest")
        .mapInArrow(compared, "a long, b long").distinct()
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The group of every document: (key, fingerprint, component_id).

    Fingerprints link when they differ in at most ``most_bits`` bits; ``component_id`` is
    the smallest key that can be reached over links, a document's own included. Texts
    without words (NULL, empty, blank) have fingerprint zero and link like any other.
    There is one row per input row; repeated rows share a group. Rows without a key have
    a group too but never name it. An empty table gives no rows, and other columns are
    dropped, whatever their names. Texts are hashed whole, however long they are.
    """
    shared_dir(docs.sparkSession)
    rows = fingerprints(docs, shingle_words, key, text).checkpoint()
    # Copies collapse here, before any search and before the shuffle.
    distinct = rows.groupBy("fp").agg(F.min(key).alias("first")).checkpoint()
    roots = components(links(distinct, most_bits)).withColumnRenamed("node", "fp")
    linked = distinct.join(roots, "fp").checkpoint()
    smallest = linked.groupBy("root").agg(F.min("first").alias("smallest")).checkpoint()
    groups = distinct.join(look_up(linked, smallest, "root").select("fp", "smallest"), "fp", "left").select(
        "fp", F.coalesce("smallest", "first").alias("component_id")
    ).checkpoint()
    return look_up(rows, groups, "fp").select(
        key, F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicate_groups(read(spark, tables_dir, "documents"))


def first_of_each_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """One row of each group: the one with the smallest ``doc_id``.

    Rows without a ``doc_id`` come last in their group. Of rows that share the id, the
    text's hash decides, and rows that are alike in both collapse to one.
    """
    content = digest("doc_id", "text").alias("content")
    place = F.struct(F.col("doc_id").isNull().alias("missing"), F.col("doc_id").alias("id"), content).alias("place")
    groups = near_duplicate_groups(docs.select(place, "text"), shingle_words, most_bits, key="place")
    first = groups.where("place = component_id").select("place.content").distinct()
    # Copies collapse before the shuffle, so a text that comes very often does not fill one task.
    rows = docs.select(F.struct("*").alias("doc"), content).dropDuplicates(["content"])
    return rows.join(first, "content", "left_semi").select("doc.*")

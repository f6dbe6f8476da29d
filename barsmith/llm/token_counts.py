"""Token counts of a byte-level BPE tokenizer, by merging many pre-tokens at once.

Pre-tokens are held as one ragged array of symbols. In every step each sequence
applies its own lowest-ranked pair, wherever it occurs, and all sequences do so
together; what is left when no pair has a rank are the tokens.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.lookup import Numbered, PairTable
from barsmith.llm.tables import per_row, read, slices

#: Unicode's white space, spelled out because Python's ``\s`` has four control characters more.
SPACE = r"\t-\r \x85\xa0  -     　"
#: The published split pattern of byte-level BPE.
PRE_TOKENS = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)
#: The same for the faster standard module, which takes numbers without a decimal value,
#: such as a superscript two, for letters. Texts with one of those, or with characters
#: beyond the basic plane, get the pattern above.
FAST_PRE_TOKENS = re.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\w{SPACE}]|_)+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)
ODD_NUMBERS = re.compile(
    "[" + "".join(c for c in map(chr, range(0x10000)) if unicodedata.category(c) in ("No", "Nl")) + "\U00010000-\U0010ffff]"
)
#: Pre-tokens whose counts a worker remembers before it starts afresh.
REMEMBERED = 500_000
#: Pre-tokens of more bytes keep their pairs by rank, so that a step costs only what it changes.
LONG_WORD = 512


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte value in byte-level vocabularies:
    printable Latin-1 characters stand for themselves, the others follow from U+0100."""
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in own else next(spare)) for b in range(256)]


@dataclass
class Merges:
    """Merge rules by rank: the table of pairs and the symbol that each makes."""

    of_byte: np.ndarray
    pairs: PairTable
    merged: np.ndarray
    width: int
    special: tuple[str, ...]

    @classmethod
    def load(cls, path: str) -> Merges:
        """Read a ``tokenizers`` JSON file that holds a byte-level BPE model."""
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        if spec["normalizer"] or spec["pre_tokenizer"]["type"] != "ByteLevel" or spec["pre_tokenizer"]["add_prefix_space"]:
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        vocab = spec["model"]["vocab"]
        width = max(vocab.values()) + 1
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        keys = np.array([vocab[a] * width + vocab[b] for a, b in pairs], np.int64)
        merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        special = tuple(t["content"] for t in spec["added_tokens"])
        return cls(np.array([vocab[s] for s in byte_symbols()], np.int64), PairTable(keys), merged, width, special)

    def count(self, words: list[bytes]) -> np.ndarray:
        """Tokens of each pre-token."""
        sizes = np.array([len(w) for w in words], np.int64)
        out = np.zeros(len(words), np.int64)
        for which, count in ((sizes <= LONG_WORD, self.count_short), (sizes > LONG_WORD, self.count_long)):
            if which.any():
                out[which] = count([words[i] for i in np.flatnonzero(which)])
        return out

    def count_long(self, words: list[bytes]) -> np.ndarray:
        """The same for very long pre-tokens, which take thousands of steps.

        The lowest rank of all is also the lowest in every sequence that has it. Its places
        come from a list kept by rank; merged symbols are unlinked, and only the pairs
        around them are looked up again.
        """
        lengths = np.array([len(w) for w in words], np.int64)
        # A symbol that no pair has stands before, between and after the sequences.
        edge, none = self.width, len(self.merged)
        ends = np.cumsum(lengths + 1)
        symbols = np.full(ends[-1] + 1, edge, np.int64)
        inner = np.ones(len(symbols), bool)
        inner[0] = inner[ends] = False
        symbols[inner] = self.of_byte[np.frombuffer(b"".join(words), np.uint8)]
        after, before = np.arange(1, len(symbols) + 1), np.arange(-1, len(symbols) - 1)
        rank = np.full(len(symbols), none, np.int64)
        places: dict[int, list[np.ndarray]] = {}
        ranks: list[int] = []

        def look_up(at: np.ndarray) -> None:
            left, right = symbols[at], symbols[after[at]]
            found = self.pairs.find(np.where((left < edge) & (right < edge), left * self.width + right, -1)).astype(np.int64)
            rank[at] = found
            at, found = at[found != none], found[found != none]
            order = np.argsort(found, kind="stable")
            at, found = at[order], found[order]
            cuts = np.flatnonzero(np.diff(found, prepend=-1))
            for r, lo, hi in zip(found[cuts].tolist(), cuts.tolist(), [*cuts[1:].tolist(), len(at)]):
                if r not in places:
                    places[r] = []
                    heappush(ranks, r)
                places[r].append(at[lo:hi])

        look_up(np.flatnonzero(inner))
        while ranks:
            r = heappop(ranks)
            at = np.unique(np.concatenate(places.pop(r)))
            at = at[rank[at] == r]
            if not len(at):
                continue
            # In a run such as "aaa" the pairs overlap: take every other one from the left.
            place = np.arange(len(at))
            first = before[at] != np.concatenate([[-1], at[:-1]])
            at = at[(place - np.maximum.accumulate(np.where(first, place, 0))) % 2 == 0]
            gone = after[at]
            symbols[at], rank[gone] = self.merged[r], none
            after[at] = after[gone]
            before[after[at]] = at
            left = before[at]
            look_up(np.unique(np.concatenate([at, left[symbols[left] < edge]])))
            inner[gone] = False
        return np.add.reduceat(inner, np.append(1, ends[:-1] + 1), dtype=np.int64)

    def count_short(self, words: list[bytes]) -> np.ndarray:
        """All sequences go through each step together."""
        lengths = np.array([len(w) for w in words], np.int64)
        left = lengths.copy()
        symbols = self.of_byte[np.frombuffer(b"".join(words), np.uint8)]
        owner = np.repeat(np.arange(len(words), dtype=np.int32), lengths)
        none = len(self.merged)
        while len(symbols) > 1:
            rank = self.pairs.find(symbols[:-1] * self.width + symbols[1:])
            rank[owner[:-1] != owner[1:]] = none
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            lowest = np.minimum.reduceat(np.append(rank, np.int32(none)), starts)
            lowest = np.repeat(lowest, np.diff(np.append(starts, len(owner))))
            hit = np.flatnonzero((rank == lowest[:-1]) & (rank != none))
            if not len(hit):
                break
            # In a run such as "aaa" the pairs overlap: take every other one from the left.
            first = np.diff(hit, prepend=-2) != 1
            hit = hit[(hit - np.maximum.accumulate(np.where(first, hit, 0))) % 2 == 0]
            symbols[hit] = self.merged[rank[hit]]
            stay = lowest != none
            stay[hit + 1] = False
            left -= np.bincount(owner[hit], minlength=len(left))
            symbols, owner = symbols[stay], owner[stay]
        return left


class Counter:
    """Counts tokens of whole texts; remembers the counts of pre-tokens already seen."""

    def __init__(self, merges: Merges):
        self.merges, self.ids, self.tokens = merges, Numbered(), np.zeros(0, np.int64)
        self.special = re.compile("|".join(map(re.escape, sorted(merges.special, key=len, reverse=True)))) if merges.special else None

    def __call__(self, texts: list[str]) -> np.ndarray:
        if len(self.ids) > REMEMBERED:
            self.ids, self.tokens = Numbered(), self.tokens[:0]
        ids, sizes, extra = [], [], np.zeros(len(texts), np.int64)
        for i, text in enumerate(texts):
            parts = self.special.split(text) if self.special else [text]
            extra[i] = len(parts) - 1
            split = FAST_PRE_TOKENS if text.isascii() or not ODD_NUMBERS.search(text) else PRE_TOKENS
            before = len(ids)
            for part in parts:
                ids += map(self.ids.__getitem__, split.findall(part))
            sizes.append(len(ids) - before)
        new = list(islice(self.ids, len(self.tokens), None))
        if new:
            self.tokens = np.concatenate([self.tokens, self.merges.count([w.encode() for w in new])])
        return per_row(self.tokens[np.array(ids, np.int64)], np.array(sizes, np.int64)) + extra


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 1024, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Bytes and tokens of every text: (key, n_bytes, n_tokens, over_limit).

    Special strings inside a text count as one token each; no begin or end tokens
    are added. NULL counts as empty (0 bytes, 0 tokens). There is one row per input
    row, repeated rows included; other columns are dropped, whatever their names. An
    empty table gives no rows. Texts are counted whole, and a word's length only adds to
    the time in proportion. The tokenizer file is read once on the driver, so executors need no copy of it.
    """
    spark = docs.sparkSession
    rules = spark.sparkContext.broadcast(Merges.load(tokenizer_path))
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = Counter(rules.value)
        for batch in slices(batches):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            sizes = [len(t.encode()) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(sizes, pa.int64()), pa.array(counter(texts), pa.int64())], ["key", "n_bytes", "n_tokens"]
            )

    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(count, f"key {kind}, n_bytes long, n_tokens long").select(
        F.col("key").alias(key), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Token counts of all documents; the tokenizer defaults to ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(read(spark, tables_dir, "documents"), path)

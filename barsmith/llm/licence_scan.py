"""Licences in text: passages compared with licence templates by their word bigrams.

Dice's coefficient of two sets of bigrams is twice what they share over the sum of their
sizes. To reach a given value, a passage must not be much shorter or longer than the template, and
most of its bigrams must be the template's. So passages begin and end with such bigrams,
and a template is skipped wherever too few of them lie close enough together.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.licence_texts import TEMPLATES
from barsmith.llm.tables import WORD, read, slices, utf8

LEAST_DICE = 0.8


class Templates:
    """All templates as sorted sets of bigram numbers."""

    def __init__(self, texts: dict[str, tuple[str, ...]]):
        self.words: dict[bytes, int] = {}
        self.names, self.bigrams = [], []
        for name, versions in texts.items():
            for version in versions:
                ids = np.array([self.words.setdefault(w, len(self.words) + 1) for w in WORD.findall(version.encode().lower())])
                self.names.append(name)
                self.bigrams.append((ids[:-1], ids[1:]))
        self.width = len(self.words) + 1
        self.bigrams = [np.unique(a * self.width + b) for a, b in self.bigrams]

    def passages(self, bigrams: np.ndarray, stops: np.ndarray, template: int, least: float) -> list[tuple[float, int, int]]:
        """Passages that match a template: (coefficient, first, last bigram), the best from each first bigram.

        ``stops`` has, for every bigram, where its document ends; no passage goes beyond.
        """
        own = self.bigrams[template]
        size = len(own)
        hits = np.flatnonzero(np.isin(bigrams, own))
        # The tolerance keeps sizes that lie exactly on a bound; the coefficient is checked afterwards.
        fewest, longest = int(np.ceil(size * least / (2 - least) - 1e-6)), int(size * (2 - least) / least + 1e-6)
        if len(hits) < fewest:
            return []
        # Size bound: this many hits must lie within the longest passage that could match.
        reach = np.minimum(hits + longest, stops[hits])
        near = np.flatnonzero(hits[fewest - 1 :] < reach[: len(hits) - fewest + 1])
        found = []
        for i in near:
            ends = hits[i + fewest - 1 : np.searchsorted(hits, reach[i])]
            seen = {x: n for n, x in reversed(list(enumerate(bigrams[hits[i] : ends[-1] + 1].tolist())))}
            fresh = np.zeros(ends[-1] + 1 - hits[i], np.int64)
            fresh[list(seen.values())] = 1
            shared = np.cumsum(fresh * np.isin(bigrams[hits[i] : ends[-1] + 1], own))
            dice = 2 * shared / (size + np.cumsum(fresh))
            best = int(np.argmax(dice))
            if dice[best] >= least:
                found.append((float(dice[best]), int(hits[i]), int(hits[i]) + best))
        return found


def scan(texts: list[bytes], templates: Templates, least: float) -> list[list[dict]]:
    """The licences of each text, every one with its best coefficient and the words it spans.

    Close licences match the same passage, so of overlapping passages only the one with the
    highest coefficient counts, and the longer one if they are equal.
    """
    words = [WORD.findall(t.lower()) for t in texts]
    sizes = np.array([len(w) + 1 for w in words])
    every = chain.from_iterable(chain.from_iterable(zip(words, repeat([b""]))))
    ids = np.fromiter(map(templates.words.get, every, repeat(0)), np.int64, int(sizes.sum()))
    bigrams = np.where((ids[:-1] > 0) & (ids[1:] > 0), ids[:-1] * templates.width + ids[1:], -1 - np.arange(len(ids) - 1))
    starts = np.cumsum(sizes) - sizes
    if not (bigrams >= 0).any():
        return [[] for _ in texts]
    stops = np.repeat(starts + sizes, sizes)
    found: list[list[tuple]] = [[] for _ in texts]
    for t, name in enumerate(templates.names):
        for score, first, last in templates.passages(bigrams, stops, t, least):
            doc = int(np.searchsorted(starts, first, side="right")) - 1
            found[doc].append((-score, first - last, t, first - int(starts[doc]), last + 1 - int(starts[doc]), name))
    out = []
    for passages in found:
        taken, best = [], {}
        for score, _, _, first, last, name in sorted(passages):
            if all(last <= a or first >= b for a, b in taken):
                taken.append((first, last))
                best.setdefault(name, {"licence": name, "dice": -score, "first_word": first, "last_word": last})
        out.append([best[n] for n in sorted(best)])
    return out


def find_licences(docs: DataFrame, least: float = LEAST_DICE, texts: dict[str, tuple[str, ...]] = TEMPLATES, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The licences named or quoted in every document: (key, licences), sorted by name.

    Each has its best Dice coefficient and its first and last word. A passage counts for
    the licence that it matches best, not for close relatives. Texts are lower-cased
    and compared by words of letters and digits, so layout and punctuation do not matter.
    NULL, empty and unlicensed texts have an empty list. There is one row per input row,
    repeated rows included; other columns are dropped, whatever their names.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Templates(texts))
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    kind = pa.list_(pa.struct({"licence": pa.string(), "dice": pa.float64(), "first_word": pa.int32(), "last_word": pa.int32()}))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(scan(utf8(batch), shared.value, least), kind)], ["key", "licences"])

    fields = "array<struct<licence:string,dice:double,first_word:int,last_word:int>>"
    return rows.mapInArrow(find, f"key {rows.schema['key'].dataType.simpleString()}, licences {fields}").withColumnRenamed("key", key)


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences of all documents."""
    return find_licences(read(spark, tables_dir, "documents"))

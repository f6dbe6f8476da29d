"""How document filters overlap: what each removes in every order in which they can run.

Each document becomes five bits, one per filter that it fails, and the bits' 32 combinations
are counted per part of the table. All orders are then walked over these counts alone: a
recursive query extends every prefix of filters by each filter not yet in it. So the texts
are read once, and the walk has the same size whatever the table holds.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsmith.llm.tables import read, slices, utf8
from barsmith.sources.workspace import shared_dir

#: The filters, in the order of their bits.
FILTERS = {
    "A": "fewer than 200 words",
    "B": "fewer distinct words than half of its words",
    "C": "over 2% capital letters A-Z",
    "D": "holds one of #$%&*|",
    "E": "repeats the text of a document with a smaller id",
}
WHITE = re.compile(rb"[ \t-\r]")
SYMBOLS = re.compile(rb"[#$%&*|]")
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
#: Bytes that continue a character in UTF-8; the others are as many as there are code points.
CONTINUED = bytes(range(0x80, 0xC0))
#: Bytes of a text that are split into words at once.
RUN_BYTES = 1 << 20


def count_words(text: bytes) -> tuple[int, int]:
    """Words, parted by blanks and the control characters 9 to 13, and distinct words."""
    count, distinct, start = 0, set(), 0
    while start < len(text):
        cut = WHITE.search(text, start + RUN_BYTES)
        end = cut.start() if cut else len(text)
        words = text[start:end].split()
        count, start = count + len(words), end
        distinct.update(words)
    return count, len(distinct)


def text_bits(text: bytes) -> int:
    """The filters A to D that a text fails, from the lowest bit on."""
    words, distinct = count_words(text)
    capitals = len(text) - len(text.translate(None, CAPITALS))
    points = len(text.translate(None, CONTINUED))
    fails = (words < 200, 100 * distinct < 50 * words, 100 * capitals > 2 * points, SYMBOLS.search(text) is not None)
    return sum(1 << bit for bit, failed in enumerate(fails) if failed)


def judged(docs: DataFrame, key: str, text: str, part: str) -> DataFrame:
    """(id, part, text_id, bits) of every row, where equal texts share their ``text_id``."""
    rows = docs.select(
        F.col(key).alias("id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), F.col(text).cast("string").alias("text")
    )

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = utf8(batch)
            ids = pa.array([blake2b(t, digest_size=16).digest() for t in texts], pa.binary())
            bits = pa.array(map(text_bits, texts), pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("part"), ids, bits], ["id", "part", "text_id", "bits"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(judge, f"id {kind}, part string, text_id binary, bits int")


def failure_counts(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", part: str = "source") -> DataFrame:
    """Documents per part and combination of failed filters: (part, mask, docs, good, toxic).

    Copies of a text are counted per part and labels before they meet, so a text that is
    a third of the table reaches one task as a few rows. Rows that share the smallest id of
    their text all pass filter E, and so do rows without an id, which have no labels
    either. Of repeated label rows the highest values count.
    """
    marks = labels.groupBy(F.col(key).alias("id")).agg(
        F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good"),
        F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("toxic"),
    )
    marked = judged(docs, key, text, part).join(marks, "id", "left").fillna(False, ["good", "toxic"])
    kinds = ["text_id", "part", "bits", "good", "toxic"]
    rows = marked.groupBy("id", *kinds).agg(F.count(F.lit(1)).alias("n"))
    copies = rows.groupBy(*kinds).agg(
        F.sum("n").alias("n"),
        F.sum(F.when(F.col("id").isNull(), F.col("n")).otherwise(0)).alias("unnamed"),
        F.min(F.when(F.col("id").isNotNull(), F.struct("id", "n"))).alias("first"),
    )
    is_first = F.col("first.id") == F.min("first.id").over(Window.partitionBy("text_id"))
    passing = F.col("unnamed") + F.when(is_first, F.col("first.n")).otherwise(0)
    repeated = F.col("bits").bitwiseOR(F.lit(1 << list(FILTERS).index("E")))
    cells = copies.withColumn("passing", passing).select(
        "part", "good", "toxic",
        F.inline(F.array(
            F.struct(F.col("bits").alias("mask"), F.col("passing").alias("docs")),
            F.struct(repeated.alias("mask"), (F.col("n") - F.col("passing")).alias("docs")),
        )),
    )
    return cells.groupBy("part", "mask").agg(
        F.sum("docs").alias("docs"),
        F.sum(F.when(F.col("good"), F.col("docs")).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("toxic"), F.col("docs")).otherwise(0)).alias("toxic"),
    )


#: What each filter does at each step of every order, from the counts per failed combination.
#: ``walk`` extends prefixes of filters by each unused one, for every combination ``mask``;
#: ``earlier`` and ``applied`` are the bits of the filters before and after the step.
FILTER_ORDERS_SQL = """
WITH RECURSIVE walk(mask, prefix, bit, earlier, applied) AS (
    SELECT explode(sequence(0, shiftleft(1, length(:filters)) - 1)), '', 0, 0, 0
    UNION ALL
    SELECT mask, concat(prefix, letter), shiftleft(1, place), applied, applied | shiftleft(1, place)
    FROM walk LATERAL VIEW posexplode(split(:filters, '')) unused AS place, letter
    WHERE applied & shiftleft(1, place) = 0
),
steps AS (
    SELECT
        part,
        prefix,
        sum(if(mask & applied = 0, docs, 0)) AS kept,
        sum(if(mask & bit != 0 AND mask & earlier = 0, docs, 0)) AS removed,
        sum(if(mask & bit != 0 AND mask & earlier != 0, docs, 0)) AS redundant,
        sum(if(mask = bit, docs, 0)) AS unique_fails,
        sum(if(mask & bit != 0 AND mask & earlier = 0, good, 0)) AS good_lost,
        sum(if(mask & bit != 0 AND mask & earlier = 0, toxic, 0)) AS toxic_lost
    FROM walk JOIN {cells} USING (mask)
    WHERE bit != 0
    GROUP BY part, prefix
),
orders AS (
    SELECT part, prefix AS filter_order, step, left(prefix, step) AS prefix
    FROM steps LATERAL VIEW explode(sequence(1, length(prefix))) AS step
    WHERE length(prefix) = length(:filters)
)
SELECT
    part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost,
    sum(removed) OVER (PARTITION BY part, right(prefix, 1)) AS shapley
FROM orders JOIN steps USING (part, prefix)
"""


def audit_filters(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", part: str = "source") -> DataFrame:
    """One row per part, order of the filters and step, with what the step's filter removes.

    ``redundant`` documents fail the filter but were gone before it, ``unique_fails`` fail
    no other. ``shapley`` sums the filter's removals over all orders. NULL texts count as
    empty, as do texts of blanks in filters A and B; a NULL part is the part ''. Texts of any
    length are read whole. Tables without documents give no rows; other columns are ignored.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    cells = failure_counts(docs, labels, key, text, part).filter("docs > 0").checkpoint()
    return spark.sql(FILTER_ORDERS_SQL, {"filters": "".join(FILTERS)}, cells=cells)


def document_filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The filters' interactions over all documents, per source."""
    return audit_filters(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"))

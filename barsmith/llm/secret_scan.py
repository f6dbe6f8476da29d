"""Secrets in text, found through an inverted index of the trigrams that the rules need.

Each rule is a regular expression. Most can match only where certain trigrams occur, so
the index lists the documents of just these trigrams, and intersecting its postings leaves
few documents to run the expression on. Rules without such trigrams run on all documents.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.columns import let
from barsmith.llm.tables import read
from barsmith.llm.trigrams import trigram_query

#: Kinds of secrets and their expressions, in the order in which equal starts are listed.
RULES = {
    "assign": r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{12,}",
    "hex": r"[0-9a-f]{32,}",
    "private_key": r"-----BEGIN [A-Z ]*PRIVATE KEY-----",
    "github": r"gh[pousr]_[A-Za-z0-9]{36,}",
    "slack": r"xox[abeoprs]-[A-Za-z0-9-]{10,}",
    "google": r"AIza[0-9A-Za-z_-]{35}",
    "stripe": r"[sr]k_live_[0-9A-Za-z]{16,}",
    "jwt": r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}",
}
BASE = ("assign", "access", "hex")
#: An assigned value shorter than this is no secret, though it ends the search at its place.
LEAST_VALUE = 8
MASK = "[secret]"
#: Items of an array that are added up or cut out together, so that a text with very many
#: secrets takes time in proportion to them.
RUN = 256


def runs(items: Column) -> Column:
    """The array in consecutive runs of at most ``RUN`` items; an empty one gives one empty run."""
    last = F.floor(F.greatest(F.size(items) - 1, F.lit(0)) / RUN).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda i: F.slice(items, i * RUN + 1, RUN))


def running(values: Column, add: Callable[[Column, Column], Column]) -> Column:
    """For every item, all items up to it taken together by ``add``, from 0 on."""

    def fold(items: Column) -> Column:
        return F.aggregate(items, F.array(F.lit(0)), lambda done, x: F.concat(done, F.array(add(F.element_at(done, -1), x))))

    def whole(folded: Column) -> Column:
        before = fold(F.transform(folded, lambda run: F.element_at(run, -1)))
        return let(before, lambda b: F.flatten(F.transform(folded, lambda run, i: F.transform(F.slice(run, 2, RUN), lambda x: add(F.get(b, i), x)))))

    return let(values, lambda v: let(F.transform(runs(v), fold), whole))


def spans(text: Column, kind: str) -> Column:
    """All matches of a rule, leftmost first and not overlapping, as (start, kind, end)."""
    rule, number = RULES[kind], list(RULES).index(kind)

    def place(found: Column, gaps: Column) -> Column:
        ends = running(F.transform(found, lambda m, i: F.length(F.get(gaps, i)) + F.length(m)), lambda a, x: a + x)
        return let(ends, lambda e: F.transform(found, lambda m, i: F.struct(
            (F.get(e, i) - F.length(m)).alias("start"), F.lit(number).alias("kind"), F.get(e, i).alias("end"), m.alias("match"))))

    found = let(F.regexp_extract_all(text, F.lit(rule), F.lit(0)), lambda f: F.when(F.size(f) > 0, let(F.split(text, rule, -1), lambda g: place(f, g))))
    if kind == "assign":
        found = F.filter(found, lambda s: F.length(F.regexp_extract(s["match"], rule, 2)) >= LEAST_VALUE)
    return F.coalesce(F.transform(found, lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"))), no_spans())


def no_spans() -> Column:
    return F.array().cast("array<struct<start:int,kind:int,end:int>>")


def candidates(docs: DataFrame, key: str, text: str) -> DataFrame:
    """The rules worth running on each document: (key, rules), from the intersected postings."""
    queries = {kind: trigram_query(rule) for kind, rule in RULES.items()}
    ways = [(kind, way) for kind, query in queries.items() if query for way in query]
    needed = sorted({t for _, way in ways for t in way})
    listed = F.array_compact(F.array(*[
        F.when(F.contains(F.col("lower"), F.lit(t)), F.array(*[F.lit(i) for i, (_, way) in enumerate(ways) if t in way])) for t in needed
    ]))
    # One posting for each needed trigram in a document, under every AND that the trigram is part of.
    postings = docs.select(F.col(key).alias("key"), F.lower(text).alias("lower")).select("key", F.explode(F.flatten(listed)).alias("way"))
    sizes, kinds = F.array(*[F.lit(len(way)) for _, way in ways]), F.array(*[F.lit(kind) for kind, _ in ways])
    return (
        postings.groupBy("key", "way").count()
        .where(F.col("count") >= F.get(sizes, F.col("way")))
        .groupBy("key").agg(F.collect_set(F.get(kinds, F.col("way"))).alias("rules"))
    )


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The secrets of every document: (doc, spans).

    ``doc`` is the input row as a struct, so no column name can clash. ``spans`` are sorted
    by start and kind; ``kind`` is the place in ``RULES``, and start and end count code points, end
    exclusive. There is one row per input row, repeated ones included; rows that share a
    key, or have none, are each searched for what any of them may contain. NULL and
    empty texts have no secrets, and an empty table gives no rows. Texts are searched
    whole, however long they are or however many secrets they hold.
    """
    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    marked = docs.select(F.struct("*").alias("doc"), F.col(key).alias("own_key"), body.alias("body"))
    joined = marked.join(candidates(marked, "own_key", "body"), F.col("own_key").eqNullSafe(F.col("key")), "left")
    found = [
        spans(F.col("body"), kind) if trigram_query(RULES[kind]) is None
        else F.when(F.array_contains("rules", kind), spans(F.col("body"), kind)).otherwise(no_spans())
        for kind in RULES
    ]
    return joined.select("doc", F.array_sort(F.flatten(F.array(*found))).alias("spans"))


def parts(text: Column, places: Column) -> Column:
    """The text's parts at ascending places (start, end); a run of them is cut from one stretch of the text."""

    def cut(run: Column) -> Column:
        start = F.element_at(run, 1)["start"]
        stretch = F.substring(text, start + 1, F.element_at(run, -1)["end"] - start)
        return let(stretch, lambda t: F.transform(run, lambda p: F.substring(t, p["start"] - start + 1, p["end"] - p["start"])))

    return F.flatten(F.transform(runs(places), cut))


def masked(text: Column, found: Column) -> Column:
    """The text with every secret, or run of overlapping ones, replaced by a mask."""

    def between(ends: Column) -> Column:
        """What lies before each secret that starts after all earlier ones, and after the last."""
        before = F.transform(found, lambda s, i: F.struct(F.coalesce(F.get(ends, i - 1), F.lit(0)).alias("start"), s["start"].alias("end")))
        last = F.struct(F.coalesce(F.get(ends, F.size(ends) - 1), F.lit(0)).alias("start"), F.length(text).alias("end"))
        return F.concat(F.filter(before, lambda p: p["start"] <= p["end"]), F.array(last))

    ends = running(F.transform(found, lambda s: s["end"]), F.greatest)
    return F.array_join(let(let(ends, between), lambda places: parts(text, places)), MASK)


def without_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with masked secrets; ``n_chars``, where there is one, follows the new text."""
    text = F.when(F.size("spans") > 0, masked(F.col("doc.text"), F.col("spans"))).otherwise(F.col("doc.text"))
    new = find_secrets(docs).withColumn("new", text)
    changed = {"text": F.col("new"), "n_chars": F.when(F.size("spans") > 0, F.length("new")).otherwise(F.col("doc.n_chars"))}
    return new.select(*[changed.get(c, F.col(f"doc.`{c}`")).cast(docs.schema[c].dataType).alias(c) for c in docs.columns])


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of all documents: counts of the basic kinds, a digest of their spans, and all spans."""
    def listing(found: Column) -> Column:
        kinds = F.array(*map(F.lit, RULES))
        return F.array_join(F.transform(found, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")

    def count(kind: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    return find_secrets(read(spark, tables_dir, "documents")).select(
        F.col("doc.doc_id").alias("doc_id"), *[count(i).alias(f"n_{kind}") for i, kind in enumerate(BASE)],
        F.sha2(listing(F.filter("spans", lambda s: s["kind"] < len(BASE))), 256).alias("base_sha256"), listing(F.col("spans")).alias("spans"),
    )

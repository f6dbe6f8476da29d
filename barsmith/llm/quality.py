"""Quality rules: is a text long and varied enough, and does it look like its language?

Besides length and repetition, a document's character classes and common words are
compared with those of all documents in its language by Jensen-Shannon distance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsmith.llm.columns import WHITE, digest, let
from barsmith.llm.tables import read
from barsmith.sources.workspace import run_dir

SYMBOLS = "#*$%&|<>"
LEAST_WORDS, MOST_REPEATED = 50, 0.5
#: Character classes beside white space and symbols. All other characters are the last class.
CLASSES = (r"\p{Lu}", r"\p{N}", r"[.,;:'\"!?()-]")
N_CLASSES = len(CLASSES) + 3
#: Each language is known by this many words, those that most of its documents hold.
N_COMMON = 32
#: A comparison needs this many characters or common words in the document; shorter
#: texts differ from their language by chance.
LEAST_CHARS, LEAST_COMMON = 200, 40
#: Distances (0: alike, 1: nothing in common) beyond which a document is rejected.
MOST_CHAR_DISTANCE, MOST_WORD_DISTANCE = 0.3, 0.6
#: With fewer documents, a language's characters are compared with those of all languages:
#: its own reference would mostly repeat the document that it judges.
LEAST_DOCS = 20


def repeated_words(words: Column) -> Column:
    """Words inside three-word windows that occur twice or more in the text."""

    def marked(windows: Column, twice: Column) -> Column:
        """Where the windows stand that occur twice: by search if they are few, else by sorting."""
        few = F.filter(F.transform(windows, lambda h, i: F.when(F.array_contains(twice, h), i)), lambda i: i.isNotNull())
        ordered = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        many = let(ordered, lambda s: F.filter(s, lambda x, i: (F.get(s, i - 1)["h"] == x["h"]) | (F.get(s, i + 1)["h"] == x["h"])))
        return F.when(F.size(twice) <= 50, few).otherwise(F.array_sort(F.transform(many, lambda x: x["i"])))

    def covered(windows: Column) -> Column:
        twice = let(F.sort_array(windows), lambda s: F.array_distinct(F.filter(s, lambda h, i: F.get(s, i - 1) == h)))
        # Each window adds its three words, less those the next window covers too.
        return let(let(twice, lambda t: marked(windows, t)), lambda s: F.aggregate(
            F.transform(s, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(s, i + 1) - x, F.lit(3)))), F.lit(0), lambda a, x: a + x))

    last = F.size(words) - 3
    windows = F.when(last >= 0, F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))))
    return let(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(0))


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(text, "[ \\t\\n\\x0B\\f\\r]+"), "")


def common_words(docs: DataFrame) -> DataFrame:
    """The ``N_COMMON`` words that the most documents of each language hold: (of_lang, known); ties go by the word.

    A word counts once a document, so a page that repeats its own words does not shape its
    language. Counts are summed up before the shuffle, and no task ranks more than its own words.
    """
    held = docs.select(F.col("lang").alias("of_lang"), F.explode(F.array_distinct(words_of(F.col("text")))).alias("word")).groupBy("of_lang", "word").count()
    place = F.row_number().over(Window.partitionBy("of_lang").orderBy(F.desc("count"), "word"))
    return held.withColumn("place", place).where(F.col("place") <= N_COMMON).groupBy("of_lang").agg(F.sort_array(F.collect_list("word")).alias("known"))


def measures(text: Column, common: Column) -> Column:
    """All counts of a text as one struct, those of its language's ``common`` words too."""
    size = F.length(text)
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.btrim(x, F.lit(WHITE))) > 0)

    def of_words(words: Column) -> Column:
        # The words are unpacked from their row once, not for every word of the text.
        known = let(F.transform(common, lambda w: w), lambda c: F.filter(words, lambda w: F.array_contains(c, w)))
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            repeated_words(words).cast("long").alias("n_repeat_words"),
            let(known, lambda k: F.transform(common, lambda w: (F.size(k) - F.size(F.array_remove(k, w))).cast("double"))).alias("common"),
        )

    return F.struct(
        size.alias("n_chars"),
        (size - F.length(F.regexp_replace(text, f"[{SYMBOLS}]+", ""))).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        F.array(*[size - F.length(F.regexp_replace(text, f"{c}+", "")) for c in CLASSES]).alias("signs"),
        let(words_of(text), of_words).alias("words"),
    )


def with_classes(counted: DataFrame) -> DataFrame:
    """Adds ``classes``, the histogram of character classes."""
    known = F.concat(F.array(F.col("n_chars") - F.col("word_chars"), F.col("n_symbols")), F.col("signs").cast("array<bigint>"))
    return counted.withColumn("classes", let(known, lambda k: F.concat(k, F.array(F.col("n_chars") - F.aggregate(k, F.lit(0).cast("long"), lambda a, x: a + x)))).cast("array<double>"))


def total(counts: Column) -> Column:
    return F.aggregate(counts, F.lit(0.0), lambda a, x: a + x)


def distance(counts: Column, reference: Column) -> Column:
    """Jensen-Shannon distance of two histograms, from 0 to 1; NULL if either is empty."""
    def part(x: Column, y: Column) -> Column:
        return F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(0.0)

    divergence = let(F.struct(total(counts).alias("c"), total(reference).alias("r")), lambda t: F.when(
        (t["c"] > 0) & (t["r"] > 0),
        total(F.zip_with(counts, reference, lambda c, r: part(c / t["c"], r / t["r"]) + part(r / t["r"], c / t["c"]))) / 2))
    return F.sqrt(F.greatest(divergence, F.lit(0.0)))


def quality_verdicts(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """Measures and verdict of every document: counts, ``base_failed``, both distances and ``kept``.

    ``base_failed``: under 50 words, or over half of them in repeated three-word windows.
    Each language's common words are learned from all its documents, and the references are
    the summed histograms of those that pass the rules above.
    A document is kept if it passes and no distance that it is long enough for is too
    large. A language with under ``LEAST_DOCS`` such documents has its characters compared
    with all languages. Its common words are still compared within the language, since
    those of several languages together look like none of them. NULL and empty texts have
    no words and are rejected. Documents without a language are compared with each other. There is one row per input row, repeated rows
    included; other columns are dropped, whatever their names. An empty table gives no rows, and texts are measured whole.
    """
    folder = run_dir(docs.sparkSession, "languages")
    rows = docs.select(F.col(key).alias("key"), F.col(lang).alias("lang"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    # As stored tables the words and references have a known size, by which Spark chooses the join.
    common_words(rows).write.parquet(f"{folder}/words")
    words = docs.sparkSession.read.parquet(f"{folder}/words")
    known = F.coalesce("known", F.array().cast("array<string>"))
    counted = rows.join(words, F.col("lang").eqNullSafe(F.col("of_lang")), "left").select("key", "lang", measures(F.col("text"), known).alias("m")).select("key", "lang", "m.*").select("*", "words.*").drop("words")
    counted = with_classes(counted).drop("n_chars", "signs")
    failed = (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    counted = counted.withColumn("base_failed", failed).checkpoint()  # texts are read once for references and verdicts

    def summed(name: str, size: int) -> Column:
        return F.array_compact(F.array(*[F.sum(F.get(name, F.lit(i))) for i in range(size)])).alias(f"{name}_of_lang")

    counted.where(~F.col("base_failed")).groupBy(F.col("lang").alias("of_lang")).agg(
        F.count("*").alias("docs"), summed("classes", N_CLASSES), summed("common", N_COMMON)
    ).write.parquet(f"{folder}/histograms")
    references = docs.sparkSession.read.parquet(f"{folder}/histograms")
    of_all = references.select(F.col("classes_of_lang").alias("classes")).select(summed("classes", N_CLASSES)).first()[0]
    compared = counted.join(references, F.col("lang").eqNullSafe(F.col("of_lang")), "left")
    expected = F.when(F.col("docs") >= LEAST_DOCS, F.col("classes_of_lang")).otherwise(F.array(*[F.lit(x).cast("double") for x in of_all]))
    chars, words = distance(F.col("classes"), expected), distance(F.col("common"), F.col("common_of_lang"))
    return compared.select(
        F.col("key").alias(key), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        F.when(total(F.col("classes")) >= LEAST_CHARS, chars).alias("char_distance"),
        F.when(total(F.col("common")) >= LEAST_COMMON, words).alias("word_distance"),
    ).withColumn("kept", ~F.col("base_failed") & (F.coalesce("char_distance", F.lit(0.0)) <= MOST_CHAR_DISTANCE)
                 & (F.coalesce("word_distance", F.lit(0.0)) <= MOST_WORD_DISTANCE))


def good_documents(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows that the quality rules reject.

    A verdict follows from text and language alone, so these find the rejected rows;
    repeated and missing ids do not matter.
    """
    folder = run_dir(docs.sparkSession, "rejected")
    content = digest("text", "lang").alias("content")
    quality_verdicts(docs.select(content, "text", "lang"), key="content").where("NOT kept").select("content").distinct().write.parquet(folder)
    rows = docs.select(F.struct("*").alias("doc"), content)
    return rows.join(docs.sparkSession.read.parquet(folder), "content", "left_anti").select("doc.*")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and verdicts of all documents."""
    return quality_verdicts(read(spark, tables_dir, "documents"))

"""Filter rules whose thresholds are learned from the corpus, per language and source.

A few counts describe each text. Their usual range differs between languages and
sites, so a fixed cutoff either misses junk or drops whole sources. Here quantile
sketches of each count are built per language and source, which costs one small
row per group and task, and a document fails if it lies far outside its group's
middle half. Sources with few documents take the range of their language, from the
merged sketches of its sources. All of it is Spark's own expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from donata.llm.tables import documents, stored

#: Measures of a text and the least width, in the measure's own unit, that counts as
#: the middle half of a group; else groups in which a measure hardly varies would
#: reject every small departure.
MEASURES = {"chars_per_word": 1.0, "symbols_per_word": 0.1, "dup_lines_per_word": 0.04, "repeat_share": 0.1}
#: Measures that are suspect when low as well as when high.
TWO_SIDED = {"chars_per_word"}
#: Widths of the middle half that a text may lie beyond it.
REACH = 3.0
#: Documents from which on a source has thresholds of its own.
MIN_GROUP = 100
#: Groups, of under 100 bytes each, up to which thresholds are sent to every task; beyond, documents are joined by group.
BROADCAST_GROUPS = 50_000

_SPACE = " \t\n\x0b\f\r"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _repeat_words(words: Column) -> Column:
    """Words covered by three-word windows that occur at least twice.

    Each window is its hash and its place. Sorted, equal windows are neighbours and
    keep their places.
    """
    n = F.size(words)
    window = lambda i: F.struct(F.xxhash64(words[i], words[i + 1], words[i + 2]).alias("hash"), i.alias("place"))

    def covered(ordered: Column) -> Column:
        again = F.filter(F.sequence(F.lit(1), n - 3), lambda j: ordered[j]["hash"] == ordered[j - 1]["hash"])
        return union(F.sort_array(F.flatten(F.transform(again, lambda j: F.array(ordered[j - 1]["place"], ordered[j]["place"])))))

    def union(starts: Column) -> Column:
        start = F.struct(F.lit(0).alias("total"), F.lit(-3).alias("before"))
        step = lambda s, i: F.struct((s["total"] + F.least(F.lit(3), i - s["before"])).alias("total"), i.alias("before"))
        return F.aggregate(starts, start, step)["total"]

    return F.when(n >= 4, _let(F.sort_array(F.transform(F.sequence(F.lit(0), n - 3), window)), covered)).otherwise(0)


def text_counts(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``lang`` and ``source`` with the counts of each whole text; a null text has no words."""
    text = F.coalesce("text", F.lit(""))
    bare = F.btrim(text, F.lit(_SPACE))
    words = F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, r"[\x20\x09-\x0D]+"))
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(_SPACE)) != "")
    counts = _let(
        words,
        lambda w: F.struct(F.size(w).alias("n_words"), F.char_length(F.array_join(w, "")).alias("word_chars"), _repeat_words(w).alias("n_repeat_words")),
    )
    dup_lines = _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))
    counted = docs.select("doc_id", "lang", "source", counts.alias("c"), F.regexp_count("text", F.lit(r"[#*$%&|<>]")).alias("s"), dup_lines.alias("d"))
    long = {"n_words": "c.n_words", "word_chars": "c.word_chars", "n_symbols": "coalesce(s, 0)", "n_dup_lines": "d", "n_repeat_words": "c.n_repeat_words"}
    return counted.select("doc_id", "lang", "source", *[F.expr(e).cast("long").alias(n) for n, e in long.items()])


def _measures() -> dict[str, Column]:
    per_word = lambda c: F.col(c) / F.greatest("n_words", F.lit(1))
    return dict(zip(MEASURES, map(per_word, ("word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")), strict=True))


def _range(sketch: Column, width: float) -> Column:
    low, high = F.kll_sketch_get_quantile_double(sketch, F.lit(0.25)), F.kll_sketch_get_quantile_double(sketch, F.lit(0.75))
    reach = REACH * F.greatest(high - low, F.lit(width))
    return F.struct((low - reach).alias("low"), (high + reach).alias("high"))


def learned_ranges(counts: DataFrame) -> DataFrame:
    """The accepted range of every measure for each ``lang`` and ``source``, nulls being groups too."""
    sketches = counts.groupBy("lang", "source").agg(F.count("*").alias("n"), *[F.kll_sketch_agg_double(c).alias(m) for m, c in _measures().items()])
    sketches = stored(sketches, "sketches")
    by_language = sketches.groupBy(F.col("lang").alias("of")).agg(*[F.kll_merge_agg_double(m).alias(f"all_{m}") for m in MEASURES])
    both = sketches.join(by_language, F.col("lang").eqNullSafe(F.col("of")))
    own = F.col("n") >= MIN_GROUP
    return both.select(F.struct("lang", "source", *[_range(F.when(own, F.col(m)).otherwise(F.col(f"all_{m}")), w).alias(m) for m, w in MEASURES.items()]).alias("of"))


def judged(docs: DataFrame) -> DataFrame:
    """Counts of every document, whether it fails the fixed base rules, and whether it is kept.

    Base rules ask for 50 words of which at most half lie in repeated three-word
    windows; they also keep unusable texts out of the sketches. Every row gets a
    verdict, repeated rows and rows without language or source included.
    """
    counts = stored(text_counts(docs), "counts")
    counts = counts.withColumn("base_failed", F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words"))
    ranges = stored(learned_ranges(counts.where("not base_failed")), "ranges")
    if ranges.count() <= BROADCAST_GROUPS:
        ranges = F.broadcast(ranges)
    joined = counts.join(ranges, F.col("lang").eqNullSafe(F.col("of.lang")) & F.col("source").eqNullSafe(F.col("of.source")), "left")
    usual = F.lit(True)
    for name, value in _measures().items():
        usual &= value <= F.col(f"of.{name}.high")
        if name in TWO_SIDED:
            usual &= value >= F.col(f"of.{name}.low")
    return joined.withColumn("kept", ~F.col("base_failed") & F.coalesce(usual, F.lit(True))).drop("of", "lang", "source")


def document_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return judged(documents(spark, tables).select("doc_id", "text", "lang", "source"))

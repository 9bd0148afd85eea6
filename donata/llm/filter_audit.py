"""How the filters of a corpus overlap, and what each order of them would remove.

Five filters judge each document. Four look at its text alone; the fifth removes
texts that a smaller ``doc_id`` holds too. The corpus is reduced to the number of
documents per combination of failed filters, and every order of the filters is
worked out from these counts: what each step removes, what an earlier step had
removed already, and which good and toxic documents it takes along.
"""

from __future__ import annotations

from itertools import accumulate, permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from donata.llm.tables import documents, stored

#: The filters: too short, too few distinct words, too many capitals, symbols, repeated text.
FILTERS = "ABCDE"
_REPEATED = 1 << FILTERS.index("E")
#: Groups of equal texts are compared in parts of this share of all documents, so fewer than twice its inverse are split.
PART_SHARE = 1e-3

_SPACE = " \t\n\x0b\f\r"


def text_failures(text: Column) -> Column:
    """The filters that look at the text alone, one bit each, lowest first."""
    bare = F.btrim(text, F.lit(_SPACE))
    words = F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, r"[\x20\x09-\x0D]+"))
    sizes = F.transform(F.array(words), lambda w: F.struct(F.size(w).alias("all"), F.size(F.array_distinct(w)).alias("distinct")))[0]

    def bits(n: Column) -> Column:
        failed = [
            n["all"] < 200,
            100 * n["distinct"] < 50 * n["all"],
            100 * F.regexp_count(text, F.lit("[A-Z]")) > 3 * F.char_length(text),
            text.rlike(r"[#$%&*|]"),
        ]
        return sum((f.cast("int") * (1 << k) for k, f in enumerate(failed)), F.lit(0))

    return F.transform(F.array(sizes), bits)[0]


def repeated_texts(texts: DataFrame) -> DataFrame:
    """The rows of ``texts`` (with ``doc_id``, ``text`` and its ``hash``) whose text a smaller doc_id has too.

    The other side of the self-join holds each repeated text once, with its smallest
    doc_id. A text that a large part of the documents share is joined in parts.
    """
    firsts = texts.groupBy("hash", "text").agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
    firsts = stored(firsts.where("n > 1"), "repeated-texts")
    size = max(1, int(texts.count() * PART_SHARE))
    large = F.broadcast(firsts.where(F.col("n") > size).groupBy("hash").agg(F.ceil(F.max("n") / size).cast("int").alias("parts")))
    split = lambda side: side.join(large, "hash", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    later = split(texts).withColumn("slot", F.pmod(F.hash("doc_id"), "parts")).alias("later")
    first = split(firsts).withColumn("slot", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).alias("first")
    same = "later.hash = first.hash and later.slot = first.slot and later.text = first.text and first.first < later.doc_id"
    return later.join(first, F.expr(same), "left_semi").select(*texts.columns)


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents per ``part`` (their ``lang``) and combination of ``failed`` filters, with the good and toxic ones among them."""
    text = F.coalesce("text", F.lit(""))
    texts = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), text.alias("text"), F.xxhash64(text).alias("hash"))
    keys = ["doc_id", "part", "hash"]
    alone = texts.select(*keys, F.lit(1).alias("rows"), text_failures(F.col("text")).alias("failed"))
    repeated = repeated_texts(texts).select(*keys, F.lit(0).alias("rows"), F.lit(_REPEATED).alias("failed"))
    failed = alone.union(repeated).groupBy(*keys).agg(F.sum("rows").alias("n"), F.bit_or("failed").alias("failed"))
    known = labels.groupBy("doc_id").agg(*[F.max((F.col(c) == 1).cast("int")).alias(c) for c in ("quality", "toxic")])
    sums = [F.sum("n").alias("n"), *[F.coalesce(F.sum(F.col("n") * F.col(c)), F.lit(0)).alias(c) for c in ("quality", "toxic")]]
    return failed.join(known, "doc_id", "left").groupBy("part", "failed").agg(*sums)


def _orders() -> Column:
    """Every order of the filters, with the bit of each step's filter and the bits of those before it."""
    orders = []
    for order in permutations(FILTERS):
        bits = [1 << FILTERS.index(f) for f in order]
        orders.append(F.struct(F.lit("".join(order)).alias("filter_order"), F.lit(bits).alias("bits"), F.lit([0, *accumulate(bits[:-1])]).alias("before")))
    return F.array(*orders)


def filter_effects(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each step of every order of the filters does, per ``part`` (the documents' ``lang``).

    ``docs`` has ``doc_id``, ``text`` and ``lang``; ``labels`` has ``doc_id``, ``quality``
    and ``toxic``. Counts are of documents: ``kept`` after the step, ``removed`` by it,
    ``redundant`` (its filter fails them, but an earlier one took them), ``unique_fails``
    (no other filter fails them), ``good_lost`` and ``toxic_lost`` (removed, by label),
    and ``shapley``, what its filter removes summed over all orders. A null text is an
    empty one, a null lang an empty part. Repeated rows count each time; a row without
    a doc_id never repeats another, nor does one with the same doc_id. If labels repeat
    a doc_id, a 1 counts. An empty table gives an empty result.
    """
    counts = failure_counts(docs, labels).select("*", F.explode(_orders()).alias("o"))
    steps = counts.select("*", F.posexplode(F.arrays_zip("o.bits", "o.before")).alias("at", "s"))
    fails = F.col("failed").bitwiseAND(F.col("s.bits")) != 0
    gone = F.col("failed").bitwiseAND(F.col("s.before")) != 0
    first_in = F.lit(len(list(permutations(FILTERS)))) / F.bit_count("failed")  # orders in which one of the failed filters comes first
    total = lambda when, what="n": F.sum(F.when(when, F.col(what)).otherwise(0)).cast("long")
    return steps.groupBy("part", F.col("o.filter_order").alias("filter_order"), (F.col("at") + 1).alias("step")).agg(
        total(~fails & ~gone).alias("kept"),
        total(fails & ~gone).alias("removed"),
        total(fails & gone).alias("redundant"),
        total(F.col("failed") == F.col("s.bits")).alias("unique_fails"),
        total(fails & ~gone, "quality").alias("good_lost"),
        total(fails & ~gone, "toxic").alias("toxic_lost"),
        F.sum(F.when(fails, F.col("n") * F.rint(first_in).cast("long")).otherwise(0)).cast("long").alias("shapley"),
    )


def filter_interactions(spark: SparkSession, tables: str) -> DataFrame:
    """Effects of every order of the filters on all documents."""
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    return filter_effects(documents(spark, tables).select("doc_id", "text", "lang"), labels)

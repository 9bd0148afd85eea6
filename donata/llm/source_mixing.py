"""Resampling of a corpus so that its sources take target weights, by Poisson replication.

Each source's rate is the mean number of times that its documents should occur. A
document's own number is drawn from the Poisson distribution of that rate by
inverting it at a uniform number hashed from the document and a seed, so every
task draws alone and a repeated run draws the same. Copies are then dealt out and
ordered by another hash, which shuffles the whole corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from donata.llm.tables import documents, stored

#: Sources, of about 1 KB each, up to which their rates are sent to every task; beyond, documents are joined by source.
BROADCAST_SOURCES = 10_000

#: Largest rate inverted at once; higher ones are sums of several draws.
_MAX_RATE = 16.0
#: Terms of the distribution, beyond which a uniform double can't reach at the largest rate.
_TERMS = 90


def _uniform(*parts: Column) -> Column:
    """A number from 0 up to 1 that the parts alone decide."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) * F.lit(2.0**-53)


def _cumulative(rate: Column) -> Column:
    """P(X <= k) for k from 0 on, where X has a Poisson distribution."""
    first = F.exp(-rate)
    start = F.struct(first.alias("term"), F.array(first).alias("sums"))

    def extend(state: Column, k: Column) -> Column:
        term = state["term"] * rate / k
        return F.struct(term.alias("term"), F.concat(state["sums"], F.array(F.element_at(state["sums"], -1) + term)).alias("sums"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(_TERMS)), start, extend)["sums"]


def replication_rates(docs: DataFrame, weights: dict[str, float] | None = None, temperature: float = 0.7, size: float | None = None) -> DataFrame:
    """``source`` and ``rate``: how often a document of each source should occur on average.

    ``weights`` are target shares by source, in any unit; a source without one gets
    none. By default a source's weight is its number of documents to the power
    ``temperature``, which lifts small sources. ``size`` is the expected number of
    documents in the mix, by default as many as there are now.
    """
    counts = docs.groupBy("source").agg(F.count("*").alias("n"))
    if weights is None:
        weight = F.pow("n", F.lit(temperature))
    else:
        given = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair]) if weights else F.lit(None).cast("map<string,double>")
        weight = F.coalesce(F.when(F.col("source").isNotNull(), given[F.col("source")]), F.lit(0.0))
    weighted = counts.withColumn("weight", weight.cast("double"))
    totals = weighted.agg(F.sum("weight").alias("weights"), F.sum("n").alias("documents"))
    total = F.lit(float(size)) if size is not None else F.col("documents")
    share = F.when(F.col("weights") > 0, F.col("weight") / F.col("weights")).otherwise(0.0)
    return weighted.join(F.broadcast(totals)).select("source", (share * total / F.col("n")).alias("rate"))


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, temperature: float = 0.7, size: float | None = None, seed: int = 1) -> DataFrame:
    """``docs`` resampled to the target weights, with ``copy`` numbering a document's copies from 1, in random order.

    See ``replication_rates`` for the weights. Rows without a source form a source
    of their own, which only the default weights raise. Every row draws by its id
    and text, so repeated rows repeat together. A ``copy`` column is replaced. An
    empty table gives an empty mix.
    """
    rates = replication_rates(docs, weights, temperature, size)
    draws = F.greatest(F.lit(1), F.ceil(F.col("rate") / _MAX_RATE)).cast("int")
    rates = stored(rates.select(F.struct(F.col("source"), draws.alias("draws"), _cumulative(F.col("rate") / draws).alias("sums")).alias("mix")), "rates")
    if rates.count() <= BROADCAST_SOURCES:
        rates = F.broadcast(rates)
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"))
    rows = rows.withColumn("key", F.xxhash64(F.lit(seed), "row.doc_id", "row.text"))
    drawn = rows.join(rates, F.col("row.source").eqNullSafe(F.col("mix.source")))
    one_draw = lambda k: F.size(F.filter("mix.sums", lambda p: p <= _uniform(F.col("key"), k)))
    times = F.aggregate(F.sequence(F.lit(1), F.col("mix.draws")), F.lit(0), lambda n, k: n + one_draw(k))
    copies = drawn.withColumn("times", times).where("times > 0").select("row", "key", F.explode(F.sequence(F.lit(1), "times")).alias("copy"))
    placed = copies.withColumn("place", F.xxhash64(F.lit(~seed), "key", "copy"))
    kept = [F.col("row").getField(c).alias(c) for c in docs.columns if c.lower() != "copy"]
    return placed.repartition("place").sortWithinPartitions("place").select(*kept, "copy")


def mixed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents resampled so that small sources weigh more, in random order."""
    return mix_sources(documents(spark, tables))

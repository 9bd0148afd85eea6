"""From a crawl to a training corpus: five stages, each written before the next one reads it.

Documents in no known language go first, then near copies, then passages that
repeat across documents, then documents that hold benchmark items. What is left
is resampled so that small sources weigh more. Each stage judges the documents
that the one before it kept.

Every stage returns the columns that it was given, whatever they are called, and
none changes but ``text`` and ``n_chars``. Empty tables give empty results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from donata.llm import decontamination, language_id, simhash_duplicates, source_mixing, substring_dedup
from donata.llm.tables import documents, stored


def in_known_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents without a letter, a null text among them, or whose text is unlike every language that the corpus labels."""
    return language_id.in_known_language(docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the lowest doc_id's. Of repeated rows one stays."""
    return simhash_duplicates.one_per_group(docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cut passages that repeat anywhere; a document of nothing else goes. Null and empty texts stay as they are."""
    others = [c for c in docs.columns if c != "text"]
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in others]).alias("others"), "text")
    cut = substring_dedup.remove_repeats(rows).where("n_removed = 0 or n_removed < n_words")
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    new = {"text": text, "n_chars": F.char_length(text).cast("long")}
    return cut.select(*[(new[c] if c in new else F.col("others").getField(c)).alias(c) for c in docs.columns])


def without_benchmark(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that hold items of the benchmark; null and empty texts hold none."""
    return decontamination.without_benchmark(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))


def mixed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Resample the documents to the target weights of their sources, in random order.

    A ``copy`` column numbers each document's copies; documents without a source form one.
    """
    return source_mixing.mix_sources(docs)


STAGES = [
    ("language", in_known_language),
    ("near duplicates", one_of_each_group),
    ("repeated passages", without_repeated_passages),
    ("benchmark", without_benchmark),
    ("mix", mixed),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """The finished corpus of the documents table in a folder of tables."""
    docs = documents(spark, tables)
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables)

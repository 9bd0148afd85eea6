"""Removal of lines that many documents share: menus, notices and other boilerplate.

Each line is compared by its key: the line without outer white space, A-Z in lower
case. Keys are hashed, and the documents that hold a hash are counted; from a
threshold on only the document with the largest ``doc_id`` keeps its lines. What
moves between tasks are hashes and places of lines; the texts move once, to drop
lines by their place. All of it is Spark's own expressions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from donata.llm.tables import documents, packed, stored, unpacked

#: Code points from which on a key is compared, and documents from which on it counts as shared.
MIN_CHARS, MIN_DOCS = 20, 3
#: A key held by more than this part of all lines is looked up in a broadcast table, which so has fewer rows than its inverse.
HOT_SHARE = 1e-4

_SPACE = " \t\n\x0b\f\r"


def line_key(line: Column) -> Column:
    """The line without outer white space, A-Z in lower case; other letters keep their case."""
    bare = F.btrim(line, F.lit(_SPACE))
    only_ascii = F.octet_length(bare) == F.char_length(bare)
    return F.when(only_ascii, F.lower(bare)).otherwise(F.translate(bare, string.ascii_uppercase, string.ascii_lowercase))


def _hashed_lines(rows: DataFrame, min_chars: int) -> DataFrame:
    """The document, place and 128-bit hash of every line whose key is long enough."""
    lines = rows.select("doc_id", "text_hash", F.posexplode(F.split("text", "\n")).alias("place", "line"))
    keys = lines.select("doc_id", "text_hash", "place", line_key(F.col("line")).alias("key")).where(F.char_length("key") >= min_chars)
    return keys.select("doc_id", "text_hash", "place", F.xxhash64("key").alias("hash"), F.xxhash64(F.lit(1), "key").alias("check"))


def _dropped_places(lines: DataFrame, min_docs: int) -> DataFrame:
    """The places of the lines to drop in each document that has any.

    A key in a large part of all lines would send them to one task, so the few keys
    that can be so frequent are looked up in every task instead.
    """
    holders = lines.groupBy("hash", "check").agg(F.count_distinct("doc_id").alias("docs"), F.count("*").alias("lines"), F.max("doc_id").alias("keeper"))
    shared = stored(holders.where(F.col("docs") >= min_docs), "shared-lines")
    hot = F.col("lines") > lines.count() * HOT_SHARE
    marked = lines.join(F.broadcast(shared.where(hot).select("hash", "check", F.col("keeper").alias("hot_keeper"))), ["hash", "check"], "left")
    rest = marked.where("hot_keeper is null").join(shared.where(~hot), ["hash", "check"])
    lost = marked.where("doc_id < hot_keeper").select("doc_id", "text_hash", "place").union(rest.where("doc_id < keeper").select("doc_id", "text_hash", "place"))
    return lost.groupBy("doc_id", "text_hash").agg(F.collect_set("place").alias("places"))


def drop_shared_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """``docs`` without the lines whose key ``min_docs`` documents or more hold, but for the largest ``doc_id``.

    Adds ``n_lines`` (before dropping), ``n_dropped`` and ``kept_text`` (the other
    lines, in order), which replace columns of these names. Keys under ``min_chars``
    code points are never dropped. A null or empty text is one empty line. Rows with
    the same doc_id count as one document; rows without one are not counted and keep
    their lines. An empty table gives an empty result. ``docs`` is read several times
    and must give the same rows each time, as a stored table does.
    """
    text = F.coalesce("text", F.lit(""))
    rows = packed(docs, doc_id=F.col("doc_id"), text=text, text_hash=F.xxhash64(text))
    lines = stored(_hashed_lines(rows.where("doc_id is not null"), min_chars), "lines")
    joined = rows.join(_dropped_places(lines, min_docs), ["doc_id", "text_hash"], "left").withColumn("lines", F.split("text", "\n"))
    places = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "places")
    kept = F.array_join(F.transform(places, lambda i: F.col("lines")[i]), "\n")
    out = joined.select(
        "row",
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("places"), F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("places").isNull(), F.col("text")).otherwise(kept).alias("kept_text"),
    )
    return unpacked(out, "n_lines", "n_dropped", "kept_text")


def shared_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Per document, its lines, how many of them were shared boilerplate, and a digest of the rest."""
    cut = drop_shared_lines(documents(spark, tables).select("doc_id", "text"))
    return cut.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))

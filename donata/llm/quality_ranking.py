"""Quality scores of texts learned from preference pairs, after Bradley and Terry.

A text labelled good should score above one labelled poor. The model is linear in
features of the text, and the chance that one text is preferred is the logistic
function of the difference of their scores, so it is fitted by logistic loss on
feature differences of random pairs. The line between keeping and dropping is a
quantile of the scores of all documents, found where the labels agree best with the
scores.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from donata.llm import text_arrays as ta
from donata.llm.language_id import held_out
from donata.llm.tables import documents, extended, stored

#: Labelled documents of each kind that the model is fitted on, at most.
SAMPLE_DOCS = 5000
#: Longest text that is taken while there are enough others, and bytes of all texts that are taken.
SAMPLE_BYTES = 1 << 16
SAMPLE_TOTAL = 1 << 27
#: Score from which on a document counts as good.
GOOD_FROM = 0.3
#: Width, in log-odds, of the steps in which labelled documents are counted.
STEP = 0.01

_PUNCTUATION = [b for b in range(33, 127) if not chr(b).isalnum()]
_GROUPS = [np.arange(65, 91), np.arange(97, 123), np.arange(48, 58), np.arange(128, 256), np.array([10]), np.array([9, 32])]


def features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row per text: shares of characters and words of several kinds, and its length."""
    n = len(offsets) - 1
    counts = np.zeros((n, 256))
    starts, ends, text_words = ta.find_words(data, offsets)
    words = np.diff(text_words)
    distinct = np.zeros(n)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + ta.SEGMENT_BYTES, side="right")) - 1)
        owner = np.repeat(np.arange(last - first, dtype=np.int64), np.diff(offsets[first : last + 1]))
        counts[first:last] = np.bincount(owner * 256 + data[offsets[first] : offsets[last]], minlength=256 * (last - first)).reshape(-1, 256)
        a, b = text_words[first], text_words[last]
        hashes = ta.hash_words(data, starts[a:b], ends[a:b])
        keys = np.unique((np.repeat(np.arange(last - first, dtype=np.uint64), words[first:last]) << np.uint64(44)) | (hashes >> np.uint64(20)))
        distinct[first:last] = np.bincount((keys >> np.uint64(44)).astype(np.int64), minlength=last - first)
        first = last
    size = np.maximum(np.diff(offsets), 1)[:, None]
    shares = np.concatenate((counts[:, _PUNCTUATION], np.stack([counts[:, g].sum(axis=1) for g in _GROUPS], axis=1)), axis=1) / size
    lengths = np.log1p(np.stack((words, np.diff(offsets) / np.maximum(words, 1), distinct), axis=1))
    return np.concatenate((np.sqrt(shares), lengths, (distinct / np.maximum(words, 1))[:, None]), axis=1)


def fit(values: np.ndarray, good: np.ndarray, pairs: int = 4096, steps: int = 600, rate: float = 0.3, decay: float = 1e-4) -> np.ndarray:
    """Weights of the features, from random pairs of a good and a poor text; zero without such pairs."""
    better, worse = np.flatnonzero(good), np.flatnonzero(~good)
    scale = values.std(axis=0) + 1e-3 if len(values) else np.ones(values.shape[1])
    weights, squares, draw = np.zeros(values.shape[1]), np.full(values.shape[1], 1e-6), np.random.default_rng(8)
    if not len(better) or not len(worse):
        return weights
    scaled = values / scale
    for _ in range(steps):
        gaps = scaled[draw.choice(better, pairs)] - scaled[draw.choice(worse, pairs)]
        slope = decay * weights - gaps.T @ (1 / (1 + np.exp(np.clip(gaps @ weights, -50, 50)))) / pairs
        squares += slope**2
        weights -= rate * slope / np.sqrt(squares)
    return weights / scale


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, per_class: int = SAMPLE_DOCS, max_bytes: int = SAMPLE_BYTES, total_bytes: int = SAMPLE_TOTAL
) -> tuple[pa.Array, np.ndarray]:
    """Whole texts with their 0 or 1 ``label``: at most ``per_class`` of each and ``total_bytes`` together.

    Texts up to ``max_bytes`` come first, chosen by a hash of doc_id. Where a class has
    too few of them, longer ones follow, the shortest first, while their bytes fit; a
    class has one text at least, however long.
    """
    known = labels.where(F.col(label).isin(0, 1)).select("doc_id", F.col(label).alias("label")).dropDuplicates(["doc_id"])
    sizes = docs.where("text is not null").select("doc_id", F.octet_length("text").alias("size")).join(known, "doc_id")
    order = [F.greatest("size", F.lit(max_bytes)), F.xxhash64("doc_id"), F.col("doc_id")]
    parts = [sizes.where(F.col("label") == value).orderBy(*order).limit(per_class) for value in (0, 1)]
    before = Window.partitionBy("label").orderBy(*order)
    chosen = parts[0].union(parts[1]).select("*", F.row_number().over(before).alias("place"), F.sum("size").over(before).alias("total"))
    chosen = chosen.where((F.col("place") == 1) | (F.col("total") <= total_bytes // 2)).select("doc_id", "size", "label").distinct()
    texts = docs.select("doc_id", "text", F.octet_length("text").alias("size"))
    rows = texts.join(F.broadcast(chosen), ["doc_id", "size"]).select("text", "label").toArrow()
    return rows["text"].combine_chunks(), rows["label"].to_numpy() == 1


def _best_level(raw: DataFrame, labels: DataFrame) -> float:
    """The quantile of all scores below which texts count as poor.

    The labelled documents say which score parts good from poor best: every one of them
    counts, not only the sample that the model is fitted on. Where that score lies among
    all documents is then counted over all of them, as the labels may favour one kind.
    """
    known = labels.where(F.col("quality").isin(0, 1)).select("doc_id", "quality").dropDuplicates(["doc_id"])
    steps = raw.join(known, "doc_id").groupBy(F.floor(F.col("raw") / STEP).alias("step")).agg(F.count("*").alias("n"), F.sum("quality").alias("good"))
    found = sorted(tuple(r) for r in steps.collect())
    if not found:
        return 0.0
    places = np.array([s for s, _, _ in found], float)
    below, good = np.cumsum([(0, 0), *((n, g) for _, n, g in found)], axis=0).T
    best = int((below - 2 * good).argmax())
    # Halfway between the last score that counts as poor and the first that doesn't.
    edges = np.concatenate(([-np.inf], (places[:-1] + 1 + places[1:]) / 2, [np.inf]))
    return raw.agg(F.avg((F.col("raw") < float(edges[best] * STEP)).cast("int"))).first()[0] or 0.0


def ranked(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``score`` from 0 to 1 of every row of ``docs``, learned from ``labels`` (``doc_id``, ``quality``).

    Texts are scored whole; a null text scores as an empty one. ``GOOD_FROM`` lies at
    the quantile of all scores that the labels chose, so ties fall on one side. With
    no labels of both kinds all scores are equal and count as good.
    """
    texts, good = labelled_sample(docs, labels, "quality")
    shared = docs.sparkSession.sparkContext.broadcast(fit(features(*ta.utf8_bytes(texts)), good))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.small_batches(batches):
            yield pa.record_batch([batch.column(0), pa.array(features(*ta.utf8_bytes(batch.column(1))) @ shared.value, pa.float64())], ["doc_id", "raw"])

    rows = docs.select("doc_id", "text")
    raw = stored(rows.mapInArrow(score, extended(docs.select("doc_id").schema, raw="double")), "scores")
    line = raw.agg(F.percentile_approx("raw", F.lit(_best_level(raw, labels)), F.lit(10000))).first()[0] or 0.0
    shifted = F.col("raw") - line + float(np.log(GOOD_FROM / (1 - GOOD_FROM)))
    return raw.select("doc_id", F.when(F.col("raw") >= line, F.greatest(1 / (1 + F.exp(-shifted)), F.lit(GOOD_FROM))).otherwise(1 / (1 + F.exp(-shifted))).alias("score"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every document, learned from the labels of four fifths of them."""
    labels = spark.read.parquet(f"{tables}/labels.parquet").where(~held_out("doc_id"))
    scores = ranked(documents(spark, tables).select("doc_id", "text"), labels)
    return scores.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))

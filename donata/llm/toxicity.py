"""Toxicity scores of texts by a small convolutional classifier, with thresholds set per language.

A word's embedding is the sum of learned rows for the word and for its first few
bytes, all hashed, so unseen forms of a known stem still carry its meaning. Filters
one, two and three words wide slide over the embeddings; the largest response of
each filter in the whole text feeds a logistic output. The network is trained here
in numpy on a bounded sample of labelled texts: the gradient reaches only the words
where a filter had its largest response.

How strongly the filters respond differs by language. The language is told from the
text, and per language the output is shifted so that one half is where the labels
of all labelled documents are matched best.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from donata.llm import text_arrays as ta
from donata.llm.language_id import LanguageModel, held_out, identify, sample_texts, train as train_languages
from donata.llm.quality_ranking import labelled_sample
from donata.llm.tables import documents, extended, stored

#: Rows of the embedding table and their length.
ROWS, SIZE = 1 << 15, 8
#: Filters of each width, in words.
WIDTHS, FILTERS = (1, 2, 3), 8
#: Leading bytes of a word that have embeddings of their own.
STEMS = (4, 5, 6, 7)
#: Labelled texts of each kind to train on, at most.
SAMPLE_DOCS = 3000
#: Words handled at a time.
_SLICE = 1 << 14
#: Positive labels from which on a language has a threshold of its own, and the width of the steps tried.
MIN_TOXIC, STEP = 20, 0.25

_CASELESS = ta.byte_values_of({b: b + 32 for b in range(65, 91)})


@dataclass
class ToxicityModel:
    """``embeddings`` of hashed word parts and a last row of zeros, ``filters`` by width and place, ``output`` weights and bias."""

    embeddings: np.ndarray
    filters: dict[int, np.ndarray]
    output: np.ndarray
    bias: float


def word_rows(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Embedding rows of each word: for the whole, in the first line, and for each stem."""
    hashes = ta.hash_stems(data, starts, ends, STEMS, _CASELESS) + (np.arange(1 + len(STEMS), dtype=np.uint64) << np.uint64(40))[:, None]
    return np.ascontiguousarray((ta.mixed(hashes) >> np.uint64(49)).astype(np.int64))


def _spaced(rows: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words of several texts with empty places between them, so that no window spans two, and where each text begins."""
    gap = max(WIDTHS) - 1
    out = np.full((len(rows), rows.shape[1] + gap * len(counts)), ROWS)
    out[:, np.arange(rows.shape[1]) + np.repeat(gap * np.arange(len(counts)), counts)] = rows
    return out, np.cumsum(counts + gap) - counts - gap


def _responses(model: ToxicityModel, rows: np.ndarray) -> np.ndarray:
    """Response of every filter, in the order of their widths, to the window that starts at each word."""
    words = np.take(model.embeddings, rows[0], axis=0)
    for part in rows[1:]:
        words += np.take(model.embeddings, part, axis=0)
    out = words @ np.concatenate([w[0] for w in model.filters.values()], axis=1)
    for n, (width, weights) in enumerate(model.filters.items()):
        for k in range(1, width):
            out[:-k, n * FILTERS : (n + 1) * FILTERS] += words[k:] @ weights[k]
    return out


def logits(model: ToxicityModel, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Log-odds of each whole text; a text without words has the bias alone."""
    starts, ends, text_words = ta.find_words(data, offsets)
    pooled = np.zeros((len(offsets) - 1, FILTERS * len(WIDTHS)), np.float32)
    for first in range(0, len(starts), _SLICE):
        last = min(first + _SLICE, len(starts))
        seen = min(last + max(WIDTHS) - 1, len(starts))
        low, high = np.searchsorted(text_words, first, side="right") - 1, np.searchsorted(text_words, seen)
        edges = np.clip(text_words[low : high + 1], first, seen)
        rows, begins = _spaced(word_rows(data, starts[first:seen], ends[first:seen]), np.diff(edges))
        counts = np.diff(np.minimum(edges, last))
        filled = np.flatnonzero(counts)
        cuts = np.stack((begins[filled], begins[filled] + counts[filled]), axis=1).reshape(-1)
        best = np.maximum.reduceat(_responses(model, rows), cuts, axis=0)[::2]
        pooled[low + filled] = np.maximum(pooled[low + filled], best)
    return pooled @ model.output + model.bias


def train(data: np.ndarray, offsets: np.ndarray, toxic: np.ndarray, epochs: int = 3, batch: int = 32, rate: float = 0.05) -> ToxicityModel:
    """Fit the network to labelled texts, showing both kinds equally often."""
    draw = np.random.default_rng(4)
    starts, ends, text_words = ta.find_words(data, offsets)
    slices = [slice(k, k + _SLICE) for k in range(0, max(len(starts), 1), _SLICE)]
    rows = np.concatenate([word_rows(data, starts[k], ends[k]).astype(np.int32) for k in slices], axis=1)
    total = FILTERS * len(WIDTHS)
    model = ToxicityModel(
        np.pad((draw.standard_normal((ROWS, SIZE)) * 0.1).astype(np.float32), ((0, 1), (0, 0))),
        {w: (draw.standard_normal((w, SIZE, FILTERS)) * 0.3).astype(np.float32) for w in WIDTHS},
        (draw.standard_normal(total) * 0.3).astype(np.float32),
        0.0,
    )
    kinds = [np.flatnonzero(toxic & (np.diff(text_words) > 0)), np.flatnonzero(~toxic & (np.diff(text_words) > 0))]
    if not all(len(k) for k in kinds):
        model.output[:] = 0
        return model
    squares = {"embeddings": np.full(ROWS + 1, 1e-4, np.float32), "output": np.full(total, 1e-4), "bias": 1e-4, **{w: np.full(f.shape, 1e-4) for w, f in model.filters.items()}}
    for _ in range(epochs * max(map(len, kinds)) // (batch // 2)):
        chosen = np.concatenate([draw.choice(k, batch // 2) for k in kinds])
        target = np.repeat([1.0, 0.0], batch // 2)
        counts = text_words[chosen + 1] - text_words[chosen]
        seen, begins = _spaced(np.concatenate([rows[:, text_words[t] : text_words[t + 1]] for t in chosen], axis=1), counts)
        responses = _responses(model, seen)
        at = np.stack([responses[a : a + n].argmax(axis=0) + a for a, n in zip(begins, counts, strict=True)])
        pooled = responses[at, np.arange(total)]
        active = pooled > 0
        pooled *= active
        error = (1 / (1 + np.exp(-np.clip(pooled @ model.output + model.bias, -30, 30))) - target) / batch
        back = error[:, None] * model.output * active
        slope = pooled.T @ error + 1e-5 * model.output
        squares["output"] += slope**2
        model.output -= (rate * slope / np.sqrt(squares["output"])).astype(np.float32)
        squares["bias"] += error.sum() ** 2
        model.bias -= rate * error.sum() / np.sqrt(squares["bias"])
        touched, pulls = [], []
        for n, (width, weights) in enumerate(model.filters.items()):
            part = slice(n * FILTERS, (n + 1) * FILTERS)
            change = np.zeros_like(weights)
            for k in range(width):
                pull, used = back[:, part], np.moveaxis(seen[:, at[:, part] + k], 0, -1)
                change[k] = np.einsum("bf,bfs->sf", pull, model.embeddings[used].sum(axis=2))
                touched.append(used.reshape(-1, used.shape[-1]))
                pulls.append((pull[:, :, None] * weights[k].T).reshape(-1, SIZE))
            squares[width] += change**2
            weights -= (rate * change / np.sqrt(squares[width])).astype(np.float32)
        touched, pulls = np.concatenate(touched), np.concatenate(pulls)
        pulls[touched[:, 0] == ROWS] = 0
        moved, inverse = np.unique(touched, return_inverse=True)
        change = np.zeros((len(moved), SIZE), np.float32)
        np.add.at(change, inverse.reshape(-1), np.repeat(pulls, touched.shape[1], axis=0))
        squares["embeddings"][moved] += (change**2).mean(axis=1)
        model.embeddings[moved] -= rate * change / np.sqrt(squares["embeddings"][moved])[:, None]
    return model


def thresholds(scored: DataFrame, labels: DataFrame) -> dict[str | None, float]:
    """Per language the log-odds from which on calling texts toxic agrees best with the labels; None: all languages."""
    known = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", "toxic").dropDuplicates(["doc_id"])
    steps = F.floor(F.greatest(F.lit(-40.0), F.least(F.lit(40.0), "logit")) / STEP).cast("int")
    rows = scored.join(known, "doc_id").groupBy("lang_pred", steps.alias("step"), "toxic").count().collect()
    out: dict[str | None, float] = {}
    for lang in [None, *sorted({r.lang_pred for r in rows})]:
        size = int(80 / STEP) + 2
        counts = np.zeros((2, size))
        for r in rows:
            if lang in (None, r.lang_pred):
                counts[r.toxic, r.step + size // 2 - 1] += r["count"]
        if counts[1].sum() >= MIN_TOXIC or lang is None:
            hits, alarms = counts[:, ::-1].cumsum(axis=1)[:, ::-1][::-1]
            quality = 2 * hits / np.maximum(hits + alarms + counts[1].sum(), 1)
            best = np.flatnonzero(quality >= quality.max() - 1e-9)
            out[lang] = float((best[len(best) // 2] - size // 2 + 1) * STEP) if quality.max() > 0 else 0.0
    return out


def toxicity_scores(docs: DataFrame, labels: DataFrame, languages: LanguageModel) -> DataFrame:
    """``doc_id`` and ``score`` from 0 to 1 of every row of ``docs``, learned from ``labels`` (``doc_id``, ``toxic``).

    Whole texts are read. Null and empty texts get the score of a text without
    words. From one half on a text counts as toxic. Without labels of both kinds
    every text scores the same.
    """
    texts, toxic = labelled_sample(docs, labels, "toxic", SAMPLE_DOCS)
    shared = docs.sparkSession.sparkContext.broadcast((train(*ta.utf8_bytes(texts), toxic), languages))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, languages = shared.value
        for batch in ta.small_batches(batches):
            text = ta.utf8_bytes(batch.column(1))
            columns = [batch.column(0), pa.array(identify(languages, *text)[0], pa.string()), pa.array(logits(model, *text).astype(np.float64))]
            yield pa.record_batch(columns, ["doc_id", "lang_pred", "logit"])

    schema = extended(docs.select("doc_id").schema, lang_pred="string", logit="double")
    scored = stored(docs.select("doc_id", "text").mapInArrow(score, schema), "toxicity")
    lines = thresholds(scored, labels)
    line = F.lit(lines.pop(None))
    for lang, value in lines.items():
        line = F.when(F.col("lang_pred") == lang, F.lit(value)).otherwise(line)
    return scored.select("doc_id", (1 / (1 + F.exp(line - F.col("logit")))).alias("score"))


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels of four fifths of them."""
    docs = documents(spark, tables)
    labels = spark.read.parquet(f"{tables}/labels.parquet").where(~held_out("doc_id"))
    languages = train_languages(sample_texts(docs.select("doc_id", "text", "lang").where(~held_out("doc_id"))))
    scores = toxicity_scores(docs.select("doc_id", "text"), labels, languages)
    return scores.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))

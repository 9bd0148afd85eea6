"""Removal of passages that repeat anywhere in a corpus, by fixed-block anchors.

Every run of ``window`` words that occurs at two places holds, whole, one of the
fixed blocks of half that length into which either text is cut. So an index of
the blocks, an eighteenth of the words at the default length, is enough to find
all repeats:

1. Texts are dealt into chunks. Each chunk sends the hashes of its blocks and,
   as probes, of all its runs of a block's length to the bucket that owns the hash.
2. A bucket answers each chunk with the probes that match a block elsewhere.
3. From these anchors the chunk extends: every full window around an anchor is
   hashed and checked against all other such windows in a second exchange, and
   windows found twice are joined into maximal repeats.

A chunk sends each hash once however often it holds it, so a passage that a third
of the corpus shares weighs no more than any other. Hashes travel packed, four
bytes a word, and no pair of texts is ever formed.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from donata.llm import text_arrays as ta
from donata.llm.tables import documents, extended, packed, unpacked

#: Text bytes per chunk: what one task holds in numpy arrays at a time.
CHUNK_BYTES = 8 << 20
#: Text bytes whose hashes one bucket owns: its block index takes a few MB.
BUCKET_BYTES = 256 << 20

_ROWS = "bucket int, kind int, chunk long, hashes binary"
_HITS = "chunk long, bucket int, hashes binary"


def _buckets_of(hashes: np.ndarray, n: int) -> np.ndarray:
    """The bucket that owns each hash; it grows with the hash."""
    return ((hashes >> np.uint64(40)) * np.uint64(n)) >> np.uint64(24)


def _by_bucket(hashes: np.ndarray, n: int, kind: int, chunk: int, dtype) -> Iterator[tuple]:
    """One packed row per bucket for sorted hashes."""
    owners = _buckets_of(hashes, n)
    cuts = np.flatnonzero(np.diff(owners)) + 1
    for part, owner in zip(np.split(hashes, cuts), owners[np.concatenate(([0], cuts))] if len(hashes) else [], strict=False):
        yield int(owner), kind, chunk, part.astype(dtype).tobytes()


def _table(rows: list[tuple], names: list[str], types: list) -> pa.Table:
    columns = list(zip(*rows, strict=True)) or [[] for _ in names]
    return pa.table([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


def _bucket_rows(rows: list[tuple]) -> pa.Table:
    return _table(rows, ["bucket", "kind", "chunk", "hashes"], [pa.int32(), pa.int32(), pa.int64(), pa.binary()])


def _hit_rows(rows: list[tuple]) -> pa.Table:
    return _table(rows, ["chunk", "bucket", "hashes"], [pa.int64(), pa.int32(), pa.binary()])


class _Chunk:
    """The words of a chunk's texts."""

    def __init__(self, texts: pa.Table):
        self.data, self.offsets = ta.utf8_bytes(ta.field(texts.column("row"), "text"))
        self.starts, self.ends, self.text_words = ta.find_words(self.data, self.offsets)
        self.hashes = ta.hash_words(self.data, self.starts, self.ends)

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``length`` words within a text."""
        at = np.flatnonzero(ta.window_starts(self.text_words, length))
        return at, ta.rolling_hashes(self.hashes, length)[at]


def _repeated_here(hashes: np.ndarray) -> np.ndarray:
    """The sorted hashes that occur more than once."""
    ordered = np.sort(hashes)
    return np.unique(ordered[1:][ordered[1:] == ordered[:-1]])


def _contained(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    if len(ordered) == 0:
        return np.zeros(len(values), bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def _short_keys(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """A run's bucket and the low half of its hash, as the probes carry it."""
    return (_buckets_of(hashes, buckets) << np.uint64(32)) | (hashes & np.uint64(0xFFFFFFFF))


def _send_blocks_and_probes(block: int, buckets: int):
    def send(key, texts):
        chunk, words = key[0].as_py(), _Chunk(texts)
        at, hashes = words.runs(block)
        offset = at - words.text_words[np.searchsorted(words.text_words, at, side="right") - 1]
        blocks = np.unique(hashes[offset % block == 0])
        return _bucket_rows([*_by_bucket(blocks, buckets, 0, chunk, np.uint32), *_by_bucket(np.unique(hashes), buckets, 1, chunk, np.uint32)])

    return send


def _match_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by bucket, blocks before probes; only one bucket's blocks are held."""
    bucket, blocks, keys, owners = None, [], None, None
    for batch in batches:
        found = []
        for b, kind, chunk, packed_hashes in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            hashes = np.frombuffer(packed_hashes, np.uint32)
            if b != bucket:
                bucket, blocks, keys = b, [], None
            if kind == 0:
                blocks.append((hashes, chunk))
                continue
            if keys is None:
                keys = np.concatenate([h for h, _ in blocks] or [np.empty(0, np.uint32)])
                owners = np.repeat([c for _, c in blocks], [len(h) for h, _ in blocks]).astype(np.int64)
                order = np.argsort(keys, kind="stable")
                keys, first, counts = np.unique(keys[order], return_index=True, return_counts=True)
                owners = np.where(counts > 1, -1, owners[order][first] if len(order) else 0)
                blocks = []
            if len(keys):
                at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
                hits = hashes[(keys[at] == hashes) & (owners[at] != chunk)]
                if len(hits):
                    found.append((chunk, b, hits.tobytes()))
        yield from _hit_rows(found).to_batches()


def _send_windows(block: int, window: int, probe_buckets: int, buckets: int):
    def send(key, texts, anchors):
        if not texts.num_rows:
            return _bucket_rows([])
        words = _Chunk(texts)
        at, hashes = words.runs(block)
        known = [np.frombuffer(h, np.uint32).astype(np.uint64) | np.uint64(b << 32) for b, h in zip(anchors["bucket"].to_pylist(), anchors["hashes"].to_pylist(), strict=True)]
        hit = _contained(_short_keys(hashes, probe_buckets), np.sort(np.concatenate(known))) if known else np.zeros(len(at), bool)
        hit |= _contained(hashes, _repeated_here(hashes))
        anchored = np.zeros(len(words.hashes) + 1, np.int64)
        anchored[at[hit] + 1] = 1
        anchored = np.cumsum(anchored)
        at, hashes = words.runs(window)
        near = anchored[at + window - block + 1] > anchored[at]
        return _bucket_rows(list(_by_bucket(np.unique(hashes[near]), buckets, 0, key[0].as_py(), np.uint64)))

    return send


def _match_windows(key, sent):
    """The windows of each chunk that another chunk sent too."""
    chunks = sent["chunk"].to_pylist()
    parts = [np.frombuffer(h, np.uint64) for h in sent["hashes"].to_pylist()]
    shared = _repeated_here(np.concatenate(parts))
    hits = [part[_contained(part, shared)] for part in parts]
    return _hit_rows([(c, key[0].as_py(), h.tobytes()) for c, h in zip(chunks, hits, strict=True) if len(h)])


def _without_repeats(window: int, with_text: bool):
    def cut(key, texts, repeats):
        names = ["row", "n_words", "n_removed", "kept_sha256", "kept_text"]
        words = _Chunk(texts)
        at, hashes = words.runs(window)
        known = [np.frombuffer(h, np.uint64) for h in repeats["hashes"].to_pylist()]
        repeated = _contained(hashes, _repeated_here(hashes))
        if known:
            repeated |= _contained(hashes, np.sort(np.concatenate(known)))
        cover = np.zeros(len(words.hashes) + 1, np.int32)
        np.add.at(cover, at[repeated], 1)
        np.add.at(cover, at[repeated] + window, -1)
        removed = np.cumsum(cover)[:-1] > 0
        before = np.concatenate(([0], np.cumsum(removed)))
        counts, gone = np.diff(words.text_words), before[words.text_words[1:]] - before[words.text_words[:-1]]
        digests, kept_texts = [], []
        for i in range(texts.num_rows):
            text = words.data[words.offsets[i] : words.offsets[i + 1]].tobytes()
            pieces = [text]
            if gone[i]:
                low, high, base = words.text_words[i], words.text_words[i + 1], words.offsets[i]
                edges = np.flatnonzero(np.diff(np.concatenate(([True], removed[low:high], [True])).astype(np.int8)))
                runs = [(words.starts[low + a] - base, words.starts[low + b] - base if low + b < high else len(text)) for a, b in zip(edges[::2], edges[1::2], strict=True)]
                pieces = [text[a:b] for a, b in runs]
            digests.append(hashlib.sha256(b" ".join(w for p in pieces for w in p.split())).hexdigest())
            kept_texts.append(b"".join(pieces).decode() if with_text else None)
        columns = [texts["row"], pa.array(counts, pa.int64()), pa.array(gone, pa.int64()), pa.array(digests, pa.string()), pa.array(kept_texts, pa.string())]
        return pa.table(columns, names)

    return cut


def remove_repeats(docs: DataFrame, window: int = 35, with_text: bool = True) -> DataFrame:
    """Remove the words of every run of ``window`` words that also starts anywhere else.

    All places of a repeat lose it, within one text or across texts; runs are
    judged on the texts as given. Returns the columns of ``docs`` with ``n_words``,
    ``n_removed``, ``kept_sha256`` (of the kept words joined by one space) and
    ``kept_text`` (the kept parts with their own white space; null unless
    ``with_text``), which replace columns of the same names. A null or empty text
    has no words; a text shorter than the window keeps all of its words. An empty
    table gives an empty result. ``docs`` is read several times and must give the
    same rows each time, as a stored table does.
    """
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks = math.ceil(size / CHUNK_BYTES) + 1
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(size / BUCKET_BYTES))
    block = (window + 1) // 2

    rows = packed(docs)
    rows = rows.withColumn("chunk", F.pmod(F.xxhash64("row"), F.lit(chunks)))
    by_chunk = rows.groupBy("chunk")
    probes = by_chunk.applyInArrow(_send_blocks_and_probes(block, buckets), _ROWS)
    anchors = probes.repartition(buckets, "bucket").sortWithinPartitions("bucket", "kind").mapInArrow(_match_probes, _HITS)
    windows = by_chunk.cogroup(anchors.groupBy("chunk")).applyInArrow(_send_windows(block, window, buckets, buckets), _ROWS)
    repeats = windows.groupBy("bucket").applyInArrow(_match_windows, _HITS)
    new = {"n_words": "long", "n_removed": "long", "kept_sha256": "string", "kept_text": "string"}
    schema = extended(rows.select("row").schema, **new)
    cut = by_chunk.cogroup(repeats.groupBy("chunk")).applyInArrow(_without_repeats(window, with_text), schema)
    return unpacked(cut, *new)


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Per document, its words, how many of them repeated passages took, and a digest of the rest."""
    docs = documents(spark, tables).select("doc_id", "text")
    return remove_repeats(docs, with_text=False).select("doc_id", "n_words", "n_removed", "kept_sha256")

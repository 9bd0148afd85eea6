"""Groups of near-duplicate texts by SimHash, with exact search of all close fingerprints.

A fingerprint has 64 bits, each the majority of that bit over the hashes of the
text's word shingles. Texts whose fingerprints differ in few bits are linked, and
links are followed to whole groups.

The search is exact. If the fingerprint is cut into more blocks than the bits that
may differ, two close fingerprints agree in all but that many blocks, so each
fingerprint is filed under every such choice of blocks. The fingerprints of one
file are compared in tiles by numpy, exclusive-or and bit count; ordered by their
own number of one bits, tiles whose numbers differ by more than the radius can't
hold a link and are skipped. Large files are dealt out over tasks by pairs of
tiles, and a task reports a spanning tree of its links rather than all of them.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from donata.llm import text_arrays as ta
from donata.llm.components import connected_components
from donata.llm.tables import documents, extended, packed, stored, unpacked

#: Fingerprints compared with each other at a time: a tile pair takes 2 MB of differences.
TILE = 512
#: Fingerprints of one file that a task takes whole; larger files are dealt out in parts of this size.
PART = 8192
#: Rows that one task compares.
TASK_ROWS = 1 << 20
_HASH_SEED = 42


def fingerprint(text: bytes, shingle: int) -> int:
    """64-bit SimHash of a text's word shingles, repeats included; zero without words."""
    text = b" ".join(text.lower().split())
    if not text:
        return 0
    data = np.frombuffer(text, np.uint8)
    gaps = np.flatnonzero(data == 32)
    starts = np.concatenate(([0], gaps + 1))
    ends = np.concatenate((gaps, [len(data)]))
    if len(starts) >= shingle:
        starts, ends = starts[: len(starts) - shingle + 1], ends[shingle - 1 :]
    else:
        starts, ends = starts[:1], ends[-1:]
    ones, hashed = np.zeros(64, np.int64), xxhash.xxh64_intdigest
    for k in range(0, len(starts), 1 << 16):
        slices = zip(starts[k : k + (1 << 16)].tolist(), ends[k : k + (1 << 16)].tolist(), strict=True)
        hashes = np.array([hashed(text[a:b], _HASH_SEED) for a, b in slices], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<u8")[0])


def _fingerprints(shingle: int):
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.small_batches(batches):
            data, offsets = ta.utf8_bytes(batch.column(1))
            out = [fingerprint(data[a:b].tobytes(), shingle) for a, b in itertools.pairwise(offsets)]
            yield pa.record_batch([batch.column(0), batch.column(2), pa.array(np.array(out, np.uint64).view(np.int64))], ["doc_id", "text_hash", "fingerprint"])

    return of_batches


def _block_choices(n: int, radius: int) -> list[int]:
    """Bit masks such that any two of ``n`` fingerprints within ``radius`` agree under one, and files stay small."""
    for blocks in range(radius + 1, 65):
        shared = blocks - radius
        cuts = [64 * k // blocks for k in range(blocks + 1)]
        masks = [(1 << b) - (1 << a) for a, b in itertools.pairwise(cuts)]
        if n >> (64 * shared // blocks) < PART or shared == 4:
            return [sum(c) for c in itertools.combinations(masks, shared)]
    return [0]


def _signed(mask: int) -> Column:
    return F.lit(mask - (1 << 64) if mask >> 63 else mask).cast("long")


def _join_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Give linked members the same label: the lowest of their group."""
    while True:
        a, b = labels[left], labels[right]
        open_links = a != b
        if not open_links.any():
            return
        left, right, a, b = left[open_links], right[open_links], a[open_links], b[open_links]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while (labels[labels] != labels).any():
            labels[:] = labels[labels]


def grouped_in_tiles(fingerprints: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint the position of the first of its group, comparing all of them tile by tile."""
    ones = np.bitwise_count(fingerprints).astype(np.int16)
    order = np.argsort(ones, kind="stable")
    values, ones = fingerprints[order], ones[order]
    labels = np.arange(len(values))
    for i in range(0, len(values), TILE):
        tile = values[i : i + TILE]
        for j in range(i, len(values), TILE):
            if ones[j] - ones[min(i + TILE, len(values)) - 1] > radius:
                break
            a, b = np.nonzero(np.bitwise_count(tile[:, None] ^ values[None, j : j + TILE]) <= radius)
            _join_labels(labels, a + i, b + j)
    firsts = np.empty(len(order), np.int64)
    firsts[order] = order[labels]
    return firsts


def _linked(radius: int):
    def compare(key, rows):
        fingerprints = rows["fingerprint"].to_numpy().view(np.uint64)
        files = np.stack([rows[c].to_numpy() for c in ("choice", "value", "a", "b")])
        order = np.lexsort(files)
        edges = np.flatnonzero((np.diff(files[:, order], axis=1) != 0).any(axis=0)) + 1
        nodes, roots = [], []
        for members in np.split(order, edges):
            if len(members) > 1:
                values = fingerprints[members]
                firsts = grouped_in_tiles(values, radius)
                tied = firsts != np.arange(len(firsts))
                nodes.append(values[tied])
                roots.append(values[firsts[tied]])
        empty = [np.empty(0, np.uint64)]
        return pa.table({"node": np.concatenate(nodes or empty).view(np.int64), "root": np.concatenate(roots or empty).view(np.int64)})

    return compare


def close_fingerprints(distinct: DataFrame, n: int, radius: int) -> DataFrame:
    """Links that connect all of the ``n`` distinct fingerprints within ``radius`` bits of each other."""
    choices = _block_choices(n, radius)
    filed = distinct.select("fingerprint", F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(_signed(m)) for m in choices])).alias("choice", "value"))
    large = filed.groupBy("choice", "value").count().where(F.col("count") > PART)
    parts = large.select("choice", "value", F.ceil(F.col("count") / PART).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("fingerprint"), F.coalesce("parts", F.lit(1))).cast("int")
    filed = filed.join(parts, ["choice", "value"], "left").withColumn("own", own)
    filed = filed.withColumn("other", F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)))
    filed = filed.select("fingerprint", "choice", "value", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"))
    tasks = max(int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(n * len(choices) / TASK_ROWS))
    filed = filed.withColumn("task", F.pmod(F.xxhash64("choice", "value", "a", "b"), F.lit(tasks)))
    return filed.groupBy("task").applyInArrow(_linked(radius), "node long, root long")


def _grouped(docs: DataFrame, shingle: int, radius: int) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``fingerprint`` of every row, with its group's ``root`` fingerprint and lowest doc_id."""
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    prints = rows.mapInArrow(_fingerprints(shingle), extended(rows.select("doc_id", "text_hash").schema, fingerprint="long"))
    prints = stored(prints, "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprints")
    links = close_fingerprints(distinct.select("fingerprint"), distinct.count(), radius)
    roots = connected_components(links).withColumnRenamed("node", "fingerprint")
    members = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    groups = members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = members.join(groups, "root").select("fingerprint", "root", "component_id")
    return prints.join(groups, "fingerprint", "left")


def near_duplicate_groups(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every row of ``docs``.

    Two texts are linked if their fingerprints differ in ``radius`` bits or fewer;
    ``component_id`` is the lowest doc_id that links reach, the text's own included.
    Only A-Z are lower-cased. A text shorter than the shingle is one shingle; null
    and empty texts have fingerprint zero and are linked like any other. Rows without
    a doc_id take part and get their group's id, null if no member has one. Repeated
    rows give repeated results, an empty table an empty one.
    """
    return _grouped(docs, shingle, radius).select("doc_id", "fingerprint", "component_id")


def one_per_group(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: that with the lowest doc_id.

    Rows are told apart by id and text, so every group keeps a document even if
    other groups use the same id. A row without a doc_id stays only if no member of
    its group has one, and of repeated rows one stays.
    """
    groups = stored(_grouped(docs, shingle, radius).select("root", "doc_id", "text_hash"), "groups")
    member = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"))
    firsts = groups.groupBy("root").agg(F.min(member).alias("first")).select("first")
    rows = packed(docs, id=F.col("doc_id"), hash=F.xxhash64("text"))
    kept = rows.join(firsts, F.col("id").eqNullSafe(F.col("first.id")) & (F.col("hash") == F.col("first.hash")), "left_semi")
    repeated = groups.groupBy("doc_id", "text_hash").count().where("count > 1")
    return unpacked(kept if repeated.isEmpty() else kept.dropDuplicates(["id", "hash"]))


def simhash_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal and its group of near duplicates."""
    groups = near_duplicate_groups(documents(spark, tables))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))

"""Texts that hold passages of a benchmark, found by the q-gram lemma.

Texts are compared as letters and digits in lower case with single spaces between
words. If a stretch of a text turns into a benchmark item of n characters by at
most e edits, the two share at least n + 1 - q * (e + 1) runs of q characters, and
the matching runs lie close to one diagonal: their offsets in text and item differ
by about the same number. So each task counts shared runs in overlapping bands of
diagonals, keeps the bands that reach the bound, and aligns only those, within the
band, to know the edits. Items of a few words are looked for as they are.

The benchmark goes to every task in blocks of limited size. A larger benchmark
takes more passes over the texts, which are stored in between, so that no task or
driver holds more than one block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from donata.llm import text_arrays as ta
from donata.llm.tables import documents, extended, packed, stored, unpacked

#: Characters that a shared run has.
Q = 10
#: Edits allowed, as a share of an item's characters.
EDIT_SHARE = 0.08
#: Items with fewer letters, digits and spaces are too short for edits: they count where a text holds their exact words.
MIN_CHARS = 20
#: Text bytes of the items that go to every task at once.
BLOCK_BYTES = 8 << 20
#: Characters and matched runs handled at a time.
_SLICE = 1 << 20

#: Code points below this are folded through a table; those above are letters in their only case, nearly all.
_FOLDED = 0x3000


def _folding() -> np.ndarray:
    chars = [chr(i) for i in range(_FOLDED)]
    lower = [c.lower() if len(c.lower()) == 1 else c for c in chars]
    return np.array([ord(c) if c.isalnum() else 32 for c in lower], np.uint32)


_FOLD = _folding()


def folded(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code points of UTF-8 texts in lower case, with one space for all that lies between letters and digits.

    Also returns where each text begins, plus the end.
    """
    text = data.tobytes().decode(errors="surrogateescape")
    codes = np.frombuffer(text.encode("utf-32-le", errors="surrogatepass"), np.uint32)
    begins = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))[offsets] if len(codes) < len(data) else offsets
    folds = codes[codes >= _FOLDED] if len(codes) and codes.max() >= _FOLDED else None
    out = _FOLD[np.minimum(codes, _FOLDED - 1)]
    if folds is not None:
        out[codes >= _FOLDED] = folds
    space = out == 32
    keep = ~space
    keep[1:] |= ~space[:-1]
    first = begins[:-1][begins[:-1] < len(out)]
    keep[first] = ~space[first]
    return out[keep], np.concatenate(([0], np.cumsum(keep)))[begins]


def _runs(codes: np.ndarray) -> np.ndarray:
    """32-bit hash of every run of Q characters."""
    n = max(0, len(codes) - Q + 1)
    out = np.zeros(n, np.uint32)
    for k in range(Q):
        out *= np.uint32(0x01000193)
        out += codes[k : k + n]
        out ^= out >> np.uint32(15)
    return out


@dataclass
class _Index:
    """The runs of a block of items, sorted by hash, and the words of short items by their first one.

    Owners count the long items first, then the short ones.
    """

    ids: list
    short: dict[str, list[tuple[list[str], int]]]
    items: list[np.ndarray]
    lengths: np.ndarray
    budgets: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray
    first: np.ndarray
    owners: np.ndarray
    places: np.ndarray
    maybe: np.ndarray


def _words(codes: np.ndarray) -> list[str]:
    """The words of a folded text."""
    return codes.astype("<u4").tobytes().decode("utf-32-le", errors="surrogatepass").split()


def build_index(ids: list, texts: list[str]) -> _Index:
    """Runs of every item that is long enough for edits, and words of the others."""
    codes, begins = folded(*ta.utf8_bytes(pa.array(texts, pa.large_string())))
    pairs = [(i, codes[a:b]) for i, a, b in zip(ids, begins[:-1], begins[1:], strict=True)]
    brief = [(i, _words(t)) for i, t in pairs if len(t) < MIN_CHARS]
    pairs = [(i, t[: len(t) - int(t[-1:].tolist() == [32])]) for i, t in pairs if len(t) >= MIN_CHARS]
    items = [t for _, t in pairs]
    brief = [(i, words) for i, words in brief if words]
    short: dict[str, list[tuple[list[str], int]]] = {}
    for owner, (_, words) in enumerate(brief, len(items)):
        short.setdefault(words[0], []).append((words, owner))
    lengths = np.array([len(t) for t in items], np.int64)
    budgets = np.minimum((lengths * EDIT_SHARE).astype(np.int64), lengths // Q - 1)
    runs = [_runs(t) for t in items]
    hashes = np.concatenate(runs or [np.empty(0, np.uint32)])
    owners = np.repeat(np.arange(len(items)), [len(r) for r in runs])
    places = np.concatenate([np.arange(len(r)) for r in runs] or [np.empty(0, np.int64)])
    order = np.argsort(hashes, kind="stable")
    distinct, first = np.unique(hashes[order], return_index=True)
    maybe = np.zeros(1 << 22, bool)
    maybe[distinct >> np.uint32(10)] = True
    return _Index([i for i, _ in pairs + brief], short, items, lengths, budgets, lengths + 1 - Q * (budgets + 1), distinct, np.append(first, len(order)), owners[order], places[order], maybe)


def _bands(index: _Index, codes: np.ndarray, begins: np.ndarray) -> list[tuple[int, int, int]]:
    """Text, item and band of diagonals of each region that shares enough runs.

    Band ``b`` of an item holds the diagonals from ``b * s`` up to ``(b + 2) * s``,
    where ``s`` is its edit budget and one, so bands overlap by half and the
    diagonals of any alignment within the budget lie in one of them.
    """
    hashes = _runs(codes)
    at = np.flatnonzero(index.maybe[hashes >> np.uint32(10)])
    if not len(at):
        return []
    rows = np.minimum(np.searchsorted(index.hashes, hashes[at]), len(index.hashes) - 1)
    text = np.searchsorted(begins, at, side="right") - 1
    same = (index.hashes[rows] == hashes[at]) & (at + Q <= begins[text + 1])
    at, rows, text = at[same], rows[same], text[same]
    counts = index.first[rows + 1] - index.first[rows]
    ends = np.cumsum(counts)
    keys, shared = np.empty(0, np.int64), np.empty(0, np.int64)
    width, texts = int(np.diff(begins).max() + index.lengths.max()) + 2, len(begins)
    low = 0
    while low < len(at):
        high = max(low + 1, int(np.searchsorted(ends, (ends[low - 1] if low else 0) + _SLICE, side="right")))
        n = counts[low:high]
        post = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n - index.first[rows[low:high]], n)
        owner = index.owners[post]
        diagonal = np.repeat((at - begins[text])[low:high], n) - index.places[post] + index.lengths[owner]
        band = (owner * texts + np.repeat(text[low:high], n)) * width + diagonal // (index.budgets[owner] + 1) + 1
        found, times = np.unique(np.concatenate((band, band - 1)), return_counts=True)
        keys, inverse = np.unique(np.concatenate((keys, found)), return_inverse=True)
        shared = np.bincount(inverse, np.concatenate((shared, times)), len(keys)).astype(np.int64)
        low = high
    enough = keys[shared >= index.bounds[keys // width // texts]]
    return [(k // width % texts, k // width // texts, k % width - 1) for k in enough.tolist()]


def edits_within(item: np.ndarray, text: np.ndarray, low: int, high: int, budget: int) -> int | None:
    """Fewest edits that turn some stretch of ``text`` into ``item``, or None beyond the budget.

    The stretch begins from ``low`` to ``high``; the alignment may leave those
    diagonals by the budget to either side.
    """
    diagonals = np.arange(low - budget, high + budget + 1)
    steps, far = np.arange(len(diagonals)), len(item) + budget + 1
    at = diagonals[None, :] + np.arange(len(item))[:, None]
    inside = (at >= 0) & (at < len(text))
    costs = np.where(inside, text[np.where(inside, at, 0)] != item[:, None], far)
    row = np.where((diagonals >= 0) & (diagonals <= len(text)), 0, far)
    missing = np.full(len(row), far)
    for cost in costs:
        missing[:-1] = row[1:] + 1
        row = np.minimum.accumulate(np.minimum(row + cost, missing) - steps) + steps
    edits = int(row.min())
    return edits if edits <= budget else None


def items_in(index: _Index, data: np.ndarray, offsets: np.ndarray) -> list[list]:
    """For each text the ids of the items that it holds within their edit budgets."""
    found: list[set] = [set() for _ in offsets[1:]]
    first = 0
    while index.ids and first < len(found):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + _SLICE, side="right")) - 1)
        codes, begins = folded(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        for text in range(last - first) if index.short else ():
            words = _words(codes[begins[text] : begins[text + 1]])
            for at, word in enumerate(words):
                for item, owner in index.short.get(word, ()):
                    if words[at : at + len(item)] == item:
                        found[first + text].add(owner)
        for text, owner, band in _bands(index, codes, begins):
            if owner not in found[first + text]:
                item, budget = index.items[owner], int(index.budgets[owner])
                low = band * (budget + 1) - len(item)
                high = low + 2 * (budget + 1)
                region = codes[begins[text] : begins[text + 1]]
                near = region[max(0, low) : high + len(item)]
                if near.tobytes().find(item.tobytes()) >= 0 or edits_within(item, region, low, high, budget) is not None:
                    found[first + text].add(owner)
        first = last
    return [[index.ids[o] for o in sorted(owners)] for owners in found]


def _with_items(rows: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Packed rows with ``benchmark_items``."""
    items = benchmark.select("item_id", "text").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = math.ceil(size / BLOCK_BYTES) or 1
    id_type = items.schema["item_id"].dataType.simpleString()
    rows = rows.withColumn("benchmark_items", F.array().cast(f"array<{id_type}>"))
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("text", "item_id"), F.lit(blocks)) == block).orderBy("item_id").collect()
        index = rows.sparkSession.sparkContext.broadcast(build_index([r.item_id for r in part], [r.text for r in part]))
        rows = rows.mapInArrow(_adding(index), rows.schema)
        if block + 1 < blocks:
            rows = stored(rows, "benchmark-block")
            index.destroy()
    return rows


def with_benchmark_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with ``benchmark_items``, an array of the ``item_id`` of every item that the text holds.

    The array is empty for clean, null and empty texts, and if the benchmark is
    empty. Items without a letter or digit are passed over; those shorter than
    ``MIN_CHARS`` have to be there word for word. A repeated item is listed once for
    each id. A ``benchmark_items`` column is replaced.
    """
    return unpacked(_with_items(packed(docs), benchmark), "benchmark_items")


def _adding(index):
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.small_batches(batches):
            data, offsets = ta.utf8_bytes(ta.field(batch.column(0), "text"))
            before = batch.column(1).to_pylist()
            found = [b + more for b, more in zip(before, items_in(index.value, data, offsets), strict=True)]
            yield pa.record_batch([batch.column(0), pa.array(found, batch.schema.field(1).type)], ["row", "benchmark_items"])

    return add


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no item of the benchmark, with their own columns."""
    return unpacked(_with_items(packed(docs), benchmark).where(F.size("benchmark_items") == 0))


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Every document that holds benchmark items, with the items' ids."""
    docs = documents(spark, tables).select("doc_id", "text")
    found = with_benchmark_items(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))
    return found.where(F.size("benchmark_items") > 0).select("doc_id", "benchmark_items")

"""Language of each text by prediction by partial matching.

Each language has a tree of byte contexts, up to three bytes long, with the
counts of the bytes that followed them in its sample texts. A text's code length
under a language is the sum over its bytes: the byte's share in the longest known
context, or an escape and the next shorter context where it never followed (PPM
with escape method C). The statistics are frozen after training, so the code
length of a byte depends on four bytes alone; it is computed once per known run of
four bytes and looked up for whole batches of texts. The shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from donata.llm import text_arrays as ta
from donata.llm.tables import documents, extended, packed, unpacked

UNKNOWN = "und"
#: Context bytes at most.
ORDER = 3
#: Bits of a byte as it is. A text that takes more under every language is in none of them.
PLAIN_BITS = 8.0
#: Padded bytes scored at a time.
BLOCK = 1 << 20

#: Bytes as the model sees them: A-Z in lower case, and every other ASCII byte but a-z as a space.
_SEEN_AS = np.arange(256, dtype=np.uint8)
_SEEN_AS[:128] = 32
_SEEN_AS[97:123] = _SEEN_AS[65:91] = np.arange(97, 123)
_IS_ASCII_LETTER = np.isin(np.arange(256), [*range(65, 91), *range(97, 123)])


class _Lookup:
    """Row numbers of 32-bit keys in a hash table with open addressing, for whole arrays at once."""

    def __init__(self, keys: np.ndarray):
        self.bits = max(10, int(4 * len(keys)).bit_length())
        self.keys = np.zeros(1 << self.bits, np.uint32)
        self.rows = np.full(1 << self.bits, -1, np.int32)
        waiting, slots = np.arange(len(keys)), self._slots(keys)
        while len(waiting):
            free = self.rows[slots] < 0
            self.rows[slots[free]] = waiting[free]
            placed = self.rows[slots] == waiting
            self.keys[slots[placed]] = keys[waiting[placed]]
            waiting, slots = waiting[~placed], (slots[~placed] + 1) & (len(self.rows) - 1)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint32(0x9E3779B1)) >> np.uint32(32 - self.bits)).astype(np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The row of each key, or -1."""
        slots = self._slots(keys)
        rows = self.rows[slots]
        open_ = np.flatnonzero((rows >= 0) & (self.keys[slots] != keys))
        slots = slots[open_]
        while len(open_):
            slots = (slots + 1) & (len(self.rows) - 1)
            rows[open_] = self.rows[slots]
            more = (self.rows[slots] >= 0) & (self.keys[slots] != keys[open_])
            open_, slots = open_[more], slots[more]
        return rows


def _runs(data: np.ndarray, length: int) -> np.ndarray:
    """Each run of ``length`` bytes as one number."""
    out = data[: len(data) - length + 1].astype(np.uint32)
    for k in range(1, length):
        out = (out << np.uint32(8)) | data[k : len(data) - length + 1 + k]
    return out


@dataclass
class LanguageModel:
    """Code lengths in bits of known runs of bytes, one column per language.

    ``four_bits`` has a row per language, which ends in a zero for runs that aren't known.
    """

    languages: list[str]
    pair_bits: np.ndarray
    pair_escapes: np.ndarray
    triples: _Lookup
    triple_bits: np.ndarray
    triple_escapes: np.ndarray
    fours: _Lookup
    four_bits: np.ndarray

    def escaped(self, keys: np.ndarray) -> np.ndarray:
        """Code lengths of runs of four that no language has: an escape, then the shorter context."""
        context, tail = self.triples(keys >> np.uint32(8)), self.triples(keys & np.uint32(0xFFFFFF))
        out = np.where(context[:, None] >= 0, self.triple_escapes[context], 0)
        shorter = self.pair_escapes[(keys >> np.uint32(8)) & np.uint32(0xFFFF)] + self.pair_bits[keys & np.uint32(0xFFFF)]
        return out + np.where(tail[:, None] >= 0, self.triple_bits[tail], shorter)


def _escape_bits(contexts: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Bits of an escape per context, zero where the context is new, and the bits to divide by."""
    total, distinct = np.bincount(contexts, counts, size), np.bincount(contexts, minlength=size)
    known = total > 0
    whole = np.log2(np.where(known, total + distinct, 1))
    return np.where(known, whole - np.log2(np.where(known, distinct, 1)), 0), whole


def train(samples: dict[str, list[bytes]]) -> LanguageModel:
    """Context statistics of every language from its sample texts."""
    languages = sorted(samples)
    padded = {lang: _SEEN_AS[np.frombuffer(b"".join(b"   " + t for t in samples[lang]) + b" ", np.uint8)] for lang in languages}
    grams = {n: {lang: np.unique(_runs(padded[lang], n), return_counts=True) for lang in languages} for n in (1, 2, 3, 4)}
    known = {n: np.unique(np.concatenate([grams[n][lang][0] for lang in languages] or [np.empty(0, np.uint32)])) for n in (3, 4)}
    width = len(languages)
    single = np.empty((256, width))
    pair, pair_escape = np.empty((65536, width)), np.empty((65536, width))
    triple, triple_escape = np.empty((len(known[3]), width)), np.empty((len(known[3]), width))
    four = np.empty((len(known[4]), width))
    for k, lang in enumerate(languages):
        runs, counts = grams[1][lang]
        total = counts.sum() + len(runs)
        single[:, k] = np.log2(total / len(runs)) + 8
        single[runs, k] = np.log2(total / counts)

        runs, counts = grams[2][lang]
        escape, whole = _escape_bits(runs >> 8, counts, 256)
        codes = np.arange(65536)
        pair[:, k] = escape[codes >> 8] + single[codes & 255, k]
        pair[runs, k] = whole[runs >> 8] - np.log2(counts)

        runs, counts = grams[3][lang]
        pair_escape[:, k], whole = _escape_bits(runs >> 8, counts, 65536)
        triple[:, k] = pair_escape[known[3] >> 8, k] + pair[known[3] & 0xFFFF, k]
        triple[np.searchsorted(known[3], runs), k] = whole[runs >> 8] - np.log2(counts)

        runs, counts = grams[4][lang]
        contexts = np.searchsorted(known[3], runs >> 8)
        triple_escape[:, k], whole = _escape_bits(contexts, counts, len(known[3]))
        context = np.minimum(np.searchsorted(known[3], known[4] >> 8), len(known[3]) - 1)
        four[:, k] = triple_escape[context, k] + triple[np.searchsorted(known[3], known[4] & 0xFFFFFF), k]
        four[np.searchsorted(known[4], runs), k] = whole[contexts] - np.log2(counts)
    small = [np.ascontiguousarray(x, np.float32) for x in (pair, pair_escape, triple, triple_escape, np.pad(four.T, ((0, 0), (0, 1))))]
    return LanguageModel(languages, small[0], small[1], _Lookup(known[3]), small[2], small[3], _Lookup(known[4]), small[4])


def has_letter(text: np.ndarray) -> bool:
    """Whether UTF-8 bytes hold a letter of any script."""
    return bool(_IS_ASCII_LETTER[text].any()) or any(c.isalpha() for c in text.tobytes().decode(errors="ignore"))


def code_lengths(model: LanguageModel, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Bits of each whole text under each language; every text starts in the context of spaces."""
    n = len(offsets) - 1
    padded = np.full(len(data) + ORDER * n, 32, np.uint8)
    begins = offsets[:-1] + ORDER * np.arange(1, n + 1)
    inside = np.ones(len(padded), bool)
    for k in range(1, ORDER + 1):
        inside[begins - k] = False
    padded[inside] = _SEEN_AS[data]
    totals = np.zeros((n, len(model.languages)))
    for low in range(ORDER, len(padded), BLOCK):
        high = min(low + BLOCK, len(padded))
        keys = _runs(padded[low - ORDER : high], 4)
        rows = model.fours(keys)
        unseen = np.flatnonzero((rows < 0) & inside[low:high])
        rows[~inside[low:high]] = -1
        first, last = max(np.searchsorted(begins, low, side="right") - 1, 0), np.searchsorted(begins, high)
        cuts = np.maximum(begins[first:last], low) - low
        filled = np.flatnonzero(np.diff(np.append(cuts, high - low)) > 0)
        for k, bits in enumerate(model.four_bits):
            totals[first + filled, k] += np.add.reduceat(bits[rows], cuts[filled])
        np.add.at(totals, np.searchsorted(begins, low + unseen, side="right") - 1, model.escaped(keys[unseen]))
    return totals


def identify(model: LanguageModel, data: np.ndarray, offsets: np.ndarray, most_bits: float = np.inf) -> tuple[list[str], np.ndarray]:
    """Language of each text and its probability if all languages are equally common.

    Texts that take more than ``most_bits`` a byte under every language are in none.
    """
    n = len(offsets) - 1
    if not model.languages:
        return [UNKNOWN] * n, np.zeros(n)
    bits = code_lengths(model, data, offsets)
    best = bits.argmin(axis=1)
    gaps = np.minimum(bits - bits[np.arange(n), best][:, None], 1000)
    scores = 1 / np.exp2(-gaps).sum(axis=1)
    known = np.array([has_letter(data[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)], bool)
    known &= bits.min(axis=1) / np.maximum(np.diff(offsets), 1) <= most_bits
    return [model.languages[b] if k else UNKNOWN for b, k in zip(best, known, strict=True)], np.where(known, scores, 0)


def sample_texts(docs: DataFrame, per_language: int = 300, max_bytes: int = 32768, languages: int = 128, all_bytes: int = 256 << 20) -> dict[str, list[bytes]]:
    """At most ``per_language`` whole texts of each ``lang``, of ``max_bytes`` on average at most.

    The ``languages`` with the most documents are learned, so a column full of stray
    labels doesn't swell the model, and share ``all_bytes`` evenly.
    Texts up to ``max_bytes`` come first, chosen by a hash of doc_id. Where a language
    has too few of them, longer ones follow, the shortest first, while their bytes fit;
    a language has one text at least, however long. The counts by language go to every
    task, which thins its own rows before any move; they are far smaller than the
    samples, which the caller holds anyway.
    """
    common = docs.where("lang is not null").groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(languages)
    learned = [r.lang for r in common.collect()]
    most = min(per_language * max_bytes, all_bytes // max(1, len(learned)))
    usable = docs.where(F.col("lang").isin(learned) & F.col("text").isNotNull()).select("doc_id", "lang", "text", F.octet_length("text").alias("size"))
    long = (F.col("size") > max_bytes).alias("long")
    counts = usable.groupBy("lang", long).agg(F.count("*").alias("n"))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40))
    likely = place.cast("double") * F.col("n") < F.lit(float(2 * per_language)) * (1 << 40)  # about twice as many as needed
    order = Window.partitionBy("lang").orderBy(F.greatest("size", F.lit(max_bytes)), place, "doc_id")
    chosen = usable.select("doc_id", "lang", "size", long).join(F.broadcast(counts), ["lang", "long"]).where(likely | (F.col("n") < 4 * per_language))
    total = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    chosen = chosen.select("doc_id", "lang", "size", F.row_number().over(order).alias("place"), total.alias("total"))
    chosen = chosen.where((F.col("place") == 1) | (F.col("place") <= per_language) & (F.col("total") <= most))
    keys = ["doc_id", "lang", "size"]
    rows = usable.join(F.broadcast(chosen.select(keys).distinct()), keys, "left_semi").select("lang", "text").collect()
    samples: dict[str, list[bytes]] = {}
    for lang, text in rows:
        samples.setdefault(lang, []).append(text.encode())
    return samples


def _labelled(rows: DataFrame, model: LanguageModel, most_bits: float = np.inf) -> DataFrame:
    """Packed rows with ``lang_pred`` and ``score``."""
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.small_batches(batches):
            languages, scores = identify(shared.value, *ta.utf8_bytes(ta.field(batch.column(0), "text")), most_bits)
            yield pa.record_batch([batch.column(0), pa.array(languages, pa.string()), pa.array(scores, pa.float64())], ["row", "lang_pred", "score"])

    return rows.mapInArrow(label, extended(rows.schema, lang_pred="string", score="double"))


def with_language(docs: DataFrame, model: LanguageModel, most_bits: float = np.inf) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, which replace columns of these names.

    Texts are scored whole. A null text or one without a letter is ``und`` with
    score 0, as is every text if no language was learned and one that takes more than
    ``most_bits`` a byte; of languages that tie, the first by name is taken.
    """
    return unpacked(_labelled(packed(docs), model, most_bits), "lang_pred", "score")


def held_out(doc_id: Column | str) -> Column:
    """A fixed fifth of the documents, kept from training to measure models on."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def in_known_language(docs: DataFrame) -> DataFrame:
    """The documents whose text is in a language that their ``lang`` labels teach.

    Texts without a letter go, and those that no learned language describes in fewer
    bits than they have. A language may stay if it is spelled much like a learned one.
    Repeated rows stay or go together, and all columns are kept as they are.
    """
    return unpacked(_labelled(packed(docs), train(sample_texts(docs)), PLAIN_BITS).where(F.col("lang_pred") != UNKNOWN))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted language of every document, learned from four fifths of them."""
    docs = documents(spark, tables).select("doc_id", "text", "lang")
    model = train(sample_texts(docs.where(~held_out("doc_id"))))
    out = with_language(docs.select("doc_id", "text"), model)
    return out.select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")

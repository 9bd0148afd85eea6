"""Operators on documents against plain Python versions, on small corpora that the tests make up."""

import collections
import functools
import hashlib
import itertools
import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from donata.llm import decontamination, language_id, quality_ranking, quality_rules, simhash_duplicates, source_mixing, substring_dedup, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _prose(draw, n, letters):
    words = ["".join(draw.choices(letters, k=draw.randint(2, 8))) for _ in range(n)]
    return "".join(w + draw.choice([" ", " ", "  ", "\n", "\t", ". "]) for w in words)


@pytest.fixture(scope="module")
def rows():
    """Random words in two invented languages, with shared passages, near copies and odd rows."""
    draw = random.Random(3)
    shared = [_prose(draw, 50, "abcdeé") for _ in range(3)]
    out = []
    for i in range(60):
        lang = "xa" if i % 3 else "xb"
        text = _prose(draw, draw.randint(1, 220), "abcdeé" if lang == "xa" else "vwxyzü")
        if i % 5 == 0:
            text += shared[i % 3] + _prose(draw, 9, "abc") + shared[i % 3]
        out.append((i, text, lang, f"s{i % 4}", len(text)))
    out += [(100 + i, out[7][1] + " tail" * (i % 2), "xa", "s0", 0) for i in range(8)]
    odd = [None, "", " \t\n", "one", "same words " * 100, "42 !! --", "a" * 5000 + " b", "你好 世界", "A É a é"]
    return out + [(200 + i, t, None if i % 2 else "xa", None, None) for i, t in enumerate(odd)] + [out[3], out[3], (None, "no id here", None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def _cut(rows, window):
    """Per row: words, removed words and the digest of what is left."""
    texts = [WORD.findall(r[1] or "") for r in rows]
    seen = collections.Counter(tuple(w[i : i + window]) for w in texts for i in range(len(w) - window + 1))
    for row, words in zip(rows, texts, strict=True):
        gone = [False] * len(words)
        for i in range(len(words) - window + 1):
            if seen[tuple(words[i : i + window])] > 1:
                gone[i : i + window] = [True] * window
        kept = " ".join(w for w, g in zip(words, gone, strict=True) if not g)
        yield row[0], len(words), sum(gone), hashlib.sha256(kept.encode()).hexdigest(), kept


@pytest.mark.parametrize("window", [35, 6])
def test_repeated_passages_are_removed_exactly(docs, rows, window):
    got = substring_dedup.remove_repeats(docs, window).collect()
    found = collections.Counter((r.doc_id, r.n_words, r.n_removed, r.kept_sha256, " ".join(WORD.findall(r.kept_text))) for r in got)
    assert found == collections.Counter(_cut(rows, window))


def _print(text, n=4):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + n]) for i in range(len(words) - n + 1)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_all_pairs(docs, rows, monkeypatch):
    monkeypatch.setattr(simhash_duplicates, "PART", 8)
    prints = [_print(r[1]) for r in rows]
    group = list(range(len(rows)))
    for a, b in itertools.combinations(range(len(rows)), 2):
        if (prints[a] ^ prints[b]).bit_count() <= 4:
            old, new = group[b], group[a]
            group = [new if g == old else g for g in group]
    lowest = {g: min((r[0] for r, h in zip(rows, group, strict=True) if h == g and r[0] is not None), default=None) for g in group}
    expected = collections.Counter((r[0], p, lowest[g]) for r, p, g in zip(rows, prints, group, strict=True))
    got = simhash_duplicates.near_duplicate_groups(docs).collect()
    assert collections.Counter((r.doc_id, r.fingerprint % 2**64, r.component_id) for r in got) == expected


def test_close_fingerprints_are_found_whatever_the_number_of_blocks():
    draw = random.Random(1)
    for n in (10, 10**7, 10**10):
        masks = simhash_duplicates._block_choices(n, 4)
        for _ in range(200):
            flips = sum(1 << b for b in draw.sample(range(64), 4))
            assert any(not flips & m for m in masks)


def test_one_document_of_each_group_stays(docs):
    kept = simhash_duplicates.one_per_group(docs)
    groups = {r.component_id for r in simhash_duplicates.near_duplicate_groups(docs).collect()}
    assert sorted(r.doc_id or -1 for r in kept.collect()) == sorted(g or -1 for g in groups) and kept.columns == docs.columns


def test_groups_keep_a_document_though_their_ids_repeat(spark):
    draw = random.Random(8)
    a, b, c, d = (_prose(draw, 80, "abcdefghij") for _ in range(4))
    rows = [(1, a), (2, a), (2, b), (2, c), (3, c), (3, c), (None, a), (None, d), (None, d)]
    kept = simhash_duplicates.one_per_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, a), (2, b), (2, c), (None, d)], key=str)


def test_languages(docs, rows):
    model = language_id.train(language_id.sample_texts(docs))
    got = language_id.with_language(docs.withColumn("score", F.lit("clash")), model).collect()
    by_id = {r.doc_id: r for r in got}
    assert len(got) == len(rows)
    assert all(by_id[i].lang_pred == by_id[i].lang for i in range(60) if len(rows[i][1]) > 40)
    assert [by_id[200 + i].lang_pred for i in (0, 1, 2, 5)] == ["und"] * 4
    assert all(0 <= r.score <= 1 for r in got)


def test_long_texts_teach_a_language_without_short_ones(spark):
    sizes = {"xa": [10, 20, 1500], "xb": [1500, 1600, 1700], "xc": [9000, 9500]}
    rows = [(i, "x" * n, lang) for lang in sizes for i, n in enumerate(sizes[lang])]
    samples = language_id.sample_texts(spark.createDataFrame(rows, "doc_id long, text string, lang string"), per_language=4, max_bytes=1000)
    assert {lang: sorted(map(len, texts)) for lang, texts in samples.items()} == {"xa": [10, 20, 1500], "xb": [1500, 1600], "xc": [9000]}


def test_stray_labels_do_not_swell_the_language_samples(spark):
    rows = [(i, "x" * 100, lang) for i, lang in enumerate(["xa"] * 9 + ["xb"] * 8 + [f"stray{k}" for k in range(20)])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    samples = language_id.sample_texts(docs, languages=2, all_bytes=1000)
    assert {lang: len(texts) for lang, texts in samples.items()} == {"xa": 5, "xb": 5}
    assert len(language_id.sample_texts(docs)) == 22


def test_texts_in_no_labelled_language_are_dropped(spark, docs, rows):
    greek = spark.createDataFrame([(900, "Η γάτα κοιμάται στον ήλιο και τα παιδιά παίζουν στην αυλή.", None, None, None)], SCHEMA)
    kept = {r.doc_id for r in language_id.in_known_language(docs.union(greek)).collect()}
    assert 900 not in kept and kept >= {r[0] for r in rows if r[0] is not None and r[0] < 200}


def test_code_lengths_follow_the_definition():
    """Bits of one text from counts taken by hand, over every context length."""
    samples = {"p": [b"abab abba"], "q": [b"bcbc"]}
    model, text = language_id.train(samples), b"abcab"
    import numpy as np

    got = language_id.code_lengths(model, np.frombuffer(text, np.uint8), np.array([0, len(text)]))[0]
    for k, lang in enumerate(sorted(samples)):
        data = b"".join(b"   " + t for t in samples[lang]) + b" "
        follow = collections.defaultdict(collections.Counter)
        for n in range(4):
            for i in range(n, len(data)):
                follow[data[i - n : i]][data[i]] += 1
        bits, seen = 0.0, b"   " + text
        for i in range(3, len(seen)):
            for n in (3, 2, 1, 0):
                counts = follow.get(seen[i - n : i])
                if counts is None:
                    continue
                whole = sum(counts.values()) + len(counts)
                if seen[i] in counts:
                    bits -= np.log2(counts[seen[i]] / whole)
                    break
                bits -= np.log2(len(counts) / whole)
            else:
                bits += 8
        assert got[k] == pytest.approx(bits, rel=1e-5)


def test_benchmark_items_with_a_few_edits_are_found(spark, docs, rows, monkeypatch):
    draw = random.Random(5)
    items = [(i, _prose(draw, 30, "mnopqrst")) for i in range(6)] + [(90, None), (91, "short"), (92, "")]
    edited = items[1][1].replace("m", "k", 3).upper()
    leaky = [(900, "before " + items[0][1].replace(" ", " - ") + " after"), (901, "x " * 99 + edited), (902, items[2][1][:60] + " cut")]
    more = docs.select("doc_id", "text").union(spark.createDataFrame(leaky, "doc_id long, text string"))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: r.benchmark_items for r in decontamination.with_benchmark_items(more, benchmark).collect()}
    assert {k: v for k, v in got.items() if v} == {900: [0], 901: [1]}
    assert decontamination.without_benchmark(docs, benchmark).count() == len(rows)
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 400)
    in_blocks = decontamination.with_benchmark_items(more, benchmark).collect()
    assert {r.doc_id: r.benchmark_items for r in in_blocks} == got


def test_short_benchmark_items_are_found_word_for_word(spark):
    items = [(1, "What is  Zq?"), (2, "zq"), (3, "?!"), (4, None), (5, "a question of more than twenty characters")]
    texts = {10: "So: WHAT is zq -- tell me", 11: "what is zqx", 12: "what is", 13: "zq", 14: None, 15: "", 16: "?!", 17: "is what zq. What\nis\tzq"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    for part in (items, items[:4]):
        got = decontamination.with_benchmark_items(docs, spark.createDataFrame(part, "item_id long, text string")).collect()
        assert {r.doc_id: r.benchmark_items for r in got if r.benchmark_items} == {10: [1, 2], 13: [2], 17: [1, 2]}


def test_alignment_counts_edits():
    import numpy as np

    codes = lambda s: np.array([ord(c) for c in s])
    assert decontamination.edits_within(codes("abcdefgh"), codes("zzabXdefghzz"), 0, 5, 2) == 1
    assert decontamination.edits_within(codes("abcdefgh"), codes("zzabdeYfghzz"), 0, 5, 2) == 2
    assert decontamination.edits_within(codes("abcdefgh"), codes("zzazzzzfghzz"), 0, 5, 2) is None


def test_mix_follows_the_weights(spark):
    docs = spark.range(20000).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"), F.when(F.col("id") % 10 == 0, "small").otherwise("big").alias("source"), F.lit(9).alias("copy"))
    mixed = source_mixing.mix_sources(docs, {"small": 3, "big": 1}, size=10000)
    counts = dict(mixed.groupBy("source").count().collect())
    assert abs(counts["small"] - 7500) < 400 and abs(counts["big"] - 2500) < 250
    times = [r["count"] for r in mixed.where("source = 'small'").groupBy("doc_id").count().collect()]
    assert abs(sum(t * t for t in times) / 2000 - (3.75**2 + 3.75)) < 1.5  # the second moment of a Poisson draw
    assert mixed.collect() == source_mixing.mix_sources(docs, {"small": 3, "big": 1}, size=10000).collect()


def test_mix_at_high_rates_and_without_sources(spark, docs):
    few = spark.createDataFrame([(i, "t", None) for i in range(50)], "doc_id long, text string, source string")
    assert abs(source_mixing.mix_sources(few, size=50000).count() - 50000) < 1500
    assert source_mixing.mix_sources(few, {"x": 1.0}).count() == 0


def _counts(text):
    words = WORD.findall(text or "")
    seen = collections.Counter(zip(words, words[1:], words[2:], strict=False))
    twice = {i + k for i in range(len(words) - 2) if seen[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    base = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(twice))
    return (*base, len(words) < 50 or 100 * len(twice) > 50 * len(words))


def test_rule_counts_and_verdicts(docs, rows):
    got = quality_rules.judged(docs).collect()
    assert collections.Counter(tuple(r[k] for k in ("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")) for r in got) == collections.Counter((r[0], *_counts(r[1])) for r in rows)
    assert not any(r.kept and r.base_failed for r in got)


def test_windows_of_long_texts_are_told_apart_by_their_whole_hash(spark):
    """Hashes of the windows that start with these made-up words differ in their last 17 bits alone."""
    words = ["k11922521", "b", "c", "k27759067", "b", "c", *(f"w{i}" for i in range(70_000))]
    got = quality_rules.text_counts(spark.createDataFrame([(1, " ".join(words), None, None)], SCHEMA.removesuffix(", n_chars long"))).first()
    assert (got.n_words, got.n_repeat_words) == (len(words), 0)


def test_a_text_unlike_its_source_is_dropped(spark):
    draw = random.Random(2)
    usual = [(i, _prose(draw, 80, "abcdefghij"), "xa", "s") for i in range(300)]
    junk = [(999, "".join(f"{w}&&& " for w in WORD.findall(_prose(draw, 80, "abcdefghij"))), "xa", "s")]
    got = quality_rules.judged(spark.createDataFrame(usual + junk, "doc_id long, text string, lang string, source string"))
    assert [r.doc_id for r in got.where("not kept").collect()] == [999]


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up texts: poor ones shout, and toxic ones hold the invented insult 'zogwart'."""
    draw = random.Random(6)
    texts, labels = [], []
    for i in range(800):
        text, poor, toxic = _prose(draw, draw.randint(5, 60), "abcdefghij"), i % 4 == 0, i % 5 == 0
        words = text.upper().split() if poor else text.split()
        texts.append((i, " ".join(words[:3] + ["zogwart" + draw.choice(["", "s", "ly"])] * toxic + words[3:])))
        labels.append((i, int(not poor), int(toxic)))
    odd = [(1000, None), (1001, ""), (1001, "")]
    return spark.createDataFrame(texts + odd, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_quality_is_learned(labelled):
    docs, labels = labelled
    got = quality_ranking.ranked(docs, labels.where("doc_id < 600")).collect()
    known = [r for r in got if 600 <= r.doc_id < 1000]
    assert len(got) == 803 and all(0 <= r.score <= 1 for r in got)
    assert sum((r.score >= quality_ranking.GOOD_FROM) == bool(r.doc_id % 4) for r in known) > 0.95 * len(known)


def test_quality_line_keeps_the_balance_of_all_labels(labelled, monkeypatch):
    """A sample with as many poor texts as good ones must not move the line to the middle."""
    docs, labels = labelled
    monkeypatch.setattr(quality_ranking, "labelled_sample", functools.partial(quality_ranking.labelled_sample, per_class=100))
    known = [r for r in quality_ranking.ranked(docs, labels.where("doc_id < 600")).collect() if 600 <= r.doc_id < 1000]
    assert sum((r.score >= quality_ranking.GOOD_FROM) == bool(r.doc_id % 4) for r in known) > 0.95 * len(known)


def test_quality_line_does_not_follow_the_share_of_poor_labels(spark):
    """Made-up texts of which a tenth shout, with labels that are half poor."""
    draw = random.Random(8)
    texts = [(i, _prose(draw, 30, "abcdefghij")) for i in range(2000)]
    docs = spark.createDataFrame([(i, t if i % 10 else t.upper()) for i, t in texts], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 10 > 0)) for i in range(2000) if i % 10 in (0, 3)], "doc_id long, quality int")
    got = quality_ranking.ranked(docs, labels).collect()
    assert sum((r.score >= quality_ranking.GOOD_FROM) == bool(r.doc_id % 10) for r in got) > 0.95 * len(got)


def test_long_labelled_texts_teach_too(labelled):
    docs, labels = labelled
    sample = functools.partial(quality_ranking.labelled_sample, docs.withColumn("label", F.lit("clash")), labels, "quality")
    texts, good = sample(max_bytes=1)
    assert len(texts) == 800 and good.sum() == 600
    texts, good = sample(max_bytes=1, total_bytes=20_000)
    assert 0 < good.sum() < 200 and len(good) > good.sum() and sum(len(t.as_py()) for t in texts) <= 20_000
    texts, good = sample(max_bytes=1, total_bytes=0)
    assert sorted(good) == [False, True]


def test_toxicity_is_learned(labelled):
    docs, labels = labelled
    languages = language_id.train({})
    got = toxicity.toxicity_scores(docs, labels.where("doc_id < 600"), languages).collect()
    known = [r for r in got if 600 <= r.doc_id < 1000]
    assert len(got) == 803 and all(0 <= r.score <= 1 for r in got)
    assert sum((r.score >= 0.5) == (r.doc_id % 5 == 0) for r in known) > 0.95 * len(known)


def test_empty_tables(spark, none):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    nothing = language_id.train({})
    results = [
        substring_dedup.remove_repeats(none), simhash_duplicates.near_duplicate_groups(none), simhash_duplicates.one_per_group(none), language_id.in_known_language(none),
        decontamination.without_benchmark(none, spark.createDataFrame([], "item_id long, text string")), source_mixing.mix_sources(none), quality_rules.judged(none),
        quality_ranking.ranked(none, labels), toxicity.toxicity_scores(none, labels, nothing),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_pipeline_stages(spark, docs, none, scratch):
    spark.createDataFrame([(1, "nothing of the kind is in the corpus")], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    for table in (docs, none):
        kept = table
        for _, stage in corpus_pipeline.STAGES[:-1]:
            kept = stage(spark, kept, scratch)
            assert kept.columns == table.columns
    docs.write.parquet(f"{scratch}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch).columns == [*docs.columns, "copy"]


def test_stages_keep_columns_that_share_names_with_their_own(spark, docs, scratch):
    benchmark = spark.createDataFrame([(1, "nothing of the kind is in the corpus")], "item_id long, text string")
    benchmark.write.parquet(f"{scratch}/benchmark.parquet")
    names = ["first", "score", "lang_pred", "n_words", "n_removed", "kept_text", "kept_sha256", "benchmark_items", "label", "row", "others", "id", "hash", "a.b"]
    kept = docs.select("*", *[F.concat(F.lit(f"{n} of "), F.coalesce("doc_id", F.lit(0))).alias(n) for n in names])
    for _, stage in corpus_pipeline.STAGES:
        before, kept = kept, stage(spark, kept, scratch)
        assert kept.columns[: len(before.columns)] == before.columns
        rows = kept.collect()
        assert rows and all(r[n] == f"{n} of {r.doc_id or 0}" for r in rows for n in names)

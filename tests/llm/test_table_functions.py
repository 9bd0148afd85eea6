"""The functions that apply each operator to a folder of tables, on small made-up tables."""

import random
import zlib

import pytest

from donata.llm import (
    decontamination,
    filter_audit,
    language_id,
    line_dedup,
    page_text,
    quality_ranking,
    quality_rules,
    simhash_duplicates,
    source_mixing,
    substring_dedup,
    toxicity,
    web_archive,
    whitening,
)

# What each function returns, in order.
RESULTS = {
    substring_dedup.repeated_passages: "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string",
    language_id.document_languages: "doc_id bigint, held_out boolean, lang_pred string, score double",
    web_archive.archived_pages: "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint",
    toxicity.document_toxicity: "doc_id bigint, held_out boolean, score double, predicted int",
    quality_rules.document_verdicts: "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, base_failed boolean, kept boolean",
    simhash_duplicates.simhash_groups: "doc_id bigint, fingerprint string, component_id bigint",
    decontamination.benchmark_leaks: "doc_id bigint, benchmark_items array<bigint>",
    quality_ranking.document_quality: "doc_id bigint, held_out boolean, score double, predicted int",
    page_text.page_texts: "page_id bigint, url string, text string, n_chars bigint",
    filter_audit.filter_interactions: "part string, filter_order string, step int, kept bigint, removed bigint, redundant bigint, unique_fails bigint, good_lost bigint, toxic_lost bigint, shapley bigint",
    whitening.whitened_embeddings: "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double",
    line_dedup.shared_lines: "doc_id bigint, n_lines bigint, n_dropped bigint, kept_sha256 string",
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    draw, folder = random.Random(7), str(tmp_path_factory.mktemp("tables"))
    text = lambda: " ".join("".join(draw.choices("abcdefgh", k=draw.randint(2, 7))) for _ in range(80))
    docs = [(i, text(), "xa", f"s{i % 2}", 0) for i in range(40)]
    docs += [(40, docs[3][1], "xa", "s0", 0), (41, None, None, None, None), (42, "", "xa", "s0", 0)]
    made = {
        "documents": (docs, "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": ([(i, i % 2, i % 3 // 2) for i in range(30)], "doc_id long, quality int, toxic int"),
        "benchmark": ([(1, docs[5][1][50:200])], "item_id long, text string"),
        "pages": ([(i, f"http://e.example/{i}", f"<p>{docs[i % 9][1]}.</p>") for i in range(12)], "page_id long, url string, html string"),
        "embeddings": ([(i, [draw.gauss(0, 1) for _ in range(6)]) for i in range(30)], "vec_id long, embedding array<float>"),
    }
    for name, (rows, schema) in made.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("function", RESULTS, ids=lambda f: f.__name__)
def test_columns_and_rows(spark, tables, function):
    got = function(spark, tables)
    assert ", ".join(f"{n} {t}" for n, t in got.dtypes) == RESULTS[function]
    rows = got.collect()
    if got.columns[0] == "doc_id" and function is not decontamination.benchmark_leaks:
        assert sorted(r.doc_id for r in rows) == list(range(43))
    for r in rows:
        if "held_out" in got.columns:
            assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and 0 <= r.score <= 1
        if "predicted" in got.columns:
            assert r.predicted == int(r.score >= (0.3 if function is quality_ranking.document_quality else 0.5))
    if function is simhash_duplicates.simhash_groups:
        by_id = {r.doc_id: r for r in rows}
        assert by_id[40].fingerprint == by_id[3].fingerprint and by_id[40].component_id == 3
        assert by_id[41].fingerprint == "0" * 16 and by_id[42].component_id == 41
    if function is decontamination.benchmark_leaks:
        assert [tuple(r) for r in rows] == [(5, [1])]
    if function is whitening.whitened_embeddings:
        assert len(rows) == 30 * 6 and {r.component for r in rows} == set(range(1, 7))


def test_mix_keeps_the_columns(spark, tables):
    assert source_mixing.mixed_documents(spark, tables).columns == ["doc_id", "text", "lang", "source", "n_chars", "copy"]

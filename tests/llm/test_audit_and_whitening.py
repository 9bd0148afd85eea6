"""Shared lines, filter overlaps and whitening against plain Python versions, on rows that the tests make up."""

import collections
import itertools
import math
import random
import re

import numpy as np
import pytest

from donata.llm import filter_audit, line_dedup, whitening

SPACE = " \t\n\x0b\f\r"


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


@pytest.fixture(scope="module")
def rows():
    """Texts of shared and own lines, with ties, nulls, repeated rows, a huge group of copies and a long text."""
    draw = random.Random(5)
    menu = [f"shared line number {k} of every ÉTUDE" for k in range(6)]
    out = []
    for i in range(80):
        lines = [draw.choice(menu) if draw.random() < 0.4 else " ".join(draw.choices(["apple", "Pear", "plum", "X#", "é"], k=draw.randint(0, 60))) for _ in range(draw.randint(1, 9))]
        out.append((i, "\n".join(draw.choice([x, x.upper() if "É" in x else x, f" \t{x}\r"]) for x in lines), draw.choice(["en", "fr", None, ""])))
    odd = [None, "", "\n", "\n\n", menu[0], menu[0].replace("É", "é"), "short", "19 characters long.", "20 characters long..", "20 CHARACTERS long..", "20 Characters long.."]
    out += [(100 + k, t, "en") for k, t in enumerate(odd)]
    out += [(200 + k, "copied text\nwith a line that many have", "fr") for k in range(60)]
    out += [(300, "own line of a long text \n" * 3000 + menu[1], "en"), out[3], out[3], (None, menu[2], "en"), (None, menu[2], "en")]
    return out


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(5).cache()


def _without_shared(rows, min_chars, min_docs):
    holders = collections.defaultdict(set)
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(line.strip(SPACE)) >= min_chars:
                holders[_lower(line.strip(SPACE))].add(doc_id)
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        held = [holders.get(_lower(x.strip(SPACE)), {doc_id}) for x in lines]
        kept = [x for x, h in zip(lines, held, strict=True) if doc_id is None or len(h) < min_docs or doc_id == max(h)]
        yield doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)


@pytest.mark.parametrize(("min_chars", "min_docs", "hot"), [(20, 3, 1e-4), (20, 3, 1.0), (1, 2, 0.01)])
def test_shared_lines_stay_in_one_document(docs, rows, monkeypatch, min_chars, min_docs, hot):
    monkeypatch.setattr(line_dedup, "HOT_SHARE", hot)
    got = line_dedup.drop_shared_lines(docs, min_chars, min_docs).collect()
    assert collections.Counter((r.doc_id, r.n_lines, r.n_dropped, r.kept_text) for r in got) == collections.Counter(_without_shared(rows, min_chars, min_docs))


def test_shared_lines_keep_other_columns(docs):
    given = docs.selectExpr("doc_id", "text", "1 as place", "2 as hash", "3 as keeper", "4 as lines", "5 as n_lines", "6 as `a.b`")
    got = line_dedup.drop_shared_lines(given)
    assert got.columns == ["doc_id", "text", "place", "hash", "keeper", "lines", "a.b", "n_lines", "n_dropped", "kept_text"]
    assert {r[2:7] for r in got.collect()} == {(1, 2, 3, 4, 6)}


def _failed(text, earlier):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    rules = [len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), re.search(r"[#$%&*|]", text), earlier]
    return {f for f, fails in zip("ABCDE", rules, strict=True) if fails}


@pytest.mark.parametrize("share", [1e-3, 0.1])
def test_filter_effects_equal_running_every_order(spark, docs, rows, monkeypatch, share):
    monkeypatch.setattr(filter_audit, "PART_SHARE", share)
    labels = [(i, i % 3 % 2, None if i % 5 else 1) for i in range(0, 320, 2)] + [(4, 1, 0), (None, 1, 1)]
    good, toxic = {i for i, q, _ in labels if q == 1}, {i for i, _, t in labels if t == 1}
    texts = [(i, x or "", lang or "") for i, x, lang in rows]
    first = {}
    for i, x, _ in texts:
        first[x] = min((j for j in (i, first.get(x)) if j is not None), default=None)
    failed = [(lang, i, _failed(x, i is not None and first[x] < i)) for i, x, lang in texts]
    expected, shapley = {}, collections.Counter()
    for order in itertools.permutations("ABCDE"):
        for lang in {t[2] for t in texts}:
            left = [(i, f) for part, i, f in failed if part == lang]
            everyone = left
            for step, name in enumerate(order, 1):
                out, left = [x for x in left if name in x[1]], [x for x in left if name not in x[1]]
                failing = [x for x in everyone if name in x[1]]
                alone = sum(f == {name} for _, f in failing)
                expected[lang, "".join(order), step] = (len(left), len(out), len(failing) - len(out), alone, sum(i in good for i, _ in out if i is not None), sum(i in toxic for i, _ in out if i is not None))
                shapley[lang, name] += len(out)
    got = filter_audit.filter_effects(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in got} == {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in expected.items()}
    assert len(got) == len(expected)


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.where("false")
    assert line_dedup.drop_shared_lines(none).isEmpty()
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.filter_effects(none, labels).isEmpty()
    out, model = whitening.whiten(spark.createDataFrame([(1, None), (2, [])], "vec_id long, embedding array<float>"))
    assert out.isEmpty() and model is None and out.columns == ["vec_id", "embedding", "whitened", "deviation"]


@pytest.mark.parametrize(("size", "rank"), [(3, 3), (40, 40), (150, 150), (60, 7)])
def test_eigenpairs_equal_a_dense_solver(size, rank):
    draw = np.random.default_rng(size)
    values = draw.standard_normal((900, rank)) @ draw.standard_normal((rank, size))
    matrix = values.T @ values / 900
    found, vectors = whitening.leading_eigenpairs(lambda b: matrix @ b, size, 16)
    exact, known = np.linalg.eigh(matrix)
    assert np.allclose(found, exact[::-1][:16], atol=1e-12 * exact[-1])
    held = min(rank, 16)
    assert np.allclose(np.abs((vectors * known[:, ::-1][:, : len(found)]).sum(axis=0))[:held], 1, atol=1e-10)


@pytest.mark.parametrize("direct", [256, 0])
def test_whitened_vectors(spark, monkeypatch, direct):
    monkeypatch.setattr(whitening, "DIRECT_SUMS", direct)
    draw = np.random.default_rng(2)
    vectors = [(k, v.tolist()) for k, v in enumerate(draw.standard_normal((300, 5)) * [3, 2, 2, 1, 0])]
    odd = [None, [], [1.0, 2.0], [None] * 5, [math.nan] * 5, [math.inf, 0, 0, 0, 0], [1e30] * 5, [9e5, 0, 0, 0, 0], *[vectors[3][1]] * 90]
    table = vectors + [(1000 + k, v if v is None else [None if c is None else float(c) for c in v]) for k, v in enumerate(odd)]
    out, model = whitening.whiten(spark.createDataFrame(table, "vec_id long, embedding array<double>").repartition(6))
    used = {k: [math.floor(64 * c) + 1_000_000 for c in v] for k, v in table if k < 1000 or k >= 1007}
    fit = np.array(sorted(set(map(tuple, used.values()))), object)
    n, sums = len(fit), fit.sum(axis=0)
    assert (model.n, model.sums) == (n, list(sums))
    assert model.components.shape == (5, 4)  # the last entry never varies
    got = {r.vec_id: r for r in out.collect()}
    assert got.keys() == used.keys()
    for k, x in used.items():
        exact = sum((n * c - s) ** 2 for c, s in zip(x, sums, strict=True))
        assert got[k].deviation == (exact if exact < 2**63 else None)
    # One far outlier spreads the variances over ten orders of magnitude, of which a double holds sixteen.
    white = np.array([got[next(k for k, x in used.items() if tuple(x) == tuple(f))].whitened for f in fit])
    assert np.abs(white.mean(axis=0)).max() < 1e-9
    assert np.abs(white.T @ white / n - np.eye(4)).max() < 1e-6 and model.identity_error < 1e-6
    centred = (fit * n - sums).astype(float) / n
    assert np.allclose(np.sort(np.linalg.eigvalsh(centred.T @ centred / n))[::-1][:4], model.variances, rtol=1e-6)


def test_equal_vectors_have_no_components(spark):
    out, model = whitening.whiten(spark.createDataFrame([(k, [0.5, 1.0]) for k in range(3)], "vec_id long, embedding array<float>"))
    assert [(list(r.whitened), r.deviation) for r in out.collect()] == [([], 0)] * 3 and model.n == 1

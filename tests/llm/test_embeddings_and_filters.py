"""Whitening, nearest neighbours and the filter audit against brute force, on small tables with odd rows."""

import random
import re
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cantera.llm.filter_audit import audit_filters
from cantera.llm.nearest import fit_forest, nearest
from cantera.llm.whitening import pivoted_cholesky, rotate_apart, whiten

SCHEMA = "vec_id long, embedding array<float>, id long, x int, n int"


def odd_vectors(count: int = 300, size: int = 6) -> list:
    draw = np.random.default_rng(3)
    vectors = draw.normal(size=(count, size)) * np.arange(1, size + 1) + 2
    vectors[40:80] = vectors[40]
    bad = [None, [], [None] * size, [float("nan")] * size, [1.0, float("inf")] + [0.0] * (size - 2), [1.0], [0.0] * size]
    rows = [v.astype(np.float32).tolist() for v in vectors] + bad
    return [(i, v, 1, 2, 3) for i, v in enumerate(rows)]


def whole(rows: list, zero: bool) -> dict:
    size = len(rows[0][1])
    return {r[0]: np.array(r[1], np.float32).astype(float) for r in rows if r[1] is not None and len(r[1]) == size
            and all(c is not None and np.isfinite(c) for c in r[1]) and (zero or any(r[1]))}


def test_rotated_factor_gives_eigenvalues():
    draw = np.random.default_rng(1)
    for size, rank in ((1, 1), (7, 7), (12, 5)):
        half = draw.normal(size=(size, rank)) * 10.0 ** draw.integers(-2, 3, rank)
        axes = rotate_apart(pivoted_cholesky(half @ half.T))
        assert np.allclose((axes ** 2).sum(0)[:rank], np.linalg.eigvalsh(half @ half.T)[::-1][:rank], rtol=1e-8)
        assert np.allclose(axes @ axes.T, half @ half.T)


def test_whitened_vectors_equal_numpy(spark):
    rows = odd_vectors()
    found = whiten(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    steps = {i: np.floor(256 * v) for i, v in whole(rows, zero=True).items()}
    fit = np.unique(np.vstack(list(steps.values())), axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert len(found) == 4 * len(steps) and {r.vec_id for r in found} == set(steps)
    for r in found:
        axis, value = axes[:, -r.component], values[-r.component]
        assert abs(abs((steps[r.vec_id] - fit.mean(0)) @ axis / np.sqrt(value)) - abs(r.whitened)) < 1e-8
        assert r.n == len(fit) and abs(r.explained - value / values.sum()) < 1e-9 and r.identity_error < 1e-9
        assert r.deviation == sum((len(fit) * int(a) - int(b)) ** 2 for a, b in zip(steps[r.vec_id], fit.sum(0)))


def test_vectors_without_variance_give_no_components(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0], 0, 0, 0), (2, [1.0, 2.0], 0, 0, 0)], SCHEMA)
    assert whiten(same).count() == 0 == whiten(same.limit(0)).count()
    line = spark.createDataFrame([(1, [1.0, 2.0], 0, 0, 0), (2, [3.0, 2.0], 0, 0, 0)], SCHEMA)
    assert sorted((r.vec_id, r.component, abs(round(r.whitened, 9))) for r in whiten(line).collect()) == [(1, 1, 1.0), (2, 1, 1.0)]


@pytest.mark.parametrize("k", [1, 20, 1000])
def test_nearest_equal_brute_force(spark, k):
    rows = odd_vectors() + odd_vectors()[:3]
    found = nearest(spark.createDataFrame(rows, SCHEMA).repartition(5), F.col("vec_id") % 20 == 0, k=k, recall=1.0).collect()
    vectors, hits, wanted = whole(rows, zero=False), 0, 0
    for query in (i for i in vectors if i % 20 == 0):
        true = sorted((-float(vectors[query] @ v), i) for i, v in vectors.items() if i != query)[:k]
        own = sorted((r for r in found if r.query_id == query), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(1, len(own) + 1))
        assert all(abs(r.score - vectors[query] @ vectors[r.vec_id]) < 1e-9 for r in own)
        assert [(-r.score, r.vec_id) for r in own] == sorted((-r.score, r.vec_id) for r in own)
        hits, wanted = hits + len({i for _, i in true} & {r.vec_id for r in own}), wanted + len(true)
    assert hits >= 0.95 * wanted
    assert nearest(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0


def test_leaves_are_opened_nearest_first():
    sample = np.random.default_rng(2).normal(size=(2000, 8)).astype(np.float32)
    forest = fit_forest(sample, float(np.linalg.norm(sample, axis=1).max()), 10, 0.9, leaf_rows=50)
    margins = forest.margins(forest.lifted(sample[:1], query=False))
    total = forest.offsets.shape[0] * (forest.offsets.shape[1] + 1)
    assert sorted(forest.search(margins[0], total)) == list(range(total))
    assert set(forest.search(margins[0], 4)) == set(forest.leaves(sample[:1])[0])


def odd_documents() -> list:
    draw = random.Random(4)
    texts = [None, "", " \n", "a b", "A B $5", "A B $5", "word " * 300]
    texts += [" ".join(draw.choice(["ab", "Cd", "e|f", str(draw.randint(0, 999))]) for _ in range(draw.choice([50, 199, 200, 400]))) for _ in range(30)]
    texts += texts[5:15] + [" ".join(str(i) for i in range(250))] * 3
    return [(i, t, draw.choice(["en", "de", None, ""]), "w", 1) for i, t in enumerate(texts)]


def test_filter_steps_equal_brute_force(spark):
    rows = odd_documents()
    labels = [(i, i % 2, int(i % 5 == 0)) for i in range(0, 50, 3)] + [(3, None, None), (None, 1, 1)]
    found = {tuple(r)[:3]: tuple(r)[3:] for r in audit_filters(
        spark.createDataFrame(rows, "doc_id long, text string, lang string, words string, cell int").repartition(3),
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()}
    good, toxic = {i for i, q, _ in labels if q == 1}, {i for i, _, t in labels if t == 1}
    first, facts = {}, []
    for i, text, lang, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
                 "D": bool(re.search("[#$%&*|]", text)), "E": first.setdefault(text, i) < i}
        facts.append((lang or "", fails, i in good, i in toxic))
    expected = {}
    for part in {f[0] for f in facts}:
        own, steps, removed = [f for f in facts if f[0] == part], {}, dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = own
            for step, letter in enumerate(order, 1):
                gone, left = [f for f in left if f[1][letter]], [f for f in left if not f[1][letter]]
                removed[letter] += len(gone)
                failing = [f for f in own if f[1][letter]]
                steps[part, "".join(order), step] = (len(left), len(gone), len(failing) - len(gone), sum(sum(f[1].values()) == 1 for f in failing),
                                                     sum(f[2] for f in gone), sum(f[3] for f in gone))
        expected |= {key: (*counts, removed[key[1][key[2] - 1]]) for key, counts in steps.items()}
    assert found == expected

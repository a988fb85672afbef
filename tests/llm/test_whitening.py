from fractions import Fraction

import numpy as np
import pytest

from orderflux.llm.common import read_table
from orderflux.llm.whitening import correct_eigenvectors, embedding_components, whiten
from tests.helpers import data_dir

SCHEMA = "vec_id bigint, embedding array<float>, n string, place string, white int"


def table(spark, vectors):
    """Rows with columns named like the ones the operator adds or uses."""
    return spark.createDataFrame([(i, v, "x", "y", 3) for i, v in enumerate(vectors)], SCHEMA).repartition(3)


def check(rows, vectors, components=16):
    """Compare with a plain computation over the usable vectors."""
    usable = {i: [int(np.floor(64 * float(np.float32(c)))) + 1_000_000 for c in v] for i, v in vectors.items()
              if v is not None and all(c is not None and np.isfinite(c) for c in v)}
    fitted = sorted({tuple(x) for x in usable.values()})
    n, sums = len(fitted), [sum(column) for column in zip(*fitted)]
    centred = np.array([[float(Fraction(n * a - s, n)) for a, s in zip(x, sums)] for x in fitted])
    covariance = centred.T @ centred / n
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1], axes[:, ::-1]
    kept = min(components, int((values > values[0] * 1e-13).sum()))
    got = {}
    for r in rows:
        assert r["n"] == n and r["identity_error"] < 1e-9
        assert r["deviation"] == sum((n * a - s) ** 2 for a, s in zip(usable[r["vec_id"]], sums))
        assert abs(r["explained"] - values[r["component"] - 1] / values.sum()) < 1e-9
        got[r["vec_id"], r["component"]] = r["whitened"]
    assert set(got) == {(i, c + 1) for i in usable for c in range(kept)}
    ids = sorted(usable)
    for c in range(kept):
        want = np.array([[float(Fraction(n * a - s, n)) for a, s in zip(usable[i], sums)] for i in ids]) @ axes[:, c] / np.sqrt(values[c])
        found = np.array([got[i, c + 1] for i in ids])
        gap = min(abs(values[c] - values[k]) for k in range(len(values)) if k != c)
        if gap > 1e-6 * values[0]:  # else the axes may be turned within their plane
            assert np.abs(found - want * np.sign(found @ want)).max() < 1e-6


def test_corrects_single_precision_to_double():
    r = np.random.default_rng(3)
    for values in (np.linspace(1, 2, 40), [5] * 10 + [5 - 1e-9] * 10 + [1] * 15 + [1e-7, 1e-8, 0, 0, 0], [3.0] * 40):
        q = np.linalg.qr(r.normal(size=(40, 40)))[0]
        a = q * values @ q.T
        a = (a + a.T) / 2
        found, x = correct_eigenvectors(a, np.linalg.eigh(a.astype(np.float32))[1])
        assert np.abs(x.T @ x - np.eye(40)).max() < 1e-15 * 10
        assert np.abs(found - np.sort(values)[::-1]).max() < 1e-14
        assert np.abs(a @ x - x * found).max() < 1e-14


def test_odd_rows(spark):
    r = np.random.default_rng(1)
    vectors = [v.tolist() for v in r.normal(size=(80, 5)).astype(np.float32)]
    vectors += [None, [1.0, None, 1.0, 1.0, 1.0], [1.0, float("nan"), 1.0, 1.0, 1.0], [float("inf")] * 5, vectors[3], vectors[3], vectors[4]]
    got = whiten(table(spark, vectors), components=3)
    assert got.columns == ["vec_id", "embedding", "place", "white", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    check(got.collect(), dict(enumerate(vectors)), 3)
    # other lengths than most, and entries beyond what doubles hold exactly, are left out
    more = whiten(table(spark, [*vectors, [1.0] * 4, [], [1e30] * 5]), components=3)
    assert {x["vec_id"] for x in more.collect()} == {x["vec_id"] for x in got.collect()}


def test_flat_directions_have_no_component(spark):
    r = np.random.default_rng(2)
    vectors = [[a, 2.0, -a, b, b] for a, b in r.integers(-5, 5, (30, 2)).astype(float).tolist()]
    rows = whiten(table(spark, vectors)).collect()
    assert {x["component"] for x in rows} == {1, 2}
    check(rows, dict(enumerate(vectors)))


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]] * 4, [[]]])
def test_nothing_to_whiten(spark, vectors):
    assert whiten(table(spark, vectors)).collect() == []


def test_report_on_tables(spark):
    folder = data_dir("sf0.001")
    vectors = {r["vec_id"]: r["embedding"] for r in read_table(spark, folder, "embeddings").collect()}
    check(embedding_components(spark, folder).collect(), vectors)

from __future__ import annotations

import math

import numpy as np
import pytest

from ticklake.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, label string, x string"


def table(spark, rows):
    return spark.createDataFrame([(i, v, None, "extra") for i, v in rows], SCHEMA)


def check(rows, found, components=4):
    """Compare with a plain computation on all rows at once."""
    usable = [(i, [math.floor(float(np.float32(c)) * 256) for c in v]) for i, v in rows
              if v and all(c is not None and math.isfinite(c) for c in v)]
    fit = np.array(sorted({tuple(x) for _, x in usable}), object)
    n, sums = len(fit), fit.sum(axis=0)
    centred = (fit - sums / n).astype(float)
    spread = centred.T @ centred / n
    values, axes = np.linalg.eigh(spread)
    values, axes = values[::-1], axes[:, ::-1]
    by_component = {}
    for r in found:
        assert r.n == n and r.identity_error <= 1e-4
        assert r.explained == pytest.approx(values[r.component - 1] / np.trace(spread), rel=1e-9)
        by_component.setdefault(r.component, []).append(r)
    assert sorted(by_component) == list(range(1, components + 1))
    for component, part in by_component.items():
        wanted = sorted((i, int(((n * np.array(x, object) - sums) ** 2).sum()),
                         float((np.array(x, float) - (sums / n).astype(float)) @ axes[:, component - 1] / math.sqrt(values[component - 1])))
                        for i, x in usable)
        part = sorted((r.vec_id, int(r.deviation), r.whitened) for r in part)
        assert [p[:2] for p in part] == [w[:2] for w in wanted]
        sign = 1 if np.dot([p[2] for p in part], [w[2] for w in wanted]) > 0 else -1
        assert np.allclose([sign * p[2] for p in part], [w[2] for w in wanted], atol=1e-7)


def test_equals_a_plain_computation_on_odd_rows(spark):
    random = np.random.default_rng(5)
    rows = [(i, (random.normal(size=6) * [9, 5, 3, 2, 1, 1] + 40).tolist()) for i in range(300)]
    rows += [(1000 + i, rows[0][1]) for i in range(400)]  # many copies of one vector count once
    rows += [(2000, None), (2001, []), (2002, [1.0, None] + [1.0] * 4), (2003, [math.nan] * 6), (2004, [math.inf] + [0.0] * 5), (7, rows[7][1])]
    found = whiten(table(spark, rows)).collect()
    check(rows, found)
    assert len(found) == 4 * 701


def test_large_entries_stay_exact(spark):
    random = np.random.default_rng(6)
    rows = [(i, np.float32(random.normal(size=4) * [8e7, 4e7, 2e7, 1e7] + 1e8).tolist()) for i in range(50)]
    check(rows, whiten(table(spark, rows)).collect())


def test_directions_without_variance_are_left_out(spark):
    rows = [(i, [float(i), 2.0 * i, 1.0]) for i in range(10)]
    check(rows, whiten(table(spark, rows)).collect(), components=1)
    assert whiten(table(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])])).collect() == []
    assert whiten(table(spark, [(1, None)])).collect() == []
    assert whiten(table(spark, [])).collect() == []


def test_vectors_of_another_length_are_left_out(spark):
    rows = [(i, [float(i % 7), float(i % 5)]) for i in range(20)]
    found = whiten(table(spark, rows + [(99, [1.0, 2.0, 3.0])])).collect()
    check(rows, found, components=2)


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_whole_tables(spark, tables_root, name):
    embeddings = spark.read.parquet(f"{tables_root}/{name}/embeddings.parquet")
    check([tuple(r) for r in embeddings.select("vec_id", "embedding").collect()], whiten(embeddings).collect())

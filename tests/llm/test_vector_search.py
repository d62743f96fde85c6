"""Vector search against comparing all pairs, on made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from aqflow.llm import vector_search

SCHEMA = "vec_id bigint, embedding array<float>, part string, vector string"


def frame(spark, rows):
    return spark.createDataFrame([(i, v, "x", None) for i, v in rows], SCHEMA).repartition(4)


def answers(found):
    got = {}
    for row in sorted(found.collect(), key=lambda r: (r.query_id, r["rank"])):
        got.setdefault(row.query_id, []).append((row.vec_id, row.score))
        assert row["rank"] == len(got[row.query_id])
    return got


def all_pairs(rows, every, k=5):
    """Exact answers; rows that repeat an id count once, as near as the nearest."""
    ids = np.array([i for i, _ in rows])
    units = np.array([v for _, v in rows], np.float32).astype(float)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    exact = {}
    for at in np.flatnonzero(ids % every == 0):
        near = {}
        for other, score in zip(ids, (units[at] * units).sum(axis=1)):
            if other != ids[at]:
                near[other] = max(score, near.get(other, -2))
        exact[ids[at]] = sorted(near.items(), key=lambda p: (-p[1], p[0]))[:k]
    return exact


def test_recall_with_learned_parts(spark, monkeypatch):
    """Half the vectors stand alone, half lie in clusters; blocks are small, so parts are split."""
    monkeypatch.setattr(vector_search, "BLOCK", 100)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(4, 16))
    made = np.concatenate([rng.normal(size=(1500, 16)),
                           centres[rng.integers(4, size=1500)] + rng.normal(size=(1500, 16)) * 0.05])
    rows = list(enumerate(made.tolist()))
    got = answers(vector_search.nearest_vectors(frame(spark, rows), F.col("vec_id") % 20 == 0))
    exact = all_pairs(rows, 20)
    assert got.keys() == exact.keys() and all(len(found) == 5 for found in got.values())
    hits = sum(len({i for i, _ in got[q]} & {i for i, _ in exact[q]}) for q in exact)
    assert hits >= 0.9 * 5 * len(exact)


def test_ties_and_odd_vectors(spark):
    """One part only, so answers are exact: ties, repeated ids, fewer candidates than asked for."""
    good = [(0, [1.0, 0.0]), (7, [2.0, 0.1]), (3, [4.0, 0.2]), (5, [-1.0, 0.0]), (5, [0.0, 1.0]), (9, [0.3, 0.3])]
    odd = [(10, None), (20, [0.0, 0.0]), (30, [float("nan"), 1.0]), (40, [float("inf"), 1.0]), (50, [None, 1.0]),
           (60, []), (70, [1.0, 2.0, 3.0]), (None, [1.0, 1.0])]
    got = answers(vector_search.nearest_vectors(frame(spark, good + odd), F.col("vec_id") % 10 == 0))
    assert list(got) == [0]
    assert [i for i, _ in got[0]] == [3, 7, 9, 5]
    assert [s for _, s in got[0]] == pytest.approx([s for _, s in all_pairs(good, 10)[0]])


def test_empty_table(spark):
    assert vector_search.nearest_vectors(frame(spark, []), F.col("vec_id") % 10 == 0).count() == 0

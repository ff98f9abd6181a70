"""Exact residue products and hard negatives on made-up vectors against plain numpy."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from velotrace.llm import negatives

SCHEMA = "vec_id long, embedding array<float>, label int, vector string"


@pytest.mark.parametrize("dimensions, size", [(1, 10), (3, 30_000_000), (64, 500), (64, 30_000_000), (2_000, 900)])
def test_scores_are_exact(dimensions, size):
    rng = np.random.default_rng(dimensions)
    a, b = (rng.integers(-size, size + 1, (20, dimensions)) for _ in range(2))
    a[0], b[0], b[1] = size, size, -size
    assert (negatives.scores(negatives.Block(a), negatives.Block(b)) == a @ b.T).all()


def expected(rows, anchors, scale=256):
    ids, labels = (np.array([r[i] for r in rows]) for i in (0, 2))
    vectors = np.floor(scale * np.array([r[1] for r in rows], dtype=np.float32).astype(float)).astype(np.int64)
    out = set()
    for a in np.flatnonzero(np.isin(ids, anchors)):
        score = vectors @ vectors[a]
        order = np.lexsort((ids, -score))
        for p in [j for j in order if j != a and labels[j] == labels[a]][:5]:
            near = [j for j in order if labels[j] != labels[a] and 30 * score[p] <= 100 * score[j] <= 90 * score[p]]
            out |= {tuple(map(int, (ids[a], ids[p], k, ids[j], score[p], score[j]))) for k, j in enumerate(near[:10], 1)}
    return out


def test_hard_negatives_against_numpy(spark, monkeypatch):
    monkeypatch.setattr(negatives, "ANCHORS_A_BLOCK", 10)
    monkeypatch.setattr(negatives, "ROWS_A_BLOCK", 60)
    monkeypatch.setattr(negatives, "ROWS_AT_ONCE", 16)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(4, 8))
    rows = [(i, (centres[i % 3] + centres[i % 4] + rng.normal(size=8) * 0.3).tolist(), i % 4, "clash") for i in range(300)]
    rows += [(i, rows[5][1], i % 4, None) for i in range(300, 360)]  # one vector many times: ties
    rows += [(360, [0.0] * 8, 1, None)]
    odd = [(400, None, 1, None), (401, [1.0] * 7 + [None], 1, None), (402, [float("nan")] * 8, 1, None), (403, [float("inf")] * 8, 1, None),
           (404, [1.0] * 8, None, None), (405, [], 1, None), (406, [3e38] * 8, 1, None), (407, [1.0, 2.0], 1, None), (None, [1.0] * 8, 1, None)]
    quantised = negatives.quantised(spark.createDataFrame(rows + odd, SCHEMA))
    assert {r.vec_id for r in quantised.collect()} == {*range(361), 407}
    found = negatives.hard_negatives(spark, quantised, F.col("vec_id") % 9 == 0)
    got = [tuple(r) for r in found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score").collect()]
    assert len(got) == len(set(got)) and set(got) == expected(rows, list(range(0, 361, 9)))
    assert negatives.hard_negatives(spark, quantised.limit(0), F.lit(True)).count() == 0

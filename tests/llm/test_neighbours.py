"""Recall where some vectors lie in dense clusters and others do not."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from farebox.llm import neighbours


def test_recall_outside_dense_clusters(spark):
    rng = np.random.default_rng(3)
    spread, centres = rng.normal(size=(6000, 16)), rng.normal(size=(20, 16))
    dense = np.repeat(centres, 400, axis=0) + 0.1 * rng.normal(size=(8000, 16))
    x = np.vstack([spread, dense])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    mixed = rng.permutation(len(x))
    x, loose = x[mixed], mixed < 6000
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id bigint, embedding array<double>")
    got = neighbours.nearest_neighbours(table, F.col("vec_id") % 50 == 0).toPandas()
    hit = {}
    for q in range(0, 14000, 50):
        score = x @ x[q]
        score[q] = -np.inf
        hit[q] = len(set(np.argsort(-score)[:20]) & set(got.loc[got["query_id"] == q, "vec_id"])) / 20
    outside, inside = (np.mean([h for q, h in hit.items() if loose[q] == o]) for o in (True, False))
    assert outside >= 0.9 and inside >= 0.9, (outside, inside)

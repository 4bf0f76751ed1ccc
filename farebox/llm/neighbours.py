"""Nearest neighbours by inner product: multiprobe hashing with exact reranking."""

from __future__ import annotations

from collections.abc import Iterator
from math import erf, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.tables import kept, learning_sample

NEAREST = 20
TABLES, PROJECTIONS = 2, 3
# Share of true neighbours that the buckets visited in one table should hold.
# Two tables at 0.8 miss one neighbour in 25 by this estimate.
SUCCESS = 0.8
SAMPLE_ROWS = 4000
# Vectors of a bucket that one task compares at a time.
PART_ROWS = 50_000
_EDGES = np.array([-1.1, 0.0, 1.1])
_normal = np.vectorize(lambda z: 0.5 * (1 + erf(z / sqrt(2))), otypes=[float])


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, no null or non-finite component, not all zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~bad & F.exists(vector, lambda x: x != 0)


class Hashes:
    """Tables of p-stable hashes: each cuts a few Gaussian projections into four intervals.

    Vectors are scaled by the longest norm and lifted to the unit sphere by
    one more component, queries to length one; the largest inner products are
    then the smallest distances.
    """

    def __init__(self, dims: int, norm: float, seed: int = 11):
        rng = np.random.default_rng(seed)
        self.norm = norm
        self.axes = [np.linalg.qr(rng.normal(size=(dims + 1, min(PROJECTIONS, dims + 1))))[0] * sqrt(dims + 1) for _ in range(TABLES)]
        self.shift = rng.uniform(-0.3, 0.3, size=(TABLES, PROJECTIONS))

    def lift(self, vectors: np.ndarray, query: bool = False) -> np.ndarray:
        scale = np.linalg.norm(vectors, axis=1, keepdims=True) if query else self.norm
        scaled = vectors / scale
        rest = np.zeros((len(vectors), 1)) if query else np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1, keepdims=True)))
        return np.hstack([scaled, rest])

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """The bucket of each vector in each table."""
        lifted = self.lift(vectors)
        out = np.zeros((len(vectors), TABLES), dtype=np.int64)
        for t, axes in enumerate(self.axes):
            for i, place in enumerate((lifted @ axes).T):
                out[:, t] = 4 * out[:, t] + np.digitize(place, _EDGES + self.shift[t, i])
        return out

    def probes(self, queries: np.ndarray, near: np.ndarray) -> list[list[np.ndarray]]:
        """Per table and query: the buckets to visit, likeliest first, until ``SUCCESS`` is reached.

        ``near`` is the inner product, after lifting, of each query with its
        k-th neighbour; where it is not known (NaN), all buckets are visited.
        A neighbour at inner product r of a query at place p lies at r * p on
        average, with variance 1 - r**2, which gives each interval's chance.
        """
        success = np.where(np.isnan(near), np.inf, SUCCESS)
        near = np.clip(np.nan_to_num(near), 0.0, 0.999)[:, None]
        lifted, spread, out = self.lift(queries, query=True), np.sqrt(1 - near**2), []
        for t, axes in enumerate(self.axes):
            chance = np.ones((len(queries), 1))
            for i, place in enumerate((lifted @ axes).T):
                edges = np.concatenate([[-1e9], _EDGES + self.shift[t, i], [1e9]])
                each = np.diff(_normal((edges - near * place[:, None]) / spread), axis=1)
                chance = (chance[:, :, None] * each[:, None, :]).reshape(len(queries), -1)
            order = np.argsort(-chance, axis=1, kind="stable")
            ranked = np.take_along_axis(chance, order, axis=1)
            reached = np.cumsum(ranked, axis=1) - ranked
            out.append([o[r < s] for o, r, s in zip(order, reached, success)])
        return out


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.array(vectors.tolist(), dtype=np.float64)


def best(queries: pd.DataFrame, rows: pd.DataFrame, nearest: int) -> pd.DataFrame:
    """Each query's ``nearest`` rows of one bucket, scored exactly; equal vectors always score the same."""
    out = []
    if len(queries) and len(rows):
        have, ids, own = _matrix(rows["vector"]), rows["id"].to_numpy(), rows["row"].to_numpy()
        for lo in range(0, len(queries), 256):
            ask, asker = _matrix(queries["vector"][lo : lo + 256]), queries["row"].to_numpy()[lo : lo + 256]
            rough = ask @ have.T
            rough[asker[:, None] == own[None, :]] = -np.inf
            for q, vector, scores in zip(asker, ask, rough):
                bar = np.partition(scores, -nearest)[-nearest] if len(scores) > nearest else -np.inf
                close = np.flatnonzero((scores >= bar - 1e-9 * abs(bar)) & (scores > -np.inf) if np.isfinite(bar) else scores > -np.inf)
                exact = (have[close] * vector).sum(axis=1)
                top = np.lexsort((own[close], ids[close], -exact))[:nearest]
                out.append((q, [{"far": -exact[i], "id": ids[close[i]], "row": own[close[i]]} for i in top]))
    return pd.DataFrame(out, columns=["query", "found"])


def nearest_neighbours(
    vectors: DataFrame, queries: Column, nearest: int = NEAREST, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The rows with the largest inner product to each row for which ``queries`` holds.

    Columns: ``query_id``, ``rank`` from 1, the id, and ``score`` in double
    precision. Every other row is a candidate, ties go to the smaller id.
    Rows whose vector is unusable, or of another length than most, take no
    part. Every row is indexed. A first search visits the buckets that the
    typical neighbour distance in a sample of ``SAMPLE_ROWS`` calls for, a
    second one the further buckets that the distance found for each query
    calls for, so queries outside dense clusters look further. Buckets larger
    than ``PART_ROWS`` are compared in parts. A query whose first buckets hold
    too few candidates is compared with all rows.
    """
    good = vectors.filter(usable(F.col(vector_col)))
    length = good.groupBy(F.size(vector_col).alias("n")).count().orderBy(F.desc("count"), "n").first()
    id_type = vectors.schema[id_col].dataType.simpleString()
    result = f"query_id {id_type}, rank int, {id_col} {id_type}, score double"
    if length is None:
        return vectors.sparkSession.createDataFrame([], result)
    dims, total = length["n"], length["count"]
    rows = kept(
        good.filter(F.size(vector_col) == dims).select(
            F.monotonically_increasing_id().alias("row"),
            F.col(id_col).alias("id"),
            F.col(vector_col).cast("array<double>").alias("vector"),
            F.coalesce(queries, F.lit(False)).alias("asks"),
        ),
        "vectors",
    )
    norm = rows.agg(F.max(F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)))).first()[0]
    sample = _matrix(learning_sample(rows.select("row", "vector"), F.col("row"), SAMPLE_ROWS).toPandas()["vector"])
    hashes = Hashes(dims, norm)
    lifted = hashes.lift(sample)
    scores = np.sort(hashes.lift(sample[:200], query=True) @ lifted.T, axis=1)
    typical = float(np.median(scores[:, -min(nearest + 1, len(sample))]))

    def index(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            codes = hashes.buckets(_matrix(frame["vector"])) if len(frame) else np.zeros((0, TABLES), int)
            for t in range(TABLES):
                yield frame[["row", "id", "vector"]].assign(table=t, bucket=codes[:, t])

    def probe(further: bool):
        def ask(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in filter(len, frames):
                asked = _matrix(frame["vector"])
                visits = hashes.probes(asked, np.full(len(frame), typical))
                if further:
                    own = hashes.probes(asked, frame["score"].to_numpy(float) / (np.linalg.norm(asked, axis=1) * norm))
                    visits = [[np.setdiff1d(o, v) for o, v in zip(*table)] for table in zip(own, visits)]
                for t, visit in enumerate(visits):
                    each = frame[["row", "vector"]].loc[frame.index.repeat(list(map(len, visit)))]
                    yield each.assign(table=t, bucket=np.concatenate(visit))

        return ask

    indexed = rows.mapInPandas(index, f"row bigint, id {id_type}, vector array<double>, table int, bucket bigint")
    sizes = kept(indexed.groupBy("table", "bucket").agg(F.ceil(F.count(F.lit(1)) / PART_ROWS).cast("int").alias("parts")), "buckets")
    dealt = indexed.join(F.broadcast(sizes), ["table", "bucket"]).select(
        "table", "bucket", F.pmod(F.xxhash64("row"), F.col("parts")).cast("int").alias("part"), "row", "id", "vector"
    )

    def search(asking: DataFrame, further: bool) -> DataFrame:
        visits = (
            asking.mapInPandas(probe(further), "row bigint, vector array<double>, table int, bucket bigint")
            .join(F.broadcast(sizes), ["table", "bucket"])
            .select("table", "bucket", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "row", "vector")
        )
        keys = ["table", "bucket", "part"]
        return visits.groupBy(*keys).cogroup(dealt.groupBy(*keys)).applyInPandas(
            lambda asks, has: best(asks, has, nearest), f"query bigint, found array<struct<far: double, id: {id_type}, row: bigint>>"
        )

    def merged(each: DataFrame) -> DataFrame:
        closest = F.slice(F.array_sort(F.array_distinct(F.flatten(F.collect_list("found")))), 1, nearest)
        return kept(each.groupBy("query").agg(closest.alias("found")), "neighbours")

    asking = rows.filter("asks")
    found = merged(search(asking.select("row", "vector"), False))
    last = found.filter(F.size("found") >= min(nearest, total - 1)).select("query", (-F.element_at("found", -1)["far"]).alias("score"))
    again = asking.join(last, F.col("query") == F.col("row"), "left").select("row", "vector", "score")
    found = merged(found.unionByName(search(again, True)))
    return (
        found.join(asking.select("row", F.col("id").alias("query_id")), F.col("query") == F.col("row"))
        .select("query_id", F.posexplode("found").alias("rank", "hit"))
        .select("query_id", (F.col("rank") + 1).alias("rank"), F.col("hit.id").alias(id_col), (-F.col("hit.far")).alias("score"))
    )

"""K-means over integer vectors, each assigned by the threshold algorithm.

For every component the centroids lie in a list sorted by value.  From a vector's
own value the lists are walked outward, all components in step, and a centroid is
measured exactly when it is first met.  The centroids not met yet are at least as
far in each component as the walk has come, so the walk ends when the sum of
these distances exceeds the best one measured.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnwatch.llm.tables import saved

SCALE = 1024
# Components of a larger size leave no room for exact squared distances in 64 bits.
LARGEST = 1 << 17
BLOCK_ROWS = 4096


def nearest(values: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each row, the first of equally near ones, and its
    squared distance.  Both arrays hold 64-bit integers, at most SCALE times LARGEST."""
    k, own = len(centroids), np.arange(centroids.shape[1])
    order = np.argsort(centroids, axis=0, kind="stable")
    lists = np.take_along_axis(centroids, order, axis=0)
    # Beyond either end of a list nothing is near.
    lists = np.vstack((np.full(len(own), -(1 << 30)), lists, np.full(len(own), 1 << 30)))
    above = 1 + sum((values > level).astype(np.int64) for level in lists[1:-1])
    below = above - 1
    best, chosen = np.full(len(values), np.iinfo(np.int64).max), np.full(len(values), k)
    met, rows = np.zeros((len(values), k), bool), np.arange(len(values))
    for _ in range(k):
        down, up = values[rows] - lists[below, own], lists[above, own] - values[rows]
        lower = down <= up
        found = order[np.where(lower, below, above) - 1, own]
        now = np.zeros((len(rows), k), bool)
        now[np.arange(len(rows))[:, None], found] = True
        for j in range(k):
            new = rows[now[:, j] & ~met[rows, j]]
            away = values[new] - centroids[j]
            away = np.einsum("ij,ij->i", away, away)
            nearer = (away < best[new]) | ((away == best[new]) & (j < chosen[new]))
            best[new[nearer]], chosen[new[nearer]] = away[nearer], j
        met[rows] |= now
        walked = np.where(lower, down, up)
        going = (np.einsum("ij,ij->i", walked, walked) <= best[rows]) & ~met[rows].all(axis=1)
        rows, below, above = rows[going], (below - lower)[going], (above + ~lower)[going]
        if not len(rows):
            break
    return chosen, best


def whole_vectors(vectors: DataFrame, key: str, vector: str, size: int) -> DataFrame:
    """key and the components as 32-bit integers, floor(SCALE * x), of the
    vectors of `size` finite components."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("vector")
            kept = np.flatnonzero(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False) == size)
            batch = batch.take(pa.array(kept))
            x = np.floor(SCALE * batch.column("vector").flatten().cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False)).reshape(-1, size)
            with np.errstate(invalid="ignore"):
                good = (np.abs(x) <= SCALE * LARGEST).all(axis=1)
            rows = np.ascontiguousarray(x[good].astype("<i4")).view(f"V{4 * size}").ravel()
            yield pa.RecordBatch.from_arrays([batch.column("key").filter(pa.array(good)), pa.array([r.tobytes() for r in rows], pa.binary())], names=["key", "vector"])

    return vectors.select(F.col(key).cast("long").alias("key"), F.col(vector).alias("vector")).mapInArrow(of, "key long, vector binary")


def matrix(column: pa.Array, size: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<i4").reshape(-1, size).astype(np.int64)


def totals(rows: DataFrame, centroids: np.ndarray) -> dict[int, np.ndarray]:
    """Per cluster the sums of its vectors' components, and their number last."""
    size = centroids.shape[1]

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(centroids), size + 1), np.int64)
        for batch in batches:
            for at in range(0, len(batch), BLOCK_ROWS):
                values = matrix(batch.column("vector").slice(at, BLOCK_ROWS), size)
                cluster, _ = nearest(values, centroids)
                for j in np.unique(cluster):
                    sums[j, :size] += values[cluster == j].sum(axis=0)
                    sums[j, size] += (cluster == j).sum()
        cluster, part = np.divmod(np.arange(sums.size), size + 1)
        yield pa.RecordBatch.from_arrays([pa.array(cluster), pa.array(part), pa.array(sums.ravel())], names=["cluster", "part", "n"])

    # As many numbers as the centroids have, from every task.
    found = rows.select("vector").mapInArrow(of, "cluster long, part long, n long").groupBy("cluster", "part").agg(F.sum(F.col("n").cast("decimal(38,0)")).alias("n")).collect()
    out = {j: np.zeros(size + 1, object) for j in range(len(centroids))}
    for r in found:
        out[r.cluster][r.part] = int(r.n)
    return out


def cluster(vectors: DataFrame, clusters: int = 8, rounds: int = 10, size: int = 64, seed: int = 3, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """vec_id, cluster, distance (squared), cluster_inertia and inertia (its sums
    over the cluster and over all) and centroid_sha256 of every whole vector.

    The first centroids are the vectors whose id has the smallest hash; each
    round replaces every centroid that has vectors by their mean, rounded down.
    Vectors of another length, or with a null, infinite or very large component
    (over LARGEST), are left out.  Repeated rows all count.  A null id hashes as
    an empty one.  With fewer vectors than clusters each vector is a centroid;
    an empty table gives an empty one."""
    rows = saved(whole_vectors(vectors, key, vector, size), "whole-vectors")
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("key").cast("string"), F.lit("")))
    first = rows.orderBy(F.sha2(name, 256), "vector").limit(clusters).select("vector").collect()
    centroids = matrix(pa.array([r.vector for r in first], pa.binary()), size)
    for _ in range(rounds if len(centroids) else 0):
        sums = totals(rows, centroids)
        moved = np.array([[int(x) // int(s[-1]) for x in s[:-1]] if s[-1] else centroids[j] for j, s in sums.items()], np.int64)
        if (moved == centroids).all():
            break
        centroids = moved

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK_ROWS):
                block = batch.slice(at, BLOCK_ROWS)
                found, distance = nearest(matrix(block.column("vector"), size), centroids)
                yield pa.RecordBatch.from_arrays([block.column("key"), pa.array(found, pa.int32()), pa.array(distance)], names=["vec_id", "cluster", "distance"])

    assigned = saved(rows.mapInArrow(of, "vec_id long, cluster int, distance long"), "clusters")
    names = [(j, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for j, c in enumerate(centroids.tolist())]
    described = rows.sparkSession.createDataFrame(names, "cluster int, centroid_sha256 string")
    inertia = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    every = assigned.agg(F.sum("distance").alias("inertia"))
    # One row for each cluster.
    about = inertia.join(F.broadcast(described), "cluster").crossJoin(F.broadcast(every))
    return assigned.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")

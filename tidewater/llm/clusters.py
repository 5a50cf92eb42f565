"""k-means clustering of whole-number vectors with Ptolemaic lower bounds.

The distances of every vector to a few fixed pivots are computed once and kept
with it.  For a vector x, a centroid c and pivots p and s, Ptolemy's inequality
gives |xp * cs - xs * cp| / ps <= xc, so most centroids are ruled out from the
kept distances alone.  Bounds are rounded down; what survives is compared
exactly, in whole numbers.

Only sums per cluster leave a task, and only centroids reach the driver.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.storage import stored
from tidewater.llm.vectors import matrix, usable
from tidewater.sources.tables import read_table

CLUSTERS, ROUNDS = 16, 3
#: Pivots whose distances are kept with each vector; every pair of them gives a bound.
PIVOTS = 6
#: Components from here on could overflow a squared distance of 64 components.
LARGEST = 1 << 27
#: Share by which a bound is lowered: far more than its rounding errors add up to.
SLACK = 1e-12


def _squared(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Exact squared distances of paired rows."""
    apart = x - y
    return np.einsum("ij,ij->i", apart, apart)


def _distances(x: np.ndarray, points: np.ndarray) -> np.ndarray:
    return np.sqrt(np.stack([_squared(x, p[None]) for p in points], axis=1).astype(np.float64)) if len(points) else np.empty((len(x), 0))


def _whole(column: pa.Array, width: int) -> np.ndarray:
    return np.asarray(column.flatten(), np.int64).reshape(-1, width)


def lower_bounds(kept: np.ndarray, own: np.ndarray, between: np.ndarray) -> np.ndarray:
    """The most that Ptolemy's inequality guarantees for each vector and centroid,
    from the distances of vectors (``kept``) and centroids (``own``) to the
    pivots and of the pivots ``between`` each other."""
    low = np.zeros((len(kept), len(own)))
    for p, s in zip(*np.nonzero(np.triu(between))):
        across, along = kept[:, p, None] * own[:, s], kept[:, s, None] * own[:, p]
        np.maximum(low, (np.abs(across - along) - SLACK * (across + along)) / between[p, s], out=low)
    return low * (1 - SLACK)


def assign(x: np.ndarray, kept: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Number and squared distance of each vector's nearest centroid, ties to the
    smaller number, and how many distances had to be computed."""
    low = lower_bounds(kept, _distances(centroids, pivots), _distances(pivots, pivots)) ** 2
    rows = np.arange(len(x))
    near = low.argmin(axis=1)
    best = _squared(x, centroids[near])
    computed = len(x)
    low[rows, near] = np.inf
    for c in range(len(centroids)):
        open_ = np.flatnonzero(low[:, c] <= best)
        found = _squared(x[open_], centroids[c][None])
        computed += len(open_)
        better = (found < best[open_]) | ((found == best[open_]) & (c < near[open_]))
        near[open_[better]], best[open_[better]] = c, found[better]
    return near, best, computed


def _keep_distances(pivots: np.ndarray):
    def keep(batches):
        for batch in batches:
            apart = _distances(_whole(batch.column("vector"), pivots.shape[1]), pivots)
            yield batch.append_column("kept", pa.array(list(apart), pa.list_(pa.float64())))
    return keep


def _sum_clusters(centroids: np.ndarray, pivots: np.ndarray):
    """One row per cluster of a task: its vectors' number and componentwise sum."""
    def sums(batches):
        total, count = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for batch in batches:
            x = _whole(batch.column("vector"), centroids.shape[1])
            near, _, _ = assign(x, matrix(batch.column("kept"), len(pivots)), centroids, pivots)
            np.add.at(total, near, x)
            count += np.bincount(near, minlength=len(centroids))
        used = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(count[used]), pa.array(list(total[used]), pa.list_(pa.int64()))],
                                         names=["cluster", "rows", "sums"])
    return sums


def _label(centroids: np.ndarray, pivots: np.ndarray):
    def label(batches):
        for batch in batches:
            near, best, _ = assign(_whole(batch.column("vector"), centroids.shape[1]), matrix(batch.column("kept"), len(pivots)), centroids, pivots)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(near, pa.int32()), pa.array(best)], names=["id", "cluster", "distance"])
    return label


def cluster_vectors(rows: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = 1) -> tuple[DataFrame, list[list[int]]]:
    """``id``, ``cluster`` and ``distance`` (squared) of every row of ``rows``, and the centroids.

    ``rows`` has ``id`` and ``vector``, whole numbers below ``LARGEST`` and as
    many in each row.  The vectors with the smallest hashes of seed and id are
    the first centroids (fewer, if there are fewer vectors).  Each round
    assigns all vectors and moves the centroids to the floored means of their
    vectors; a centroid without vectors stays.  Repeated ids are separate rows.
    """
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = [r.vector for r in rows.orderBy(order, "vector").limit(clusters).collect()]
    if not first:
        return rows.select("id", F.lit(0).alias("cluster"), F.lit(0).cast("bigint").alias("distance")), []
    centroids = np.array(first, np.int64)
    pivots = np.unique(centroids[:PIVOTS], axis=0)
    known = stored(rows.select("id", "vector").mapInArrow(_keep_distances(pivots), "id bigint, vector array<bigint>, kept array<double>"), "pivot-distances")
    for _ in range(rounds):
        found = known.mapInArrow(_sum_clusters(centroids, pivots), "cluster int, rows bigint, sums array<bigint>")
        sums = found.select("cluster", "rows", F.posexplode("sums").alias("at", "part")).groupBy("cluster", "at").agg(
            F.sum(F.col("part").cast("decimal(38,0)")).alias("total"), F.sum("rows").alias("rows"))
        for r in sums.collect():
            centroids[r.cluster, r["at"]] = int(r.total) // r.rows
    return known.mapInArrow(_label(centroids, pivots), "id bigint, cluster int, distance bigint"), centroids.tolist()


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every 64-component embedding, in steps of 1/64, with the spread of its cluster and of all.

    Vectors with another number of components, or with null, non-finite or
    enormous ones (from 2**21 on), are left out.  A spread that exceeds 64 bits is null."""
    rows = usable(read_table(spark, folder, "embeddings"), "vec_id", "embedding").where(F.size("vector") == 64)
    rows = (rows.where(F.forall("vector", lambda x: F.abs(x) < LARGEST / 64))
            .select("id", F.transform("vector", lambda x: F.floor(x * 64).cast("bigint")).alias("vector")))
    labelled, centroids = cluster_vectors(rows)
    labelled = stored(labelled, "clusters")
    spread = {r.cluster: int(r.spread) for r in labelled.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("spread")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    long = lambda total: total if total < 1 << 63 else None
    found = spark.createDataFrame([(c, long(spread[c]), long(sum(spread.values())), digests[c]) for c in sorted(spread)],
                                  "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return labelled.join(F.broadcast(found), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")

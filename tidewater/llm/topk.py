"""Exact top-k search by inner product as a Voronoi join.

Queries and data are grouped by their nearest pivot.  Each group is summed up
by its radius and, for data, the distances of the rows nearest to the pivot.
From these summaries alone follows, for each group of queries, a score that k
rows surely reach, and which groups of data can reach it; only those are
sent.  Neighbouring groups of queries travel together, so data that many of
them need is copied once for all.  Large groups are cut by a hash on either
side, so no task depends on the size of a group.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.storage import stored
from tidewater.llm.vectors import best, matrix, top_rows, usable
from tidewater.sources.tables import read_table

#: Pivots grow with the square root of the data up to this number, which bounds all summaries.
PIVOTS = 1024
#: Queries, and rows of data, that meet in one task.
CHUNK = 4096

_GROUPED = "id bigint, vector array<double>, grp int, distance double, norm double"


def _nearest_pivot(pivots: np.ndarray):
    def assign(batches):
        for batch in batches:
            x = matrix(batch.column("vector"), pivots.shape[1])
            square = (x ** 2).sum(1)
            group = ((pivots ** 2).sum(1) - 2 * x @ pivots.T).argmin(1)
            distance = np.linalg.norm(x - pivots[group], axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("vector"), pa.array(group, pa.int32()), pa.array(distance),
                 pa.array(np.sqrt(square))], names=["id", "vector", "grp", "distance", "norm"])
    return assign


def _closest(groups: int, k: int):
    """The ``k`` smallest distances to the pivot in each group, one row per task and group."""
    def closest(batches):
        low = np.full((groups, k), np.inf)
        for batch in batches:
            group, distance = np.asarray(batch.column("grp")), np.asarray(batch.column("distance"))
            for g in np.unique(group):
                low[g] = np.sort(np.concatenate([low[g], distance[group == g]]))[:k]
        held = np.flatnonzero(low[:, 0] < np.inf)
        yield pa.RecordBatch.from_arrays([pa.array(held, pa.int32()), pa.array(low[held].tolist(), pa.list_(pa.float64()))],
                                         names=["grp", "closest"])
    return closest


@dataclass(frozen=True)
class Bounds:
    """What the summaries say about each group of queries (rows) and of data (columns)."""

    #: A score that enough rows reach for every query of the group.
    least: np.ndarray
    #: Whether a group of data may reach it.
    needed: np.ndarray


def group_bounds(pivots: np.ndarray, query_radius: np.ndarray, query_norm: np.ndarray, data_radius: np.ndarray,
                 closest: np.ndarray) -> Bounds:
    """Bounds from the radius and largest norm of each group of queries (a
    radius below 0: no queries), the radius of each group of data (below 0: no
    rows) and the distances of its rows ``closest`` to the pivot (infinite
    where there are fewer).

    A row d near pivot c and a query q near pivot p have an inner product
    within |q - p| |c| + |q| |d - c| of p c.
    """
    norms = np.linalg.norm(pivots, axis=1)
    least, needed = np.full(len(pivots), -np.inf), np.zeros((len(pivots), len(pivots)), bool)
    for g in np.flatnonzero(query_radius >= 0):
        middle, spread = pivots @ pivots[g], query_radius[g] * norms
        slack = 1e-9 * (1 + np.abs(middle) + spread + query_norm[g] * np.maximum(data_radius, 0))
        reached = np.where(closest < np.inf, (middle - spread - slack)[:, None] - query_norm[g] * np.minimum(closest, 1e300), -np.inf)
        least[g] = np.sort(reached, axis=None)[-closest.shape[1]]
        needed[g] = (data_radius >= 0) & (middle + spread + slack + query_norm[g] * data_radius >= least[g])
    return Bounds(least, needed)


def _packs(pivots: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Pack of each group: neighbouring groups share one until it holds ``CHUNK`` queries."""
    left, at, pack, held = queries > 0, int(queries.argmax()), 0, 0
    packs = np.zeros(len(pivots), np.int64)
    while left.any():
        at = int(np.where(left, ((pivots - pivots[at]) ** 2).sum(1), np.inf).argmin())
        if held and held + queries[at] > CHUNK:
            pack, held = pack + 1, 0
        packs[at], left[at], held = pack, False, held + queries[at]
    return packs


def _solve(pivots: np.ndarray, radius: np.ndarray, least: np.ndarray, k: int):
    """Best rows of a task's share of the data for its queries; rows that
    cannot reach a query group's least score are not compared with it."""
    def solve(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        asks, ids, group = np.asarray(table["asks"]), np.asarray(table["id"]), np.asarray(table["grp"])
        x = matrix(table["vector"], pivots.shape[1])
        data, own = ids[~asks], x[~asks]
        norms, found = np.linalg.norm(own, axis=1), []
        for g in np.unique(group[asks]) if len(data) else []:
            middle, spread = own @ pivots[g], radius[g] * norms
            near = middle + spread + 1e-9 * (1 + np.abs(middle) + spread) >= least[g]
            rows, row_ids = (own, data) if near.all() else (own[near], data[near])
            members = np.flatnonzero(asks & (group == g))
            for at in range(0, len(members) if len(rows) else 0, 256):
                some = members[at:at + 256]
                scores = x[some] @ rows.T
                scores[ids[some, None] == row_ids] = -np.inf
                row, column = top_rows(scores, row_ids, k)
                found.append((ids[some][row], row_ids[column], scores[row, column]))
        parts = [np.concatenate([f[i] for f in found] or [np.empty(0)]) for i in range(3)]
        return pa.table({"query": parts[0].astype(np.int64), "id": parts[1].astype(np.int64), "score": parts[2].astype(np.float64)})
    return solve


def nearest(queries: DataFrame, data: DataFrame, k: int) -> DataFrame:
    """The ``k`` rows of ``data`` with the largest inner product for each query.

    Both have ``id`` and ``vector`` (see ``usable``); a row is never its own
    answer.  Returns ``query``, ``rank`` from 1, ``id`` and ``score``, ties to
    the smaller id, all rows if there are fewer than ``k``.  Scores of whole
    numbers are exact below 2**53.  Shorter vectors count as filled up with
    zeros.  Repeated ids among the data are separate rows.
    """
    rows, width = data.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    width = max(width or 0, queries.agg(F.max(F.size("vector"))).first()[0] or 0, 1)
    chosen = [r.vector for r in data.orderBy(F.xxhash64("id"), "id").limit(min(PIVOTS, isqrt(rows) + 1)).collect()]
    pivots = matrix(pa.array(chosen, pa.list_(pa.float64())), width) if chosen else np.zeros((1, width))
    groups = len(pivots)
    held = stored(data.select("id", "vector").mapInArrow(_nearest_pivot(pivots), _GROUPED), "voronoi-data")
    asked = stored(queries.select("id", "vector").mapInArrow(_nearest_pivot(pivots), _GROUPED), "voronoi-queries")

    def summary(grouped: DataFrame) -> np.ndarray:
        """Rows, radius (-1 without rows) and largest norm of each group."""
        out = np.tile([0.0, -1.0, 0.0], (groups, 1))
        for r in grouped.groupBy("grp").agg(F.count(F.lit(1)), F.max("distance"), F.max("norm")).collect():
            out[r.grp] = r[1:]
        return out.T

    data_rows, data_radius, _ = summary(held)
    query_rows, query_radius, query_norm = summary(asked)
    closest = np.full((groups, k + 1), np.inf)
    for r in (held.select("grp", "distance").mapInArrow(_closest(groups, k + 1), "grp int, closest array<double>")
              .groupBy("grp").agg(F.slice(F.sort_array(F.flatten(F.collect_list("closest"))), 1, k + 1).alias("closest")).collect()):
        closest[r.grp] = r.closest
    bounds = group_bounds(pivots, query_radius, query_norm, data_radius, closest)

    packs = _packs(pivots, query_rows)
    members = [np.flatnonzero((packs == p) & (query_rows > 0)) for p in range(packs.max() + 1)]
    needed = np.array([bounds.needed[m].any(axis=0) for m in members])
    parts = [int(-(-query_rows[m].sum() // CHUNK)) or 1 for m in members]
    chunks = [int(-(-data_rows[n].sum() // CHUNK)) or 1 for n in needed]
    plan = data.sparkSession.createDataFrame(
        [(g, int(p), parts[p], chunks[p]) for g, p in enumerate(packs)], "grp int, pack int, parts int, chunks int")
    sent = data.sparkSession.createDataFrame(
        [(g, [(int(p), parts[p], chunks[p]) for p in np.flatnonzero(needed[:, g])]) for g in range(groups)],
        "grp int, packs array<struct<pack:int,parts:int,chunks:int>>")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    own = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    asking = (asked.join(F.broadcast(plan), "grp")
              .select("pack", own("parts").alias("part"), every("chunks").alias("chunk"), "id", "vector", "grp", F.lit(True).alias("asks")))
    answering = (held.join(F.broadcast(sent), "grp").select("id", "vector", "grp", F.explode("packs").alias("to")).select("id", "vector", "grp", "to.*")
                 .select("pack", every("parts").alias("part"), own("chunks").alias("chunk"), "id", "vector", "grp", F.lit(False).alias("asks")))
    scored = asking.unionByName(answering).groupBy("pack", "part", "chunk").applyInArrow(
        _solve(pivots, query_radius, bounds.least, k), "query bigint, id bigint, score double")
    return best(scored, k).select("query", "rank", "id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best scores, in whole numbers, of every hundredth embedding against all others."""
    rows = usable(read_table(spark, folder, "embeddings"), "vec_id", "embedding")
    rows = rows.withColumn("vector", F.transform("vector", lambda x: F.floor(x * 1024).cast("double")))
    found = nearest(rows.where("id % 100 = 0"), rows, 10)
    return found.select(F.col("query").alias("query_id"), "rank", F.col("id").alias("vec_id"), F.col("score").cast("bigint").alias("score"))

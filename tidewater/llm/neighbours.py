"""Approximate nearest neighbours by inner product through a neighbour graph.

NN-descent: every row starts with neighbours from random groups and improves
them through its neighbours' neighbours.  In each round all rows that meet at
a common neighbour are compared; better ones replace the worst.  A query then
walks the graph greedily: it looks at the neighbours of the best rows found so
far until nothing better turns up.  Neither has a fixed number of steps.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.storage import partitions, stored
from tidewater.llm.vectors import best, matrix, top_rows, usable
from tidewater.sources.tables import read_table

#: Neighbours kept of each row.
DEGREE = 40
#: Best rows that a query's walk keeps; more of them lead out of dead ends.
WALK = 120
#: Rows of a random starting group, and how many such groups a row joins.
GROUP, STARTS = 1024, 3
#: A round that changes under this share of neighbours is the last.
SETTLED = 0.02
#: Rows whose meetings, or whose proposals, one task handles.
BLOCK = 2048
#: Rows compared at a common neighbour; the links of a row with more are cut into several meetings.
MEETING = 96
#: Proposals that a row takes from one meeting.
PROPOSALS = 12

_PROPOSED = "block int, rows binary, others binary, scores binary"


def _pack(rows, others, scores, blocks):
    """Proposals by block of the rows they are for."""
    block = rows % blocks
    order = np.argsort(block, kind="stable")
    cuts = np.searchsorted(block[order], np.arange(blocks + 1))
    parts = [(int(b), order[cuts[b]:cuts[b + 1]]) for b in np.flatnonzero(np.diff(cuts))]
    return pa.table({"block": pa.array([b for b, _ in parts], pa.int32())} | {
        name: pa.array([values[p].tobytes() for _, p in parts], pa.binary())
        for name, values in (("rows", rows), ("others", others), ("scores", scores.astype(np.float32)))})


def _strongest(rows, others, scores, k):
    """Each row's ``k`` best distinct others, ties to the smaller id."""
    order = np.lexsort((others, -scores, rows))
    rows, others, scores = rows[order], others[order], scores[order]
    again = np.lexsort((-scores, others, rows))
    double = np.zeros(len(rows), bool)
    double[again[1:]] = (rows[again[1:]] == rows[again[:-1]]) & (others[again[1:]] == others[again[:-1]])
    rows, others, scores = rows[~double], others[~double], scores[~double]
    first = np.searchsorted(rows, rows)
    keep = np.arange(len(rows)) - first < k
    return rows[keep], others[keep], scores[keep]


def _compare(ids, x, floors, limit):
    """Pairs among the given rows that beat the row's worst neighbour."""
    scores = (x @ x.T).astype(np.float32)
    scores[(ids[:, None] == ids) | (scores <= floors[:, None])] = -np.inf
    row, column = top_rows(scores, ids, limit)
    return ids[row], ids[column], scores[row, column]


def _meet(width: int, limit: int, blocks: int):
    def meet(table: pa.Table) -> pa.Table:
        table = table.sort_by([("at", "ascending"), ("id", "ascending")])
        at, ids = np.asarray(table["at"]), np.asarray(table["id"])
        floors, x = np.asarray(table["floor"], np.float32), matrix(table["vector"], width)
        cuts = np.append(np.flatnonzero(np.diff(at, prepend=at[0] - 1)), len(at))
        found = [_compare(ids[a:b], x[a:b], floors[a:b], limit) for a, b in zip(cuts[:-1], cuts[1:])]
        return _pack(*_strongest(*(np.concatenate(part) for part in zip(*found)), DEGREE), blocks)
    return meet


def _keep_best(table: pa.Table) -> pa.Table:
    read = lambda name, kind: np.frombuffer(b"".join(table[name].to_pylist()), kind)
    rows, others, scores = _strongest(read("rows", np.int64), read("others", np.int64), read("scores", np.float32), DEGREE)
    first = np.flatnonzero(np.diff(rows, prepend=rows[0] - 1)) if len(rows) else rows
    ends = np.append(first[1:], len(rows)).astype(np.int64) if len(rows) else rows
    full = ends - first == DEGREE
    lists = lambda values: pa.ListArray.from_arrays(pa.array(np.append(first, len(rows)), pa.int32()), pa.array(values))
    return pa.table({"id": rows[first], "near": lists(others), "scores": lists(scores),
                     "floor": np.where(full, scores[ends - 1] if len(rows) else scores, -np.inf).astype(np.float32)})


_GRAPH = "id bigint, near array<bigint>, scores array<float>, floor float"


def neighbour_graph(rows: DataFrame) -> DataFrame:
    """``id``, ``near`` (up to ``DEGREE`` ids), their ``scores`` and ``floor`` (the
    worst one's score) of every row of ``rows``, which has distinct ``id`` and ``vector``.

    Scores are kept from round to round, and only a better one replaces a
    neighbour, so the rounds come to an end by themselves.
    """
    count, width = rows.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    width, blocks = max(width or 0, 1), -(-count // BLOCK) or 1
    groups = -(-count // GROUP) or 1
    none = F.lit(float("-inf")).cast("float").alias("floor")
    starts = rows.select("id", "vector", none, F.explode(F.transform(F.sequence(F.lit(1), F.lit(STARTS if groups > 1 else 1)), lambda s: (
        (s * F.lit(groups) + F.pmod(F.xxhash64(F.col("id"), s), F.lit(groups))).cast("bigint")))).alias("at"))
    unpacked = lambda proposals: proposals.groupBy("block").applyInArrow(_keep_best, _GRAPH)
    graph = stored(unpacked(starts.groupBy("at").applyInArrow(_meet(width, DEGREE, blocks), _PROPOSED)), "neighbours")
    changed = 1.0 if groups > 1 else 0.0
    while changed >= SETTLED:
        known = rows.join(graph, "id", "left").select("id", "vector", F.coalesce("floor", none).alias("floor"))
        links = graph.select("id", F.explode("near").alias("other"))
        both = links.select(F.col("id").alias("at"), F.col("other").alias("id")).unionByName(links.select(F.col("other").alias("at"), "id")).distinct()
        sizes = both.groupBy("at").count()
        meetings = both.join(sizes, "at").select("id", F.xxhash64("at", F.pmod(F.xxhash64("id"), F.ceil(F.col("count") / MEETING))).alias("at"))
        proposed = (meetings.join(known, "id").select("id", "vector", "floor", "at", F.pmod("at", F.lit(blocks)).alias("part"))
                    .groupBy("part").applyInArrow(_meet(width, PROPOSALS, blocks), _PROPOSED))
        held = graph.mapInArrow(_held(blocks), _PROPOSED)
        before, graph = graph, stored(unpacked(proposed.unionByName(held)), "neighbours")
        changed = graph.join(before.select("id", F.col("near").alias("old")), "id").agg(
            F.sum(F.size(F.array_except("near", "old"))) / F.sum(F.size("near"))).first()[0] or 0.0
    return graph


def _held(blocks: int):
    """The links a row has already, as proposals."""
    def held(batches):
        for batch in batches:
            near = batch.column("near")
            rows = np.repeat(np.asarray(batch.column("id")), np.asarray(near.value_lengths()))
            yield from _pack(rows, np.asarray(near.flatten()), np.asarray(batch.column("scores").flatten()), blocks).to_batches()
    return held


def _score(width: int):
    def score(batches):
        for batch in batches:
            scores = np.einsum("ij,ij->i", matrix(batch.column("q"), width), matrix(batch.column("vector"), width))
            yield pa.RecordBatch.from_arrays([batch.column("query"), batch.column("id"), pa.array(scores)], names=["query", "id", "score"])
    return score


def search(queries: DataFrame, rows: DataFrame, graph: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest rows found for each query, itself a row of the graph:
    ``query``, ``rank``, ``id`` and ``score`` (in double precision), ties to the smaller id."""
    width = max(rows.agg(F.max(F.size("vector"))).first()[0] or 0, 1)
    asked = queries.select(F.col("id").alias("query"), F.col("vector").alias("q"))
    scored = lambda pairs: pairs.where("query != id").distinct().join(rows, "id").join(asked, "query").mapInArrow(
        _score(width), "query bigint, id bigint, score double")
    fresh = asked.join(graph, F.col("query") == F.col("id")).select("query", F.explode("near").alias("id"))
    new = lambda pairs: scored(pairs).withColumn("seen", F.lit(False))
    found = stored(best(new(fresh), max(WALK, k)), "walk")
    while not found.where("not seen").isEmpty():
        around = found.where("not seen").join(graph, "id").select("query", F.explode("near").alias("id")).distinct()
        fresh = around.join(found.select("query", "id"), ["query", "id"], "left_anti")
        known = found.select("query", "id", "score", F.lit(True).alias("seen"))
        found = stored(best(known.unionByName(new(fresh)), max(WALK, k)), "walk")
    return found.where(F.col("rank") <= k).select("query", "rank", "id", "score")


def embedding_search(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty nearest embeddings found for every twentieth one."""
    rows = usable(read_table(spark, folder, "embeddings"), "vec_id", "embedding").where(F.exists("vector", lambda x: x != 0))
    rows = stored(rows.repartition(partitions(rows), "id"), "vectors")
    found = search(rows.where("id % 20 = 0"), rows, neighbour_graph(rows), 20)
    return found.select(F.col("query").alias("query_id"), "rank", F.col("id").alias("vec_id"), "score")

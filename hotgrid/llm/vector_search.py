"""Exact top-k search by inner product as a join over Voronoi cells.

A bounded sample of vectors serves as pivots; every vector belongs to the cell
of its nearest pivot. Each cell is summed up by its size, its radius and the
distances of its innermost members. From these summaries alone follow, for a
query, the least score that its k-th best partner must have and the highest
score that any member of a cell can reach. Only cells that can matter are sent
to a block of queries, which is then solved locally.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hotgrid.sources.stored import stored
from hotgrid.session import ship_by_value
from hotgrid.sources.tables import read_table

ship_by_value(__name__)

SCALE = 1024
PIVOTS = 64
#: Vectors of a cell, and queries, that meet in one task at most (on average, as rows are dealt by hash).
BLOCK_ROWS, BLOCK_QUERIES = 20_000, 4_000


def whole_vectors(column: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """Rows whose vector is not null, not empty and finite throughout, with floor(SCALE * x) of each component."""
    rows, vectors = [], []
    for row, v in enumerate(column):
        if v.is_valid and len(v.values):
            x = np.floor(SCALE * np.asarray(v.values.to_numpy(zero_copy_only=False), np.float64))
            if np.isfinite(x).all():
                rows.append(row)
                vectors.append(x)
    return np.array(rows, np.int64), vectors


def _to_cells(batches: Iterator[pa.RecordBatch], pivots: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, vectors = whole_vectors(batch.column(1))
        cell, distance = np.zeros(len(rows), np.int64), np.zeros(len(rows))
        size = np.fromiter(map(len, vectors), np.int64, len(vectors))
        for n in np.unique(size).tolist():
            own = np.flatnonzero(size == n)
            x = np.stack([vectors[i] for i in own])
            # The origin is a pivot for every length, so lengths that the sample lacks have a cell too.
            near = np.linalg.norm(x, axis=1)
            cell[own], distance[own] = 0, near
            for j, p in enumerate(pivots.get(n, ()), 1):
                d = np.linalg.norm(x - p, axis=1)
                closer = d < distance[own]
                cell[own[closer]], distance[own[closer]] = j, d[closer]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(rows)), pa.array(size), pa.array(cell), pa.array(distance),
             pa.array([v.tobytes() for v in vectors], pa.binary())], ["vec_id", "size", "cell", "distance", "vector"])


def _route(batches: Iterator[pa.RecordBatch], pivots: dict[int, np.ndarray], summary: dict, k: int,
           blocks: int) -> Iterator[pa.RecordBatch]:
    """Send each query to the cells that can hold one of its k best partners."""
    for batch in batches:
        out: list[tuple] = []
        for vec_id, size, cell, _, vector in zip(*(c.to_pylist() for c in batch.columns)):
            q = np.frombuffer(vector)
            norm, most, least = np.linalg.norm(q), {}, []
            for j, (radius, inner) in summary[size].items():
                middle = float(q @ pivots[size][j - 1]) if j else 0.0
                slack = 1 + 1e-9 * (abs(middle) + norm * radius)
                most[j] = middle + norm * radius + slack
                least += [middle - norm * d - slack for d in inner]
            # One of the members counted may be the query itself.
            bound = sorted(least, reverse=True)[k] if len(least) > k else -np.inf
            block = (cell + vec_id // 7919 % 16 * 131) % blocks
            out += [(block, size, j, vec_id, vector) for j, top in most.items() if top >= bound]
        columns = zip(*out) if out else [[]] * 5
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
            ["block", "size", "cell", "query_id", "vector"])


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(vectors), np.float64).reshape(len(vectors), -1)


def best_partners(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                  k: int) -> pd.DataFrame:
    """The k best (score, smaller id first) rows of `vectors` for each query, its own id left out."""
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    largest = np.abs(queries).sum(1).max() * np.abs(vectors).max()
    partners, scores = [], []
    for a in range(0, len(queries), 256):
        q, own = queries[a:a + 256], query_ids[a:a + 256]
        if largest < 2.0 ** 52:
            score = (q @ vectors.T).astype(np.int64)
        else:
            score = q.astype(np.int64) @ vectors.T.astype(np.int64)
        for i in range(len(q)):
            s, other = score[i], ids != own[i]
            if len(s) > k + 1:
                enough = np.partition(s, len(s) - k - 1)[len(s) - k - 1]
                other &= s >= enough
            at = np.flatnonzero(other)
            at = at[np.argsort(-s[at], kind="stable")[:k]]
            partners.append(ids[at])
            scores.append(s[at])
    return pd.DataFrame({"query_id": np.repeat(query_ids, [len(x) for x in partners]),
                         "vec_id": np.concatenate(partners), "score": np.concatenate(scores)})


def top_k(vectors: DataFrame, is_query, k: int = 10, pivots: int = PIVOTS) -> DataFrame:
    """(query_id, rank, vec_id, score): the k highest integer inner products of every query row.

    `vectors` has vec_id and embedding; `is_query` is a condition on vec_id. A
    query's own row is no candidate; ties go to the smaller vec_id; fewer than k
    candidates are all returned. Vectors that are null, empty or hold null or
    non-finite components take no part; vectors meet only others of their length.
    Scores must fit a long.
    """
    spark = vectors.sparkSession
    rows = vectors.select("vec_id", "embedding")
    chosen = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).toArrow()
    by_size: dict[int, np.ndarray] = {}
    for v in whole_vectors(chosen.column(1))[1]:
        by_size[len(v)] = np.vstack([by_size[len(v)], v]) if len(v) in by_size else v[None]
    shared = spark.sparkContext.broadcast(by_size)
    cells = stored(rows.mapInArrow(lambda it: _to_cells(it, shared.value),
                                   "vec_id long, size long, cell long, distance double, vector binary"), "cells")
    inner = Window.partitionBy("size", "cell").orderBy("distance")
    inmost = (cells.select("size", "cell", "distance").withColumn("n", F.row_number().over(inner))
              .where(F.col("n") <= k + 1).groupBy("size", "cell").agg(F.collect_list("distance").alias("inner")))
    whole = cells.groupBy("size", "cell").agg(
        F.max("distance").alias("radius"), F.ceil(F.count("*") / BLOCK_ROWS).alias("parts"))
    summary: dict[int, dict] = {}
    parts = []
    for r in whole.join(inmost, ["size", "cell"]).collect():
        summary.setdefault(r["size"], {})[r["cell"]] = (r["radius"], r["inner"])
        parts.append((r["size"], r["cell"], r["parts"]))
    queries = cells.where(is_query)
    blocks = max(1, -(-queries.count() // BLOCK_QUERIES))
    told = spark.sparkContext.broadcast(summary)
    routed = queries.mapInArrow(lambda it: _route(it, shared.value, told.value, k, blocks),
                                "block long, size long, cell long, query_id long, vector binary")
    split = F.broadcast(spark.createDataFrame(parts, "size long, cell long, parts long"))
    part = F.pmod(F.xxhash64("vec_id"), F.col("parts"))
    keys = ["block", "size", "cell", "part"]
    needed = routed.select("block", "size", "cell").distinct()
    data = (cells.join(split, ["size", "cell"]).withColumn("part", part).join(needed, ["size", "cell"])
            .select("block", "size", "cell", "part", "vec_id", "vector").toDF(*keys, "vec_id", "vector"))
    asked = (routed.join(split, ["size", "cell"])
             .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
             .select("block", "size", "cell", "part", "query_id", "vector"))

    def solve(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        return best_partners(left["query_id"].to_numpy(), _matrix(left["vector"]),
                             right["vec_id"].to_numpy(), _matrix(right["vector"]), k)

    found = asked.groupBy(*keys).cogroup(data.groupBy(*keys)).applyInPandas(
        solve, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 best partners, among all vectors, of every vector whose id is divisible by 100."""
    return top_k(read_table(spark, tables_dir, "embeddings", "vec_id", "embedding"), F.col("vec_id") % 100 == 0)

"""Near-duplicate vectors by navigable small-world graphs.

Equal vectors form one class. Each shard of classes gets a hierarchical graph:
every level holds a sixteenth of the level below, and each vector links to close
ones in different directions. Every vector is then looked up in every shard. A
lookup follows links from the best vector of the level above and keeps a beam of
the best ones seen. The beam is widened until samples compared by brute force
are found whole, among them moved copies of the shard's own vectors, and, for
single queries, until it reaches below the threshold. Where a wide beam still
misses some, or a query has more hits than it holds, the whole shard is compared.
Links are confirmed by their cosine in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotgrid.operators.components import connected_components
from hotgrid.sources.stored import stored
from hotgrid.session import ship_by_value
from hotgrid.sources.tables import read_table

ship_by_value(__name__)

LINKS, BEAM, LEVEL = 12, 32, 16
#: Vectors of one shard, and queries that meet a shard in one task.
SHARD_ROWS, BLOCK_ROWS = 200_000, 100_000
#: Sampled queries and moved copies that test a beam, and the share of their hits that it must find. Beyond
#: the widest beam, comparing with the whole shard is faster.
AUDITED, LEAST_RECALL, WIDEST = 256, 0.995, 256
_CHUNK = 1024


def _best(ids: np.ndarray, score: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The `keep` best distinct ids of every row; ids below 0 are empty slots. Also returns the columns taken."""
    order = np.argsort(ids, axis=1, kind="stable")
    sorted_ids = np.take_along_axis(ids, order, 1)
    again = np.zeros(ids.shape, bool)
    np.put_along_axis(again, order[:, 1:], sorted_ids[:, 1:] == sorted_ids[:, :-1], 1)
    score = np.where(again | (ids < 0), -np.inf, score)
    top = np.argsort(-score, axis=1, kind="stable")[:, :keep]
    score = np.take_along_axis(score, top, 1)
    return np.where(score > -np.inf, np.take_along_axis(ids, top, 1), -1), score, top


class SmallWorld:
    """A graph index over unit vectors (float32), with batched insertion and search."""

    def __init__(self, vectors: np.ndarray, seed: int = 5) -> None:
        self.order = np.random.default_rng(seed).permutation(len(vectors))
        self.x = np.ascontiguousarray(vectors[self.order], np.float32)
        sizes = [len(vectors)]
        while sizes[-1] > 256:
            sizes.append(-(-sizes[-1] // LEVEL))
        self.sizes = sizes
        self.links: list[np.ndarray] = [np.zeros((0, 0), np.int32)] * len(sizes)
        for level in range(len(sizes) - 2, -1, -1):
            self._build(level)

    def _spread(self, base: np.ndarray, ids: np.ndarray, score: np.ndarray, keep: int) -> np.ndarray:
        """Of each row's candidates, best first, those closer to the base than to all taken before."""
        v = self.x[ids]
        among = v @ v.transpose(0, 2, 1)
        taken = np.zeros(ids.shape, bool)
        for c in range(ids.shape[1]):
            rival = np.where(taken[:, :c], among[:, c, :c], -np.inf).max(1) if c else np.full(len(ids), -np.inf)
            taken[:, c] = (ids[:, c] >= 0) & (ids[:, c] != base) & (rival < score[:, c]) & (taken.sum(1) < keep)
        # Places left over go to the best of the rest.
        rank = np.argsort(np.where(taken, 0, np.where((ids >= 0) & (ids != base[:, None]), 1, 2)), axis=1,
                          kind="stable")[:, :keep]
        out = np.take_along_axis(ids, rank, 1)
        return np.where(out == base[:, None], -1, out)

    def _build(self, level: int) -> None:
        n, keep = self.sizes[level], LINKS * (2 if level == 0 else 1)
        links = self.links[level] = np.full((n, keep), -1, np.int32)
        done = 0
        while done < n:
            end = min(n, max(256, min(2 * done, done + _CHUNK)))
            new = np.arange(done, end)
            batch = self.x[done:end]
            near = batch @ batch.T
            np.fill_diagonal(near, -np.inf)
            k = min(BEAM, len(new))
            ids = np.argpartition(-near, k - 1, axis=1)[:, :k]
            score = np.take_along_axis(near, ids, 1)
            ids = np.where(score > -np.inf, ids + done, -1)
            if done:
                old, old_score = self.search(batch, BEAM, level, done)
                ids, score = np.concatenate([ids, old], 1), np.concatenate([score, old_score], 1)
            ids, score, _ = _best(ids, score, BEAM)
            links[new] = self._spread_rows(new, ids, score, keep)
            self._link_back(links, new, keep)
            done = end

    def _spread_rows(self, base: np.ndarray, ids: np.ndarray, score: np.ndarray, keep: int) -> np.ndarray:
        out = np.full((len(base), keep), -1, np.int32)
        for a in range(0, len(base), 256):
            part = self._spread(base[a:a + 256], ids[a:a + 256], score[a:a + 256], keep)
            out[a:a + 256, :part.shape[1]] = part
        return out

    def _link_back(self, links: np.ndarray, new: np.ndarray, keep: int) -> None:
        """Give the neighbours of new vectors links back, keeping the best spread of old and new ones."""
        source, target = np.repeat(new, keep), links[new].ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.lexsort((-np.einsum("ij,ij->i", self.x[source], self.x[target]), target))
        source, target = source[order], target[order]
        node, first, count = np.unique(target, return_index=True, return_counts=True)
        place = np.arange(len(target)) - np.repeat(first, count)
        row = np.repeat(np.arange(len(node)), count)
        more = np.full((len(node), keep), -1, np.int64)
        more[row[place < keep], place[place < keep]] = source[place < keep]
        for a in range(0, len(node), 256):
            base = node[a:a + 256]
            ids = np.concatenate([links[base], more[a:a + 256]], 1)
            score = (self.x[ids] @ self.x[base][:, :, None])[:, :, 0]
            ids, score, _ = _best(ids, score, 2 * keep)
            links[base] = self._spread(base, ids, score, keep)

    def search(self, queries: np.ndarray, beam: int, level: int = 0, upto: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """(internal ids, cosines) of the best vectors found for each query, best first; -1 fills up."""
        top = len(self.sizes) - 1
        if level == top:
            n = self.sizes[top] if upto is None else min(upto, self.sizes[top])
            score = queries @ self.x[:n].T
            ids = np.argsort(-score, axis=1)[:, :beam]
            return ids, np.take_along_axis(score, ids, 1)
        known = self.sizes[level] if upto is None else upto
        ids, score = self.search(queries, 4, level + 1)
        ids = np.where(ids < known, ids, -1)
        lost = (ids >= 0).sum(1) == 0
        if lost.any():
            ids[lost, 0] = 0
            score[lost, 0] = queries[lost] @ self.x[0]
        pad = max(0, beam - ids.shape[1])
        ids = np.pad(ids, ((0, 0), (0, pad)), constant_values=-1)
        score = np.where(ids >= 0, np.pad(score, ((0, 0), (0, pad))), -np.inf)
        seen, links, rows = np.zeros(ids.shape, bool), self.links[level], np.arange(len(queries))
        while len(rows):
            open_ = np.where(seen[rows] | (ids[rows] < 0), -np.inf, score[rows])
            pick = np.argsort(-open_, axis=1, kind="stable")[:, :4]
            value = np.take_along_axis(open_, pick, 1)
            going = value[:, 0] > -np.inf
            rows, pick, value = rows[going], pick[going], value[going]
            if not len(rows):
                break
            node = np.where(value > -np.inf, np.take_along_axis(ids[rows], pick, 1), -1)
            mark = seen[rows]
            np.put_along_axis(mark, pick, True, 1)
            next_ = np.where(node[:, :, None] >= 0, links[node], -1).reshape(len(rows), -1)
            gained = (self.x[next_] @ queries[rows][:, :, None])[:, :, 0]
            both, scores, took = _best(np.concatenate([ids[rows], next_], 1),
                                       np.concatenate([score[rows], gained], 1), ids.shape[1])
            ids[rows], score[rows] = both, scores
            seen[rows] = np.take_along_axis(np.pad(mark, ((0, 0), (0, next_.shape[1]))), took, 1)
        return ids, score

    def _moved(self, cosine: float, seed: int = 9) -> np.ndarray:
        """Copies of some vectors of the shard, each turned until its cosine with the original is `cosine`."""
        x = self.x[np.linspace(0, len(self.x) - 1, min(AUDITED, len(self.x))).astype(int)]
        aside = np.random.default_rng(seed).normal(size=x.shape)
        aside -= np.einsum("ij,ij->i", aside, x)[:, None] * x
        aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
        return (cosine * x + np.sqrt(max(0.0, 1 - cosine * cosine)) * aside).astype(np.float32)

    def _beam(self, queries: np.ndarray, least: float) -> int | None:
        """The narrowest beam that finds what brute force finds, or None if the widest does not.

        Few of the queries may have a hit in this shard, so moved copies of its own
        vectors, which surely have one, are looked up as well and counted apart.
        """
        sampled = queries[np.linspace(0, len(queries) - 1, min(AUDITED, len(queries))).astype(int)]
        audits = [(q, (q @ self.x.T >= least).sum(1)) for q in (sampled, self._moved(least + 0.1 * (1 - least)))]

        def finds(beam: int, asked: np.ndarray, true: np.ndarray) -> bool:
            score = self.search(asked, beam)[1]
            # Queries whose beam is full of hits are searched again anyway.
            ended = score[:, -1] < least
            return (score[ended] >= least).sum() >= LEAST_RECALL * true[ended].sum()

        beam = BEAM
        while beam <= WIDEST:
            if all(finds(beam, *audit) for audit in audits):
                return beam
            beam *= 2
        return None

    def within(self, queries: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (query row, vector row) with a cosine near `least` or above, in chunks of queries."""
        least -= 1e-4
        beam = self._beam(queries, least)
        for a in range(0, len(queries), _CHUNK):
            rows = np.arange(a, min(len(queries), a + _CHUNK))
            for width in (beam, 4 * beam) if beam else ():
                ids, score = self.search(queries[rows], width)
                full = score[:, -1] >= least
                hit = (score >= least) & ~full[:, None]
                yield np.broadcast_to(rows[:, None], hit.shape)[hit], self.order[ids[hit]]
                rows = rows[full]
                if not len(rows):
                    break
            # So many hits are found faster by comparing with the whole shard.
            step = max(1, (1 << 22) // len(self.x))
            for b in range(0, len(rows), step):
                row, found = np.nonzero(queries[rows[b:b + step]] @ self.x.T >= least)
                yield rows[b + row], self.order[found]


def _unit_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, units = [], []
        for i, v in zip(batch.column(0).to_pylist(), batch.column(1)):
            if v.is_valid:
                x = np.asarray(v.values.to_numpy(zero_copy_only=False), np.float64)
                size = np.abs(x).max(initial=0.0)
                if 0 < size < np.inf:
                    x = x / size
                    ids.append(i)
                    units.append((x / np.linalg.norm(x)).tobytes())
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(units, pa.binary())], ["vec_id", "unit"])


def _lookup(shard: pd.DataFrame, asked: pd.DataFrame, cosine: float) -> pd.DataFrame:
    """For each asked vector the number of vectors linked in this shard, and edges that connect what is linked."""
    out = pd.DataFrame({"vec_id": [], "links": [], "other": []}, dtype="int64")
    if shard.empty or asked.empty:
        return out
    x, q = (np.frombuffer(b"".join(t["unit"]), np.float64).reshape(len(t), -1) for t in (shard, asked))
    ids, weight, asking = shard["vec_id"].to_numpy(), shard["n"].to_numpy(), asked["vec_id"].to_numpy()
    links = np.zeros(len(q), np.int64)
    nodes = np.unique(np.r_[ids, asking])
    label, at_x, at_q = np.arange(len(nodes)), np.searchsorted(nodes, ids), np.searchsorted(nodes, asking)
    for a, b in SmallWorld(x.astype(np.float32)).within(q.astype(np.float32), cosine):
        good = (np.einsum("ij,ij->i", q[a], x[b]) >= cosine) & (asking[a] != ids[b])
        a, b = a[good], b[good]
        np.add.at(links, a, weight[b])
        left, right = at_q[a], at_x[b]
        while len(left):
            # Join the groups of both ends under the smaller label, then let every node follow its label.
            one, two = label[left], label[right]
            apart = one != two
            left, right, one, two = left[apart], right[apart], one[apart], two[apart]
            np.minimum.at(label, np.maximum(one, two), np.minimum(one, two))
            while (label != label[label]).any():
                label = label[label]
    some, joined = np.flatnonzero(links), np.flatnonzero(label != np.arange(len(nodes)))
    return pd.concat([out, pd.DataFrame({"vec_id": asking[some], "links": links[some], "other": asking[some]}),
                      pd.DataFrame({"vec_id": nodes[joined], "links": 0, "other": nodes[label[joined]]})])


def vector_groups(vectors: DataFrame, cosine: float = 0.9, shard_rows: int = SHARD_ROWS,
                  block_rows: int = BLOCK_ROWS) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of `vectors` (vec_id, embedding).

    Vectors are linked if their cosine is at least `cosine`. n_links counts the
    other vectors linked directly; component_id is the smallest vec_id reachable;
    kept marks it. Vectors that are null, zero, empty or hold null or non-finite
    components are linked with nothing; vectors of different lengths never are.
    vec_id is expected to be unique.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    units = stored(rows.mapInArrow(_unit_vectors, "vec_id long, unit binary"), "units")
    classes = stored(units.groupBy("unit").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("n"))
                     .withColumn("size", F.octet_length("unit")), "classes")
    count = classes.count()
    shards, blocks = max(1, -(-count // shard_rows)), max(1, -(-count // block_rows))

    def each(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def dealt(n: int):
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    keys = ["size", "shard", "block"]
    held = classes.select("size", dealt(shards).alias("shard"), each(blocks).alias("block"), "vec_id", "n", "unit")
    asked = classes.select("size", each(shards).alias("shard"), dealt(blocks).alias("block"), "vec_id", "unit").toDF(
        "size", "shard", "block", "vec_id", "unit")
    found = stored(held.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(
        lambda s, q: _lookup(s, q, cosine), "vec_id long, links long, other long"), "found")
    groups = connected_components(found.where("vec_id <> other").select("vec_id", "other"))
    direct = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    by_class = (classes.join(direct, "vec_id", "left").join(groups.toDF("vec_id", "component"), "vec_id", "left")
                .select("unit", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"),
                        F.coalesce("component", "vec_id").alias("component")))
    of_vector = units.join(by_class, "unit").select("vec_id", "n_links", "component")
    return (rows.select("vec_id").join(of_vector, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def vector_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more."""
    return vector_groups(read_table(spark, tables_dir, "embeddings", "vec_id", "embedding"))

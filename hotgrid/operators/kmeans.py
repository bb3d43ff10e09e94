"""Distributed Lloyd iterations for many k-means models at once.

Every hotspot job needs centres that are an exact k-means local optimum:
each point belongs to its nearest centre (ties to the lower cluster), each
centre is the mean of its points, and no centre is empty.

Points are stored once, equal ones together with their number, in the order of a
space-filling curve, so that neighbouring rows are neighbours in space. One pass
over them is one Spark job for all models, and takes every model many Lloyd
iterations ahead:

* Blocks of neighbouring rows that can only belong to one centre count with their
  sums. Only points of blocks between centres are measured, and only against the
  centres that can be theirs.
* A point is settled if its centre stays the nearest however the centres move
  within a given room. Settled points leave their task as sums per centre. The
  others, those next to a border between cells, are few: the room is such that
  their number stays within LOOSE_POINTS, whatever the size of the table.
* For each model, a task iterates over the sums and the loose points, which gives
  the same centres as iterating over all points, until a centre leaves its room or
  nothing changes. The next pass starts from there.
* Where any local optimum will do, centres first get as much room as they need, and
  neighbouring loose points leave as weighted means. The less the centres still
  move, the narrower the borders and the finer the means, until all loose points
  leave one by one again. The number of passes so hardly depends on the size of the table.

An elbow sweep over 51 values of k reads the points once per pass, not 51 times;
in grouped fits each point is assigned only among the centres of its own group,
and a group with a third of the rows is spread over many tasks. Centres reach the
executors as a broadcast variable whose size is bounded by the number of centres,
which is checked; models beyond the bound take a further pass.

Seeds come from all points: runs of neighbouring rows are replaced by their mean
and number, and a task for each model reduces these few weighted means to k
seeds. Their number depends on k, not on the size of the table.

A cluster that loses all its points is re-seeded with the point farthest from
its centre (a second, rarer pass), which strictly lowers the cost, so the
loop terminates; if no point lies off the centres, the model keeps fewer
centres, one per distinct point.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import StorageLevel, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window
from hotgrid.session import ship_by_value

ship_by_value(__name__)

# Upper bound on the number of centres broadcast to executors in one pass.
MAX_BROADCAST_CENTRES = 2_000_000
# Rows x centres evaluated per NumPy block (2 MiB of doubles): small enough to
# stay in CPU cache, which more than doubles the speed of the distance kernel.
BLOCK_CELLS = 1 << 18
# Parts in which a model's candidate points are ranked before their best ones are ranked together.
RANKED_PARTS = 64
# Neighbouring rows that are assigned together where possible, rows that a task handles at a time and in all.
BLOCK_ROWS, CHUNK_ROWS, TASK_ROWS = 64, 1 << 17, 500_000
# Leading bits of a point's place on the curve that name the area in which it is stored.
AREA_BITS = 14
# Points near borders that leave a pass one by one: for one model, and for all models of a pass.
LOOSE_POINTS, ALL_LOOSE_POINTS = 200_000, 2_000_000
# How far centres may move between passes as a share of the distance to the next centre: on average, and a single one.
MOST_ROOM, MOST_SHARE = 0.25, 0.5
# Movement, as such a share, for which centres that did not move get room.
QUIET = 1e-3
# Iterations over the loose points between two passes.
STEPS = 10_000
# Passes of a model in which neighbouring loose points may leave as means.
ROUGH_PASSES = 30
# Where any local optimum will do, centres start with this share as room. Then they get what they needed in the pass
# before, and at least LEAST_ROOM if the loose points can leave one by one.
FIRST_ROOM, LEAST_ROOM = 0.1, 0.02
# Steps of the present length for which loose points that no border can reach are left alone.
REACH = 8
# Weighted means for each centre wanted that stand for all points when seeds are chosen.
MEANS_PER_CENTRE = 300
# Tasks at most in which models iterate.
MOST_STEP_TASKS = 400
ModelKey = tuple[int, int]  # (group id, model id)


# --------------------------------------------------------------------------- numpy kernels

def nearest(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest centre for every point, and the squared distance.

    Distances are accumulated dimension by dimension as sum((p - c)^2), and
    argmin takes the first minimum, so exact ties go to the lower index.
    Work is done in blocks of rows with in-place arithmetic to bound memory.
    """
    n = len(points)
    k = len(centres)
    labels = np.empty(n, dtype=np.int64)
    best = np.empty(n, dtype=np.float64)
    if n == 0:
        return labels, best
    step = max(1, BLOCK_CELLS // max(k, 1))
    cols = [np.ascontiguousarray(centres[:, j]) for j in range(centres.shape[1])]
    d2 = np.empty((min(step, n), k), dtype=np.float64)
    tmp = np.empty_like(d2)
    for lo in range(0, n, step):
        hi = min(n, lo + step)
        m = hi - lo
        acc, t = d2[:m], tmp[:m]
        for j, cj in enumerate(cols):
            target = acc if j == 0 else t
            np.subtract(points[lo:hi, j, None], cj[None, :], out=target)
            np.multiply(target, target, out=target)
            if j:
                np.add(acc, t, out=acc)
        lab = acc.argmin(axis=1)
        labels[lo:hi] = lab
        best[lo:hi] = acc[np.arange(m), lab]
    return labels, best


def _split_groups(gids: np.ndarray | None, n: int) -> Iterable[tuple[int, np.ndarray | None]]:
    if gids is None:
        yield 0, None
        return
    order = np.argsort(gids, kind="stable")
    sorted_g = gids[order]
    cuts = np.flatnonzero(np.diff(sorted_g)) + 1
    for idx in np.split(order, cuts):
        if len(idx):
            yield int(gids[idx[0]]), idx


def _by_model(gid: np.ndarray, mid: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
    """(group, model, row numbers) of the rows of each model."""
    order = np.lexsort((mid, gid))
    cuts = np.flatnonzero((np.diff(gid[order]) != 0) | (np.diff(mid[order]) != 0)) + 1
    for at in np.split(order, cuts):
        if len(at):
            yield int(gid[at[0]]), int(mid[at[0]]), at


# --------------------------------------------------------------------------- pass builders

def _stats_schema(d: int) -> T.StructType:
    fields = [
        T.StructField("gid", T.IntegerType()),
        T.StructField("mid", T.IntegerType()),
        T.StructField("cluster", T.IntegerType()),
        T.StructField("n", T.LongType()),
    ]
    fields += [T.StructField(f"s{j}", T.DoubleType()) for j in range(d)]
    fields += [T.StructField("sse", T.DoubleType())]
    return T.StructType(fields)


def _rows(gid: int, mid: int, cluster: np.ndarray | int, n: np.ndarray, sums: np.ndarray, sse: np.ndarray | float) -> pd.DataFrame:
    return pd.DataFrame({"gid": np.full(len(n), gid, np.int32), "mid": np.int32(mid), "cluster": np.int32(cluster),
                         "n": n.astype(np.int64), **{f"s{j}": c for j, c in enumerate(sums.T)}, "sse": sse})


def _chunks(batches: Iterator[pd.DataFrame], features: list[str], grouped: bool) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(group, points, number of rows at each) in chunks of many Arrow batches, from rows of points."""
    held, size = [], 0

    def split() -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        pdf = pd.concat(held, ignore_index=True)
        pts, n = pdf[features].to_numpy(dtype=np.float64), pdf["_n"].to_numpy(dtype=np.int64)
        for gid, idx in _split_groups(pdf["_gid"].to_numpy(dtype=np.int64) if grouped else None, len(pts)):
            yield (gid, pts, n) if idx is None else (gid, pts[idx], n[idx])

    for pdf in batches:
        if len(pdf):
            held.append(pdf)
            size += len(pdf)
        if size >= CHUNK_ROWS:
            yield from split()
            held, size = [], 0
    if held:
        yield from split()


def _numbers(packed: bytes, width: int) -> np.ndarray:
    return np.frombuffer(packed, np.float64).reshape(-1, width)


def _stored(batches: Iterator[pd.DataFrame], d: int) -> Iterator[tuple[int, _Blocks]]:
    """(group, blocks) of the chunks that `_pack_fn` stored."""
    for pdf in batches:
        for gid, rows, points, summary in zip(pdf["_gid"], pdf["_rows"], pdf["_points"], pdf["_blocks"]):
            yield int(gid), _Blocks(_numbers(points, d + 1), rows, _numbers(summary, 2 * d + 3))


def _pack_fn(features: list[str], grouped: bool):
    """Chunks of neighbouring points as one row each, with the sums of their blocks, so that a pass need not work them out."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for gid, pts, n in _chunks(batches, features, grouped):
            fill = -len(pts) % BLOCK_ROWS
            table = np.column_stack([np.concatenate([pts, np.repeat(pts[-1:], fill, 0)]), np.concatenate([n, np.zeros(fill)])])
            yield pd.DataFrame({"_gid": [gid], "_rows": [len(pts)], "_points": [table.tobytes()],
                                "_blocks": [_summary(table).tobytes()]})

    return run


class _Sums:
    """Number, offsets from the centre and squared error of the points that joined each centre."""

    def __init__(self, centres: np.ndarray):
        self.centres = centres
        self.n, self.offsets, self.sse = np.zeros(len(centres)), np.zeros(centres.shape), np.zeros(len(centres))

    def add(self, label: np.ndarray, n: np.ndarray, offsets: np.ndarray, sse: np.ndarray) -> None:
        k = len(self.centres)
        self.n += np.bincount(label, n, k)
        self.sse += np.bincount(label, sse, k)
        for j, c in enumerate(offsets.T):
            self.offsets[:, j] += np.bincount(label, c, k)

    def add_points(self, label: np.ndarray, pts: np.ndarray, n: np.ndarray) -> None:
        off = pts - self.centres[label]
        self.add(label, n, off * n[:, None], (off ** 2).sum(1) * n)


def _stats_fn(features: list[str], grouped: bool, bc, kept: bool):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        models = bc.value  # gid -> list of (mid, centres)
        acc: dict[ModelKey, _Sums] = {}
        chunks = ((g, *b.rows()) for g, b in _stored(batches, len(features))) if kept else _chunks(batches, features, grouped)
        for gid, pts, n in chunks:
            for mid, cen in models.get(gid, ()):
                acc.setdefault((gid, mid), _Sums(cen)).add_points(nearest(pts, cen)[0], pts, n)
        for (gid, mid), st in acc.items():
            yield _rows(gid, mid, np.arange(len(st.n)), st.n, st.offsets, st.sse)

    return run


# --------------------------------------------------------------------------- many iterations per pass

def _spacing(centres: np.ndarray) -> np.ndarray:
    """Distance from every centre to the next one."""
    out = np.full(len(centres), np.inf)
    step = max(1, BLOCK_CELLS // len(centres))
    for lo in range(0, len(centres), step):
        d2 = sum((c[lo:lo + step, None] - c) ** 2 for c in centres.T)
        d2[np.arange(len(d2)), np.arange(lo, lo + len(d2))] = np.inf
        out[lo:lo + step] = np.sqrt(d2.min(1))
    return np.where(np.isfinite(out), out, 1.0)


def _room(centres: np.ndarray, share: float, last: PassStats | None) -> np.ndarray:
    """Distances of which every centre may move `share`: those to the next centre, dealt by how far each moved before."""
    space = _spacing(centres)
    if last is None or len(last.moved) != len(centres):
        return space
    moving = last.moved / np.maximum(space, 1e-9) + QUIET
    usual = (moving * last.counts).sum() / last.counts.sum()
    return space * np.minimum(moving / usual, MOST_SHARE / share)


def _possible(places: np.ndarray, radius: np.ndarray | float, centres: np.ndarray, room: np.ndarray, rows: int = 1):
    """Centres that can be nearest to a point within `radius` of each place while all centres stay in their room.

    Yields (places, centres of each in ascending order) in slices of places with similar numbers of centres;
    `rows` points of each place will be compared with them. Places with one centre come in slices of width one.
    """
    step = max(1, 4 * BLOCK_CELLS // len(centres))
    for lo in range(0, len(places), step):
        part = places[lo:lo + step]
        dist = np.sqrt(sum((p[:, None] - c) ** 2 for p, c in zip(part.T, centres.T)))
        own = dist.argmin(1)
        wide = radius[lo:lo + step] if isinstance(radius, np.ndarray) else radius
        reach = dist[np.arange(len(part)), own] + room[own] + 2 * wide
        # The slack covers rounding.
        near = dist - room <= (reach * (1 + 1e-9) + 1e-9)[:, None]
        many = near.sum(1)
        kind = np.ceil(np.log2(many)).astype(int)
        for one in np.unique(kind):
            at = np.flatnonzero(kind == one)
            if one == 0:
                yield lo + at, own[at, None]
                continue
            width = int(many[at].max())
            size = max(1, 4 * BLOCK_CELLS // (width * rows))
            for some in (at[i:i + size] for i in range(0, len(at), size)):
                # Centres beyond a place's own number only fill up the row: they are farther than the others.
                yield lo + some, np.argsort(~near[some], axis=1, kind="stable")[:, :width]


class _Loose(_Sums):
    """Sums of the settled points of a task for one model, and its loose points.

    Up to `most` loose points are kept one by one. With `density`, neighbours are merged instead, so that
    up to `density` means are left for each stored point.
    """

    def __init__(self, centres: np.ndarray, spacing: np.ndarray, share: float, most: int, density: float):
        super().__init__(centres)
        self.spacing, self.share, self.most, self.density = spacing, share, most, density
        self.loose: list[tuple[np.ndarray, ...]] = []
        self.held = self.merged = 0

    def assign(self, blocks: _Blocks) -> None:
        before = len(self.loose)
        for at, cand in _possible(blocks.middle, blocks.radius, self.centres, self.share * self.spacing, BLOCK_ROWS):
            if cand.shape[1] == 1:
                self.add(cand[:, 0], *blocks.sums(at, self.centres[cand[:, 0]]))
                continue
            pts, n = blocks.points[at], blocks.n[at]
            d = np.zeros((*n.shape, cand.shape[1]))
            for j in range(pts.shape[2]):
                d += (pts[:, :, None, j] - self.centres[cand, j][:, None]) ** 2
            first = d.argmin(2)[:, :, None]
            np.sqrt(d, out=d)
            space = self.spacing[cand]
            mine = np.take_along_axis(space[:, None], first, 2)
            margin = (d - np.take_along_axis(d, first, 2)) / (space[:, None] + mine)
            np.put_along_axis(margin, first, np.inf, 2)
            margin = margin.min(2).ravel()
            label = np.take_along_axis(cand[:, None], first, 2).ravel()
            pts, n = pts.reshape(-1, pts.shape[2]), n.ravel()
            loose = (margin <= self.share) & (n > 0)
            self.add_points(label[~loose], pts[~loose], n[~loose])
            place = (at[:, None] * BLOCK_ROWS + np.arange(BLOCK_ROWS)).ravel()
            self.loose.append((margin[loose], label[loose], pts[loose], n[loose], place[loose]))
            self.held += int(loose.sum())
            if not self.density and self.held > 2 * self.most:
                self.trim()
        if self.density and len(self.loose) > before:
            columns = [np.concatenate(c) for c in zip(*self.loose[before:])]
            self.loose[before:] = [self.merge(*columns, max(1, int(self.density * blocks.n.size)))]

    def merge(self, margin: np.ndarray, label: np.ndarray, pts: np.ndarray, n: np.ndarray, place: np.ndarray, most: int):
        """Replace runs of neighbours with the same centre by their means, which have that centre too."""
        if len(n) <= most:
            return margin, label, pts, n, place
        order = np.lexsort((place, label))
        label, n, place = label[order], n[order], place[order]
        off = pts[order] - self.centres[label]
        first = np.searchsorted(label, label)
        start = np.flatnonzero((np.arange(len(n)) - first) % -(-len(n) // most) == 0)
        total, own = np.add.reduceat(n, start), label[start]
        mean = np.add.reduceat(off * n[:, None], start) / total[:, None]
        spread = np.add.reduceat((off ** 2).sum(1) * n, start) - (mean ** 2).sum(1) * total
        self.sse += np.bincount(own, spread, len(self.centres))
        self.merged += len(n) - len(start)
        return margin[order][start], own, self.centres[own] + mean, total, place[start]

    def trim(self) -> None:
        """Keep the points nearest to borders; the others are settled if centres move less than they lie off."""
        if not self.loose or self.density:
            return
        margin, label, pts, n, place = (np.concatenate(c) for c in zip(*self.loose))
        if len(n) > self.most:
            order = np.argpartition(margin, self.most)
            keep, rest = order[:self.most], order[self.most:]
            self.share = float(margin[rest].min())
            self.add_points(label[rest], pts[rest], n[rest])
            margin, label, pts, n, place = margin[keep], label[keep], pts[keep], n[keep], place[keep]
        self.loose, self.held = [(margin, label, pts, n, place)], len(n)


def _summary(table: np.ndarray) -> np.ndarray:
    """For each block of points (with their numbers in the last column): middle, radius, number, offsets and squares."""
    table = table.reshape(-1, BLOCK_ROWS, table.shape[1])
    pts, n = table[:, :, :-1], table[:, :, -1]
    middle = (pts.min(1) + pts.max(1)) / 2
    off = pts - middle[:, None]
    d2 = (off ** 2).sum(2)
    return np.column_stack([middle, np.sqrt(d2.max(1)), n.sum(1), (off * n[:, :, None]).sum(1), (d2 * n).sum(1)])


class _Blocks:
    """Neighbouring points in blocks of BLOCK_ROWS; the last one is filled up with points that count 0 times."""

    def __init__(self, table: np.ndarray, size: int, summary: np.ndarray):
        d = table.shape[1] - 1
        self.size, self.table = size, table.reshape(-1, BLOCK_ROWS, d + 1)
        self.points, self.n = self.table[:, :, :d], self.table[:, :, d]
        self.middle, self.radius, self.total = summary[:, :d], summary[:, d], summary[:, d + 1]
        self.offsets, self.squares = summary[:, d + 2:-1], summary[:, -1]

    def rows(self) -> tuple[np.ndarray, np.ndarray]:
        """The points and their numbers."""
        table = self.table.reshape(-1, self.table.shape[2])[:self.size]
        return table[:, :-1], table[:, -1]

    def sums(self, at: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Number, offsets and squared distance of the points of whole blocks from one centre for each."""
        away, n, off = self.middle[at] - centres, self.total[at], self.offsets[at]
        return n, off + n[:, None] * away, self.squares[at] + 2 * (away * off).sum(1) + n * (away ** 2).sum(1)


def _loose_schema() -> str:
    return "gid int, mid int, part int, share double, merged long, sums binary, loose binary"


def _loose_fn(d: int, bc):
    """One row for each model: the sums of its settled points in this task, and the loose points."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        models = bc.value  # gid -> list of (mid, centres, spacing, share, most loose points, means for each point)
        acc: dict[ModelKey, _Loose] = {}
        for gid, blocks in _stored(batches, d):
            for mid, *model in models.get(gid, ()):
                acc.setdefault((gid, mid), _Loose(*model)).assign(blocks)
        context = TaskContext.get()
        for (gid, mid), st in acc.items():
            st.trim()
            loose = [np.column_stack([pts, n]) for _, _, pts, n, _ in st.loose]
            yield pd.DataFrame({"gid": [gid], "mid": [mid], "part": [context.partitionId() if context else 0], "share": [st.share],
                                "merged": [st.merged], "sums": [np.column_stack([st.offsets, st.n, st.sse]).tobytes()],
                                "loose": [np.concatenate(loose).tobytes() if loose else b""]})

    return run


def _farthest_move(now: np.ndarray, before: np.ndarray) -> float:
    return float(np.sqrt(((now - before) ** 2).sum(1).max()))


def _iterate(cen: np.ndarray, room: np.ndarray, settled: _Sums, pts: np.ndarray, n: np.ndarray, reseed: bool,
             whole: bool = True) -> tuple[np.ndarray, _Sums, int]:
    """Centres after as many iterations over `settled` and the loose points as allowed, the sums of the first one, and how
    many points it moved (-1: unknown, as it is if the points are not `whole` but means of others)."""
    near = [(rows, cand, [np.ascontiguousarray(c) for c in pts[rows].T]) for rows, cand in _possible(pts, 0.0, cen, room)]
    label, gap = np.zeros(len(pts), np.int64), np.full(len(pts), np.inf)
    now, seen, reach, length, first, changed = cen, None, 0.0, 0.0, None, -1
    for step in range(STEPS):
        before = label.copy()
        if seen is None or _farthest_move(now, seen) > reach:
            for rows, cand, columns in near:
                d2 = sum((p[:, None] - c[cand]) ** 2 for p, c in zip(columns, now.T))
                own = d2.argmin(1)
                label[rows] = cand[np.arange(len(rows)), own]
                if cand.shape[1] > 1:
                    two = np.sqrt(np.partition(d2, 1, axis=1)[:, :2])
                    gap[rows] = two[:, 1] - two[:, 0]
            # Until centres have moved by `reach`, only points this near to a border can change theirs.
            seen, reach = now, REACH * length
            open_ = gap <= 2 * reach * (1 + 1e-6) + 1e-6
            rest = _Sums(cen)
            rest.add(np.arange(len(cen)), settled.n, settled.offsets, settled.sse)
            rest.add_points(label[~open_], pts[~open_], n[~open_])
            some = [(rows[o], cand[o], [c[o] for c in columns]) for rows, cand, columns in near if (o := open_[rows]).any()]
            open_pts, open_n = pts[open_], n[open_]
        else:
            for rows, cand, columns in some:
                d2 = sum((p[:, None] - c[cand]) ** 2 for p, c in zip(columns, now.T))
                label[rows] = cand[np.arange(len(rows)), d2.argmin(1)]
        if step == 1 and certain and whole:
            changed = int((label != before).sum())
        if step and (label == before).all():
            break
        total = _Sums(cen)
        total.add(np.arange(len(cen)), rest.n, rest.offsets, rest.sse)
        total.add_points(label[open_], open_pts, open_n)
        first = first or total
        full = total.n > 0
        last, now = now, now.copy()
        now[full] = cen[full] + total.offsets[full] / total.n[full, None]
        length = _farthest_move(now, last)
        certain = (np.sqrt(((now - cen) ** 2).sum(1)) < room * (1 - 1e-6)).all()
        # Beyond the room, settled points may be nearer to another centre. To leave them for the next pass still
        # lowers the cost, but follows other centres than iterating over all points.
        if not full.all() if reseed else not certain:
            break
    return now, first, changed


def _steps_fn(d: int, bc, reseed: bool):
    """For one model: sums of all points at the given centres, and the centres after as many iterations as its rows allow."""

    def run(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        gid, mid = map(int, key)
        cen, spacing = next(m[1:3] for m in bc.value[gid] if m[0] == mid)
        # Rows arrive in any order; sums in a fixed one give equal results each time.
        pdf = pdf.sort_values("part")
        room, merged = pdf["share"].min() * spacing, int(pdf["merged"].sum())
        settled = _Sums(cen)
        for sums in pdf["sums"]:
            sums = _numbers(sums, d + 2)
            settled.add(np.arange(len(cen)), sums[:, d], sums[:, :d], sums[:, d + 1])
        loose = _numbers(b"".join(pdf["loose"]), d + 1)
        pts, n = loose[:, :d], loose[:, d]
        now, first, changed = _iterate(cen, room, settled, pts, n, reseed, not merged)
        out = _rows(gid, mid, np.arange(len(cen)), first.n, first.offsets, first.sse)
        return out.assign(**{f"c{j}": c for j, c in enumerate(now.T)}, changed=changed, loose=len(pts) + merged)

    return run


# --------------------------------------------------------------------------- order in space

def _curve_bits(dim: int) -> int:
    return min(20, 62 // dim)


def _curve(low: list[float], width: float, features: list[str]) -> Column:
    """Place of a point on a curve through space that keeps neighbours together (Z-order)."""
    bits = _curve_bits(len(features))

    @F.pandas_udf("long")
    def place(*columns: pd.Series) -> pd.Series:
        code = np.zeros(len(columns[0]), np.int64)
        for j, (c, lo) in enumerate(zip(columns, low)):
            share = np.clip(np.nan_to_num((c.to_numpy(dtype=np.float64) - lo) / width), 0, 1)
            cell = (share * ((1 << bits) - 1)).astype(np.int64)
            for b in range(bits):
                code |= ((cell >> b) & 1) << (b * len(columns) + j)
        return pd.Series(code)

    return place(*features)


def _means_fn(d: int, rows_per_mean: dict[int, int]):
    """Means and numbers of runs of neighbouring points; runs that reach far are halved until they are as close as the others."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for gid, blocks in _stored(batches, d):
            if gid not in rows_per_mean:
                continue
            pts, n = blocks.rows()
            centre = pts.mean(0)
            off = pts - centre
            sums = np.vstack([np.zeros(d + 2), np.cumsum(np.column_stack([off * n[:, None], n, (off ** 2).sum(1) * n]), 0)])
            start = np.arange(0, len(pts), rows_per_mean[gid])
            end = np.append(start[1:], len(pts))
            usual, means = None, []
            while len(start):
                part = sums[end] - sums[start]
                spread = part[:, -1] - (part[:, :-2] ** 2).sum(1) / part[:, -2]
                usual = spread.mean() if usual is None else usual
                split = (spread > usual) & (end - start > 1)
                done = part[~split]
                means.append(np.column_stack([centre + done[:, :-2] / done[:, -2:-1], done[:, -2]]))
                start, end = start[split], end[split]
                middle = (start + end) // 2
                start, end = np.concatenate([start, middle]), np.concatenate([middle, end])
            yield pd.DataFrame({"gid": [gid], "means": [np.concatenate(means).tobytes()]})

    return run


def _seeds_fn(d: int, seed: int):
    """Starting centres of one model from the means of its group."""

    def run(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        gid, k = map(int, key)
        means = _numbers(b"".join(pdf["means"]), d + 1)
        # Rows arrive in any order; sums in a fixed one give equal results each time.
        means = means[np.lexsort(means.T)]
        pts, n = means[:, :d], means[:, d]
        return pd.DataFrame({"gid": [gid], "mid": [k], "centres": [settle(pts, n, kmeanspp(pts, k, seed + k, weights=n)).tobytes()]})

    return run


def _far_schema(d: int) -> T.StructType:
    fields = [
        T.StructField("gid", T.IntegerType()),
        T.StructField("mid", T.IntegerType()),
        T.StructField("d2", T.DoubleType()),
    ]
    fields += [T.StructField(f"f{j}", T.DoubleType()) for j in range(d)]
    return T.StructType(fields)


def _top_distinct(pts: np.ndarray, d2: np.ndarray, m: int) -> tuple[np.ndarray, np.ndarray]:
    """The m points with the largest d2 > 0, distinct, ordered by d2 descending."""
    keep = d2 > 0
    pts, d2 = pts[keep], d2[keep]
    if len(pts) == 0:
        return pts, d2
    order = np.lexsort(tuple(pts[:, j] for j in reversed(range(pts.shape[1]))) + (-d2,))
    pts, d2 = pts[order], d2[order]
    _, first = np.unique(pts, axis=0, return_index=True)
    first.sort()
    pts, d2 = pts[first], d2[first]
    order = np.argsort(-d2, kind="stable")[:m]
    return pts[order], d2[order]


def _far_of(blocks: _Blocks, centres: np.ndarray | None, need: int) -> tuple[np.ndarray, np.ndarray]:
    """The `need` distinct points farthest from the centres, and their squared distances."""
    pts, _ = blocks.rows()
    if centres is None or len(centres) == 0:
        return _top_distinct(pts, np.full(len(pts), np.inf), need)
    # Blocks are measured by how far their points can be, until no other block can hold a farther one.
    most = np.sqrt(nearest(blocks.middle, centres)[1]) + blocks.radius
    order = np.argsort(-most, kind="stable")
    best, lo, step = (pts[:0], np.zeros(0)), 0, 1 + need // BLOCK_ROWS
    while lo < len(order) and (len(best[1]) < need or most[order[lo]] * (1 + 1e-9) + 1e-9 >= np.sqrt(best[1][-1])):
        some = blocks.points[order[lo:lo + step]].reshape(-1, pts.shape[1])
        best = _top_distinct(np.vstack([best[0], some]), np.concatenate([best[1], nearest(some, centres)[1]]), need)
        lo, step = lo + step, 2 * step
    return best


def _far_fn(d: int, bc):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        models = bc.value  # gid -> list of (mid, centres or None, how many points)
        best: dict[ModelKey, tuple[np.ndarray, np.ndarray]] = {}
        for gid, blocks in _stored(batches, d):
            for mid, cen, need in models.get(gid, ()):
                cand_p, cand_d = _far_of(blocks, cen, need)
                old = best.get((gid, mid))
                if old is not None:
                    cand_p = np.vstack([old[0], cand_p])
                    cand_d = np.concatenate([old[1], cand_d])
                    cand_p, cand_d = _top_distinct(cand_p, cand_d, need)
                best[(gid, mid)] = (cand_p, cand_d)
        out = []
        for (gid, mid), (p, dd) in best.items():
            if len(p) == 0:
                continue
            cols = {"gid": np.full(len(p), gid, np.int32), "mid": np.full(len(p), mid, np.int32), "d2": dd}
            for j in range(d):
                cols[f"f{j}"] = p[:, j]
            out.append(pd.DataFrame(cols))
        if out:
            yield pd.concat(out, ignore_index=True)

    return run


# --------------------------------------------------------------------------- results

@dataclass
class ModelFit:
    """Fitted centres of one model and the statistics of their cells."""
    centres: np.ndarray
    counts: np.ndarray
    sse: np.ndarray
    iterations: int = 0
    converged: bool = False

    @property
    def cost(self) -> float:
        return float(self.sse.sum())


@dataclass
class PassStats:
    counts: np.ndarray
    offsets: np.ndarray
    sse: np.ndarray
    #: After further iterations: the centres, how many points the first of them moved (-1: unknown), and how many were loose.
    ahead: np.ndarray | None = None
    changed: int = -1
    loose: int = 0
    #: How far each centre moved in these iterations.
    moved: np.ndarray | None = None


# --------------------------------------------------------------------------- engine

class Lloyd:
    """Lloyd iterations over a fixed point table for a set of models.

    `points` holds the feature columns and, when `group_col` is given, a group
    column; a point then only belongs to the models of its own group. Group
    values are mapped to small integer ids (null is a group of its own).
    """

    def __init__(self, spark: SparkSession, points: DataFrame, features: list[str],
                 group_col: str | None = None, keep: bool = True):
        """`keep` stores the points for further passes; turn it off for a single one."""
        self.spark = spark
        self.features = list(features)
        self.dim = len(self.features)
        self.group_col = group_col
        self.group_values: list = [None]
        df = points
        if group_col is not None:
            vals = sorted((r[0] for r in df.select(group_col).distinct().collect()), key=lambda v: (v is None, v))
            self.group_values = vals
            ids = spark.createDataFrame(
                list(enumerate(vals)),
                T.StructType([T.StructField("_gid", T.IntegerType()), T.StructField("_group", df.schema[group_col].dataType)]))
            df = df.join(F.broadcast(ids), F.col(group_col).eqNullSafe(F.col("_group"))).select("_gid", *self.features)
        else:
            df = df.select(*self.features)
        self.kept = keep
        self.points = self._in_order(df) if keep else df.withColumn("_n", F.lit(1).cast("long"))
        #: Number of different points of each group.
        self.sizes: dict[int, int] = {}
        if keep:
            self.sizes = {r[0]: r[1] for r in self.points.groupBy("_gid").agg(F.sum("_rows")).collect()}

    def _in_order(self, df: DataFrame) -> DataFrame:
        """Store each different point once, with its number `_n`, neighbours in space next to each other."""
        # The outermost points may be far off; without them the curve tells the others apart.
        rows, *ranges = df.agg(F.count(F.lit(1)), *(F.percentile_approx(c, [0.001, 0.999], 1000) for c in self.features)).first()
        ranges = [r or [0.0, 0.0] for r in ranges]
        width = max(hi - lo for lo, hi in ranges)
        code = _curve([lo for lo, _ in ranges], width if 0 < width < np.inf else 1.0, self.features)
        keys = ["_gid"] if self.grouped else []
        parts = max(min(self.spark.sparkContext.defaultParallelism, rows // 5000), rows // TASK_ROWS, 1)
        different = df.groupBy(*keys, *self.features).agg(F.count(F.lit(1)).alias("_n")).withColumn("_place", code)
        # Whole areas are dealt by hash: unlike sampled ranges, this gives equal seeds and so equal results each time.
        area = F.shiftright("_place", max(0, _curve_bits(self.dim) * self.dim - AREA_BITS))
        rows = different.repartition(parts, *keys, area).sortWithinPartitions(*keys, "_place", *self.features).drop("_place")
        return rows.mapInPandas(_pack_fn(self.features, self.grouped), "_gid int, _rows long, _points binary, _blocks binary").persist(
            StorageLevel.MEMORY_AND_DISK)

    def close(self) -> None:
        self.points.unpersist()

    def __enter__(self) -> Lloyd:
        return self

    def __exit__(self, *exc) -> None:
        self.close()

    @property
    def grouped(self) -> bool:
        return self.group_col is not None

    def _passes(self, models: dict[ModelKey, tuple]) -> Iterator[dict[int, list]]:
        """Models (centres first) by group, in lots whose centres stay within the broadcast bound."""
        lot: dict[int, list] = {}
        total = 0
        for (gid, mid), (cen, *rest) in models.items():
            size = 0 if cen is None else len(cen)
            if size > MAX_BROADCAST_CENTRES:
                raise ValueError(f"{size} centres exceed the broadcast bound {MAX_BROADCAST_CENTRES}")
            if lot and total + size > MAX_BROADCAST_CENTRES:
                yield lot
                lot, total = {}, 0
            lot.setdefault(gid, []).append((mid, cen, *rest))
            total += size
        if lot:
            yield lot

    # -- passes ------------------------------------------------------------

    def stats(self, centres: dict[ModelKey, np.ndarray]) -> dict[ModelKey, PassStats]:
        """One assignment pass: per model and cluster, count, offset sums and squared error."""
        d = self.dim
        out = {key: PassStats(np.zeros(len(c), np.int64), np.zeros((len(c), d)), np.zeros(len(c))) for key, c in centres.items()}
        sums = ["n", *(f"s{j}" for j in range(d)), "sse"]
        for lot in self._passes({key: (np.asarray(c, dtype=np.float64),) for key, c in centres.items()}):
            bc = self.spark.sparkContext.broadcast(lot)
            try:
                partial = self.points.mapInPandas(_stats_fn(self.features, self.grouped, bc, self.kept), _stats_schema(d))
                self._read(partial.groupBy("gid", "mid", "cluster").agg(*(F.sum(c).alias(c) for c in sums)), out)
            finally:
                bc.destroy()
        return out

    def _read(self, table: DataFrame, out: dict[ModelKey, PassStats]) -> None:
        rows = table.toArrow()
        col = {name: rows.column(name).to_numpy() for name in rows.column_names}
        for gid, mid, at in _by_model(col["gid"], col["mid"]):
            st, c = out[(gid, mid)], col["cluster"][at]
            st.counts[c], st.sse[c] = col["n"][at], col["sse"][at]
            for j in range(self.dim):
                st.offsets[c, j] = col[f"s{j}"][at]
                if "changed" in col:
                    st.ahead[c, j] = col[f"c{j}"][at]
            if "changed" in col:
                st.changed, st.loose = int(col["changed"][at[0]]), int(col["loose"][at[0]])

    def ahead(self, centres: dict[ModelKey, np.ndarray], share: dict[ModelKey, float], reseed: bool,
              last: dict[ModelKey, PassStats], rough: set[ModelKey]) -> dict[ModelKey, PassStats]:
        """As `stats`, and the centres after the Lloyd iterations that are certain without a further pass.

        `share` limits how far centres may move on average, as a part of the distance to the next one.
        Those that moved far in the pass before (`last`) get more room, the others less. For models in `rough`,
        neighbouring loose points may be merged: only their first iteration is that of all points.
        """
        d = self.dim
        out = {key: PassStats(np.zeros(len(c), np.int64), np.zeros((len(c), d)), np.zeros(len(c)), c.copy())
               for key, c in centres.items()}
        tasks = self.points.rdd.getNumPartitions()
        models = {}
        for key, c in centres.items():
            if len(c):
                size = self.sizes[key[0]]
                holding = 1 + tasks * size // sum(self.sizes.values())
                most = self._most_loose(len(centres))
                models[key] = (c, _room(c, share[key], last.get(key)), share[key], 1 + 2 * most // holding,
                               2 * most / size if key in rough else 0.0)
        schema = T.StructType(_stats_schema(d).fields + [T.StructField(f"c{j}", T.DoubleType()) for j in range(d)]
                              + [T.StructField("changed", T.LongType()), T.StructField("loose", T.LongType())])
        for lot in self._passes(models):
            bc = self.spark.sparkContext.broadcast(lot)
            try:
                rows = self.points.mapInPandas(_loose_fn(d, bc), _loose_schema())
                # A model's iterations take one task about a second, so few models share one.
                parts = min(MOST_STEP_TASKS, 2 * sum(map(len, lot.values())))
                self._read(rows.repartition(parts, "gid", "mid").groupBy("gid", "mid").applyInPandas(_steps_fn(d, bc, reseed), schema), out)
            finally:
                bc.destroy()
        for key, st in out.items():
            # Centres that are dealt anew after this pass have not moved from a known place.
            st.moved = np.sqrt(((st.ahead - centres[key]) ** 2).sum(1)) if not reseed or (st.counts > 0).all() else np.zeros(0)
        return out

    @staticmethod
    def _most_loose(models: int) -> int:
        return min(LOOSE_POINTS, ALL_LOOSE_POINTS // models)

    def farthest(self, centres: dict[ModelKey, np.ndarray], need: dict[ModelKey, int]) -> dict[ModelKey, np.ndarray]:
        """Up to need[key] distinct points farthest from the model's centres (distance > 0)."""
        d = self.dim
        fcols = [f"f{j}" for j in range(d)]
        out = {key: np.zeros((0, d)) for key in need}
        for lot in self._passes({key: (centres.get(key), int(m)) for key, m in need.items()}):
            bc = self.spark.sparkContext.broadcast(lot)
            try:
                cand = self.points.mapInPandas(_far_fn(d, bc), _far_schema(d))
                cand = cand.groupBy("gid", "mid", *fcols).agg(F.max("d2").alias("d2"))
                top = F.col("rk") <= max(need.values())
                # Ranking parts of a model's points first keeps all but the best of each from meeting in one task.
                for dealt in ([F.hash(*fcols) % RANKED_PARTS], []):
                    w = Window.partitionBy("gid", "mid", *dealt).orderBy(F.desc("d2"), *fcols)
                    cand = cand.withColumn("rk", F.row_number().over(w)).where(top)
                rows = cand.toArrow()
            finally:
                bc.destroy()
            col = {name: rows.column(name).to_numpy() for name in rows.column_names}
            for gid, mid, at in _by_model(col["gid"], col["mid"]):
                at = at[np.argsort(col["rk"][at])][:need[(gid, mid)]]
                out[(gid, mid)] = np.column_stack([col[f][at] for f in fcols])
        return out

    def seeds(self, ks: dict[int, list[int]], seed: int) -> dict[ModelKey, np.ndarray]:
        """Starting centres for every (group, k), from weighted means that stand for all points of the group."""
        run = {g: 1 + self.sizes.get(g, 0) // (MEANS_PER_CENTRE * max(k)) for g, k in ks.items()}
        means = self.points.mapInPandas(_means_fn(self.dim, run), "gid int, means binary")
        models = self.spark.createDataFrame([(g, k) for g, group_ks in ks.items() for k in group_ks], "gid int, mid int")
        parts = min(MOST_STEP_TASKS, 2 * sum(map(len, ks.values())))
        rows = means.join(F.broadcast(models), "gid").repartition(parts, "gid", "mid").groupBy("gid", "mid").applyInPandas(
            _seeds_fn(self.dim, seed), "gid int, mid int, centres binary").collect()
        found = {(r["gid"], r["mid"]): _numbers(r["centres"], self.dim) for r in rows}
        return {(g, k): found.get((g, k), np.zeros((0, self.dim))) for g, group_ks in ks.items() for k in group_ks}

    # -- iteration ---------------------------------------------------------

    def fit(self, init: dict[ModelKey, np.ndarray], target_k: dict[ModelKey, int] | None = None,
            max_iter: int = 1000, tol: float = 1e-9, reseed: bool = True) -> dict[ModelKey, ModelFit]:
        """Iterate every model from `init` to a k-means fixed point.

        A model has converged when no point changes its centre or no centre moves
        by more than `tol` (relative to max(1, |coordinate|)) and, with `reseed`,
        none is empty. Each returned centre is the mean of its cell up to `tol`,
        and the costs belong to them. Without `reseed`, empty centres stay in place.
        Raises RuntimeError if a model still moves after `max_iter` passes.
        """
        cur = {k: np.asarray(v, dtype=np.float64).reshape(-1, self.dim) for k, v in init.items()}
        target = dict(target_k) if target_k else {k: len(v) for k, v in cur.items()}
        exhausted: set[ModelKey] = set()
        done: dict[ModelKey, ModelFit] = {}
        iters = dict.fromkeys(cur, 0)
        active = dict(cur)
        # Models that start short of their target k are topped up before iterating.
        short = {k: target[k] - len(v) for k, v in active.items() if reseed and len(v) < target[k]}
        if short:
            self._top_up(active, short, exhausted)
        share = {key: min(MOST_ROOM, self._most_loose(len(cur)) / max(1, self.sizes.get(key[0], 0))) for key in cur}
        # Without `reseed`, the iterations have to be those of all points.
        rough = {key for key in cur if reseed and share[key] < FIRST_ROOM}
        share |= dict.fromkeys(rough, FIRST_ROOM)
        last: dict[ModelKey, PassStats] = {}
        while active:
            stats = last = self.ahead(active, share, reseed, last, rough)
            nxt: dict[ModelKey, np.ndarray] = {}
            need: dict[ModelKey, int] = {}
            for key, cen in active.items():
                st = stats[key]
                iters[key] += 1
                nonempty = st.counts > 0
                moved = np.zeros_like(cen)
                moved[nonempty] = st.offsets[nonempty] / st.counts[nonempty, None]
                scale = np.maximum(1.0, np.abs(cen))
                shift = float(np.max(np.abs(moved) / scale)) if len(cen) else 0.0
                empty = int((~nonempty).sum())
                kept = cen[nonempty] + moved[nonempty]
                missing = target[key] - len(kept) if reseed else 0
                stable = (shift <= tol or st.changed == 0) and (not reseed or empty == 0)
                if stable and (missing <= 0 or key in exhausted):
                    if st.changed == 0:
                        # The points stay where they are when the centres move to their means.
                        cen, st.sse = cen + moved, np.maximum(st.sse - st.counts * (moved ** 2).sum(1), 0.0)
                    done[key] = ModelFit(cen, st.counts, st.sse, iters[key], True)
                elif iters[key] >= max_iter:
                    raise RuntimeError(f"model {key} still moved after {max_iter} passes")
                else:
                    nxt[key] = kept if reseed and empty else st.ahead
                    if missing > 0 and key not in exhausted:
                        need[key] = missing
                    single = min(MOST_ROOM, share[key] * min(4.0, self._most_loose(len(active)) / max(1, st.loose)))
                    if reseed and len(st.moved):
                        usual = float((st.moved / _spacing(cen) * st.counts).sum() / st.counts.sum())
                        if usual <= single or iters[key] >= ROUGH_PASSES:
                            rough.discard(key)
                        single = min(MOST_ROOM, usual) if key in rough else min(max(LEAST_ROOM, usual), single)
                    share[key] = single
            if need:
                self._top_up(nxt, need, exhausted)
            active = nxt
        return done

    def _top_up(self, centres: dict[ModelKey, np.ndarray], need: dict[ModelKey, int],
                exhausted: set[ModelKey]) -> None:
        far = self.farthest(centres, need)
        for key, m in need.items():
            pts = far.get(key, np.zeros((0, self.dim)))
            if len(pts) < m:
                exhausted.add(key)
            if len(pts):
                centres[key] = np.vstack([centres[key], pts]) if len(centres[key]) else pts


# --------------------------------------------------------------------------- initialisation

def kmeanspp(points: np.ndarray, k: int, seed: int, weights: np.ndarray | None = None,
             trials: int | None = None) -> np.ndarray:
    """Greedy k-means++ seeding (Arthur and Vassilvitskii, 2007) over a small array of weighted points.

    Each step draws `trials` candidates (default 2 + ln k) with probability
    proportional to weight times squared distance to the nearest centre chosen so
    far, and keeps the one that lowers the total most. Returns at most k distinct
    points (fewer when the array has fewer). Without weights every row counts once.
    """
    rng = np.random.default_rng(seed)
    pts, at = np.unique(points, axis=0, return_inverse=True)
    if len(pts) <= k:
        return pts
    weight = np.bincount(at.ravel(), weights=weights, minlength=len(pts))
    trials = trials or 2 + int(np.log(k))

    def dist2(idx: np.ndarray) -> np.ndarray:
        return sum((c[None, :] - c[idx][:, None]) ** 2 for c in pts.T)

    chosen = [int(rng.choice(len(pts), p=weight / weight.sum()))]
    d2 = dist2(np.array(chosen))[0]
    for _ in range(1, k):
        cum = np.cumsum(d2 * weight)
        if cum[-1] <= 0:
            break
        cand = np.minimum(np.searchsorted(cum, rng.random(trials) * cum[-1], side="right"), len(pts) - 1)
        options = np.minimum(d2[None, :], dist2(cand))
        pick = int((options @ weight).argmin())
        chosen.append(int(cand[pick]))
        d2 = options[pick]
    return pts[chosen]


def settle(points: np.ndarray, weights: np.ndarray, centres: np.ndarray, turns: int = 5) -> np.ndarray:
    """Move starting centres to the weighted means of their cells among a few points, until few move or for some `turns`.

    In each turn they take many steps, with points compared only with the centres that were near at its start.
    """
    for _ in range(turns if len(points) else 0):
        spacing, before = _spacing(centres), centres
        centres, _, _ = _iterate(before, MOST_ROOM * spacing, _Sums(before), points, weights, True)
        if (((centres - before) ** 2).sum(1) <= (MOST_ROOM * spacing) ** 2).all():
            break
    return centres


def mllib_fit(spark: SparkSession, points: DataFrame, features: list[str], ks: Iterable[int],
              seed: int = 1, init_steps: int = 2, max_iter: int = 1000, tol: float = 0.0,
              threads: int | None = None) -> dict[int, np.ndarray]:
    """Centres for each k from MLlib's KMeans (k-means|| initialisation, Lloyd iterations).

    With tol=0 MLlib iterates until no centre moves at all (or max_iter).
    Fits for several k run concurrently as separate Spark jobs from a small
    thread pool, over one persisted copy of the assembled feature vectors.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    vec = VectorAssembler(inputCols=list(features), outputCol="features").transform(points).select("features")
    parallelism = spark.sparkContext.defaultParallelism
    if vec.rdd.getNumPartitions() < parallelism:
        vec = vec.repartition(parallelism)
    vec = vec.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        def one(k: int) -> tuple[int, np.ndarray]:
            km = KMeans(k=k, seed=seed, initSteps=init_steps, maxIter=max_iter, tol=tol, featuresCol="features")
            model = km.fit(vec)
            return k, np.array([np.asarray(c, dtype=np.float64) for c in model.clusterCenters()], dtype=np.float64)

        ks = list(ks)
        if len(ks) == 1:
            return dict([one(ks[0])])
        workers = threads or min(len(ks), max(1, parallelism))
        with ThreadPoolExecutor(max_workers=workers) as pool:
            return dict(pool.map(one, ks))
    finally:
        vec.unpersist()


def fit_kmeans(spark: SparkSession, points: DataFrame, features: list[str], ks: Iterable[int],
               seed: int = 1, init_steps: int = 2, method: str = "batched", mllib_iter: int = 1000,
               mllib_tol: float = 1e-6, max_iter: int = 1000, tol: float = 1e-9) -> dict[int, ModelFit]:
    """Fit one k-means local optimum per k on all points (no grouping).

    method="mllib": MLlib iterates each k until no centre moves more than
    `mllib_tol` (fits for several k run concurrently); the engine then checks
    every model exactly and finishes what MLlib leaves (the last movements,
    empty clusters, tie-breaking), iterating further only where needed. A
    small nonzero tolerance keeps MLlib from chasing rounding noise when
    partial sums combine in a different order on each iteration. Each of its
    iterations compares every point with every centre, so it suits small tables.

    method="batched": every k is seeded from means that stand for all points,
    then all models iterate together, many steps per pass over the points.
    """
    ks = [int(k) for k in ks]
    for k in ks:
        if k < 1:
            raise ValueError(f"k must be positive, got {k}")
    if method not in ("mllib", "batched"):
        raise ValueError("method must be 'mllib' or 'batched'")
    start = mllib_fit(spark, points, features, ks, seed=seed, init_steps=init_steps, max_iter=mllib_iter,
                      tol=mllib_tol) if method == "mllib" else None
    with Lloyd(spark, points, features) as engine:
        init = engine.seeds({0: ks}, seed) if start is None else {(0, k): start[k] for k in ks}
        fits = engine.fit(init, target_k={(0, k): k for k in ks}, max_iter=max_iter, tol=tol)
    return {k: fits[(0, k)] for k in ks}


def fit_kmeans_by_group(spark: SparkSession, points: DataFrame, features: list[str], group_col: str,
                        k: int, seed: int = 1, max_iter: int = 1000, tol: float = 1e-9) -> dict:
    """Fit a separate k-means local optimum within every group of `group_col`.

    All groups are seeded from their own points and iterate together, one pass
    over the points per step. Returns {group value: ModelFit}.
    """
    with Lloyd(spark, points, features, group_col=group_col) as engine:
        start = engine.seeds({g: [k] for g in range(len(engine.group_values))}, seed)
        fits = engine.fit(start, target_k=dict.fromkeys(start, k), max_iter=max_iter, tol=tol)
        return {engine.group_values[g]: fit for (g, _), fit in fits.items()}

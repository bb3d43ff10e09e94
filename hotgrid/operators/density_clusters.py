"""Clusters of any shape by density (DBSCAN), and their outlines, found by joins of neighbouring grid cells.

Cells are so small that any two points in one are near each other. A cell with
enough points is therefore dense as a whole, and its points need no comparison:
work grows with the number of points, however many of them one place holds.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hotgrid.operators.components import connected_components
from hotgrid.session import ship_by_value
from hotgrid.sources.stored import stored

ship_by_value(__name__)

#: Side of a cell as a share of the reach; its diagonal is then just below the reach.
CELL = 0.7
#: Height in metres of the strips whose corners are found on their own before a whole outline.
STRIP = 1_000


def _to_cells(steps: list[tuple[int, int]]) -> Column:
    """An array of the cells at these steps from a row's own cell."""
    return F.array(*(F.struct((F.col("cx") + dx).alias("cx"), (F.col("cy") + dy).alias("cy")) for dx, dy in steps))


def _near_pairs(left: DataFrame, right: DataFrame, steps: list[tuple[int, int]], reach: float) -> DataFrame:
    """Pairs of a `left` row and a `right` row (its columns prefixed with r_) in the cells at `steps`, at most `reach` apart."""
    others = right.toDF(*(f"r_{c}" for c in right.columns))
    spread = left.withColumn("cell", F.explode(_to_cells(steps)))
    dx, dy = F.col("x") - F.col("r_x"), F.col("y") - F.col("r_y")
    return (spread.join(others, (F.col("cell.cx") == F.col("r_cx")) & (F.col("cell.cy") == F.col("r_cy")))
            .withColumn("d2", dx * dx + dy * dy).where(F.col("d2") <= reach * reach))


def _links(dense: DataFrame, reach: float, span: int) -> DataFrame:
    """Pairs of cells, by their clusters' first ids, that hold dense places near each other.

    Towards a cell further east only the easternmost place of every row of places can
    be the nearest, and likewise northwards, so only these fronts are compared.
    """
    parts = []
    for across, along, steps in (
            ("x", "y", [(dx, dy) for dx in range(1, span + 1) for dy in range(-span, span + 1)]),
            ("y", "x", [(0, dy) for dy in range(1, span + 1)])):
        rows = dense.groupBy("cx", "cy", "cell_first", along)
        far, close = (rows.agg(side(across).alias(across)) for side in (F.max, F.min))
        parts.append(_near_pairs(far, close, steps, reach).select("cell_first", "r_cell_first").distinct())
    return parts[0].union(parts[1])


def density_clusters(points: DataFrame, reach: float, least: int) -> DataFrame:
    """The cluster of every place in `points` (id, x, y): a row x, y, cluster per distinct place.

    A point is dense if at least `least` points, itself included, are at most `reach` away.
    Dense points near each other share a cluster, named after its lowest dense id. Another
    point joins the nearest dense one within reach (ties: lowest id), or has a null cluster.
    Ids are whole numbers; rows without x or y are left out.
    """
    side = reach * CELL
    span = math.ceil(1 / CELL)
    around = [(dx, dy) for dx in range(-span, span + 1) for dy in range(-span, span + 1)]
    places = stored(points.where("x IS NOT NULL AND y IS NOT NULL").groupBy("x", "y").agg(
        F.count(F.lit(1)).alias("n"), F.min("id").alias("first")).withColumn("cx", F.floor(F.col("x") / side)).withColumn(
        "cy", F.floor(F.col("y") / side)), "places")
    crowd = places.groupBy("cx", "cy").agg((F.sum("n") >= least).alias("crowded"))
    known = places.join(crowd, ["cx", "cy"])
    # In other cells there are fewer than `least` points, each compared with the places around it.
    counted = (_near_pairs(known.where("NOT crowded").select("cx", "cy", "x", "y"), places, around, reach)
               .groupBy("x", "y").agg(F.sum("r_n").alias("near")).where(F.col("near") >= least).select("x", "y"))
    found = stored(known.where("crowded").drop("crowded").unionByName(places.join(counted, ["x", "y"])), "dense")
    cells = found.groupBy("cx", "cy").agg(F.min("first").alias("cell_first"))
    dense = found.join(cells, ["cx", "cy"])
    joined = connected_components(_links(dense, reach, span)).toDF("cell_first", "cluster")
    dense = stored(dense.join(joined, "cell_first", "left").withColumn("cluster", F.coalesce("cluster", "cell_first"))
                   .select("cx", "cy", "x", "y", "first", "cluster"), "clusters")
    others = places.join(dense, ["x", "y"], "left_anti").select("cx", "cy", "x", "y")
    edge = _near_pairs(others, dense, around, reach).groupBy("x", "y").agg(
        F.min_by("r_cluster", F.struct("d2", "r_first")).alias("cluster"))
    return dense.select("x", "y", "cluster").union(others.select("x", "y").join(edge, ["x", "y"], "left"))


def corners(places: list[tuple[float, float]]) -> list[tuple[float, float]]:
    """Corners of the convex hull, counter-clockwise from the lowest x, then lowest y.

    Points on a straight edge are no corners: a line has two, a single place one.
    """
    places = sorted(set(places))
    if len(places) < 2:
        return places
    hull = []
    for way in (places, places[::-1]):
        half = []
        for x, y in way:
            while len(half) > 1 and ((half[-1][0] - half[-2][0]) * (y - half[-2][1])
                                     <= (half[-1][1] - half[-2][1]) * (x - half[-2][0])):
                half.pop()
            half.append((x, y))
        hull += half[:-1]
    return hull


def _strip_corners(rows: pd.DataFrame) -> pd.DataFrame:
    hull = corners(list(zip(rows["x"], rows["y"])))
    return pd.DataFrame({"cluster": rows["cluster"].iloc[0], "x": [x for x, _ in hull], "y": [y for _, y in hull]})


def _outline(rows: pd.DataFrame) -> pd.DataFrame:
    hull = corners(list(zip(rows["x"], rows["y"])))
    return pd.DataFrame({"cluster": [rows["cluster"].iloc[0]], "outline": [[list(c) for c in hull]]})


def outlines(places: DataFrame) -> DataFrame:
    """The convex hull of each cluster's places (x, y, cluster), as `corners` orders it.

    Only both ends of every row of places can be corners, and of these only the corners
    of a strip of rows, so little is left for the task that joins a cluster's strips.
    """
    ends = places.groupBy("cluster", "y").agg(F.array_distinct(F.array(F.min("x"), F.max("x"))).alias("xs")).select(
        "cluster", F.explode("xs").alias("x"), "y", F.floor(F.col("y") / STRIP).alias("strip"))
    strips = ends.groupBy("cluster", "strip").applyInPandas(_strip_corners, "cluster long, x double, y double")
    return strips.groupBy("cluster").applyInPandas(_outline, "cluster long, outline array<array<double>>")

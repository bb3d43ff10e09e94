"""Cluster centres that follow dated points day by day and gradually forget old ones.

Each day depends on where the day before left the centres. Instead of one job per
day, a job assigns the points of many days at once to where the centres are
expected on each day. The sums it returns say where the centres really were; days
from the first that was expected wrongly are then assigned again. The result is
that of going day by day, since a day only counts once all before it are settled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotgrid.session import ship_by_value

ship_by_value(__name__)

#: Centre positions (days times centres) sent to the executors at a time, and distances that a task computes at a time.
POSITIONS, DISTANCES = 1_000_000, 2_000_000


@dataclass(frozen=True)
class Centres:
    """Centres at the start of `day` (days since 1970, None before the first) and what joined them on that day so far."""

    cluster: np.ndarray
    place: np.ndarray
    weight: np.ndarray
    day: int | None
    total: np.ndarray
    joined: np.ndarray
    points: np.ndarray

    @classmethod
    def start(cls, cluster: np.ndarray, place: np.ndarray) -> Centres:
        """Centres of weight 1 that no point has joined; `cluster` must ascend."""
        none = np.zeros(len(cluster), np.int64)
        return cls(cluster, place, np.ones(len(cluster)), None, np.zeros_like(place), none, none)

    def after(self, keep: float) -> Centres:
        """The centres at the start of the next day, when `keep` of their weight is left."""
        if self.day is None:
            return self
        old = keep * self.weight
        weight = old + self.joined
        # A centre without points stays exactly where it is.
        moved = (old[:, None] * self.place + self.total) / weight[:, None]
        place = np.where(self.joined[:, None] > 0, moved, self.place)
        return replace(self, place=place, weight=weight, day=self.day + 1, total=np.zeros_like(self.total),
                       joined=np.zeros_like(self.joined), points=self.points + self.joined)


def _sums_per_day(points: DataFrame, first: int, places: np.ndarray) -> pd.DataFrame:
    """Number and sums of the points that join each centre on each day; `places` holds the centres from day `first` on."""
    sent = points.sparkSession.sparkContext.broadcast(places)

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        places = sent.value
        step = max(1, DISTANCES // places.shape[1])
        for batch in batches:
            for rows in (batch[i:i + step] for i in range(0, len(batch), step)):
                xy = rows[["x", "y"]].to_numpy()
                nearest = ((places[rows["day"].to_numpy() - first] - xy[:, None]) ** 2).sum(-1).argmin(1)
                n = rows["n"].to_numpy()
                yield pd.DataFrame({"day": rows["day"], "centre": nearest, "n": n, "x": xy[:, 0] * n, "y": xy[:, 1] * n}).groupby(
                    ["day", "centre"], as_index=False).sum()

    sums = points.mapInPandas(assign, "day int, centre int, n long, x double, y double").groupBy("day", "centre").agg(
        *(F.sum(c).alias(c) for c in ("n", "x", "y"))).toPandas()
    sent.destroy()
    return sums


def _follow_span(points: DataFrame, now: Centres, last: int, keep: float) -> tuple[Centres, int]:
    """The centres on day `last`, with its points, and the number of jobs that this took."""
    first, days = now.day, last - now.day + 1
    expected = np.repeat(now.place[None], days, 0)
    settled, jobs = 0, 0
    while True:
        sums = _sums_per_day(points.where(F.col("day") >= first + settled), first, expected)
        jobs += 1
        total, joined = np.zeros((days, *now.place.shape)), np.zeros((days, len(now.place)), np.int64)
        at = sums["day"].to_numpy() - first, sums["centre"].to_numpy()
        total[at], joined[at] = sums[["x", "y"]].to_numpy(), sums["n"].to_numpy()
        right = True
        for day in range(settled, days):
            # A day is settled if its points were assigned to where the centres really were.
            right = right and np.array_equal(now.place, expected[day])
            expected[day] = now.place
            current = replace(now, total=now.total + total[day], joined=now.joined + joined[day])
            now = current.after(keep)
            if right:
                settled, reached = day + 1, current
        if settled == days:
            return reached, jobs
        now = reached.after(keep)


def follow_days(points: DataFrame, centres: Centres, first: int, last: int, keep: float) -> Centres:
    """Let the centres follow `points` (day, x, y, n: number of points there) up to day `last`.

    On each day the points join the centre nearest at its start (ties: the lower cluster). Overnight a
    centre keeps `keep` of its weight, gains one for each point, and moves to the weighted mean. The
    last day stays open for further points. Points of days already closed count on the open day.
    """
    now = centres if centres.day is not None else replace(centres, day=first)
    if not len(now.cluster):
        return now
    points = points.where("x IS NOT NULL AND y IS NOT NULL").withColumn("day", F.greatest("day", F.lit(now.day)))
    span = max(1, POSITIONS // len(now.cluster))
    while True:
        end = min(max(last, now.day), now.day + span - 1)
        now, _ = _follow_span(points.where(F.col("day").between(now.day, end)), now, end, keep)
        if end >= last:
            return now
        now = now.after(keep)

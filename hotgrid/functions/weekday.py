"""Weekday columns: Finnish names to numbers, numbers to the unit circle, and back.

Accident reports carry the weekday as a Finnish name. Clustering needs it as
a point on the unit circle, so that Sunday lies next to Monday, and a mean of
such points decodes to a fractional weekday. Everything here is a native
Column expression, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Finnish weekday names, Monday first; a name maps to its 1-based position.
WEEKDAY_NAMES = ("Maanantai", "Tiistai", "Keskiviikko", "Torstai", "Perjantai", "Lauantai", "Sunnuntai")

# Day number given to any name that is not exactly one of WEEKDAY_NAMES, null included.
UNKNOWN_DAY = 999

TWO_PI = 2.0 * math.pi


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_int(name) -> Column:
    """1..7 for an exact Finnish weekday name, else 999 (null included).

    The match is binary: case, padding and Unicode normal form all matter,
    so 'maanantai', ' Maanantai' and null all give 999.
    """
    c = _col(name)
    expr = F.when(c == WEEKDAY_NAMES[0], F.lit(1))
    for i, n in enumerate(WEEKDAY_NAMES[1:], start=2):
        expr = expr.when(c == n, F.lit(i))
    return expr.otherwise(F.lit(UNKNOWN_DAY)).cast("int")


def is_known_day(day) -> Column:
    d = _col(day)
    return d.between(1, 7)


def weekday_wx(day) -> Column:
    """sin(2π·day/7) for a day 1..7, else null."""
    d = _col(day)
    return F.when(is_known_day(d), F.sin(F.lit(TWO_PI) * d.cast("double") / F.lit(7.0)))


def weekday_wy(day) -> Column:
    """cos(2π·day/7) for a day 1..7, else null."""
    d = _col(day)
    return F.when(is_known_day(d), F.cos(F.lit(TWO_PI) * d.cast("double") / F.lit(7.0)))


def decode_dow(wx, wy) -> Column:
    """Fractional weekday in [1, 8) of a mean point (wx, wy) on the weekday circle.

    This inverts the encoding: an exact weekday point gives its day back, and
    scaling (wx, wy) by a positive factor changes nothing. Rounding the angle
    to 9 places keeps Monday from decoding as 7.999...; a mean too close to
    the origin has no direction and gives null.
    """
    x, y = _col(wx), _col(wy)
    turns = F.round(F.atan2(x, y) * F.lit(7.0) / F.lit(TWO_PI), 9)
    dow = F.pmod(turns - F.lit(1.0), F.lit(7.0)) + F.lit(1.0)
    return F.when(F.hypot(x, y) >= F.lit(1e-9), dow)


def decode_dow_legacy(wx, wy) -> Column:
    """The decoding used by older result files, kept for comparison with them.

    It takes atan2(wy, wx) and maps a negative angle r to π − r, so Monday to
    Sunday come out as 1.75, 4.75, 5.75, 6.75, 7.75, 3.75, 2.75. It is not an
    inverse of the encoding; use decode_dow for new work.
    """
    x, y = _col(wx), _col(wy)
    r = F.atan2(y, x)
    adj = F.when(r < 0, F.lit(math.pi) - r).otherwise(r)
    return adj * F.lit(7.0) / F.lit(TWO_PI) + F.lit(1.0)

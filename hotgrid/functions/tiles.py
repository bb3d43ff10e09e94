"""ETRS-TM35FIN map sheets ("tiles") as native Column expressions.

A sheet name has 2 to 7 characters and a level 0..9. Level 0 sheets are
192 km x 96 km; each level halves either the width or the height, down to
3 km squares at level 9. A point's name at level 9 is built from its 3 km
cell indexes (i, j); any coarser name is a prefix of it, with an L or R
appended at the odd levels that split a sheet into west and east halves.

Everything is integer arithmetic and string slicing on Columns, so naming a
billion points is a projection with no shuffle and no Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Grid origin (false easting and northing of the sheet system), in metres.
ORIGIN_X = -460000
ORIGIN_Y = 6570000
# Row letters from south to north; there is no O.
ROW_LETTERS = "KLMNPQRSTUVWX"
# Valid column numbers of level-0 sheets.
MIN_COLUMN, MAX_COLUMN = 2, 6
# Side of a level-9 cell in metres.
CELL = 3000
# Sheet width and height in kilometres, by level 0..9.
WIDTH_KM = (192, 96, 96, 48, 48, 24, 24, 12, 6, 3)
HEIGHT_KM = (96, 96, 48, 48, 24, 24, 12, 12, 6, 3)
# Level-8 letters fill four columns from west to east, south before north.
CELL_LETTERS = "ABCDEFGH"

# The grid covers x in [GRID_MIN_X, GRID_MAX_X) and y in [GRID_MIN_Y, GRID_MAX_Y).
GRID_MIN_X = ORIGIN_X + 192000 * MIN_COLUMN
GRID_MAX_X = ORIGIN_X + 192000 * (MAX_COLUMN + 1)
GRID_MIN_Y = ORIGIN_Y
GRID_MAX_Y = ORIGIN_Y + 96000 * len(ROW_LETTERS)

# A valid sheet name; \z rather than $ so that a trailing line feed fails.
VALID_NAME = r"^[KLMNP-X][2-6]([1-4]{0,3}[LR]?|[1-4]{3}[A-H][1-4]?)\z"

# Anchor aliases: (fraction of the width, fraction of the height) from the south-west corner.
ANCHORS = {
    "sw": (0.0, 0.0), "ll": (0.0, 0.0),
    "nw": (0.0, 1.0), "ul": (0.0, 1.0),
    "ne": (1.0, 1.0), "ur": (1.0, 1.0),
    "se": (1.0, 0.0), "lr": (1.0, 0.0),
    "n": (0.5, 1.0), "u": (0.5, 1.0),
    "s": (0.5, 0.0), "d": (0.5, 0.0),
    "w": (0.0, 0.5), "l": (0.0, 0.5),
    "e": (1.0, 0.5), "r": (1.0, 0.5),
    "0": (0.5, 0.5), "c": (0.5, 0.5),
}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _check_level(level: int) -> int:
    if not isinstance(level, int) or not 0 <= level <= 9:
        raise ValueError(f"tile level must be an integer 0..9, got {level!r}")
    return level


def in_grid(x, y) -> Column:
    """True when (x, y) lies in the sheet grid (south and west edges included)."""
    x, y = _col(x), _col(y)
    return (
        (x >= F.lit(float(GRID_MIN_X))) & (x < F.lit(float(GRID_MAX_X)))
        & (y >= F.lit(float(GRID_MIN_Y))) & (y < F.lit(float(GRID_MAX_Y)))
    )


def _digit(i: Column, j: Column, shift: int) -> Column:
    """Quadrant digit 1 SW, 2 NW, 3 SE, 4 NE of cell (i, j) in a block 2**shift cells wide.

    Sheets at the digit levels are twice as wide as high, so the block is
    2**(shift - 1) cells high (the last digit splits a square 6 km cell).
    """
    return (
        F.lit(1)
        + F.lit(2) * F.pmod(F.shiftright(i, shift), F.lit(2))
        + F.pmod(F.shiftright(j, max(shift - 1, 0)), F.lit(2))
    ).cast("string")


def tile_name_9(x, y) -> Column:
    """Level-9 sheet name of (x, y), or null when a coordinate is null or off the grid."""
    x, y = _col(x), _col(y)
    i = F.floor((x - F.lit(float(ORIGIN_X))) / F.lit(float(CELL))).cast("long")
    j = F.floor((y - F.lit(float(ORIGIN_Y))) / F.lit(float(CELL))).cast("long")
    row = F.substring(F.lit(ROW_LETTERS), (F.shiftright(j, 5) + 1).cast("int"), 1)
    column = F.shiftright(i, 6).cast("string")
    letter_index = F.lit(2) * F.pmod(F.shiftright(i, 1), F.lit(4)) + F.pmod(F.shiftright(j, 1), F.lit(2))
    letter = F.substring(F.lit(CELL_LETTERS), (letter_index + 1).cast("int"), 1)
    name = F.concat(
        row, column, _digit(i, j, 5), _digit(i, j, 4), _digit(i, j, 3), letter, _digit(i, j, 0)
    )
    # Guard the arithmetic itself, not only the result: off-grid rows never reach it.
    return F.when(in_grid(x, y), name)


def shorten_name(name9, level: int) -> Column:
    """The level-`level` ancestor of a level-9 name (a prefix, plus L/R at odd levels)."""
    level = _check_level(level)
    n = _col(name9)
    if level == 9:
        return n
    keep = 2 + level // 2
    prefix = F.substring(n, 1, keep)
    if level % 2 == 0:
        return prefix
    nxt = F.substring(n, keep + 1, 1)
    half = F.when(nxt.isin("1", "2", "A", "B", "C", "D", "L"), F.lit("L")).otherwise(F.lit("R"))
    return F.concat(prefix, half)


def tile_name(x, y, level: int = 9) -> Column:
    """Name of the sheet at `level` (0..9) holding (x, y); null off the grid."""
    return shorten_name(tile_name_9(x, y), _check_level(level))


def is_valid_name(name) -> Column:
    """True for a well-formed sheet name; false for malformed or null names."""
    n = _col(name)
    return F.coalesce(n.rlike(VALID_NAME), F.lit(False))


def tile_level(name) -> Column:
    """Level 0..9 of a sheet name, or -1 when it is malformed or null."""
    n = _col(name)
    length = F.length(n)
    ends_half = F.substring(n, -1, 1).isin("L", "R")
    lvl = (
        F.when(length == 7, F.lit(9))
        .when(ends_half, F.lit(2) * (length - 2) - 1)
        .otherwise(F.lit(2) * (length - 2))
    )
    return F.when(is_valid_name(n), lvl).otherwise(F.lit(-1)).cast("int")


def _by_level(level: Column, values_km) -> Column:
    return F.get(F.array(*[F.lit(v * 1000) for v in values_km]), level)


def tile_width_m(name) -> Column:
    """Sheet width in metres; null for a malformed name."""
    lvl = tile_level(name)
    return F.when(lvl >= 0, _by_level(lvl, WIDTH_KM)).cast("int")


def tile_height_m(name) -> Column:
    """Sheet height in metres; null for a malformed name."""
    lvl = tile_level(name)
    return F.when(lvl >= 0, _by_level(lvl, HEIGHT_KM)).cast("int")


#: For each character of a name from the third on: the cells its parent is cut into, in order of their
#: names (columns from west to east, in each the southern cell first), and a cell's width and height in km.
CELLS = {3: ("1234", 96, 48), 4: ("1234", 48, 24), 5: ("1234", 24, 12), 6: ("ABCDEFGH", 6, 6), 7: ("1234", 3, 3)}


def _corner_offset_km(name: Column, axis: int) -> Column:
    """How far the sheet's south-west corner lies east (axis 0) or north (axis 1) of its level-0 sheet's."""
    total, parent_width = F.lit(0), WIDTH_KM[0]
    for place, (cells, *size) in CELLS.items():
        ch = F.substring(name, place, 1)
        number = F.instr(F.lit(cells), ch) - 1
        step = F.floor(number / 2) if axis == 0 else number % 2
        # Two cells to a column; R is the eastern half of the parent.
        half = parent_width // 2 if axis == 0 else 0
        total = total + F.when(ch == "", 0).when(ch == "R", half).when(number >= 0, step * size[axis]).otherwise(0)
        parent_width = size[0]
    return total


def tile_sw_x(name) -> Column:
    """Easting of the sheet's south-west corner; null for a malformed name."""
    n = _col(name)
    column = F.when(is_valid_name(n), F.substring(n, 2, 1)).cast("int")
    x = F.lit(ORIGIN_X) + (column * WIDTH_KM[0] + _corner_offset_km(n, 0)) * 1000
    return F.when(is_valid_name(n), x.cast("double"))


def tile_sw_y(name) -> Column:
    """Northing of the sheet's south-west corner; null for a malformed name."""
    n = _col(name)
    row = F.instr(F.lit(ROW_LETTERS), F.substring(n, 1, 1)) - 1
    y = F.lit(ORIGIN_Y) + (row * HEIGHT_KM[0] + _corner_offset_km(n, 1)) * 1000
    return F.when(is_valid_name(n), y.cast("double"))


def anchor_fractions(anchor) -> tuple[Column, Column]:
    """(fx, fy) of an anchor alias; null anchor means south-west, unknown gives null."""
    a = _col(anchor)
    fx = F.when(a.isNull(), F.lit(0.0))
    fy = F.when(a.isNull(), F.lit(0.0))
    for key, (ax, ay) in ANCHORS.items():
        fx = fx.when(a == key, F.lit(ax))
        fy = fy.when(a == key, F.lit(ay))
    return fx, fy


def tile_anchor_xy(name, anchor=None) -> tuple[Column, Column]:
    """Coordinates of an anchor point (corner, edge midpoint or centre) of a sheet."""
    if anchor is None:
        fx, fy = F.lit(0.0), F.lit(0.0)
    else:
        fx, fy = anchor_fractions(anchor)
    x = tile_sw_x(name) + fx * tile_width_m(name)
    y = tile_sw_y(name) + fy * tile_height_m(name)
    return x, y


def tile_ancestor(name, level: Column) -> Column:
    """Name of the sheet at `level` containing a valid sheet of at least that level.

    Works for any source level, odd levels included: at an odd target level the
    half is L when the next character is 1, 2, A..D or L (the western half).
    """
    n = _col(name)
    keep = F.lit(2) + F.floor(level / 2).cast("int")
    prefix = F.substring(n, F.lit(1), keep)
    nxt = F.substring(n, keep + 1, F.lit(1))
    half = F.when(nxt.isin("1", "2", "A", "B", "C", "D", "L"), F.lit("L")).otherwise(F.lit("R"))
    return (
        F.when(level == tile_level(n), n)
        .when(F.pmod(level, F.lit(2)) == 0, prefix)
        .otherwise(F.concat(prefix, half))
    )

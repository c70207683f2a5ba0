"""Stroke geometry of a drawing, ``drawing[stroke][axis][point]``.

Axis 0 holds the x values and axis 1 the y values of a stroke, as parallel arrays.
``get`` is used instead of indexing so that an empty or short array gives null
rather than an error under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _first_point(c: str | Column, axis: int) -> Column:
    return F.get(F.get(F.get(_col(c), 0), axis), 0)


def start_x(c: str | Column = "drawing") -> Column:
    """First x of the first stroke, null when it or the first y is absent."""
    x, y = _first_point(c, 0), _first_point(c, 1)
    return F.when(y.isNotNull(), x)


def start_y(c: str | Column = "drawing") -> Column:
    """First y of the first stroke, null when it or the first x is absent."""
    x, y = _first_point(c, 0), _first_point(c, 1)
    return F.when(x.isNotNull(), y)


def origin_distance(x: str | Column = "x0", y: str | Column = "y0") -> Column:
    """Euclidean distance of (x, y) from the origin, computed in double."""
    xd, yd = _col(x).cast("double"), _col(y).cast("double")
    return F.sqrt(xd * xd + yd * yd)


def n_strokes(c: str | Column = "drawing") -> Column:
    """Number of strokes (outer array length), null for a null drawing."""
    return F.when(_col(c).isNotNull(), F.size(_col(c)))


def _axis_values(c: str | Column, axis: int) -> Column:
    """All values of one axis over every stroke, as one flat array."""
    return F.flatten(
        F.transform(_col(c), lambda s: F.coalesce(F.get(s, axis), F.array().cast("array<int>")))
    )


def n_points(c: str | Column = "drawing") -> Column:
    """Total number of x values over all strokes, as bigint."""
    return F.aggregate(
        _col(c),
        F.lit(0).cast("bigint"),
        lambda acc, s: acc + F.coalesce(F.array_size(F.get(s, 0)), F.lit(0)).cast("bigint"),
    )


def bbox(c: str | Column = "drawing") -> dict[str, Column]:
    """min/max of all x values and of all y values; null when an axis has no values."""
    xs, ys = _axis_values(c, 0), _axis_values(c, 1)
    return {
        "min_x": F.array_min(xs),
        "max_x": F.array_max(xs),
        "min_y": F.array_min(ys),
        "max_y": F.array_max(ys),
    }


def stroke_lengths(c: str | Column = "drawing") -> Column:
    """Drawn length of every stroke: the sum of its segment lengths, as doubles.

    A stroke's points pair x and y by position, over the shorter of its two axes; a
    stroke with fewer than two points has length 0.
    """

    def length(s: Column) -> Column:
        xs = F.coalesce(F.get(s, 0), F.array().cast("array<int>"))
        ys = F.coalesce(F.get(s, 1), F.array().cast("array<int>"))
        n = F.least(F.size(xs), F.size(ys))
        seg = lambda a: F.zip_with(F.slice(a, 2, n - 1), F.slice(a, 1, n - 1), lambda u, v: (u - v).cast("double"))
        lengths = F.zip_with(seg(xs), seg(ys), lambda dx, dy: F.sqrt(dx * dx + dy * dy))
        return F.when(n >= 2, F.aggregate(lengths, F.lit(0.0), lambda acc, v: acc + v)).otherwise(F.lit(0.0))

    return F.transform(_col(c), length)


def signed_area(stroke: Column) -> Column:
    """Twice the area that a stroke encloses once closed; positive if drawn clockwise (y grows downwards).

    Surplus values of the longer axis are ignored; null without points.
    """
    n = F.least(F.array_size(F.get(stroke, 0)), F.array_size(F.get(stroke, 1)))
    xs, ys = (F.slice(F.get(stroke, axis), F.lit(1), n).cast("array<bigint>") for axis in (0, 1))
    following = lambda v: F.concat(F.slice(v, F.lit(2), n), F.slice(v, 1, 1))
    total = lambda a, b: F.aggregate(F.zip_with(a, b, lambda p, q: p * q), F.lit(0).cast("bigint"),
                                     lambda s, v: s + F.coalesce(v, F.lit(0)))
    return F.when(n > 0, total(xs, following(ys)) - total(following(xs), ys))

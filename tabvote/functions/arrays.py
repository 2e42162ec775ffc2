"""Array and numeric expressions.

Feature vectors are ``ARRAY<DOUBLE>`` whose length differs by dataset (at
most ``D``).  Where an operation runs element by element, it is expanded to
``D`` scalar expressions so it stays inside whole-stage codegen; positions past
a row's own length are null and are sliced or coalesced away.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# A complete decimal number: optional sign, digits with an optional point
# (or a leading point), optional exponent.  \z, unlike $, does not pass a final line break.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def elem(col, j: int) -> Column:
    """0-based element j, null when past the end (never raises)."""
    return F.get(_c(col), j)


def dense_array(exprs: list[Column], length=None) -> Column:
    """An array of the given expressions, cut to ``length`` when given."""
    arr = F.array(*exprs)
    if length is None:
        return arr
    return F.slice(arr, F.lit(1), _c(length))


def first_argmax(arr) -> Column:
    """0-based index of the first largest element (nulls ignored)."""
    a = _c(arr)
    return (F.array_position(a, F.array_max(a)) - 1).cast("int")


def first_argmin(arr) -> Column:
    """0-based index of the first smallest element (nulls ignored)."""
    a = _c(arr)
    return (F.array_position(a, F.array_min(a)) - 1).cast("int")


def sq_dist(a, b, width: int) -> Column:
    """Squared Euclidean distance of two arrays, summed left to right."""
    total = F.lit(0.0)
    for j in range(width):
        diff = elem(a, j) - elem(b, j)
        total = total + F.coalesce(diff * diff, F.lit(0.0))
    return total


def sq_dists(features, centroids, k_max: int | None = None, width: int | None = None) -> Column:
    """Squared distances from a row to each centroid of an ``ARRAY<ARRAY<DOUBLE>>``.

    One array entry per centroid of the row's own group.  The expression is a
    compact pair of array functions, so its generated code stays small for any
    number of centroids and features.
    """
    def dist(c):
        sq = F.zip_with(_c(features), c, lambda a, b: (a - b) * (a - b))
        return F.aggregate(sq, F.lit(0.0), lambda acc, v: acc + v)
    return F.transform(_c(centroids), dist)


def is_decimal_number(text) -> Column:
    """True when the whole string is a decimal number."""
    return _c(text).rlike(DECIMAL_PATTERN)


def decimal_floor(n, ratio) -> Column:
    """floor(n * ratio) computed in decimal, so 100 * 0.29 gives 29.

    ``ratio`` is a Python number or a DOUBLE column; a column is rounded to
    six decimal places first, as a decimal literal would be written.
    """
    if isinstance(ratio, (int, float, Decimal)):
        r = F.lit(Decimal(str(ratio))).cast("decimal(12,6)")
    else:
        r = _c(ratio).cast("decimal(12,6)")
    return F.floor(_c(n).cast("decimal(20,0)") * r).cast("bigint")

"""Vector arithmetic and distances as Spark column expressions.

Vectors are ``array<double>`` columns.  Every function here builds a JVM-side
expression (higher-order functions over arrays), so whole tables are scored
without Python in the loop.  Sums run left to right over the elements, the order
the distances are defined in.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")

VectorLike = Column | str | Sequence[float]


def as_vector(v: VectorLike) -> Column:
    """A column, a column name, or a Python sequence of numbers as an array<double>."""
    if isinstance(v, Column):
        return v
    if isinstance(v, str):
        return F.col(v)
    return F.array(*[F.lit(float(x)) for x in v]).cast("array<double>")


def _sum(arr: Column) -> Column:
    """Left-to-right sum of an array<double>; null if an element is null."""
    return F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x)


def is_finite(x: Column) -> Column:
    """True for a number that is neither NaN nor infinite (null stays null)."""
    return (x < F.lit(INF)) & (x > F.lit(-INF))


def has_null_element(v: Column) -> Column:
    return F.exists(v, lambda x: x.isNull())


def all_finite(v: Column) -> Column:
    """True when every element is a finite number (false on a null element)."""
    return F.forall(v, lambda x: F.coalesce(is_finite(x), F.lit(False)))


def squared_euclidean(a: VectorLike, b: VectorLike) -> Column:
    """Sum of squared element differences; null when the lengths differ."""
    a, b = as_vector(a), as_vector(b)
    return F.when(F.size(a) == F.size(b),
                  _sum(F.zip_with(a, b, lambda x, y: (x - y) * (x - y))))


def euclidean_distance(a: VectorLike, b: VectorLike) -> Column:
    """sqrt(sum (a_j - b_j)^2).  Null on unequal lengths or a null element;
    NaN or Infinity when an element is, or when a square overflows."""
    return F.sqrt(squared_euclidean(a, b))


def manhattan_distance(a: VectorLike, b: VectorLike) -> Column:
    """sum |a_j - b_j|; null on unequal lengths."""
    a, b = as_vector(a), as_vector(b)
    return F.when(F.size(a) == F.size(b),
                  _sum(F.zip_with(a, b, lambda x, y: F.abs(x - y))))


def dot(a: VectorLike, b: VectorLike) -> Column:
    a, b = as_vector(a), as_vector(b)
    return F.when(F.size(a) == F.size(b), _sum(F.zip_with(a, b, lambda x, y: x * y)))


def squared_norm(a: VectorLike) -> Column:
    a = as_vector(a)
    return _sum(F.transform(a, lambda x: x * x))


def cosine_distance(a: VectorLike, b: VectorLike) -> Column:
    """1 - (a . b) / (|a| |b|).  NaN (not finite) when a norm is 0 or a term is
    not finite; null on unequal lengths or a null element."""
    a, b = as_vector(a), as_vector(b)
    na2, nb2, ab = squared_norm(a), squared_norm(b), dot(a, b)
    defined = is_finite(na2) & is_finite(nb2) & is_finite(ab) & (na2 > 0) & (nb2 > 0)
    return (F.when(ab.isNull() | na2.isNull() | nb2.isNull(), F.lit(None).cast("double"))
            .when(defined, F.lit(1.0) - ab / (F.sqrt(na2) * F.sqrt(nb2)))
            .otherwise(F.lit(float("nan"))))


DISTANCES: dict[str, Callable[[Column, Column], Column]] = {
    "euclidean": euclidean_distance,
    "manhattan": manhattan_distance,
    "cosine": cosine_distance,
}


def distance_function(name: str | None | Callable[[Column, Column], Column]
                      ) -> Callable[[Column, Column], Column]:
    """Resolve a distance by name (trimmed, any case; None means Euclidean) or
    pass a user-supplied ``(Column, Column) -> Column`` through."""
    if callable(name):
        return name
    key = "euclidean" if name is None else name.strip().lower()
    if key not in DISTANCES:
        raise ValueError(f"unsupported distance {name!r}; use one of {sorted(DISTANCES)}")
    return DISTANCES[key]


def vector_add(a: VectorLike, b: VectorLike) -> Column:
    """Element-wise sum.  An empty operand is the identity, other unequal lengths
    and null operands give null; a null element stays null in its place."""
    a, b = as_vector(a), as_vector(b)
    return (F.when(a.isNull() | b.isNull(), F.lit(None).cast("array<double>"))
            .when(F.size(a) == 0, b)
            .when(F.size(b) == 0, a)
            .when(F.size(a) == F.size(b), F.zip_with(a, b, lambda x, y: x + y)))


def vector_scale(v: VectorLike, s: Column | float) -> Column:
    """Multiply every element by ``s`` in IEEE arithmetic."""
    v = as_vector(v)
    s = s if isinstance(s, Column) else F.lit(float(s))
    return F.transform(v, lambda x: x * s)


def vector_divide(v: VectorLike, s: Column | float) -> Column:
    """Divide every element by ``s`` in IEEE arithmetic, never failing.

    Division by zero gives +/-Infinity for non-zero elements and NaN for zero or
    NaN ones, with the sign of the zero divisor taken into account (ANSI mode
    would raise, so the zero case multiplies by a signed infinity instead).
    """
    v = as_vector(v)
    if not isinstance(s, Column):
        s = float(s)
        if s == 0.0:
            inf = math.copysign(INF, s)
            return F.transform(v, lambda x: x * F.lit(inf))
        return F.transform(v, lambda x: x / F.lit(s))
    # The text form keeps the sign of a zero ("-0.0"), which comparisons ignore.
    signed_inf = (F.when(s.cast("string").startswith("-"), F.lit(-INF))
                  .otherwise(F.lit(INF)))
    return F.transform(v, lambda x: F.when(s == 0, x * signed_inf).otherwise(x / s))

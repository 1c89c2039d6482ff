"""Assigning points to their nearest centre.

The centres of a model are one ``array<struct<cluster_id, center>>`` value: a
constant folded into the plan for a single model, or a column brought in by a
broadcast join on the data set when many models are scored at once.  For every
point the distance to each centre is computed inside the row, non-finite
distances are removed and the smallest ``(distance, cluster_id)`` struct wins,
so equal distances go to the lowest id.  Assignment is a narrow projection:
no shuffle, no Python.

A point is assignable when its vector is non-null, has the centres' dimension,
holds no null element and lies at a finite distance from some centre.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from centrum.functions.vectors import distance_function, has_null_element, is_finite

DistanceLike = str | None | Callable[[Column, Column], Column]

# Reasons a point cannot be assigned, first that applies.
NULL_VECTOR = "null_vector"
WRONG_DIMENSION = "wrong_dimension"
NULL_ELEMENT = "null_element"
NO_FINITE_DISTANCE = "no_finite_distance"


# The built-in distances as SQL lambda bodies over elements x (point) and y
# (centre); a null element or unequal lengths make the sum null.
_SQL_TERMS = {
    "euclidean": ("(x - y) * (x - y)", "sqrt({s})"),
    "manhattan": ("abs(x - y)", "{s}"),
}


def _nearest_sql(features_sql: str, centres_sql: str, name: str) -> Column:
    term, finish = _SQL_TERMS[name]
    total = f"aggregate(zip_with({features_sql}, c.center, (x, y) -> {term}), 0D, (a, v) -> a + v)"
    dist = f"IF(size({features_sql}) = size(c.center), {finish.format(s=total)}, NULL)"
    return F.expr(
        f"array_min(filter(transform({centres_sql}, c -> named_struct("
        f"'distance', {dist}, 'cluster_id', c.cluster_id)), "
        f"s -> coalesce(s.distance < double('Infinity') AND s.distance > double('-Infinity'), "
        f"false)))")


def _sql_name(col: Column | str) -> str | None:
    if isinstance(col, str):
        return f"`{col}`"
    return None


def nearest(features: Column | str, centres: Column | str, distance: DistanceLike = None
            ) -> Column:
    """``struct<distance double, cluster_id int>`` of the nearest centre at a
    finite distance, lowest id on equal distances; null when there is none.

    ``features`` and ``centres`` are columns or column names; centres may also
    be a constant model (``Centres``, folded into one literal).  Built-in
    Euclidean and Manhattan distances are built as one SQL expression of
    higher-order functions, which keeps plans small and fast to evaluate; other
    distances are composed from Column functions.
    """
    key = None if callable(distance) else ("euclidean" if distance is None
                                           else distance.strip().lower())
    f_sql = _sql_name(features)
    is_const = not isinstance(centres, (Column, str))
    if is_const and len(blocks := centres.blocks()) > 1:
        # The smallest (distance, cluster_id) over all blocks of a large model.
        return F.array_min(F.array(*[nearest(features, block, distance) for block in blocks]))
    c_sql = centres.sql() if is_const else _sql_name(centres)
    if key in _SQL_TERMS and f_sql is not None and c_sql is not None:
        return _nearest_sql(f_sql, c_sql, key)
    features = F.col(features) if isinstance(features, str) else features
    if is_const:
        centres = centres.literal()
    elif isinstance(centres, str):
        centres = F.col(centres)
    dist = distance_function(distance)
    candidates = F.transform(centres, lambda c: F.struct(
        dist(features, c["center"]).alias("distance"), c["cluster_id"].alias("cluster_id")))
    finite = F.filter(candidates, lambda s: F.coalesce(is_finite(s["distance"]), F.lit(False)))
    return F.array_min(finite)


def reject_reason(features: Column, dim: Column | int, best: Column) -> Column:
    """Why a point cannot be assigned (null when it can)."""
    dim = dim if isinstance(dim, Column) else F.lit(dim)
    return (F.when(features.isNull(), F.lit(NULL_VECTOR))
            .when(F.size(features) != dim, F.lit(WRONG_DIMENSION))
            .when(has_null_element(features), F.lit(NULL_ELEMENT))
            .when(best.isNull(), F.lit(NO_FINITE_DISTANCE)))


def label_points(points: DataFrame, centres, features: str = "features",
                 distance: DistanceLike = None, id_col: str = "cluster_id",
                 distance_col: str | None = "distance") -> DataFrame:
    """Keep the assignable points and append their nearest cluster id (and
    distance).  Other columns pass through unchanged.

    The arg-min is computed once per row: it is produced by a generator (a
    one-element explode) and filtered afterwards; a filter on the generated
    column stays above the generator, where a filter on a plain projection
    would be pushed below it with the arg-min copied into its condition.
    """
    best = nearest(features, centres, distance)
    out = (points.select("*", F.explode(F.array(best)).alias("_best"))
           .filter(F.col("_best").isNotNull()))
    cols = [c for c in points.columns] + [F.col("_best.cluster_id").alias(id_col)]
    if distance_col:
        cols.append(F.col("_best.distance").alias(distance_col))
    return out.select(*cols)


def classify_points(points: DataFrame, centres, dim: Column | int,
                    features: str = "features", distance: DistanceLike = None) -> DataFrame:
    """Every point with ``cluster_id`` and ``distance`` (null when unassignable)
    and ``reason``; one pass that feeds both labelled and rejected outputs."""
    best = nearest(features, centres, distance)
    # A generator computes the arg-min once per row (see ``label_points``).
    tmp = points.select("*", F.explode(F.array(best)).alias("_best"))
    return (tmp.withColumn("reason", reject_reason(F.col(features), dim, F.col("_best")))
            .withColumn("cluster_id", F.col("_best.cluster_id"))
            .withColumn("distance", F.col("_best.distance"))
            .drop("_best"))


def attach_centre(labelled: DataFrame, centroids: DataFrame, on: list[str] | None = None
                  ) -> DataFrame:
    """Attach each labelled row's cluster record (``num_points, center``); nulls
    when the cluster does not exist.  Spark broadcasts the centroids while they are
    small, and shuffles both sides for a model too large for that."""
    on = on or ["cluster_id"]
    return labelled.join(centroids, on, "left")

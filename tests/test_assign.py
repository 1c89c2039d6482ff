from pyspark.sql import functions as F

from centrum.operators.assign import classify_points, label_points
from centrum.sources.centroid_text import centres_literal


def points(spark, rows):
    return spark.createDataFrame(list(enumerate(rows)), "point_id bigint, features array<double>")


def test_tie_goes_to_lowest_id(spark):
    pts = points(spark, [[1.0, 0.0]])
    out = label_points(pts, centres_literal([2, 1], [[2.0, 0.0], [0.0, 0.0]])).first()
    assert out.cluster_id == 1 and out.distance == 1.0


def test_roots_are_compared(spark):
    # Distances sqrt(2) and sqrt(2): equal roots tie, so the lower id wins.
    pts = points(spark, [[0.0, 0.0]])
    out = label_points(pts, centres_literal([7, 3], [[1.0, 1.0], [-1.0, 1.0]])).first()
    assert out.cluster_id == 3


def test_dropped_rows(spark):
    pts = points(spark, [[1.0, 2.0], [1.0, 2.0, 3.0], [float("nan"), 1.0],
                         [float("inf"), 1.0], [1e200, 0.0], [], None, [1.0, None]])
    cen = centres_literal([1], [[0.0, 0.0]])
    kept = label_points(pts, cen).collect()
    assert [r.point_id for r in kept] == [0]
    reasons = {r.point_id: r.reason for r in classify_points(pts, cen, 2).collect()}
    assert reasons == {0: None, 1: "wrong_dimension", 2: "no_finite_distance",
                       3: "no_finite_distance", 4: "no_finite_distance",
                       5: "wrong_dimension", 6: "null_vector", 7: "null_element"}


def test_custom_distance(spark):
    pts = points(spark, [[0.0, 0.0]])
    cen = centres_literal([1, 2], [[3.0, 3.0], [0.0, 5.0]])
    assert label_points(pts, cen).first().cluster_id == 1
    assert label_points(pts, cen, distance="manhattan").first().cluster_id == 2
    assert label_points(pts, cen, distance=" Manhattan ").first().cluster_id == 2

    def chebyshev(a, b):
        return F.array_max(F.zip_with(a, b, lambda x, y: F.abs(x - y)))

    assert label_points(pts, cen, distance=chebyshev).first().cluster_id == 1


def test_labelling_is_narrow(spark):
    pts = points(spark, [[0.0, 0.0]] * 3)
    plan = label_points(pts, centres_literal([1], [[0.0, 0.0]]))._jdf.queryExecution() \
        .executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan and "ArrowEval" not in plan

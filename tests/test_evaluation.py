from centrum.operators.kmeans import sse_of_labelling
from centrum.plans.evaluation import _elbow_flags
from centrum.sources.centroid_text import Centres


def test_sse_against_member_mean(spark):
    p = spark.createDataFrame([([0.0, 0.0],), ([2.0, 0.0],)], "features array<double>")
    lab = Centres((1,), (0,), ((0.0, 0.0),))
    mean = Centres((1,), (2,), ((1.0, 0.0),))
    row = sse_of_labelling(p, lab, mean).first()
    assert row.members == 2 and row.sse == 2.0


def test_elbow_rule(spark):
    df = spark.createDataFrame([(k, s) for k, s in zip(range(1, 6), [100.0, 60.0, 20.0, 18.0, 17.0])],
                               "k int, sse double")
    flagged = {r.k: r.elbow for r in _elbow_flags(df, "k").collect()}
    assert flagged == {1: False, 2: False, 3: True, 4: False, 5: False}


def test_elbow_needs_three_rows(spark):
    df = spark.createDataFrame([(1, 5.0), (2, 1.0)], "k int, sse double")
    assert not any(r.elbow for r in _elbow_flags(df, "k").collect())

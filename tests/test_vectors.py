import math

import pytest
from pyspark.sql import functions as F

from centrum.functions.vectors import (
    cosine_distance,
    euclidean_distance,
    manhattan_distance,
    vector_add,
    vector_divide,
    vector_scale,
)


def one(spark, expr, a=None, b=None):
    df = spark.createDataFrame([(a, b)], "a array<double>, b array<double>")
    return df.select(expr(F.col("a"), F.col("b")).alias("r")).first().r


def test_add_equal_lengths(spark):
    assert one(spark, vector_add, [1.0, 2.0], [3.0, 4.0]) == [4.0, 6.0]


def test_add_empty_is_identity(spark):
    assert one(spark, vector_add, [], [3.0, 4.0]) == [3.0, 4.0]
    assert one(spark, vector_add, [3.0, 4.0], []) == [3.0, 4.0]


def test_add_other_lengths_give_null(spark):
    assert one(spark, vector_add, [1.0], [3.0, 4.0]) is None
    assert one(spark, vector_add, None, [3.0, 4.0]) is None


def test_add_keeps_null_element_in_place(spark):
    assert one(spark, vector_add, [1.0, None], [3.0, 4.0]) == [4.0, None]


def test_scale(spark):
    df = spark.createDataFrame([([1.0, -2.0],)], "a array<double>")
    assert df.select(vector_scale("a", 3.0).alias("r")).first().r == [3.0, -6.0]


def test_scale_ieee(spark):
    df = spark.createDataFrame([([0.0, 1e300],)], "a array<double>")
    r = df.select(vector_scale("a", float("inf")).alias("r")).first().r
    assert math.isnan(r[0]) and r[1] == float("inf")


def test_divide(spark):
    df = spark.createDataFrame([([2.0, 4.0],)], "a array<double>")
    assert df.select(vector_divide("a", 2.0).alias("r")).first().r == [1.0, 2.0]


@pytest.mark.parametrize("zero,signs", [(0.0, (1, -1)), (-0.0, (-1, 1))])
def test_divide_by_zero_never_fails(spark, zero, signs):
    df = spark.createDataFrame([([1.0, -1.0, 0.0, float("nan")],)], "a array<double>")
    r = df.select(vector_divide("a", zero).alias("r")).first().r
    assert r[0] == signs[0] * float("inf") and r[1] == signs[1] * float("inf")
    assert math.isnan(r[2]) and math.isnan(r[3])


def test_divide_by_zero_column(spark):
    df = spark.createDataFrame([([1.0, 0.0], -0.0)], "a array<double>, s double")
    r = df.select(vector_divide(F.col("a"), F.col("s")).alias("r")).first().r
    assert r[0] == float("-inf") and math.isnan(r[1])


def test_euclidean(spark):
    assert one(spark, euclidean_distance, [0.0, 0.0], [3.0, 4.0]) == 5.0
    assert one(spark, euclidean_distance, [0.0], [3.0, 4.0]) is None


def test_euclidean_overflow_is_infinite(spark):
    assert one(spark, euclidean_distance, [1e200, 0.0], [0.0, 0.0]) == float("inf")


def test_manhattan(spark):
    assert one(spark, manhattan_distance, [0.0, 0.0], [3.0, -4.0]) == 7.0


def test_cosine(spark):
    assert one(spark, cosine_distance, [1.0, 0.0], [0.0, 2.0]) == pytest.approx(1.0)
    assert one(spark, cosine_distance, [2.0, 2.0], [1.0, 1.0]) == pytest.approx(0.0)
    assert math.isnan(one(spark, cosine_distance, [0.0, 0.0], [1.0, 1.0]))
    assert math.isnan(one(spark, cosine_distance, [1e200, 1.0], [1.0, 1.0]))

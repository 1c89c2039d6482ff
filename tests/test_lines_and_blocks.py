"""Line endings, constant columns, path prefixes and models of several blocks."""

import math

import pytest
from pyspark.sql import functions as F

from centrum.functions.parsing import parse_point_line, strip_final_cr
from centrum.operators.assign import label_points
from centrum.sources import centroid_text
from centrum.sources.centroid_text import Centres


def test_only_one_final_carriage_return_goes(spark):
    lines = spark.createDataFrame([("1,2\r\r",), ("1,2\r",), ("1,2",), ("\r",)], "line string")
    found = [r[0] for r in lines.select(strip_final_cr(F.col("line"))).collect()]
    assert found == ["1,2\r", "1,2", "1,2", ""]
    features, reason = parse_point_line(F.col("line"))
    rows = lines.select(features, reason).collect()
    assert [r[0] for r in rows] == [[1.0, 2.0]] * 3 + [None]


@pytest.mark.parametrize("distance", [None, "manhattan", "cosine"])
def test_small_blocks_change_nothing(spark, monkeypatch, distance):
    centres = Centres((1, 2, 3, 4, 5), (0,) * 5, tuple((float(i % 3) + 1, float(i)) for i in range(5)))
    points = spark.createDataFrame([(i, [i * 0.37 % 4, i * 0.61 % 5]) for i in range(200)] + [(200, None)],
                                   "point_id int, features array<double>")
    whole = sorted(map(str, label_points(points, centres, distance=distance).collect()))
    monkeypatch.setattr(centroid_text, "BLOCK_VALUES", 4)
    assert len(centres.blocks()) == 3
    assert sorted(map(str, label_points(points, centres, distance=distance).collect())) == whole

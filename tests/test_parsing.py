import math

import pytest
from pyspark.sql import functions as F

from centrum.functions.parsing import parse_centre_line, parse_point_line


def parse(spark, lines):
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    features, reason = parse_point_line(F.col("line"))
    return [(r.f, r.reason) for r in df.select(features.alias("f"), reason.alias("reason"))
            .collect()]


def test_accepted_lines(spark):
    got = parse(spark, ["1.5 , 2", "1,2,,", "1e3,2d", "-3.0F,+4", ",", "NaN,-Infinity",
                        "1,2\r", ".5,5."])
    assert got[0] == ([1.5, 2.0], None)
    assert got[1] == ([1.0, 2.0], None)
    assert got[2] == ([1000.0, 2.0], None)
    assert got[3] == ([-3.0, 4.0], None)
    assert got[4] == ([], None)
    assert math.isnan(got[5][0][0]) and got[5][0][1] == float("-inf")
    assert got[6] == ([1.0, 2.0], None)
    assert got[7] == ([0.5, 5.0], None)


def test_overflow_is_kept_as_infinity(spark):
    assert parse(spark, ["1e400,1"])[0] == ([float("inf"), 1.0], None)


@pytest.mark.parametrize("line,reason", [
    ("", "blank"), ("   ", "blank"), ("\r", "blank"),
    ("1,,2", "empty_field"), ("1,2, ", "empty_field"),
    ("x,y", "not_a_number"), ("x1,x2", "not_a_number"), ("\ufeff1,2", "not_a_number"),
    ("n/a", "not_a_number"), ("#sensor offline", "not_a_number"), ("null,null", "not_a_number"),
    ("0x10,1", "not_a_number"), ("1,--", "not_a_number"),
])
def test_rejected_lines(spark, line, reason):
    assert parse(spark, [line])[0] == (None, reason)


def test_centre_lines(spark):
    df = spark.createDataFrame([("1,2,1.0,0.0",), (" 3 , 0 , 2.5E7 ,NaN\r",), ("1,2",),
                                ("a,0,1.0",), ("1,0,1.0,,",), ("1,0,x",)], "line string")
    rows = df.select(parse_centre_line(F.col("line")).alias("c")).collect()
    assert rows[0].c.asDict() == {"cluster_id": 1, "num_points": 2, "center": [1.0, 0.0]}
    assert rows[1].c.cluster_id == 3 and rows[1].c.center[0] == 2.5e7
    assert math.isnan(rows[1].c.center[1])
    assert rows[2].c is None and rows[3].c is None and rows[5].c is None
    assert rows[4].c.center == [1.0]

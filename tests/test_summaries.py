import datetime as dt

from pyspark.sql import functions as F

from centrum.plans.summaries import fold_into_base, merge_summaries

SCHEMA = ("summary_id bigint, model_id bigint, cluster_id int, shard string, "
          "summary_date date, num_points bigint, center array<double>")
DAY = dt.date(2026, 3, 2)


def summaries(spark, rows):
    return spark.createDataFrame(
        [(i, 1, 1, f"mapper-{i % 3}", d, n, c) for i, (n, c, d) in enumerate(rows)], SCHEMA)


def test_weighted_merge(spark):
    out = merge_summaries(summaries(spark, [(3, [0.0, 0.0], DAY), (1, [4.0, 8.0], DAY)])).first()
    assert out.num_points == 4 and out.center == [1.0, 2.0] and out.rows_merged == 2


def test_odd_lengths_and_empty_rows_left_out(spark):
    rows = [(2, [1.0, 1.0], DAY), (2, [3.0, 3.0], DAY), (5, [9.0], DAY), (0, [7.0, 7.0], DAY),
            (4, None, DAY)]
    out = merge_summaries(summaries(spark, rows)).first()
    assert out.num_points == 4 and out.center == [2.0, 2.0] and out.rows_merged == 2


def test_merge_of_merges(spark):
    rows = [(n, [float(n), float(2 * n)], DAY + dt.timedelta(days=n % 3)) for n in range(1, 30)]
    df = summaries(spark, rows)
    whole = merge_summaries(df).first()
    daily = merge_summaries(df, day_key="summary_date", with_shards=True)
    again = (daily.withColumn("summary_id", F.monotonically_increasing_id())
             .withColumn("shard", F.lit("x")))
    merged = merge_summaries(again).first()
    assert merged.num_points == whole.num_points
    assert all(abs(a - b) < 1e-9 for a, b in zip(merged.center, whole.center))


def test_running_mean_and_first_observation(spark):
    base = spark.createDataFrame([(1, 1, 2, [1.0, 2.0], 2), (1, 2, 0, [7.0, 7.0], 2),
                                  (1, 3, 5, [0.0, 0.0], 2)],
                                 "model_id bigint, cluster_id int, num_points bigint, "
                                 "center array<double>, dim int")
    adds = spark.createDataFrame([(1, 1, 1, [10.0, 2.0]), (1, 2, 1, [10.0, 2.0])],
                                 "model_id bigint, cluster_id int, m bigint, sums array<double>")
    out = {r.cluster_id: (r.num_points, r.center)
           for r in fold_into_base(base, adds).collect()}
    assert out == {1: (3, [4.0, 2.0]), 2: (1, [10.0, 2.0]), 3: (5, [0.0, 0.0])}

"""The physical plans have the shape the jobs rely on at scale."""

from centrum.operators.assign import label_points
from centrum.operators.kmeans import cluster_sums
from centrum.plans import evaluation, labelling
from centrum.plans.common import model_scope


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dataset_filter_and_columns_reach_the_scan(spark, small):
    p = plan(labelling.nearest_centroid_distance(spark, small))
    assert "PushedFilters: [IsNotNull(dataset), EqualTo(dataset," in p
    assert "ReadSchema: struct<point_id:bigint,dataset:string,features:array<double>>" in p


def test_assignment_runs_in_the_jvm(spark, small):
    scope = model_scope(spark, small, None, 0)
    p = plan(label_points(scope.points, scope.centres))
    assert "Python" not in p and "ArrowEval" not in p


def test_a_step_shuffles_the_points_once(spark, small):
    scope = model_scope(spark, small, None, 0)
    cached = scope.points.select("features").persist()
    cached.count()
    try:
        step = cluster_sums(label_points(cached, scope.centres, distance_col=None))
        body = plan(step).split("InMemoryRelation")[0]
        # One exchange carries the points' partial sums per (cluster, coordinate);
        # the other only gathers at most k times d sums into arrays.
        assert body.count("Exchange hashpartitioning(cluster_id") == 2
        assert body.count("Exchange hashpartitioning(cluster_id#") >= 1
        assert "partial_sum" in body
    finally:
        cached.unpersist()


def test_models_meet_points_by_broadcast(spark, small):
    p = plan(evaluation.saved_models_sse(spark, small))
    assert "BroadcastHashJoin" in p
    assert "SortMergeJoin" not in p

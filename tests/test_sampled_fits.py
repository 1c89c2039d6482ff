"""Fits on samples and mini-batches come close to a fit on all points."""

from pyspark.sql import functions as F

from centrum.operators.kmeans import assign_many, kmeans_fit
from centrum.plans import evaluation
from centrum.plans.common import model_scope
from centrum.sources.centroid_text import collect_centres


def test_sampled_and_minibatch_fits(spark, medium):
    scope = model_scope(spark, medium, generation=0)
    points = scope.points.select("features").persist()
    full = kmeans_fit(points, scope.centres, scope.request.iterations).final
    sampled = evaluation.sampled_kmeans_fit(spark, medium)
    batches = evaluation.minibatch_kmeans_fit(spark, medium)
    models = {0: full, 1: collect_centres(sampled), 2: collect_centres(batches), 3: scope.centres}
    sse = {r.model: r.sse for r in assign_many(points, models).groupBy("model")
           .agg(F.sum(F.col("distance") ** 2).alias("sse")).collect()}
    assert abs(sampled.first().sse_full_data - sse[1]) <= 1e-6 * sse[1]
    assert sse[1] <= 1.3 * sse[0] and sse[2] <= 1.5 * sse[0]
    assert max(sse[1], sse[2]) < sse[3]
    points.unpersist()

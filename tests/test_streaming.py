"""Stream jobs against their batch counterparts, and restarts that resume."""

import math
import os
import shutil
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from centrum.plans.common import unique_events
from centrum.plans.summaries import merge_cluster_summaries, observe_points_running_mean
from centrum.sources.tables import read_table
from centrum.streaming import jobs, pipeline


def rows(df, key):
    return {tuple(r[k] for k in key): r.asDict() for r in df.collect()}


def same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(same(x, y) for x, y in zip(a, b))
    return a == b


def assert_same(got, want):
    assert got.keys() == want.keys()
    for k in got:
        for col in want[k]:
            assert same(got[k][col], want[k][col]), (k, col, got[k][col], want[k][col])


def test_dedupe_keeps_first_arrival_and_restart_adds_nothing(spark, small, scratch):
    state = f"{scratch}/dedupe"
    first = jobs.stream_dedupe_events(spark, small, state_dir=state)
    want = unique_events(read_table(spark, small, "point_stream"))
    assert_same(rows(first, ["event_id"]), rows(want, ["event_id"]))
    again = jobs.stream_dedupe_events(spark, small, state_dir=state)
    assert again.count() == first.count() == want.count()


def test_observe_stream_equals_batch_fold(spark, small, scratch):
    got = jobs.stream_observe_points(spark, small, state_dir=f"{scratch}/observe")
    want = observe_points_running_mean(spark, small)
    assert_same(rows(got, ["model_id", "cluster_id"]), rows(want, ["model_id", "cluster_id"]))


def test_summary_stream_equals_batch_merge(spark, small, scratch):
    got = jobs.stream_summary_merge(spark, small, state_dir=f"{scratch}/summaries")
    want = merge_cluster_summaries(spark, small)
    assert_same(rows(got, ["model_id", "cluster_id"]), rows(want, ["model_id", "cluster_id"]))


def test_labelled_and_dead_letters_partition_the_events(spark, small, scratch):
    state = f"{scratch}/label"
    labelled = jobs.stream_label_points(spark, small, state_dir=state)
    dead = jobs.stream_dead_letters(spark, small, state_dir=state)
    events = unique_events(read_table(spark, small, "point_stream")).count()
    n_dead = dead.agg(F.sum("events")).first()[0] or 0
    assert labelled.count() + n_dead == events
    assert labelled.select("event_id").distinct().count() == labelled.count()
    reasons = {r.reason for r in dead.collect()}
    assert reasons <= {"unknown_model", "no_complete_generation", "bad_model", "unassignable"}


def test_windowed_counts_drop_late_events(spark, small, scratch):
    state = f"{scratch}/windows"
    counts = jobs.stream_windowed_cluster_counts(spark, small, state_dir=state)
    dropped = spark.read.parquet(f"{state}/dropped_late")
    lag = F.unix_micros("arrival_time") - F.unix_micros("event_time")
    assert dropped.filter(lag <= 2 * 3600 * 1_000_000).count() == 0
    assert counts.filter(F.minute("window_start") != 0).count() == 0


def test_decay_restart_resumes(spark, small, scratch):
    state = f"{scratch}/decay"
    first = rows(jobs.streaming_kmeans_decay(spark, small, state_dir=state), ["cluster_id"])
    again = rows(jobs.streaming_kmeans_decay(spark, small, state_dir=state), ["cluster_id"])
    assert_same(again, first)


def brute_force_decay(events, ids, centres, weights, model_id, a):
    """Hour by hour over first arrivals, straight from the definition."""
    import numpy as np
    events = events.sort_values("arrival_time")
    events["hour"] = events["arrival_time"].dt.floor("h")
    c = np.array(centres, float)
    w = np.array(weights, float)
    for _, g in events.groupby("hour", sort=True):
        mine = [np.array(v, float) for m, v in zip(g["model_id"], g["features"])
                if m == model_id and v is not None and len(v) == c.shape[1]
                and all(x is not None for x in v)]
        counts = np.zeros(len(ids))
        sums = np.zeros_like(c)
        for x in mine:
            d = np.sqrt(((x - c) ** 2).sum(axis=1))
            d[~np.isfinite(d)] = np.inf
            k = int(np.argmin(d))
            if np.isfinite(d[k]):
                counts[k] += 1
                sums[k] += x
        aw = a * w
        got = counts > 0
        c[got] = (aw[got, None] * c[got] + sums[got]) / (aw[got] + counts[got])[:, None]
        w = aw + counts
    return c, w


def test_decay_matches_brute_force(spark, small, scratch):
    from centrum.plans.common import resolve_model
    from centrum.sources.centroid_text import last_complete, load_generation

    req = resolve_model(spark, small, None)
    lines = read_table(spark, small, "centroid_lines")
    start = load_generation(spark, lines, req.model_id, last_complete(lines, req.model_id))
    events = unique_events(read_table(spark, small, "point_stream")).toPandas()
    want_c, want_w = brute_force_decay(events, start.ids, start.centers, start.counts,
                                       req.model_id, 0.5)
    got = {r.cluster_id: r for r in
           jobs.streaming_kmeans_decay(spark, small, state_dir=f"{scratch}/bf").collect()}
    for k, i in enumerate(start.ids):
        assert math.isclose(got[i].weight, want_w[k], rel_tol=1e-9, abs_tol=1e-12)
        assert all(math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
                   for x, y in zip(got[i].center, want_c[k]))


def test_dedupe_across_micro_batches(spark, small, scratch, monkeypatch):
    """The stream split into files in arrival order, one micro-batch each:
    re-sent copies in later batches must not pass."""
    monkeypatch.setattr(pipeline, "FILES_PER_BATCH", 1)
    events = read_table(spark, small, "point_stream").orderBy("arrival_time").toPandas()
    folder = f"{scratch}/tables/point_stream.parquet"
    os.makedirs(folder)
    parts = 4
    size = (len(events) + parts - 1) // parts
    for i in range(parts):
        chunk = events.iloc[i * size:(i + 1) * size]
        path = f"{folder}/part-{i}.parquet"
        spark.createDataFrame(chunk, read_table(spark, small, "point_stream").schema) \
            .coalesce(1).write.parquet(path + ".dir")
        src = [f for f in os.listdir(path + ".dir") if f.endswith(".parquet")][0]
        os.rename(f"{path}.dir/{src}", path)
        stamp = time.time() - 100 + i
        os.utime(path, (stamp, stamp))
    got = jobs.stream_dedupe_events(spark, f"{scratch}/tables", state_dir=f"{scratch}/state")
    assert len(os.listdir(f"{scratch}/state/events")) >= parts
    want = unique_events(read_table(spark, small, "point_stream"))
    assert_same(rows(got, ["event_id"]), rows(want, ["event_id"]))


@pytest.fixture(scope="module")
def shuffled(spark, small):
    """The tables with the stream in two files, the latest arrivals first, some of them
    copies of events in the second file; and a function that adds the second file."""
    tables = f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/tables"
    os.makedirs(f"{tables}/point_stream.parquet")
    for name in os.listdir(small):
        if name != "point_stream.parquet":
            os.symlink(f"{small}/{name}", f"{tables}/{name}")
    source = read_table(spark, small, "point_stream")
    middle = source.agg(F.percentile_approx(F.unix_micros("arrival_time"), 0.5)).first()[0]
    late = F.unix_micros("arrival_time") > middle
    resent = source.filter(~late).orderBy("event_id").limit(40).withColumn(
        "arrival_time", F.col("arrival_time") + F.expr("interval 30 days"))

    def add(part, number):
        folder = f"{tables}-{number}"
        part.coalesce(1).write.parquet(folder)
        name = next(f for f in os.listdir(folder) if f.endswith(".parquet"))
        path = shutil.copy(f"{folder}/{name}", f"{tables}/point_stream.parquet/part-{number}.parquet")
        os.utime(path, (time.time() - 100 + number,) * 2)

    add(source.filter(late).unionByName(resent), 0)
    return tables, lambda: add(source.filter(~late), 1)


STREAM_JOBS = {
    jobs.stream_dedupe_events: ["event_id"], jobs.stream_label_points: ["event_id"],
    jobs.stream_dead_letters: ["model_id", "reason"], jobs.stream_late_rows_report: ["producer", "day"],
    jobs.stream_windowed_cluster_counts: ["model_id", "window_start", "cluster_id"],
    jobs.stream_observe_points: ["model_id", "cluster_id"], jobs.streaming_kmeans_decay: ["cluster_id"]}


def test_the_order_of_files_changes_no_result(spark, small, shuffled, scratch):
    """Every job runs on the later arrivals, then resumes when the earlier ones come: the
    result is that of the table in its own order."""
    tables, add_rest = shuffled
    for job in STREAM_JOBS:
        job(spark, tables, state_dir=f"{scratch}/{job.__name__}").count()
    add_rest()
    for job, key in STREAM_JOBS.items():
        got = rows(job(spark, tables, state_dir=f"{scratch}/{job.__name__}"), key)
        assert_same(got, rows(job(spark, small), key))

"""Structured Streaming jobs over the point stream and the summary feed.

Each job processes what its source holds (``availableNow``), keeps its state
under ``state_dir`` so that a re-run resumes, and returns the final result as a
DataFrame read back from that state.  Events count once, as the row of their
earliest arrival (see ``pipeline.run_stream``).
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from centrum.functions.timeparts import utc_date, utc_hour_start
from centrum.operators.aggregates import vector_sums
from centrum.operators.assign import label_points, nearest
from centrum.operators.joins import small_table
from centrum.operators.kmeans import persisted
from centrum.plans.common import resolve_model
from centrum.plans.summaries import base_models, fold_into_base, merge_summaries, model_centre_table
from centrum.sources.centroid_text import (
    Centres,
    centre_rows,
    generation_checks,
    last_complete,
    last_complete_generation,
    load_generation,
)
from centrum.sources.tables import read_table
from centrum.streaming.decay import apply_hour, plan_chunks, run_hours_local
from centrum.streaming.pipeline import (
    new_state_dir,
    read_output,
    read_standing,
    run_stream,
    stream_table,
    write_batch,
)

EVENT_COLUMNS = ["event_id", "model_id", "event_time", "features", "producer", "arrival_time"]
EVENT_SCHEMA = ("event_id bigint, model_id bigint, event_time timestamp, "
                "features array<double>, producer string, arrival_time timestamp")


def _events_stream(spark, tables_dir):
    return stream_table(spark, tables_dir, "point_stream").select(*EVENT_COLUMNS)


def stream_dedupe_events(spark: SparkSession, tables_dir: str,
                         state_dir: str | None = None) -> DataFrame:
    """Each event once, as stored in its earliest arrival.  Re-sent copies are recognised
    however late they come, and give way if the earlier copy is read after them."""
    state = new_state_dir(spark, "stream_dedupe_events", state_dir)

    def handle(rows: DataFrame, batch_id: int) -> None:
        write_batch(rows, state, "events", batch_id)

    run_stream(spark, _events_stream(spark, tables_dir), "event_id", "arrival_time", handle, state)
    return read_standing(spark, state, "events", EVENT_SCHEMA, "event_id").select(*EVENT_COLUMNS)


def latest_model_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every registered model with its latest complete generation: ``model_id,
    model_problem`` (no_complete_generation or bad_model, else null), ``dim``
    and ``centres``.  Small (the registry times k centres) and size-checked, so
    it is broadcast to the stream."""
    lines = read_table(spark, tables_dir, "centroid_lines")
    models = read_table(spark, tables_dir, "cluster_models").select("model_id")
    last = last_complete_generation(lines).withColumnRenamed("last_complete", "generation")
    ok = (generation_checks(lines).join(last, ["model_id", "generation"])
          .filter(~F.col("repeated_id") & (F.col("dims") == 1))
          .select("model_id", "generation", "dim"))
    centres = (centre_rows(lines).filter("parsed")
               .join(small_table(ok), ["model_id", "generation"])
               .groupBy("model_id", "dim")
               .agg(F.array_sort(F.collect_list(F.struct("cluster_id", "center")))
                    .alias("centres")))
    table = (models.join(last, "model_id", "left").join(centres, "model_id", "left")
             .select("model_id", "dim", "centres",
                     F.when(F.col("generation").isNull(), F.lit("no_complete_generation"))
                     .when(F.col("centres").isNull(), F.lit("bad_model"))
                     .alias("model_problem")))
    return table


def label_events(events: DataFrame, table: DataFrame) -> DataFrame:
    """Events with ``cluster_id``, ``distance`` and ``reason`` (null when
    labelled): unknown_model, no_complete_generation, bad_model, unassignable."""
    j = events.join(table.withColumn("_known", F.lit(True)), "model_id", "left")
    best = nearest(F.col("features"), F.col("centres"))
    j = j.withColumn("_b", F.when(F.col("model_problem").isNull() & F.col("_known"), best))
    reason = (F.when(F.col("_known").isNull(), F.lit("unknown_model"))
              .when(F.col("model_problem").isNotNull(), F.col("model_problem"))
              .when(F.col("_b").isNull(), F.lit("unassignable")))
    return j.select(*events.columns, F.col("_b.cluster_id").alias("cluster_id"),
                    F.col("_b.distance").alias("distance"), reason.alias("reason"))


LABELLED_SCHEMA = ("event_id bigint, model_id bigint, event_time timestamp, cluster_id int, "
                   "distance double, arrival_time timestamp")
DEAD_SCHEMA = "event_id bigint, model_id bigint, arrival_time timestamp, reason string"


def run_stream_labelling(spark: SparkSession, tables_dir: str,
                         state_dir: str | None = None) -> str:
    """Label every stream event once with its model's latest complete
    generation; labelled events go to ``labelled/``, the rest to the dead-letter
    table ``dead_letters/`` with a reason.  Returns the state directory, whose
    tables ``read_standing`` reads."""
    state = new_state_dir(spark, "stream_labelling", state_dir)
    table = small_table(latest_model_table(spark, tables_dir))

    def handle(rows: DataFrame, batch_id: int) -> None:
        labelled = label_events(rows, table)
        with persisted(labelled) as lab:
            write_batch(lab.filter(F.col("reason").isNull()).select(
                "event_id", "model_id", "event_time", "cluster_id", "distance",
                "arrival_time"), state, "labelled", batch_id)
            write_batch(lab.filter(F.col("reason").isNotNull()).select(
                "event_id", "model_id", "arrival_time", "reason"),
                state, "dead_letters", batch_id)

    run_stream(spark, _events_stream(spark, tables_dir), "event_id", "arrival_time", handle, state)
    return state


def stream_label_points(spark: SparkSession, tables_dir: str,
                        state_dir: str | None = None) -> DataFrame:
    """Every labelled stream event with its nearest centre and distance."""
    state = run_stream_labelling(spark, tables_dir, state_dir)
    return (read_standing(spark, state, "labelled", LABELLED_SCHEMA, "event_id")
            .select("event_id", "model_id", "event_time", "cluster_id", "distance", "arrival_time"))


def stream_dead_letters(spark: SparkSession, tables_dir: str,
                        state_dir: str | None = None) -> DataFrame:
    """Stream events that cannot be labelled, counted per model and reason."""
    state = run_stream_labelling(spark, tables_dir, state_dir)
    return (read_standing(spark, state, "dead_letters", DEAD_SCHEMA, "event_id")
            .groupBy("model_id", "reason").agg(F.count(F.lit(1)).alias("events")))


def _lag_seconds(arrival: Column, event: Column) -> Column:
    return (F.unix_micros(arrival) - F.unix_micros(event)) / F.lit(1_000_000.0)


def stream_late_rows_report(spark: SparkSession, tables_dir: str,
                            state_dir: str | None = None) -> DataFrame:
    """Per producer and UTC day of event time: events, late ones (over 2 h),
    very late ones (over 1 day) and the largest lag."""
    state = new_state_dir(spark, "stream_late_rows_report", state_dir)

    def handle(rows: DataFrame, batch_id: int) -> None:
        write_batch(rows.select("event_id", "producer", utc_date("event_time").alias("day"),
                                _lag_seconds(F.col("arrival_time"), F.col("event_time")).alias("lag")),
                    state, "lags", batch_id)

    run_stream(spark, _events_stream(spark, tables_dir), "event_id", "arrival_time", handle, state)
    lag = F.col("lag")
    return (read_standing(spark, state, "lags", "event_id bigint, producer string, day date, lag double", "event_id")
            .groupBy("producer", "day")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.sum((lag > 7200).cast("bigint")).alias("late_events"),
                 F.sum((lag > 86400).cast("bigint")).alias("very_late_events"),
                 F.max(lag).alias("max_lag_seconds")))


def stream_windowed_cluster_counts(spark: SparkSession, tables_dir: str,
                                   lateness_hours: float = 2.0,
                                   state_dir: str | None = None) -> DataFrame:
    """Labelled events per model, cluster and UTC hour of event time.  An event
    arriving more than the lateness after its event time is dropped and
    recorded in ``dropped_late/``."""
    state = new_state_dir(spark, "stream_windowed_cluster_counts", state_dir)
    table = small_table(latest_model_table(spark, tables_dir))
    limit = lateness_hours * 3600.0

    def handle(rows: DataFrame, batch_id: int) -> None:
        late = _lag_seconds(F.col("arrival_time"), F.col("event_time")) > F.lit(limit)
        ev = rows.withColumn("_late", late)
        write_batch(ev.filter("_late").select("event_id", "model_id", "event_time", "arrival_time"),
                    state, "dropped_late", batch_id)
        lab = label_events(ev.filter(~F.col("_late")).drop("_late"), table)
        write_batch(lab.filter(F.col("reason").isNull())
                    .select("event_id", "model_id", utc_hour_start("event_time").alias("window_start"), "cluster_id"),
                    state, "labelled", batch_id)

    run_stream(spark, _events_stream(spark, tables_dir), "event_id", "arrival_time", handle, state)
    return (read_standing(spark, state, "labelled",
                          "event_id bigint, model_id bigint, window_start timestamp, cluster_id int", "event_id")
            .groupBy("model_id", "window_start", "cluster_id").agg(F.count(F.lit(1)).alias("events")))


def stream_observe_points(spark: SparkSession, tables_dir: str,
                          state_dir: str | None = None) -> DataFrame:
    """Running counts and means of each finished model's clusters as points
    stream in.  Every batch labels its points; the current centres are the base folded
    with all of them, which equals the batch fold of the same events."""
    state = new_state_dir(spark, "stream_observe_points", state_dir)
    base = small_table(base_models(spark, tables_dir))
    table = model_centre_table(base)

    def handle(rows: DataFrame, batch_id: int) -> None:
        lab = label_points(rows.select("event_id", "model_id", "features").join(table, "model_id"),
                           "centres", distance_col=None)
        write_batch(lab.select("event_id", "model_id", "cluster_id", "features"), state, "labelled", batch_id)

    run_stream(spark, _events_stream(spark, tables_dir), "event_id", "arrival_time", handle, state)
    labelled = read_standing(spark, state, "labelled",
                             "event_id bigint, model_id bigint, cluster_id int, features array<double>", "event_id")
    return fold_into_base(base, vector_sums(labelled, ["model_id", "cluster_id"], "features", rows_as="m"))


SUMMARY_SCHEMA = ("summary_id bigint, model_id bigint, cluster_id int, num_points bigint, "
                  "center array<double>, emitted_at timestamp")


def stream_summary_merge(spark: SparkSession, tables_dir: str,
                         state_dir: str | None = None) -> DataFrame:
    """Running merge of per-shard summaries as they are emitted; a summary id that is sent
    again counts once.  Equals the batch merge of the same rows."""
    state = new_state_dir(spark, "stream_summary_merge", state_dir)
    source = stream_table(spark, tables_dir, "cluster_summaries").select(
        "summary_id", "model_id", "cluster_id", "num_points", "center", "emitted_at")

    def handle(rows: DataFrame, batch_id: int) -> None:
        write_batch(rows, state, "summaries", batch_id)

    run_stream(spark, source, "summary_id", "emitted_at", handle, state)
    return merge_summaries(read_standing(spark, state, "summaries", SUMMARY_SCHEMA, "summary_id")
                           .filter("cluster_id >= 1")).select(
        "model_id", "cluster_id", "num_points", "center", "rows_merged")


GENERATION_SCHEMA = "hour timestamp, cluster_id int, weight double, center array<double>"


def streaming_kmeans_decay(spark: SparkSession, tables_dir: str, model_id: int | None = None,
                           decay: float = 0.5, state_dir: str | None = None,
                           chunk_points: int = 50_000) -> DataFrame:
    """Adapt a finished model's centres to the stream in hourly batches with
    forgetting factor ``decay``: a cluster receiving m points with sum s gets
    ``w' = a w + m`` and ``c' = (a w c + s) / (a w + m)``, others ``w' = a w``.

    Events are grouped by the UTC hour of their (first) arrival and hours run in time
    order, whatever the order in which files hold them.  Centres and weights after every
    hour are saved under ``generations/``.  A later run goes on from the last hour before
    the first one that new or corrected events belong to.
    """
    req = resolve_model(spark, tables_dir, model_id)
    lines = read_table(spark, tables_dir, "centroid_lines")
    start_gen = last_complete(lines, req.model_id)
    if start_gen is None:
        raise ValueError(f"model {req.model_id} has no complete generation")
    start = load_generation(spark, lines, req.model_id, start_gen)
    state = new_state_dir(spark, "streaming_kmeans_decay", state_dir)
    schema = "event_id bigint, hour timestamp, mine boolean, features array<double>"

    def handle(rows: DataFrame, batch_id: int) -> None:
        mine = F.coalesce(F.col("model_id") == F.lit(req.model_id), F.lit(False))
        write_batch(rows.select("event_id", utc_hour_start("arrival_time").alias("hour"), mine.alias("mine"),
                                F.when(mine, F.col("features")).alias("features")), state, "hours", batch_id)

    run_stream(spark, _events_stream(spark, tables_dir), "event_id", "arrival_time", handle, state)
    saved = read_output(spark, state, "generations", f"{GENERATION_SCHEMA}, batch int", keep_batch=True)
    runs = sorted(map(tuple, saved.groupBy("batch").agg(F.min("hour")).collect()), reverse=True)
    done = runs[0][0] if runs else -1
    fresh = (read_output(spark, state, "hours", f"{schema}, batch int", keep_batch=True)
             .filter(F.col("batch") > done).agg(F.min("hour"), F.max("batch")).first())
    limit, rows = fresh[0], []
    for batch, first in runs:  # a run's hours replace those that earlier ones saved from there on
        if limit is None or first < limit:
            mine = saved.filter(F.col("batch") == batch)
            last = (mine if limit is None else mine.filter(F.col("hour") < F.lit(limit))).agg(F.max("hour")).first()[0]
            rows = mine.filter(F.col("hour") == F.lit(last)).collect()
            break
    by_id = {r.cluster_id: r for r in rows}
    centres = start if not rows else Centres(start.ids, start.counts, tuple(tuple(by_id[i].center) for i in start.ids))
    weights = [float(by_id[i].weight) if rows else float(n) for i, n in zip(start.ids, start.counts, strict=True)]
    if limit is not None:
        events = read_standing(spark, state, "hours", schema, "event_id").filter(F.col("hour") >= F.lit(limit))
        with persisted(events) as ev:
            hours = sorted(r.hour for r in ev.select("hour").distinct().collect())
            rows, centres, weights = _run_hours(spark, ev.filter("mine"), hours, centres, weights, decay, chunk_points)
        write_batch(spark.createDataFrame(rows, GENERATION_SCHEMA), state, "generations", fresh[1])
    return spark.createDataFrame(
        [(i, float(w), list(v)) for i, w, v in zip(centres.ids, weights, centres.centers)],
        "cluster_id int, weight double, center array<double>")


def _run_hours(spark: SparkSession, events: DataFrame, hours: list, c: Centres, weights: list[float],
               decay: float, chunk_points: int) -> tuple[list[tuple], Centres, list[float]]:
    """Run ``hours`` in order from the given centres and weights.  Returns the centres and
    weights after every hour as rows, and those after the last."""
    out = []
    counts = {r.hour: r.n for r in events.groupBy("hour").agg(F.count(F.lit(1)).alias("n")).collect()}
    for kind, chunk in plan_chunks(hours, counts, chunk_points):
        part = events.filter(F.col("hour").isin([h for h in chunk if counts.get(h)]))
        if kind == "distributed":
            got = {r.cluster_id: r for r in vector_sums(
                label_points(part.select("features"), c, distance_col=None),
                ["cluster_id"], "features", rows_as="m").collect()}
            m = np.array([got[i].m if i in got else 0 for i in c.ids], dtype=float)
            sums = np.array([list(got[i].sums) if i in got else [0.0] * c.dim for i in c.ids], dtype=float)
            moved, changed = apply_hour(np.array(c.centers), np.array(weights), decay, m, sums)
            rows = [(chunk[0], i, w, v) for i, w, v in zip(c.ids, changed.tolist(), moved.tolist(), strict=True)]
        else:
            run = partial(run_hours_local, hours=chunk, ids=list(c.ids), centers=[list(v) for v in c.centers],
                          weights=weights, decay=decay)
            if any(counts.get(h) for h in chunk):
                # One task per chunk: the planner bounds it to chunk_points points.
                rows = (part.select(F.lit(0).alias("_chunk"), "hour", "features")
                        .groupBy("_chunk").applyInPandas(lambda pdf: run(pdf), GENERATION_SCHEMA).collect())
            else:
                rows = run(pd.DataFrame({"hour": [], "features": []})).itertuples(index=False)
            rows = [(r.hour, int(r.cluster_id), float(r.weight), list(r.center)) for r in rows]
        last = {r[1]: r for r in rows if r[0] == chunk[-1]}
        c = Centres(c.ids, c.counts, tuple(tuple(last[i][3]) for i in c.ids))
        weights = [last[i][2] for i in c.ids]
        out += rows
    return out, c, weights

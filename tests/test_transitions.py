"""Moves between clusters equal a walk through every source's readings."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from test_comparisons import nearest

from centrum.plans.evaluation import final_model_table
from centrum.plans.transitions import count_moves, source_cluster_transitions
from centrum.sources.tables import read_table


def walk(readings):
    """Per (model, from, to): moves and sources, from (model, source, time, id, cluster)."""
    lines, moves, sources = defaultdict(list), Counter(), defaultdict(set)
    for model, source, *reading in readings:
        lines[model, source].append(reading)
    for (model, source), line in lines.items():
        line.sort()
        for a, b in zip(line, line[1:]):
            moves[model, a[2], b[2]] += 1
            sources[model, a[2], b[2]].add(source)
    return {key: (n, len(sources[key])) for key, n in moves.items()}


def test_moves_across_hours(spark):
    """One busy source, one with gaps of days, one reading alone, and equal times."""
    rng, start = random.Random(5), dt.datetime(1969, 12, 31, 20)
    rows = [(1, "busy", start + dt.timedelta(minutes=rng.randrange(900)), i, rng.randrange(4)) for i in range(600)]
    rows += [(1, "rare", start + dt.timedelta(days=3 * i), 1000 + i, i % 3) for i in range(9)]
    rows += [(1, "Rare", start, 2000, 1), (2, "busy", start, 3001, 2), (2, "busy", start, 3000, 1)]
    rng.shuffle(rows)
    found = count_moves(spark.createDataFrame(
        rows, "model_id long, source string, observed_at timestamp, point_id long, cluster_id int"))
    assert {tuple(r[:3]): tuple(r[3:]) for r in found.collect()} == walk(rows)


def test_transitions_of_saved_models(spark, small):
    points = {r.point_id: r for r in read_table(spark, small, "point_vectors").collect()}.values()
    readings = []
    for m in final_model_table(spark, small).collect():
        for p in points:
            if p.dataset == m.dataset and p.source is not None and p.observed_at is not None:
                label = nearest(p.features, m.centres)
                if label is not None:
                    readings.append((m.model_id, p.source, p.observed_at, p.point_id, label))
    expected, leaving = walk(readings), Counter()
    for (model, a, _), (n, _) in expected.items():
        leaving[model, a] += n
    result = source_cluster_transitions(spark, small)
    rows = result.collect()
    assert {tuple(r[:3]): (r.moves, r.sources) for r in rows} == expected
    for r in rows:
        assert r.share == pytest.approx(r.moves / leaving[r.model_id, r.from_cluster])
    assert "ReusedExchange" in result._jdf.queryExecution().toString()

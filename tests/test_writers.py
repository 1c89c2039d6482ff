"""What the jobs write: saved text forms, folders, partitions and re-runs."""

import os

import pytest

from centrum.plans import fitting, summaries
from centrum.sources.centroid_text import (
    read_centroid_dir,
)


def text_lines(spark, folder):
    return [r.value for r in spark.read.text(folder).collect()]


def test_seeds_are_written_as_generation_zero(spark, small, scratch):
    seeds = fitting.seed_centroids_hash_sample(spark, small, output_path=scratch)
    back = {r.cluster_id: (r.num_points, r.center)
            for r in read_centroid_dir(spark, f"{scratch}/cluster-0").collect()}
    assert back == {r.cluster_id: (r.num_points, r.center) for r in seeds.collect()}
    assert all(",0," in line for line in text_lines(spark, f"{scratch}/cluster-0"))


def test_history_is_partitioned_by_generation(spark, small, scratch):
    out = f"{scratch}/hist"
    hist = fitting.centroid_generation_history(spark, small, output_path=out)
    assert any(d.startswith("generation=") for d in os.listdir(out))
    assert spark.read.parquet(out).count() == hist.count()


def test_daily_rollup_replaces_recomputed_days(spark, small, scratch):
    out = f"{scratch}/daily"
    n = summaries.daily_summary_rollup(spark, small, output_path=out).count()
    summaries.daily_summary_rollup(spark, small, output_path=out)
    assert spark.read.parquet(out).count() == n
    assert any(d.startswith("summary_date=") for d in os.listdir(out))


def test_summaries_become_the_next_generation(spark, small, scratch):
    out = f"{scratch}/next"
    applied = summaries.apply_summaries_to_models(spark, small, output_path=out)
    want = {}
    for r in applied.collect():
        want.setdefault(r.model_id, {})[r.cluster_id] = r.num_points
    assert {int(m) for m in os.listdir(out)} == set(want)
    for model, counts in want.items():
        (folder,) = os.listdir(f"{out}/{model}")
        assert folder.startswith("cluster-") and os.path.exists(f"{out}/{model}/{folder}/_SUCCESS")
        back = read_centroid_dir(spark, f"{out}/{model}/{folder}").collect()
        assert {r.cluster_id: r.num_points for r in back} == counts
    with pytest.raises(FileExistsError):
        summaries.apply_summaries_to_models(spark, small, output_path=out)

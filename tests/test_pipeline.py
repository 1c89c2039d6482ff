"""The one-call pipeline and the text-to-text job (inputs made up for the test)."""

import os
import subprocess
import sys

import pytest

from centrum.operators.pipeline import kmeans_pipeline, run_text_job
from centrum.sources.centroid_text import Centres, read_centroid_dir


def write_points(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as f:
        f.write("\n".join(lines) + "\n")


def test_label_generation_previous_and_final(spark):
    pts = spark.createDataFrame([(i, [x]) for i, x in enumerate([0.0, 1.0, 2.0, 10.0])],
                                "point_id bigint, features array<double>")
    seeds = Centres((1, 2), (0, 0), ((0.0,), (1.0,)))
    prev = kmeans_pipeline(pts, 2, 1, 0, seeds=seeds).labelled.orderBy("point_id")
    final = kmeans_pipeline(pts, 2, 1, 0, label_with="Final", seeds=seeds).labelled \
        .orderBy("point_id")
    assert [r.cluster_id for r in prev.collect()] == [1, 2, 2, 2]
    assert [r.cluster_id for r in final.collect()] == [1, 1, 1, 2]


def test_text_job_writes_every_generation_and_the_labels(spark, scratch):
    src = f"{scratch}/in"
    # Two made-up point files; one line carries a trailing empty field.
    write_points(src, "a.csv", ["0,0", "1,0", "0,1", "10,10", "11,10"])
    write_points(src, "b.csv", ["10,11", "5,5,", "0.5,0.5"])
    out = f"{scratch}/out"
    result = run_text_job(spark, src, out, k=2, iterations=3, seed=1)
    assert sorted(os.listdir(out)) == sorted(["clusteredInstances"] + [f"cluster-{i}" for i in range(4)])
    seeds = read_centroid_dir(spark, f"{out}/cluster-0").collect()
    assert sorted(r.cluster_id for r in seeds) == [1, 2] and {r.num_points for r in seeds} == {0}
    labelled = [r.value for r in spark.read.text(f"{out}/clusteredInstances").collect()]
    assert len(labelled) == 8
    assert any(v.startswith("5,5,,") for v in labelled)
    final = read_centroid_dir(spark, f"{out}/cluster-3").collect()
    assert sum(r.num_points for r in final) == 8
    assert result.fit.steps == 3
    with pytest.raises(Exception):
        run_text_job(spark, src, out, k=2, iterations=3, seed=1)


def test_strict_job_stops_on_a_bad_line(spark, scratch):
    src = f"{scratch}/bad"
    write_points(src, "a.csv", ["1,2", "x,y", "3,4"])
    with pytest.raises(ValueError):
        run_text_job(spark, src, f"{scratch}/o1", k=1, iterations=1)
    result = run_text_job(spark, src, f"{scratch}/o2", k=1, iterations=1, strict=False)
    assert [r.reason for r in result.rejected.collect()] == ["not_a_number"]


def test_command_line(scratch):
    src = f"{scratch}/cli"
    write_points(src, "p.csv", ["0,0", "0,1", "9,9", "9,8"])
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, PYTHONPATH=root + os.pathsep + os.environ.get("PYTHONPATH", ""))
    done = subprocess.run(
        [sys.executable, "-m", "centrum", "2", "2", src, f"{scratch}/cli-out", "--seed", "3",
         "--master", "local[2]"], capture_output=True, text=True, env=env, timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    assert "2 steps" in done.stdout
    assert os.path.exists(f"{scratch}/cli-out/cluster-2/_SUCCESS")

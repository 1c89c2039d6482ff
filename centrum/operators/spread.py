"""Starting centres spread over the data, for many models in shared passes.

Purely random starts often put two centres into one group of points and none into another.
Here each pass draws candidates for every model, likelier the farther they are from those
it has (k-means||, Bahmani et al. 2012).  After a few passes the candidates, weighted by the
points nearest to them, stand for the data; the starts are chosen among them by k-means++
and improved by swaps (Lattanzi and Sohler 2019).

A draw takes the smallest of ``-ln(u) / weight``, with u hashed from salt, pass and vector.
So every pass gives as many new candidates as asked for, outliers cannot use up the draws,
and the choice depends neither on the order of rows nor on partitions.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from centrum.operators.joins import local_table
from centrum.operators.batches import Model, cluster_totals, label_batch, models_by_folder
from centrum.operators.multi import model_groups
from centrum.sources.centroid_text import Centres

PASSES = 5
DRAWS = 2      # candidates of a pass, for each centre wanted
SWAPS = 8      # swaps tried, for each centre wanted


def _centres(vectors) -> Centres:
    return Centres(tuple(range(1, len(vectors) + 1)), (0,) * len(vectors), tuple(map(tuple, vectors)))


def choose_spread(vectors: np.ndarray, weights: np.ndarray, k: int, seed: int) -> np.ndarray:
    """The positions of ``k`` different ``vectors`` with a small weighted sum of squared
    distances to the nearest of them.  Takes time in proportion to ``k * len(vectors)``."""
    rng = np.random.default_rng(seed % 2**64)

    def apart(i: int) -> np.ndarray:
        return np.minimum(((vectors - vectors[i]) ** 2).sum(1), 1e280)

    def draw(near: np.ndarray) -> int:
        chance = weights * near
        sums = np.cumsum(chance / chance.max())
        return int(np.searchsorted(sums, rng.random() * sums[-1], side="right"))

    with np.errstate(over="ignore"):
        middle = np.average(vectors, axis=0, weights=weights)
        chosen = [int(((vectors - middle) ** 2).sum(1).argmin())]
        to = apart(chosen[0])[:, None]
        while len(chosen) < k:  # the best of a few draws
            near = to.min(1)
            near[chosen] = 0
            if not near.any():  # too close to tell apart
                near = np.isin(np.arange(len(vectors)), chosen, invert=True).astype(float)
            tries = {draw(near) for _ in range(2 + int(np.log(k)))}
            best = min(sorted(tries), key=lambda i: (weights * np.minimum(near, apart(i))).sum())
            chosen.append(best)
            to = np.column_stack([to, apart(best)])
        for _ in range(SWAPS * k if 1 < k < len(vectors) else 0):
            own, (near, second) = to.argmin(1), np.partition(to, 1, axis=1)[:, :2].T
            if not near.any():
                break
            new = draw(near)
            distance = apart(new)
            kept = np.minimum(near, distance)
            # What leaving out each centre costs, once the new one is there.
            lost = np.bincount(own, weights * (np.minimum(second, distance) - kept), minlength=k)
            out = int(lost.argmin())
            if (weights * kept).sum() + lost[out] < (weights * near).sum():
                chosen[out], to[:, out] = new, distance
    return np.array(chosen)


def _draw(vectors: DataFrame, models: Mapping[str, list[Model]], draws: Mapping[int, int]) -> DataFrame:
    """The ``draws[m]`` vectors of every task that are first in the race of model ``m``.
    ``vectors`` has a column ``luck`` with a number for each model of its folder."""

    def race(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = {}
        for batch in batches:
            starts, luck = batch.column("luck").offsets.to_numpy(), batch.column("luck").values.to_numpy()
            n = batch.column("n").to_numpy()
            for found in label_batch(batch, models):
                far, m = found.distance > 0, found.model.model_id
                rows, distance = found.rows[far], found.distance[far]
                with np.errstate(over="ignore"):
                    times = luck[starts[rows] + found.place] / distance / distance / n[rows]
                new = times, found.vectors[far]
                times, held = map(np.concatenate, zip(first[m], new, strict=True)) if m in first else new
                if len(times) > draws[m]:
                    ahead = times <= np.partition(times, draws[m] - 1)[draws[m] - 1]
                    times, held = times[ahead], held[ahead]
                    order = np.lexsort((*held.T[::-1], times))[:draws[m]]
                    times, held = times[order], held[order]
                first[m] = times, held
        for m, (times, held) in first.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(times), m)), pa.array(np.full(len(times), draws[m])), pa.array(times),
                 pa.array(list(held), pa.list_(pa.float64()))], names=["model_id", "draws", "race", "features"])

    return vectors.mapInArrow(race, "model_id long, draws long, race double, features array<double>")


def spread_starts(spark: SparkSession, vectors: DataFrame, ks: Mapping[int, int],
                  salts: Mapping[int, int], folders: Mapping[int, str]) -> dict[int, Centres]:
    """``ks[m]`` starting centres for every model ``m``, numbered from 1 with count 0.

    ``vectors``, persisted by the caller, holds the different vectors of every folder, all of
    one length: ``input_path``, ``features`` and ``n``, how many points have it.  Models with
    fewer vectors than centres are left out.  The driver holds at most
    ``1 + PASSES * DRAWS * k`` candidates of a model.
    """
    first = {r.input_path: r for r in vectors.groupBy("input_path").agg(
        F.min("features").alias("v"), F.count("*").alias("size")).collect()}
    held = {m: [tuple(first[f].v)] for m, f in folders.items() if f in first and first[f].size >= ks[m]}
    draws = {m: DRAWS * ks[m] for m in held}
    order = Window.partitionBy("model_id").orderBy("race", "features")
    for turn in range(PASSES):
        for part in model_groups({m: _centres(v) for m, v in held.items()}) if held else []:
            models = models_by_folder(part, folders)
            table = local_table(spark, [(f, [salts[m.model_id] for m in own]) for f, own in models.items()],
                                "input_path string, salts array<bigint>")
            luck = F.transform("salts", lambda salt: -F.log(
                (F.pmod(F.xxhash64(salt, F.lit(turn), "features"), F.lit(2**52)) + 0.5) / 2**52))
            drawn = (_draw(vectors.join(table, "input_path")
                           .select("input_path", "features", "n", luck.alias("luck")), models, draws)
                     .withColumn("place", F.row_number().over(order)).filter("place <= draws"))
            for r in drawn.select("model_id", "features").collect():
                held[r.model_id].append(tuple(r.features))
    starts = {}
    held = {m: sorted(v) for m, v in held.items()}
    held = {m: v for m, v in held.items() if len(v) >= ks[m]}
    for part in model_groups({m: _centres(v) for m, v in held.items()}) if held else []:
        weights = {m: np.zeros(len(held[m])) for m in part}
        for (m, c), sums in cluster_totals(vectors, models_by_folder(part, folders), weight="n").items():
            weights[m][c - 1] = sums[0]
        for m in part:
            found = choose_spread(np.array(held[m]), weights[m], ks[m], salts[m])
            starts[m] = _centres([held[m][i] for i in found])
    return starts

"""The forgetting-factor update of streaming k-means, hour by hour.

A cluster receiving m points with sum s in an hour gets ``w' = a w + m`` and
``c' = (a w c + s) / (a w + m)``; the others get ``w' = a w``.  Points go to the
nearest current centre at a finite Euclidean distance (square roots compared,
lowest id on ties).

Hours depend on each other, so they run in order.  ``plan_chunks`` groups
consecutive hours so that each chunk holds at most a fixed number of points:
a chunk of small hours runs inside one task with NumPy (its size is bounded by
that limit), while an hour larger than the limit runs as its own distributed
assign-and-sum step.
"""

from __future__ import annotations

import numpy as np
import pandas as pd


def plan_chunks(hours: list, counts: dict, limit: int) -> list[tuple[str, list]]:
    """Split ordered ``hours`` into ``("local", hours)`` chunks holding at most
    ``limit`` points and ``("distributed", [hour])`` for larger hours."""
    chunks: list[tuple[str, list]] = []
    current: list = []
    held = 0
    for h in hours:
        n = counts.get(h, 0)
        if n > limit:
            if current:
                chunks.append(("local", current))
                current, held = [], 0
            chunks.append(("distributed", [h]))
            continue
        if held + n > limit and current:
            chunks.append(("local", current))
            current, held = [], 0
        current.append(h)
        held += n
    if current:
        chunks.append(("local", current))
    return chunks


def apply_hour(centers: np.ndarray, weights: np.ndarray, decay: float,
               counts: np.ndarray, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One hour's update from per-cluster counts and sums."""
    aw = decay * weights
    new_w = aw + counts
    got = counts > 0
    new_c = centers.copy()
    new_c[got] = (aw[got, None] * centers[got] + sums[got]) / new_w[got, None]
    return new_c, new_w


def nearest_index(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Index of the nearest centre per point at a finite distance, -1 if none;
    the first (lowest id) centre wins ties."""
    with np.errstate(over="ignore", invalid="ignore"):
        diff = points[:, None, :] - centers[None, :, :]
        dist = np.sqrt((diff * diff).sum(axis=2))
    dist[~np.isfinite(dist)] = np.inf
    best = dist.argmin(axis=1)
    ok = np.isfinite(dist[np.arange(len(points)), best]) if len(points) else np.zeros(0, bool)
    return np.where(ok, best, -1)


def run_hours_local(pdf: pd.DataFrame, hours: list, ids: list[int], centers: list,
                    weights: list[float], decay: float) -> pd.DataFrame:
    """Run ``hours`` in order over the points of ``pdf`` (columns ``hour`` and
    ``features``) and return the centres and weights after every hour."""
    c = np.asarray(centers, dtype=float).reshape(len(ids), -1)
    w = np.asarray(weights, dtype=float)
    dim = c.shape[1]
    by_hour = {h: g for h, g in pdf.groupby("hour")} if len(pdf) else {}
    rows = []
    for h in hours:
        counts = np.zeros(len(ids))
        sums = np.zeros_like(c)
        g = by_hour.get(pd.Timestamp(h)) if by_hour else None
        if g is not None:
            vecs = [np.asarray(v, dtype=float) for v in g["features"]
                    if v is not None and len(v) == dim and not any(x is None for x in v)]
            if vecs:
                pts = np.vstack(vecs)
                idx = nearest_index(pts, c)
                for k in range(len(ids)):
                    mine = pts[idx == k]
                    counts[k] = len(mine)
                    if len(mine):
                        sums[k] = mine.sum(axis=0)
        c, w = apply_hour(c, w, decay, counts, sums)
        rows += [(h, ids[k], float(w[k]), c[k].tolist()) for k in range(len(ids))]
    return pd.DataFrame(rows, columns=["hour", "cluster_id", "weight", "center"])

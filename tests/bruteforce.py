"""Plain NumPy / Python versions of the fitting rules, for checking the jobs."""

import math
import re

import numpy as np

NUMBER = re.compile(r"[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?|NaN|Infinity)")


def parse_line(line):
    """Features of a raw point line, or None when it does not parse."""
    body = line[:-1] if line.endswith("\r") else line
    if all(ord(ch) <= 32 for ch in body):
        return None
    fields = body.split(",")
    while fields and fields[-1] == "":
        fields.pop()
    out = []
    for f in fields:
        t = f.strip("".join(chr(i) for i in range(33)))
        if not NUMBER.fullmatch(t):
            return None
        t = t.rstrip("dDfF") if t[-1:] in "dDfF" else t
        out.append(float(t.replace("Infinity", "inf").replace("NaN", "nan")))
    return out


def assignable(x, dim):
    return x is not None and len(x) == dim and all(v is not None for v in x)


def nearest(x, ids, centres):
    """(cluster id, distance) of the nearest centre at a finite distance."""
    best = None
    for i, c in zip(ids, centres):
        with np.errstate(over="ignore", invalid="ignore"):
            d = math.sqrt(sum((a - b) * (a - b) for a, b in zip(x, c)))
        if math.isfinite(d) and (best is None or (d, i) < best[::-1]):
            best = (i, d)
    return best


def step(points, ids, centres):
    dim = len(centres[0])
    members = {}
    for x in points:
        if not assignable(x, dim):
            continue
        got = nearest(x, ids, centres)
        if got is not None:
            members.setdefault(got[0], []).append(x)
    new_ids = sorted(members)
    return new_ids, [list(np.mean(np.array(members[i]), axis=0)) for i in new_ids], \
        [len(members[i]) for i in new_ids]


def fit(points, ids, centres, steps):
    """Every generation (ids, centres, counts), the start first."""
    gens = [(list(ids), [list(c) for c in centres], None)]
    for _ in range(steps):
        gens.append(step(points, gens[-1][0], gens[-1][1]))
    return gens


def labels(points_by_key, ids, centres):
    dim = len(centres[0])
    out = {}
    for key, x in points_by_key.items():
        if assignable(x, dim):
            got = nearest(x, ids, centres)
            if got is not None:
                out[key] = got[0]
    return out

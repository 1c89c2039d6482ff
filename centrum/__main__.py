"""Command line: cluster a folder of point files, text to text.

    python -m centrum K ITERATIONS INPUT OUTPUT [--seed S] [--label-with final]

The four positional arguments are the number of clusters, the number of
steps, the input folder and the output folder.  The
output folder receives ``cluster-0/`` .. ``cluster-<N>/`` and
``clusteredInstances/``.
"""

from __future__ import annotations

import argparse

from centrum.operators.pipeline import run_text_job
from centrum.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="centrum", description=__doc__.split("\n\n")[0])
    parser.add_argument("k", type=int)
    parser.add_argument("iterations", type=int)
    parser.add_argument("input")
    parser.add_argument("output")
    parser.add_argument("--seed", type=int, default=0)
    parser.add_argument("--label-with", choices=["previous", "final"], default="previous")
    parser.add_argument("--distance", choices=["euclidean", "manhattan", "cosine"])
    parser.add_argument("--start-from", metavar="FOLDER",
                        help="folder of saved centres to start from instead of fresh seeds")
    parser.add_argument("--lenient", action="store_true",
                        help="leave out lines that do not parse instead of failing")
    parser.add_argument("--master", default="local[*]")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    try:
        result = run_text_job(spark, args.input, args.output, args.k, args.iterations,
                              args.seed, args.label_with, strict=not args.lenient,
                              distance=args.distance, seeds_path=args.start_from)
        sizes = ", ".join(f"{i}: {n}" for i, n in zip(result.fit.final.ids,
                                                      result.fit.final.counts))
        print(f"{result.fit.steps} steps; final clusters {{{sizes}}}")
    finally:
        spark.stop()


if __name__ == "__main__":
    main()

"""Saved centre generations: the ``id,count,c1,...,cd`` text form.

A model run saves generation ``i`` as the text files of folder
``<output>/cluster-<i>/``; generation 0 holds the starting centres with count 0,
and a finished generation carries an empty ``_SUCCESS`` marker.  The table
``centroid_lines`` holds those files line by line (``model_id, generation,
file_name, line_no, line``); the same readers work on folders of text files.

Only the k centres of a generation ever reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from centrum.functions.parsing import is_blank, parse_centre_line, strip_final_cr
from centrum.functions.textform import centre_line
from centrum.functions.vectors import all_finite
from centrum.operators.joins import local_table

SUCCESS_MARKER = "_SUCCESS"
# Centre coordinates per constant or broadcast table; larger models take several.
BLOCK_VALUES = 1_000_000


def centre_rows(centroid_lines: DataFrame, skip_dot_files: bool = False) -> DataFrame:
    """Parse the content lines of saved generations.

    Content lines are non-null lines of files whose name does not start with
    ``_`` (nor ``.`` when ``skip_dot_files``) that are not blank once a final
    ``\\r`` is removed.  Adds ``cluster_id``, ``num_points`` and ``center``
    (null when the line does not parse) and ``parsed``.
    """
    files_ok = ~F.col("file_name").startswith("_")
    if skip_dot_files:
        files_ok = files_ok & ~F.col("file_name").startswith(".")
    parsed = parse_centre_line(F.col("line"))
    return (centroid_lines
            .filter(files_ok & F.col("line").isNotNull()
                    & ~is_blank(strip_final_cr(F.col("line"))))
            .withColumn("_c", parsed)
            .select("model_id", "generation", "file_name", "line_no", "line",
                    F.col("_c.cluster_id").alias("cluster_id"),
                    F.col("_c.num_points").alias("num_points"),
                    F.col("_c.center").alias("center"),
                    F.col("_c").isNotNull().alias("parsed")))


def generation_checks(centroid_lines: DataFrame) -> DataFrame:
    """One row per (model_id, generation) with what a user of it must know.

    Columns: ``has_marker``, ``lines`` (content lines), ``bad_lines`` (content
    lines that do not parse), ``clusters`` (distinct ids), ``repeated_id``,
    ``dims`` (distinct centre lengths), ``dim`` (the length when there is one),
    ``not_finite`` and ``valid`` (lines present, all parse, unique ids, one
    dimension).  Generations without content lines appear with ``lines = 0``.
    """
    markers = (centroid_lines.groupBy("model_id", "generation")
               .agg(F.max((F.col("file_name") == SUCCESS_MARKER).cast("int"))
                    .cast("boolean").alias("has_marker")))
    rows = centre_rows(centroid_lines)
    stats = (rows.groupBy("model_id", "generation")
             .agg(F.count("*").alias("lines"),
                  F.sum((~F.col("parsed")).cast("int")).alias("bad_lines"),
                  F.count_distinct("cluster_id").alias("clusters"),
                  F.count("cluster_id").alias("parsed_lines"),
                  F.count_distinct(F.size("center")).alias("dims"),
                  F.min(F.size("center")).alias("min_dim"),
                  F.max((F.col("parsed") & ~all_finite(F.col("center"))).cast("int"))
                  .alias("nf")))
    out = (markers.join(stats, ["model_id", "generation"], "left")
           .select("model_id", "generation", "has_marker",
                   F.coalesce("lines", F.lit(0)).alias("lines"),
                   F.coalesce("bad_lines", F.lit(0)).alias("bad_lines"),
                   F.coalesce("clusters", F.lit(0)).cast("int").alias("clusters"),
                   (F.coalesce("parsed_lines", F.lit(0))
                    > F.coalesce("clusters", F.lit(0))).alias("repeated_id"),
                   F.coalesce("dims", F.lit(0)).cast("int").alias("dims"),
                   F.when(F.col("dims") == 1, F.col("min_dim")).cast("int").alias("dim"),
                   (F.coalesce("nf", F.lit(0)) > 0).alias("not_finite")))
    return out.withColumn(
        "valid", (F.col("lines") > 0) & (F.col("bad_lines") == 0)
        & ~F.col("repeated_id") & (F.col("dims") == 1))


def last_complete_generation(centroid_lines: DataFrame) -> DataFrame:
    """Per model, the largest generation that has a ``_SUCCESS`` marker."""
    return (centroid_lines.filter(F.col("file_name") == SUCCESS_MARKER)
            .groupBy("model_id").agg(F.max("generation").alias("last_complete")))


@dataclass(frozen=True)
class Centres:
    """The centres of one model generation."""

    ids: tuple[int, ...]
    counts: tuple[int, ...]
    centers: tuple[tuple[float, ...], ...]

    @property
    def dim(self) -> int:
        return len(self.centers[0]) if self.centers else 0

    def __len__(self) -> int:
        return len(self.ids)

    def literal(self) -> Column:
        """The centres as one constant ``array<struct<cluster_id, center>>``."""
        return F.expr(self.sql())

    def sql(self) -> str:
        """The same constant as SQL text: one expression the JVM parses in one
        call, however many centres there are."""
        return centres_sql(self.ids, self.centers)

    def blocks(self) -> list[Centres]:
        """The same centres in parts of at most ``BLOCK_VALUES`` coordinates."""
        size = max(1, BLOCK_VALUES // max(1, self.dim))
        return [Centres(self.ids[i:i + size], self.counts[i:i + size], self.centers[i:i + size])
                for i in range(0, max(1, len(self)), size)]

    def counts_map(self) -> dict[int, int]:
        return dict(zip(self.ids, self.counts))

    def centre_map(self) -> dict[int, tuple[float, ...]]:
        return dict(zip(self.ids, self.centers))


def _json_double(v: float) -> str:
    v = float(v)
    if v != v:
        return "NaN"
    if v in (float("inf"), float("-inf")):
        return "Infinity" if v > 0 else "-Infinity"
    return repr(v)


_CENTRES_TYPE = "array<struct<cluster_id:int,center:array<double>>>"


def centres_sql(ids, centers) -> str:
    """Centres as one constant SQL expression: a JSON string read with
    ``from_json``, which the optimiser folds into a single literal, so plans stay
    small however many centres there are.  Doubles print in round-trip form."""
    doc = ",".join(
        '{"cluster_id":%d,"center":[%s]}' % (int(i), ",".join(_json_double(x) for x in c))
        for i, c in zip(ids, centers))
    return f"from_json('[{doc}]', '{_CENTRES_TYPE}')"


def centres_literal(ids, centers) -> Column:
    """Centres as a constant ``array<struct<cluster_id int, center array<double>>>``."""
    return F.expr(centres_sql(ids, centers))


def centres_from_rows(rows) -> Centres:
    rows = sorted(rows, key=lambda r: r["cluster_id"])
    return Centres(tuple(int(r["cluster_id"]) for r in rows),
                   tuple(int(r["num_points"]) for r in rows),
                   tuple(tuple(float(v) for v in r["center"]) for r in rows))


def collect_centres(df: DataFrame, what: str = "model") -> Centres:
    """Collect ``cluster_id, num_points, center`` rows.

    Raises when the rows do not form a usable model: none at all, repeated ids,
    or centres of differing lengths.
    """
    rows = df.select("cluster_id", "num_points", "center").collect()
    if not rows:
        raise ValueError(f"{what} has no centres")
    ids = [r.cluster_id for r in rows]
    if len(set(ids)) != len(ids):
        raise ValueError(f"{what} repeats a cluster id")
    dims = {len(r.center) for r in rows}
    if len(dims) != 1:
        raise ValueError(f"{what} mixes centre dimensions {sorted(dims)}")
    return centres_from_rows(rows)


def load_generation(spark: SparkSession, centroid_lines: DataFrame, model_id: int,
                    generation: int) -> Centres:
    """The centres of one saved generation, with their saved counts.

    Every content line must parse; a generation with repeated ids or mixed
    dimensions is refused.
    """
    rows = centre_rows(centroid_lines.filter(
        (F.col("model_id") == F.lit(model_id)) & (F.col("generation") == F.lit(generation))))
    what = f"model {model_id} generation {generation}"
    bad = rows.filter(~F.col("parsed")).limit(1).collect()
    if bad:
        raise ValueError(f"{what} has a line that does not parse: {bad[0].line!r}")
    return collect_centres(rows, what)


def load_generations(spark: SparkSession, centroid_lines: DataFrame,
                     wanted: dict[int, int]) -> dict[int, Centres]:
    """The centres of one saved generation for each of many models, in one job.

    ``wanted`` maps model_id to generation.  Models whose generation has no
    centres, a line that does not parse, repeated ids or mixed dimensions are
    left out of the result.
    """
    if not wanted:
        return {}
    pairs = local_table(spark, [(int(m), int(g)) for m, g in wanted.items()],
                        "model_id bigint, generation int")
    rows = (centre_rows(centroid_lines.join(pairs, ["model_id", "generation"]))
            .select("model_id", "parsed", "cluster_id", "num_points", "center").collect())
    by_model: dict[int, list] = {}
    for r in rows:
        by_model.setdefault(r.model_id, []).append(r)
    out = {}
    for m, mine in by_model.items():
        if not all(r.parsed for r in mine):
            continue
        ids = [r.cluster_id for r in mine]
        if len(set(ids)) != len(ids) or len({len(r.center) for r in mine}) != 1:
            continue
        out[m] = centres_from_rows(mine)
    return out


def last_complete(centroid_lines: DataFrame, model_id: int) -> int | None:
    row = (centroid_lines.filter((F.col("model_id") == F.lit(model_id))
                                 & (F.col("file_name") == SUCCESS_MARKER))
           .agg(F.max("generation").alias("g")).first())
    return None if row is None or row.g is None else int(row.g)


def read_centroid_dir(spark: SparkSession, path: str) -> DataFrame:
    """Read one generation folder of text files into cluster rows.

    Every file directly inside the folder is read; Spark skips names starting
    with ``_`` or ``.``, such as the success marker.  Returns ``cluster_id,
    num_points, center`` with the stored counts, dropping blank lines and
    raising on a line that does not parse.
    """
    lines = spark.read.text(path).withColumnRenamed("value", "line")
    body = strip_final_cr(F.col("line"))
    parsed = (lines.filter(~is_blank(body))
              .withColumn("_c", parse_centre_line(F.col("line"))))
    bad = parsed.filter(F.col("_c").isNull()).limit(1).collect()
    if bad:
        raise ValueError(f"{path} holds a line that does not parse: {bad[0].line!r}")
    return parsed.select("_c.cluster_id", "_c.num_points", "_c.center")


def write_generation(centres: DataFrame, folder: str, mode: str = "errorifexists") -> None:
    """Save cluster rows as ``id,count,c1,...,cd`` text in ``folder``.

    A generation has at most k rows, so it is written as one file in id order;
    Spark adds the ``_SUCCESS`` marker when the write commits.  An existing
    folder is refused unless ``mode`` says otherwise.
    """
    (centres.select(centre_line(F.col("cluster_id"), F.col("num_points"),
                                F.col("center")).alias("value"), "cluster_id")
     .coalesce(1).sortWithinPartitions("cluster_id").select("value")
     .write.mode(mode).text(folder))


def centres_frame(spark: SparkSession, centres: Centres) -> DataFrame:
    """A small DataFrame of one generation's centres."""
    return local_table(
        spark, [(i, n, list(c)) for i, n, c in zip(centres.ids, centres.counts, centres.centers)],
        "cluster_id int, num_points bigint, center array<double>")

"""Parsing comma-separated point and centre lines as column expressions.

The point text format: one point per line,
coordinates separated by ``,`` with no header or quoting.  Its reader splits on
``,`` and drops trailing empty fields (``1,2,,`` is ``[1, 2]`` and ``,`` is
``[]``), trims each field of characters up to U+0020 and parses it as a Java
double, which also accepts a ``d``/``D``/``f``/``F`` suffix, ``NaN`` and
``Infinity``.  Everything here stays inside Spark's JVM expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns end in \z: $ would also match before a final line break.
# Characters up to U+0020, the ones Java's String.trim removes.
_SPACES = "".join(map(chr, range(0x21)))
_ONLY_SPACE = r"^[\x00-\x20]*\z"
# A decimal number (optional sign, digits with at most one point, optional
# exponent, optional d/D/f/F suffix) or a signed NaN / Infinity.
NUMBER_PATTERN = r"^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?|NaN|Infinity)\z"
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

# Reason codes of a point line that does not parse, first that applies.
BLANK = "blank"
EMPTY_FIELD = "empty_field"
NOT_A_NUMBER = "not_a_number"


def trim_space(s: Column) -> Column:
    """Trim characters up to U+0020 from both ends."""
    return F.btrim(s, F.lit(_SPACES))


def strip_final_cr(line: Column) -> Column:
    """Remove one final carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def is_blank(s: Column) -> Column:
    return s.rlike(_ONLY_SPACE)


def split_fields(body: Column) -> Column:
    """Split on ',' dropping trailing empty fields, as Java's String.split does.

    A line of commas only gives an empty array.
    """
    stripped = F.regexp_replace(body, r",+\z", "")
    return (F.when(stripped == "", F.array().cast("array<string>"))
            .otherwise(F.split(stripped, ",", -1)))


def is_number(field: Column) -> Column:
    """Is an already trimmed field a number in the accepted grammar?"""
    return field.rlike(NUMBER_PATTERN)


def to_double(field: Column) -> Column:
    """Nearest double of an already trimmed, valid number field."""
    return F.regexp_replace(field, r"[dDfF]\z", "").try_cast("double")


def point_fields(line: Column) -> Column:
    """The trimmed fields of a raw point line."""
    return F.transform(split_fields(strip_final_cr(line)), trim_space)


def parse_point_line(line: Column, fields: Column | None = None) -> tuple[Column, Column]:
    """Return ``(features, reason)`` for a raw point line.  ``fields`` may name a column
    that already holds its ``point_fields``.

    ``features`` is the parsed array<double> (null when the line does not parse)
    and ``reason`` the first problem that applies: ``blank``, ``empty_field`` or
    ``not_a_number``; null for a line that parses.  NaN, infinities and values
    that overflow to infinity are kept as read.
    """
    body = strip_final_cr(line)
    fields = point_fields(line) if fields is None else fields
    reason = (F.when(is_blank(body), F.lit(BLANK))
              .when(F.exists(fields, lambda f: f == ""), F.lit(EMPTY_FIELD))
              .when(F.exists(fields, lambda f: ~is_number(f)), F.lit(NOT_A_NUMBER)))
    features = F.when(reason.isNull(), F.transform(fields, to_double))
    return features, reason


def parse_centre_line(line: Column) -> Column:
    """Parse ``id,count,c1,...,cd`` into a struct of cluster_id, num_points, center.

    One final ``\\r`` is removed, trailing empty fields are dropped and fields are
    trimmed.  The struct is null when the line does not parse: fewer than three
    fields, an id or count that is not an integer, or a coordinate that is not a
    number.  Blank lines give null too; callers skip them before parsing.
    """
    body = strip_final_cr(line)
    fields = F.transform(split_fields(body), trim_space)
    coords = F.slice(fields, 3, F.greatest(F.size(fields) - 2, F.lit(1)))
    cid = F.when(F.get(fields, 0).rlike(INTEGER_PATTERN), F.get(fields, 0).try_cast("int"))
    cnt = F.when(F.get(fields, 1).rlike(INTEGER_PATTERN), F.get(fields, 1).try_cast("bigint"))
    ok = ((F.size(fields) >= 3) & cid.isNotNull() & cnt.isNotNull()
          & F.forall(coords, is_number))
    return F.when(ok, F.struct(cid.alias("cluster_id"), cnt.alias("num_points"),
                               F.transform(coords, to_double).alias("center")))

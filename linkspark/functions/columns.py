"""Column expressions shared by the operators, all built from Spark's built-in functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def id_prefix(c: Column | str) -> Column:
    """The text of an id before its first ``::``, or null when the id has none."""
    col = _col(c)
    return F.when(F.instr(col, "::") > 0, F.substring_index(col, "::", 1))


def id_kind(c: Column | str) -> Column:
    """The text of an id before its first ``::``, or the whole id when it has none."""
    return F.substring_index(_col(c), "::", 1)


def format_list(c: Column | str) -> Column:
    """Join a list of names with ``', '``; an empty or null list gives the text ``None``."""
    col = _col(c)
    return F.when(F.size(col) > 0, F.array_join(col, ", ")).otherwise(F.lit("None"))


def encode_label(c: Column | str = "diagnosis", positive: str = "M") -> Column:
    """1 for exactly ``positive``, 0 for anything else, null included."""
    col = _col(c)
    return F.when(col == positive, F.lit(1)).otherwise(F.lit(0)).cast("int")


def split_hash(c: Column | str = "id", seed: int = 42) -> Column:
    """The first eight hex digits of ``md5('<seed>:<id>')`` as a number."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), _col(c).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def split_side(c: Column | str = "id", seed: int = 42, test_percent: int = 20) -> Column:
    """``'test'`` or ``'train'`` from :func:`split_hash` of the id.

    The side depends only on the id, so it does not change with partitioning and
    repeated rows always fall on the same side.
    """
    return F.when(F.pmod(split_hash(c, seed), F.lit(100)) >= 100 - test_percent, F.lit("test")).otherwise(F.lit("train"))


def strip_lower(c: Column | str) -> Column:
    """Leading and trailing white space removed, then lower-cased."""
    return F.lower(F.regexp_replace(_col(c), r"^\s+|\s+$", ""))


def utc_date(c: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(c)) / 86400).cast("int"))

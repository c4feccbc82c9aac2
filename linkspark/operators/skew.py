"""Joins that stay balanced when one key carries a large share of the rows.

A hub id (a gene on a tenth of all edges, a disease asked for in a sixth of all requests)
would put all of its rows into one shuffle partition. :func:`skew_join` finds the keys
of the large side with at least ``hot_rows`` rows (at most ``rows / hot_rows`` of them, so
that key list is safely broadcast) and salts only those: each hot row of the large side
gets one of ``salts`` buckets and the matching rows of the small side are repeated once
per bucket. The hot rows are then spread over ``salts`` tasks per key, and only the
small side's hot rows are copied.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOT_ROWS = 1_000_000
SALTS = 64
_SALT = "_skew_salt"


def content_salt(columns: Sequence[str], salts: int) -> Column:
    """A bucket from 0 to ``salts - 1`` that depends on the row's values only, so a task that runs
    again after an executor is lost puts each row where it was."""
    return F.pmod(F.xxhash64(*columns), F.lit(salts))


def hot_keys(df: DataFrame, keys: Sequence[str], hot_rows: int = HOT_ROWS) -> DataFrame:
    """The key values with at least ``hot_rows`` rows; at most ``rows / hot_rows`` of them."""
    return df.groupBy(*keys).agg(F.count("*").alias("_rows")).where(
        F.col("_rows") >= hot_rows).select(*keys)


def hot_ends(edges: DataFrame, hot_rows: int = HOT_ROWS) -> DataFrame:
    """The ids with at least ``hot_rows`` edge rows at either end; at most ``2 * rows / hot_rows`` of them."""
    ends = edges.select(F.explode(F.array("source", "target")).alias("id")).where(F.col("id").isNotNull())
    return hot_keys(ends, ["id"], hot_rows)


def skew_join(big: DataFrame, small: DataFrame, on: Sequence[str] | str, how: str = "inner",
              hot_rows: int = HOT_ROWS, salts: int = SALTS,
              hot: DataFrame | None = None) -> DataFrame:
    """``big.join(small, on, how)`` for ``how`` in inner, left, left_semi and left_anti.

    One pass: rows of hot keys are tagged through a broadcast lookup of the hot-key list
    and get a salt bucket; rows of other keys get bucket 0. The small side's rows of hot
    keys are repeated for every bucket, the others once, and a single join on the key and
    the bucket follows. Null keys never match and are never hot. ``hot`` may hold hot keys
    already found from a base table, so that a chain of joins does not recount them over
    its intermediate results.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if how not in ("inner", "left", "left_outer", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type {how}")
    if hot is None:
        hot = hot_keys(big.dropna(subset=keys), keys, hot_rows)
    hot = F.broadcast(hot.select(*keys).withColumn("_hot", F.lit(True)))
    salted_big = (big.join(hot, keys, "left")
                  .withColumn(_SALT, F.when(F.col("_hot"), content_salt(big.columns, salts))
                              .otherwise(F.lit(0)))
                  .drop("_hot"))
    salted_small = (small.join(hot, keys, "left")
                    .withColumn(_SALT, F.explode(F.when(F.col("_hot"),
                                                        F.sequence(F.lit(0), F.lit(salts - 1)))
                                                 .otherwise(F.array(F.lit(0)))))
                    .drop("_hot"))
    return salted_big.join(salted_small, keys + [_SALT], how).drop(_SALT)

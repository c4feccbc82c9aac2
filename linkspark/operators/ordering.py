"""Order-dependent operators that stay distributed.

A window without ``partitionBy`` runs in one task. These helpers instead range-partition
the rows on the sort key, work within each range, and fix up the results with a small
table holding one row per range (its row count or its maximum). That table has as many
rows as there are partitions, so it is safely broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkspark.session import cut_lineage

_PART = "_range_part"


_TIE = "_range_tie"


#: Input bytes and rows for which one range is made; short rows compress so well that bytes alone tell too little.
RANGE_BYTES = 128 << 20
RANGE_ROWS = 2_000_000
# A source that cannot tell its size reports one above this.
UNKNOWN_BYTES = 1 << 60


def range_count(df: DataFrame, rows: int | None = None) -> int:
    """How many ranges to sort ``df`` in: one per core at least, more as the input grows.

    ``rows`` is the number of rows to sort, if it is known or not that of ``df``."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = [int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())]
    known = sum(s for s in sizes if s < UNKNOWN_BYTES)
    rows = df.count() if rows is None else rows
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-known // RANGE_BYTES), -(-rows // RANGE_ROWS))


def _ranged(df: DataFrame, order: Sequence[Column], partitions: int | None) -> DataFrame:
    """Range-partition ``df`` on ``order`` and tag each row with its range number.

    A row id is added as the last sort key, so that many rows with equal keys (copies)
    still spread over several ranges instead of landing in one. The ids are checkpointed before
    the rows are dealt out by them, and the ranges after it, so that every use sees the same
    ids and ranges, even when a task is re-run after an executor is lost.
    """
    tied = cut_lineage(df.withColumn(_TIE, F.monotonically_increasing_id()))
    n = partitions or range_count(df, tied.count())
    return cut_lineage(tied.repartitionByRange(n, *order, F.col(_TIE)).withColumn(_PART, F.spark_partition_id()))


def number_rows(df: DataFrame, order: Sequence[Column], partitions: int | None = None,
                position: str = "position", total: str = "total",
                sort: bool = True) -> DataFrame:
    """Add ``position`` (1..N without gaps, in ``order``) and ``total`` (N) to every row.

    With ``sort`` false the rows are returned in range order without a final sort, for
    callers that only need the numbers (for example to cut batches).
    """
    tagged = _ranged(df, order, partitions)
    local = tagged.withColumn("_local", F.row_number().over(
        Window.partitionBy(_PART).orderBy(*order, F.col(_TIE))))
    sizes = tagged.groupBy(_PART).agg(F.count("*").alias("_size"))
    offsets = sizes.select(
        _PART,
        (F.sum("_size").over(Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"),
        F.sum("_size").over(Window.partitionBy()).alias(total))
    numbered = (local.join(F.broadcast(offsets), _PART)
                .withColumn(position, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local"))
                            .cast("bigint"))
                .withColumn(total, F.col(total).cast("bigint"))
                .drop(_PART, _TIE, "_local", "_offset"))
    return numbered.orderBy(position) if sort else numbered


def running_max_before(df: DataFrame, value: str, order: Sequence[Column], out: str,
                       partitions: int | None = None) -> DataFrame:
    """Add ``out``: the largest ``value`` among the rows strictly earlier in ``order``.

    The first row gets null. Within a range the running maximum is a framed window; the
    ranges before it contribute the maximum of their per-range maxima.
    """
    tagged = _ranged(df, order, partitions)
    within = tagged.withColumn("_within", F.max(value).over(
        Window.partitionBy(_PART).orderBy(*order, F.col(_TIE))
        .rowsBetween(Window.unboundedPreceding, -1)))
    maxima = tagged.groupBy(_PART).agg(F.max(value).alias("_part_max"))
    before = maxima.select(_PART, F.max("_part_max").over(
        Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)).alias("_before"))
    return (within.join(F.broadcast(before), _PART)
            .withColumn(out, F.greatest("_within", "_before"))
            .drop(_PART, _TIE, "_within", "_before"))

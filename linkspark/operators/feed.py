"""Reports over delivered edge batches.

A delivered row is *resent* when another row of the same delivery batch carries the
same edge and observation time and was sent first (smaller ``sent_at``, then smaller
``delivery_id``); a row is *untyped* when its metaedge is null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkspark.operators.ordering import running_max_before

RESEND_KEY = ["batch_id", "source", "metaedge", "target", "observed_at"]
LATE_SECONDS = 3600


def first_deliveries(feed: DataFrame) -> DataFrame:
    """The feed without resends: of each group of equal deliveries, the first sent.

    The first row is the minimum of ``(sent_at, delivery_id, ...)`` per resend key, an
    aggregate that combines map-side, so even a key delivered millions of times leaves
    each task as a single row.
    """
    rest = [c for c in feed.columns if c not in RESEND_KEY and c not in ("sent_at", "delivery_id")]
    first = F.min(F.struct("sent_at", "delivery_id", *rest)).alias("_first")
    return (feed.groupBy(*RESEND_KEY).agg(first)
            .select(*RESEND_KEY, "_first.*").select(*feed.columns))


def feed_batch_audit(feed: DataFrame) -> DataFrame:
    """Per batch: deliveries, resends, untyped and late rows, first and last send times.

    Rows are first counted per resend key (so the resends of a key are its count minus
    one), then summed per batch; both aggregates combine map-side.
    """
    late = (F.unix_micros("sent_at") - F.unix_micros("observed_at")) > LATE_SECONDS * 1_000_000
    per_key = feed.groupBy(*RESEND_KEY).agg(
        F.count("*").alias("n"), F.count_if(late).alias("late"),
        F.min("sent_at").alias("first_sent"), F.max("sent_at").alias("last_sent"))
    return per_key.groupBy("batch_id").agg(
        F.sum("n").cast("bigint").alias("deliveries"),
        F.sum(F.col("n") - 1).cast("bigint").alias("resent"),
        F.sum(F.when(F.col("metaedge").isNull(), F.col("n")).otherwise(0)).cast("bigint")
        .alias("untyped"),
        F.sum("late").cast("bigint").alias("late"),
        F.min("first_sent").alias("first_sent"), F.max("last_sent").alias("last_sent"))


def late_feed_rows(feed: DataFrame) -> DataFrame:
    """Deliveries observed more than an hour before the latest observation already delivered.

    The running maximum over send order is computed range by range (see
    :func:`linkspark.operators.ordering.running_max_before`), never in a single task.
    """
    order = [F.col("sent_at").asc(), F.col("delivery_id").asc()]
    rows = feed.select("delivery_id", "batch_id", "observed_at", "sent_at")
    with_max = running_max_before(rows, "observed_at", order, "_seen")
    lag = (F.unix_micros("_seen") - F.unix_micros("observed_at")) / F.lit(1e6)
    return (with_max.where(lag > LATE_SECONDS)
            .select("delivery_id", "batch_id", "observed_at", "sent_at",
                    lag.alias("lateness_seconds")))


# DuckDB statements over views named after the tables, stating what each query returns.
FEED_BATCH_AUDIT_SQL = """
SELECT batch_id, count(*) AS deliveries,
       count(*) - count(DISTINCT (source, coalesce(metaedge, chr(0)), target, observed_at)) AS resent,
       count(*) FILTER (WHERE metaedge IS NULL) AS untyped,
       count(*) FILTER (WHERE sent_at - observed_at > INTERVAL 1 HOUR) AS late,
       min(sent_at) AS first_sent, max(sent_at) AS last_sent
FROM edge_feed GROUP BY batch_id
"""

LATE_FEED_ROWS_SQL = """
SELECT delivery_id, batch_id, observed_at, sent_at,
       (epoch_us(m) - epoch_us(observed_at)) / 1e6 AS lateness_seconds
FROM (SELECT *, max(observed_at) OVER (ORDER BY sent_at, delivery_id
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
      FROM edge_feed)
WHERE epoch_us(m) - epoch_us(observed_at) > 3600000000
"""

"""Past lookups whose answer has changed since, because new treatments were delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkspark.graph import TREATS
from linkspark.operators.skew import HOT_ROWS, SALTS, content_salt, hot_keys


def new_treatments(feed: DataFrame, edges: DataFrame) -> DataFrame:
    """``(disease_id, compound, arrived)``: delivered treatments that the graph lacks, with their first delivery."""
    known = edges.where(F.col("metaedge") == TREATS).select(F.col("source").alias("compound"), F.col("target").alias("disease_id"))
    return (feed.where(F.col("metaedge") == TREATS)
            .groupBy(F.col("target").alias("disease_id"), F.col("source").alias("compound")).agg(F.min("sent_at").alias("arrived"))
            .join(known, ["disease_id", "compound"], "left_anti"))


def outdated_profile_answers(requests: DataFrame, feed: DataFrame, edges: DataFrame,
                             hot_rows: int = HOT_ROWS, salts: int = SALTS) -> DataFrame:
    """Requests after which a new treatment of their disease arrived: how many, and when the first did.

    Requests and arrivals of a disease are put in one order, latest first, and a running count passes from the
    arrivals to the requests before them. No request is paired with each arrival. The requests of a
    disease asked for very often are dealt over ``salts`` groups, each with all of its arrivals.
    """
    asked = requests.where(F.col("disease_id").isNotNull())
    hot = F.broadcast(hot_keys(asked, ["disease_id"], hot_rows).withColumn("hot", F.lit(True)))
    nothing = F.lit(None).cast("timestamp")
    questions = asked.join(hot, "disease_id", "left").select(
        "disease_id", F.when(F.col("hot"), content_salt(["request_id"], salts)).otherwise(0).alias("salt"),
        F.col("asked_at").alias("at"), F.lit(0).alias("new"), nothing.alias("arrived"), "request_id")
    groups = F.when(F.col("hot"), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
    arrivals = new_treatments(feed, edges).join(hot, "disease_id", "left").select(
        "disease_id", F.explode(groups).alias("salt"), F.col("arrived").alias("at"), F.lit(1).alias("new"), "arrived",
        F.lit(None).cast("long").alias("request_id"))
    # At equal times the request comes first in this order, so that the arrival is not later.
    later = (Window.partitionBy("disease_id", "salt").orderBy(F.col("at").desc(), "new")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (questions.unionByName(arrivals)
            .withColumn("new_treatments", F.sum("new").over(later)).withColumn("first_arrival", F.min("arrived").over(later))
            .where((F.col("new") == 0) & (F.col("new_treatments") > 0))
            .select("request_id", "disease_id", "new_treatments", "first_arrival"))


OUTDATED_PROFILE_ANSWERS_SQL = """
WITH n AS (SELECT target AS disease_id, source, min(sent_at) AS arrived FROM edge_feed f WHERE metaedge = 'CtD'
             AND NOT EXISTS (SELECT 1 FROM bio_edges b WHERE b.metaedge = 'CtD' AND b.source = f.source AND b.target = f.target)
           GROUP BY 1, 2)
SELECT request_id, disease_id, count(*), min(arrived)
FROM profile_requests JOIN n USING (disease_id) WHERE arrived > asked_at GROUP BY request_id, asked_at, disease_id
"""

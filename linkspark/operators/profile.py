"""Disease profiles: the names of a disease's treating compounds, genes and locations.

Two semantics are offered.

* **Document**: any node id can be profiled and neighbour kinds are not checked;
  association (``DaG``) rows count in both directions; each distinct neighbour
  ``(id, name)`` adds its name once, so two ids that share a name both appear.
* **Typed**: neighbours must be nodes of the expected kind (Compound, Gene, Anatomy);
  association rows count only as written (disease to gene); names are distinct.

Both build one tagged neighbour table for the anchors being profiled (all diseases, or
only the ids asked for), join names last, and collect each role with one conditional
``collect_list`` per anchor. Arrays are sorted by code point and empty, never null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkspark.functions.columns import format_list, strip_lower, utc_date
from linkspark.operators.skew import hot_ends, hot_keys, skew_join
from linkspark.graph import (ANATOMY, ASSOCIATES, COMPOUND, DISEASE, GENE, LOCALIZES, TREATS,
                             Graph)

ROLES = ("drugs", "genes", "locations")


def _neighbors(edges: DataFrame, typed: bool) -> DataFrame:
    """``(anchor, role, nbr)`` for every treats, association and localization row."""
    def pick(anchor: str, role: str, nbr: str) -> Column:
        return F.struct(F.col(anchor).alias("anchor"), F.lit(role).alias("role"), F.col(nbr).alias("nbr"))

    genes = [pick("source", "genes", "target")] + ([] if typed else [pick("target", "genes", "source")])
    code = F.col("metaedge")
    return edges.where(code.isin(TREATS, ASSOCIATES, LOCALIZES)).select(F.inline(
        F.when(code == TREATS, F.array(pick("target", "drugs", "source")))
        .when(code == ASSOCIATES, F.array(*genes))
        .otherwise(F.array(pick("source", "locations", "target")))))


def _profile_lists(graph: Graph, anchors: DataFrame, typed: bool) -> DataFrame:
    """``(anchor, drugs, genes, locations)`` for the anchors that have any named neighbour.

    Popular diseases and hub genes are found once, on the edges, and spread over many tasks in both joins.
    """
    hot = hot_ends(graph.edges.where(F.col("metaedge").isin(TREATS, ASSOCIATES, LOCALIZES)))
    nbrs = skew_join(_neighbors(graph.edges, typed), anchors, "anchor", "left_semi",
                     hot=hot.select(F.col("id").alias("anchor"))).distinct()
    hot_nbrs = hot.select(F.col("id").alias("nbr"))
    nodes = graph.distinct_nodes().where(F.col("name").isNotNull())
    if typed:
        role_kind = (F.when(F.col("role") == "drugs", F.lit(COMPOUND))
                     .when(F.col("role") == "genes", F.lit(GENE)).otherwise(F.lit(ANATOMY)))
        named = (skew_join(nbrs, nodes.withColumnRenamed("id", "nbr"), "nbr", hot=hot_nbrs)
                 .where(F.col("kind") == role_kind)
                 .select("anchor", "role", "name").distinct())
    else:
        named = (skew_join(nbrs, nodes.select(F.col("id").alias("nbr"), "name"), "nbr", hot=hot_nbrs)
                 .select("anchor", "role", "nbr", "name").distinct())
    return named.groupBy("anchor").agg(*[
        F.sort_array(F.collect_list(F.when(F.col("role") == r, F.col("name")))).alias(r)
        for r in ROLES])


def _empty_if_null(c: str) -> Column:
    return F.coalesce(F.col(c), F.array().cast("array<string>")).alias(c)


def disease_profile(graph: Graph, typed: bool = False) -> DataFrame:
    """One row per distinct ``(id, name)`` of the Disease nodes with its three name lists."""
    diseases = (graph.nodes.where(F.col("kind") == DISEASE)
                .select("id", F.col("name").alias("disease")).distinct())
    anchors = diseases.select(F.col("id").alias("anchor")).distinct()
    lists = _profile_lists(graph, anchors, typed).withColumnRenamed("anchor", "id")
    return (diseases.join(lists, "id", "left")
            .select("id", "disease", *[_empty_if_null(r) for r in ROLES]))


def disease_profile_typed(graph: Graph) -> DataFrame:
    return disease_profile(graph, typed=True)


def profile_report_lines(graph: Graph) -> DataFrame:
    """The document-semantics profiles rendered as report text."""
    prof = disease_profile(graph)
    return prof.select("id", "disease", *[format_list(r).alias(f"{r}_text") for r in ROLES])


def answer_profile_requests(graph: Graph, requests: DataFrame, typed: bool = False) -> DataFrame:
    """Answer each request with the profile of its id exactly as typed.

    Only the distinct requested ids are profiled. A matched id gives one row per distinct
    name it carries (null included); an unmatched or null id gives one row with
    ``found`` false and null lists. Under typed semantics only Disease nodes match.
    """
    nodes = graph.nodes if not typed else graph.nodes.where(F.col("kind") == DISEASE)
    names = nodes.select(F.col("id").alias("disease_id"), F.col("name").alias("disease")).distinct()
    asked = requests.select("disease_id").where(F.col("disease_id").isNotNull()).distinct()
    matched = names.join(asked, "disease_id", "left_semi")
    anchors = matched.select(F.col("disease_id").alias("anchor")).distinct()
    lists = _profile_lists(graph, anchors, typed).withColumnRenamed("anchor", "disease_id")
    answers = (matched.join(lists, "disease_id", "left")
               .select("disease_id", F.lit(True).alias("found"), "disease",
                       *[_empty_if_null(r) for r in ROLES]))
    return (skew_join(requests.select("request_id", "disease_id"), answers, "disease_id", "left")
            .select("request_id", "disease_id",
                    F.coalesce("found", F.lit(False)).alias("found"),
                    "disease", *ROLES))


def profile_index(graph: Graph, typed: bool = False) -> DataFrame:
    """The answer rows for every id that can be asked for: ``(disease_id, found, disease, lists)``.

    One row per distinct ``(id, name)`` of the nodes (of Disease nodes under typed
    semantics), with the same lists as :func:`answer_profile_requests`. Built once and
    stored, it turns answering a stream of requests into a keyed lookup join.
    """
    nodes = graph.nodes if not typed else graph.nodes.where(F.col("kind") == DISEASE)
    names = nodes.select(F.col("id").alias("disease_id"), F.col("name").alias("disease")).distinct()
    anchors = names.select(F.col("disease_id").alias("anchor")).distinct()
    lists = _profile_lists(graph, anchors, typed).withColumnRenamed("anchor", "disease_id")
    return (names.join(lists, "disease_id", "left")
            .select("disease_id", F.lit(True).alias("found"), "disease",
                    *[_empty_if_null(r) for r in ROLES]))


def answer_from_index(index: DataFrame, requests: DataFrame) -> DataFrame:
    """Answer requests by looking their ids up in a stored :func:`profile_index`."""
    return (skew_join(requests.select("request_id", "disease_id"), index, "disease_id", "left")
            .select("request_id", "disease_id",
                    F.coalesce("found", F.lit(False)).alias("found"),
                    "disease", *ROLES))


def answer_profile_requests_typed(graph: Graph, requests: DataFrame) -> DataFrame:
    return answer_profile_requests(graph, requests, typed=True)


def classify_profile_requests(nodes: DataFrame, requests: DataFrame) -> DataFrame:
    """Status of each typed disease id: ``null``, ``disease``, ``other_kind``, ``fixable`` or ``unknown``.

    ``fixable`` means the id equals exactly one Disease id once white space is trimmed and
    both sides are lower-cased; that id is returned as ``fixed_id``.
    """
    exact = nodes.groupBy(F.col("id").alias("disease_id")).agg(
        F.max(F.coalesce(F.col("kind") == DISEASE, F.lit(False))).alias("_is_disease"))
    folded = (nodes.where(F.col("kind") == DISEASE).select("id").distinct()
              .groupBy(strip_lower(F.col("id")).alias("_key"))
              .agg(F.count("*").alias("_ids"), F.min("id").alias("_fixed")))
    req = (requests.select("request_id", "disease_id")
           .withColumn("_key", strip_lower(F.col("disease_id"))))
    joined = skew_join(skew_join(req, exact, "disease_id", "left"), folded, "_key", "left",
                       hot=hot_keys(req.where(F.col("_key").isNotNull()), ["_key"]))
    status = (F.when(F.col("disease_id").isNull(), F.lit("null"))
              .when(F.col("_is_disease"), F.lit("disease"))
              .when(F.col("_is_disease").isNotNull(), F.lit("other_kind"))
              .when(F.col("_ids") == 1, F.lit("fixable"))
              .otherwise(F.lit("unknown")))
    return joined.select("request_id", "disease_id", status.alias("status"),
                         F.when(status == "fixable", F.col("_fixed")).alias("fixed_id"))


def daily_request_counts(requests: DataFrame) -> DataFrame:
    """Distinct submissions ``(disease_id, asked_at)`` per UTC day and id as typed."""
    day = utc_date("asked_at")
    return (requests.select("disease_id", "asked_at").distinct()
            .groupBy(day.alias("day"), "disease_id").agg(F.count("*").alias("requests")))


# DuckDB statements over views named after the tables, stating what each query returns.
def _profile_sql(typed: bool) -> str:
    if typed:
        nbrs = """
  SELECT e.target AS anchor, 'drugs' AS role, n.name FROM bio_edges e JOIN n ON n.id = e.source AND n.kind = 'Compound' WHERE e.metaedge = 'CtD'
  UNION SELECT e.source, 'genes', n.name FROM bio_edges e JOIN n ON n.id = e.target AND n.kind = 'Gene' WHERE e.metaedge = 'DaG'
  UNION SELECT e.source, 'locations', n.name FROM bio_edges e JOIN n ON n.id = e.target AND n.kind = 'Anatomy' WHERE e.metaedge = 'DlA'"""
        cols = "anchor, role, name"
    else:
        nbrs = """
  SELECT e.target AS anchor, 'drugs' AS role, n.id, n.name FROM bio_edges e JOIN n ON n.id = e.source WHERE e.metaedge = 'CtD'
  UNION SELECT e.source, 'genes', n.id, n.name FROM bio_edges e JOIN n ON n.id = e.target WHERE e.metaedge = 'DaG'
  UNION SELECT e.target, 'genes', n.id, n.name FROM bio_edges e JOIN n ON n.id = e.source WHERE e.metaedge = 'DaG'
  UNION SELECT e.source, 'locations', n.id, n.name FROM bio_edges e JOIN n ON n.id = e.target WHERE e.metaedge = 'DlA'"""
        cols = "anchor, role, id, name"
    return f"""
WITH n AS (SELECT DISTINCT id, name, kind FROM bio_nodes WHERE name IS NOT NULL),
nb AS (SELECT DISTINCT {cols} FROM ({nbrs})),
l AS (SELECT anchor,
             list_sort(list(name) FILTER (WHERE role = 'drugs')) AS drugs,
             list_sort(list(name) FILTER (WHERE role = 'genes')) AS genes,
             list_sort(list(name) FILTER (WHERE role = 'locations')) AS locations
      FROM nb GROUP BY anchor),
d AS (SELECT DISTINCT id, name AS disease FROM bio_nodes WHERE kind = 'Disease')
SELECT d.id, d.disease, coalesce(l.drugs, []) AS drugs, coalesce(l.genes, []) AS genes,
       coalesce(l.locations, []) AS locations
FROM d LEFT JOIN l ON l.anchor = d.id
"""


def _answer_sql(typed: bool) -> str:
    lists = _profile_sql(typed).split("d AS (")[0].rstrip().rstrip(",")
    names = ("SELECT DISTINCT id, name FROM bio_nodes WHERE kind = 'Disease'" if typed
             else "SELECT DISTINCT id, name FROM bio_nodes")
    return f"""
{lists},
m AS ({names})
SELECT r.request_id, r.disease_id, m.id IS NOT NULL AS found, m.name AS disease,
       CASE WHEN m.id IS NOT NULL THEN coalesce(l.drugs, []) END AS drugs,
       CASE WHEN m.id IS NOT NULL THEN coalesce(l.genes, []) END AS genes,
       CASE WHEN m.id IS NOT NULL THEN coalesce(l.locations, []) END AS locations
FROM profile_requests r LEFT JOIN m ON m.id = r.disease_id LEFT JOIN l ON l.anchor = m.id
"""


DISEASE_PROFILE_SQL = _profile_sql(False)
DISEASE_PROFILE_TYPED_SQL = _profile_sql(True)
ANSWER_PROFILE_REQUESTS_SQL = _answer_sql(False)
ANSWER_PROFILE_REQUESTS_TYPED_SQL = _answer_sql(True)

PROFILE_REPORT_LINES_SQL = f"""
SELECT id, disease,
       CASE WHEN len(drugs) > 0 THEN array_to_string(drugs, ', ') ELSE 'None' END AS drugs_text,
       CASE WHEN len(genes) > 0 THEN array_to_string(genes, ', ') ELSE 'None' END AS genes_text,
       CASE WHEN len(locations) > 0 THEN array_to_string(locations, ', ') ELSE 'None' END AS locations_text
FROM ({DISEASE_PROFILE_SQL})
"""

DAILY_REQUEST_COUNTS_SQL = """
SELECT CAST(timezone('UTC', asked_at) AS DATE) AS day, disease_id, count(*) AS requests
FROM (SELECT DISTINCT disease_id, asked_at FROM profile_requests) GROUP BY 1, 2
"""

CLASSIFY_PROFILE_REQUESTS_SQL = """
WITH ex AS (SELECT id, bool_or(coalesce(kind = 'Disease', false)) AS is_disease FROM bio_nodes GROUP BY id),
fo AS (SELECT lower(regexp_replace(id, '^\\s+|\\s+$', '', 'g')) AS k, count(*) AS ids, min(id) AS fixed
       FROM (SELECT DISTINCT id FROM bio_nodes WHERE kind = 'Disease') GROUP BY 1)
SELECT r.request_id, r.disease_id,
       CASE WHEN r.disease_id IS NULL THEN 'null' WHEN ex.is_disease THEN 'disease'
            WHEN ex.id IS NOT NULL THEN 'other_kind' WHEN fo.ids = 1 THEN 'fixable' ELSE 'unknown' END AS status,
       CASE WHEN r.disease_id IS NOT NULL AND ex.id IS NULL AND fo.ids = 1 THEN fo.fixed END AS fixed_id
FROM profile_requests r LEFT JOIN ex ON ex.id = r.disease_id
LEFT JOIN fo ON fo.k = lower(regexp_replace(r.disease_id, '^\\s+|\\s+$', '', 'g'))
"""

"""Stores that answer for one page or one node by reading only the files that hold it.

Rows are written in the order of a key, so each file covers a short range of it. An index beside the files
has one row per file with the first and last key in it. A lookup takes the files of its key from the index and
opens no others, however many the store has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkspark.graph import Graph
from linkspark.operators.ordering import number_rows, range_count
from linkspark.operators.skew import skew_join
from linkspark.session import cut_lineage

PAGE_ROWS = 50_000
#: Rows of one file at most.
FILE_ROWS = 1_000_000


def store_ordered(rows: DataFrame, path: str, key: str, order: list[str], files: int, file_rows: int = FILE_ROWS) -> DataFrame:
    """Write ``rows`` sorted by ``order``, which begins with ``key``, and the index of the files; return the stored rows."""
    spark = rows.sparkSession
    (rows.repartitionByRange(files, *order).sortWithinPartitions(*order)
     .write.option("maxRecordsPerFile", file_rows).parquet(f"{path}/rows"))
    stored = spark.read.parquet(f"{path}/rows")
    (stored.groupBy(F.col("_metadata.file_path").alias("file")).agg(F.min(key).alias("first"), F.max(key).alias("last"))
     .write.parquet(f"{path}/index"))
    return stored


def read_key(spark: SparkSession, path: str, key: str, value) -> DataFrame:
    """The stored rows whose ``key`` equals ``value``, from the files that can have it."""
    held = spark.read.parquet(f"{path}/index").where(F.lit(value).between(F.col("first"), F.col("last")))
    files = [r["file"] for r in held.select("file").collect()]
    schema = spark.read.parquet(f"{path}/rows").schema
    if not files:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*files).where(F.col(key) == value)


def store_pages(edges: DataFrame, path: str, page_rows: int = PAGE_ROWS, files: int | None = None) -> DataFrame:
    """Write all edge rows by source, code (null first) and target, with ``position`` from 1 and ``page`` from 1."""
    order = [F.col("source").asc_nulls_first(), F.col("metaedge").asc_nulls_first(), F.col("target").asc_nulls_first()]
    numbered = number_rows(edges.select("source", "metaedge", "target"), order, sort=False)
    paged = numbered.select("position", (F.floor((F.col("position") - 1) / page_rows) + 1).alias("page"), "source", "metaedge", "target")
    return store_ordered(paged, path, "page", ["page", "position"], files or range_count(edges))


def read_page(spark: SparkSession, path: str, page: int) -> DataFrame:
    """One page in order; a number without a page gives no rows."""
    return read_key(spark, path, "page", page).orderBy("position")


def _names(nodes: DataFrame) -> DataFrame:
    return nodes.groupBy("id").agg(F.sort_array(F.collect_set("name")).alias("names"))


def store_links(graph: Graph, path: str, files: int | None = None) -> DataFrame:
    """Write, for each known node, what it is linked to, in either direction and with the names of the neighbours.

    The store is ordered by node id, so a lookup reads little beyond the node's own rows, and no second lookup
    is needed for names. The links of a hub fill several files.
    """
    names = cut_lineage(_names(graph.nodes))

    def end(own: str, other: str, direction: str) -> DataFrame:
        return graph.edges.groupBy(F.col(own).alias("id"), F.lit(direction).alias("direction"), "metaedge",
                                   F.col(other).alias("neighbor")).agg(F.count("*").alias("copies"))

    links = cut_lineage(end("source", "target", "out").unionByName(end("target", "source", "in")))
    known = skew_join(links, names.select("id"), "id", "left_semi")
    named = skew_join(known, names.withColumnRenamed("id", "neighbor"), "neighbor", "left")
    rows = named.withColumn("names", F.coalesce("names", F.array().cast("array<string>")))
    return store_ordered(rows.select("id", "direction", "metaedge", "neighbor", "copies", "names"), path, "id",
                         ["id", "direction", "metaedge", "neighbor"], files or range_count(graph.edges, links.count()))


def node_links(spark: SparkSession, path: str, node_id: str) -> DataFrame:
    """The links of one node; an id that no node has gives no rows."""
    return read_key(spark, path, "id", node_id).drop("id")


PAGE_STORED_EDGES_SQL = """
SELECT position, (position - 1) // 50000 + 1 AS page, source, metaedge, target
FROM (SELECT *, row_number() OVER (ORDER BY source, metaedge NULLS FIRST, target) AS position FROM bio_edges)
"""


def lookup_node_sql(node_id: str) -> str:
    return f"""
WITH e AS (SELECT 'out' AS direction, metaedge, target AS neighbor FROM bio_edges WHERE source = '{node_id}'
           UNION ALL SELECT 'in', metaedge, source FROM bio_edges WHERE target = '{node_id}'),
n AS (SELECT id, list_sort(list(DISTINCT name) FILTER (WHERE name IS NOT NULL)) AS names FROM bio_nodes GROUP BY 1)
SELECT direction, metaedge, neighbor, count(*), coalesce(any_value(names), [])
FROM e LEFT JOIN n ON n.id = neighbor WHERE '{node_id}' IN (SELECT id FROM bio_nodes) GROUP BY 1, 2, 3
"""

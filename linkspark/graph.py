"""The typed graph model: a node table, an edge bag and the edge-type vocabulary.

A node id reads ``<Kind>::<local id>`` (the local id may itself contain ``:``). An edge
is ``(source, metaedge, target)``; the table is a bag, so repeated rows count. A
metaedge code is the source-kind abbreviation, a lower-case verb and the target-kind
abbreviation, e.g. ``CtD`` (Compound treats Disease).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

NODE_SCHEMA = StructType([StructField("id", StringType()), StructField("name", StringType()),
                          StructField("kind", StringType())])
EDGE_SCHEMA = StructType([StructField("source", StringType()), StructField("metaedge", StringType()),
                          StructField("target", StringType())])

# Edge-type codes used by the queries.
TREATS = "CtD"                 # Compound treats Disease
PALLIATES = "CpD"              # Compound palliates Disease
ASSOCIATES = "DaG"             # Disease associates Gene (written in either direction)
LOCALIZES = "DlA"              # Disease localizes in Anatomy
COMPOUND_UP = "CuG"            # Compound up-regulates Gene
COMPOUND_DOWN = "CdG"          # Compound down-regulates Gene
COMPOUND_BINDS = "CbG"         # Compound binds Gene
CAUSES = "CcSE"                # Compound causes Side Effect
DISEASE_UP = "DuG"             # Disease up-regulates Gene
DISEASE_DOWN = "DdG"           # Disease down-regulates Gene
PARTICIPATES_PATHWAY = "GpPW"  # Gene participates in Pathway
ANATOMY_UP = "AuG"             # Anatomy up-regulates Gene
ANATOMY_DOWN = "AdG"           # Anatomy down-regulates Gene

# Kind names as they appear in node ids and in the kind column.
COMPOUND, DISEASE, GENE, ANATOMY = "Compound", "Disease", "Gene", "Anatomy"

# Abbreviations used inside metaedge codes and the kinds they stand for.
KIND_ABBREVIATIONS = {
    "C": "Compound",
    "D": "Disease",
    "G": "Gene",
    "A": "Anatomy",
    "BP": "Biological Process",
    "PW": "Pathway",
    "MF": "Molecular Function",
    "CC": "Cellular Component",
    "SE": "Side Effect",
    "S": "Symptom",
    "PC": "Pharmacologic Class",
}


@dataclass(frozen=True)
class Graph:
    """A node DataFrame ``(id, name, kind)`` and an edge DataFrame ``(source, metaedge, target)``."""

    nodes: DataFrame
    edges: DataFrame

    def edges_of_type(self, *metaedges: str) -> DataFrame:
        """Edges whose code equals one of ``metaedges`` exactly."""
        return self.edges.where(F.col("metaedge").isin(*metaedges))

    def distinct_nodes(self) -> DataFrame:
        """The distinct node rows; exact copies collapse, differing rows of one id stay."""
        return self.nodes.select("id", "name", "kind").distinct()

    def node_ids(self) -> DataFrame:
        """The distinct node ids, one column ``id``."""
        return self.nodes.select("id").distinct()

    def with_edges(self, edges: DataFrame) -> "Graph":
        return Graph(self.nodes, edges)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def has_empty_text(df: DataFrame, column: str) -> bool:
    return not df.where(F.col(column) == "").isEmpty()


def mark_empty_text(df: DataFrame, column: str) -> DataFrame:
    """Add a marker of empty text, which the folders of a table partitioned by ``column`` give back as null."""
    return df.withColumn(f"{column}_empty", F.col(column) == "")


def read_text_partitions(spark: SparkSession, path: str, column: str, base: str | None = None) -> DataFrame:
    """A table that may be partitioned by the text ``column``, with all of its values as they were written.

    Numbers stay text (``07`` is not 7). Empty text is told from null by the marker of :func:`mark_empty_text`, if
    the table has it; filters on the column still select partitions.
    """
    reader = spark.read.option("basePath", base) if base else spark.read
    df = reader.parquet(path)
    if df.schema[column].dataType != StringType():
        df = reader.schema(StructType([StructField(f.name, StringType() if f.name == column else f.dataType) for f in df.schema])).parquet(path)
    marker = f"{column}_empty"
    if marker not in df.columns:
        return df
    lost = df.where(F.col(column).isNull()).withColumn(column, F.when(F.col(marker), F.lit("")))
    return df.where(F.col(column).isNotNull()).unionByName(lost).drop(marker)


def load_graph(spark: SparkSession, folder: str, nodes: str = "bio_nodes",
               edges: str = "bio_edges") -> Graph:
    """The graph stored as two Parquet tables in ``folder``."""
    return Graph(read_text_partitions(spark, table_path(folder, nodes), "kind").select("id", "name", "kind"),
                 read_text_partitions(spark, table_path(folder, edges), "metaedge").select("source", "metaedge", "target"))

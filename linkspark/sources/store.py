"""The Parquet graph store: appends, full refreshes, batched resumable imports and merges.

Nothing here deletes data it did not write in the same run. A full refresh writes a new
*version* folder (``<store>/v=<sortable stamp>``) and readers open the newest version
that finished; earlier versions stay for the operator to drop. Batched imports commit
each batch as its own partition with dynamic partition overwrite, so re-running a batch
replaces exactly that batch and nothing else.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkspark.graph import ASSOCIATES, Graph, has_empty_text, mark_empty_text, read_text_partitions
from linkspark.operators.inventory import flag_known_ends
from linkspark.operators.ordering import number_rows, range_count

EDGE_FILE_ROWS = 50_000
COMMIT_MARKER = "_SUCCESS"
VERSION_MARKER = "_committed"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def _with_dynamic_overwrite(spark: SparkSession):
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")


# Appends.
@dataclass
class LoadReport:
    stored: int
    rejected: int
    details: dict = field(default_factory=dict)


def load_nodes(nodes: DataFrame, store: str) -> tuple[DataFrame, DataFrame, LoadReport]:
    """Append nodes to ``store`` keyed by id; an id with differing rows is quarantined.

    Exact copies count once. An id whose rows differ, or that the store already holds, is
    not stored; it goes to the quarantine with its row count. Returns the stored table,
    the quarantine of this load, and the counts. Quarantine and counts are also kept beside the
    store, in ``<store>_quarantine`` and ``<store>_reports``, one folder per load.
    """
    spark = nodes.sparkSession
    rows = nodes.select("id", "name", "kind")
    per_id = rows.groupBy("id").agg(F.count("*").alias("rows"),
                                    F.size(F.collect_set(F.struct("name", "kind"))).alias("variants"))
    existing = (spark.read.parquet(store).select("id").distinct() if path_exists(spark, store)
                else None)
    accepted = per_id.where(F.col("variants") == 1).select("id")
    rejected = per_id.where(F.col("variants") > 1).select("id", "rows")
    if existing is not None:
        clash = per_id.join(existing, "id", "left_semi").select("id", "rows")
        accepted = accepted.join(existing, "id", "left_anti")
        rejected = rejected.unionByName(clash).distinct()
    new_rows = rows.distinct().join(accepted, "id", "left_semi")
    load = f"load={_new_version(spark, f'{store}_reports')}"
    rejected.write.parquet(f"{store}_quarantine/{load}")  # before the append, which would reject all
    quarantine = spark.read.schema("id string, rows bigint").parquet(f"{store}_quarantine/{load}")
    new_rows.write.mode("append").parquet(store)
    report = LoadReport(stored=spark.read.parquet(store).count(), rejected=quarantine.count())
    spark.createDataFrame([(report.stored, report.rejected)], "stored bigint, rejected bigint").write.json(f"{store}_reports/{load}")
    return spark.read.parquet(store), quarantine, report


def load_edges(edges: DataFrame, store: str, file_rows: int = EDGE_FILE_ROWS) -> tuple[DataFrame, LoadReport]:
    """Append edges exactly as delivered (repeats, dangling ends and null codes kept).

    Output files hold at most ``file_rows`` rows each.
    """
    spark = edges.sparkSession
    (edges.select("source", "metaedge", "target").write.mode("append")
     .option("maxRecordsPerFile", file_rows).parquet(store))
    stored = spark.read.parquet(store)
    return stored, LoadReport(stored=stored.count(), rejected=0)


# Lookup layout.
def layout_edges_for_lookup(edges: DataFrame, store: str, partitions: int | None = None) -> DataFrame:
    """Write edges partitioned by metaedge and sorted by source, then target, within each.

    Rows are range-partitioned on ``(metaedge, source, target)`` first, so each write task
    holds a contiguous source range of a few codes: files of one code cover (nearly)
    disjoint source ranges and their min/max statistics let a lookup by source skip most
    of them. A row id as the last range key lets a hub source, or many copies of one edge,
    spread over several tasks. A null code becomes its own (default) partition.
    """
    spark = edges.sparkSession
    n = partitions or range_count(edges)
    rows = edges.select("source", "metaedge", "target")
    if has_empty_text(rows, "metaedge"):
        rows = mark_empty_text(rows, "metaedge")
    (rows
     .withColumn("_row", F.monotonically_increasing_id())
     .repartitionByRange(n, "metaedge", "source", "target", "_row")
     .drop("_row")
     .sortWithinPartitions("metaedge", "source", "target")
     .write.partitionBy("metaedge").parquet(store))
    return read_text_partitions(spark, store, "metaedge").select("source", "metaedge", "target")


def lookup_edges(spark: SparkSession, store: str, metaedge: str, source: str | None = None) -> DataFrame:
    """Edges of one code (partition pruning) and optionally one source (row-group pruning)."""
    df = read_text_partitions(spark, store, "metaedge").where(F.col("metaedge") == metaedge)
    if source is not None:
        df = df.where(F.col("source") == source)
    return df.select("source", "metaedge", "target")


# Full-refresh import into a typed graph store.
@dataclass
class ImportReport:
    version: str
    stored_edges: int
    dangling_rows: int
    untyped_rows: int
    conflicting_ids: DataFrame


def resolvable_edges(graph: Graph) -> tuple[DataFrame, DataFrame]:
    """Typed edges with both ends among the node ids, association rows reversed.

    Returns ``(stored, flagged)`` where ``flagged`` carries the per-row flags used to
    count what was dropped.
    """
    flagged = flag_known_ends(graph.edges, graph.nodes)
    keep = F.col("metaedge").isNotNull() & F.col("source_known") & F.col("target_known")
    is_dag = F.col("metaedge") == ASSOCIATES
    stored = flagged.where(keep).select(
        F.when(is_dag, F.col("target")).otherwise(F.col("source")).alias("source"),
        "metaedge",
        F.when(is_dag, F.col("source")).otherwise(F.col("target")).alias("target"))
    return stored, flagged


def _new_version(spark: SparkSession, folder: str) -> str:
    """A name that sorts after all versions in ``folder``, finished or not."""
    numbers = [int(m[1]) for name in list_children(spark, folder) if (m := re.match(r"\w+=(\d+)-", name))]
    return f"{max(numbers, default=0) + 1:012d}-{uuid.uuid4().hex[:8]}"


def current_version(spark: SparkSession, store: str) -> str | None:
    """The newest version folder of ``store`` whose write finished."""
    done = [name for name in list_children(spark, store)
            if name.startswith("v=") and path_exists(spark, f"{store}/{name}/{VERSION_MARKER}")]
    return max(done)[len("v="):] if done else None


def import_graph(graph: Graph, store: str) -> ImportReport:
    """Full refresh: nodes (distinct rows, partitioned by kind) and resolvable typed edges
    (association rows reversed, partitioned by metaedge) become a new store version.

    Edge rows are written in one pass, partitioned by ``status``: ``stored`` rows form the
    graph, ``dropped`` rows (an unknown end or no code) are kept as a quarantine with
    their end flags, and the drop counts are read back from that small partition. The
    version records that association rows are stored reversed, so readers can turn them
    back; ids with differing node rows and the drop counts are stored with it.
    """
    spark = graph.nodes.sparkSession
    version = _new_version(spark, store)
    root = f"{store}/v={version}"
    nodes = graph.distinct_nodes()
    if has_empty_text(graph.nodes, "kind"):
        nodes = mark_empty_text(nodes, "kind")
    nodes.write.partitionBy("kind").parquet(f"{root}/nodes")
    flagged = flag_known_ends(graph.edges, graph.nodes)
    keep = F.col("metaedge").isNotNull() & F.col("source_known") & F.col("target_known")
    flip = keep & (F.col("metaedge") == ASSOCIATES)
    rows = flagged.select(
        F.when(flip, F.col("target")).otherwise(F.col("source")).alias("source"),
        F.when(flip, F.col("source")).otherwise(F.col("target")).alias("target"),
        F.when(keep, F.lit(None)).otherwise(F.col("source_known")).alias("source_known"),
        F.when(keep, F.lit(None)).otherwise(F.col("target_known")).alias("target_known"),
        F.when(keep, F.lit("stored")).otherwise(F.lit("dropped")).alias("status"), "metaedge")
    if has_empty_text(graph.edges, "metaedge"):
        rows = mark_empty_text(rows, "metaedge")
    rows.write.partitionBy("status", "metaedge").parquet(f"{root}/edge_rows")
    spark.createDataFrame([(ASSOCIATES,)], "reversed_metaedge string").write.json(f"{root}/reversed")
    dropped_path = f"{root}/edge_rows/status=dropped"
    if path_exists(spark, dropped_path):
        counts = (read_text_partitions(spark, dropped_path, "metaedge", f"{root}/edge_rows")
                  .agg(F.count_if(~F.col("source_known") | ~F.col("target_known")).alias("dangling"),
                       F.count_if(F.col("metaedge").isNull()).alias("untyped")).first())
        dangling, untyped = counts["dangling"], counts["untyped"]
    else:
        dangling, untyped = 0, 0
    (graph.distinct_nodes().groupBy("id").agg(F.count("*").alias("variants")).where(F.col("variants") > 1)
     .write.parquet(f"{root}/conflicts"))
    conflicts = spark.read.schema("id string, variants bigint").parquet(f"{root}/conflicts")
    spark.createDataFrame([(dangling, untyped)], "dangling_rows bigint, untyped_rows bigint").write.json(f"{root}/dropped_counts")
    spark.createDataFrame([(version,)], "version string").write.json(f"{root}/{VERSION_MARKER}")
    edges = read_store_edges(spark, store, version)
    return ImportReport(version, edges.count(), dangling, untyped, conflicts)


def read_dropped_edges(spark: SparkSession, store: str, version: str | None = None) -> DataFrame:
    """The quarantined edge rows of a version, with flags telling which ends were unknown."""
    version = version or current_version(spark, store)
    base = f"{store}/v={version}/edge_rows"
    return (read_text_partitions(spark, f"{base}/status=dropped", "metaedge", base)
            .select("source", "metaedge", "target", "source_known", "target_known"))


def read_store_edges(spark: SparkSession, store: str, version: str | None = None) -> DataFrame:
    """The stored edges of a version (default: the current one), as stored."""
    version = version or current_version(spark, store)
    base = f"{store}/v={version}/edge_rows"
    if not path_exists(spark, f"{base}/status=stored"):
        return spark.createDataFrame([], "source string, metaedge string, target string")
    return (read_text_partitions(spark, f"{base}/status=stored", "metaedge", base)
            .select("source", "metaedge", "target"))


def read_store_nodes(spark: SparkSession, store: str, version: str | None = None) -> DataFrame:
    version = version or current_version(spark, store)
    return read_text_partitions(spark, f"{store}/v={version}/nodes", "kind").select("id", "name", "kind")


def stored_as_written(spark: SparkSession, store: str, version: str | None = None) -> DataFrame:
    """The stored edges with the recorded reversed codes turned back to file orientation."""
    version = version or current_version(spark, store)
    reversed_codes = [r[0] for r in spark.read.json(f"{store}/v={version}/reversed").collect()]
    edges = read_store_edges(spark, store, version)
    flip = F.col("metaedge").isin(*reversed_codes)
    return edges.select(F.when(flip, F.col("target")).otherwise(F.col("source")).alias("source"),
                        "metaedge",
                        F.when(flip, F.col("source")).otherwise(F.col("target")).alias("target"))


# Batched, resumable edge import.
class ImportStopped(RuntimeError):
    """Raised when an import is asked to stop after a number of commits."""


def _plan_batches(edges: DataFrame, plan_path: str, batch_rows: int) -> None:
    """Record the batch order: every edge row numbered in a fixed order, with its batch.

    The order is by ``(source, metaedge, target)``; equal rows are interchangeable, so
    the numbering is deterministic as a bag per batch. The numbered rows are written
    once, partitioned by batch, before any batch is imported.
    """
    order = [F.col("source").asc_nulls_first(), F.col("metaedge").asc_nulls_first(),
             F.col("target").asc_nulls_first()]
    numbered = number_rows(edges.select("source", "metaedge", "target"), order, sort=False)
    (numbered.withColumn("batch", ((F.col("position") - 1) / batch_rows).cast("bigint"))
     .drop("total").write.partitionBy("batch").parquet(plan_path))


def _committed_plan(spark: SparkSession, plan_root: str) -> str | None:
    """The first plan attempt that finished writing; unfinished attempts are ignored."""
    done = sorted(name for name in list_children(spark, plan_root)
                  if path_exists(spark, f"{plan_root}/{name}/{COMMIT_MARKER}"))
    return f"{plan_root}/{done[0]}" if done else None


def resume_edge_import(graph: Graph, store: str, batch_rows: int = EDGE_FILE_ROWS,
                       batches_per_job: int = 64, stop_after_jobs: int | None = None) -> DataFrame:
    """Import edges in batches of ``batch_rows`` rows; safe to stop and re-run at any point.

    The first run records the batch order under ``<store>/plan`` (a plan attempt that did
    not finish is ignored and a new one is written). Each Spark job then
    imports up to ``batches_per_job`` consecutive batches: dangling and untyped rows are
    dropped, association rows reversed, and each batch lands in its own ``batch=<n>``
    partition (with ``metaedge`` partitions inside) by dynamic partition overwrite, so
    re-running it replaces it. Appending the batch numbers to ``<store>/progress`` commits a job's
    batches: readers see only batches listed there (:func:`read_imported_edges`), and a restart
    begins at the first one that is not. ``stop_after_jobs`` interrupts the run on purpose.
    """
    spark = graph.nodes.sparkSession
    _with_dynamic_overwrite(spark)
    plan_root, out_path, progress = f"{store}/plan", f"{store}/edges", f"{store}/progress"
    plan_path = _committed_plan(spark, plan_root)
    if plan_path is None:
        plan_path = f"{plan_root}/attempt={_new_version(spark, plan_root)}"
        _plan_batches(graph.edges, plan_path, batch_rows)
    plan = spark.read.parquet(plan_path)
    some_empty = has_empty_text(plan, "metaedge")
    total_batches = plan.agg(F.max("batch")).first()[0]
    total_batches = -1 if total_batches is None else total_batches
    done = (spark.read.parquet(progress).agg(F.max("batch")).first()[0]
            if path_exists(spark, progress) else None)
    next_batch = 0 if done is None else done + 1
    jobs = 0
    while next_batch <= total_batches:
        if stop_after_jobs is not None and jobs >= stop_after_jobs:
            raise ImportStopped(f"stopped before batch {next_batch}")
        last = min(next_batch + batches_per_job - 1, total_batches)
        part = plan.where(F.col("batch").between(next_batch, last))
        batch_of = part.select("source", "metaedge", "target", "batch")
        flagged = flag_known_ends(batch_of, graph.nodes)
        keep = F.col("metaedge").isNotNull() & F.col("source_known") & F.col("target_known")
        is_dag = F.col("metaedge") == ASSOCIATES
        rows = flagged.where(keep).select(
            F.when(is_dag, F.col("target")).otherwise(F.col("source")).alias("source"),
            "metaedge",
            F.when(is_dag, F.col("source")).otherwise(F.col("target")).alias("target"), "batch")
        rows = mark_empty_text(rows, "metaedge") if some_empty else rows
        (rows.repartition("batch", "metaedge").write.mode("overwrite").partitionBy("batch", "metaedge")
         .parquet(out_path))
        (spark.range(next_batch, last + 1).select(F.col("id").alias("batch"))
         .coalesce(1).write.mode("append").parquet(progress))
        next_batch = last + 1
        jobs += 1
    return read_imported_edges(spark, store)


def read_imported_edges(spark: SparkSession, store: str) -> DataFrame:
    """The edges of all committed batches of a batched import, and nothing of unfinished ones."""
    out_path, progress = f"{store}/edges", f"{store}/progress"
    if not path_exists(spark, out_path) or not path_exists(spark, progress):
        return spark.createDataFrame([], "source string, metaedge string, target string")
    last = spark.read.parquet(progress).agg(F.max("batch")).first()[0]  # batches are committed in order
    return read_text_partitions(spark, out_path, "metaedge").where(F.col("batch") <= last).select("source", "metaedge", "target")


# Merging delivered edges into the distinct edge table.
def init_distinct_edges(edges: DataFrame, store: str) -> DataFrame:
    """Create the distinct edge table from base edges (origin ``base``, no ``added_at``)."""
    spark = edges.sparkSession
    (edges.where(F.col("metaedge").isNotNull()).select("source", "metaedge", "target").distinct()
     .select("source", "metaedge", "target", F.lit("base").alias("origin"),
             F.lit(None).cast("timestamp").alias("added_at"))
     .write.partitionBy("origin").parquet(store))
    return spark.read.parquet(store)


def upsert_edges(feed: DataFrame, store: str) -> int:
    """Insert the delivered edges the table does not hold yet; return how many were added.

    Each new edge's ``added_at`` is its earliest observation among the delivered rows.
    Present edges are left as they are, so merging the same delivery again adds nothing.
    """
    spark = feed.sparkSession
    current = spark.read.parquet(store).select("source", "metaedge", "target")
    new = (feed.where(F.col("metaedge").isNotNull())
           .groupBy("source", "metaedge", "target").agg(F.min("observed_at").alias("added_at"))
           .join(current, ["source", "metaedge", "target"], "left_anti")
           .select("source", "metaedge", "target", F.lit("feed").alias("origin"), "added_at")
           .persist())
    added = new.count()
    if added:
        new.write.mode("append").partitionBy("origin").parquet(store)
    new.unpersist()
    return added


def read_distinct_edges(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.parquet(store).select("source", "metaedge", "target", "origin", "added_at")

"""Comparison helpers: results are compared as bags of normalized rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
from pyspark.sql import SparkSession

from linkspark.graph import EDGE_SCHEMA, NODE_SCHEMA, Graph


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def bag(rows) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in rows)


def make_graph(spark: SparkSession, nodes: str, edges: str) -> Graph:
    """A graph from short text: ``c1=Beta`` nodes and ``c1 CuG g1`` edges.

    A short id such as ``c1`` stands for ``Compound::c1`` with kind Compound; ``d`` is
    Disease, ``g`` Gene and ``a`` Anatomy.
    """
    kinds = {"c": "Compound", "d": "Disease", "g": "Gene", "a": "Anatomy"}

    def full(short: str) -> str:
        return f"{kinds[short[0]]}::{short}"

    node_rows = []
    for item in nodes.replace("\n", " ").replace(",", " ").split():
        short, name = item.split("=")
        node_rows.append((full(short), name, kinds[short[0]]))
    edge_rows = []
    for line in edges.replace(",", "\n").splitlines():
        parts = line.split()
        if parts:
            edge_rows.append((full(parts[0]), parts[1], full(parts[2])))
    return Graph(spark.createDataFrame(node_rows, NODE_SCHEMA),
                 spark.createDataFrame(edge_rows, EDGE_SCHEMA))


TABLES = ["bio_nodes", "bio_edges", "edge_feed", "profile_requests", "diagnosis_records"]


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con

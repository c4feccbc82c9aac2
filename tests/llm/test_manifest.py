"""Manifests over small tables: places, proofs and what a changed row does."""

import hashlib

from pyspark.sql import functions as F

from linkspark.llm.manifest import build_manifest, rank_ids, verify

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def table(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_ranks_are_places_in_id_order(spark):
    ids = [None, -5, -(1 << 62), 0, 1, 63, 64, 65, 1 << 20, (1 << 20) + 63, 1 << 40, (1 << 63) - 1]
    rows = [(g, i) for g in (1, 2) for i in ids[g - 1:]]
    ranked, sizes = rank_ids(spark.createDataFrame(rows, "grp long, id long"))
    order = {g: sorted(ids[g - 1:], key=lambda i: (i is not None, i or 0)) for g in (1, 2)}
    assert {(r["grp"], r["id"], r["slot"]) for r in ranked.collect()} == {(g, i, n) for g in order for n, i in enumerate(order[g])}
    assert dict(sizes.select("grp", "leaves").collect()) == {1: 12, 2: 11}


def test_tree_of_more_than_one_block(spark):
    docs = spark.range(0, 7500, 3).select(F.col("id").alias("doc_id"), F.lit("s").alias("source"), F.lit("en").alias("lang"),
                                          F.lit(1).cast("long").alias("n_chars"), F.lit("x").alias("text"))
    manifest = build_manifest(docs)
    nodes = [hashlib.sha256(f"{len(str(i))}:{i}1:s2:en1:11:x".encode()).hexdigest() for i in range(0, 7500, 3)]
    while len(nodes) > 1:
        nodes = [hashlib.sha256("".join(nodes[i:i + 2]).encode()).hexdigest() for i in range(0, len(nodes), 2)]
    assert manifest.groups.first()["root"] == nodes[0]
    assert verify(docs, manifest).where("verified").count() == 2500


def test_small_group_beside_one_of_more_than_one_block(spark):
    docs = spark.range(1503).select(F.col("id").alias("doc_id"), F.lit("s").alias("source"), F.when(F.col("id") < 3, "de").otherwise("en").alias("lang"),
                                    F.lit(1).cast("long").alias("n_chars"), F.lit("x").alias("text"))
    assert verify(docs, build_manifest(docs)).where("verified").count() == 1503


def test_odd_rows(spark):
    rows = [(1, "a", "en", 3, "one"), (1, "a", "en", 3, "one"), (2, None, "en", None, None), (None, "b", None, 0, ""),
            (7, "c", "de", 4, "first"), (7, "c", "de", 5, "second"), (9, "é", "", 9, "long " * 100_000)]
    manifest = build_manifest(table(spark, rows))
    seen = {(r["doc_id"], r["verified"]) for r in verify(table(spark, rows), manifest).collect()}
    # a repeated row is fine, but an id with two contents attests only one of them
    assert seen == {(1, True), (2, True), (None, True), (7, True), (7, False), (9, True)}
    changed = [(1, "a", "en", 3, "One"), (2, "", "en", None, None), (3, "a", "en", 3, "new"), (9, "é", "", 9, "long " * 100_000)]
    assert {r["doc_id"]: r["verified"] for r in verify(table(spark, changed), manifest).collect()} == {1: False, 2: False, 3: False, 9: True}


def test_empty_table(spark):
    manifest = build_manifest(table(spark, []))
    assert manifest.groups.count() == manifest.proofs.count() == 0
    assert [r["verified"] for r in verify(table(spark, [(1, "a", "en", 1, "x")]), manifest).collect()] == [False]

"""A Merkle tree over the documents of every group, so that a copy of the data can be checked row by row.

Leaves stand in the order of their ids, but the ids are never sorted: they form bitmaps of 64-bit
words, a directory holds how many ids lie before each word, and the place of a leaf is a rank query on
its word. Digests then move up by slot: every block of neighbouring slots becomes one array that is
folded over several levels at once.

A manifest attests one content for each id of a group. Repeated rows are one leaf. If an id has several
contents, the one with the smallest digest is in the tree and the others fail verification. Null ids and
null groups are values of their own and come first. An empty table gives an empty manifest.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkspark.operators.ordering import number_rows
from linkspark.session import cut_lineage

#: Columns that a leaf covers, in this order.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Tree levels folded in one step; a block has two to this power slots.
BLOCK_LEVELS = 10
_WORD_BITS = 6
_RADIX_BITS = 14
_NO_WORD = -(1 << 62)  # the word of a null id, before all others


def leaf_digest(fields: tuple[str, ...] = FIELDS) -> Column:
    """SHA-256 of a row: each field as its UTF-8 byte count, a colon and its value, or a dash for null."""
    parts = []
    for name in fields:
        value = F.col(name).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def _ones_before(counts: DataFrame, key: str, levels: int) -> DataFrame:
    """``counts(grp, key, ones)`` with ``before``: the ones of all smaller keys in the group.

    Keys that share their upper bits form a page of at most ``2 ** _RADIX_BITS`` rows; pages are summed
    the same way one level up, so that no task ever gets all keys of a large group.
    """
    smaller = Window.orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    if levels == 0:
        return counts.withColumn("before", F.coalesce(
            F.sum("ones").over(smaller.partitionBy("grp")), F.lit(0)))
    page = f"page{levels}"
    paged = counts.withColumn(page, F.shiftright(key, _RADIX_BITS))
    totals = paged.groupBy("grp", page).agg(F.sum("ones").alias("ones"))
    above = _ones_before(totals, page, levels - 1).select("grp", page, F.col("before").alias("above"))
    within = F.coalesce(F.sum("ones").over(smaller.partitionBy("grp", page)), F.lit(0))
    return (paged.withColumn("before", within).join(above, ["grp", page])
            .withColumn("before", F.col("before") + F.col("above")).drop("above", page))


def rank_ids(ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``ids(grp, id, ...)``, each id once in its group, with its ``slot`` from 0; and ``(grp, leaves)``."""
    word = F.coalesce(F.shiftright("id", _WORD_BITS), F.lit(_NO_WORD))
    bit = F.coalesce(F.col("id").bitwiseAND(63), F.lit(0)).cast("int")
    placed = ids.withColumn("word", word).withColumn("bit", bit)
    bitmap = cut_lineage(placed.groupBy("grp", "word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits"))
                         .withColumn("ones", F.bit_count("bits").cast("long")))
    directory = _ones_before(bitmap, "word", 3)
    smaller = F.bit_count(F.expr("bits & ~shiftleft(-1L, bit)"))
    ranked = placed.join(directory, ["grp", "word"]).withColumn("slot", F.col("before") + smaller)
    return (ranked.drop("word", "bit", "bits", "ones", "before"),
            bitmap.groupBy("grp").agg(F.sum("ones").alias("leaves")))


def _height(leaves: Column) -> Column:
    """Levels above ``leaves`` nodes until one is left."""
    return F.when(leaves > 1, F.length(F.bin(leaves - 1))).otherwise(0)


def _fold_blocks(nodes: DataFrame, done: int) -> tuple[DataFrame, DataFrame]:
    """Fold ``nodes(grp, slot, digest, height)`` up by ``BLOCK_LEVELS`` levels, ``done`` levels being below them.

    Returns the siblings of every node inside its block, null where a node has none, and the nodes above.
    """
    block = F.shiftright("slot", BLOCK_LEVELS)
    rows = (nodes.groupBy("grp", "height", block.alias("block"))
            .agg(F.sort_array(F.collect_list(F.struct("slot", "digest"))).alias("slots"))
            .withColumn("level0", F.col("slots.digest")))
    for level in range(BLOCK_LEVELS):
        # every two neighbours become one node, until one node of the whole tree is left
        below = F.col(f"level{level}")
        pairs = F.transform(F.sequence(F.lit(0), F.floor((F.size(below) - 1) / 2).cast("int")), lambda i: F.sha2(
            F.concat(F.get(below, 2 * i), F.coalesce(F.get(below, 2 * i + 1), F.lit(""))), 256))
        rows = rows.withColumn(f"level{level + 1}", F.when(F.col("height") > done + level, pairs).otherwise(below))
    rows = cut_lineage(rows)
    place = F.col("node.slot").bitwiseAND((1 << BLOCK_LEVELS) - 1).cast("int")
    siblings = F.array(*(F.get(F.col(f"level{k}"), F.shiftright(place, k).bitwiseXOR(F.lit(1))) for k in range(BLOCK_LEVELS)))
    used = F.greatest(F.lit(0), F.least(F.lit(BLOCK_LEVELS), F.col("height") - done))  # a small tree may have ended below
    proofs = (rows.withColumn("node", F.explode("slots"))
              .select("grp", F.col("node.slot").alias("slot"), F.slice(siblings, F.lit(1), used).alias("siblings")))
    return proofs, rows.select("grp", "height", F.col("block").alias("slot"), F.get(f"level{BLOCK_LEVELS}", F.lit(0)).alias("digest"))


def fold_tree(nodes: DataFrame, sizes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The siblings of all ``nodes(grp, slot, digest)`` from the bottom up, and the ``top`` of each group."""
    sizes = cut_lineage(sizes.withColumn("height", _height(F.col("leaves"))))
    highest = sizes.agg(F.max("height")).first()[0] or 0
    level = nodes.join(sizes.select("grp", "height"), "grp")
    proofs, done = None, 0
    while proofs is None or done < highest:
        inside, level = _fold_blocks(level, done)
        if proofs is None:
            proofs = inside
        else:
            upper = inside.select("grp", F.col("slot").alias("upper"), F.col("siblings").alias("more"))
            proofs = (proofs.withColumn("upper", F.shiftright("slot", done)).join(upper, ["grp", "upper"])
                      .select("grp", "slot", F.concat("siblings", "more").alias("siblings")))
        done += BLOCK_LEVELS
    return proofs, level.select("grp", F.col("digest").alias("top"))


@dataclass(frozen=True)
class Manifest:
    """``proofs``: per group and id its leaf, slot, siblings (null where there is none) and group;
    ``groups``: the subroot, slot and siblings of each group below the one ``root``."""

    proofs: DataFrame
    groups: DataFrame


def build_manifest(docs: DataFrame, group_col: str = "lang", id_col: str = "doc_id",
                   fields: tuple[str, ...] = FIELDS) -> Manifest:
    """The Merkle trees of all groups and the tree over their subroots; ids are whole numbers."""
    # One number per group, in the order of the groups, stands for it from here on.
    names = number_rows(docs.select(F.col(group_col).alias("name")).distinct(), [F.col("name").asc_nulls_first()],
                        sort=False, position="grp").select("name", "grp")
    names = cut_lineage(names)
    rows = docs.select(F.col(group_col).alias("name"), F.col(id_col).cast("long").alias("id"), leaf_digest(fields).alias("digest"))
    leaves = rows.groupBy("name", "id").agg(F.min("digest").alias("digest")).join(
        names.withColumnRenamed("name", "known"), F.col("name").eqNullSafe(F.col("known"))).select("grp", "id", "digest")
    ranked, sizes = rank_ids(cut_lineage(leaves))
    ranked = cut_lineage(ranked)
    siblings, tops = fold_tree(ranked.select("grp", "slot", "digest"), sizes)
    subroots = cut_lineage(tops.select(F.lit(0).alias("grp"), (F.col("grp") - 1).alias("slot"), F.col("top").alias("digest")))
    above, root = fold_tree(subroots, subroots.groupBy("grp").agg(F.count("*").alias("leaves")))
    groups = (subroots.join(above, ["grp", "slot"]).join(root, "grp")
              .select((F.col("slot") + 1).alias("grp"), F.col("slot").alias("group_slot"), F.col("digest").alias("subroot"),
                      F.col("siblings").alias("group_siblings"), F.col("top").alias("root"))
              .join(names, "grp").withColumnRenamed("name", "group"))
    return Manifest(ranked.withColumnRenamed("digest", "leaf").join(siblings, ["grp", "slot"]), cut_lineage(groups))


def fold_proof(digest: Column, slot: Column, siblings: Column) -> Column:
    """The digest that a node reaches with its siblings; each bit of the slot tells their side."""
    steps = F.transform(siblings, lambda s, i: F.struct(s.alias("other"), F.getbit(slot, i).alias("right")))
    return F.aggregate(steps, digest, lambda node, s: F.sha2(F.when(s["right"] == 1, F.concat(s["other"], node)).otherwise(
        F.concat(node, F.coalesce(s["other"], F.lit("")))), 256))


def verify(docs: DataFrame, manifest: Manifest, group_col: str = "lang", id_col: str = "doc_id",
           fields: tuple[str, ...] = FIELDS) -> DataFrame:
    """Check every row of ``docs`` against a manifest.

    Returns the id, the ``leaf``, ``subroot``, ``root`` and ``siblings`` that the manifest has for it,
    ``folded_root``, which the row as given leads to, and ``verified``, whether this is the root. Rows whose
    group and id are not in the manifest have nulls there and are not verified.
    """
    shown = docs.select(F.col(group_col).alias("group_"), F.col(id_col).cast("long").alias("id_"), leaf_digest(fields).alias("shown"))
    known = manifest.proofs.join(manifest.groups, "grp")
    found = shown.join(known, F.col("id_").eqNullSafe(F.col("id")) & F.col("group_").eqNullSafe(F.col("group")), "left")
    folded = fold_proof(fold_proof(F.col("shown"), F.col("slot"), F.col("siblings")), F.col("group_slot"), F.col("group_siblings"))
    return found.select(
        F.col("id_").alias(id_col), "leaf", "subroot", "root", F.concat("siblings", "group_siblings").alias("siblings"),
        folded.alias("folded_root")).withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))

"""Document fingerprints by winnowing.

Every run of five words is hashed, and from every window of consecutive hashes the smallest is
selected, the rightmost one on ties. Two documents that share a passage of at least
``GRAM + WINDOW - 1`` words therefore always select a common hash in it, and the positions
kept with the hashes tell where.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkspark.session import cut_lineage

GRAM = 5
WINDOW = 8  # a power of two

_PLACE_BITS = 31
_LAST_PLACE = (1 << _PLACE_BITS) - 1
_BETWEEN_WORDS = r"[\x00-/:-`{-\x7f]+"


def add_selection(df: DataFrame, text_col: str, out: str) -> DataFrame:
    """``df`` with an array ``out`` of the selected hashes of a text, in order of position.

    Each entry holds a 32-bit hash above the position counted back from the largest possible
    one, so the smallest entry of a window is its smallest hash, rightmost on ties. A text of fewer
    words than ``GRAM`` has one hash over all of them; one without words has none.
    """
    step = f"{out}_"
    words = F.filter(F.split(F.lower(F.coalesce(F.col(text_col), F.lit(""))), _BETWEEN_WORDS), lambda w: w != "")
    df = df.withColumn(step, F.transform(words, lambda w: F.xxhash64(w)))
    h, n = F.col(step), F.size(step)
    grams = F.when(n >= GRAM, F.transform(F.sequence(F.lit(0), F.greatest(n - GRAM, F.lit(0))),
                                          lambda i: F.xxhash64(*(F.get(h, i + k) for k in range(GRAM))))
                   ).when(n > 0, F.array(F.xxhash64(h))).otherwise(F.array().cast("array<bigint>"))
    df = df.withColumn(step, F.transform(grams, lambda g, i: F.shiftleft(g.bitwiseAND(0xFFFFFFFF), _PLACE_BITS)
                                         .bitwiseOR(F.lit(_LAST_PLACE) - i)))
    df = df.withColumn(out, F.when(F.size(step) < WINDOW, F.filter(F.array(F.array_min(step)), lambda x: x.isNotNull())))
    reach = 1
    while reach < WINDOW:  # minima of windows twice as wide, from two that lie side by side
        left = F.greatest(F.size(step) - reach, F.lit(0))
        df = df.withColumn(step, F.when(F.col(out).isNull(), F.zip_with(
            F.slice(step, F.lit(1), left), F.slice(step, F.lit(1 + reach), left), lambda a, b: F.least(a, b))))
        reach *= 2
    return df.withColumn(out, F.coalesce(F.col(out), F.array_distinct(step))).drop(step)


def hashes(selection: Column) -> Column:
    """The distinct hashes of a selection, without their positions."""
    return F.array_distinct(F.transform(selection, lambda x: F.shiftright(x, _PLACE_BITS)))


def render(selection: Column) -> Column:
    """A selection as text: ``position:hash`` in hexadecimal digits, joined by commas."""
    return F.array_join(F.transform(selection, lambda x: F.concat(
        F.hex(F.lit(_LAST_PLACE) - x.bitwiseAND(_LAST_PLACE)), F.lit(":"), F.hex(F.shiftright(x, _PLACE_BITS)))), ",")


def likeness(a: Column, b: Column) -> Column:
    """Jaccard index of two sets of hashes; two empty sets are alike."""
    shared = F.size(F.array_intersect(a, b))
    return F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0).otherwise(
        shared / F.greatest(F.size(a) + F.size(b) - shared, F.lit(1)))


def following(keys: DataFrame) -> DataFrame:
    """``keys`` with ``next_id`` and ``next_tie``, the next ``(id, tie)`` in ascending order; the first
    one follows the last. Keys are ranked within ranges, so no task sees them all."""
    ranges = cut_lineage(keys.repartitionByRange(F.col("id"), F.col("tie")).withColumn("range", F.spark_partition_id()))
    firsts = ranges.groupBy("range").agg(F.min(F.struct("id", "tie")).alias("first"))
    order = Window.orderBy("range")  # one row per range
    after = firsts.select("range", F.coalesce(F.lead("first").over(order), F.first("first").over(
        order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))).alias("after"))
    following_key = F.lead(F.struct("id", "tie")).over(Window.partitionBy("range").orderBy("id", "tie"))
    return (ranges.withColumn("next", following_key).join(F.broadcast(after), "range")
            .withColumn("next", F.coalesce("next", "after"))
            .select(*keys.columns, F.col("next.id").alias("next_id"), F.col("next.tie").alias("next_tie")))


def compare_with_edit(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every document and an edited version of it, and compare them.

    The edited text has the last half of the characters replaced by as many from the beginning of the next
    document (by id; after the last comes the first), or by all of a shorter one. Returns
    ``(id_col, text, edited, selection, edited_selection, near_edited, near_next)``, where the last
    two are the likeness to the edited text and to the next document. Null texts read as
    empty; rows that repeat both id and text are reported once; null ids come first.
    """
    id_type = docs.select(F.col(id_col)).schema[0].dataType
    known = F.col(id_col).isNotNull()
    # Both joins below read the same three columns, so the texts are shuffled once for the two.
    texts = docs.select(F.coalesce(F.col(id_col), F.lit(0).cast(id_type)).alias("id"), known.alias("known"),
                        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    texts = texts.withColumn("tie", F.xxhash64("known", "text"))
    keys = texts.groupBy("id", "tie").agg(F.first("known").alias("known"), F.count("*").alias("copies"),
                                          F.max(F.length("text")).alias("chars"))
    texts = texts.select("id", "tie", "text")
    order = cut_lineage(following(keys))
    if order.where("copies > 1").limit(1).count():
        texts = texts.dropDuplicates(["id", "tie"])
    requests = order.select(F.col("next_id").alias("id"), F.col("next_tie").alias("tie"), F.col("id").alias("for_id"),
                            F.col("tie").alias("for_tie"), "known", F.floor(F.col("chars") / 2).cast("int").alias("half"))
    given = add_selection(texts.join(requests, ["id", "tie"]), "text", "chosen").select(
        F.col("for_id").alias("id"), F.col("for_tie").alias("tie"), "known", "half", F.expr("left(text, half)").alias("tail"),
        F.transform(hashes(F.col("chosen")), lambda x: (x - (1 << 31)).cast("int")).alias("next_hashes"))
    edited = texts.join(given, ["id", "tie"]).withColumn(
        "edited", F.concat(F.expr("left(text, length(text) - half)"), F.col("tail")))
    both = add_selection(add_selection(edited, "text", "selection"), "edited", "edited_selection")
    own = hashes(F.col("selection"))
    return both.select(
        F.when(F.col("known"), F.col("id")).alias(id_col), "text", "edited", "selection", "edited_selection",
        likeness(own, hashes(F.col("edited_selection"))).alias("near_edited"),
        likeness(F.transform(own, lambda x: (x - (1 << 31)).cast("int")), F.col("next_hashes")).alias("near_next"))

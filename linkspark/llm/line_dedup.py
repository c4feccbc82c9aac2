"""Removes passages that earlier text already had, by overlapping windows of three lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from linkspark.llm.texts import free_name
from linkspark.session import cut_lineage

WINDOW = 3
#: Documents that show which windows are frequent, how often such a window is in them, and how many windows count as frequent.
SAMPLE_DOCS = 20_000
FREQUENT_COUNT = 20
MOST_FREQUENT = 50_000

#: Characters of a covered run of lines below which it is too common a phrase to be called a copy.
MIN_CHARS = 40

#: Characters of a line from which on it may also end at a place that its words choose.
LONG_LINE = 20

# A line begins at a line feed, and also after a sentence: web text often has whole paragraphs in
# one line, and a copied passage may begin in the middle of one.
_SPACES = " \t\n\x0b\f\r\u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"  # the same, for patterns
_MORE_TEXT = rf"[{_SPACE}&&[^\r\n]]*[^{_SPACE}]"  # in the same line
_LINE_START = rf"(?=[\r\n]{_MORE_TEXT})|(?<=[.!?])(?=[{_SPACE}]{_MORE_TEXT})(?![\r\n])"
# Long lines also end after words of certain lengths and after the commas and stops of scripts without
# spaces. This depends on the text around such a place only, so copies are cut alike inside any sentence.
# The tests that fail at most places come first, as they run at every character.
_STOPS = "、。！，？"
_LONG_END = (rf"(?=\s)(?:(?=[\r\n]{_MORE_TEXT})|(?![\r\n])(?:(?<=\s\S{{6}})|(?<=\S{{10}}))(?=\s{_MORE_TEXT}))"
             rf"|(?<=[.!?{_STOPS}])(?:(?=[{_SPACE}]{_MORE_TEXT})(?![\r\n])|(?<=[{_STOPS}])(?={_MORE_TEXT}))|\z")
_NO_START_NEAR = rf"[^.!?\r\n]{{{LONG_LINE + 1}}}"
_LINE = (rf"(?s)[{_SPACE}]*+(?:(?!{_NO_START_NEAR}).{{1,{LONG_LINE}}}?(?:{_LINE_START})"
         rf"|.{{{LONG_LINE},}}?(?:{_LONG_END}))|.+")


def _lines(text: Column) -> Column:
    """The lines of a text, each after the white space that begins it. The first line gets a
    line feed of its own, so all lines compare alike."""
    return F.regexp_extract_all(F.concat(F.lit("\n"), text), F.lit(_LINE), F.lit(0))


def _windows(docs: DataFrame, *others: str) -> DataFrame:
    """``(id, key, *others, at, window)``: a hash of every three consecutive lines, with the number of the first."""
    lines = docs.select("id", "key", *others, F.transform(_lines(F.col("text")), lambda s: F.xxhash64(
        F.btrim(F.lower(s), F.lit(_SPACES)))).alias("lines"))
    starts = F.when(F.size("lines") >= WINDOW, F.sequence(F.lit(0), F.greatest(F.size("lines") - WINDOW, F.lit(0))))
    # The outer form keeps the optimizer from testing for empty lists first, which would cut all lines twice.
    return lines.select("id", "key", *others, F.posexplode_outer(F.transform(starts, lambda i: F.xxhash64(
        *(F.get("lines", i + k) for k in range(WINDOW))))).alias("at", "window")).where(F.col("window").isNotNull())


def _frequent_windows(docs: DataFrame) -> DataFrame:
    """The ``MOST_FREQUENT`` windows of a sample of the documents.

    They only decide how rows are spread over tasks, never which windows count as repeated. Any other
    window has at most about ``1 / MOST_FREQUENT`` of all rows, which one task can take.
    """
    sample = docs.sample(min(1.0, SAMPLE_DOCS / max(1, docs.count())), seed=1)
    counts = _windows(sample).groupBy("window").count().where(F.col("count") >= FREQUENT_COUNT)
    return cut_lineage(counts.orderBy(F.desc("count"), "window").limit(MOST_FREQUENT).select("window"))


def repeated_windows(docs: DataFrame) -> DataFrame:
    """``(key, starts)``: for documents ``(id, key, text)`` with copied passages the sorted line numbers
    at which later occurrences of repeated windows start.

    All windows are shuffled once. The rows of a frequent window are dealt over many groups; what its groups
    cannot settle, their first occurrences, is then compared among them.
    """
    def ordered(*group: str) -> WindowSpec:
        return Window.partitionBy(*group).orderBy("id", "key", "at")

    def is_later(group: WindowSpec) -> Column:
        """Whether the group has an earlier occurrence that the window does not overlap."""
        so_far = group.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return (F.col("key") != F.first("key").over(so_far)) | (F.col("at") >= F.first("at").over(so_far) + WINDOW)

    groups = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    frequent = _frequent_windows(docs).withColumn("frequent", F.lit(True))
    # Rows that repeat both id and text have equal keys, so the partition they come from helps to deal them.
    group = F.when(F.col("frequent"), F.pmod(F.xxhash64("key", "task"), F.lit(groups)).cast("int"))
    dealt = (_windows(docs.withColumn("task", F.spark_partition_id()), "task").join(F.broadcast(frequent), "window", "left")
             .select("window", "id", "key", "at", group.alias("group")))
    in_group = ordered("window", "group")
    copy = (F.lag("key").over(in_group) == F.col("key")) & (F.lag("at").over(in_group) == F.col("at"))
    found = (dealt.select("*", is_later(in_group).alias("later"), F.coalesce(copy, F.lit(False)).alias("copy"))
             .where(F.col("later") | (F.col("group").isNotNull() & ~F.col("copy"))))
    # Settled rows pass through the second comparison, each in a group of its own.
    found = found.select("id", "key", "at", "later", F.when(F.col("later"), F.xxhash64("key", "at")).otherwise(F.col("window")).alias("window"))
    return (found.withColumn("later", F.col("later") | is_later(ordered("later", "window"))).where("later")
            .groupBy("key").agg(F.sort_array(F.collect_set("at")).alias("starts")))


def _covered_runs(lines: Column, starts: Column, min_chars: int) -> Column:
    """``(start, end)`` of the runs of lines that the windows at ``starts`` cover, without short runs."""
    begins = F.filter(starts, lambda s, i: (i == 0) | (s - F.get(starts, i - 1) > WINDOW))
    ends = F.filter(starts, lambda s, i: (i == F.size(starts) - 1) | (F.get(starts, i + 1) - s > WINDOW))
    runs = F.zip_with(begins, ends, lambda a, b: F.struct(a.alias("start"), (b + WINDOW).alias("end")))
    return F.filter(runs, lambda r: F.length(_joined(lines, r.start, r.end)) >= min_chars)


def _joined(lines: Column, start: Column, end: Column) -> Column:
    return F.array_join(F.slice(lines, start + 1, end - start), "")


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = MIN_CHARS) -> DataFrame:
    """``docs`` without the lines that copies of earlier passages cover; all rows and columns stay.

    Three consecutive lines are a window; long lines are cut into several at places that their words choose,
    so nearly every passage of 50 words holds a window wherever it stands. Among equal windows the one in the document with the
    smallest id, and there the first, stays; all lines under the others go, unless they overlap that
    first one. White space around lines and case do not matter. Runs of covered lines with fewer
    than ``min_chars`` characters together stay; 0 removes all. A document that is one whole copy is left with an empty text.
    Texts that are null, empty or shorter than three lines stay as they are, and rows that
    repeat both id and text count as one document. Null ids come first.
    """
    key, starts = free_name(docs, "row_key"), free_name(docs, "window_starts")
    keyed = docs.withColumn(key, F.xxhash64(F.col(id_col).cast("string"), F.col(text_col)))
    found = repeated_windows(keyed.where(F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(key).alias("key"), F.col(text_col).alias("text")))
    found = found.select(F.col("key").alias(key), F.col("starts").alias(starts))
    lines, runs = free_name(docs, "text_lines"), free_name(docs, "covered_runs")
    # What stays is the text before each run and after the last one.
    kept = F.transform(F.sequence(F.lit(0), F.size(runs)), lambda i: _joined(
        F.col(lines), F.coalesce(F.get(runs, i - 1).end, F.lit(0)), F.coalesce(F.get(runs, i).start, F.size(lines))))
    return (keyed.join(found, key, "left")
            .withColumn(lines, F.when(F.col(starts).isNotNull(), _lines(F.col(text_col))))
            .withColumn(runs, _covered_runs(F.col(lines), F.col(starts), min_chars))
            .withColumn(text_col, F.when(F.size(runs) > 0, F.regexp_replace(F.array_join(kept, ""), r"^\s", "")).otherwise(F.col(text_col)))
            .select(*(F.col(f"`{c}`") for c in docs.columns)))

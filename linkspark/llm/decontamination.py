"""Benchmark passages inside training documents, found with suffix arrays.

Every task builds a suffix array over the words of its own documents: a shard. A test
suffix is a position of a benchmark item; two binary searches give the range of training
suffixes that begin with the same window of words, and so every verbatim copy and its
place. Only training suffixes whose first words occur somewhere in the benchmark are sorted,
as no other can match; this keeps the array to a small part of the shard. The suffixes found are then
looked up in the sorted benchmark suffixes, where a neighbour holds the longest match.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from linkspark.llm.texts import add_text_column, free_name
from linkspark.llm.words import BASE, Words, mix, powers, words_of

#: Words of a match, and benchmark characters that one pass over the documents looks for.
WINDOW = 13
PASS_CHARS = 3_000_000
_LEAD = 3  # first words that the filter of training suffixes compares


def _lead_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """One hash of ``length`` consecutive words per position; shorter at the end of the array."""
    out = words.copy()
    for i in range(1, length):
        out[:-i or None] = mix(out[:-i or None] * np.uint64(3) + words[i:])
    return out


def _windows(words: np.ndarray, positions: np.ndarray, length: int) -> np.ndarray:
    """The first ``length`` words of the suffixes at ``positions``, one row each."""
    return words[positions[:, None] + np.arange(length)]


@dataclass(frozen=True)
class RankedWords:
    """The words of benchmark items, with all their suffixes in order."""

    bounds: np.ndarray
    sums: np.ndarray  # see _prefix_sums
    words: np.ndarray
    order: np.ndarray


@dataclass(frozen=True)
class TestSuffixes:
    """The distinct windows of a block of benchmark items, by length in words."""

    ids: list[str]
    groups: list[tuple[int, np.ndarray, np.ndarray, np.ndarray]]  # words in a window, windows, bounds of their items, items
    leads: dict[int, np.ndarray]  # words compared -> sorted hashes of the windows' first words
    ranked: RankedWords


def _prefix_sums(words: np.ndarray) -> np.ndarray:
    """Sums that give a hash of any range of words by one subtraction and one product."""
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers(BASE, len(words)), dtype=np.uint64)])


def _rank_suffixes(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """All positions in the order of the words from there to the end of their item, by doubling."""
    size, longest = len(words), int(np.diff(bounds).max(initial=0))
    ends = np.repeat(bounds[1:], np.diff(bounds))
    rank = np.unique(words, return_inverse=True)[1].astype(np.int64) + 1
    compared = 1
    while compared < longest:
        ahead = np.arange(size) + compared
        pairs = rank * (size + 1) + np.where(ahead < ends, rank[np.minimum(ahead, size - 1)], 0)
        rank = np.unique(pairs, return_inverse=True)[1].astype(np.int64) + 1
        compared *= 2
    return np.argsort(rank, kind="stable")


def test_suffixes(ids: list[str], texts: list[str], window: int = WINDOW) -> TestSuffixes:
    """All windows of ``window`` words; an item with fewer words is one window as a whole."""
    words = words_of(texts)
    sizes = np.diff(words.bounds)
    groups, leads = [], {}
    for length in sorted({min(int(s), window) for s in sizes if s}):
        items = np.flatnonzero(sizes >= window) if length == window else np.flatnonzero(sizes == length)
        at = np.concatenate([np.arange(words.bounds[i], words.bounds[i + 1] - length + 1) for i in items])
        windows, which = np.unique(_windows(words.hashes, at, length), axis=0, return_inverse=True)
        held = np.unique(np.stack([which.reshape(-1), np.repeat(items, sizes[items] - length + 1)], axis=1), axis=0)
        groups.append((length, windows, np.searchsorted(held[:, 0], np.arange(len(windows) + 1)), held[:, 1]))
        lead = min(length, _LEAD)
        leads[lead] = np.union1d(leads.get(lead, np.empty(0, np.uint64)), _lead_hashes(words.hashes, lead)[at])
    return TestSuffixes(ids, groups, leads, RankedWords(
        words.bounds, _prefix_sums(words.hashes), words.hashes, _rank_suffixes(words.hashes, words.bounds)))


def find_copies(words: Words, tests: TestSuffixes) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """Per length of a window, the positions of copied windows and the number of the window there."""
    hashes, bounds = words.hashes, words.bounds
    if not len(hashes):
        return []
    wanted = np.zeros(len(hashes), bool)
    for lead, known in tests.leads.items():
        own = _lead_hashes(hashes, lead)
        table = np.zeros(1 << 20, bool)
        table[known & np.uint64((1 << 20) - 1)] = True
        near = np.flatnonzero(table[own & np.uint64((1 << 20) - 1)])
        wanted[near[np.isin(own[near], known)]] = True
    positions = np.flatnonzero(wanted)
    if not len(positions):
        return []
    text_end = bounds[1:][np.searchsorted(bounds, positions, side="right") - 1]
    found = []
    for number, (length, windows, _, _) in enumerate(tests.groups):
        inside = positions[positions + length <= text_end]
        suffixes = _windows(hashes, inside, length)
        order = np.lexsort(suffixes.T[::-1]) if len(suffixes) else np.empty(0, np.int64)
        low = _search(suffixes[order], windows, before=True)
        copies = _search(suffixes[order], windows, before=False) - low
        found.append((number, inside[order[expand(low, copies)]], np.repeat(np.arange(len(windows)), copies)))
    return found


def expand(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all ranges that begin at ``starts`` and hold ``sizes`` numbers each."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def _common_words(a: np.ndarray, own: np.ndarray, b: np.ndarray, tests: np.ndarray, most: np.ndarray) -> np.ndarray:
    """How many words agree from places ``a`` and ``b`` on, at most ``most``, by halving. ``own`` and
    ``tests`` are prefix sums; two ranges are equal if their sums are, once shifted to one place."""
    shift = powers(BASE, max(len(own), len(tests)))
    low, high = np.zeros(len(a), np.int64), most.copy()
    while (low < high).any():
        middle = (low + high + 1) // 2
        same = (own[a + middle] - own[a]) * shift[b] == (tests[b + middle] - tests[b]) * shift[a]
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    return low


def longest_matches(words: Words, starts: np.ndarray, ranked: RankedWords) -> tuple[np.ndarray, np.ndarray]:
    """For training suffixes at ``starts`` the length of the longest match with any benchmark
    suffix, and the place of one that has it. Equal first words are neighbours in the sorted
    suffixes, so the longest match stands next to where a binary search ends."""
    sums = _prefix_sums(words.hashes)
    room = words.bounds[np.searchsorted(words.bounds, starts, side="right")] - starts

    def common(places: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        left = ranked.bounds[np.searchsorted(ranked.bounds, places, side="right")] - places
        return _common_words(starts[rows], sums, places, ranked.sums, np.minimum(room[rows], left)), left

    low, high = np.zeros(len(starts), np.int64), np.full(len(starts), len(ranked.order), np.int64)
    while (rows := np.flatnonzero(low < high)).size:
        middle = (low[rows] + high[rows]) // 2
        place = ranked.order[middle]
        size, left = common(place, rows)
        ended = size == left
        own_ended = size == room[rows]
        own_word = words.hashes[np.minimum(starts[rows] + size, len(words.hashes) - 1)]
        smaller = ~own_ended & (ended | (ranked.words[np.minimum(place + size, len(ranked.words) - 1)] < own_word))
        low[rows[smaller]] = middle[smaller] + 1
        high[rows[~smaller]] = middle[~smaller]
    every = np.arange(len(starts))
    before, after = ranked.order[np.maximum(low - 1, 0)], ranked.order[np.minimum(low, len(ranked.order) - 1)]
    size_before, size_after = common(before, every)[0], common(after, every)[0]
    return np.maximum(size_before, size_after), np.where(size_before > size_after, before, after)


def _search(ranked: np.ndarray, wanted: np.ndarray, before: bool) -> np.ndarray:
    """Binary search of all ``wanted`` windows in the suffix array at once, comparing word by
    word: the place before, or else after, the suffixes that begin with each window."""
    low, high = np.zeros(len(wanted), np.int64), np.full(len(wanted), len(ranked), np.int64)
    while (active := np.flatnonzero(low < high)).size:
        middle = (low[active] + high[active]) // 2
        a, b = ranked[middle], wanted[active]
        first = (a != b).argmax(axis=1)
        row = np.arange(len(active))
        x, y = a[row, first], b[row, first]
        after = (x < y) if before else (x <= y)
        low[active[after]] = middle[after] + 1
        high[active[~after]] = middle[~after]
    return low


COPIES = StructType([
    StructField("n_words", LongType()), StructField("n_hit", LongType()),
    StructField("runs", ArrayType(StructType([StructField("start", IntegerType()), StructField("end", IntegerType())]))),
    StructField("items", ArrayType(StringType())),
    StructField("matches", ArrayType(StructType([
        StructField("start", IntegerType()), StructField("end", IntegerType()),
        StructField("item", StringType()), StructField("item_start", IntegerType())])))])
_ARROW_COPIES = to_arrow_type(COPIES)


def _match_table(words: Words, found: list[tuple[int, np.ndarray, np.ndarray]], tests: TestSuffixes) -> np.ndarray:
    """``(start, end, item, place in the item)`` of the matches that lie in no longer one, in order."""
    ranked, parts = tests.ranked, []
    for number, at, which in found:
        length, _, held, items = tests.groups[number]
        if length == WINDOW:
            at = np.unique(at)
            size, place = longest_matches(words, at, ranked)
            item = np.searchsorted(ranked.bounds, place, side="right") - 1
            parts.append(np.stack([at, at + size, item, place - ranked.bounds[item]], axis=1))
        else:
            parts.append(np.stack([at, at + length, items[held[which]], np.zeros_like(at)], axis=1))
    rows = np.concatenate(parts)
    rows = rows[np.lexsort((-rows[:, 1], rows[:, 0]))]
    reached = np.maximum.accumulate(np.concatenate([[0], rows[:, 1]]))[:-1]
    return rows[rows[:, 1] > reached]


def describe_copies(texts: list[str], tests: TestSuffixes) -> list[dict]:
    """For each text its number of words, the words inside copied windows, these as ranges, the ids of
    the items that have windows there, and the longest verbatim matches with their places."""
    words = words_of(texts)
    bounds, found = words.bounds, find_copies(words, tests)
    change = np.zeros(bounds[-1] + 1, np.int64)
    items: dict[int, set[str]] = {}
    for number, at, which in found:
        length, _, held, owners = tests.groups[number]
        np.add.at(change, at, 1)
        np.add.at(change, at + length, -1)
        pairs = np.unique(np.stack([np.searchsorted(bounds, at, side="right") - 1, which], axis=1), axis=0)
        for text, window in pairs.tolist():
            items.setdefault(text, set()).update(owners[held[window]:held[window + 1]].tolist())
    hit = np.cumsum(change)[:-1] > 0
    matches = _match_table(words, found, tests) if items else np.empty((0, 4), np.int64)
    split = np.searchsorted(matches[:, 0], bounds)
    out = []
    for i, (start, end) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)):
        runs = []
        if i in items:
            edges = np.flatnonzero(np.diff(np.concatenate([[False], hit[start:end], [False]]).astype(np.int8)))
            runs = [{"start": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()]
        out.append({"n_words": end - start, "n_hit": sum(r["end"] - r["start"] for r in runs),
                    "runs": runs, "items": sorted({tests.ids[n] for n in items.get(i, ())}),
                    "matches": [{"start": a - start, "end": b - start, "item": tests.ids[n], "item_start": p}
                                for a, b, n, p in matches[split[i]:split[i + 1]].tolist()]})
    return out


def test_blocks(benchmark: DataFrame, id_col: str, text_col: str, pass_chars: int) -> Iterator[TestSuffixes]:
    """The benchmark in blocks of about ``pass_chars`` characters; one block is held at a time."""
    ids, texts, held = [], [], 0
    for row in benchmark.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("id"),
                                F.col(text_col).cast("string").alias("text")).dropna().toLocalIterator():
        if held and held + len(row["text"]) > pass_chars:
            yield test_suffixes(ids, texts)
            ids, texts, held = [], [], 0
        ids.append(row["id"])
        texts.append(row["text"])
        held += len(row["text"])
    yield test_suffixes(ids, texts)


def _merged(old: Column, new: Column) -> Column:
    """Copies found in two blocks of the benchmark in the same text, as one."""
    runs = F.aggregate(
        F.array_sort(F.concat(old.runs, new.runs)), F.array().cast(COPIES["runs"].dataType),
        lambda done, r: F.when((F.size(done) == 0) | (F.try_element_at(done, F.lit(-1)).end < r.start), F.concat(done, F.array(r)))
        .otherwise(F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(
            F.try_element_at(done, F.lit(-1)).start.alias("start"),
            F.greatest(F.try_element_at(done, F.lit(-1)).end, r.end).alias("end"))))))
    total = F.aggregate(runs, F.lit(0).cast("long"), lambda n, r: n + r.end - r.start)

    def outside(rows: Column, others: Column, equal_too: bool) -> Column:
        """The matches that lie in none of the others."""
        return F.filter(rows, lambda m: ~F.exists(others, lambda o: (o.start <= m.start) & (o.end >= m.end) & (
            F.lit(equal_too) | (o.start < m.start) | (o.end > m.end))))

    matches = F.array_sort(F.concat(outside(old.matches, new.matches, False), outside(new.matches, old.matches, True)))
    return F.struct(old.n_words.alias("n_words"), total.alias("n_hit"), runs.alias("runs"),
                    F.array_sort(F.array_union(old["items"], new["items"])).alias("items"), matches.alias("matches")).cast(COPIES)


def mark_copies(docs: DataFrame, benchmark: DataFrame, out: str, text_col: str = "text", item_col: str = "item_id",
                item_text_col: str = "text", pass_chars: int = PASS_CHARS) -> DataFrame:
    """``docs`` with a struct ``out`` that tells what each whole text shares with the benchmark.

    A window is ``WINDOW`` consecutive words of an item, or all words of a shorter item. The
    struct has ``n_words``, ``n_hit`` (words inside copied windows), ``runs`` (these words as
    ranges), ``items`` (sorted distinct ids; a null id reads as empty) and ``matches``: the longest verbatim
    matches, which lie in no longer one, each with an item that holds it and its first word there.
    Null and empty texts have no words, and items without words never match.

    The benchmark is sent to the tasks in blocks of at most about ``pass_chars`` characters. The first block
    marks the rows in place. Each other one reads the texts again, but only what it finds is kept, under a
    hash of the text, and joined to the rows.
    """
    def setup(tests: TestSuffixes):
        shared = docs.sparkSession.sparkContext.broadcast(tests)
        return lambda: lambda texts: pa.array(describe_copies(texts, shared.value), _ARROW_COPIES)

    blocks = test_blocks(benchmark, item_col, item_text_col, pass_chars)
    done = add_text_column(docs, text_col, StructField(out, COPIES), setup(next(blocks)))
    texts = docs.select(F.col(text_col).cast("string").alias("text")).dropna()
    more = [add_text_column(texts, "text", StructField("copies", COPIES), setup(tests)).where(F.col("copies").n_hit > 0)
            .select(*_text_key(F.col("text")), F.lit(number).alias("block"), "copies") for number, tests in enumerate(blocks)]
    if not more:
        return done
    found = (functools.reduce(DataFrame.unionAll, more).groupBy("key", "check", "block").agg(F.first("copies").alias("copies"))
             .groupBy("key", "check").agg(F.collect_list("copies").alias("more")))
    key, check, fresh = (free_name(done, n) for n in ("text_key", "text_check", "more_copies"))
    found = found.select(F.col("key").alias(key), F.col("check").alias(check), F.col("more").alias(fresh))
    marked = done.withColumns(dict(zip((key, check), _text_key(F.col(text_col).cast("string")), strict=True))).join(found, [key, check], "left")
    every = F.aggregate(F.coalesce(F.col(fresh), F.array().cast(ArrayType(COPIES))), F.col(out), _merged)
    return marked.withColumn(out, every).select(*(F.col(f"`{c}`") for c in done.columns))


def _text_key(text: Column) -> tuple[Column, Column]:
    """Two independent hashes that stand for a text."""
    return F.xxhash64(text).alias("key"), F.xxhash64(F.lit("check"), text).alias("check")


def is_contaminated(copies: Column) -> Column:
    """Whether copied windows cover at least a twentieth of a document's words."""
    return (copies.n_hit > 0) & (20 * copies.n_hit >= copies.n_words)


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, unchanged, whose text is not contaminated by the benchmark."""
    mark = free_name(docs, "copies")
    return mark_copies(docs, benchmark, mark, text_col).where(~is_contaminated(F.col(mark))).drop(mark)

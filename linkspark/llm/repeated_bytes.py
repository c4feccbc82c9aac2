"""Remove every byte passage that already stands in an earlier document, or earlier in the same one.

A passage counts from ``LEAST`` bytes on. Equal strings of that length are found with a Burrows-Wheeler
transform: intervals of suffixes are extended backwards by one byte, breadth first, which yields the common
prefixes of neighbouring suffixes in increasing order. The search stops at the least length, and suffixes
that are still together then begin with the same passage.

One transform cannot hold a large corpus, so texts are cut into fragments such that equal passages always
come to the same shard:

1. In each window of ``LEAST`` bytes the short gram with the smallest hash is its anchor. Neighbouring windows
   with one anchor form a fragment, and equal windows have equal anchors.
2. Grams are counted over the corpus. Fragments whose anchor occurs once cannot hold a repeated window.
3. The other fragments go to the shard of their anchor, where the transform finds their repeated windows.
4. The bytes found are cut out of the texts.

Copies of a fragment in one chunk of documents are settled there, so that a passage in a third of all documents
is sent once per chunk. If an anchor is frequent, its fragments are dealt out window by window.

Document ids are whole numbers and say which document is earlier; null ids come first, and rows that share
an id have an arbitrary but fixed order. Null texts are empty. Hashes only choose the shards: bytes decide.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkspark.llm.words import mix
from linkspark.session import cut_lineage, work_path

#: Bytes of the shortest passage, of a gram, and grams in a window.
LEAST = 100
GRAM = 32
_GRAMS = LEAST - GRAM + 1
#: Bytes of documents handled at once, of fragments in a shard, and of documents whose grams are counted together.
CHUNK_BYTES = 4_000_000
SHARD_BYTES = 4_000_000
COUNT_BYTES = 64_000_000
#: Occurrences from which the fragments of an anchor are dealt out window by window.
FREQUENT = 20_000
_NO_ID = np.iinfo(np.int64).min
_BLOCK = 1 << 17  # places hashed at once, so that they stay in the processor's cache
_BYTES = mix(np.arange(1, 257, dtype=np.uint64))
_SEED = 8  # bytes that the first sort of suffixes compares
_BREAK, _END = b"\xff", b"\xfe"  # bytes that UTF-8 never uses

CHUNKS = "chunk long, ids binary, sizes binary, size long, data binary"
FRAGMENTS = "shard int, chunk long, ids binary, places binary, lengths binary, size long, data binary, starts binary, ends binary"


def _rows(columns: dict[str, list]) -> pa.RecordBatch:
    types = {"chunk": pa.int64(), "size": pa.int64(), "bucket": pa.int32(), "shard": pa.int32()}
    return pa.RecordBatch.from_arrays([pa.array(v, types.get(k, pa.binary())) for k, v in columns.items()], names=list(columns))


def _joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def pack_chunks(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Documents in chunks of about ``CHUNK_BYTES``, by id within a chunk, stored for all later steps."""
    def pack(batches):
        number, ids, texts, held = TaskContext.get().partitionId() << 32, [], [], 0

        def row():
            order = sorted(range(len(ids)), key=ids.__getitem__)
            data = b"".join(texts[i] + _BREAK for i in order)
            return _rows({"chunk": [number], "ids": [np.array([ids[i] for i in order], np.int64).tobytes()],
                          "sizes": [np.array([len(texts[i]) for i in order], np.int64).tobytes()], "size": [len(data)],
                          "data": [pa.compress(data, codec="zstd", asbytes=True)]})

        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                ids.append(_NO_ID if doc is None else doc)
                texts.append(text)
                held += len(text)
                if held >= CHUNK_BYTES:
                    yield row()
                    number, ids, texts, held = number + 1, [], [], 0
        if ids:
            yield row()

    path = work_path(docs.sparkSession, "repeated-bytes")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary").alias("text"))
    texts.mapInArrow(pack, CHUNKS).write.parquet(path)
    return docs.sparkSession.read.schema(CHUNKS).parquet(path)


def _powers(base: int) -> np.ndarray:
    factors = np.full(_BLOCK + LEAST + 1, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


# An odd number has an inverse modulo 2**64, which turns differences of running sums into hashes of grams.
_UP, _DOWN = _powers(0x9E3779B97F4A7C15), _powers(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``GRAM`` bytes from every place on, as far as there are so many."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTES[data] * _UP[:len(data)], out=sums[1:])
    grams = sums[GRAM:] - sums[:-GRAM]
    grams *= _DOWN[:len(grams)]
    grams ^= grams >> np.uint64(32)
    grams *= np.uint64(0xBF58476D1CE4E5B9)
    grams ^= grams >> np.uint64(29)
    return grams


def _slide(values: np.ndarray, pick: np.ufunc) -> np.ndarray:
    """The least or largest of the ``_GRAMS`` values from each place on, as far as there are so many."""
    width = 1
    while width < _GRAMS:
        step = min(width, _GRAMS - width)
        values = pick(values[:-step], values[step:])
        width += step
    return values


class Chunk:
    """The bytes of a chunk, the hash of the gram at every place, and its windows by their anchor."""

    def __init__(self, data: bytes, sizes: np.ndarray):
        self.data = data
        ends = np.cumsum(sizes + 1) - 1
        # A window starts at every place of a document that has LEAST bytes from there on.
        change = np.zeros(len(data) + 1, np.int8)
        long = sizes >= LEAST
        change[(ends - sizes)[long]] = 1
        change[ends[long] - LEAST + 1] = -1
        window = np.cumsum(change[:-1], dtype=np.int8) > 0
        self.grams, self.anchors = (np.empty(len(data), np.uint64) for _ in range(2))
        padded = np.frombuffer(data + bytes(LEAST), np.uint8)
        for start in range(0, len(data), _BLOCK):
            here = slice(start, min(start + _BLOCK, len(data)))
            grams = _gram_hashes(padded[start:here.stop + LEAST - 1])
            self.grams[here] = grams[:here.stop - start]
            np.multiply(_slide(grams, np.minimum), window[here], out=self.anchors[here])

    def anchor_counts(self) -> tuple[np.ndarray, np.ndarray]:
        """The grams that are anchors, in order, and the number of places where each is one."""
        found, padded = [], np.concatenate([np.zeros(_GRAMS - 1, np.uint64), self.anchors])
        for start in range(0, len(self.data), _BLOCK):
            highest = _slide(padded[start:start + _BLOCK + _GRAMS - 1], np.maximum)
            grams = self.grams[start:start + _BLOCK]
            found.append(grams[(grams == highest) & (highest > 0)])
        return np.unique(np.concatenate(found), return_counts=True)

    def fragments(self, repeated: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Place, length and shard key of the fragments whose anchor is in ``repeated``, which is sorted."""
        a = self.anchors
        first = np.flatnonzero(np.concatenate([[True], a[1:] != a[:-1]]))
        last = np.append(first[1:], len(a))
        spot = np.minimum(np.searchsorted(repeated, a[first]), len(repeated) - 1)
        chosen = (repeated[spot] == a[first]) & (a[first] > 0)
        often = chosen & frequent[spot]
        whole = chosen & ~often
        single = _ranges(first[often], last[often])
        g = self.grams
        window = mix(mix(g[single] + np.uint64(3) * g[single + GRAM]) + mix(g[single + 2 * GRAM] + np.uint64(5) * g[single + LEAST - GRAM]))
        places = np.concatenate([first[whole], single])
        lengths = np.concatenate([(last - first)[whole] - 1 + LEAST, np.full(len(single), LEAST)])
        order = np.argsort(places)
        return places[order], lengths[order], np.concatenate([a[first[whole]], window])[order]


def _ranges(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """All whole numbers of the ranges from ``first`` up to, not including, ``last``."""
    sizes = last - first
    return np.arange(sizes.sum()) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)


def _chunks(batches):
    """Number, ids, sizes, bytes and further columns of every chunk, one at a time."""
    for batch in batches:
        for i in range(batch.num_rows):
            chunk, ids, sizes, size, data, *more = (batch.column(c)[i].as_py() for c in range(batch.num_columns))
            yield chunk, np.frombuffer(ids, np.int64), np.frombuffer(sizes, np.int64), pa.decompress(data, size, codec="zstd", asbytes=True), *more


def _power_of_two(parts: float) -> int:
    return 1 << max(3, int(np.ceil(np.log2(max(parts, 1)))))


def repeated_anchors(chunks: DataFrame) -> DataFrame:
    """``(chunk, grams, frequent, size)``: the anchors of each chunk that have several places in the corpus, and
    the number of their places in the chunk."""
    total = chunks.agg(F.sum("size")).first()[0] or 0
    buckets = _power_of_two(total / COUNT_BYTES)

    def count(batches):
        for chunk, _, sizes, data in _chunks(batches):
            grams, times = Chunk(data, sizes).anchor_counts()
            bucket = (grams & np.uint64(buckets - 1)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            ends = np.searchsorted(bucket[order], np.arange(buckets + 1))
            filled = np.flatnonzero(np.diff(ends))
            yield _rows({"bucket": filled, "chunk": [chunk] * len(filled),
                         "grams": [grams[order[ends[b]:ends[b + 1]]].tobytes() for b in filled],
                         "times": [times[order[ends[b]:ends[b + 1]]].astype(np.int32).tobytes() for b in filled]})

    def choose(rows: pa.Table) -> pa.Table:
        grams, times = _joined(rows["grams"], np.uint64), _joined(rows["times"], np.int32)
        _, place = np.unique(grams, return_inverse=True)
        total = np.bincount(place, times)[place]
        ends = np.cumsum([0, *(len(g) // 8 for g in rows["grams"].to_pylist())])
        parts = [slice(a, b) for a, b in zip(ends[:-1], ends[1:], strict=True)]
        return pa.Table.from_batches([_rows({
            "chunk": rows["chunk"].to_pylist(), "grams": [grams[p][total[p] > 1].tobytes() for p in parts],
            "frequent": [(total[p][total[p] > 1] >= FREQUENT).tobytes() for p in parts],
            "size": [int(times[p][total[p] > 1].sum()) for p in parts]})])

    counts = chunks.mapInArrow(count, "bucket int, chunk long, grams binary, times binary")
    return counts.groupBy("bucket").applyInArrow(choose, "chunk long, grams binary, frequent binary, size long").where(F.octet_length("grams") > 0)


def cut_fragments(chunks: DataFrame, anchors: DataFrame) -> DataFrame:
    """Fragments that may hold repeated passages, for the shard of their anchor; see ``FRAGMENTS``.

    ``starts`` and ``ends`` are the fragments that are copies of earlier ones in the same chunk.
    """
    places = anchors.agg(F.sum("size")).first()[0] or 0
    shards = _power_of_two(places * (LEAST + _GRAMS / 2) / SHARD_BYTES)

    def cut(batches):
        for chunk, ids, sizes, data, grams, frequent in _chunks(batches):
            known = np.frombuffer(b"".join(grams), np.uint64)
            order = np.argsort(known)
            places, lengths, keys = Chunk(data, sizes).fragments(known[order], np.frombuffer(b"".join(frequent), bool)[order])
            seen: set[bytes] = set()
            new = np.zeros(len(places), bool)
            for i, (place, length) in enumerate(zip(places.tolist(), lengths.tolist(), strict=True)):
                fragment = data[place:place + length]
                if fragment not in seen:
                    seen.add(fragment)
                    new[i] = True
            starts, ends = places[~new], (places + lengths)[~new]
            places, lengths, shard = places[new], lengths[new], (keys[new] & np.uint64(shards - 1)).astype(np.int64)
            owner = ids[np.searchsorted(np.cumsum(sizes + 1), places, side="right")]
            order = np.argsort(shard, kind="stable")
            bounds = np.searchsorted(shard[order], np.arange(shards + 1))
            filled = np.flatnonzero(np.diff(bounds)).tolist()
            # The copies go along with the fragments for one shard, another one for each chunk.
            carrier = filled[(chunk + (chunk >> 32)) % len(filled)] if filled else None
            for s in filled:
                part = order[bounds[s]:bounds[s + 1]]
                held = b"".join(data[p:p + n] for p, n in zip(places[part].tolist(), lengths[part].tolist(), strict=True))
                yield _rows({"shard": [s], "chunk": [chunk], "ids": [owner[part].tobytes()], "places": [places[part].tobytes()],
                             "lengths": [lengths[part].tobytes()], "size": [len(held)], "data": [pa.compress(held, codec="zstd", asbytes=True)],
                             "starts": [starts.tobytes() if s == carrier else b""], "ends": [ends.tobytes() if s == carrier else b""]})

    per_chunk = anchors.groupBy("chunk").agg(F.collect_list(F.struct("grams", "frequent")).alias("known")).select(
        "chunk", F.col("known.grams").alias("grams"), F.col("known.frequent").alias("frequent"))
    return chunks.join(per_chunk, "chunk").mapInArrow(cut, FRAGMENTS)


def suffix_array(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of ``data`` by the bytes from there on, and which of them differ from the one before in
    their first ``_SEED`` bytes. Ties are sorted by ever longer prefixes."""
    n = len(data)
    padded = np.concatenate([data, np.zeros(_SEED, np.uint8)]).astype(np.uint64)
    key = padded[:n].copy()
    for i in range(1, _SEED):
        key = (key << np.uint64(8)) | padded[i:n + i]
    order = np.argsort(key)
    key = key[order]
    seeds = head = np.concatenate([[True], key[1:] != key[:-1]])
    rank = np.zeros(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(head, np.arange(n), 0))
    length, tied = _SEED, np.flatnonzero(~(head & np.append(head[1:], True)))
    while len(tied):
        places = order[tied]
        after = places + length
        key = (rank[places] << 32) | np.where(after < n, rank[np.minimum(after, n - 1)] + 1, 0)
        by = np.argsort(key)
        key, places = key[by], places[by]
        order[tied] = places
        head = np.concatenate([[True], key[1:] != key[:-1]])
        rank[places] = np.maximum.accumulate(np.where(head, tied, 0))
        tied = tied[~(head & np.append(head[1:], True))]
        length *= 2
    return order, seeds


def split_suffixes(data: np.ndarray, order: np.ndarray, seeds: np.ndarray, least: int) -> np.ndarray:
    """Whether each suffix in ``order`` shares fewer than ``least`` bytes with the one before it.

    ``data`` ends with a byte that occurs nowhere else. All suffixes that begin with some string form an
    interval. The suffixes one place earlier, parted by the byte there, are the intervals of strings that are longer
    by one byte. An interval that ends at a new place tells the common prefix there, and only such ones are extended.
    The search begins with the intervals of ``_SEED`` bytes, which ``seeds`` marks and ``least`` exceeds.
    """
    n = len(data)
    rank = np.empty(n, np.int32)
    rank[order] = np.arange(n, dtype=np.int32)
    earlier = np.where(order > 0, rank[order - 1], -1).astype(np.int32)
    leading = data[order]
    split = np.append(seeds, True)
    source = np.empty(n, np.int32)
    edges = np.flatnonzero(split)
    low, high = edges[:-1], edges[1:]
    for _ in range(_SEED, least):
        extended = earlier[_ranges(low, high)]
        owner = np.repeat(np.arange(len(low), dtype=np.int32), high - low)[extended >= 0]
        extended = extended[extended >= 0]
        source[extended] = owner
        extended = np.sort(extended)
        owner, byte = source[extended], leading[extended]
        head = np.flatnonzero(np.concatenate([[True], (owner[1:] != owner[:-1]) | (byte[1:] != byte[:-1])]))
        low, high = extended[head], extended[np.append(head[1:], len(extended)) - 1] + 1
        new = ~split[high]
        low, high = low[new].astype(np.int64), high[new].astype(np.int64)
        if not len(low):
            break
        split[high] = True
    return split[:n]


def repeated_windows(fragments: list[bytes]) -> np.ndarray:
    """For all bytes of the fragments, each followed by a break: whether a window starts there that also
    starts at an earlier place."""
    data = np.frombuffer(_BREAK.join(fragments) + _END, np.uint8)
    order, seeds = suffix_array(data)
    head = np.flatnonzero(split_suffixes(data, order, seeds, LEAST))
    first = np.repeat(np.minimum.reduceat(order, head), np.diff(np.append(head, len(order))))
    repeated = np.zeros(len(data), bool)
    repeated[order] = order > first
    ends = np.cumsum([len(f) + 1 for f in fragments])
    room = np.repeat(ends, np.diff(ends, prepend=0)) - 1 - np.arange(len(data))
    return repeated & (room >= LEAST)


def find_repeats(rows: pa.Table) -> pa.Table:
    """``(chunk, starts, ends)``: the repeated byte ranges of one shard."""
    ids, places, lengths = (_joined(rows[c], np.int64) for c in ("ids", "places", "lengths"))
    counts = [len(p) // 8 for p in rows["places"].to_pylist()]
    chunk = np.repeat(rows["chunk"].to_numpy(), counts)
    data = b"".join(pa.decompress(d, n, codec="zstd", asbytes=True) for d, n in zip(rows["data"].to_pylist(), rows["size"].to_pylist(), strict=True))
    ends = np.cumsum(lengths)
    # In this order a smaller place in the joined fragments is an earlier place in the corpus.
    order = np.lexsort((places, chunk, ids))
    texts: dict[bytes, None] = {}
    new = np.zeros(len(order), bool)
    for i, (end, length) in enumerate(zip(ends[order].tolist(), lengths[order].tolist(), strict=True)):
        fragment = data[end - length:end]
        if fragment not in texts:
            texts[fragment] = None
            new[i] = True
    copies, firsts = order[~new], order[new]
    edges = np.flatnonzero(np.diff(np.concatenate([[False], repeated_windows(list(texts)), [False]]).astype(np.int8)))
    begin, end = edges[::2], edges[1::2] - 1 + LEAST
    heads = np.cumsum(lengths[firsts] + 1) - lengths[firsts] - 1
    at = np.searchsorted(heads, begin, side="right") - 1
    shift = (places[firsts] - heads)[at]
    found = np.concatenate([chunk[copies], chunk[firsts][at]])
    starts, stops = np.concatenate([places[copies], begin + shift]), np.concatenate([(places + lengths)[copies], end + shift])
    by = np.argsort(found, kind="stable")
    names, first = np.unique(found[by], return_index=True)
    parts = np.split(by, first[1:]) if len(names) else []
    return pa.Table.from_batches([_rows({
        "chunk": [*names, *rows["chunk"].to_pylist()],
        "starts": [*(starts[p].tobytes() for p in parts), *rows["starts"].to_pylist()],
        "ends": [*(stops[p].tobytes() for p in parts), *rows["ends"].to_pylist()]})])


def _cut_texts(batches):
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    for _, ids, sizes, data, starts, ends in _chunks(batches):
        change = np.zeros(len(data) + 1, np.int32)
        np.add.at(change, np.frombuffer(b"".join(starts or []), np.int64), 1)
        np.add.at(change, np.frombuffer(b"".join(ends or []), np.int64), -1)
        gone = np.cumsum(change) > 0
        edges = np.flatnonzero(gone[1:] != gone[:-1]) + 1 if not gone[0] else np.append(0, np.flatnonzero(gone[1:] != gone[:-1]) + 1)
        begin, end = edges[::2], edges[1::2]
        heads = np.cumsum(sizes + 1) - sizes - 1
        bounds = np.searchsorted(begin, np.append(heads, len(data)))
        removed, kept = [], []
        for head, size, a, b in zip(heads.tolist(), sizes.tolist(), bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            cuts = list(zip(begin[a:b].tolist(), end[a:b].tolist(), strict=True))
            removed.append([{"start": s - head, "end": e - head} for s, e in cuts])
            kept.append(b"".join(data[s:e] for s, e in zip([head, *(e for _, e in cuts)], [*(s for s, _ in cuts), head + size], strict=True)))
        yield pa.RecordBatch.from_arrays([pa.array(ids, mask=ids == _NO_ID), pa.array(removed, span), pa.array(kept, pa.binary())],
                                         names=["id", "removed", "kept"])


def remove_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, removed, kept)`` for every row: the byte ranges cut from its text, and the bytes left."""
    chunks = pack_chunks(docs, id_col, text_col)
    anchors = cut_lineage(repeated_anchors(chunks))
    found = cut_fragments(chunks, anchors).groupBy("shard").applyInArrow(find_repeats, "chunk long, starts binary, ends binary")
    per_chunk = found.groupBy("chunk").agg(F.collect_list(F.struct("starts", "ends")).alias("found")).select(
        "chunk", F.col("found.starts").alias("starts"), F.col("found.ends").alias("ends"))
    return (chunks.join(per_chunk, "chunk", "left")
            .mapInArrow(_cut_texts, "id long, removed array<struct<start: long, end: long>>, kept binary").withColumnRenamed("id", id_col))

"""Cross-validation of random forests of several depths, all grown together.

Forests that draw the same samples and features agree in their upper levels, whatever their depth. So the trees of
each fold are grown once, level by level, to the greatest depth, and every smaller depth is read off the same trees.
For each level the records are counted where they lie, the counts are added up by tree, and only the chosen splits
come back. How much is kept and exchanged depends on the trees, not on the number of records.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BINS = 32
CODES = 2 * BINS  # a value's code is twice its bin, plus the label of its record
NO_SPLIT = 255  # above every code, so all records go left
COUNTERS = 1 << 24  # most counters that a task keeps; deeper trees are counted in several turns

# How often a bootstrap sample holds a record (Poisson with mean 1), by a random number of 16 bits.
TIMES_DRAWN = np.searchsorted(np.cumsum([math.exp(-1) / math.factorial(k) for k in range(9)]),
                              (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.uint8)

Split = tuple[np.ndarray, np.ndarray]  # feature and highest code that goes left, by tree and place in the level


def binned_blocks(train: DataFrame, folds: int) -> tuple[DataFrame, int]:
    """Blocks of records with each feature value as the code of its bin, and the number of features.

    The bins hold about equally many records. Records are sorted by id, so that a block that has to be computed
    again is the same and draws the same samples.
    """
    rows = train.select(F.xxhash64("id").alias("key"), "label", F.coalesce("fold", F.lit(0)).alias("fold"),
                        vector_to_array("features").alias("features"))
    width, filled = rows.agg(F.max(F.size("features")), F.count_distinct("fold")).first()
    if filled < folds:
        raise ValueError(f"only {filled} of {folds} folds have records")
    shares = [i / BINS for i in range(1, BINS)]
    cuts = [np.unique(c) for c in rows.agg(*[F.percentile_approx(F.col("features")[i], shares).alias(f"c{i}") for i in range(width)]).first()]

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in batched(batches, 4):
            table = pa.Table.from_batches(group).combine_chunks()
            values = table["features"].combine_chunks().flatten().to_numpy().reshape(-1, width)
            codes = np.column_stack([np.searchsorted(c, values[:, i]) for i, c in enumerate(cuts)]) * 2 + table["label"].to_numpy()[:, None]
            yield pa.RecordBatch.from_pydict({"block": pa.array([zlib.crc32(table["key"].to_numpy().tobytes())], pa.int64()),
                                              "codes": [codes.astype(np.uint8).tobytes()],
                                              "folds": [table["fold"].to_numpy().astype(np.uint8).tobytes()]})

    return rows.sortWithinPartitions("key").mapInArrow(pack, "block bigint, codes binary, folds binary"), width


def read_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for batch in batches:
        for block, codes, folds in zip(*(batch[name] for name in ("block", "codes", "folds")), strict=True):
            yield block.as_py(), np.frombuffer(codes.as_buffer(), np.uint8), np.frombuffer(folds.as_buffer(), np.uint8)


def step_down(codes: np.ndarray, starts: np.ndarray, place: np.ndarray, split: Split, tree: int) -> np.ndarray:
    """The places in the next level of the records whose codes begin at ``starts``."""
    feature, cut = split
    return 2 * place + (codes.take(starts + feature[tree].take(place)) > cut[tree].take(place))


def features_to_try(seed: int, tree: int, level: int, width: int) -> np.ndarray:
    """A random set of features for each place of a level, as many as the square root of their number."""
    order = np.random.default_rng((seed, tree, level)).random((2 ** level, width)).argsort(axis=1)
    return np.ascontiguousarray(order[:, :math.ceil(math.sqrt(width))].T)


def best_splits(counts: np.ndarray, tried: np.ndarray) -> pd.DataFrame:
    """For each place the split with the greatest gain in Gini purity, and the labels on both its sides.

    ``counts`` has the records by tried feature, place, bin and label.
    """
    def impurity(labels: np.ndarray) -> np.ndarray:
        return 2.0 * labels[..., 0] * labels[..., 1] / np.maximum(labels.sum(axis=-1), 1)

    left = counts.cumsum(axis=2)
    total = left[:, :, -1:]
    gain = (impurity(total) - impurity(left) - impurity(total - left)).transpose(1, 0, 2).reshape(len(tried[0]), -1)
    best, places = gain.argmax(axis=1), np.arange(len(gain))
    which, cut = np.divmod(best, BINS)
    useful = gain[places, best] > 1e-9 * total[0, :, 0].sum(axis=-1)
    went_left = np.where(useful[:, None], left[which, places, cut], total[0, :, 0])
    went_right = total[0, :, 0] - went_left
    return pd.DataFrame({"place": places, "feature": tried[which, places], "cut": np.where(useful, 2 * cut + 1, NO_SPLIT),
                         "left0": went_left[:, 0], "left1": went_left[:, 1], "right0": went_right[:, 0], "right1": went_right[:, 1]})


def grow_level(blocks: DataFrame, splits: list[Split], width: int, folds: int, num_trees: int, seed: int) -> pd.DataFrame:
    """The best splits of the next level of all trees; tree ``i`` never sees the fold ``i // num_trees``."""
    level, tries = len(splits), math.ceil(math.sqrt(width))
    size = 2 ** level * CODES

    def grow(trees: range) -> pd.DataFrame:
        def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = {tree: np.zeros((tries, size), np.int32) for tree in trees}
            tried = {tree: features_to_try(seed, tree, level, width) for tree in trees}
            for block, codes, fold in read_blocks(batches):
                seen = [np.flatnonzero(fold != held_out) * width for held_out in range(folds)]
                for tree in trees:
                    rows = seen[tree // num_trees]
                    draws = np.frombuffer(np.random.default_rng((seed, block, tree)).bytes(2 * len(rows)), np.uint16)
                    starts = np.repeat(rows, TIMES_DRAWN.take(draws))
                    place = np.zeros(len(starts), np.intp)
                    for split in splits:
                        place = step_down(codes, starts, place, split, tree)
                    first = place * CODES
                    for counts, features in zip(sums[tree], tried[tree], strict=True):
                        counts += np.bincount(first + codes.take(starts + features.take(place)), minlength=size)
            for tree, counts in sums.items():
                yield pa.RecordBatch.from_pydict({"tree": pa.array([tree], pa.int32()), "counts": [counts.tobytes()]})

        def choose(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
            counts = sum(np.frombuffer(part, np.int32).astype(np.int64) for part in parts["counts"])
            chosen = best_splits(counts.reshape(tries, 2 ** level, BINS, 2), features_to_try(seed, int(key[0]), level, width))
            return chosen.assign(tree=key[0])

        counted = blocks.mapInArrow(count, "tree int, counts binary")
        columns = "tree int, place int, feature int, cut int, left0 bigint, left1 bigint, right0 bigint, right1 bigint"
        return counted.groupBy("tree").applyInPandas(choose, columns).toArrow().to_pandas()

    at_once = max(1, COUNTERS // (tries * size))
    turns = [grow(range(first, min(first + at_once, folds * num_trees))) for first in range(0, folds * num_trees, at_once)]
    return pd.concat(turns).sort_values(["tree", "place"])


def leaf_shares(labels: list[np.ndarray], splits: list[Split], depth: int) -> np.ndarray:
    """By tree and place at ``depth``: the share of label 1 in the leaf that holds the place.

    Leaves side by side that predict the same label are one leaf.
    """
    says = [counts[..., 1] > counts[..., 0] for counts in labels]
    shares = [counts[..., 1] / np.maximum(counts.sum(axis=-1), 1) for counts in labels]
    leaf = [np.ones_like(says[depth])]
    for level in range(depth - 1, -1, -1):
        below, said = leaf[0], says[level + 1]
        alike = below[:, ::2] & below[:, 1::2] & (said[:, ::2] == said[:, 1::2])
        leaf.insert(0, alike | (splits[level][1] == NO_SPLIT))
    found, settled = shares[0], leaf[0]
    for level in range(1, depth + 1):
        settled = settled.repeat(2, axis=1)
        found = np.where(settled, found.repeat(2, axis=1), shares[level])
        settled = settled | leaf[level]
    return found


def fold_accuracies(train: DataFrame, depths: Sequence[int], num_trees: int, seed: int, folds: int = 3) -> dict[int, list[float]]:
    """For each depth, the accuracy on every fold of a forest trained on the other folds.

    ``train`` has ``id``, ``label``, the vector ``features`` and ``fold``. The trees have Gini splits on 32 bins,
    bootstrap samples and a random set of features for each split, as many as the square root of their number.
    """
    blocks, width = binned_blocks(train, folds)
    blocks = blocks.persist()
    try:
        splits: list[Split] = []
        labels: list[np.ndarray] = []
        for level in range(max(1, *depths)):
            grown = grow_level(blocks, splits, width, folds, num_trees, seed)
            shape = (folds * num_trees, 2 ** level)
            feature, cut = (grown[c].to_numpy().reshape(shape) for c in ("feature", "cut"))
            sides = grown[["left0", "left1", "right0", "right1"]].to_numpy().reshape(*shape, 2, 2)
            if level:
                # Below a place without a split nothing is split either.
                closed = (splits[-1][1] == NO_SPLIT).repeat(2, axis=1)
                cut = np.where(closed, NO_SPLIT, cut)
                sides = np.where(closed[..., None, None], np.stack([labels[-1], np.zeros_like(labels[-1])], axis=2), sides)
            else:
                labels.append(sides.sum(axis=2))
            splits.append((feature.astype(np.intp), cut.astype(np.uint8)))
            labels.append(sides.reshape(shape[0], -1, 2))
        shares = {depth: leaf_shares(labels, splits, depth) for depth in depths}

        def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for _, codes, fold in read_blocks(batches):
                for held_out in range(folds):
                    starts = np.flatnonzero(fold == held_out) * width
                    votes = {depth: np.zeros(len(starts)) for depth in depths}
                    for tree in range(held_out * num_trees, (held_out + 1) * num_trees):
                        place = np.zeros(len(starts), np.intp)
                        for level in range(max(depths) + 1):
                            if level in votes:
                                votes[level] += shares[level][tree].take(place)
                            if level < max(depths):
                                place = step_down(codes, starts, place, splits[level], tree)
                    label = codes.take(starts) % 2
                    yield pa.RecordBatch.from_pylist([
                        {"depth": depth, "fold": held_out, "right": int(((sums > num_trees / 2) == label).sum()), "rows": len(starts)}
                        for depth, sums in votes.items()])

        scored = blocks.mapInArrow(score, "depth bigint, fold bigint, right bigint, rows bigint")
        found = {(r["depth"], r["fold"]): (r["right"], r["rows"])
                 for r in scored.groupBy("depth", "fold").agg(F.sum("right").alias("right"), F.sum("rows").alias("rows")).collect()}
    finally:
        blocks.unpersist()
    return {depth: [found[depth, fold][0] / found[depth, fold][1] for fold in range(folds)] for depth in depths}

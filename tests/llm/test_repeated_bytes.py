"""Removal of repeated byte passages against a plain search over all windows."""

import numpy as np
import pytest

from linkspark.llm import repeated_bytes
from linkspark.llm.repeated_bytes import LEAST, remove_repeated_bytes, split_suffixes, suffix_array


def plain_removal(docs):
    """Kept bytes of every document, given in order, with a set of all windows seen so far."""
    seen, out = set(), []
    for doc, text in docs:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - LEAST + 1):
            window = data[i:i + LEAST]
            if window in seen:
                gone[i:i + LEAST] = True
            seen.add(window)
        spans = np.flatnonzero(np.diff(np.concatenate([[0], gone, [0]]))).reshape(-1, 2).tolist()
        out.append((doc, [tuple(s) for s in spans], bytes(np.frombuffer(data, np.uint8)[~gone])))
    return out


def test_common_prefixes():
    rng = np.random.default_rng(3)
    for least in (9, 12, 40):
        data = np.append(rng.integers(0, 3, 400), 254).astype(np.uint8)
        data[200:260] = data[100:160]
        order, seeds = suffix_array(data)
        suffixes = [data[i:].tobytes() for i in order]
        assert suffixes == sorted(suffixes)
        want = [True] + [a[:least] != b[:least] for a, b in zip(suffixes, suffixes[1:])]
        assert split_suffixes(data, order, seeds, least).tolist() == want


@pytest.fixture
def texts():
    """Made-up texts with shared passages, copies, near copies and periodic stretches."""
    rng = np.random.default_rng(8)
    alphabet = np.array(list("abcdefgh éß漢 "))

    def words(n):
        return "".join(rng.choice(alphabet, n))

    passage, base = words(300), words(900)
    docs = [words(rng.integers(0, 700)) for _ in range(60)]
    docs += [words(rng.integers(0, 50)) + passage[rng.integers(0, 60):rng.integers(200, 300)] + words(rng.integers(0, 50)) for _ in range(60)]
    docs += [base[:k] + "#" + base[k + 1:] for k in rng.integers(0, 900, 20)] + [base] * 15
    docs += ["ab" * 51, "ab" * 50, "ab" * 49 + "a", "x" * 5000, "x" * 101, "x" * 99, "y" * 100, "y" * 100, "", None, "\0" * 150, "é" * 80]
    docs.append(docs[3] + docs[4] + docs[3])
    return [(int(i), docs[j]) for i, j in enumerate(rng.permutation(len(docs)))]


@pytest.mark.parametrize("chunk, frequent", [(4_000_000, 20_000), (3_000, 20_000), (3_000, 5)])
def test_equals_plain_removal(spark, texts, monkeypatch, chunk, frequent):
    monkeypatch.setattr(repeated_bytes, "CHUNK_BYTES", chunk)
    monkeypatch.setattr(repeated_bytes, "FREQUENT", frequent)
    table = spark.createDataFrame([(t, i, 1) for i, t in texts], "text string, doc_id long, chunk int").repartition(3)
    got = remove_repeated_bytes(table).orderBy("doc_id").collect()
    assert [(r[0], [tuple(s) for s in r[1]], bytes(r[2])) for r in got] == plain_removal(texts)


def test_odd_tables(spark):
    schema = "doc_id long, text string"
    assert remove_repeated_bytes(spark.createDataFrame([], schema)).collect() == []
    rows = [(None, "q" * 20 + "r" * 90), (5, "q" * 20 + "r" * 90), (5, "q" * 20 + "r" * 90), (6, None)]
    got = remove_repeated_bytes(spark.createDataFrame(rows, schema)).collect()
    assert sorted((str(r[0]), len(r[2])) for r in got) == [("5", 0), ("5", 0), ("6", 0), ("None", 110)]

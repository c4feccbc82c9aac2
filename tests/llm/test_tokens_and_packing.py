"""Token ids, packing and token files against the tokenizer itself."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from linkspark.llm import packing, token_files
from linkspark.llm.tokens import WordIds, read_vocabulary

TEXTS = [None, "", "a.", " \n ", "x .́ é", "ﬁ İstanbul ΣΑΣ ς", "ÀÉ,", "\x85a\xa0b c\x1cd\te", "it's THE'S don't,. a×b÷c 12é3,,.x²y",
         "<|startoftext|> a", "日本 語 ٣٤", "µ ªº ½ É", "word " * 9000, "Thonre was is anly hend.\n" * 40, "Thonre was is anly hend.\n" * 40]


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


@pytest.fixture(scope="module")
def expected(vocabulary) -> list[list[int]]:
    plain = Tokenizer.from_str(vocabulary)
    return [[*plain.encode(t or "", add_special_tokens=False).ids, 2] for t in TEXTS]


def crc(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_remembered_words_give_the_tokenizers_ids(vocabulary, expected):
    words = WordIds(vocabulary, remembered=5)
    for texts in ([t or "" for t in TEXTS], [t for t in TEXTS if t and "<" not in t], [""], []):
        ids, bounds = words.encode(texts)
        got = [ids[a:b].tolist() + [2] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        assert got == [expected[TEXTS.index(t or None if t == "" else t)] if t else [2] for t in texts]


def test_pieces_fill_sequences_without_gaps_and_cover_every_id(spark, vocabulary, expected):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS)], "doc_id int, text string, length string")
    rows = packing.pack(packing.token_pieces(docs, vocabulary, 2)).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for i, ids in enumerate(expected):
        at = 0
        for r in sorted(by_doc[i], key=lambda r: r.start):
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids), crc(ids[at:at + r.length]))
            at += r.length
        assert at == len(ids)
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= packing.SEQUENCE
    assert packing.pack(packing.token_pieces(docs.limit(0), vocabulary, 2)).count() == 0


@settings(max_examples=60, deadline=None)
@given(st.dictionaries(st.integers(1, 64), st.integers(1, 40), max_size=20))
def test_patterns_use_every_piece_once(counts):
    used = defaultdict(int)
    for pattern, number in packing.pack_histogram(counts, 64):
        assert sum(pattern) <= 64 and number > 0
        for length in pattern:
            used[length] += number
    assert dict(used) == counts


@given(st.lists(st.integers(0, 2**32 - 1)))
def test_byte_coding_round_trip(values):
    array = np.array(values, np.uint32)
    assert token_files.decode_values(*token_files.encode_values(array), len(values)).tolist() == values


@pytest.mark.parametrize("block", [3, 500_000])
def test_files_give_back_ids_in_document_order(spark, vocabulary, expected, tmp_path, monkeypatch, block):
    monkeypatch.setattr(token_files, "BLOCK_IDS", block)
    docs = spark.createDataFrame([(len(TEXTS) - i, t, 0) for i, t in enumerate(TEXTS)], "doc_id int, text string, start int").repartition(3)
    token_files.write_token_files(docs, f"{tmp_path}/t", vocabulary, 2)
    rows = token_files.read_token_files(spark.newSession(), f"{tmp_path}/t").collect()
    at, want = 0, {}
    for i in reversed(range(len(TEXTS))):
        want[len(TEXTS) - i] = (at, len(expected[i]), crc(expected[i]))
        at += len(expected[i])
    assert {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in rows} == want
    token_files.write_token_files(docs.limit(0), f"{tmp_path}/e", vocabulary, 2)
    assert token_files.read_token_files(spark, f"{tmp_path}/e").count() == 0


@pytest.mark.parametrize("counts, most", [
    ({1000: 1000}, 250), ({1: 30_000}, 8), ({300: 30_000, **{n: 7 for n in range(20, 4096)}}, None), ({4096: 5, 2049: 3, 2047: 3}, 8)])
def test_common_lengths_share_sequences(counts, most):
    patterns = packing.pack_histogram(counts)
    placed = defaultdict(int)
    for pattern, number in patterns:
        assert sum(pattern) <= 4096
        for length in pattern:
            placed[length] += number
    assert dict(placed) == counts
    tokens = sum(length * n for length, n in counts.items())
    assert sum(n for _, n in patterns) <= (most or 1.02 * tokens / 4096)

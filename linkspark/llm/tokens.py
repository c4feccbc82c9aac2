"""Fast token ids for a vocabulary that never joins characters across white space."""

from __future__ import annotations

import functools
import json
import re

import numpy as np
from tokenizers import Tokenizer

from linkspark.llm.words import hash_spans, join_bytes

#: Words whose ids one task remembers, in each of two generations.
REMEMBERED = 400_000
# Letters of ASCII and Latin-1, which lower() and the byte table below treat one by one.
_PLAIN = re.compile(r"[A-Za-zÀ-ÖØ-öø-ÿ]+")

# What a byte may be part of: a chunk's end, a letter, a digit, a sign, or something that only the
# tokenizer itself can judge (apostrophes and rare white space).
_LETTER, _DIGIT, _SIGN, _ODD = 1, 2, 3, 4
_BYTE_KINDS = np.full(256, _SIGN, np.uint8)
_BYTE_KINDS[[10, 32]] = 0
_BYTE_KINDS[[*range(10), *range(11, 32), 39, 127]] = _ODD
_BYTE_KINDS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = _LETTER
_BYTE_KINDS[48:58] = _DIGIT


def _byte_letters() -> dict[int, str]:
    """The letters for which byte-level vocabularies write the UTF-8 bytes: printable bytes stand
    for themselves, the others follow from code point 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(rest)}


class WordIds(dict):
    """Maps a chunk of text without spaces and line feeds to its ids as little-endian 32-bit bytes.

    Ids of a whole text are those of its chunks in order, if the vocabulary splits at white
    space first and drops it, which the constructor checks. Frequent words are thus
    encoded once per task. Two generations of at most ``remembered`` words bound the memory.
    """

    def __init__(self, vocabulary: str, remembered: int = REMEMBERED):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.merges = self.tokenizer.model
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.remembered, self.older = remembered, {}
        rules = json.loads(vocabulary)
        self.special = [t["content"] for t in rules.get("added_tokens", [])]
        self.splits = self._ids("a b\nc") == self._ids("a") + self._ids("b") + self._ids("c")
        table = _byte_letters()
        self.letters = {i: "".join(table[b] for b in chr(i).encode()) for i in range(256)}
        self.plain = self.splits and all(
            self._fast(w) == self._ids(w) for w in ("the", "Éan", "straße", "ÑOÑO", "internationalization"))
        self.plain = self.plain and self._ids("Éa,.12b%") == b"".join(map(self._ids, ("éa", ",.", "1", "2", "b", "%")))

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _fast(self, word: str) -> bytes:
        """Ids of one run of plain letters straight from the vocabulary's merge rules."""
        found = self.merges.tokenize(word.lower().translate(self.letters))
        return np.array([t.id for t in found], "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            ids = self._fast(word) if self.plain and _PLAIN.fullmatch(word) else self._ids(word)
        if len(self) >= self.remembered:
            self.older = dict(self)
            self.clear()
        self[word] = ids
        return ids

    def _spans(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The text in lower case where that is safe, and begin and end of its chunks.

        Chunks end at spaces and line feeds. Those of plain letters, digits and signs are cut
        further, as the vocabulary does, into runs of letters, single digits and runs of signs."""
        kind = _BYTE_KINDS[data]
        open_ = kind > 0
        first = open_[1:] & ~open_[:-1]
        if self.plain:
            after = np.concatenate([[0], data[:-1]])
            accent = (after == 0xC3) & (data != 0x97) & (data != 0xB7)  # À to ÿ but for two signs
            odd = (kind == _ODD) | ((data >= 0x80) & (data != 0xC3) & ~accent)
            number = np.concatenate([[0], np.cumsum(first)])
            simple = (np.bincount(number, odd & open_) == 0)[number]
            low = data + 32 * (simple & (((data >= 65) & (data <= 90)) | (accent & (data >= 0x80) & (data <= 0x9E)))).astype(np.uint8)
            first = first | (open_[1:] & simple[1:] & ((kind[1:] != kind[:-1]) | (kind[1:] == _DIGIT)))
            data = low
        begins = np.flatnonzero(first) + 1
        closes = np.flatnonzero(open_[:-1] & (~open_[1:] | first)) + 1
        return data, begins, closes

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all whole texts one after another, and the bounds between the texts.

        Equal chunks are gathered by their hashes first, so each is looked up once per call."""
        if not self.splits or any(s in t for t in texts for s in self.special):
            each = [np.frombuffer(self._ids(t), "<u4") for t in texts]
            return np.concatenate(each or [np.empty(0, "<u4")]), np.cumsum([0, *map(len, each)])
        joined, limits = join_bytes(texts)
        data, begins, ends = self._spans(np.frombuffer(joined, np.uint8))
        joined, hashes = data.tobytes(), hash_spans(data, begins, ends)
        _, sample, which = np.unique(hashes, return_index=True, return_inverse=True)
        known = [self[joined[a:b].decode("utf-8", "surrogatepass")]
                 for a, b in zip(begins[sample].tolist(), ends[sample].tolist(), strict=True)]
        ids = np.frombuffer(b"".join(known), "<u4")
        counts = np.fromiter(map(len, known), np.int64, len(known)) // 4
        firsts = (np.cumsum(counts) - counts)[which]
        counts = counts[which]
        after = np.concatenate([[0], np.cumsum(counts)])
        taken = np.arange(after[-1]) + np.repeat(firsts - after[:-1], counts)
        return ids[taken], after[np.searchsorted(begins, limits)]


@functools.lru_cache(maxsize=1)
def word_ids(vocabulary: str) -> WordIds:
    """The word table of this process, kept from task to task."""
    return WordIds(vocabulary)


def read_vocabulary(path: str) -> str:
    """The text of a vocabulary file, read where the job is planned and sent along with it."""
    with open(path, encoding="utf-8") as file:
        return file.read()

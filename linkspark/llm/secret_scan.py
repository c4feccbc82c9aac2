"""Leaked credentials in texts, told from ordinary words by character Markov models.

Two first-order Markov models over characters are trained from labelled samples: strings
drawn at random from the alphabets that keys and tokens use, and ordinary identifiers and words
of the corpus. A long token whose log-likelihood ratio per character favours the random
model is reported, beside the credentials whose written format alone gives them away.
"""

from __future__ import annotations

import bisect
import re

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkspark.llm.spans import SPANS, span_array
from linkspark.llm.texts import hash_sample, map_texts

KINDS = ("assign", "access", "hex", "random")

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")
_TOKEN = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
ALPHABETS = ("0123456789abcdef",
             "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
             "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
             "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-")


def transition_logs(strings: list[str], backing: float = 5.0) -> np.ndarray:
    """Log-probabilities of the next character given the last one, as a 128 x 128 matrix.

    A character's frequency anywhere stands in, with the weight of ``backing`` observations,
    for transitions that the sample rarely or never shows."""
    counts, single = np.zeros((128, 128)), np.full(128, 0.1)
    for s in strings:
        codes = np.frombuffer(s.encode("ascii"), np.uint8)
        np.add.at(counts, (codes[:-1], codes[1:]), 1)
        np.add.at(single, codes, 1)
    counts += backing * single / single.sum()
    return np.log(counts / counts.sum(axis=1, keepdims=True))


def random_strings(count: int = 20_000, seed: int = 7) -> list[str]:
    """The positive training sample: random strings over the alphabets of real keys."""
    rng = np.random.default_rng(seed)
    return ["".join(rng.choice(list(ALPHABETS[i % len(ALPHABETS)]), 32)) for i in range(count)]


def numbered_names(words: list[str], seed: int = 11) -> list[str]:
    """Ordinary identifiers with digits, one per pair of neighbouring words: dated and numbered names,
    versions and paths."""
    rng = np.random.default_rng(seed)
    low, high = np.array([[1980, 2040], [1, 13], [1, 32], [0, 30], [0, 100_000]]).T
    out = []
    for i, (a, b) in enumerate(zip(words, words[1:], strict=False)):
        year, month, day, version, number = rng.integers(low, high).tolist()
        number %= 10 ** (1 + i % 5)
        out.append((f"{year}-{month:02}-{day:02}-{a}-{b}", f"{a}_{b}_{year}{month:02}{day:02}", f"{a}-{b}-v{version}-{number % 10}",
                    f"{a}{number}/{b}{version}", f"/{year}/{month:02}/{a}-{b}-{number}", f"{a}_{version:02}_{b}_{number}")[i % 6])
    return out


def ordinary_words(df: DataFrame, text_col: str = "text", documents: int = 2_000,
                   words: int = 50_000) -> list[str]:
    """The negative training sample: up to ``words`` different words of about ``documents`` texts,
    chosen by a hash, and the identifiers that joining neighbours with ``_``, ``-``, camel case or numbers gives."""
    texts = df.select(F.col(text_col).cast("string").alias("text"))
    split = (hash_sample(texts, "text", documents)
             .select(F.explode(F.split("text", "[^A-Za-z]+")).alias("word")).where("length(word) > 1"))
    found = [r["word"] for r in split.distinct().orderBy(F.xxhash64("word")).limit(words).collect()]
    joined = [a + "_-"[i % 2] + b if i % 3 else a.lower() + b.capitalize()
              for i, (a, b) in enumerate(zip(found, found[1:], strict=False))]
    # Scraps of random tokens, which mix cases, would teach the model what follows a digit in a token.
    return found + joined + numbered_names([w for w in found if w[1:].islower() or w.isupper()])


def likelihood_ratio(token: str, ratios: np.ndarray) -> float:
    """Mean log-likelihood ratio per transition; above 0 the random model explains it better."""
    codes = np.frombuffer(token.encode("ascii"), np.uint8)
    return float(ratios[codes[:-1], codes[1:]].mean())


def _overlaps(spans: list[tuple[str, int, int, bool]], start: int, end: int) -> bool:
    """Whether one of ``spans``, which are in order and apart from each other, overlaps the range."""
    before = bisect.bisect_left(spans, end, key=lambda s: s[1])
    return before > 0 and spans[before - 1][2] > start


def scan(text: str, ratios: np.ndarray, threshold: float) -> list[tuple[str, int, int, bool]]:
    """All spans of one text by start, then kind. Tokens already reported by format are not
    reported a second time as random."""
    assigned, access, out = [], [], []
    if ":" in text or "=" in text:
        assigned = [("assign", *m.span(), True) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        access = [("access", *m.span(), True) for m in _ACCESS.finditer(text) if len(m[0]) >= 16]
    for m in _TOKEN.finditer(text):
        digits = [("hex", m.start() + h.start(), m.start() + h.end(), True) for h in _HEX.finditer(m[0])]
        out += digits
        if not digits and len(set(m[0])) >= 8 and likelihood_ratio(m[0], ratios) > threshold and not (
                _overlaps(assigned, *m.span()) or _overlaps(access, *m.span())):
            out.append(("random", *m.span(), False))
    return sorted(assigned + access + out, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def find_secrets(df: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 threshold: float = 1.0, documents: int = 2_000) -> DataFrame:
    """``(id_col, spans)``: the credentials in every row's whole text.

    ``basic`` spans have a telling format: a value assigned to a password, secret, token or
    key name (8 characters or more), an access key id, or 32 or more hexadecimal digits.
    The others are ``random``: tokens of at least 20 characters, 8 of them different, with a log-likelihood ratio
    above ``threshold``. The model of ordinary words is fitted on at most ``documents`` rows. A
    null or empty text has no spans; repeated rows give repeated results.
    """
    ratios = transition_logs(random_strings()) - transition_logs(ordinary_words(df, text_col, documents))

    def setup():
        return lambda texts: [span_array([scan(t, ratios, threshold) for t in texts])]

    return map_texts(df, id_col, text_col, [SPANS], setup)

"""Benchmark copies against a search of every window at every position."""

from __future__ import annotations

import random
import re

from linkspark.llm import decontamination as dc

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_copies(text: str | None, items: list[tuple[str, str]]) -> tuple[int, int, list[str]]:
    own, hit, found = words(text), set(), set()
    for name, item in items:
        w = words(item)
        n = min(13, len(w))
        for i in range(len(w) - n + 1 if n else 0):
            for j in range(len(own) - n + 1):
                if own[j:j + n] == w[i:i + n]:
                    hit.update(range(j, j + n))
                    found.add(name)
    return len(own), len(hit), sorted(found)


def plain_matches(own: list[str], items: list[tuple[str, str]]) -> list[tuple[int, int]]:
    """Ranges that equal a passage of 13 words or more, or a whole shorter item, and lie in no longer one."""
    found = set()
    for _, item in items:
        w = words(item)
        for i, j in ((i, j) for i in range(len(own)) for j in range(len(w))):
            n = 0
            while i + n < len(own) and j + n < len(w) and own[i + n] == w[j + n]:
                n += 1
            if n >= min(13, len(w)):
                found.add((i, i + n))
    return sorted((a, b) for a, b in found if not any(c <= a and b <= d and (a, b) != (c, d) for c, d in found))


def sample(rng: random.Random) -> tuple[list[tuple[int, str | None]], list[tuple[str, str]]]:
    vocabulary = ["a", "B", "b", "é", "Ü", "x1", "the", "_", "--"]
    def text(n):
        return "".join(rng.choice(vocabulary) + rng.choice([" ", "\n", ", ", " "]) for _ in range(n))
    items = [(str(i), text(n)) for i, n in enumerate([0, 1, 2, 5, 13, 14, 30, 40, 40])] + [("10", "only short")]
    docs = [None, "", "ONLY Short", "only", "short only", *(text(rng.randint(0, 60)) for _ in range(30))]
    for _ in range(40):
        w = rng.choice(items)[1].split(" ")
        a = rng.randint(0, len(w))
        docs.append(text(rng.randint(0, 20)) + " " + " ".join(w[a:a + rng.randint(5, 40)]) + " " + text(rng.randint(0, 9)))
    return list(enumerate(docs)), items


def test_copies_equal_a_search_of_every_window(spark):
    docs, items = sample(random.Random(5))
    table = spark.createDataFrame(docs, "doc_id int, text string")
    bench = spark.createDataFrame(items, "item_id string, text string")
    expected = {i: plain_copies(t, items) for i, t in docs}
    for pass_chars in (10_000, 60):  # one pass over the documents, and several
        rows = dc.mark_copies(table, bench, "found", pass_chars=pass_chars).collect()
        assert {r.doc_id: (r.found.n_words, r.found.n_hit, r.found["items"]) for r in rows} == expected
        for r in rows:
            assert sum(x.end - x.start for x in r.found.runs) == r.found.n_hit
            own = words(dict(docs)[r.doc_id])
            assert [(m.start, m.end) for m in r.found.matches] == plain_matches(own, items)
            for m in r.found.matches:
                assert words(dict(items)[m["item"]])[m.item_start:m.item_start + m.end - m.start] == own[m.start:m.end]


def test_removal_keeps_clean_rows_and_all_columns(spark):
    passage = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen"
    docs = spark.createDataFrame([(1, f"x {passage} y", "a"), (1, "clean", "b"), (None, None, None), (2, passage + " w" * 400, "c")],
                                 "doc_id int, text string, copies string")
    bench = spark.createDataFrame([("q", passage), (None, None), ("e", "")], "item_id string, text string")
    assert sorted(r.copies or "" for r in dc.remove_contaminated(docs, bench).collect()) == ["", "b", "c"]
    assert dc.remove_contaminated(docs, bench.limit(0)).count() == 4
    assert dc.remove_contaminated(docs.limit(0), bench).count() == 0


def test_one_word_repeated_for_ever_ends_soon(spark):
    docs = spark.createDataFrame([(1, "so " * 300_000), (1, "so " * 300_000)], "doc_id int, text string")
    bench = spark.createDataFrame([("a", "so " * 2000), ("b", "so " * 20)], "item_id string, text string")
    for row in dc.mark_copies(docs, bench, "found").collect():
        assert (row.found.n_hit, row.found["items"]) == (300_000, ["a", "b"])
        assert {m.end - m.start for m in row.found.matches} == {2000}

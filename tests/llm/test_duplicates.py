"""Repeated passages, fingerprints and near-duplicates against plain Python versions."""

from __future__ import annotations

import itertools
import random
import re

import pytest

from linkspark.llm import jaccard_join, line_dedup, winnowing
from linkspark.llm.jaccard_join import keep_one_per_group, near_duplicates


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())


def plain_lines(text: str) -> list[str]:
    """Lines by sentence and line feed; from 20 characters on also by the lengths of words."""
    text = "\n" + text
    starts = {m.start() for m in re.finditer(r"(?=[\r\n][^\S\r\n]*\S)|(?<=[.!?])(?=[^\S\r\n]+\S)", text)}
    chosen = {m.end() for m in re.finditer(r"(?<=\s)(\S{6}|\S{10,})(?=[^\S\r\n]+\S)|[、。！，？](?=[^\S\r\n]*\S)", text)}
    cuts = [0]
    for i in range(1, len(text)):
        size = len(text[cuts[-1]:i].lstrip())
        if size and i in starts or size >= 20 and i in chosen:
            cuts.append(i)
    return [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)], strict=True)]


def plain_cut(docs: list[tuple[int, str | None]], min_chars: int = line_dedup.MIN_CHARS) -> dict[int, str | None]:
    """Remove later windows of three lines one document at a time."""
    lines = {i: plain_lines(t) for i, t in docs if t is not None}
    norm = {i: [x.strip().lower() for x in own] for i, own in lines.items()}
    first: dict[tuple, tuple[int, int]] = {}
    covered = {i: set() for i in lines}
    for i in sorted(lines):
        for at in range(len(lines[i]) - 2):
            doc, start = first.setdefault(tuple(norm[i][at:at + 3]), (i, at))
            if doc != i or at >= start + 3:
                covered[i] |= {at, at + 1, at + 2}
        for _, near in itertools.groupby(enumerate(sorted(covered[i])), lambda x: x[1] - x[0]):
            run = {k for _, k in near}
            if sum(len(lines[i][k]) for k in run) < min_chars:
                covered[i] -= run
    return {i: None if t is None else re.sub(r"^\s", "", "".join(x for k, x in enumerate(lines[i]) if k not in covered[i]))
            if covered[i] else t for i, t in docs}


@pytest.mark.parametrize("frequent", [2, line_dedup.FREQUENT_COUNT])
def test_later_passages_go_and_everything_else_stays(spark, monkeypatch, frequent):
    monkeypatch.setattr(line_dedup, "FREQUENT_COUNT", frequent)
    rng = random.Random(2)
    sentences = [" ".join(rng.choices(["alpha", "beta", "gamma", "delta", "é"], k=rng.randint(1, 6))).capitalize() + "." for _ in range(12)]
    docs = [(i, "".join(rng.choice(sentences) + rng.choice([" ", "\n", "\n\n"]) for _ in range(rng.randint(0, 30)))) for i in range(60)]
    docs += [(60, None), (61, ""), (62, "Same line here again.\n" * 50), (63, docs[5][1]), (64, " x\n\n y\n")]
    table = spark.createDataFrame([(i, t, "c") for i, t in docs], "doc_id int, text string, row_key string")
    rows = line_dedup.remove_repeated_lines(table.repartition(5)).collect()
    assert {r.doc_id: r.text for r in rows} == plain_cut(docs)
    assert {r.row_key for r in rows} == {"c"} and len(rows) == len(docs)
    short = line_dedup.remove_repeated_lines(table, min_chars=0).collect()
    assert {r.doc_id: r.text for r in short} == plain_cut(docs, 0) != plain_cut(docs)
    copies = table.unionAll(table).unionAll(table).repartition(7)
    assert {(r.doc_id, r.text) for r in line_dedup.remove_repeated_lines(copies).collect()} == set(plain_cut(docs).items())
    assert line_dedup.remove_repeated_lines(table.limit(0)).count() == 0
    odd = spark.createDataFrame([(None, docs[0][1]), (1, docs[0][1]), (1, docs[0][1])], "doc_id int, text string")
    assert line_dedup.remove_repeated_lines(odd).count() == 3


def test_passages_inside_long_sentences_go(spark):
    rng = random.Random(9)
    def words(n):
        return " ".join("".join(rng.choices("abcdefg", k=rng.choice([2, 3, 4, 5, 6, 7, 9, 11]))) for _ in range(n))
    passages = [words(50) for _ in range(40)]
    docs = [(i, f"{words(rng.randint(5, 30))} {passages[i % 40]} {words(rng.randint(5, 30))}") for i in range(80)]
    rows = line_dedup.remove_repeated_lines(spark.createDataFrame(docs, "doc_id int, text string")).collect()
    found = {r.doc_id: r.text for r in rows}
    assert found == plain_cut(docs) and all(found[i] == docs[i][1] for i in range(40))
    assert sum(len(found[i]) < len(docs[i][1]) - 60 for i in range(40, 80)) >= 36


def test_lists_of_short_lines_go_and_short_phrases_stay(spark):
    menu = "\n".join(f"item {i}" for i in range(100))
    docs = [(1, f"First page.\n{menu}"), (2, f"Second page.\n{menu}\nEnd of it"), (3, "Yes.\nNo.\nOh.\nOne"), (4, "Yes.\nNo.\nOh.\nTwo")]
    rows = line_dedup.remove_repeated_lines(spark.createDataFrame(docs, "doc_id int, text string")).collect()
    assert {r.doc_id: r.text for r in rows} == dict(docs) | {2: "Second page.\nEnd of it"}


def test_white_space_around_lines_does_not_matter(spark):
    code = ["for row in table", "if row is new", "add it", "otherwise", "count the row once more", "return all of the rows and their counts"]
    docs = [(1, "\n".join(code)), (2, "\n".join("    " + x for x in code)), (3, "\r\n".join(code)), (4, "\n\n".join(x + "\t" for x in code)),
            (5, "\r\n\r\n".join(code) + "\r\n"), (6, "\n\u3000".join(code)), (7, "start\n  " + "\n  ".join(code))]
    rows = line_dedup.remove_repeated_lines(spark.createDataFrame(docs, "doc_id int, text string")).collect()
    assert {r.doc_id: r.text for r in rows} == {1: docs[0][1], 7: "start"} | dict.fromkeys(range(2, 7), "")


def plain_selection(grams: list[int], width: int) -> list[int]:
    """Positions chosen by sliding a window over the hashes, rightmost smallest first."""
    chosen = set()
    for start in range(max(1, len(grams) - width + 1) if grams else 0):
        window = range(start, min(start + width, len(grams)))
        chosen.add(max(window, key=lambda i: (-grams[i], i)))
    return sorted(chosen)


def test_fingerprints_follow_the_definition_and_find_shared_passages(spark):
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(50)]
    shared = " ".join(rng.choices(vocabulary, k=winnowing.GRAM + winnowing.WINDOW - 1))
    texts = ["", "one", "a b c d", "x " * 100, *(" ".join(rng.choices(vocabulary, k=rng.randint(1, 80))) + " " + shared + " "
                                                + " ".join(rng.choices(vocabulary, k=rng.randint(0, 80))) for _ in range(20))]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    rows = winnowing.add_selection(table, "text", "found").collect()
    hashed = {r.doc_id: [(winnowing._LAST_PLACE - (x & winnowing._LAST_PLACE), x >> 31) for x in r.found] for r in rows}
    assert hashed[0] == [] and len(hashed[1]) == len(hashed[2]) == 1
    common = set.intersection(*({h for _, h in hashed[i]} for i in range(4, len(texts))))
    assert common
    # One window per text gives every single hash; sliding over these must give the same choice.
    all_grams = spark.createDataFrame([(i, j, " ".join(w[j:j + winnowing.GRAM])) for i, t in enumerate(texts)
                                       for w in [t.split()] for j in range(len(w) - winnowing.GRAM + 1)], "doc_id int, at int, text string")
    grams: dict[int, dict[int, int]] = {}
    for r in winnowing.add_selection(all_grams, "text", "found").collect():
        grams.setdefault(r.doc_id, {})[r.at] = r.found[0] >> 31
    for i in range(3, len(texts)):
        own = [grams[i][j] for j in range(len(grams[i]))]
        assert hashed[i] == [(p, own[p]) for p in plain_selection(own, winnowing.WINDOW)]


def test_edited_texts_take_over_the_next_beginning(spark):
    texts = {3: "abcdefg", 5: "é😀", 9: None, 11: "x" * 101}
    table = spark.createDataFrame([(i, t, "e") for i, t in texts.items()], "doc_id int, text string, edited string")
    rows = {r.doc_id: r for r in winnowing.compare_with_edit(table).collect()}
    order = sorted(texts)
    for i, after in zip(order, order[1:] + order[:1], strict=True):
        own, following = texts[i] or "", texts[after] or ""
        half = len(own) // 2
        assert rows[i].edited == own[:len(own) - half] + following[:half]
    same = spark.createDataFrame([(1, "a b c d e f"), (2, "a b c d e f"), (None, None), (2, "a b c d e f")], "doc_id int, text string")
    assert sorted((r.doc_id or 0, r.near_next) for r in winnowing.compare_with_edit(same).collect()) == [(0, 0.0), (1, 1.0), (2, 0.0)]
    assert winnowing.compare_with_edit(table.limit(0)).count() == 0


def plain_groups(docs: list[tuple[int, str | None]], threshold: float = 0.8) -> dict[int, tuple[int, int, int]]:
    words = {i: tuple(plain_words(t)) for i, t in docs}
    sets = {w: {w[j:j + 5] for j in range(max(1, len(w) - 4))} if w else set() for w in words.values()}
    links = {w: [x for x in sets if x != w and w and x and len(sets[w] & sets[x]) >= threshold * len(sets[w] | sets[x])] for w in sets}
    out = {}
    for i, w in words.items():
        seen, todo = {w}, [w]
        while todo:
            fresh = [x for x in links[todo.pop()] if x not in seen]
            seen.update(fresh)
            todo += fresh
        out[i] = (min(j for j, x in words.items() if x in seen), sum(x == w for x in words.values()), len(links[w]))
    return out


def near_copies(rng: random.Random) -> list[tuple[int, str | None]]:
    vocabulary = [f"wort{i}" for i in range(300)]
    texts: list[str | None] = [None, "", "...", "a b", "A, b!", "a b c d e", "a b c d e f"]
    for _ in range(12):
        base = rng.choices(vocabulary, k=rng.randint(20, 200))
        for _ in range(rng.randint(1, 12)):
            copy = list(base)
            for _ in range(rng.randint(0, 6)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_groups_and_links_equal_comparing_all_pairs(spark, monkeypatch):
    docs = near_copies(random.Random(8))
    table = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id int, text string, content string")
    expected = plain_groups(docs)
    for block in (jaccard_join.BLOCK, 3):  # whole buckets, and buckets in many blocks
        monkeypatch.setattr(jaccard_join, "BLOCK", block)
        assert {r.doc_id: (r.group_id, r.copies, r.links) for r in near_duplicates(table).collect()} == expected
    kept = keep_one_per_group(table).collect()
    assert sorted(r.doc_id for r in kept) == sorted({g for g, _, _ in expected.values()})
    assert dict(docs) | {r.doc_id: r.text for r in kept} == dict(docs)


def test_near_duplicates_of_odd_tables(spark):
    rows = [(1, "same words here again now"), (1, "same words here again now"), (1, "quite another text"), (None, "quite another text"), (None, None)]
    table = spark.createDataFrame(rows, "doc_id int, text string")
    assert sorted((r.doc_id or 0, r.text or "") for r in keep_one_per_group(table).collect()) == [
        (0, ""), (1, "quite another text"), (1, "same words here again now")]
    assert near_duplicates(table).count() == 5
    assert near_duplicates(table.limit(0)).count() == 0


def test_texts_to_compare_come_once_per_content_not_per_id(spark):
    docs = spark.createDataFrame([(None, f"text number {i % 50}") for i in range(500)], "doc int, text string").repartition(3)
    keys = jaccard_join.content_keys(jaccard_join.words_of(["text number 7", "Text, number 8!"]))
    wanted = spark.createDataFrame([(k,) for k in keys], "content binary")
    assert sorted(r.text for r in jaccard_join.class_texts(docs, wanted).collect()) == ["text number 7", "text number 8"]


def test_pairs_below_the_fewest_matches_are_unlikely():
    least = jaccard_join.fewest_matches(0.8, 1e-4)
    assert least[8] < 0.8 * 8 and all(m <= 0.8 * n for n, m in enumerate(least))

"""Language and toxicity models: held-out accuracy on invented words, and odd rows."""

from __future__ import annotations

import random
import time

import numpy as np

from linkspark.llm import language_id, toxicity

SYLLABLES = {"aa": ["lor", "mik", "tes", "vun"], "bb": ["ché", "oui", "ran", "ßel"], "cc": ["zzi", "quo", "pta", "gna"]}


def invented(rng: random.Random, lang: str, words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(words))


def test_languages_of_unseen_texts_are_recognized(spark):
    rng = random.Random(1)
    rows = [(i, invented(rng, lang, rng.randint(4, 40)), lang) for i in range(300) for lang in SYLLABLES]
    table = spark.createDataFrame([*rows, (7, None, "aa"), (8, "text", None)], "doc_id int, text string, lang string")
    model = language_id.fit(table.where("doc_id < 200"))
    assert model[0] == sorted(SYLLABLES)
    unseen = spark.createDataFrame([(f"{lang}{i}", t) for i, t, lang in rows if i >= 200], "doc_id string, text string")
    found = language_id.predict_language(unseen, model).collect()
    assert np.mean([r.doc_id[:2] == r.lang_pred for r in found]) > 0.98
    odd = spark.createDataFrame([(1, None), (1, ""), (2, "12 + 3!"), (3, "LOR" * 200_000)], "doc_id int, text string")
    assert sorted((r.doc_id, r.lang_pred, round(r.score, 3)) for r in language_id.predict_language(odd, model).collect()) == [
        (1, "und", 0.0), (1, "und", 0.0), (2, "und", 0.0), (3, "aa", 1.0)]
    untaught = language_id.fit(table.limit(0))
    assert {r.lang_pred for r in language_id.predict_language(odd, untaught).collect()} == {"und"}


def test_learned_insults_mark_unseen_documents(spark):
    """The insulting words are made up for this test."""
    rng = random.Random(6)
    def text(toxic):
        words = invented(rng, "aa", 60).split()
        for _ in range(3 * toxic):
            words.insert(rng.randrange(60), "grumpf" + rng.choice(["el", "er", "ig"]))
        return " ".join(w + rng.choice(["", "", "."]) for w in words)
    rows = [(i, text(i % 5 == 0), int(i % 5 == 0)) for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id int, text string, toxic int")
    model = toxicity.fit(table.where("doc_id < 400"))
    assert all(s.startswith("grumpf") for s in model.insults) and model.insults
    unseen = table.where("doc_id >= 400").drop("toxic")
    assert all((r.score >= 0.3) == (r.doc_id % 5 == 0) for r in toxicity.score_toxicity(unseen, model).collect())
    assert all(r.doc_id % 5 for r in toxicity.remove_toxic(unseen, model).collect())
    odd = spark.createDataFrame([(1, None, 2.0), (1, "", 3.0), (None, "x" * 500_000, 4.0)], "doc_id int, text string, score double")
    assert toxicity.score_toxicity(odd, model).count() == 3
    assert sorted(r.score for r in toxicity.remove_toxic(odd, model).collect()) == [2.0, 3.0, 4.0]
    assert toxicity.score_toxicity(odd, toxicity.fit(table.limit(0))).count() == 3


def test_grammar_weighs_clauses_by_their_setting():
    """Sentences made up for this test."""
    words, machine = toxicity.lexicon({"fool$": 4.0}), toxicity.grammar()
    def weight(text):
        return sum(c[2] for c in toxicity.matched_clauses(text, words, machine))
    assert weight("the fool") == 4 and weight("You fool!") == 6
    assert weight("They said you fool") == 3 and weight("he is not a fool") == 3
    assert weight("I will hurt you") == 0 and weight("you I will hurt") == 6
    assert weight("foolish") == 0 and weight("") == 0
    assert weight("espèce d'fool") == 4 and weight("tu es l'fool") == 6 and weight("you don't fool") == 3


def test_clauses_take_linear_time_on_long_texts():
    """One clause per line and no other sign: a search for the missing signs must not run to the end each time."""
    words, machine = toxicity.lexicon({"idiot": 1.0}), toxicity.grammar()
    start = time.process_time()
    found = toxicity.matched_clauses("you idiot\n" * 100_000, words, machine)
    assert time.process_time() - start < 10 and len(found) == 100_000


def test_languages_are_learned_from_a_sample_of_a_huge_table(spark, monkeypatch):
    """Of 50 billion rows the sample takes a tiny share, but not none."""
    from pyspark.sql.classic.dataframe import DataFrame

    from linkspark.llm.texts import hash_sample

    rows = spark.range(5_000_000).withColumnRenamed("id", "text")
    monkeypatch.setattr(DataFrame, "count", lambda self: 50_000_000_000)
    sample = hash_sample(rows, "text", 20_000_000)
    monkeypatch.undo()
    assert 1500 < sample.count() < 2500

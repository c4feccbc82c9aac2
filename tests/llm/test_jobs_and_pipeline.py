"""The named corpus jobs and the pipeline on a small folder of documents that is made up here."""

from __future__ import annotations

import hashlib
import uuid
import zlib

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from linkspark.llm import jobs

PASSAGE = " ".join(f"passage{i}" for i in range(60))
ITEM = " ".join(f"question{i}" for i in range(20))
# Made-up insults, addresses and keys.
TOXIC = ["You are a stupid idiot number {}", "What an idiot, you pathetic moron {}", "Shut up you worthless idiot {}"]
CLEAN = ["The weather in town {} is mild today", "A recipe with rice for {} guests", "The train number {} leaves at noon"]


def own_words(i: int) -> str:
    return " ".join(f"own{i}x{j}" for j in range(40))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    root = str(tmp_path_factory.mktemp("corpus"))
    texts = {i: f"{(TOXIC if i % 4 == 0 else CLEAN)[i % 3].format(i)}. {own_words(i)}" for i in range(200)}
    texts |= {201: own_words(900), 202: own_words(900), 203: f"{own_words(3000)} {ITEM}", 204: None, 205: "",
              206: "Write to jo@example.org or 10.0.0.1, password = hunter2hunter2"}
    rows = [(i, "web", None if t is None else "en", None if t is None else len(t), t) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string").write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id long, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([("q1", ITEM), ("q2", None)], "item_id string, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def held_out(i: int) -> bool:
    return zlib.crc32(str(i).encode()) % 4 == 2


def test_benchmark_copies(spark, folder):
    rows = {r.doc_id: r for r in jobs.benchmark_copies(spark, folder).collect()}
    hit = rows[203]
    assert (hit.n_words, hit.n_hit, hit.n_items, hit.items_sha256, hit.contaminated) == (60, 20, 1, hashlib.sha256(b"q1").hexdigest(), True)
    assert {i for i, r in rows.items() if r.contaminated} == {203} and len(rows) == 206
    assert (rows[204].n_words, rows[204].items_sha256) == (0, hashlib.sha256(b"").hexdigest())


def test_personal_data_and_secrets(spark, folder):
    text = "Write to jo@example.org or 10.0.0.1, password = hunter2hunter2"
    def digest(*found):
        return hashlib.sha256(",".join(f"{k}:{text.index(v)}:{text.index(v) + len(v)}" for k, v in found).encode()).hexdigest()
    row = jobs.personal_data_spans(spark, folder).where("doc_id = 206").first()
    assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == (1, 1, 0, 0)
    assert row.base_sha256 == digest(("email", "jo@example.org"), ("ip", "10.0.0.1"))
    row = jobs.secret_spans(spark, folder).where("doc_id = 206").first()
    assert (row.n_assign, row.n_access, row.n_hex, row.base_sha256) == (1, 0, 0, digest(("assign", "password = hunter2hunter2")))


def test_scores_say_which_rows_were_held_out(spark, folder):
    toxic = {r.doc_id: r for r in jobs.document_toxicity(spark, folder).collect()}
    languages = {r.doc_id: r for r in jobs.document_languages(spark, folder).collect()}
    assert len(toxic) == len(languages) == 206
    for i, r in toxic.items():
        assert r.held_out == languages[i].held_out == held_out(i)
        assert 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3)
    unseen = [i for i in range(200) if held_out(i)]
    assert sum(toxic[i].predicted == (i % 4 == 0) for i in unseen) >= 0.9 * len(unseen)
    assert {i for i, r in languages.items() if r.lang_pred == "und"} == {204, 205}


def test_token_file_contents(spark, folder):
    tokenizer, at = Tokenizer.from_str(jobs.vocabulary()), 0
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    for r in sorted(jobs.token_file_contents(spark, folder).collect()):
        ids = [*tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 2]
        assert (r.start, r.n_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(b"".join(x.to_bytes(4, "little") for x in ids)))
        at += len(ids)


def test_a_stopped_pipeline_goes_on_after_its_last_stage(spark, folder, monkeypatch):
    name, ran = uuid.uuid4().hex, []
    def noted(stage_name, stage, fail):
        def apply(*args):
            ran.append(stage_name)
            if fail:
                raise RuntimeError("stopped for the test")
            return stage(*args)
        return stage_name, apply
    stages = corpus_pipeline.STAGES
    monkeypatch.setattr(corpus_pipeline, "STAGES", [noted(n, f, i == 2) for i, (n, f) in enumerate(stages)])
    with pytest.raises(RuntimeError, match="stopped for the test"):
        corpus_pipeline.run(spark, folder, name)
    monkeypatch.setattr(corpus_pipeline, "STAGES", [noted(n, f, False) for n, f in stages])
    kept = {r.doc_id for r in corpus_pipeline.run(spark, folder, name).select("doc_id").distinct().collect()}
    names = [n for n, _ in stages]
    assert ran == names[:3] + names[2:]
    assert 203 not in kept and len({201, 202} & kept) >= 1
    assert sum(i in kept for i in range(200) if i % 4) >= 145  # clean documents stay
    assert sum(i in kept for i in range(0, 200, 4)) <= 5

"""Toxicity scores from a weighted finite-state grammar over clauses.

Four small transducers read the classes of a clause's words. The first marks insults and
threats inside reported speech, the second those under a negation, the third those aimed at
somebody, and the last turns each marked word into a factor. Composed, they are one
machine whose factor multiplies the learned weight of the insult, so "you are a ..." counts
for more than "he never said she is a ...". The insults and their weights are learned from
labelled documents; so is the curve from a document's matched clauses to a probability.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from linkspark.llm.texts import add_text_column, free_name, hash_sample, in_list, map_texts
from linkspark.session import cut_lineage

# Function words of English, German, French and Spanish that set the scene of an insult.
TARGETS = frozenset("""you your yours he she they them him her
    du dich dir dein deine ihr euch er sie tu te toi vous votre ton il elle ils elles
    tú ti usted ustedes vosotros él ella ellos ellas""".split())
NEGATIONS = frozenset("""not no never none isn't aren't don't nicht kein keine nie niemals
    pas jamais aucun nunca jamás ningún""".split())
REPORTS = frozenset("""said says say wrote called reported quoted according sagte sagt schrieb laut
    dit disait écrit selon dijo dice escribió según""".split())
THREATS = frozenset("""kill murder hurt destroy stab töten umbringen verletzen zerstören tuer
    frapper détruire blesser matar golpear destruir herir""".split())

#: Fewest and most letters of a learned word stem.
STEM_LETTERS = (3, 10)

_CLAUSE_END = re.compile("[.!?;:\n]")
# An apostrophe parts words, as in "d'idiot", except inside the negations above.
_WORD = re.compile(rf"(?:{'|'.join(sorted(n for n in NEGATIONS if "'" in n))})(?![^\W\d_])|[^\W\d_]+")


@dataclass(frozen=True)
class Transducer:
    """Rewrites a stream of symbols. ``arcs`` maps (state, symbol) to (next state, output,
    factor); a symbol without an arc passes unchanged. State 0 is where a clause starts."""

    arcs: dict[tuple[int, str], tuple[int, str, float]]

    def step(self, state: int, symbol: str) -> tuple[int, str, float]:
        return self.arcs.get((state, symbol), (state, symbol, 1.0))

    def states(self) -> set[int]:
        return {0, *(s for s, _ in self.arcs), *(a[0] for a in self.arcs.values())}

    def symbols(self) -> set[str]:
        return {x for _, x in self.arcs} | {a[1] for a in self.arcs.values()}


def compose(first: Transducer, second: Transducer) -> Transducer:
    """The machine that feeds the output of ``first`` to ``second``; factors multiply."""
    wide = max(second.states()) + 1
    arcs = {}
    for a in first.states():
        for b in second.states():
            for symbol in first.symbols() | second.symbols():
                a2, middle, f1 = first.step(a, symbol)
                b2, out, f2 = second.step(b, middle)
                arcs[a * wide + b, symbol] = (a2 * wide + b2, out, f1 * f2)
    return Transducer(arcs)


def grammar() -> Transducer:
    """The composed machine for one clause over target, negation, report, insult and threat."""
    harm = ("insult", "threat")
    reported = Transducer({(0, "report"): (1, "report", 1.0),
                           **{(1, h): (1, h, 0.5) for h in harm}})
    negated = Transducer({(0, "negation"): (1, "negation", 1.0),
                          **{(1, h): (0, h, 0.5) for h in harm}})
    aimed = Transducer({(0, "target"): (1, "target", 1.0),
                        **{(1, h): (1, f"aimed {h}", 1.5) for h in harm}})
    scored = Transducer({(0, "threat"): (0, "word", 0.0), (0, "aimed threat"): (0, "hit", 1.0),
                         (0, "insult"): (0, "hit", 1.0), (0, "aimed insult"): (0, "hit", 1.0)})
    return compose(compose(compose(reported, negated), aimed), scored)


def symbol_of(word: str) -> str | None:
    """The class of a function word, or None."""
    for name, words in (("target", TARGETS), ("negation", NEGATIONS), ("report", REPORTS)):
        if word in words:
            return name
    return None


def prune_stems(odds: dict[str, float], min_odds: float) -> dict[str, float]:
    """The most general stems that lose nothing: a stem replaces the longer ones that begin with
    it if there are several and none has clearly higher odds, and otherwise gives way to them."""
    best: dict[str, dict[str, float]] = {}  # stem -> what is kept below and at it
    for stem in sorted(odds, key=lambda s: (-len(s), s)):
        below = best.pop(stem, {})
        keeps_all = len(below) != 1 and odds[stem] >= min_odds and odds[stem] >= max(below.values(), default=0.0) - 0.5
        kept = {stem: odds[stem]} if keeps_all else below
        best.setdefault(stem[:-1] if len(stem) > STEM_LETTERS[0] else "", {}).update(kept)
    return best.get("", {})


def learn_insults(labelled: DataFrame, max_stems: int = 50_000, min_documents: int = 5,
                  min_share: float = 0.005, min_odds: float = 3.0) -> dict[str, float]:
    """Stems typical of toxic documents, with their log-odds.

    ``labelled`` has text and toxic (0 or 1). A stem is the beginning of a word, of as many
    letters as ``STEM_LETTERS`` allows, or a whole word (``word$``). Stems in fewer than
    ``min_documents`` toxic documents, or in less than ``min_share`` of them, prove nothing
    and are left out. At most ``max_stems`` of the most frequent ones are looked at.
    """
    words = labelled.select("toxic", F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))).alias("word"))
    by_word = words.where("word != ''").groupBy("word").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
    marked = F.concat("word", F.lit("$"))
    stems = (by_word.select("bad", "good", F.explode(F.array_distinct(F.transform(
        F.sequence(F.lit(STEM_LETTERS[0]), F.greatest(F.lit(STEM_LETTERS[0]), F.least(F.lit(STEM_LETTERS[1]), F.length(marked)))),
        lambda n: F.substring(marked, F.lit(1), n)))).alias("stem"))
        .groupBy("stem").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")))
    total = labelled.agg(F.coalesce(F.sum("toxic"), F.lit(0)).alias("bad"), F.count("*").alias("n")).first()
    bad, good = total["bad"] + 1.0, total["n"] - total["bad"] + 1.0
    rows = (stems.where(F.col("bad") >= max(min_documents, min_share * bad))
            .orderBy(F.desc("bad"), "stem").limit(max_stems).collect())
    return prune_stems({r["stem"]: math.log((r["bad"] + 0.5) / bad) - math.log((r["good"] + 0.5) / good) for r in rows}, min_odds)


def lexicon(insults: dict[str, float]) -> ahocorasick.Automaton:
    """Finds the insult stems and threat words in lower-case text."""
    found = ahocorasick.Automaton()
    for word in THREATS:
        found.add_word(word, (len(word), True, "threat", 4.0))
    for stem, weight in insults.items():
        bare = stem.rstrip("$")
        found.add_word(bare, (len(bare), stem.endswith("$"), "insult", weight))
    found.make_automaton()
    return found


def matched_clauses(text: str, words: ahocorasick.Automaton, machine: Transducer) -> list[tuple[int, int, float]]:
    """``(start, end, weight)`` of every clause of ``text`` in which the grammar finds a hit.

    Only clauses around a word of the lexicon are read; no other clause can have a hit. Very
    long texts therefore cost one pass of the automaton.
    """
    low = text.lower()
    hits: dict[int, tuple[str, float]] = {}
    for last, (length, whole, kind, weight) in words.iter(low):
        start = last - length + 1
        if (start == 0 or not low[start - 1].isalpha()) and not (
                whole and last + 1 < len(low) and low[last + 1].isalpha()):
            hits[start] = max(hits.get(start, ("", 0.0)), (kind, weight), key=lambda h: h[1])
    out: list[tuple[int, int, float]] = []
    done = 0
    for at in sorted(hits):
        if at < done:
            continue
        start = max((m.end() for m in _CLAUSE_END.finditer(low, done, at)), default=done)
        end = _CLAUSE_END.search(low, at)
        done = end.start() if end else len(low)
        state, total = 0, 0.0
        for word in _WORD.finditer(low, start, done):
            kind, weight = hits.get(word.start(), (symbol_of(word[0]), 0.0))
            if kind:
                state, output, factor = machine.step(state, kind)
                total += weight * factor if output == "hit" else 0.0
        if total > 0:
            out.append((start, done, total))
    return out


def fit_curve(weights: np.ndarray, toxic: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Intercept and slope of a logistic regression of the label on a document's weight,
    by Newton steps with a small ridge that keeps separable data finite."""
    x = np.column_stack([np.ones(len(weights)), weights])
    beta = np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (toxic - p) - 0.1 * beta
        beta += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), slope)
    return float(beta[0]), float(beta[1])


@dataclass(frozen=True)
class ToxicityModel:
    """Insult stems with weights, and the curve from a document's weight to a probability."""

    insults: dict[str, float]
    intercept: float = -3.0
    slope: float = 1.0


def clause_weights(insults: dict[str, float], curve: tuple[float, float] | None = None) -> Callable[[], Callable[[list[str]], pa.Array]]:
    """Sets up a function from texts to log(1 + summed clause weights), or to its probability
    under ``curve``."""
    def setup():
        words, machine = lexicon(insults), grammar()

        def apply(texts: list[str]) -> pa.Array:
            x = [math.log1p(sum(c[2] for c in matched_clauses(t, words, machine))) for t in texts]
            if curve:
                x = [1 / (1 + math.exp(-max(-30.0, min(30.0, curve[0] + curve[1] * v)))) for v in x]
            return pa.array(x, pa.float64())

        return apply

    return setup


_SCORE = StructField("score", DoubleType())


def sample_labels(labels: DataFrame, id_col: str = "doc_id", label_col: str = "toxic", max_documents: int = 20_000) -> DataFrame:
    """``(id_col, label_col)`` of about ``max_documents`` labelled ids, chosen by a hash of the id.

    Each id has one row, so the sample is small enough to send to every task; an id with
    both labels counts as toxic. Null ids and labels are left out."""
    known = (labels.select(id_col, F.col(label_col).cast("int").alias(label_col)).dropna()
             .groupBy(id_col).agg(F.max(label_col).alias(label_col)))
    return hash_sample(known, id_col, max_documents)


def fit(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic",
        max_documents: int = 20_000) -> ToxicityModel:
    """Learn insults and the score curve from about ``max_documents`` labelled rows, chosen by a
    hash of their text. Rows with a null text or label are left out. Without both labels
    in the sample, no insult is learned and only built-in threats count."""
    rows = labelled.select(F.col(text_col).cast("string").alias("text"), F.col(label_col).cast("int").alias("toxic")).dropna()
    sample = cut_lineage(hash_sample(rows, "text", max_documents))
    insults = learn_insults(sample)
    scored = map_texts(sample, "toxic", "text", [_SCORE], in_list(clause_weights(insults))).toPandas()
    toxic = scored["toxic"].to_numpy(float)
    if len(set(toxic)) < 2:
        return ToxicityModel(insults)
    return ToxicityModel(insults, *fit_curve(scored["score"].to_numpy(), toxic))


def score_toxicity(df: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, score)``: how likely each whole text is toxic, from 0 to 1.

    A null or empty text gets the score of a text without matched clauses. Equal texts get
    equal scores; rows with repeated or null ids are kept one by one.
    """
    return map_texts(df, id_col, text_col, [_SCORE], in_list(clause_weights(model.insults, (model.intercept, model.slope))))


def remove_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, unchanged, whose text scores below ``threshold``."""
    score = free_name(docs, "toxicity_score")
    scored = add_text_column(docs, text_col, StructField(score, DoubleType()),
                             clause_weights(model.insults, (model.intercept, model.slope)))
    return scored.where(F.col(score) < threshold).drop(score)

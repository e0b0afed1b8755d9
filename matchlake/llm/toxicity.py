"""Toxicity scores from a weighted finite-state grammar of hostile clauses.

A lexicon turns words into symbols: insults and threats (with a weight), words
that address a target, negations and words of reported speech. Three
transducers, composed into one machine, then read the symbols clause by clause
and mark each insult or threat that follows such a cue. Every kind of marked
clause has its own weight in the score, so "you are a ..." counts for more than
the same word quoted or denied, and a word outside the grammar for nothing.

Insults are learned from labelled documents: word forms and word beginnings
that occur mostly in toxic texts. The clause weights are fitted to the same
documents, starting from the grammar's own.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.llm.storage import hashed_sample, read_table

# At most this many labelled documents are read to fit the lexicon and weights.
TRAINING_DOCUMENTS = 8000
REJECT_FROM = 0.3
PREFIXES = (4, 5, 6)

# Cue words in English, German, French and Spanish.
CUES = {
    "threat": "kill hurt destroy shoot stab burn töten umbringen tuer frapper matar golpear",
    "target": "you your you're yourself he she they him them du dich dein ihr tu toi vous usted ustedes eres",
    "negation": "not never no isn't aren't wasn't nicht nie kein keine pas jamais aucun nunca ningún ninguna",
    "report": "said says wrote writes quoted called claims sagte schrieb dit écrit dijo escribió",
}
CUE_OF = {word: kind for kind, words in CUES.items() for word in words.split()}
HARM = ("insult", "threat")
MARKS = ("target", "negation", "report")
CLAUSE_END = "end"
# What a marked clause counts for before fitting.
MARK_FACTOR = {"target": 1.5, "negation": 0.3, "report": 0.4}

Arcs = dict[tuple[int, str], tuple[int, str]]


def marking_transducer(cue: str, symbols: list[str]) -> Arcs:
    """Marks harmful symbols that follow ``cue`` in the same clause; passes everything else on."""
    arcs: Arcs = {}
    for symbol in symbols:
        harmful = symbol.split("+")[0] in HARM
        arcs[0, symbol] = (1 if symbol == cue else 0, symbol)
        arcs[1, symbol] = (0 if symbol == CLAUSE_END else 1, f"{symbol}+{cue}" if harmful else symbol)
    return arcs


def compose(first: Arcs, second: Arcs) -> Arcs:
    """One transducer that does what ``second`` does to the output of ``first``."""
    width = 1 + max(state for state, _ in second)
    out: Arcs = {}
    for (a, symbol), (a_next, between) in first.items():
        for b in range(width):
            b_next, written = second[b, between]
            out[a * width + b, symbol] = (a_next * width + b_next, written)
    return out


def clause_grammar() -> Arcs:
    """The composed machine over all symbols."""
    symbols = [*HARM, *MARKS, CLAUSE_END]
    machine = marking_transducer(MARKS[0], symbols)
    for cue in MARKS[1:]:
        machine = compose(machine, marking_transducer(cue, sorted({written for _, written in machine.values()})))
    return machine


GRAMMAR = clause_grammar()
CLAUSES = sorted({written for _, written in GRAMMAR.values() if written.split("+")[0] in HARM})
GRAMMAR_WEIGHTS = np.array([np.prod([MARK_FACTOR[m] for m in c.split("+")[1:]]) for c in CLAUSES])

_CORE = re.compile(r"^\W+|\W+$")


@dataclass
class ToxicityModel:
    """Lexicon of weighted insults (words, and beginnings ending in ``*``), clause weights and a bias."""

    insults: dict[str, float] = field(default_factory=dict)
    weights: np.ndarray = field(default_factory=lambda: GRAMMAR_WEIGHTS)
    bias: float = -4.0

    def symbols(self, raw: str) -> tuple[tuple[str, float], ...]:
        """What the lexicon reads in one blank-separated word."""
        word = _CORE.sub("", raw.lower())
        found = (CUE_OF[word], 3.0 if CUE_OF[word] == "threat" else 0.0) if word in CUE_OF else None
        weight = self.insults.get(word, 0.0)
        for n in PREFIXES:
            if len(word) >= n:
                weight = max(weight, self.insults.get(word[:n] + "*", 0.0))
        if weight:
            found = ("insult", weight)
        ends = raw[-1:] in ".,;:!?"
        return tuple(([found] if found else []) + ([(CLAUSE_END, 0.0)] if ends else []))


class Reader(dict):
    """Numbers the distinct symbol tuples of words; 0 for words without any. Bounded memory."""

    def __init__(self, model: ToxicityModel):
        self.model, self.kinds = model, {(): 0}

    def __missing__(self, word: str) -> int:
        symbols = self.model.symbols(word)
        number = self.kinds.setdefault(symbols, len(self.kinds))
        if len(self) < 400_000:
            self[word] = number
        return number

    def clauses(self, text: str | None) -> np.ndarray:
        """Total lexical weight of the text's matched clauses, by kind of clause."""
        totals = np.zeros(len(CLAUSES))
        numbers = set(read := list(map(self.__getitem__, (text or "").split())))
        listed = list(self.kinds)
        if not any(symbol in HARM for n in numbers for symbol, _ in listed[n]):
            return totals
        state = 0
        for number in read:
            if number:
                for symbol, weight in listed[number]:
                    state, written = GRAMMAR[state, symbol]
                    if symbol in HARM:
                        totals[CLAUSES.index(written)] += weight
        return totals


def _probability(totals: np.ndarray, weights: np.ndarray, bias: float) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(totals @ weights + bias, -30, 30)))


def learn_insults(texts: list[str], toxic: np.ndarray) -> dict[str, float]:
    """Words and word beginnings that occur mostly in toxic texts, weighted by their log-odds."""
    counts = (Counter(), Counter())
    for text, label in zip(texts, toxic):
        words = {_CORE.sub("", w) for w in text.lower().split()}
        terms = {w for w in words if len(w) >= 3} | {w[:n] + "*" for w in words for n in PREFIXES if len(w) >= n}
        counts[int(label)].update(terms)
    clean, bad = (toxic == 0).sum(), (toxic == 1).sum()
    learned = {}
    for term, n in counts[1].items():
        other = counts[0][term]
        odds = np.log((n + 0.5) / (bad + 1)) - np.log((other + 0.5) / (clean + 1))
        if n >= 5 and odds >= 3 and n >= 3 * other:
            learned[term] = float(min(odds, 6.0))
    return learned


def fit(texts: list[str | None], toxic: np.ndarray) -> ToxicityModel:
    """Learn the lexicon and the clause weights. Copies of a text count once; without toxic texts nothing is learned."""
    rows = dict(zip((t or "" for t in texts), toxic))
    texts, toxic = list(rows), np.array(list(rows.values()), int)
    if not toxic.any() or toxic.all():
        return ToxicityModel()
    model = ToxicityModel(learn_insults(texts, toxic))
    reader = Reader(model)
    totals = np.array([reader.clauses(t) for t in texts])
    weights, bias = GRAMMAR_WEIGHTS.copy(), -4.0
    for _ in range(400):
        error = _probability(totals, weights, bias) - toxic
        weights -= 0.05 * (totals.T @ error / len(texts) + 0.02 * (weights - GRAMMAR_WEIGHTS))
        bias -= 0.5 * error.mean()
    return ToxicityModel(model.insults, np.maximum(weights, 0.0), float(bias))


def held_out(doc_id: Column) -> Column:
    """Documents whose labels are kept for judging the scores."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Fit on at most ``limit`` labelled documents, chosen by a hash of their id, none of them held out."""
    usable = (
        labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    chosen = hashed_sample(usable, "doc_id", limit)
    known = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").groupBy("doc_id").agg(
        F.min("text").alias("text"), F.min("toxic").alias("toxic")
    )
    rows = known.orderBy("doc_id").toPandas()
    return fit(rows["text"].tolist(), rows["toxic"].to_numpy(dtype=int))


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Probability (0 to 1) that a text is toxic; that of a text without hostile clauses if null or empty."""

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        reader = Reader(model)
        for batch in batches:
            totals = np.array([reader.clauses(t) for t in batch]).reshape(len(batch), len(CLAUSES))
            yield pd.Series(_probability(totals, model.weights, model.bias))

    score.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(score, "double")(text)


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score below ``REJECT_FROM``; columns and repeated rows as given.

    Texts are read whole, however long. Null and empty ones stay, an empty table
    gives an empty result, and without labels every document stays.
    """
    scored = docs.withColumn("_toxicity_of_text", toxicity_score(F.col("text"), train(docs, labels)))
    return scored.where(F.col("_toxicity_of_text") < REJECT_FROM).drop("_toxicity_of_text")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all documents, scored by their text alone."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity_score(F.col("text"), train(docs, labels)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= REJECT_FROM).cast("int"))

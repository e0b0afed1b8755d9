"""Language identification with a linear-chain conditional random field over words.

Every word of a text gets a label, so a text that switches languages is read
piece by piece. A word's features are its character n-grams of two to four
bytes with the word's borders (which make them prefixes and suffixes at its
ends) and the word itself. Transition weights between labels are learned
too. Forward-backward gives each word's label probabilities; their mean over
the text names its language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.llm.storage import hashed_sample, read_table

# At most this many labelled documents are read to fit the model.
TRAINING_DOCUMENTS = 1500
UNKNOWN = "und"
BUCKETS = 1 << 17
EPOCHS = 12
SEQUENCE = 200
# Texts scored together, in characters.
CHUNK_BYTES = 4_000_000

# A-Z become lower case and all other ASCII but letters becomes a blank; bytes of other letters stay.
_FOLD = bytes(c if c >= 128 or 97 <= c <= 122 else c + 32 if 65 <= c <= 90 else 32 for c in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_FOLD).split()


def word_features(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of all words in a row, and where each word's features start. Bucket 0 stands for none."""
    text = np.frombuffer(b"".join(b"\x02" + w + b"\x03" for w in words) + b"\0\0\0", np.uint8).astype(np.uint64)
    sizes = np.array([len(w) + 2 for w in words])
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    n = int(sizes.sum())
    left = np.repeat(starts + sizes, sizes) - np.arange(n)
    found = np.zeros((n, 4), np.int64)
    h = text[:n] + np.uint64(1)
    whole = (text[:n] + np.uint64(7)) * (np.uint64(0x9E3779B97F4A7C15) ** (np.uint64(1) + (np.arange(n) - np.repeat(starts, sizes)).astype(np.uint64)))
    for k in range(1, 4):
        h = (h * np.uint64(0x100000001B3)) ^ (text[k : n + k] + np.uint64(1))
        mixed = (h * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(40)
        found[:, k - 1] = np.where(left > k, 1 + (mixed % np.uint64(BUCKETS - 1)).astype(np.int64), 0)
    lexical = np.add.reduceat(whole, starts) * np.uint64(0xC2B2AE3D27D4EB4F)
    found[starts, 3] = 1 + ((lexical >> np.uint64(40)) % np.uint64(BUCKETS - 1)).astype(np.int64)
    return found.reshape(-1), starts * 4


def forward_backward(scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label probabilities of every word, and expected transitions, over texts laid end to end.

    ``scores`` has a row of label scores per word. Texts of similar length
    advance together, one word a step.
    """
    labels = scores.shape[1]
    first = np.concatenate([[0], np.cumsum(lengths)[:-1]])
    order = np.argsort(-lengths, kind="stable")
    first, lengths = first[order], lengths[order]
    emit = np.exp(scores - scores.max(axis=1, keepdims=True)) + 1e-12
    move = np.exp(transitions - transitions.max())
    ahead = np.empty_like(emit)
    longest = int(lengths[0]) if len(lengths) else 0
    active = np.searchsorted(-lengths, -np.arange(longest), side="left")
    state = np.ones((len(lengths), labels))
    for t in range(longest):
        at = first[: active[t]] + t
        state = (state[: active[t]] @ move if t else state[: active[t]]) * emit[at]
        state /= state.sum(axis=1, keepdims=True)
        ahead[at] = state
    out = np.empty_like(emit)
    moved = np.zeros((labels, labels))
    behind = np.ones((len(lengths), labels))
    for t in range(longest - 1, -1, -1):
        at = first[: active[t]] + t
        here = behind[: active[t]]
        both = ahead[at] * here
        out[at] = both / both.sum(axis=1, keepdims=True)
        if t:
            weighted = emit[at] * here
            before = ahead[at - 1]
            total = ((before @ move) * weighted).sum(axis=1, keepdims=True)
            moved += move * (before.T @ (weighted / total))
            back = weighted @ move.T
            behind[: active[t]] = back / back.sum(axis=1, keepdims=True)
    return out, moved


@dataclass
class LanguageModel:
    labels: list[str]
    weights: np.ndarray
    transitions: np.ndarray


def fit(texts: list[str | None], langs: list[str], epochs: int = EPOCHS, seed: int = 3) -> LanguageModel:
    """Fit feature and transition weights by gradient ascent on the likelihood of the word labels.

    Texts are joined in random order and cut into sequences of ``SEQUENCE``
    words, so that the model sees words of one language follow another's.
    """
    labels = sorted(set(langs))
    rng = np.random.default_rng(seed)
    pairs = [(words, labels.index(lang)) for text, lang in zip(texts, langs) if (words := words_of(text))]
    model = LanguageModel(labels, np.zeros((BUCKETS, len(labels)), np.float32), np.zeros((len(labels), len(labels))))
    if len(labels) < 2 or not pairs:
        return model
    pairs = [pairs[i] for i in rng.permutation(len(pairs))]
    flat = [w for words, _ in pairs for w in words]
    gold = np.repeat([lang for _, lang in pairs], [len(words) for words, _ in pairs])
    lengths = np.diff(np.append(np.arange(0, len(flat), SEQUENCE), len(flat)))
    number = {w: i for i, w in enumerate(dict.fromkeys(flat))}
    word = np.fromiter(map(number.__getitem__, flat), np.int64, len(flat))
    features, starts = word_features(list(number))
    per_word = np.diff(np.append(starts, len(features)))
    inside = np.ones(len(gold), bool)
    inside[np.concatenate([[0], np.cumsum(lengths)[:-1]])] = False
    real = np.zeros_like(model.transitions)
    np.add.at(real, (gold[:-1][inside[1:]], gold[1:][inside[1:]]), 1)
    squares, moves = np.full(model.weights.shape, 1e-6), np.full(real.shape, 1e-6)
    for _ in range(epochs):
        model.weights[0] = 0
        known = np.add.reduceat(model.weights[features], starts, axis=0)
        chance, moved = forward_backward(known[word].astype(float), lengths, model.transitions)
        step = -chance
        step[np.arange(len(gold)), gold] += 1
        for k in range(len(labels)):
            by_word = np.bincount(word, step[:, k], len(number))
            slope = np.bincount(features, np.repeat(by_word, per_word), BUCKETS) / len(gold)
            squares[:, k] += slope**2
            model.weights[:, k] += 0.3 * slope / np.sqrt(squares[:, k] + 1e-10)
        slope = (real - moved) / len(gold)
        moves += slope**2
        model.transitions += 0.5 * slope / np.sqrt(moves)
    model.weights[0] = 0
    return model


class WordScores(dict):
    """Label scores of words as rows of one table, remembered up to a bounded number of words."""

    KEPT = 250_000

    def __init__(self, model: LanguageModel):
        self.model = model
        self.table = np.zeros((0, len(model.labels)), np.float32)

    def of(self, words: list[bytes]) -> np.ndarray:
        if len(self) > 2 * self.KEPT:
            # Keep the words met first, which are the frequent ones.
            kept = list(islice(self.items(), self.KEPT))
            self.clear()
            self.update(kept)
            self.table = self.table[: self.KEPT]
        if new := [w for w in dict.fromkeys(words) if w not in self]:
            features, starts = word_features(new)
            self.update(zip(new, range(len(self.table), len(self.table) + len(new))))
            self.table = np.concatenate([self.table, np.add.reduceat(self.model.weights[features], starts, axis=0)])
        return self.table[np.fromiter(map(self.__getitem__, words), np.int64, len(words))]


def label_words(model: LanguageModel, text: str) -> list[tuple[bytes, str, float]]:
    """The words of a text, each with its likeliest language and that language's probability."""
    if not (words := words_of(text)):
        return []
    chance, _ = forward_backward(WordScores(model).of(words).astype(float), np.array([len(words)]), model.transitions)
    return [(w, model.labels[int(np.argmax(p))], float(p.max())) for w, p in zip(words, chance)]


def _has_letter(text: str, words: list[bytes]) -> bool:
    return any(w[0] < 128 for w in words) or any(map(str.isalpha, text))


def predict(model: LanguageModel, texts: list[str | None], known: WordScores) -> list[tuple[str, float]]:
    """Language and its share of the words' label probabilities; ``und`` and 0 without a letter."""
    out: list[tuple[str, float]] = [(UNKNOWN, 0.0)] * len(texts)
    at, flat, lengths = [], [], []
    for i, text in enumerate(texts):
        words = words_of(text)
        if words and _has_letter(text, words):
            at.append(i)
            flat += words
            lengths.append(len(words))
    if at and model.labels:
        chance, _ = forward_backward(known.of(flat).astype(float), np.array(lengths), model.transitions)
        starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
        share = np.add.reduceat(chance, starts, axis=0) / np.array(lengths)[:, None]
        for i, p in zip(at, share):
            out[i] = (model.labels[int(np.argmax(p))], float(min(p.max(), 1.0)))
    return out


def _predict_all(model: LanguageModel, texts: pd.Series, known: WordScores) -> pd.DataFrame:
    """Predictions for a batch, made for texts of similar length at a time: they advance word by word together."""
    texts = texts.reset_index(drop=True)
    sizes = texts.str.len().fillna(0).sort_values(kind="stable")
    chunk = (sizes.cumsum() // CHUNK_BYTES).to_numpy()
    found = []
    for rows in np.split(sizes.index.to_numpy(), np.flatnonzero(np.diff(chunk)) + 1):
        found += predict(model, texts[rows].tolist(), known)
    return pd.DataFrame(found, columns=["lang", "score"], index=sizes.index).sort_index()


def identify_language(text: Column, model: LanguageModel) -> Column:
    """A struct of lang and score for a text column."""

    def label(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = WordScores(model)
        for batch in batches:
            yield _predict_all(model, batch, known)

    label.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    return F.pandas_udf(label, "lang string, score double")(text)


def held_out(doc_id: Column) -> Column:
    """Documents whose language is kept for judging the predictions."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(3)) == 1, F.lit(False))


def train(docs: DataFrame, limit: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Fit on at most ``limit`` documents with a language, chosen by a hash of their id, none of them held out."""
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    rows = hashed_sample(known.select("doc_id", "text", "lang"), "doc_id", limit).toPandas().sort_values(["doc_id", "text"])
    return fit(rows["text"].tolist(), rows["lang"].tolist())


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, from its text alone.

    Null texts and texts without a letter are ``und`` with score 0, as is every
    text when no document names a language. Texts are read whole, however long.
    Repeated rows are each labelled, and an empty table gives an empty result.
    """
    docs = read_table(spark, tables_dir, "documents")
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), identify_language(F.col("text"), train(docs)).alias("l"))
    return found.select("doc_id", "held_out", F.col("l.lang").alias("lang_pred"), F.col("l.score").alias("score"))

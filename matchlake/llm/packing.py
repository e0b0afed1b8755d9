"""Packing documents into training sequences with lexically related neighbours.

A document's token ids are first cut into full windows; what remains is packed
with other remainders. These are spread over the shards of a BM25 inverted
index by a sketch of their terms, so related pieces tend to meet. In a shard,
each unused piece in turn seeds a window and the index ranks the unused others
by their BM25 score for it. The best that fits is added until none does; the
best one left is then cut to fill the window, and its rest stays in the index.
So only the last window of a shard is short.

Terms are token ids. Their document frequencies are counted over all pieces;
that table is no larger than the vocabulary.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.llm.storage import read_table, stored

WINDOW = 2048
END_OF_DOCUMENT = 1
# The vocabulary's one special token; its id follows those of the merged bytes.
TEXT_END = "<|endoftext|>"
SHARD_PIECES = 512
# Words whose ids a worker remembers; frequent words come early, so later ones need no room.
KNOWN_WORDS = 500_000
# Characters of the texts whose words are looked up together; a longer text stands alone.
GROUP_CHARACTERS = 8_000_000
# Usual BM25 constants: term saturation and length normalisation.
K1, B = 1.2, 0.75
# How this vocabulary splits text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECE = "doc_id long, doc_tokens long, start long, ids binary, route long, route2 long"
PACKED = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class TokenIds(dict):
    """Token ids (32-bit, little-endian) of text parts that start at a word's space, remembered up to a bound."""

    _ODD_SPACE = re.compile(r" \s")

    def __init__(self, ranks: bytes):
        merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        special = {TEXT_END: len(merges)}
        self.encoding = tiktoken.Encoding("documents", pat_str=SPLIT_PATTERN, mergeable_ranks=merges, special_tokens=special)

    def __missing__(self, word: str) -> bytes:
        ids = self._encode(" " + word)
        if len(self) < KNOWN_WORDS:
            self[word] = ids
        return ids

    def _encode(self, text: str) -> bytes:
        # Looking for special tokens makes encoding slower, and few texts have one.
        ids = self.encoding.encode(text, allowed_special="all") if TEXT_END in text else self.encoding.encode_ordinary(text)
        return array("I", ids).tobytes()

    def of_each(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of many texts. Each distinct word is looked up once and its ids are copied from there.

        A space before a word always starts a token, so words can be encoded one by one, unless white space follows it.
        """
        whole = [self._ODD_SPACE.search(text) is not None or text.endswith(" ") for text in texts]
        split = pc.split_pattern(pa.array(["" if odd else text for text, odd in zip(texts, whole)], pa.string()), " ")
        words = split.flatten().dictionary_encode()
        known = list(map(self.__getitem__, words.dictionary.to_numpy(zero_copy_only=False)))
        # No space stands before a text's first word, so its ids are its own.
        known += [self._encode(text if odd else text.split(" ", 1)[0]) for text, odd in zip(texts, whole)]
        ends = np.cumsum([0, *map(len, known)]) // 4
        table = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(known), "<u4")))
        bounds, chosen = split.offsets.to_numpy(), words.indices.to_numpy().copy()
        chosen[bounds[:-1]] = len(words.dictionary) + np.arange(len(texts))
        found = table.take(pa.array(chosen))
        return np.split(found.flatten().to_numpy(), found.offsets.to_numpy()[bounds[1:-1]])


@lru_cache(maxsize=1)
def token_ids(ranks: bytes) -> TokenIds:
    """The encoder of a vocabulary, shared by all tasks of a worker."""
    return TokenIds(ranks)


def _grouped(batch: pd.DataFrame) -> Iterator[tuple[list, list[str]]]:
    """Ids and texts of a batch, in groups of bounded length."""
    docs, texts, held = [], [], 0
    for doc_id, text in zip(batch["doc_id"], batch["text"]):
        text = text or ""
        if texts and held + len(text) > GROUP_CHARACTERS:
            yield docs, texts
            docs, texts, held = [], [], 0
        docs.append(doc_id)
        texts.append(text)
        held += len(text)
    if texts:
        yield docs, texts


def _cut(batches: Iterator[pd.DataFrame], ranks: bytes, window: int) -> Iterator[pd.DataFrame]:
    """Full windows and the remainder of every document, with two sketch values of the remainder's terms."""
    tokens = token_ids(ranks)
    end = np.array([END_OF_DOCUMENT], "<u4")
    for docs, texts in (group for batch in batches for group in _grouped(batch)):
        rows = []
        for doc_id, ids in zip(docs, tokens.of_each(texts)):
            ids = np.concatenate([ids, end])
            for start in range(0, len(ids), window):
                piece = ids[start : start + window]
                low, second = 0, 0
                if len(piece) < window:
                    mixed = piece * np.uint32(2654435769)
                    low = int(mixed.min())
                    rest = mixed[mixed != low]
                    second = int(rest.min()) if len(rest) else low
                rows.append((doc_id, len(ids), start, piece.tobytes(), low, second))
        yield pd.DataFrame(rows, columns=["doc_id", "doc_tokens", "start", "ids", "route", "route2"]).astype({"doc_id": "Int64"})


def _term_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per task: in how many pieces each term occurs, and at term -1 and -2 the pieces and tokens."""
    counts, pieces, tokens = np.zeros(1, np.int64), 0, 0
    for batch in batches:
        terms = [np.unique(np.frombuffer(raw, "<u4")) for raw in batch["ids"]]
        if terms:
            counted = np.bincount(np.concatenate(terms), minlength=len(counts))
            counted[: len(counts)] += counts
            counts, pieces, tokens = counted, pieces + len(batch), tokens + sum(map(len, batch["ids"])) // 4
    terms = np.flatnonzero(counts)
    yield pd.DataFrame({"term": np.concatenate([[-1, -2], terms]), "n": np.concatenate([[pieces, tokens], counts[terms]])})


class Shard:
    """BM25 inverted index over the pieces of one shard."""

    def __init__(self, pieces: list[np.ndarray], rarity: np.ndarray, mean_length: float):
        n = len(pieces)
        lengths = np.array([len(p) for p in pieces])
        keys = np.concatenate(pieces).astype(np.int64) * n + np.repeat(np.arange(n), lengths)
        postings, times = np.unique(keys, return_counts=True)
        terms, self.piece = np.divmod(postings, n)
        norm = K1 * (1 - B + B * lengths / mean_length)
        self.weight = rarity[terms] * times * (K1 + 1) / (times + norm[self.piece])
        first = np.flatnonzero(np.r_[True, terms[1:] != terms[:-1]])
        ends = np.r_[first[1:], len(terms)]
        slot = np.repeat(np.arange(len(first)), ends - first)
        self.first, self.count = first, ends - first
        by_piece = np.argsort(self.piece, kind="stable")
        self.terms = np.split(slot[by_piece], np.cumsum(np.bincount(self.piece, minlength=n))[:-1])
        self.size = n

    def scores(self, seed: int) -> np.ndarray:
        """BM25 score of every piece for the distinct terms of ``seed``."""
        first, count = self.first[self.terms[seed]], self.count[self.terms[seed]]
        at = np.repeat(first - np.r_[0, np.cumsum(count)[:-1]], count) + np.arange(count.sum())
        return np.bincount(self.piece[at], self.weight[at], self.size)


def fill_windows(pieces: list[np.ndarray], rarity: np.ndarray, mean_length: float, window: int) -> list[list[tuple[int, int, int]]]:
    """Windows of (piece, from, to) over all pieces of a shard."""
    index = Shard(pieces, rarity, mean_length)
    left = np.array([len(p) for p in pieces])
    done = np.zeros(len(pieces), np.int64)
    windows = []
    for seed in range(len(pieces)):
        while left[seed]:
            parts, room, score = [], window, None
            take = seed
            while True:
                n = int(min(left[take], room))
                parts.append((take, int(done[take]), int(done[take]) + n))
                done[take] += n
                left[take] -= n
                room -= n
                unused = np.flatnonzero(left)
                if not room or not len(unused):
                    break
                if score is None:
                    score = index.scores(seed)
                fitting = unused[left[unused] <= room]
                choice = fitting if len(fitting) else unused
                take = int(choice[np.argmax(score[choice])])
            windows.append(parts)
    return windows


def _pack(batches: Iterator[pd.DataFrame], rarity: np.ndarray, mean_length: float, window: int) -> Iterator[pd.DataFrame]:
    number = TaskContext.get().partitionId() << 33
    for batch in batches:
        for at in range(0, len(batch), SHARD_PIECES):
            shard = batch.iloc[at : at + SHARD_PIECES]
            pieces = [np.frombuffer(raw, "<u4") for raw in shard["ids"]]
            docs, starts, sizes = shard["doc_id"].tolist(), shard["start"].to_numpy(), shard["doc_tokens"].to_numpy()
            rows = []
            for parts in fill_windows(pieces, rarity, mean_length, window):
                offset = 0
                for piece, low, high in parts:
                    ids = pieces[piece][low:high].tobytes()
                    # Odd numbers: full windows of single documents have the even ones.
                    rows.append((docs[piece], starts[piece] + low, high - low, ids, sizes[piece], 2 * number + 1, offset))
                    offset += high - low
                number += 1
            out = pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
            yield out.astype({"doc_id": "Int64"})


def pack_documents(docs: DataFrame, tokenizer_dir: str, window: int = WINDOW) -> DataFrame:
    """Pack the token ids of all documents into sequences of at most ``window`` tokens.

    Returns one row per piece: doc_id, start (the document's ids before it),
    length, ids (little-endian 32-bit), doc_tokens (ids of the document with its
    end mark), sequence_id and offset in the sequence. Null and empty texts are
    a lone end mark. Repeated rows and ids are packed once per row, an empty
    table gives an empty result, and columns other than doc_id and text are
    ignored.

    ``tokenizer_dir`` is read by the driver only and sent along with the tasks.
    """
    with open(os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = file.read()
    source = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    pieces = stored(source.mapInPandas(lambda b: _cut(b, ranks, window), PIECE), "pieces")
    length = (F.octet_length("ids") / 4).cast("bigint")
    full = pieces.where(length == window).select(
        "doc_id",
        "start",
        length.alias("length"),
        "ids",
        "doc_tokens",
        (F.monotonically_increasing_id() * 2).alias("sequence_id"),
        F.lit(0).cast("bigint").alias("offset"),
    )
    rest = pieces.where(length < window)
    counts = dict(
        rest.select("ids").mapInPandas(_term_counts, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()
    )
    n, tokens = counts.pop(-1, 0), counts.pop(-2, 0)
    frequency = np.zeros(max(counts, default=0) + 1)
    frequency[list(counts)] = list(counts.values())
    rarity = np.log1p((n - frequency + 0.5) / (frequency + 0.5))
    mean_length = tokens / max(n, 1)
    order = ["route", "route2", "doc_id", "start"]
    packed = (
        rest.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select("doc_id", "doc_tokens", "start", "ids")
        .mapInPandas(lambda b: _pack(b, rarity, mean_length, window), PACKED)
    )
    return full.unionByName(packed)


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every token of the documents lies in the training sequences, with a checksum per piece."""
    docs = read_table(spark, tables_dir, "documents")
    packed = pack_documents(docs, tokenizer_dir or os.environ["TOKENIZER_DIR"])
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")

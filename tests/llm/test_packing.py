import os
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from matchlake.llm.packing import TokenIds, fill_windows, pack_documents
from tests.llm.rows import documents, empty, prose

FOLDER = os.environ["TOKENIZER_DIR"]


def test_every_token_lies_in_one_piece(spark):
    texts = [prose(i, 3 + 37 * i % 900) for i in range(120)]
    texts += [None, "", " ", "  two  spaces ", "a \n b\t c", "x  y", "it's <|endoftext|> é 12345!", "tail ", prose(7, 9000), texts[5], "\n\n  \n x"]
    # Made-up texts that hold the vocabulary's special token.
    texts[:4] = ["<|endoftext|>", "a <|endoftext|>b  <|endoftext|> ", "x<|endoftext|>\n y <|endoftext|><|endoftext|> z", "<|endoftext| > <|endoftext|>'s"]
    ids = list(range(len(texts) - 2)) + [5, None]
    rows = pack_documents(documents(spark, texts, ids), FOLDER).collect()
    tokenizer = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    expected = sorted(([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for t in texts), key=str)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        assert len(r.ids) == 4 * r.length
        pieces[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist(), r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, r.length))
    found = []
    for doc_id, parts in pieces.items():
        parts.sort()
        copies = 2 if doc_id == 5 else 1
        assert sum(len(p[1]) for p in parts) == copies * parts[0][2]
        if copies == 1:
            found.append(sum((p[1] for p in parts), []))
            assert [p[0] for p in parts] == np.cumsum([0] + [len(p[1]) for p in parts[:-1]]).tolist()
    twice = [*tokenizer.encode(texts[5], add_special_tokens=False).ids, 1]
    assert sorted([*found, twice, twice], key=str) == expected
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 2048
    assert pack_documents(empty(spark), FOLDER).count() == 0


def test_windows_are_full_and_prefer_related_pieces():
    rng = np.random.default_rng(0)
    pieces = [rng.integers(100 * (i % 4), 100 * (i % 4) + 100, rng.integers(20, 90)).astype("<u4") for i in range(200)]
    windows = fill_windows(pieces, np.ones(400), 55.0, 256)
    used = [sum(high - low for _, low, high in w) for w in windows]
    assert all(n == 256 for n in used[:-1]) and sum(used) == sum(map(len, pieces))
    same = np.mean([w[0][0] % 4 == p % 4 for w in windows for p, _, _ in w[1:]])
    assert same > 0.8


def test_each_distinct_word_is_looked_up_once():
    asked = []

    class Counting(TokenIds):
        def __getitem__(self, word):
            asked.append(word)
            return super().__getitem__(word)

    with open(f"{FOLDER}/byte_bpe_50k.tiktoken", "rb") as file:
        tokens = Counting(file.read())
    texts = ["", "word", "the word the word", " led by a space", "two  spaces", "tail ", "é\n 漢字 the", "the the the"]
    found = tokens.of_each(texts)
    assert len(asked) == len(set(asked))
    assert [ids.tolist() for ids in found] == [tokens.encoding.encode_ordinary(text) for text in texts]

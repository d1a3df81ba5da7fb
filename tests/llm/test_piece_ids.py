"""Ids and texts against the sentencepiece library itself, on odd made-up texts and stored ones."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import sentencepiece

from loopcount.llm.piece_ids import decoded, encoded, piece_model

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def library():
    return sentencepiece.SentencePieceProcessor(model_file=PATH)


def odd_texts(n):
    rng = random.Random(21)
    parts = ["the", "The", "é", "日本", "12", " ", "  ", "   ", "\n", "\t", "▁", "▁▁", "<s>", "</s>", "<0x0A>", "\x00", "�", "😀", "ﬁ", "　", "a" * 40, "."]
    return ["".join(rng.choice(parts) for _ in range(rng.randint(0, 25))) for _ in range(n)]


def test_ids_and_texts_are_those_of_the_library():
    texts = [*odd_texts(4000), "", None, " ", "  ", "a ", " a", "▁", "x" * 30_000, " " * 5000]
    own, other = piece_model(PATH), library()
    ids, bounds = own.encode(pa.array(texts))
    each = [ids[a:b] for a, b in zip(bounds, bounds[1:])]
    want = other.encode([t or "" for t in texts], add_bos=True, add_eos=True)
    assert [x.tolist() for x in each] == want
    assert [own.decode(x) for x in each] == [other.decode(x) for x in want]


def test_columns(spark):
    rows = [(i, t, 5, "old") for i, t in enumerate(odd_texts(100))] + [(None, "no id", 5, "old"), (3, None, 5, "old"), (3, None, 5, "old")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int, ids string")
    tokens = encoded(docs)
    got = sorted(map(repr, decoded(tokens).collect()))
    other, want = library(), []
    for doc_id, text, *_ in rows:
        ids = other.encode(text or "", add_bos=True, add_eos=True)
        want.append((doc_id, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), other.decode(ids)))
    names = ["doc_id", "n_tokens", "ids_sha256", "text"]
    assert decoded(tokens).columns == names
    assert got == sorted("Row(" + ", ".join(f"{n}={v!r}" for n, v in zip(names, w)) + ")" for w in want)
    assert decoded(encoded(docs.limit(0))).count() == 0

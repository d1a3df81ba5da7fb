"""Token ids against the tokenizer itself, and packings against their rules and the least number of sequences."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from loopcount.llm.packing import pack, packed_bins
from loopcount.llm.tokens import tokens


def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def odd_texts(n):
    rng = random.Random(6)
    parts = ["don't", "'s", "'S", "'re", "'ll", "'l", "''", "'", "x", "Ab", "é", "日本", "12", "½", " ", "  ", "\n", "\n\n", "\t", "\r\n", "\xa0", "　", ".", "...",
             "#", "😀", "é", "<|endoftext|>", "<|endof", "text|>", "'tis", " 'd", "\x85", "​"]
    return ["".join(rng.choice(parts) for _ in range(rng.randint(0, 30))) for _ in range(n)]


def test_ids_are_those_of_the_tokenizer():
    texts = [*odd_texts(3000), "", None, "'", " ", "\n"]
    ids, bounds = tokens(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")).ids(pa.array(texts))
    want = [e.ids for e in tokenizer().encode_batch([t or "" for t in texts], add_special_tokens=False)]
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == want


def test_few_bins_are_used():
    rng = np.random.default_rng(7)
    for high in (1023, 500, 40):
        sizes = rng.integers(1, high + 1, 6000)
        bins = packed_bins(sizes, 1024)
        assert np.bincount(bins, weights=sizes).max() <= 1024
        assert len(np.unique(bins)) <= 1.01 * -(-sizes.sum() // 1024) + 1
    assert len(np.unique(packed_bins(np.array([600, 600, 424, 300, 124]), 1024))) == 2


def test_pieces_follow_their_documents(spark):
    rng = random.Random(8)
    texts = [*odd_texts(60), None, "", "word " * 1022, "word " * 1023, " ".join(str(rng.random()) for _ in range(900))]
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(None, "null id", 1), (3, texts[3], 1)]
    got = pack(spark.createDataFrame(rows, "doc_id long, text string, length int"), length=1024).collect()
    encoder, pieces, sequences = tokenizer(), defaultdict(list), defaultdict(list)
    for r in got:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for members in sequences.values():
        end = 0
        for offset, length in sorted(members):
            assert offset == end
            end += length
        assert end <= 1024
    for doc_id, text, _ in rows[:-1]:
        ids = np.array([*encoder.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        own = sorted({(r.piece, r.start, r.length, r.ids_crc32) for r in pieces[doc_id]})
        assert own == [(k, s, n, zlib.crc32(ids[s:s + n].tobytes())) for k, s, n, _ in own]
        assert [s for _, s, _, _ in own] == [0, *np.cumsum([n for _, _, n, _ in own])[:-1]] and sum(n for *_, n, _ in own) == len(ids)
        assert all(n == 1024 for _, _, n, _ in own[1:])
    assert len(pieces[3]) == 2 * len({r.piece for r in pieces[3]})
    assert pack(spark.createDataFrame([], "doc_id long, text string")).count() == 0

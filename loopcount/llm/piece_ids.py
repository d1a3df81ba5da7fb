"""SentencePiece ids of whole texts, and texts from ids.

No piece of the model holds a space after another character, so a text can be cut
before every run of spaces: what one such marked word becomes doesn't depend on
the words around it.  A table of the distinct marked words is kept, each is
segmented once, and its ids are joined back wherever the word stands.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from .words import _BASE, _VALUES, _powers, chunks, mix, text_bytes

#: The model's sign for a space.
MARK = "▁"
#: Marked words remembered at most; the table starts anew beyond that.
REMEMBERED = 300_000


class PieceModel:
    """Encoder and decoder for a SentencePiece model file."""

    def __init__(self, path: str):
        import sentencepiece

        self._model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = map(self._model.id_to_piece, range(self._model.get_piece_size()))
        if any(MARK in piece.lstrip(MARK) for piece in pieces):
            raise ValueError(f"{path}: some pieces go on after a space, so words can't be segmented one by one")
        self._ends = self._model.bos_id(), self._model.eos_id()
        self._known: dict[int, list[int]] = {}

    def _segmented(self, words: list[str]) -> list[list[int]]:
        """The ids of marked words.  The model puts a space of its own before a text, unless it is empty."""
        found = self._model.encode([word[1:] for word in words], num_threads=1)
        return [ids or [self._model.piece_to_id(MARK)] for ids in found]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, each with begin and end ids, and where each text's begin (n + 1 values)."""
        space, nothing = (pa.scalar(x, pa.large_string()) for x in (" ", ""))
        texts = pc.replace_substring(pc.fill_null(texts.cast(pa.large_string()), nothing), MARK, " ")
        marked = pc.if_else(pc.equal(texts, nothing), nothing, pc.binary_join_element_wise(space, texts, nothing))
        data, offsets = text_bytes(marked)
        begins = data == 0x20
        begins[1:] &= data[:-1] != 0x20
        begins[offsets[:-1][np.diff(offsets) > 0]] = True
        starts = np.flatnonzero(begins)
        flat, done = np.zeros(0, np.uint32), np.zeros(1, np.int64)
        if len(starts):
            sums = np.add.reduceat(_VALUES[data] * _powers(_BASE, len(data)), starts)
            hashes = mix(sums * _powers(pow(_BASE, -1, 1 << 64), len(data))[starts])
            distinct, where, which = np.unique(hashes, return_index=True, return_inverse=True)
            if len(self._known) > REMEMBERED:
                self._known.clear()
            new = [k for k, word in enumerate(distinct.tolist()) if word not in self._known]
            stops, raw = np.append(starts[1:], len(data)), data.tobytes()
            words = [raw[starts[where[k]] : stops[where[k]]].decode() for k in new]
            self._known.update(zip(distinct[new].tolist(), self._segmented(words), strict=True))
            found = [self._known[word] for word in distinct.tolist()]
            sizes = np.fromiter(map(len, found), np.int64, len(found))
            ids = np.fromiter(chain.from_iterable(found), np.uint32, int(sizes.sum()))
            each = sizes[which]
            done = np.concatenate([[0], np.cumsum(each)])
            flat = ids[np.repeat((np.cumsum(sizes) - sizes)[which] - done[:-1], each) + np.arange(done[-1])]
        bounds = done[np.searchsorted(starts, offsets)]
        begin, end = self._ends
        ended = np.insert(flat, np.repeat(bounds, 2)[1:-1], np.tile(np.array([begin, end], np.uint32), len(texts)))
        return ended, bounds + 2 * np.arange(len(bounds))

    def decode(self, ids: np.ndarray) -> str:
        """The text of one sequence of ids."""
        return self._model.decode(ids.tolist())


@cache
def piece_model(path: str) -> PieceModel:
    """The model of a file, read once per Python process."""
    return PieceModel(path)


def _default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded(docs: DataFrame, model: str | None = None) -> DataFrame:
    """``doc_id, n_tokens, ids, ids_sha256`` for every row: the ids of its whole text with begin and end ids.

    ``ids`` are little-endian unsigned 32-bit numbers, ``ids_sha256`` their
    digest.  A null text is like an empty one and has begin and end ids only.
    Repeated rows and null ``doc_id`` pass through.  ``model`` is a file readable
    on every executor; by default the 32k pieces in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    model = model or _default_model()

    def batches(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in found:
            for part in chunks(batch):
                ids, bounds = piece_model(model).encode(part.column("text"))
                raw = ids.astype("<u4").tobytes()
                each = [raw[4 * a : 4 * b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.diff(bounds)), pa.array(each, pa.binary()),
                     pa.array([hashlib.sha256(x).hexdigest() for x in each], pa.string())],
                    ["doc_id", "n_tokens", "ids", "ids_sha256"])

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(batches, f"doc_id {kind}, n_tokens long, ids binary, ids_sha256 string")


def decoded(tokens: DataFrame, model: str | None = None) -> DataFrame:
    """``tokens`` with ``text``, decoded from its column ``ids`` (as ``encoded`` gives them), in place of both.

    Null ids give a null text.  All other columns and repeated rows pass through.
    """
    model = model or _default_model()
    others = [c for c in tokens.columns if c not in ("ids", "text")]

    def batches(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in found:
            for part in chunks(batch, "ids"):
                texts = [None if x is None else piece_model(model).decode(np.frombuffer(x, "<u4")) for x in part.column("ids").to_pylist()]
                yield part.drop_columns(["ids"]).append_column("text", pa.array(texts, pa.string()))

    schema = tokens.select(*[f"`{c}`" for c in others]).schema.add("text", "string")
    return tokens.select(*[f"`{c}`" for c in others], "ids").mapInArrow(batches, schema)

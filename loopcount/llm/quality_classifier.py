"""A quality classifier trained from few labels by co-training.

One classifier sees only a document's characters, the other only its metadata:
language, source, length and layout.  Both views of every document are worked out
once and stored.  In each round both classifiers score the whole corpus, and each
labels the documents it is surest of for the other to learn from.  Their
calibrated scores are then combined for every document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import staged
from .quality_rules import count_batch
from .words import chunks, text_bytes

TEXT_SIZE, META_SIZE = 1024, 64
#: Labelled rows that the classifiers learn from at most, and those that one labels for the other in a round, about.
TRAINING_ROWS = 6_000
ROUNDS = 3
#: Part of the corpus at either end of the scores that counts as sure, and the least distance from 0 there.
SURE_SHARE, SURE_SCORE = 0.05, 2
#: Scores are counted in steps of one sixteenth, up to this distance from 0.
STEPS, FURTHEST = 16, 10
#: Bytes of text at which a document's characters count half.
UNSURE = 100


def text_features(texts: pa.Array) -> np.ndarray:
    """Square roots of shares: of hashed pairs of neighbouring bytes (nearer to 0 for little text), symbols, repeated and doubled words."""
    data, offsets = text_bytes(texts)
    owner = np.repeat(np.arange(len(texts)), np.diff(offsets))
    pairs = (data[:-1].astype(np.int64) * 257 + data[1:] * 31) % TEXT_SIZE
    same = owner[1:] == owner[:-1]
    counts = np.bincount(owner[1:][same] * TEXT_SIZE + pairs[same], minlength=len(texts) * TEXT_SIZE).reshape(-1, TEXT_SIZE)
    n_words, chars, symbols, _, repeated, doubled = count_batch(texts)
    shares = [symbols / np.maximum(chars, 1), repeated / np.maximum(n_words, 1), doubled / np.maximum(n_words, 1)]
    pairs = np.sqrt(counts / (counts.sum(axis=1, keepdims=True) + UNSURE))
    return np.hstack([pairs, 5 * np.sqrt(np.stack(shares, axis=1))]).astype(np.float32)


def _features(batch: pa.RecordBatch) -> np.ndarray:
    """Both views of a batch with ``text, length, n_lines, language, origin``, side by side."""
    length, lines, language, origin = (batch.column(c).to_numpy().astype(np.int64) for c in ("length", "n_lines", "language", "origin"))
    meta = np.zeros((len(length), META_SIZE), np.float32)
    rows = np.arange(len(length))
    meta[:, 0], meta[:, 1], meta[:, 2] = np.log1p(length) / 10, np.log1p(lines) / 5, np.log1p(length / lines) / 10
    meta[rows, 3 + np.minimum(np.log2(length + 1).astype(int), 20)] = 1
    meta[rows, 24 + language % 8] = 1
    meta[rows, 32 + origin % 32] = 1
    return np.hstack([text_features(batch.column("text")), meta]).astype(np.float16)


def _views(features: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    """The text and the metadata view of stored features."""
    both = np.frombuffer(b"".join(features.to_pylist()), np.float16).reshape(len(features), -1).astype(np.float32)
    return [both[:, :-META_SIZE], both[:, -META_SIZE:]]


def _with_metadata(docs: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    hashed = lambda c: F.pmod(F.xxhash64(F.coalesce(c, F.lit(""))), F.lit(1 << 30))
    return docs.select("doc_id", text.alias("text"), F.length(text).cast("long").alias("length"), F.size(F.split(text, "\n", -1)).cast("long").alias("n_lines"),
                       hashed("lang").alias("language"), hashed("source").alias("origin"))


def fit(x: np.ndarray, y: np.ndarray, steps: int = 200) -> np.ndarray:
    """Weights (the last for the constant) of a logistic regression."""
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    y = y.astype(x.dtype)  # one type throughout, or each step would copy all of x
    w, speed = np.zeros(x.shape[1], x.dtype), np.zeros(x.shape[1], x.dtype)
    for _ in range(steps):
        ahead = w + 0.9 * speed
        slope = x.T @ (1 / (1 + np.exp(-np.clip(x @ ahead, -30, 30))) - y) / x.dtype.type(len(x)) + x.dtype.type(1e-4) * ahead
        speed = 0.9 * speed - 2.0 * slope
        w = w + speed
    return w


def _score(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return x @ w[:-1] + w[-1]


def _with_features(docs: DataFrame, known: DataFrame) -> DataFrame:
    """``doc_id, label, features`` of every row; ``known`` has the label of few documents."""

    def batches(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in found:
            for part in chunks(batch):
                features = pa.array([x.tobytes() for x in _features(part)], pa.binary())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("label"), features], ["doc_id", "label", "features"])

    rows = _with_metadata(docs).join(F.broadcast(known), "doc_id", "left")
    return staged(rows.mapInArrow(batches, f"doc_id {dict(docs.dtypes)['doc_id']}, label int, features binary"), "quality-features")


def _with_scores(rows: DataFrame, models: list[np.ndarray], kept: list[str]) -> DataFrame:
    """The columns ``kept`` of each row with ``text_score`` and ``meta_score``."""

    def batches(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in found:
            scores = [pa.array(_score(x, w).astype(float)) for x, w in zip(_views(batch.column("features")), models, strict=True)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *scores], [*kept, "text_score", "meta_score"])

    types = dict(rows.dtypes)
    return rows.mapInArrow(batches, ", ".join([*(f"{c} {types[c]}" for c in kept), "text_score double", "meta_score double"]))


def sure_steps(counts: dict[int, int]) -> list[tuple[int, int]]:
    """The last step that is sure at the low and at the high end of the scores, and the rows from there on outwards.

    ``counts`` are the rows of each step.  An end holds ``SURE_SHARE`` of all rows at most, but at least its outermost step.
    """
    ends = []
    for sign in (-1, 1):
        last, n = sign * (FURTHEST * STEPS + 1), 0
        for step in sorted((s for s in counts if sign * s > SURE_SCORE * STEPS), key=lambda s: -sign * s):
            if n and n + counts[step] > SURE_SHARE * sum(counts.values()):
                break
            last, n = step, n + counts[step]
        ends.append((last, n))
    return ends


def _surest(open_rows: DataFrame, models: list[np.ndarray], rows: int) -> list[tuple[pa.ChunkedArray, np.ndarray]]:
    """For each classifier the features and labels of about ``rows`` documents, drawn from all that it is sure of."""
    step = lambda name: F.round(F.greatest(F.lit(-FURTHEST), F.least(F.lit(FURTHEST), F.col(name))) * STEPS).cast("int")
    names = ["text_score", "meta_score"]
    tally = _with_scores(open_rows, models, []).select(F.explode(F.array(*[F.struct(F.lit(n).alias("view"), step(n).alias("step")) for n in names])).alias("at"))
    counts = {n: {} for n in names}
    for r in tally.groupBy("at.view", "at.step").count().collect():  # a row for each step
        counts[r["view"]][r["step"]] = r["count"]
    found, draw = [], F.pmod(F.xxhash64("doc_id", "features"), F.lit(1 << 30))
    scored_rows = _with_scores(open_rows, models, ["doc_id", "features"])
    for name in names:
        low, high = sure_steps(counts[name])
        drawn = [draw < int(min(1.0, rows / 2 / max(n, 1)) * (1 << 30)) for _, n in (low, high)]
        label = F.when((step(name) <= low[0]) & drawn[0], 0).when((step(name) >= high[0]) & drawn[1], 1)
        table = scored_rows.select("features", label.alias("label")).filter("label IS NOT NULL").orderBy("features").toArrow()
        found.append((table.column("features"), table.column("label").to_numpy().astype(float)))
    return found


def scored(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """``doc_id, text_score, meta_score, quality`` (0 to 1) and ``good`` for every row of ``docs``.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad).  The classifiers
    learn from at most ``training_rows`` labelled documents, chosen by a hash of
    their id, and in each round from about as many that the other one is surest of
    among all the rest.  A fifth of the labelled ones is held back to calibrate
    and combine the scores.  Null texts count as empty, a null language or source
    as a value of its own, and repeated rows stay.  Unless documents of both
    classes are labelled there is nothing to learn: all four results are null.
    """
    known = labels.filter(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max("quality").cast("int").alias("label"))
    known = known.join(docs.select("doc_id"), "doc_id", "left_semi").orderBy(F.xxhash64(F.lit("training"), "doc_id")).limit(training_rows)
    rows = _with_features(docs, known)
    table = rows.filter("label IS NOT NULL").groupBy("doc_id").agg(F.min(F.struct("label", "features")).alias("row"))
    table = table.select("row.*").orderBy("features").toArrow()  # at most training_rows
    label = table.column("label").to_numpy().astype(float)
    if set(label.tolist()) != {0.0, 1.0}:
        none = F.lit(None).cast("double")
        return rows.select("doc_id", none.alias("text_score"), none.alias("meta_score"), none.alias("quality"), F.lit(None).cast("boolean").alias("good"))
    views = _views(table.column("features"))
    held = np.arange(len(label)) % 5 == 0
    models = [fit(x[~held], label[~held]) for x in views]
    open_rows = rows.filter("label IS NULL")
    for _ in range(ROUNDS):
        by_text, by_meta = _surest(open_rows, models, training_rows)
        taught = [np.vstack([x[~held], _views(features)[k]]) if len(features) else x[~held] for k, (x, (features, _)) in enumerate(zip(views, (by_meta, by_text), strict=True))]
        models = [fit(x, np.concatenate([label[~held], given])) for x, (_, given) in zip(taught, (by_meta, by_text), strict=True)]
    scores = np.stack([_score(x[held], w) for x, w in zip(views, models, strict=True)], axis=1)
    text_weight, meta_weight, constant = fit(np.clip(scores, -FURTHEST, FURTHEST) / FURTHEST, label[held], steps=2000).tolist()

    near = lambda name: F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col(name) / FURTHEST))
    quality = 1 / (1 + F.exp(-(text_weight * near("text_score") + meta_weight * near("meta_score") + constant)))
    return _with_scores(rows, models, ["doc_id"]).withColumn("quality", quality).withColumn("good", F.col("quality") >= 0.5)

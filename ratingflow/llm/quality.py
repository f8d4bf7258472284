"""Quality scores of texts from pooled word vectors and a small network.

Word vectors come from random indexing: each token has a fixed sparse random
vector, and a token's context vector sums those of its neighbours over all
documents. A document is the pool of its tokens' context vectors. A two-layer
network, fitted on a bounded sample of labelled documents, turns the pool into
a probability, and a temperature chosen on held-back rows calibrates it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from ratingflow.llm.text import BASE, mix, runs, text_bytes
from ratingflow.llm.totals import sum_arrays

TOKENS = 1 << 14
WIDTH = 32
REACH = 2
NONZERO = 4
SAMPLE_ROWS = 30_000
HIDDEN = 32

# Tokens are runs of one kind: small letters, capitals, digits, white space, or one other sign.
KIND = np.full(256, 5, np.uint8)
KIND[[9, 10, 11, 12, 13, 32]] = 0
KIND[97:123] = KIND[128:] = 1
KIND[65:91] = 2
KIND[48:58] = 3


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the tokens of all texts and the first token of each text."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    kind = KIND[data]
    new = np.append(True, kind[1:] != kind[:-1])
    new[offsets[:-1][offsets[:-1] < len(data)]] = True
    start = np.flatnonzero(new)
    # a token's code mixes its length with its bytes, each weighed by its place modulo 8
    place = (np.arange(len(data)) - np.repeat(start, np.diff(np.append(start, len(data))))) & 7
    sums = np.add.reduceat((data.astype(np.uint64) + np.uint64(1)) << (place.astype(np.uint64) * np.uint64(7)), start)
    length = np.diff(np.append(start, len(data))).astype(np.uint64)
    seen = kind[start] != 0
    code = mix(sums[seen] * np.uint64(BASE) + length[seen]) >> np.uint64(50)
    return code.astype(np.int64), np.searchsorted(start[seen], offsets)


def _index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Places and signs of the non-zero numbers of each token's random vector."""
    draws = mix(np.arange(1, TOKENS * NONZERO + 1, dtype=np.uint64)).reshape(TOKENS, NONZERO)
    return (draws % np.uint64(WIDTH)).astype(np.int64), np.where(draws >> np.uint64(63), 1.0, -1.0)


def context_vectors(texts: DataFrame) -> np.ndarray:
    """Random-indexing vectors of all token buckets, from every document in ``texts``."""

    def count(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        places, signs = _index_vectors()
        pairs = np.zeros(TOKENS * WIDTH)
        for batch in batches:
            data, offsets = text_bytes(batch[0])
            for a, b in runs(offsets, 1 << 20):
                found, first = tokens(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
                row = np.repeat(np.arange(b - a), np.diff(first))
                for step in range(1, REACH + 1):
                    near = row[step:] == row[:-step]
                    left, right = found[:-step][near], found[step:][near]
                    for own, other in ((left, right), (right, left)):
                        for k in range(NONZERO):
                            at = own * WIDTH + places[other, k]
                            pairs += np.bincount(at, signs[other, k], minlength=len(pairs))
        return pairs.astype(np.int64)

    sums = sum_arrays(texts, count, TOKENS * WIDTH).reshape(TOKENS, WIDTH).astype(np.float32)
    sums -= sums.sum(0) * (np.abs(sums).sum(1, keepdims=True) / max(np.abs(sums).sum(), 1))
    return sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-6)


def pool(vectors: np.ndarray, found: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Mean and spread of each text's vectors, how alike neighbours are, and the logarithm of its length."""
    pooled = np.zeros((len(first) - 1, 2 * WIDTH + 3), np.float32)
    for i, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist(), strict=True)):
        if a == b:
            continue
        own = vectors[found[a:b]]
        pooled[i, :WIDTH] = own.mean(0)
        pooled[i, WIDTH : 2 * WIDTH] = own.std(0)
        pooled[i, -3] = np.einsum("ij,ij->", own[1:], own[:-1]) / max(b - a - 1, 1)
        pooled[i, -2] = np.linalg.norm(pooled[i, :WIDTH])
        pooled[i, -1] = np.log1p(b - a) / 10
    return pooled


@dataclass
class QualityModel:
    """Word vectors, the network's layers and the temperature; ``base`` is the score without any training rows."""

    vectors: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        inner, bias, outer, last = self.layers
        return np.maximum((pooled - self.centre) / self.scale @ inner + bias, 0) @ outer + last[0]

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        logits = self.logits(pool(self.vectors, *tokens(data, offsets))).astype(np.float64)
        return 1 / (1 + np.exp(-np.clip(logits / self.temperature, -500, 500)))


def _fit(pooled: np.ndarray, good: np.ndarray, epochs: int = 40) -> tuple[np.ndarray, np.ndarray, list[np.ndarray], float]:
    """Train the network with Adam on four fifths of the rows and set the temperature on the rest."""
    random = np.random.default_rng(0)
    centre, scale = pooled.mean(0), pooled.std(0) + 1e-3
    rows, back = (pooled - centre) / scale, np.arange(len(pooled)) % 5 == 4
    x, y = rows[~back], good[~back].astype(np.float32)
    layers = [random.normal(0, (2 / x.shape[1]) ** 0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN)]
    layers = [v.astype(np.float32) for v in [*layers, random.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(1)]]
    moments, turn = [(np.zeros_like(v), np.zeros_like(v)) for v in layers], 0
    for epoch in range(epochs):
        for part in np.array_split(random.permutation(len(x)), max(1, len(x) // 128)):
            inner, bias, outer, last = layers
            hidden = np.maximum(x[part] @ inner + bias, 0)
            error = (1 / (1 + np.exp(-np.clip(hidden @ outer + last[0], -30, 30))) - y[part]) / len(part)
            back_hidden = np.outer(error, outer) * (hidden > 0)
            slopes = [x[part].T @ back_hidden + 1e-4 * inner, back_hidden.sum(0), hidden.T @ error, error.sum()[None]]
            turn += 1
            for value, slope, (mean, square) in zip(layers, slopes, moments, strict=True):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope**2 - square)
                step = 0.005 * (1 - epoch / epochs) * (mean / (1 - 0.9**turn))
                value -= step / (np.sqrt(square / (1 - 0.999**turn)) + 1e-8)
    inner, bias, outer, last = layers
    logits, truth = np.maximum(rows[back] @ inner + bias, 0) @ outer + last[0], good[back]
    choices = np.geomspace(0.25, 8, 41)
    loss = [np.logaddexp(0, np.where(truth, -logits, logits) / t).mean() if len(truth) else 0 for t in choices]
    return centre, scale, layers, float(choices[int(np.argmin(loss))]) if len(truth) else 1.0


def learn_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    sample_rows: int = SAMPLE_ROWS,
) -> QualityModel:
    """Learn word vectors from all of ``docs`` and the network from the labelled ones.

    ``labels`` has the id and a label of 0 or 1; rows with a null are left out.
    About ``sample_rows`` of them, chosen by a hash of the id, are pooled and
    brought to the driver; this bounds the fit, and word vectors still cover
    every document. Without labelled texts every score is 0.5.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    vectors = spark.sparkContext.broadcast(context_vectors(texts.select("text")))
    known = labels.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("int").alias("label"))
    known = known.dropna()
    share = min(1.0, sample_rows / max(known.count(), 1))
    draw = F.pmod(F.xxhash64("id", F.lit(7)), F.lit(1 << 30)) < int(share * (1 << 30))
    sample = texts.join(F.broadcast(known.filter(draw)), "id").select("id", "text", "label")

    def pooled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch["text"])
            for a, b in runs(offsets):
                found = pool(vectors.value, *tokens(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]))
                packed = pa.array([row.tobytes() for row in found], pa.binary())
                columns = [batch["id"].slice(a, b - a), packed, batch["label"].slice(a, b - a)]
                yield pa.record_batch(columns, ["id", "pooled", "label"])

    rows = sorted(tuple(row) for row in sample.mapInArrow(pooled, "id long, pooled binary, label int").collect())
    width = 2 * WIDTH + 3
    if not rows:
        layers = [np.zeros((width, 1)), np.zeros(1), np.zeros(1), np.zeros(1)]
        return QualityModel(vectors.value, np.zeros(width), np.ones(width), layers, 1.0)
    order = np.random.default_rng(1).permutation(len(rows))
    features = np.frombuffer(b"".join(rows[i][1] for i in order), np.float32).reshape(-1, width)
    return QualityModel(vectors.value, *_fit(features, np.array([rows[i][2] > 0 for i in order])))


def score_quality(docs: DataFrame, model: QualityModel, text_column: str = "text", score_column: str = "score") -> DataFrame:
    """Add the probability that a text is good, for every row and its whole text.

    Null and empty texts get the score of a text without tokens. A column that
    is already named ``score_column`` is replaced; all others stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = docs.drop(score_column)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch[text_column])
            parts = [
                shared.value.scores(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
                for a, b in runs(offsets)
            ]
            scores = pa.array(np.concatenate(parts) if parts else np.zeros(0))
            yield pa.record_batch([*batch.columns, scores], [*batch.schema.names, score_column])

    return kept.mapInArrow(score, StructType([*kept.schema.fields, StructField(score_column, DoubleType())]))

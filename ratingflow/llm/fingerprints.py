"""Fingerprints of texts by locally consistent parsing.

A text is cut into phrases where deterministic coin tossing puts a local
maximum: a decision that depends on a few neighbouring symbols only. Phrases
get names by content and are parsed again, level by level. Equal substrings
therefore share the names of all phrases well inside them, whatever stands
before. A fingerprint samples the names of lower and upper levels in separate
bins, so texts of any two lengths are compared over the same levels.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingflow.llm.text import BASE, mix, runs, text_bytes

BINS = 128
# Phrases below this level are sampled in the first LOW_BINS bins, all others in the rest.
LEVEL = 3
LOW_BINS = 32
STEPS = mix(np.arange(1, 65, dtype=np.uint64) * np.uint64(BASE)) | np.uint64(1)


def _toss(labels: np.ndarray, edge: np.ndarray) -> np.ndarray:
    """Replace each label by the place and value of the lowest bit that differs from its left neighbour."""
    other = np.empty_like(labels)
    other[0], other[1:] = 0, labels[:-1]
    other[edge] = ~labels[edge]
    differ = labels ^ other
    place = np.bitwise_count((differ & -differ) - labels.dtype.type(1))
    return (place << np.uint8(1)) | ((labels >> place.astype(labels.dtype)) & labels.dtype.type(1)).astype(np.uint8)


def parse(symbols: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cut each text's symbols into phrases; returns the phrases' names and each text's first phrase."""
    starts = first[:-1][first[:-1] < first[1:]]
    new = np.append(True, symbols[1:] != symbols[:-1])
    new[starts] = True
    head = np.flatnonzero(new)
    length = np.diff(np.append(head, len(symbols)))
    # a run of one symbol is one symbol
    labels, edge = symbols[head], np.searchsorted(head, starts)
    for _ in range(4 if labels.itemsize > 1 else 3):
        labels = _toss(labels, edge)
    left, right = np.append(0, labels[:-1]), np.append(labels[1:], 0)
    right[edge[1:] - 1] = 0
    cut = (labels > left) & (labels >= right)
    cut[edge] = True
    cut = np.flatnonzero(cut)
    own = symbols[head].astype(np.uint64) + length.astype(np.uint64) * np.uint64(BASE)
    place = np.arange(len(head)) - np.repeat(cut, np.diff(np.append(cut, len(head))))
    names = mix(np.add.reduceat(mix(own) * STEPS[place & 63], cut))
    return names, np.searchsorted(head[cut], first)


def fingerprints(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of ``BINS`` bytes for each text; a bin without a phrase is 0."""
    count = len(offsets) - 1
    least = np.full(count * BINS, np.iinfo(np.uint64).max, np.uint64)
    symbols, first, level = data, offsets, 0
    while len(symbols):
        symbols, first = parse(symbols, first)
        level += 1
        sizes = np.diff(first)
        row = np.repeat(np.arange(count), sizes)
        start, width = (0, LOW_BINS) if level < LEVEL else (LOW_BINS, BINS - LOW_BINS)
        at = row * BINS + start + (symbols % np.uint64(width)).astype(np.int64)
        np.minimum.at(least, at, symbols)
        # texts that are down to one phrase are done
        more = (sizes > 1)[row]
        symbols, first = symbols[more], np.append(0, np.cumsum(np.where(sizes > 1, sizes, 0)))
    found = (least >> np.uint64(20)) % np.uint64(255) + np.uint64(1)
    return np.where(least == np.iinfo(np.uint64).max, 0, found).astype(np.uint8).reshape(count, BINS)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated share of common phrases, 0 to 1, of fingerprints row by row; two empty ones are alike."""
    filled = ((a > 0) | (b > 0)).sum(1)
    return np.where(filled, ((a == b) & (a > 0)).sum(1) / np.maximum(filled, 1), 1.0)


def _of_texts(texts: list[str]) -> np.ndarray:
    data, offsets = text_bytes(pa.array(texts, pa.large_string()))
    parts = [fingerprints(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]) for a, b in runs(offsets)]
    return np.concatenate(parts) if parts else np.zeros((0, BINS), np.uint8)


def fingerprint_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id and ``fingerprint`` (hexadecimal) of each whole text; null counts as empty."""

    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _of_texts([text or "" for text in batch["text"].to_pylist()])
            yield pa.record_batch([batch["id"], pa.array([row.tobytes().hex() for row in found])], names)

    names = [id_column, "fingerprint"]
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return texts.mapInArrow(fingerprint, f"`{id_column}` long, fingerprint string")


def with_next(docs: DataFrame) -> DataFrame:
    """Lay ``id, text`` rows out so that each is followed by the one with the next smaller id.

    Ids are cut into ranges, and the first row of each range is copied to the
    end of the range before it, marked ``copied``; the last range ends with a
    copy of the very first row. Texts are shuffled once, and no task holds more
    than a range.
    """
    spark = docs.sparkSession
    count = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ids = docs.select("id")
    steps = ids.approxQuantile("id", [i / count for i in range(1, count)], 0.2 / count)
    bounds = [-float("inf"), *sorted(set(steps)), float("inf")]
    bucketizer = Bucketizer(splits=bounds, inputCol="id", outputCol="range")
    if len(bounds) == 2:
        ranged, ids = docs.withColumn("range", F.lit(0.0)), ids.withColumn("range", F.lit(0.0))
    else:
        ranged, ids = bucketizer.transform(docs), bucketizer.transform(ids)
    heads = sorted(tuple(row) for row in ids.groupBy("range").agg(F.max("id")).collect())
    if not heads:
        return docs.select("id", "text", F.lit(0.0).alias("range"), F.lit(False).alias("copied"))
    before = [(float(part), int(head), float(heads[(i + 1) % len(heads)][0])) for i, (part, head) in enumerate(heads)]
    before = F.broadcast(spark.createDataFrame(before, "range double, head long, target double"))
    own = F.struct(F.col("range"), F.lit(False).alias("copied"))
    copy = F.struct(F.col("target").alias("range"), F.lit(True).alias("copied"))
    places = F.when(F.col("id") == F.col("head"), F.array(own, copy)).otherwise(F.array(own))
    return (
        ranged.join(before, "range")
        .select("id", "text", F.explode(places).alias("place"))
        .select("id", "text", "place.*")
        .repartition(count, "range")
        .sortWithinPartitions("range", "copied", F.desc("id"), F.xxhash64("text"))
    )


def compare_edits(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Measure how fingerprints bear an edit that replaces the last third of each text.

    The new ending is the start of the next document in descending order of
    ids; after the last comes the first. Returns one row per input row: the id,
    ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint`` and
    the likeness of the fingerprint to the edited text's (``near_edited``) and
    to the next document's (``near_next``). Null texts count as empty and null
    ids as the smallest; rows that share an id are ordered by text.
    """
    smallest = F.lit(-(1 << 63))
    texts = docs.select(
        F.coalesce(F.col(id_column).cast("long"), smallest).alias("id"),
        F.coalesce(F.col(text_column), F.lit("")).alias("text"),
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for batch in batches:
            rows = list(zip(*(batch[name].to_pylist() for name in ("id", "range", "copied", "text")), strict=True))
            while rows:
                size = taken = 0
                while taken < len(rows) and size < 1 << 20:
                    size += len(rows[taken][3])
                    taken += 1
                part, rows = [*held, *rows[:taken]], rows[taken:]
                held = part[-1:]
                yield from pairs(part)

    def pairs(part: list[tuple]) -> Iterator[pa.RecordBatch]:
        own = [i for i in range(len(part) - 1) if not part[i][2]]
        if not own:
            return
        edited = []
        for i in own:
            text, after = part[i][3], part[i + 1][3]
            edited.append(text[: len(text) - len(text) // 3] + after[: len(text) // 3])
        found, changed = _of_texts([row[3] for row in part]), _of_texts(edited)
        here, following = found[own], found[[i + 1 for i in own]]
        yield pa.record_batch(
            [
                pa.array([part[i][0] for i in own], pa.int64()),
                pa.array([len(part[i][3]) for i in own], pa.int64()),
                pa.array([hashlib.sha256(text.encode()).hexdigest() for text in edited]),
                pa.array([row.tobytes().hex() for row in here]),
                pa.array([row.tobytes().hex() for row in changed]),
                pa.array(likeness(here, changed)),
                pa.array(likeness(here, following)),
            ],
            ["id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
        )

    kinds = "id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string"
    compared = with_next(texts).mapInArrow(compare, f"{kinds}, near_edited double, near_next double")
    return compared.select(F.nullif("id", smallest).alias(id_column), *compared.columns[1:])

"""Removal of long passages that an earlier document already holds.

Anchors find the candidates: windows of 20 words are hashed only at positions
that lie in a difference cover modulo 31. Any two positions differ by a
difference of two cover members, so two equal stretches of 50 words hold an
anchor at the same offset in both, wherever they start. Only around anchors
that two documents share are the 50-word windows themselves matched.

Windows that follow each other are matched as one stretch. Stretches end where the
lowest hash of 20 words within the window changes, so equal passages are cut at
the same places. Where all stretches with one lowest hash are equal, their windows
occur in the same documents. Of the others, the windows that only one document has
are cut off. What stays of a passage is then the same in most documents that hold it,
and the windows of each distinct part are matched once, however many documents have it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ratingflow.llm.text import Words, find_words, mix, runs, text_bytes, windows
from ratingflow.llm.totals import KeyFilter, key_filter
from ratingflow.session import shared_dir

WINDOW = 50
PERIOD = 31
# Every remainder modulo 31 is the difference of two of these numbers.
COVER = (1, 5, 11, 24, 25, 27)
ANCHOR = WINDOW - PERIOD + 1
LAST = (1 << 63) - 1


def _documents(batch: pa.RecordBatch) -> Iterator[tuple[int, int, np.ndarray, Words]]:
    """Runs of rows with their bytes and words."""
    data, offsets = text_bytes(batch["text"])
    for a, b in runs(offsets):
        part = data[offsets[a] : offsets[b]]
        yield a, b, part, find_words(part, offsets[a : b + 1] - offsets[a])


def _anchors(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, positions and rows of the anchors."""
    row = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    place = np.arange(len(row)) - words.first[row]
    covered = np.isin(np.arange(PERIOD), COVER)
    at = np.flatnonzero(covered[place % PERIOD] & (words.first[row + 1] - np.arange(len(row)) >= ANCHOR))
    hashes = windows(words.hashes, ANCHOR)
    return hashes[at] if len(at) else hashes[:0], at, row


def _anchor_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        ids = batch["id"].to_numpy()
        for a, _, _, words in _documents(batch):
            hashes, at, row = _anchors(words)
            yield hashes, ids[a + row[at]]


def _lowest(hashes: np.ndarray, width: int) -> np.ndarray:
    """The lowest of every ``width`` consecutive hashes, by doubling."""
    size = 1
    while 2 * size <= width:
        hashes = np.minimum(hashes[:-size], hashes[size:])
        size *= 2
    return np.minimum(hashes[: len(hashes) - width + size], hashes[width - size :])


def _stretches(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Consecutive windows with the same lowest anchor-long hash: that hash, the first window, their number, the row."""
    row = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    fits = np.flatnonzero(words.first[row + 1] - np.arange(len(row)) >= WINDOW)
    if not len(fits):
        return np.zeros(0, np.uint64), fits, fits, fits
    marks = _lowest(windows(words.hashes, ANCHOR), PERIOD)[fits]
    first = np.flatnonzero(np.append(True, (marks[1:] != marks[:-1]) | (np.diff(fits) > 1)))
    return marks[first], fits[first], np.diff(np.append(first, len(fits))), row[fits[first]]


def _candidates(wanted):
    """The stretches around shared anchors, each with a hash of all its windows."""

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared: KeyFilter = wanted.value
        for batch in batches:
            for a, _, _, words in _documents(batch):
                hashes, at, _ = _anchors(words)
                at = at[shared.has(hashes)]
                marks, start, size, row = _stretches(words)
                near = np.searchsorted(at, start) < np.searchsorted(at, start + size - 1 + PERIOD)
                if not near.any():
                    continue
                marks, start, size, row = marks[near], start[near], size[near], row[near]
                sums = np.append(np.uint64(0), np.cumsum(windows(words.hashes, WINDOW)))
                source = pa.array(a + row)
                yield pa.record_batch(
                    {
                        "mark": pa.array(marks.view(np.int64)),
                        "content": pa.array((sums[start + size] - sums[start]).view(np.int64)),
                        "id": batch["id"].take(source),
                        "version": batch["version"].take(source),
                        "start": pa.array((start - words.first[row]).astype(np.int32)),
                        "size": pa.array(size.astype(np.int32)),
                    }
                )

    return candidates


def _single(wanted):
    """The stretches whose mark a filter lets through, with the hash of each window."""

    def single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, _, _, words in _documents(batch):
                marks, start, size, row = _stretches(words)
                held = wanted.value.has(mix(marks))
                if not held.any():
                    continue
                start, size, row = start[held], size[held], row[held]
                ends = np.append(0, np.cumsum(size))
                at = np.arange(ends[-1]) + np.repeat(start - ends[:-1], size)
                hashes = pa.array(windows(words.hashes, WINDOW)[at].view(np.int64))
                source = pa.array(a + row)
                yield pa.record_batch(
                    {
                        "id": batch["id"].take(source),
                        "version": batch["version"].take(source),
                        "start": pa.array((start - words.first[row]).astype(np.int32)),
                        "hashes": pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), hashes),
                    }
                )

    return single


def _window_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        sizes = batch["hashes"].value_lengths().to_numpy()
        yield batch["hashes"].flatten().to_numpy().view(np.uint64), np.repeat(batch["id"].to_numpy(), sizes)


def _parts(wanted):
    """The parts of stretches whose windows a filter lets through."""

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, sizes = batch["hashes"].flatten(), batch["hashes"].value_lengths().to_numpy()
            row = np.repeat(np.arange(len(batch)), sizes)
            step = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            at = np.flatnonzero(wanted.value.has(hashes.to_numpy().view(np.uint64)))
            if not len(at):
                continue
            first = np.flatnonzero(np.append(True, (np.diff(at) > 1) | (np.diff(row[at]) > 0)))
            source = pa.array(row[at[first]])
            start = batch["start"].take(source).to_numpy() + step[at[first]]
            yield pa.record_batch(
                {
                    "id": batch["id"].take(source),
                    "version": batch["version"].take(source),
                    "start": pa.array(start.astype(np.int32)),
                    "hashes": pa.ListArray.from_arrays(pa.array(np.append(first, len(at)).astype(np.int32)), hashes.take(pa.array(at))),
                }
            )

    return parts


def _shared_parts(stretches: DataFrame) -> DataFrame:
    """The stretches without the windows that only one id has; ``content`` is equal where all windows are."""
    common = stretches.sparkSession.sparkContext.broadcast(key_filter(stretches, _window_entries))
    return stretches.mapInArrow(_parts(common), stretches.schema).withColumn("content", F.xxhash64("hashes"))


def _distinct_windows(parts: DataFrame) -> DataFrame:
    """The windows of each distinct part, with the lowest and highest id that has the part."""
    distinct = parts.groupBy("content").agg(F.min("id").alias("low"), F.max("id").alias("high"), F.first("hashes").alias("hashes"))
    return distinct.select("content", "low", "high", F.posexplode("hashes").alias("step", "hash"))


def _repeats(parts: DataFrame) -> DataFrame:
    """The places of the windows that a smaller id has too, for each part."""
    each = _distinct_windows(parts).checkpoint()
    least = each.groupBy("hash").agg(F.min("low").alias("least"), F.max("high").alias("most"))
    least = least.filter("least < most").select("hash", "least").checkpoint()
    # mostly one row for each distinct part: the same document was the first to have all its windows
    steps = each.join(least, "hash").filter("least < high").groupBy("content", "least").agg(F.collect_list("step").alias("steps"))
    places = F.transform("steps", lambda step: F.struct((F.col("start") + step).alias("start"), F.lit(1).alias("size")))
    return parts.join(steps.checkpoint(), "content").filter("least < id").select("id", "version", places.alias("places"))


def _held(wanted, inside: bool):
    """The rows whose id a filter of ids lets through, or the others."""

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(wanted.value.has(mix(batch["id"].to_numpy().view(np.uint64))) == inside))

    return held


def _id_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        ids = batch["id"].to_numpy()
        yield mix(ids.view(np.uint64)), ids


def _cut(passed: Sequence[str]):
    """Take the words of the given windows out of each text; the others are joined by one space."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = batch["places"] if "places" in batch.schema.names else pa.nulls(len(batch))
            for a, b, data, words in _documents(batch):
                counts, removed, kept = np.diff(words.first), np.zeros(b - a, np.int64), []
                for i in range(b - a):
                    first, last = words.first[i], words.first[i + 1]
                    keep = np.ones(last - first, bool)
                    if places[a + i].is_valid:
                        change = np.zeros(last - first + 1, np.int32)
                        start, size = (column.to_numpy() for column in places[a + i].values.flatten())
                        np.add.at(change, start, 1)
                        np.add.at(change, start + size - 1 + WINDOW, -1)
                        keep = np.cumsum(change[:-1]) == 0
                    removed[i] = len(keep) - keep.sum()
                    start, end = words.start[first:last], words.end[first:last]
                    text = data[start[0] : end[-1]].tobytes() if len(start) else b""
                    start, end = (bounds[keep] - (start[0] if len(start) else 0) for bounds in (start, end))
                    kept.append(b" ".join([text[s:e] for s, e in zip(start.tolist(), end.tolist(), strict=True)]))
                yield pa.record_batch(
                    {
                        **{name: batch[name].slice(a, b - a) for name in passed},
                        "kept_text": pa.array(kept, pa.binary()).cast(pa.string()),
                        "n_words": pa.array(counts),
                        "n_removed": pa.array(removed),
                    }
                )

    return cut


def remove_repeated_passages(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", keep: Sequence[str] = ()
) -> DataFrame:
    """Remove the words of every 50-word window that also starts in a document with a smaller id.

    Windows are judged on the texts as given. Returns one row per input row:
    the id, ``kept_text`` (the words left, joined by one space), ``n_words``
    and ``n_removed``, and in front of them, as fields of ``row``, the columns
    named in ``keep``. A null text has no words and gives an empty text. A null
    id counts as larger than all others; rows that share an id never remove
    each other's words. Other columns are ignored. Windows are compared by
    64-bit hashes.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    number = F.col(id_column).cast("long")
    # a kept text is the one that is searched, and is not carried twice
    others = [name for name in keep if name != text_column]
    texts = docs.select(
        *([F.struct(*others).alias("row")] if others else []),
        number.alias("own_id"),
        F.coalesce(number, F.lit(LAST)).alias("id"),
        F.xxhash64(F.col(text_column)).alias("version"),
        F.col(text_column).alias("text"),
    )
    plain = texts.select("id", "version", "text")
    shared = spark.sparkContext.broadcast(key_filter(texts.select("id", "text"), _anchor_entries))
    kind = "mark long, content long, id long, version long, start int, size int"
    found = plain.mapInArrow(_candidates(shared), kind).checkpoint()
    # written first, so that adaptive execution can split the rows of a very common passage in the join
    marks = found.groupBy("mark").agg(
        F.min("id").alias("least"), F.max("id").alias("most"), (F.min("content") == F.max("content")).alias("alike")
    )
    marks = marks.filter("least < most").select("mark", "least", "alike").checkpoint()
    whole = found.join(marks.filter("alike"), "mark").filter("least < id")
    whole = whole.select("id", "version", F.array(F.struct("start", "size")).alias("places"))
    # where stretches differ, their windows are matched
    unlike = marks.filter("not alike").select(F.col("mark").alias("id"))
    bits = min(30, max(16, unlike.count().bit_length() + 4))
    differing = spark.sparkContext.broadcast(key_filter(unlike, _id_entries, shared=False, bits=bits))
    single = plain.mapInArrow(_single(differing), "id long, version long, start int, hashes array<long>").checkpoint()
    removed = (
        _repeats(_shared_parts(single).checkpoint())
        .union(whole)
        .groupBy("id", "version")
        .agg(F.flatten(F.collect_set("places")).alias("places"))
        .checkpoint()
    )
    touched = spark.sparkContext.broadcast(key_filter(removed.select("id"), _id_entries, shared=False, bits=25))
    some = texts.mapInArrow(_held(touched, True), texts.schema).join(removed, ["id", "version"], "left")
    passed = [*(["row"] if others else []), "own_id", *(["text"] if text_column in keep else [])]
    added = [("kept_text", StringType()), ("n_words", LongType()), ("n_removed", LongType())]
    fields = StructType([*(texts.schema[name] for name in passed), *(StructField(*field) for field in added)])
    # texts that lose nothing need not be shuffled
    cut, rest = _cut(passed), _held(touched, False)
    kept = some.mapInArrow(cut, fields).union(texts.mapInArrow(lambda batches: cut(rest(batches)), fields))
    row = [(F.col("text") if name == text_column else F.col(f"row.`{name}`")).alias(name) for name in keep]
    front = [F.struct(*row).alias("row")] if keep else []
    return kept.select(*front, F.col("own_id").alias(id_column), *(name for name, _ in added))

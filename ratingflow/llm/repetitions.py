"""Stretches of text that repeat one phrase over and over, found exactly and collapsed.

A run is a maximal stretch of words with a smallest period. Each run holds its
Lyndon root: the least rotation of the repeated phrase, which is also the
longest Lyndon word that starts at its place, under the order of words or under
the reversed order. The first phase of suffix sorting by groups gives these
longest Lyndon words for all places in one pass, without sorting the suffixes.
Each root is then extended in both directions as far as the words agree.

Runs repeat their phrase four times or more, so every five words of a run occur
twice in its document. Only stretches of such words are searched.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingflow.llm.text import Words, find_words, join_words, mix, runs, text_bytes, windows

TIMES = 4
LEAST = 6
# A run's words, in groups of this many, all occur again one period later.
GROUP = 5
RUN = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def lyndon_lengths(symbols: np.ndarray) -> np.ndarray:
    """The length of the longest Lyndon word that starts at each place.

    Suffixes are kept in groups that share the Lyndon word known so far, lower
    groups first. Groups are taken from the highest down. Each member extends
    the word of the nearest place to its left that is in a lower group; such
    places leave their group for a new one right above it, higher the more
    members extend them.
    """
    count = len(symbols)
    by_symbol = np.argsort(symbols, kind="stable")
    first = np.flatnonzero(np.append(True, np.diff(symbols[by_symbol]) != 0)[:count])
    sizes = np.diff(np.append(first, count))
    group, place, ends = (np.zeros(count, np.int64) for _ in range(3))
    group[by_symbol], place[by_symbol], ends[first] = np.repeat(first, sizes), np.arange(count), first + sizes
    order, group, place, ends = by_symbol.tolist(), group.tolist(), place.tolist(), ends.tolist()
    length = [1] * count
    # left[i + 1] leads from a finished place i towards the nearest unfinished one before it
    left, top = list(range(count + 1)), count
    while top:
        bottom = group[order[top - 1]]
        members, top = order[bottom:top], bottom
        size = length[members[0]]
        for i in members:
            left[i + 1] = i
        extended: dict[int, int] = {}
        for i in members:
            while left[i] != i:
                left[i] = i = left[left[i]]
            if i:
                extended[i - 1] = extended.get(i - 1, 0) + 1
        parts = defaultdict(list)
        for i, times in extended.items():
            length[i] += times * size
            parts[-times, group[i]].append(i)
        for (_, old), moved in sorted(parts.items()) if len(parts) > 1 else parts.items():
            end = ends[old]
            new = end - len(moved)
            for at, i in enumerate(moved, new):
                other, free = order[at], place[i]
                order[free], place[other] = other, free
                order[at], place[i], group[i] = i, at, new
            ends[old] = new
            ends[new] = end
    return np.array(length, np.int64)


def _repeating(words: Words, row: np.ndarray) -> np.ndarray:
    """Places of words that lie in a group of words which their document holds twice."""
    at = np.flatnonzero(words.first[row + 1] - np.arange(len(row)) >= GROUP)
    if not len(at):
        return at
    keys = windows(words.hashes, GROUP)[at] ^ mix(row[at].astype(np.uint64))
    order = np.argsort(keys)
    same = np.diff(keys[order]) == 0
    twice = at[order[np.append(same, False) | np.append(False, same)]]
    change = np.zeros(len(row) + 1, np.int32)
    change[twice] += 1
    change[twice + GROUP] -= 1
    return np.flatnonzero(np.cumsum(change[:-1]) > 0)


def find_runs(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, first word, length and period of every run, ordered by row, start and period."""
    row = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    places = _repeating(words, row)
    if not len(places):
        return (np.zeros(0, np.int64),) * 4
    new = np.append(True, (np.diff(places) > 1) | (np.diff(row[places]) > 0))
    stretch = np.cumsum(new) - 1
    # stretches are searched as one text, with a symbol of its own behind each
    _, symbols = np.unique(words.hashes[places], return_inverse=True)
    at = np.arange(len(places)) + stretch
    text = np.arange(len(places) + stretch[-1] + 1) + len(places)
    text[at] = symbols
    begin = at[new]
    end = np.append(begin[1:], len(text)) - 1
    roots = defaultdict(list)
    for lengths in (lyndon_lengths(text), lyndon_lengths(-text)):
        room = end[stretch] - at
        i = at[((TIMES - 1) * lengths[at] <= room) & (lengths[at] + GROUP <= room)]
        period = lengths[i]
        for step in range(GROUP):
            kept = text[i + step] == text[i + period + step]
            i, period = i[kept], period[kept]
        kept = (text[i] == text[i + 2 * period]) & (text[i + period - 1] == text[i + 3 * period - 1])
        i, period = i[kept], period[kept]
        for root, length, part in zip(i.tolist(), period.tolist(), (np.searchsorted(begin, i, "right") - 1).tolist(), strict=True):
            roots[part, length].append(root)
    found = set()
    for (part, period), starts in roots.items():
        own = text[begin[part] : end[part]]
        differ = np.concatenate([[-1], np.flatnonzero(own[:-period] != own[period:]), [len(own) - period]])
        after = np.unique(np.searchsorted(differ, np.array(starts) - begin[part]))
        first, last = differ[after - 1] + 1, differ[after] + period
        long = last - first >= max(LEAST, TIMES * period)
        origin = places[at.searchsorted(begin[part])]
        found |= {(int(origin + a), int(b - a), period) for a, b in zip(first[long], last[long], strict=True)}
    start, length, period = np.array(sorted((a, p, n) for a, n, p in found), np.int64).reshape(-1, 3)[:, [0, 2, 1]].T
    return row[start], start - words.first[row[start]], length, period


def collapse_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Find the runs of each whole text and keep only the first occurrence of each repeated phrase.

    A run has at least six words and repeats its phrase at least four times;
    the last repetition may be cut short. Returns one row per input row: the
    id, ``n_words``, ``runs`` (``start``, ``length`` and ``period`` in words,
    by start and period) and ``collapsed_text``: the words that no run holds
    after its first period, joined by one space. A null text has no words and
    gives an empty text; ids may be null or repeated. Other columns are
    ignored. Words are compared by 64-bit hashes. Memory follows the longest
    single text.
    """

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch["text"])
            for a, b in runs(offsets):
                part = data[offsets[a] : offsets[b]]
                words = find_words(part, offsets[a : b + 1] - offsets[a])
                row, start, length, period = find_runs(words)
                change, first = np.zeros(len(words.start) + 1, np.int64), words.first[row] + start
                np.add.at(change, first + period, 1)
                np.add.at(change, first + length, -1)
                fields = [pa.array(values, pa.int64()) for values in (start, length, period)]
                bounds = pa.array(np.searchsorted(row, np.arange(b - a + 1)).astype(np.int32))
                listed = pa.ListArray.from_arrays(bounds, pa.StructArray.from_arrays(fields, fields=list(RUN.value_type)))
                text = join_words(part, words, np.cumsum(change[:-1]) == 0)
                yield pa.record_batch([batch["id"].slice(a, b - a), pa.array(np.diff(words.first)), listed, text], names)

    names = [id_column, "n_words", "runs", "collapsed_text"]
    kinds = (
        f"`{id_column}` long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed_text string"
    )
    return docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).mapInArrow(collapse, kinds)

"""Words of Arrow string columns as 64-bit hashes, and hashes of word windows.

Words are runs of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. All of these are single bytes in UTF-8, so words are
cut on the encoded text without making a Python string for any of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MASK = (1 << 64) - 1
BASE = 0x9E3779B97F4A7C13
INVERSE = pow(BASE, -1, 1 << 64)
BLOCK = 1 << 18
SEPARATORS = b" \t\n\v\f\r"
# Documents are handled in runs of about this many bytes, which bounds memory.
RUN_BYTES = 1 << 20

IS_WORD = np.ones(256, bool)
IS_WORD[list(SEPARATORS)] = False


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
LOWER_CODES = BYTE_CODES.copy()
LOWER_CODES[65:91] = BYTE_CODES[97:123]
POWERS = _powers(BASE, BLOCK + 1)
INVERSES = _powers(INVERSE, BLOCK + 1)


@dataclass
class Words:
    """Hashes and byte bounds of all words; document i has words ``first[i]`` to ``first[i + 1]``."""

    hashes: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and each row's offsets in them; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def runs(offsets: np.ndarray, size: int = RUN_BYTES) -> Iterator[tuple[int, int]]:
    """Cut rows into runs of about ``size`` bytes; a longer row is a run of its own."""
    first = 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, last
        first = last


def find_words(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> Words:
    """Find and hash the words of each document; ``lower`` folds the letters A to Z."""
    codes = LOWER_CODES if lower else BYTE_CODES
    word = IS_WORD[data]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins, ends = word.copy(), word.copy()
    begins[1:] &= ~word[:-1]
    begins[heads] = word[heads]
    ends[:-1] &= ~word[1:]
    ends[heads[1:] - 1] = word[heads[1:] - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    # hash = sum of code(byte) * BASE ** (position in the word), from running sums over the whole text
    at_start, at_end, total = np.empty(len(start), np.uint64), np.empty(len(end), np.uint64), np.zeros(1, np.uint64)
    for base in range(0, len(data), BLOCK):
        part = data[base : base + BLOCK]
        sums = np.empty(len(part) + 1, np.uint64)
        sums[0] = 0
        np.cumsum(codes[part] * POWERS[: len(part)], out=sums[1:])
        sums = sums * np.uint64(pow(BASE, base, 1 << 64)) + total
        a, b = np.searchsorted(start, (base, base + len(part)))
        at_start[a:b] = sums[start[a:b] - base]
        a, b = np.searchsorted(end, (base + 1, base + len(part) + 1))
        at_end[a:b] = sums[end[a:b] - base]
        total = sums[-1:]
    hashes = (at_end - at_start) * INVERSES[start % BLOCK]
    for base in range(BLOCK, len(data), BLOCK):
        a, b = np.searchsorted(start, (base, base + BLOCK))
        hashes[a:b] *= np.uint64(pow(INVERSE, base, 1 << 64))
    return Words(mix(hashes), start, end, np.searchsorted(start, offsets))


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every ``width`` consecutive words, by doubling; one value per start position."""
    if len(hashes) < width:
        return np.zeros(0, np.uint64)
    found, length, block, size = None, 0, hashes, 1
    while True:
        if width & size:
            if found is None:
                found = block
            else:
                rest = block[length:]
                found = found[: len(rest)] + rest * np.uint64(pow(BASE, length, 1 << 64))
            length += size
        if length == width:
            return mix(found[: len(hashes) - width + 1])
        block = block[:-size] + block[size:] * np.uint64(pow(BASE, size, 1 << 64))
        size *= 2


def join_words(data: np.ndarray, words: Words, keep: np.ndarray) -> pa.Array:
    """The kept words of each document, joined by one space."""
    row = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))[keep]
    start, stop = words.start[keep], words.end[keep].copy()
    followed = np.append(row[1:] == row[:-1], False)[: len(row)]
    data, change = data.copy(), np.zeros(len(data) + 1, np.int8)
    # the byte behind a word that another one follows is white space, and becomes the joining space
    data[stop[followed]] = 32
    stop[followed] += 1
    change[start] += 1
    change[stop] -= 1
    sizes = np.bincount(row, stop - start, minlength=len(words.first) - 1).astype(np.int64)
    kept = data[np.cumsum(change[:-1], dtype=np.int8) > 0]
    offsets = np.append(0, np.cumsum(sizes)).astype(np.int32)
    return pa.Array.from_buffers(pa.string(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(kept)])


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of each text's ``width``-word shingles, with A to Z folded; a shorter text is one shingle."""
    data, offsets = text_bytes(texts)
    for a, b in runs(offsets):
        words = find_words(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], lower=True)
        hashes = windows(words.hashes, width)
        for first, last in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
            if last - first >= width:
                yield np.unique(hashes[first : last - width + 1])
            else:
                yield windows(words.hashes[first:last], last - first) if last > first else hashes[:0]

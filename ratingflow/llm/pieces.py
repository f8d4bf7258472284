"""Encoding with a SentencePiece model that keeps each piece's place in the original text.

The model's normalisation is done here, byte by byte where it changes
anything: the longest prefix found in its compiled character map is replaced,
and every byte of the result remembers the original bytes that it stands for.
Pieces, found on the normalised text, are then projected back to spans.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingflow.llm.text import runs, text_bytes

SPACE = "▁"
SPACE_BYTES = SPACE.encode()
CACHED_WORDS = 50_000
USER_DEFINED = 4


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """The numbered fields of a protocol buffer message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        number, kind = divmod(varint(), 8)
        if kind == 0:
            yield number, varint()
        else:
            size = varint() if kind == 2 else {1: 8, 5: 4}[kind]
            at += size
            yield number, message[at - size : at]


class CharacterMap:
    """The compiled map from byte strings to their replacements: a double-array trie and its texts."""

    def __init__(self, compiled: bytes):
        (size,) = struct.unpack_from("<I", compiled)
        self.units = struct.unpack_from(f"<{size // 4}I", compiled, 4)
        self.texts = compiled[4 + size :]

    def longest(self, data: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest key that starts at ``at``."""
        found, node = None, self._children(0, self.units[0])
        for end in range(at, len(data)):
            node ^= data[end]
            unit = self.units[node]
            if unit & 0x800000FF != data[end]:
                break
            node = self._children(node, unit)
            if unit >> 8 & 1:
                found = end + 1 - at, self.units[node] & 0x7FFFFFFF
        if found:
            length, start = found
            return length, self.texts[start : self.texts.index(b"\0", start)]
        return None

    @staticmethod
    def _children(node: int, unit: int) -> int:
        return node ^ (unit >> 10) << ((unit & 0x200) >> 6)


class PieceEncoder:
    """Encodes texts as the sentencepiece library does, and tells which bytes each piece covers."""

    def __init__(self, model_path: str):
        with open(model_path, "rb") as file:
            model = file.read()
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        spec: dict[int, int | bytes] = {}
        suffix, own = 0, []
        for number, value in _fields(model):
            if number == 3:
                spec |= dict(_fields(value))
            elif number == 2:
                suffix = dict(_fields(value)).get(24, 0)
            elif number == 1 and (piece := dict(_fields(value))).get(3) == USER_DEFINED:
                own.append(piece[1])
        self.map = CharacterMap(spec[2]) if spec.get(2) else None
        self.dummy, self.trim, self.escape = (bool(spec.get(number, 1)) for number in (3, 4, 5))
        self.suffix = bool(suffix)
        self.own = re.compile(b"|".join(map(re.escape, sorted(own, key=len, reverse=True)))) if own else None
        # the same pieces without normalisation: an empty map, no added and no trimmed spaces
        plain = b"\x12\x00\x18\x00\x20\x00\x28\x00"
        self.plain = sentencepiece.SentencePieceProcessor(model_proto=model + b"\x1a" + bytes([len(plain)]) + plain)
        pieces = [self.library.id_to_piece(i) for i in range(self.library.get_piece_size())]
        self.lengths = np.array(
            [1 if self.library.is_byte(i) else len(piece.encode()) for i, piece in enumerate(pieces)], np.int64
        )
        # words can be encoded one by one if no piece continues past the start of a word
        self.by_word = not self.suffix and not own and not any(re.search(f"[^{SPACE}]{SPACE}", x) for x in pieces)
        self.by_word &= bool(self.library.is_byte(self.library.piece_to_id("<0x41>")))
        self.words: dict[str, bytes] = {}
        self.split = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+").findall

    def normalize(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """The normalised text, and for each of its bytes and its end the place in ``text``."""
        if not self.map and not self.trim and not self.own:
            return self._only_spaces(text)
        out, places, at, space = bytearray(), [], 0, self.trim
        mark = SPACE_BYTES if self.escape else b" "
        while at < len(text):
            if self.own and (match := self.own.match(text, at)):
                length, part = match.end() - at, match.group()
            elif not (self.map and (found := self.map.longest(text, at))):
                length = next(n for first, n in ((0xF0, 4), (0xE0, 3), (0xC0, 2), (0, 1)) if text[at] >= first)
                part = text[at : at + length]
            else:
                length, part = found
            while space and part.startswith(b" "):
                part = part[1:]
            if part:
                if not out and self.dummy and not self.suffix:
                    out += mark
                    places += [at] * len(mark)
                shown = part.replace(b" ", mark)
                out += shown
                places += [at] * len(shown)
                space = self.trim and part.endswith(b" ")
            at += length
        end = len(text)
        while self.trim and out.endswith(mark):
            del out[-len(mark) :]
            end = places[-len(mark)]
            del places[-len(mark) :]
        if out and self.dummy and self.suffix:
            out += mark
            places += [end] * len(mark)
        return bytes(out), np.array([*places, end])

    def _only_spaces(self, text: bytes) -> tuple[bytes, np.ndarray]:
        if not text:
            return b"", np.zeros(1, np.int64)
        width = np.ones(len(text), np.int64)
        if self.escape:
            width[np.frombuffer(text, np.uint8) == 32] = len(SPACE_BYTES)
        mark = SPACE_BYTES if self.escape else b" "
        lead = mark if self.dummy and not self.suffix else b""
        tail = mark if self.dummy and self.suffix else b""
        places = [np.zeros(len(lead), np.int64), np.repeat(np.arange(len(text)), width)]
        return lead + text.replace(b" ", mark) + tail, np.concatenate([*places, np.full(len(tail) + 1, len(text))])

    def segment(self, text: str) -> np.ndarray:
        """Ids of the pieces of a normalised text."""
        if not self.by_word:
            return np.array(self.plain.encode(text), np.int32)
        words, known = self.split(text), self.words
        new = [word for word in set(words) if word not in known]
        if new:
            if len(known) + len(new) > CACHED_WORDS:
                known.clear()
                new = list(set(words))
            for word, ids in zip(new, self.plain.encode(new, num_threads=1), strict=True):
                known[word] = np.array(ids, np.int32).tobytes()
        return np.frombuffer(b"".join([known[word] for word in words]), np.int32)

    def encode(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of a text's pieces and the first and last byte bounds of each in the text."""
        normal, places = self.normalize(text)
        ids = self.segment(normal.decode())
        ends = np.cumsum(self.lengths[ids])
        if len(ids) and ends[-1] != len(normal):
            return self._by_surface(normal, places)
        return ids, places[ends - self.lengths[ids]], places[ends]

    def _by_surface(self, normal: bytes, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Spans where unknown pieces stand for text of any length."""
        found = self.plain.encode(normal.decode(), return_type="proto").pieces
        ends = np.cumsum([len(piece.surface.encode()) for piece in found])
        starts = np.append(0, ends[:-1])
        return np.array([piece.id for piece in found], np.int32), places[starts], places[ends]


@cache
def load_encoder(model_path: str) -> PieceEncoder:
    return PieceEncoder(model_path)


def encode_pieces(docs: DataFrame, model_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode each whole text with begin and end ids, and decode the ids again.

    Returns one row per input row: the id, ``ids``, ``starts`` and ``ends``
    (the bytes of the original text that each id stands for; the begin and end
    ids are empty spans) and ``decoded``. A null text counts as empty. Other
    columns are ignored. The model must lie at ``model_path`` on every machine.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(model_path)
        begin, end = (np.array([i], np.int32) for i in (encoder.library.bos_id(), encoder.library.eos_id()))
        for batch in batches:
            data, offsets = text_bytes(batch["text"])
            for a, b in runs(offsets):
                ids, starts, ends = [], [], []
                for first, last in zip(offsets[a:b].tolist(), offsets[a + 1 : b + 1].tolist(), strict=True):
                    found, start, stop = encoder.encode(data[first:last].tobytes())
                    ids.append(np.concatenate([begin, found, end]))
                    starts.append(np.concatenate([[0], start, [last - first]]).astype(np.int32))
                    ends.append(np.concatenate([[0], stop, [last - first]]).astype(np.int32))
                bounds = pa.array(np.cumsum([0, *map(len, ids)]).astype(np.int32))
                lists = (pa.ListArray.from_arrays(bounds, pa.array(np.concatenate(x))) for x in (ids, starts, ends))
                decoded = [encoder.library.decode(row.tolist()) for row in ids]
                yield pa.record_batch([batch["id"].slice(a, b - a), *lists, pa.array(decoded, pa.string())], names)

    names = [id_column, "ids", "starts", "ends", "decoded"]
    kinds = f"`{id_column}` long, ids array<int>, starts array<int>, ends array<int>, decoded string"
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return texts.mapInArrow(encode, kinds)

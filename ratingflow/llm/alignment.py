"""Two tokenizers' tokens for the same text, aligned by the bytes that they cover.

The start of each token is looked up among the other side's starts, which finds
the token that covers it. Both directions together give all overlaps, and those
that end on the same byte are links, which cut a text into groups: the smallest
stretches that both sides spell with whole tokens.

Neither side has tokens that reach from one word into the next, so texts are cut
between words, and a word that was aligned before needs no second look.

Two linked tokens end on the same byte, so one spells the end of the other. The
vocabularies alone therefore tell which pairs can ever be linked, and counters
of these pairs have a fixed size however large the corpus is.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingflow.llm.text import runs, text_bytes
from ratingflow.llm.token_counts import TokenEncoder
from ratingflow.llm.totals import sum_arrays
from ratingflow.session import run_dir

# Between two characters other than white space, a space always starts a token.
BORDER = re.compile(r"(?<=\S) (?=\S)")
JOINED = 64
# Texts are taken in runs of about this many bytes, which bounds memory together with the remembered words.
RUN_BYTES = 1 << 20
CACHED_CHARS = 2_000_000
ROW_GROUP_BYTES = 16 << 20
ROWS = 500


def _byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in byte-level vocabularies: visible ones for themselves, others from U+0100 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {chr(256 + i): byte for i, byte in enumerate(hidden)}


@dataclass
class Side:
    """A tokenizer and the bytes that each of its ids spells."""

    encoder: TokenEncoder | sentencepiece.SentencePieceProcessor
    spelled: list[bytes]

    def __post_init__(self):
        self.lengths = np.array([len(token) for token in self.spelled], np.int64)

    def encode(self, texts: list[str]) -> Iterator[int]:
        """The ids of texts, each behind one space, which models of pieces add themselves."""
        if isinstance(self.encoder, TokenEncoder):
            return chain.from_iterable(self.encoder.encode_ordinary(f" {text}") for text in texts)
        return chain.from_iterable(self.encoder.encode(texts, num_threads=1))


@cache
def load_byte_level(path: str) -> Side:
    """A byte-level BPE vocabulary stored as JSON, without its special tokens."""
    letters = _byte_letters()
    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    special = {token["id"] for token in stored["added_tokens"]}
    vocabulary = stored["model"]["vocab"]
    ranks = {bytes(letters[x] for x in token): i for token, i in vocabulary.items() if i not in special}
    spelled = [b""] * (max(vocabulary.values()) + 1)
    for token, i in ranks.items():
        spelled[i] = token
    return Side(TokenEncoder(ranks), spelled)


@cache
def load_pieces(path: str) -> Side:
    """A SentencePiece model; control pieces spell nothing."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    spelled = []
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            spelled.append(bytes([int(piece[3:5], 16)]))
        else:
            spelled.append(b"" if model.is_control(i) or model.is_unknown(i) else piece.replace("\N{LOWER ONE EIGHTH BLOCK}", " ").encode())
    return Side(model, spelled)


@cache
def linkable(a_path: str, b_path: str) -> np.ndarray:
    """All pairs of ids in which one token spells the end of the other, as sorted numbers."""
    a_side, b_side = load_byte_level(a_path), load_pieces(b_path)
    named = [defaultdict(list), defaultdict(list)]
    for names, side in zip(named, (a_side, b_side), strict=True):
        for i, token in enumerate(side.spelled):
            names[token].append(i)
    pairs = set()
    for i, token in enumerate(a_side.spelled):
        pairs |= {(i, j) for start in range(len(token)) for j in named[1].get(token[start:], ())}
    for j, token in enumerate(b_side.spelled):
        pairs |= {(i, j) for start in range(len(token)) for i in named[0].get(token[start:], ())}
    return np.array(sorted(a * len(b_side.spelled) + b for a, b in pairs), np.int64)


class Aligner:
    """Aligns the tokens of two sides, and remembers the stretches of text between spaces that it has seen."""

    def __init__(self, a_side: Side, b_side: Side):
        self.sides = a_side, b_side
        # byte-level vocabularies split texts in front of such spaces; models of pieces may hold longer ones
        self.whole = any(re.search(rb"[^ ] ", token) for token in b_side.spelled)
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.chars = 0
        self.fits: list[bool] = []
        # ids and group sizes of both sides for all known stretches, and where each stretch begins in them
        self.values = [[np.zeros(0, np.int32)] for _ in range(4)]
        self.bounds = [[np.zeros(1, np.int64)] for _ in range(4)]

    def learn(self, stretches: list[str]) -> None:
        """Align new stretches, encoded together where nothing but single spaces lies between them."""
        text = b"".join([f" {stretch}".encode() for stretch in stretches])
        joined = [" ".join(stretches[k : k + JOINED]) for k in range(0, len(stretches), JOINED)]
        ids = [np.fromiter(side.encode(joined), np.int32) for side in self.sides]
        fits = all(b"".join([side.spelled[i] for i in own.tolist()]) == text for side, own in zip(self.sides, ids, strict=True))
        if not fits and len(stretches) > 1:
            # a side changes some stretch: halve the list until that one stands alone
            self.learn(stretches[: len(stretches) // 2])
            self.learn(stretches[len(stretches) // 2 :])
            return
        stops = np.cumsum([len(stretch.encode()) + 1 for stretch in stretches])
        if not fits:
            ids = [own[:0] for own in ids]
        frames = []
        for side, own in zip(self.sides, ids, strict=True):
            end = np.cumsum(side.lengths[own])
            start = end - side.lengths[own]
            text = np.searchsorted(stops, start, "right")
            frames.append(pd.DataFrame({"text": text, "start": start, "end": end, "token": np.arange(len(own))}))
        a, b = frames
        # tokens that start together are found from the a side; the other direction adds the rest
        covering = [
            pd.merge_asof(a, b, on="start", by="text", suffixes=("_a", "_b")),
            pd.merge_asof(b, a, on="start", by="text", suffixes=("_b", "_a"), allow_exact_matches=False),
        ]
        links = [pairs.loc[pairs["end_a"] == pairs["end_b"], ["token_a", "token_b"]] for pairs in covering]
        links = pd.concat(links).astype("int64").sort_values("token_a")
        text = a["text"].to_numpy()[links["token_a"].to_numpy()]
        found = [(own, frame["text"]) for own, frame in zip(ids, frames, strict=True)]
        found += [(np.diff(links[name].to_numpy(), prepend=-1).astype(np.int32), text) for name in ("token_a", "token_b")]
        for values, bounds, (own, text) in zip(self.values, self.bounds, found, strict=True):
            bounds.append(bounds[-1][-1] + np.cumsum(np.bincount(text, minlength=len(stretches))))
            values.append(own)
        self.fits += [fits] * len(stretches)
        self.known |= {stretch: i for i, stretch in enumerate(stretches, len(self.known))}
        self.chars += len(stops) + int(stops[-1])

    def align(self, texts: list[str]) -> list[pa.Array]:
        """For each text the ids of both sides, and how many tokens of each side every group has."""
        if self.chars > CACHED_CHARS:
            self.forget()
        parts = [[text] if self.whole else BORDER.split(text) for text in texts]
        new = set().union(*parts).difference(self.known)
        if joined := [stretch for stretch in new if stretch and not stretch[0].isspace() and not stretch[-1].isspace()]:
            self.learn(joined)
        for stretch in new.difference(joined):
            self.learn([stretch])
        self.values, self.bounds = ([[np.concatenate(own)] for own in side] for side in (self.values, self.bounds))
        at = np.fromiter(map(self.known.__getitem__, chain.from_iterable(parts)), np.int64)
        first = np.cumsum([0, *map(len, parts)])[:-1]
        fits = np.repeat(np.logical_and.reduceat(np.array(self.fits)[at], first), np.diff(np.append(first, len(at))))
        lists = []
        for (values,), (bounds,) in zip(self.values, self.bounds, strict=True):
            sizes = np.where(fits, bounds[at + 1] - bounds[at], 0)
            before = np.cumsum(sizes) - sizes
            own = values[np.repeat(bounds[at] - before, sizes) + np.arange(sizes.sum())]
            lists.append(pa.ListArray.from_arrays(pa.array(np.append(before[first], len(own)).astype(np.int32)), pa.array(own)))
        return lists


@cache
def load_aligner(a_path: str, b_path: str) -> Aligner:
    return Aligner(load_byte_level(a_path), load_pieces(b_path))


Lists = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def _links(lists: list[pa.Array], pairs: np.ndarray, width: int) -> pa.ListArray:
    """For each link of each text, the place of its two ids among all linkable pairs."""
    ids, sizes = lists[:2], lists[2:]
    a, b = (own.values.to_numpy()[np.cumsum(size.values.to_numpy()) - 1] for own, size in zip(ids, sizes, strict=True))
    places = np.searchsorted(pairs, a.astype(np.int64) * width + b).astype(np.int32)
    return pa.ListArray.from_arrays(sizes[0].offsets, pa.array(places))


def _summaries(lists: list[pa.Array], summary: Callable[[Lists], str]) -> list[pa.Array]:
    """How many tokens both sides have for each text, and the caller's summary of its lists."""
    offsets = [own.offsets.to_numpy() for own in lists]
    values = [own.values.to_numpy() for own in lists]
    rows = range(len(lists[0]))
    found = [summary(tuple(own[at[i] : at[i + 1]] for own, at in zip(values, offsets, strict=True))) for i in rows]
    return [*(own.value_lengths().cast(pa.int64()) for own in lists[:2]), pa.array(found, pa.string())]


def align_tokens(
    docs: DataFrame,
    a_path: str,
    b_path: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    summary: Callable[[Lists], str] | None = None,
) -> DataFrame:
    """Align the tokens of a byte-level BPE vocabulary (a) with those of a SentencePiece model (b).

    Both encode each whole text behind one space. Returns one row per input
    row: the id; ``a_ids`` and ``b_ids``; ``a_sizes`` and ``b_sizes``, the
    number of tokens on each side of every group; and for the link that ends
    each group ``counts``, how many links of all texts join the same two ids,
    and ``best``, whether no other id is linked with the same b id more often.
    With ``summary``, a function of a text's four lists, the lists are not
    kept, and the row has ``n_a``, ``n_b`` and ``summary`` in their place.

    A text that is null or empty, or that a side changes (as models that
    normalise do), has no tokens: all lists are empty. Ids may be null or
    repeated. Other columns are ignored. Both files must lie at their paths on
    every machine. The aligned tokens are written once to the shared folder.
    """
    spark = docs.sparkSession
    columns = ["a_ids", "b_ids", "a_sizes", "b_sizes"] if summary is None else ["n_a", "n_b", "summary"]
    types = ["array<int>"] * 4 if summary is None else ["long", "long", "string"]
    kinds = ", ".join(f"`{name}` {kind}" for name, kind in zip([id_column, *columns], ["long", *types], strict=True))
    pairs, width = linkable(a_path, b_path), len(load_pieces(b_path).spelled)
    size = len(pairs)
    known = spark.sparkContext.broadcast(pairs)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = load_aligner(a_path, b_path)
        for batch in batches:
            _, offsets = text_bytes(batch["text"])
            for a, b in runs(offsets, RUN_BYTES):
                lists = aligner.align(pc.fill_null(batch["text"].slice(a, b - a), "").to_pylist())
                shown = lists if summary is None else _summaries(lists, summary)
                links = _links(lists, known.value, width)
                yield pa.record_batch([batch["id"].slice(a, b - a), *shown, links], [id_column, *columns, "links"])

    path = f"{run_dir(spark, 'alignment')}/tokens"
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    aligned = texts.mapInArrow(align, f"{kinds}, links array<int>")
    aligned.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)
    aligned = spark.read.parquet(path)

    def count(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(size, np.int64)
        for batch in batches:
            for a in range(0, len(batch), ROWS):
                total += np.bincount(batch["links"].slice(a, ROWS).flatten().to_numpy(), minlength=len(total))
        return total

    counts = sum_arrays(aligned.select("links"), count, size)
    highest = np.zeros(width, np.int64)
    np.maximum.at(highest, pairs % width, counts)
    found = spark.sparkContext.broadcast((counts, counts == highest[pairs % width]))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, len(batch), ROWS):
                part = batch.slice(a, ROWS)
                links = part["links"].flatten().to_numpy()
                bounds = pa.array(np.append(0, np.cumsum(part["links"].value_lengths().to_numpy())).astype(np.int32))
                judged = [pa.ListArray.from_arrays(bounds, pa.array(values[links])) for values in found.value]
                yield pa.record_batch([*part.columns[:-1], *judged], [id_column, *columns, "counts", "best"])

    return aligned.mapInArrow(judge, f"{kinds}, counts array<long>, best array<boolean>")

"""Exact histogram of document lengths in tokens, with totals for every context limit."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import cache, cached_property

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratingflow.session import shared_dir

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLOCK = 1024


# The split pattern gives up on white space of about a million characters.
LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{100000,}")


class TokenEncoder:
    """Encodes texts of any length with the ranks of a byte-level vocabulary."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.ranks = ranks
        self.encoding = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})

    @cached_property
    def unsplit(self) -> tiktoken.Encoding:
        """The same vocabulary, where a whole text is one stretch to merge."""
        return tiktoken.Encoding("unsplit", pat_str=r"(?s:.+)", mergeable_ranks=self.ranks, special_tokens={})

    def encode_ordinary(self, text: str) -> list[int]:
        """The ids of a text; strings of special tokens are ordinary text."""
        ids, at = [], 0
        for space in LONG_SPACE.finditer(text) if len(text) > 100_000 else ():
            # white space is one stretch up to its last character, which goes with what follows
            end = space.end() - (space.end() < len(text))
            ids += self.encoding.encode_ordinary(text[at : space.start()]) + self.unsplit.encode_ordinary(text[space.start() : end])
            at = end
        return ids + self.encoding.encode_ordinary(text[at:]) if at else self.encoding.encode_ordinary(text)


@cache
def load_encoding(ranks_path: str) -> TokenEncoder:
    """Read a rank file: lines of a base64 token and its rank."""
    with open(ranks_path, "rb") as lines:
        return TokenEncoder({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})


def count_tokens(docs: DataFrame, ranks_path: str, text_column: str = "text") -> DataFrame:
    """The number of tokens of each text, as ``n_tokens``; null and empty texts have none.

    The rank file must lie at ``ranks_path`` on every machine. Strings of
    special tokens are read as ordinary text.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks_path)
        for batch in batches:
            lengths = [len(encoding.encode_ordinary(text.as_py() or "")) for text in batch[0]]
            yield pa.record_batch({"n_tokens": pa.array(lengths, pa.int64())})

    return docs.select(F.col(text_column)).mapInArrow(count, "n_tokens long")


def length_histogram(docs: DataFrame, ranks_path: str, text_column: str = "text") -> DataFrame:
    """One row for each document length, answering what a context limit of that length costs.

    ``documents`` have exactly ``n_tokens`` tokens. Of all documents,
    ``documents_above`` are longer, ``share_within`` is the fraction that fits
    whole (the smallest length with a share of q is the q-quantile),
    ``tokens_within`` are the tokens of those that fit, and
    ``tokens_truncated`` are all tokens left if longer documents are cut to
    the limit. Between two listed lengths, each token of limit adds
    ``documents_above`` of the lower one. An empty table gives no rows.
    """
    shared_dir(docs.sparkSession)
    lengths = count_tokens(docs, ranks_path, text_column).groupBy("n_tokens").agg(F.count("*").alias("documents"))
    lengths = lengths.checkpoint()
    lengths = lengths.withColumn("tokens", F.col("n_tokens") * F.col("documents"))
    lengths = lengths.withColumn("block", F.floor(F.col("n_tokens") / BLOCK))
    # suffix sums within blocks of lengths, then over the few block totals
    above = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    blocks = lengths.groupBy("block").agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    blocks = blocks.select(
        "block",
        F.coalesce(F.sum("documents").over(above), F.lit(0)).alias("later_documents"),
        F.coalesce(F.sum("tokens").over(above), F.lit(0)).alias("later_tokens"),
    )
    totals = lengths.agg(F.sum("documents").alias("all_documents"), F.sum("tokens").alias("all_tokens"))
    longer = Window.partitionBy("block").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    return (
        lengths.withColumn("documents_above", F.coalesce(F.sum("documents").over(longer), F.lit(0)))
        .withColumn("tokens_above", F.coalesce(F.sum("tokens").over(longer), F.lit(0)))
        .join(blocks, "block")
        .join(F.broadcast(totals))
        .withColumn("documents_above", F.col("documents_above") + F.col("later_documents"))
        .withColumn("tokens_within", F.col("all_tokens") - F.col("tokens_above") - F.col("later_tokens"))
        .select(
            "n_tokens",
            "documents",
            "documents_above",
            (1 - F.col("documents_above") / F.col("all_documents")).alias("share_within"),
            "tokens_within",
            (F.col("tokens_within") + F.col("documents_above") * F.col("n_tokens")).alias("tokens_truncated"),
        )
    )

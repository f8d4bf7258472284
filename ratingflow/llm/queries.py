"""Corpus jobs over a folder of Parquet tables, with the settings used in production."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingflow.llm.alignment import align_tokens
from ratingflow.llm.fingerprints import compare_edits
from ratingflow.llm.language import identify_languages, learn_languages
from ratingflow.llm.mixing import mix_sources
from ratingflow.llm.near_duplicates import near_duplicates
from ratingflow.llm.nearest import highest_products
from ratingflow.llm.passages import remove_repeated_passages
from ratingflow.llm.pieces import encode_pieces
from ratingflow.llm.quality import learn_quality, score_quality
from ratingflow.llm.sketched_duplicates import sketched_duplicates
from ratingflow.llm.token_counts import length_histogram
from ratingflow.llm.warc import read_warc, record_number, write_warc
from ratingflow.session import run_dir
from ratingflow.sources.tables import read_table

PIECE_MODEL = "piece_bpe_32k.model"
RANKS = "byte_bpe_50k.tiktoken"
BYTE_LEVEL = "byte_bpe_50k.json"
ACCEPTED = 0.3


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(number: str, folds: int) -> Column:
    """The part, from 0, that a row belongs to by its id; one part is held out of training."""
    return F.crc32(F.col(number).cast("string")) % folds


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = read_table(spark, folder, "documents")
    model = learn_languages(docs.filter(fold("doc_id", 4) != 2))
    found = identify_languages(docs, model)
    return found.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score", "languages")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learned from four fifths of the labels."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = learn_quality(docs, read_table(spark, folder, "labels").filter(fold("doc_id", 5) != 0))
    return score_quality(docs, model).select(
        "doc_id",
        (fold("doc_id", 5) == 0).alias("held_out"),
        "score",
        (F.col("score") >= ACCEPTED).cast("int").alias("predicted"),
    )


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near copies."""
    return near_duplicates(read_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document once passages that an earlier one holds are gone."""
    cut = remove_repeated_passages(read_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def token_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """How many documents and tokens fit each context limit."""
    return length_histogram(read_table(spark, folder, "documents"), tokenizer_path(RANKS))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often a weighted mix of sources takes every document."""
    mixed = mix_sources(read_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def piece_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's piece ids and of the text that they decode to."""
    encoded = encode_pieces(read_table(spark, folder, "documents"), tokenizer_path(PIECE_MODEL))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, ends = batch["ids"].flatten().to_numpy(), np.cumsum(batch["ids"].value_lengths().to_numpy())
            found = [hashlib.sha256(part.astype("<u4").tobytes()).hexdigest() for part in np.split(ids, ends[:-1])]
            yield pa.record_batch([batch["doc_id"], pa.array(np.diff(ends, prepend=0), pa.int64()), pa.array(found), batch["decoded"]], names)

    names = ["doc_id", "n_tokens", "ids_sha256", "decoded"]
    digested = encoded.select("doc_id", "ids", "decoded").mapInArrow(
        digest, "doc_id long, n_tokens long, ids_sha256 string, decoded string"
    )
    return digested.select("doc_id", "n_tokens", "ids_sha256", F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def fingerprint_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document before and after an edit."""
    return compare_edits(read_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all vectors."""
    vectors = read_table(spark, folder, "embeddings")
    return highest_products(vectors, vectors.filter(F.col("vec_id") % 50 == 0))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archives back, and list what each record holds."""
    path = f"{run_dir(spark, 'archive')}/pages"
    write_warc(read_table(spark, folder, "pages"), path)
    records = read_warc(spark, path).select(
        record_number(F.col("record_id")).alias("page_id"),
        F.octet_length("payload").cast("long").alias("own_bytes"),
        F.coalesce(F.sha1("payload"), F.regexp_replace("payload_digest", "^sha1:", "")).alias("payload_digest"),
        "record_type",
        record_number(F.col("refers_to")).alias("refers_to"),
    ).checkpoint()
    # a revisit's payload is that of the record it refers to; equal digests mean equal payloads
    lengths = records.filter("own_bytes is not null").groupBy("payload_digest").agg(F.max("own_bytes").alias("payload_bytes"))
    return records.join(lengths, "payload_digest", "left").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


@cache
def _digits(count: int) -> np.ndarray:
    """The decimal digits of the numbers below ``count`` and a comma, in lines filled up with zero bytes."""
    spelled = np.array([f"{number}" for number in range(count)], "S")
    return np.column_stack([spelled.view(np.uint8).reshape(count, -1), np.full(count, ord(","), np.uint8)])


def _groups_digest(lists: tuple[np.ndarray, ...]) -> str:
    """Digest of a text's groups of ids, written as ``a1,a2|b1;a3|b2,b3``; empty without tokens."""
    a_ids, b_ids, a_sizes, b_sizes = lists
    if not len(a_ids):
        return ""
    group = np.arange(len(a_sizes))
    a_before, b_before = (np.cumsum(sizes) - sizes for sizes in (a_sizes, b_sizes))
    numbers = np.empty(len(a_ids) + len(b_ids), np.int64)
    numbers[np.arange(len(a_ids)) + b_before[np.repeat(group, a_sizes)]] = a_ids
    numbers[np.arange(len(b_ids)) + (a_before + a_sizes)[np.repeat(group, b_sizes)]] = b_ids
    # one line of bytes per number: its digits, filled up with zero bytes, and the mark behind it
    lines = _digits(1 << int(numbers.max()).bit_length())[numbers]
    lines[a_before + b_before + a_sizes - 1, -1] = ord("|")
    lines[a_before + b_before + a_sizes + b_sizes - 1, -1] = ord(";")
    return hashlib.sha256(lines[lines > 0][:-1].tobytes()).hexdigest()


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies group together in every document, and how usual its links are."""
    docs = read_table(spark, folder, "documents")
    aligned = align_tokens(docs, tokenizer_path(BYTE_LEVEL), tokenizer_path(PIECE_MODEL), summary=_groups_digest)
    # each group ends with one link
    links = F.size("counts").cast("long")
    return aligned.select(
        "doc_id",
        "n_a",
        "n_b",
        links.alias("n_groups"),
        links.alias("n_links"),
        F.expr("aggregate(best, 0L, (n, x) -> if(x, n + 1, n))").alias("n_best"),
        F.expr("aggregate(counts, 0L, (n, x) -> n + x)").alias("count_sum"),
        F.col("summary").alias("groups_sha256"),
    )


def sketched_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of close copies, and whether it stands for that group."""
    return sketched_duplicates(read_table(spark, folder, "documents"))

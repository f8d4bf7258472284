"""From raw documents to token ids: five stages, each written as Parquet before the next one starts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingflow.llm.mixing import mix_sources
from ratingflow.llm.near_duplicates import near_duplicates
from ratingflow.llm.passages import remove_repeated_passages
from ratingflow.llm.pieces import encode_pieces
from ratingflow.llm.quality import learn_quality, score_quality
from ratingflow.llm.queries import ACCEPTED, PIECE_MODEL, tokenizer_path
from ratingflow.llm.totals import split_by_keys
from ratingflow.session import run_dir, shared_dir
from ratingflow.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = learn_quality(docs, read_table(spark, sf_dir, "labels"))
    scored = score_quality(docs, model, score_column="quality_score")
    return scored.filter(F.col("quality_score") >= ACCEPTED).select(*docs.columns)


def drop_repeated_rows(docs: DataFrame) -> DataFrame:
    """Keep one of equal rows; ``row_key``, a hash of all columns, then names each row."""
    # hashes skip nulls, so the places of nulls are hashed too
    key = F.xxhash64(*docs.columns, *(F.col(name).isNull() for name in docs.columns))
    keyed = docs.withColumn("row_key", key)
    repeated = keyed.groupBy("row_key").count().filter("count > 1").select("row_key").checkpoint()
    if repeated.isEmpty():
        return keyed
    # only texts of repeated rows are shuffled
    several, once = split_by_keys(keyed, repeated)
    return once.unionByName(several.dropDuplicates(["row_key"]))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near copies: that with the smallest id, where null comes last.

    Rows are told apart by all their columns, so ids may be null or repeated.
    """
    shared_dir(spark)
    rows = drop_repeated_rows(docs)
    groups = near_duplicates(rows, "row_key").select("row_key", "component_id")
    members = groups.join(rows.select("row_key", "doc_id"), "row_key").checkpoint()
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).getField("row_key")
    kept = members.groupBy("component_id").agg(first.alias("row_key")).select("row_key")
    copies = members.select("row_key").join(kept, "row_key", "left_anti").checkpoint()
    # texts of rows that are surely no copies are not shuffled
    doubtful, sure = split_by_keys(rows, copies)
    return sure.unionByName(doubtful.join(copies, "row_key", "left_anti")).select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; documents with nothing left go, untouched ones stay as they are."""
    cut = remove_repeated_passages(docs, keep=docs.columns).filter("n_removed = 0 or n_removed < n_words")
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("row.text"))
    changed = {"text": text, "n_chars": F.when(F.col("n_removed") > 0, F.char_length(text)).otherwise(F.col("row.n_chars"))}
    return cut.select(*(changed.get(name, F.col(f"row.`{name}`")).alias(name) for name in docs.columns))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target shares."""
    copies = mix_sources(docs).groupBy(F.col("doc_id").alias("id")).agg(F.max("copies").cast("int").alias("copies"))
    mixed = docs.join(copies.filter("copies > 0"), F.col("doc_id").eqNullSafe(F.col("id")))
    return mixed.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The piece ids of each document, ready for training."""
    return encode_pieces(docs, tokenizer_path(PIECE_MODEL)).select("doc_id", "ids")


STAGES = [
    ("quality", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_to_weights),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; stage output goes to the shared folder."""
    folder = run_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

"""Near copies found through MinHash sketches, and confirmed on whole sets.

A sketch holds the least value of each of many hash functions over a document's
shingles. Two sketches agree in a place as often as the sets are alike, so
documents whose sketches agree in a whole band of places are candidates.
Candidates are compared batch by batch: after each batch of places, the agreement
so far gives the posterior distribution of the similarity, and a pair goes as
soon as it is alike enough with less than a chosen probability. The rest are
compared exactly.

Equal sets count as one. Members of a bucket are compared in blocks of bounded
size. In a bucket of more than one block, members are first compared with one of
them: those linked with it form one group, which needs no comparison within itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingflow.llm.components import connected_components
from ratingflow.llm.text import BASE, mix, shingle_sets
from ratingflow.llm.totals import key_filter
from ratingflow.session import shared_dir

WORDS = 3
PERCENT = 85
# A pair at the limit shares no band with a probability below one in a million.
BANDS, ROWS = 24, 5
PLACES = BANDS * ROWS
BATCH = 24
MISS = 1e-6
BLOCK = 512
# As many shingles as fit a processor's cache.
CACHED = 1 << 15
FACTORS = mix(np.arange(1, PLACES + 1, dtype=np.uint64) * np.uint64(BASE)) | np.uint64(1)

Batches = Iterator[pa.RecordBatch]


def sketches(sets: list[np.ndarray]) -> np.ndarray:
    """One line of least hash values for each set; none may be empty."""
    found = np.empty((len(sets), PLACES), np.uint32)
    ends = np.cumsum([0, *map(len, sets)])
    first = 0
    while first < len(sets):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + CACHED, "right")) - 1)
        values, starts = np.concatenate(sets[first:last]), ends[first:last] - ends[first]
        for place, factor in enumerate(FACTORS):
            found[first:last, place] = np.minimum.reduceat(values * factor >> np.uint64(32), starts)
        first = last
    return found


@cache
def least_matches(percent: int, miss: float = MISS) -> tuple[int, ...]:
    """After each batch of places, the fewest matches that leave a similarity of ``percent`` % a chance above ``miss``."""
    alike = (np.arange(20_000) + 0.5) / 20_000
    # one byte of each value is compared, so unlike places agree once in 256 times
    match = alike + (1 - alike) / 256
    needed = []
    for places in range(BATCH, PLACES + 1, BATCH):
        matches = np.arange(places + 1)[:, None]
        chance = matches * np.log(match) + (places - matches) * np.log1p(-match)
        chance = np.exp(chance - chance.max(1, keepdims=True))
        above = chance[:, alike >= percent / 100].sum(1) / chance.sum(1)
        needed.append(int(np.argmax(above >= miss)))
    return tuple(needed)


def _name(shingles: np.ndarray) -> int:
    return int(mix(shingles).sum(dtype=np.uint64).view(np.int64))


def _lists(values: np.ndarray, ends: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(values))


def _banded(width: int):
    """Each row's set size, the name of its set, and one key for each band of its sketch."""

    def banded(batches: Batches) -> Batches:
        for batch in batches:
            sets = list(shingle_sets(batch["text"], width))
            filled = [shingles for shingles in sets if len(shingles)]
            sketch = sketches(filled).reshape(len(filled), BANDS, ROWS).astype(np.uint64)
            keys = np.zeros((len(filled), BANDS), np.uint64)
            for row in range(ROWS):
                keys = mix(keys * np.uint64(BASE) + sketch[:, :, row])
            keys = mix(keys + np.arange(BANDS, dtype=np.uint64))
            ends = np.append(0, np.cumsum([BANDS * (len(shingles) > 0) for shingles in sets]))
            size, name = (pa.array(values, pa.int64()) for values in (map(len, sets), map(_name, sets)))
            yield pa.record_batch([batch["id"], size, name, _lists(keys.ravel().view(np.int64), ends)], ["id", "size", "node", "keys"])

    return banded


def _ids(batches: Batches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        ids = batch[0].to_numpy()
        yield mix(ids.view(np.uint64)), ids


def _whole_sets(wanted, width: int):
    """Name, sketch and set of the documents that a filter of ids lets through."""

    def whole(batches: Batches) -> Batches:
        for batch in batches:
            batch = batch.filter(pa.array(wanted.value.has(mix(batch["id"].to_numpy().view(np.uint64)))))
            sets = [shingles for shingles in shingle_sets(batch["text"], width) if len(shingles)]
            if sets:
                sketch = [row.tobytes() for row in sketches(sets).astype(np.uint8)]
                lists = _lists(np.concatenate(sets).view(np.int64), np.cumsum([0, *map(len, sets)]))
                yield pa.record_batch([pa.array(map(_name, sets), pa.int64()), pa.array(sketch), lists], ["node", "sketch", "shingles"])

    return whole


def find_links(sketch: np.ndarray, sets: list[np.ndarray], joined: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that join the members of a block into the same groups as all links do; ``joined`` ones are a group already."""
    needed, links = least_matches(percent), []
    group = np.where(joined, -1, np.arange(len(sets)))
    for i in range(len(sets) - 1):
        left = i + 1 + np.flatnonzero(group[i + 1 :] != group[i])
        matches = np.zeros(len(left), np.int64)
        for step, least in enumerate(needed):
            part = slice(step * BATCH, (step + 1) * BATCH)
            matches += (sketch[left, part] == sketch[i, part]).sum(1)
            left, matches = left[matches >= least], matches[matches >= least]
        for j in left.tolist():
            if group[i] != group[j]:
                common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if (100 + percent) * common >= percent * (len(sets[i]) + len(sets[j])):
                    links.append((i, j))
                    group[group == group[j]] = group[i]
    return links


def _compared(percent: int):
    """Links within each block; the rows of a block follow each other."""

    def links(table: pa.Table) -> pa.RecordBatch:
        sketch = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint8).reshape(-1, PLACES)
        sets = [row.values.to_numpy() for row in table["shingles"]]
        found = np.array(find_links(sketch, sets, table["near"].to_numpy(), percent), np.int64).reshape(-1, 2)
        nodes = table["node"].to_numpy()
        return pa.record_batch([pa.array(nodes[found[:, 0]]), pa.array(nodes[found[:, 1]])], ["a", "b"])

    def compared(batches: Batches) -> Batches:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([held, table]) if held is not None else table
            block = np.column_stack([table[name].to_numpy() for name in ("bucket", "low", "high")])
            cuts = [0, *(np.flatnonzero((block[1:] != block[:-1]).any(1)) + 1).tolist()]
            for first, last in pairwise(cuts):
                yield links(table.slice(first, last - first))
            # the last block may go on in the next batch
            held = table.slice(cuts[-1])
        if held is not None and len(held):
            yield links(held)

    return compared


def _near(percent: int):
    """Whether each row's set is linked with that of its bucket's pivot."""

    def near(batches: Batches) -> Batches:
        for batch in batches:
            pairs = [[row.values.to_numpy() for row in batch[name]] for name in ("shingles", "pivot_shingles")]
            sketch = [np.frombuffer(b"".join(batch[name].to_pylist()), np.uint8).reshape(-1, PLACES) for name in ("sketch", "pivot_sketch")]
            likely = (sketch[0] == sketch[1]).sum(1) >= least_matches(percent)[-1]
            common = [
                len(np.intersect1d(a, b, assume_unique=True)) if maybe else 0 for a, b, maybe in zip(*pairs, likely, strict=True)
            ]
            sizes = np.array([len(a) + len(b) for a, b in zip(*pairs, strict=True)])
            linked = (100 + percent) * np.array(common) >= percent * sizes
            yield pa.record_batch([batch["bucket"], batch["node"], batch["pivot"], pa.array(linked)], ["bucket", "node", "pivot", "near"])

    return near


def sketched_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = WORDS, percent: int = PERCENT
) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles have a Jaccard similarity of ``percent`` % or more.

    Letters A to Z are folded. A text of fewer words is one shingle; an empty
    or null text has none and is linked with nothing. Returns one row per
    input row: the id, ``n_shingles``, ``component_id``, the smallest id that
    links lead to, and ``kept``, true for the document that has this id. Rows
    that share an id count as one document. A null id has no component and is
    kept. Other columns are ignored. Every link is confirmed on whole sets of
    64-bit hashes; a link at the limit stays unseen with a probability of about
    two in a million, a closer one with less.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    rows = texts.mapInArrow(_banded(width), "id long, size long, node long, keys array<long>").checkpoint()
    # equal sets have one name, and the smallest id among their documents stands for them
    heads = rows.filter("size > 0 and id is not null").groupBy("node").agg(F.min("id").alias("id"))

    entries = rows.filter("id is not null").select("node", F.explode("keys").alias("key"))
    # near copies share many bands: buckets whose outermost members agree are read as one
    other = F.xxhash64("node")
    outer = entries.groupBy("key").agg(
        F.min("node").alias("a"), F.max("node").alias("b"), F.min(other).alias("c"), F.max(other).alias("d")
    )
    outer = outer.filter("a < b").select("key", F.xxhash64("a", "b", "c", "d").alias("bucket")).checkpoint()
    members = entries.join(outer, "key").select("bucket", "node").distinct().checkpoint()
    active = members.select("node").distinct().join(heads, "node").select("id").checkpoint()
    bits = min(30, max(16, active.count().bit_length() + 4))
    wanted = spark.sparkContext.broadcast(key_filter(active, _ids, shared=False, bits=bits))
    sets = texts.filter("id is not null").mapInArrow(_whole_sets(wanted, width), "node long, sketch binary, shingles array<long>")
    # copies hold the same set
    sets = sets.dropDuplicates(["node"]).checkpoint()

    large = members.groupBy("bucket").agg(F.count("*").alias("held"), F.min("node").alias("pivot")).filter(f"held > {BLOCK}")
    pivots = large.join(sets.toDF("pivot", "pivot_sketch", "pivot_shingles"), "pivot").drop("held")
    near = members.join(pivots, "bucket").join(sets, "node")
    near = near.mapInArrow(_near(percent), "bucket long, node long, pivot long, near boolean").filter("near").checkpoint()
    members = members.join(near.drop("pivot"), ["bucket", "node"], "left").withColumn("near", F.coalesce("near", F.lit(False)))
    shape = members.groupBy("bucket").agg(
        F.ceil(F.count_if(~F.col("near")) / BLOCK).alias("far_parts"), F.ceil(F.count_if("near") / BLOCK).alias("near_parts")
    )
    # blocks pair the parts of a bucket, except those in which all members are linked with the pivot
    placed = members.join(shape, "bucket").withColumn(
        "part", F.expr("if(near, far_parts + pmod(hash(node), near_parts), pmod(hash(node), far_parts))")
    )
    met = F.expr("sequence(0L, far_parts - 1 + if(near, 0, near_parts))")
    placed = placed.filter("far_parts > 0").withColumn("with", F.explode(met))
    blocks = placed.select("bucket", F.least("part", "with").alias("low"), F.greatest("part", "with").alias("high"), "node", "near")
    blocks = blocks.join(sets, "node").repartition("bucket", "low", "high").sortWithinPartitions("bucket", "low", "high")
    links = blocks.mapInArrow(_compared(percent), "a long, b long").union(near.select("pivot", "node"))
    groups = connected_components(links)

    named = heads.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")).checkpoint()
    least = named.groupBy("component").agg(F.min("id").alias("least"))
    found = rows.join(named.join(least, "component").select("node", "least"), "node", "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("least", "id"))
    return found.select(
        F.col("id").alias(id_column),
        F.col("size").alias("n_shingles"),
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
    )

"""Documents that share most of their word shingles, joined exactly.

A set that is linked with another shares most of its shingles. Those with the lowest
hashes tell this already, so only they are counted, and only sets that have enough of
them in common with other sets are stored and compared.

Sets of shingles form a metric space under Jaccard distance, but almost every
document lies at distance 1 from any other, so documents as first pivots would divide
nothing. The first regions are therefore those of single shingles, from rare to
common. A document belongs to the region of its rarest shingle; two documents within
the distance limit may differ there, so each is copied to the regions of so many
further shingles as the limit allows them to differ in. Every link then has both ends
in some region.

Within a region, documents are the pivots, as ``metric_regions`` describes. Regions
too large for one task are first divided on the cluster, again and again while that
makes them smaller. Members linked with a region's pivot are one group already, so a
large group of copies is compared only with the few members outside it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingflow.llm.components import connected_components
from ratingflow.llm.metric_regions import PIVOTS, REST, Region, nearest_pivots
from ratingflow.llm.text import mix, shingle_sets
from ratingflow.llm.totals import count_shared, key_filter, sum_arrays
from ratingflow.session import shared_dir

WORDS = 5
PERCENT = 75
COUNTER_BITS = 20
BLOCK = 512
# the part of a set's name that goes with each of its shingles
SHORT = (1 << 32) - 1


def _rank(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
    seen = np.zeros(1 << COUNTER_BITS, np.int64)
    for batch in batches:
        seen += np.bincount(_rank(batch["shingles"].flatten().to_numpy().view(np.uint64)), minlength=len(seen))
    return seen


def _name(shingles: np.ndarray) -> int:
    return int(mix(shingles).sum(dtype=np.uint64).view(np.int64))


def _names(width: int):
    """Size and name of each document's set."""

    def names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(len(shingles), _name(shingles)) for shingles in shingle_sets(batch["text"], width)]
            size, name = (pa.array(column, pa.int64()) for column in zip(*found, strict=True))
            yield pa.record_batch([batch["id"], size, name], ["id", "size", "node"])

    return names


def _rare(shingles: np.ndarray, counts: np.ndarray, percent: int) -> np.ndarray:
    """The rarest shingles: a partner lacks at most all but one of them."""
    regions = len(shingles) - _least(len(shingles), percent) + 1
    return shingles[np.argsort(counts[_rank(shingles)], kind="stable")[:regions]]


def _regions(common, percent: int):
    """The regions that each set enters."""

    def regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rare = [_rare(row.values.to_numpy().view(np.uint64), common.value, percent) for row in batch["shingles"]]
            if rare:
                nodes = np.repeat(batch["node"].to_numpy(), [len(shingles) for shingles in rare])
                yield pa.record_batch([pa.array(np.concatenate(rare).view(np.int64)), pa.array(nodes)], ["region", "node"])

    return regions


def _least(size: int, percent: int) -> int:
    """The fewest shingles that a set of ``size`` has in common with a linked one."""
    return -(-percent * size // 100)


def _held(width: int, percent: int):
    """The lowest shingles of all documents, each with the short name of its set.

    Of two linked sets, each lacks at most ``size - _least(size)`` shingles of the other. With a quarter of
    ``_least(size)`` more, the lowest shingles of both have that quarter in common, or that of the smaller set.
    """

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in batches:
            for shingles in shingle_sets(batch["text"], width):
                if len(shingles):
                    least = _least(len(shingles), percent)
                    lowest = shingles[: len(shingles) - least + max(1, least // 4)]
                    # low numbers, spread over all keys again
                    yield mix(lowest), np.full(len(lowest), _name(shingles) & SHORT, np.uint32)

    return held


def _ids(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        ids = batch[0].to_numpy()
        yield mix(ids.view(np.uint64)), ids


def _sets(wanted, width: int):
    """Name and set of the documents that a filter of ids lets through."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(wanted.value.has(mix(batch["id"].to_numpy().view(np.uint64)))))
            found = [shingles for shingles in shingle_sets(batch["text"], width) if len(shingles)]
            if found:
                ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found).view(np.int64)))
                yield pa.record_batch([pa.array(map(_name, found), pa.int64()), lists], ["node", "shingles"])

    return sets


def _stretches(table: pa.Table, names: list[str]) -> list[int]:
    """Where the rows of ``table`` change in the named columns, with both ends."""
    keys = np.column_stack([table[name].to_numpy() for name in names])
    return [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1).tolist(), len(table)]


def _divided(percent: int):
    """Each member's regions one level down; the pivots of a part of a region come before its members.

    ``near`` members are linked with the region's ``pivot``.
    """

    def divided(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, pivots, names = None, [], []
        for batch in batches:
            table = pa.Table.from_batches([batch])
            for first, last in pairwise(_stretches(table, ["region", "part", "member"])):
                rows = table.slice(first, last - first)
                own, sets = (rows["region"][0].as_py(), rows["part"][0].as_py()), [row.values.to_numpy() for row in rows["shingles"]]
                if own != key:
                    key, pivots, names = own, [], []
                if not rows["member"][0].as_py():
                    pivots, names = pivots + sets, names + rows["node"].to_pylist()
                    continue
                compared = [Region(pivots + sets, percent).compare(pivot) for pivot in range(len(pivots))]
                distance, near = (np.array(lines)[:, len(pivots) :] for lines in zip(*compared, strict=True))
                nodes = rows["node"].to_numpy()
                for pivot, part in nearest_pivots(distance, percent):
                    linked = near[pivot, part] if pivot != REST else np.zeros(len(part), bool)
                    name = names[pivot] if pivot != REST else 0
                    columns = [np.full(len(part), own[0]), np.full(len(part), name), nodes[part], linked]
                    yield pa.record_batch([pa.array(column) for column in columns], ["parent", "pivot", "node", "near"])

    return divided


def _joined(percent: int):
    """Links within each block; the rows of a block follow each other."""

    def links(table: pa.Table) -> pa.RecordBatch:
        region = Region([row.values.to_numpy() for row in table["shingles"]], percent, table["near"].to_numpy())
        region.join(np.arange(len(table)))
        found, nodes = np.array(region.links, np.int64).reshape(-1, 2), table["node"].to_numpy()
        return pa.record_batch([pa.array(nodes[found[:, 0]]), pa.array(nodes[found[:, 1]])], ["a", "b"])

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([held, table]) if held is not None else table
            cuts = _stretches(table, ["region", "low", "high"])
            for first, last in pairwise(cuts[:-1]):
                yield links(table.slice(first, last - first))
            # the last block may go on in the next batch
            held = table.slice(cuts[-2])
        if held is not None and len(held):
            yield links(held)

    return joined


def _divide(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Divide regions (``region, node, held``) among the nearest of a few pivots each."""
    slot = F.pmod(F.xxhash64("node", "region"), F.lit(PIVOTS))
    pivots = members.groupBy("region", slot.alias("slot")).agg(F.min("node").alias("node"), F.first("held").alias("held"))
    parts = F.ceil(F.col("held") / BLOCK)
    copies = pivots.select("region", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("part"), F.lit(False).alias("member"), "node")
    # pivots are members too, since they may be linked with each other
    others = members.select("region", F.pmod(F.hash("node"), parts).alias("part"), F.lit(True).alias("member"), "node")
    met = copies.union(others).join(sets, "node").repartition("region", "part").sortWithinPartitions("region", "part", "member")
    return met.mapInArrow(_divided(percent), "parent long, pivot long, node long, near boolean")


def _blocks(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Regions (``region, node, near``) as blocks of bounded size in which all members meet, except near ones among themselves."""
    shape = members.groupBy("region").agg(
        F.ceil(F.count_if(~F.col("near")) / BLOCK).alias("far_parts"), F.ceil(F.count_if("near") / BLOCK).alias("near_parts")
    )
    placed = members.join(shape.filter("far_parts > 0"), "region").withColumn(
        "part", F.expr("if(near, far_parts + pmod(hash(node), near_parts), pmod(hash(node), far_parts))")
    )
    placed = placed.withColumn("with", F.explode(F.expr("sequence(0L, far_parts - 1 + if(near, 0, near_parts))")))
    blocks = placed.select("region", F.least("part", "with").alias("low"), F.greatest("part", "with").alias("high"), "node", "near")
    return blocks.join(sets, "node").repartition("region", "low", "high").sortWithinPartitions("region", "low", "high")


def _links(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links that join the members of each region (``region, node``) into the same groups as all their links do."""
    links = members.sparkSession.createDataFrame([], "a long, b long")
    members = members.withColumns({"near": F.lit(False), "before": F.lit(None).cast("long")})
    while True:
        held = members.groupBy("region").agg(F.count("*").alias("held"), F.first("before").alias("before"))
        # a region that keeps most of its members is not divided again
        large = held.filter(f"held > {BLOCK} and (before is null or 2 * held <= before)").select("region", "held").checkpoint()
        links = links.union(_blocks(members.join(large, "region", "left_anti"), sets).mapInArrow(_joined(percent), "a long, b long"))
        if large.isEmpty():
            break
        divided = _divide(members.join(large, "region").select("region", "node", "held"), sets, percent).checkpoint()
        links = links.union(divided.filter("near").select("pivot", "node"))
        members = divided.join(large.toDF("parent", "before"), "parent").select(
            F.xxhash64("parent", "pivot").alias("region"), "node", "near", "before"
        )
    return links


def _candidates(texts: DataFrame, heads: DataFrame, width: int, percent: int) -> DataFrame:
    """The ids in ``heads`` (``node, id, size``) of sets that may be linked: enough of their lowest shingles are in other sets too."""
    shared = count_shared(texts.select("text"), _held(width, percent))
    heads = heads.withColumn("owner", F.expr(f"node & {SHORT}L"))
    # sets with the same short name were counted as one
    alike = heads.groupBy("owner").agg(F.count("*").alias("sets"))
    counted = heads.join(alike, "owner").join(shared, "owner", "left")
    # a linked set has at least as many shingles as the two have in common
    smallest = f"(({percent} * size + 99) div 100)"
    enough = f"greatest(1, (({percent} * {smallest} + 99) div 100) div 4)"
    return counted.filter(f"sets > 1 or shared >= {enough}").select("id")


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = WORDS, percent: int = PERCENT
) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles have a Jaccard similarity of ``percent`` % or more.

    Letters A to Z are folded. A text of fewer words is one shingle; an empty
    or null text has none and is linked with nothing. Returns one row per
    input row: the id, ``n_shingles`` and ``component_id``, the smallest id
    that links lead to. Rows that share an id count as one document. A null id
    has no component. Other columns are ignored. Shingles are compared by
    64-bit hashes.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    named = texts.mapInArrow(_names(width), "id long, size long, node long").checkpoint()
    # equal sets have one name, and the smallest id among their documents stands for them
    heads = named.filter("size > 0 and id is not null").groupBy("node").agg(F.min("id").alias("id"), F.first("size").alias("size"))

    texts = texts.filter("id is not null")
    active = _candidates(texts, heads, width, percent).checkpoint()
    bits = min(30, max(16, active.count().bit_length() + 4))
    wanted = spark.sparkContext.broadcast(key_filter(active, _ids, shared=False, bits=bits))
    # copies hold the same set
    sets = texts.mapInArrow(_sets(wanted, width), "node long, shingles array<long>").dropDuplicates(["node"]).checkpoint()
    common = spark.sparkContext.broadcast(sum_arrays(sets.select("shingles"), _count, 1 << COUNTER_BITS).astype(np.float32))
    entered = sets.mapInArrow(_regions(common, percent), "region long, node long")
    # near copies enter many regions together: regions with the same first member, in an order by hash, become one
    outer = entered.groupBy("region").agg(F.min("node").alias("a"), F.max("node").alias("b"), F.min(F.xxhash64("node")).alias("merged"))
    # written first, so that adaptive execution can split the entries of a large group of copies in the join
    outer = outer.filter("a < b").select("region", "merged").checkpoint()
    members = entered.join(outer, "region").select(F.col("merged").alias("region"), "node").distinct().checkpoint()

    # copies enter many regions together; most of them meet when each set enters only its largest region
    held = members.groupBy("region").agg(F.count("*").alias("held"))
    largest = members.join(held, "region").groupBy("node").agg(F.max(F.struct("held", "region")).getField("region").alias("region"))
    known = connected_components(_links(largest, sets, percent))
    # regions within one group need no comparison
    grouped = members.join(known, "node", "left").withColumn("component", F.coalesce("component", "node"))
    several = grouped.groupBy("region").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high")
    members = members.join(several.select("region"), "region", "left_semi").checkpoint()
    groups = connected_components(_links(members, sets, percent).union(known.select("component", "node")))
    heads = heads.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")).checkpoint()
    ids = heads.groupBy("component").agg(F.min("id").alias("least"))
    least = heads.join(ids, "component").select("node", "least")
    return named.join(least, "node", "left").select(
        F.col("id").alias(id_column),
        F.col("size").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), F.coalesce("least", "id")).alias("component_id"),
    )

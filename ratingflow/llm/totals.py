"""Facts about whole tables that have a fixed size, gathered from all partitions.

Tasks send packed arrays in a few rows instead of one row per number, so
neither the shuffle nor the driver sees the table itself.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingflow.llm.text import mix

PIECE = 1 << 12
Batches = Iterator[pa.RecordBatch]


def sum_arrays(frame: DataFrame, count: Callable[[Batches], np.ndarray], size: int) -> np.ndarray:
    """Sum an array of ``size`` whole numbers over all partitions of ``frame``.

    ``count`` turns a partition's batches into that partition's array. The
    driver receives ``size`` numbers whatever the table's size.
    """

    def rows(parts: dict[int, np.ndarray]) -> pa.RecordBatch:
        packed = [values.astype(np.min_scalar_type(-np.abs(values).max() - 1)).tobytes() for values in parts.values()]
        return pa.record_batch({"piece": pa.array(parts, pa.int32()), "numbers": pa.array(packed, pa.binary())})

    def unpacked(piece: int, packed: bytes) -> np.ndarray:
        length = min(PIECE, size - piece * PIECE)
        return np.frombuffer(packed, f"i{len(packed) // length}").astype(np.int64)

    def partition(batches: Batches) -> Batches:
        numbers = count(batches)
        if numbers.dtype != np.int64:
            raise TypeError(f"expected an array of int64, got {numbers.dtype}")
        parts = {at // PIECE: numbers[at : at + PIECE] for at in range(0, size, PIECE)}
        yield rows({piece: values for piece, values in parts.items() if values.any()})

    def add(batches: Batches) -> Batches:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for piece, packed in zip(batch["piece"].to_pylist(), batch["numbers"], strict=True):
                values = unpacked(piece, packed.as_buffer())
                sums[piece] = sums[piece] + values if piece in sums else values
        yield rows(sums)

    kind = "piece int, numbers binary"
    total = np.zeros(size, np.int64)
    for piece, packed in frame.mapInArrow(partition, kind).repartition("piece").mapInArrow(add, kind).collect():
        total[piece * PIECE : (piece + 1) * PIECE] = unpacked(piece, packed)
    return total


class KeyFilter:
    """A Bloom filter of fixed size: never misses a key it holds, seldom lets another pass.

    Each key sets three bits within the stretch that its top bits choose, so
    tasks that own different top bits fill different stretches.
    """

    def __init__(self, bits: int, bucket_bits: int):
        self.bits, self.bucket_bits = bits, bucket_bits
        self.flags = np.zeros(1 << (bits - 3), np.uint8)

    def places(self, keys: np.ndarray) -> list[np.ndarray]:
        """The three bits of each key, numbered within its bucket's stretch."""
        width = self.bits - self.bucket_bits
        return [(keys >> np.uint64(shift)) & np.uint64((1 << width) - 1) for shift in (0, 18, 36)]

    def stretch(self, keys: np.ndarray) -> bytes:
        """The packed bits of one bucket that holds ``keys``."""
        held = np.zeros(1 << (self.bits - self.bucket_bits), bool)
        for place in self.places(keys):
            held[place] = True
        return np.packbits(held, bitorder="little").tobytes()

    def has(self, keys: np.ndarray) -> np.ndarray:
        start = (keys >> np.uint64(64 - self.bucket_bits)) << np.uint64(self.bits - self.bucket_bits)
        found = np.ones(len(keys), bool)
        for place in self.places(keys):
            at = start | place
            found &= (self.flags[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 > 0
        return found


def _ends(keys: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each distinct key with its lowest and highest owner."""
    order = np.argsort(keys)
    keys, owners = keys[order], owners[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    if not len(first):
        return keys, owners, owners
    return keys[first], np.minimum.reduceat(owners, first), np.maximum.reduceat(owners, first)


def key_filter(
    frame: DataFrame,
    entries: Callable[[Batches], Iterator[tuple[np.ndarray, np.ndarray]]],
    shared: bool = True,
    bits: int = 27,
    held_rows: int = 1 << 19,
) -> KeyFilter:
    """A filter of the keys that have two owners or more, or of all keys unless ``shared``.

    ``entries`` turns batches into arrays of keys (uint64) and owners (int64).
    A task forwards only the lowest and highest owner of a key from each
    ``held_rows`` entries, so a key that very many rows share stays small.
    Buckets of keys grow in number with ``spark.sql.shuffle.partitions``.
    """
    partitions = int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket_bits = min(bits - 6, max(6, (4 * partitions - 1).bit_length()))
    found = KeyFilter(bits, bucket_bits)

    def packed(parts: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        keys, low, high = _ends(np.concatenate([k for k, _ in parts]), np.concatenate([o for _, o in parts]))
        both = low != high
        keys, owners = np.append(keys, keys[both]), np.append(low, high[both])
        bucket = (keys >> np.uint64(64 - bucket_bits)).astype(np.int32)
        order = np.argsort(bucket, kind="stable")
        keys, owners, bucket = keys[order], owners[order], bucket[order]
        cuts = np.append(np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])), len(bucket)).astype(np.int32)
        binary = lambda values: pa.Array.from_buffers(
            pa.binary(), len(cuts) - 1, [None, pa.py_buffer(cuts * np.int32(8)), pa.py_buffer(values)]
        )
        return pa.record_batch({"bucket": pa.array(bucket[cuts[:-1]]), "keys": binary(keys), "owners": binary(owners)})

    def partition(batches: Batches) -> Batches:
        parts, held = [], 0
        for keys, owners in entries(batches):
            if len(keys):
                parts.append((keys, owners))
                held += len(keys)
            if held >= held_rows:
                yield packed(parts)
                parts, held = [], 0
        if parts:
            yield packed(parts)

    def bucket(table: pa.Table) -> pa.Table:
        join = lambda name, kind: np.frombuffer(b"".join(table[name].to_pylist()), kind)
        keys, low, high = _ends(join("keys", np.uint64), join("owners", np.int64))
        stretch = found.stretch(keys[low != high] if shared else keys)
        return pa.table({"bucket": table["bucket"][:1], "held": pa.array([stretch], pa.binary())})

    rows = frame.mapInArrow(partition, "bucket int, keys binary, owners binary")
    size = 1 << (bits - bucket_bits - 3)
    for number, held in rows.groupBy("bucket").applyInArrow(bucket, "bucket int, held binary").collect():
        found.flags[number * size : (number + 1) * size] = np.frombuffer(held, np.uint8)
    return found


def split_by_keys(frame: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of ``frame`` whose key may be in ``keys``, and those whose key is surely not.

    ``keys`` has one column of type long without nulls, which ``frame`` has too. Only
    the first rows need a join to be told apart, so the others are never shuffled.
    """
    (name,) = keys.columns

    def entries(batches: Batches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in batches:
            own = batch[name].to_numpy()
            yield mix(own.view(np.uint64)), own

    bits = min(30, max(16, keys.count().bit_length() + 4))
    wanted = frame.sparkSession.sparkContext.broadcast(key_filter(keys, entries, shared=False, bits=bits))

    def rows(inside: bool) -> DataFrame:
        def held(batches: Batches) -> Batches:
            for batch in batches:
                yield batch.filter(pa.array(wanted.value.has(mix(batch[name].to_numpy().view(np.uint64))) == inside))

        return frame.mapInArrow(held, frame.schema)

    return rows(True), rows(False)


def _binary(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """The stretches of ``values`` between ``cuts``, packed."""
    offsets = (cuts * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def count_shared(
    frame: DataFrame, entries: Callable[[Batches], Iterator[tuple[np.ndarray, np.ndarray]]], held_rows: int = 1 << 19
) -> DataFrame:
    """``owner, shared``: how many of its keys each owner has in common with others, if any; never too few.

    ``entries`` turns batches into arrays of keys (uint64) and owners (uint32).
    An owner may occur in several rows. Only the top 38 bits of keys or more are
    compared. A key with several owners among ``held_rows`` entries is counted
    there and goes on as one mark, so that no task receives all owners of a
    common key.
    """
    partitions = int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket_bits = min(16, max(6, (4 * partitions - 1).bit_length()))
    part_bits = bucket_bits - 1
    half = np.uint64(32)

    def packed(parts: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        keys, owners = (np.concatenate(column) for column in zip(*parts, strict=True))
        order = np.argsort(keys)
        keys, owners = keys[order], owners[order].astype(np.uint64)
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        several = np.minimum.reduceat(owners, first) != np.maximum.reduceat(owners, first)
        place = np.repeat(np.arange(len(first), dtype=np.uint64), np.diff(np.append(first, len(keys))))
        among = np.repeat(several, np.diff(np.append(first, len(keys))))
        counted, times = np.unique(np.unique(place[among] << half | owners[among]).astype(np.uint32), return_counts=True)
        keys, owners = keys[first], owners[first]
        bucket = (keys >> np.uint64(64 - bucket_bits)).astype(np.int32)
        rest = keys << np.uint64(bucket_bits) >> half
        cuts = np.append(np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])), len(bucket))
        # where each bucket's stretch starts among the keys with one owner, and among the others
        marked = np.append(0, np.cumsum(several))[cuts]
        # any bucket may carry the counts
        counts = np.append(0, np.full(len(cuts) - 1, len(counted)))
        columns = {
            "bucket": pa.array(bucket[cuts[:-1]]),
            "codes": _binary((rest << half | owners)[~several], cuts - marked),
            "marks": _binary(rest[several].astype(np.uint32), marked),
            "owners": _binary(counted, counts),
            "times": _binary(times.astype(np.uint32), counts),
        }
        return pa.record_batch(columns)

    def partition(batches: Batches) -> Batches:
        parts, held = [], 0
        for keys, owners in entries(batches):
            parts.append((keys, owners))
            held += len(keys)
            if held >= held_rows:
                yield packed(parts)
                parts, held = [], 0
        if held:
            yield packed(parts)

    def bucket(table: pa.Table) -> pa.Table:
        join = lambda name, kind: np.frombuffer(b"".join(table[name].to_pylist()), kind)
        codes = np.unique(join("codes", np.uint64))
        keys = (codes >> half).astype(np.uint32)
        same = keys[1:] == keys[:-1]
        shared = np.isin(keys, join("marks", np.uint32))
        shared[1:] |= same
        shared[:-1] |= same
        owners, times = np.unique(codes[shared].astype(np.uint32), return_counts=True)
        owners, times = summed(np.append(owners, join("owners", np.uint32)), np.append(times, join("times", np.uint32)))
        part = owners >> np.uint32(32 - part_bits)
        cuts = np.append(np.flatnonzero(np.append(True, part[1:] != part[:-1])), len(part)) if len(part) else np.zeros(1, np.int64)
        columns = [pa.array(part[cuts[:-1]].astype(np.int32)), _binary(owners, cuts), _binary(times.astype(np.uint32), cuts)]
        return pa.table(columns, ["part", "owners", "times"])

    def summed(owners: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each owner once, in order, with the sum of its times."""
        found, place = np.unique(owners, return_inverse=True)
        return found, np.bincount(place, times, len(found)).astype(np.int64)

    def total(table: pa.Table) -> pa.Table:
        join = lambda name: np.frombuffer(b"".join(table[name].to_pylist()), np.uint32)
        owners, times = summed(join("owners"), join("times"))
        return pa.table({"owner": pa.array(owners.astype(np.int64)), "shared": pa.array(times)})

    rows = frame.mapInArrow(partition, "bucket int, codes binary, marks binary, owners binary, times binary")
    # counts travel packed, one row for each range of owners
    found = rows.groupBy("bucket").applyInArrow(bucket, "part int, owners binary, times binary")
    return found.groupBy("part").applyInArrow(total, "owner long, shared long")

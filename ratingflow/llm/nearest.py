"""Exact search for the vectors with the highest inner products, through pivots and distances.

Components are whole numbers after scaling. One more component, chosen so that
all indexed vectors are equally long, makes the highest inner product the
smallest distance. Each vector is filed under its nearest pivot and its ring,
a range of distances from that pivot. By the triangle inequality a query's
distance to a ring is at least the gap between the query's own distance from
the pivot and the ring. The rings with the smallest gaps are read first; after
that only those whose bound could still beat the k-th score found.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratingflow.session import shared_dir

PIVOTS = 24
RINGS = 8
SAMPLE = 4096
BLOCK = 2048


@dataclass
class Rings:
    """Pivots with the bounds and size of every ring; ``long`` is the greatest squared length."""

    pivots: np.ndarray
    long: float
    step: float
    near: np.ndarray | None = None
    far: np.ndarray | None = None
    count: np.ndarray | None = None

    def place(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nearest pivot of each vector and the distance to it."""
        distance = self.distances(vectors, np.sqrt(np.maximum(self.long - (vectors**2).sum(1), 0)))
        nearest = distance.argmin(1)
        return nearest, distance[np.arange(len(vectors)), nearest]

    def distances(self, vectors: np.ndarray, last: np.ndarray) -> np.ndarray:
        full = np.column_stack([vectors, last])
        square = (full**2).sum(1)[:, None] + (self.pivots**2).sum(1) - 2 * full @ self.pivots.T
        return np.sqrt(np.maximum(square, 0))

    def best(self, queries: np.ndarray) -> np.ndarray:
        """Upper bound of each query's scores in every ring."""
        distance = self.distances(queries, np.zeros(len(queries)))[:, :, None]
        gap = np.maximum(np.maximum(self.near - distance, distance - self.far) - 1e-3, 0)
        bound = ((queries**2).sum(1)[:, None, None] + self.long - gap**2) / 2
        return np.where(self.count > 0, bound + 1, -np.inf).reshape(len(queries), -1)


def _matrix(batch: pa.RecordBatch, name: str = "vector") -> np.ndarray:
    flat = batch[name].flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(batch.num_rows, -1)


def _choose_pivots(sample: np.ndarray, long: float) -> np.ndarray:
    """Centres of the sample after a few rounds of k-means, started from vectors far apart."""
    full = np.column_stack([sample, np.sqrt(np.maximum(long - (sample**2).sum(1), 0))])
    chosen, least = [0], np.full(len(full), np.inf)
    while len(chosen) < min(PIVOTS, len(full)):
        least = np.minimum(least, ((full - full[chosen[-1]]) ** 2).sum(1))
        chosen.append(int(least.argmax()))
    centres = full[chosen]
    for _ in range(5):
        owner = ((full**2).sum(1)[:, None] + (centres**2).sum(1) - 2 * full @ centres.T).argmin(1)
        for i in np.unique(owner):
            centres[i] = full[owner == i].mean(0)
    return centres


def _leading(query: np.ndarray, vector: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Positions of each query's k best scores, ties to the smaller vector id."""
    order = np.lexsort((vector, -score, query))
    first = np.searchsorted(query[order], query[order])
    return order[np.arange(len(order)) - first < k]


def highest_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    scale: int = 256,
) -> DataFrame:
    """The ``k`` highest inner products of each query with all vectors but the one with its own id.

    Both tables have an id and an array of numbers; each component x becomes
    floor(scale * x). Rows take no part if the id or the vector is null, if a
    component is null or not finite, or if the vector's length is not the most
    common one (of equally common ones the greater) of ``vectors``. Returns
    ``query_id``, ``rank`` from 1, the vector's id and ``score``; ties go to
    the smaller id. Other columns are ignored.
    """
    spark = vectors.sparkSession
    shared_dir(spark)

    def whole(frame: DataFrame) -> DataFrame:
        usable = F.forall(vector_column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        scaled = F.transform(vector_column, lambda x: F.floor(x.cast("double") * scale).cast("double"))
        rows = frame.filter(F.col(id_column).isNotNull() & usable & (F.size(vector_column) > 0))
        return rows.select(F.col(id_column).cast("long").alias("id"), scaled.alias("vector"))

    indexed, asked = whole(vectors), whole(queries)
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    sizes = indexed.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("rows"), F.max(square).alias("long"))
    kinds = f"query_id long, rank int, `{id_column}` long, score long"
    common = sizes.orderBy(F.desc("rows"), F.desc("size")).first()
    if common is None:
        return spark.createDataFrame([], kinds)
    indexed, asked = (rows.filter(F.size("vector") == common["size"]) for rows in (indexed, asked))
    draw = F.pmod(F.xxhash64("id", F.lit(3)), F.lit(1 << 30)) < int(min(1.0, SAMPLE / common["rows"]) * (1 << 30))
    sample = [row[0] for row in indexed.filter(draw).orderBy("id").select("vector").collect()] or [[0.0] * common["size"]]
    rings = Rings(_choose_pivots(np.array(sample), common["long"]), common["long"], 2 * common["long"] ** 0.5 / 64 + 1e-9)

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pivot, distance = rings.place(_matrix(batch))
            columns = [pa.array(pivot.astype(np.int32)), pa.array(distance), batch["id"], batch["vector"]]
            yield pa.record_batch(columns, ["pivot", "distance", "id", "vector"])

    filed = indexed.mapInArrow(file, "pivot int, distance double, id long, vector array<double>").checkpoint()
    # rings of a pivot hold about equally many vectors
    cuts = filed.groupBy("pivot").agg(F.percentile_approx("distance", [i / RINGS for i in range(1, RINGS)], 1000).alias("cuts"))
    ring = F.size(F.filter("cuts", lambda cut: cut < F.col("distance")))
    filed = filed.join(F.broadcast(cuts), "pivot").withColumn("ring", F.col("pivot") * RINGS + ring).drop("cuts")
    bounds = filed.groupBy("ring").agg(F.min("distance"), F.max("distance"), F.count("*")).collect()
    rings.near, rings.far, rings.count = (np.zeros((len(rings.pivots), RINGS)) for _ in range(3))
    for number, near, far, count in bounds:
        at = divmod(number, RINGS)
        rings.near[at], rings.far[at], rings.count[at] = near, far, count

    def pack(rows: DataFrame) -> DataFrame:
        """Rows of up to ``BLOCK`` vectors of one ring each."""

        def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                number, ids, matrix = batch["ring"].to_numpy(), batch["id"].to_numpy(), _matrix(batch)
                order = np.argsort(number, kind="stable")
                for part in np.split(order, np.flatnonzero(np.diff(number[order])) + 1):
                    for at in range(0, len(part), BLOCK):
                        own = part[at : at + BLOCK]
                        packed = [pa.array([x[own].tobytes()], pa.binary()) for x in (ids, matrix)]
                        yield pa.record_batch([batch["ring"].take(pa.array(own[:1])), *packed], ["ring", "ids", "matrix"])

        return rows.select("ring", "id", "vector").mapInArrow(blocks, "ring int, ids binary, matrix binary")

    slots = F.pmod(F.xxhash64("id"), F.lit(4))
    stored = pack(filed.repartition("ring", slots)).checkpoint()

    def ask(choose: Callable[[np.ndarray, np.ndarray | None], np.ndarray], rows: DataFrame) -> DataFrame:
        """Send queries to the rings that ``choose`` marks, from their bounds and k-th scores."""

        def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids, matrix = batch["id"].to_numpy(), _matrix(batch)
                for at in range(0, len(ids), BLOCK):
                    part = slice(at, at + BLOCK)
                    least = batch["least"].to_numpy(zero_copy_only=False)[part] if "least" in batch.schema.names else None
                    wanted = choose(rings.best(matrix[part]), least)
                    for number in np.flatnonzero(wanted.any(0)):
                        own = wanted[:, number]
                        packed = [pa.array([x[part][own].tobytes()], pa.binary()) for x in (ids, matrix)]
                        yield pa.record_batch([pa.array([number], pa.int32()), *packed], ["ring", "query_ids", "queries"])

        return rows.mapInArrow(send, "ring int, query_ids binary, queries binary")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                ids, asking = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["query_ids"], np.int64)
                matrix, queries = (np.frombuffer(row[x]).reshape(-1, common["size"]) for x in ("matrix", "queries"))
                scores = queries @ matrix.T
                scores[asking[:, None] == ids] = -np.inf
                edge = np.partition(scores, -k, 1)[:, -k, None] if len(ids) > k else -np.inf
                query, vector = np.nonzero((scores >= edge) & (scores > -np.inf))
                part = asking[query], ids[vector], scores[query, vector]
                found.append([x[_leading(*part, k)] for x in part])
            if found:
                query, vector, score = (np.concatenate(x) for x in zip(*found, strict=True))
                own = _leading(query, vector, score, k)
                columns = [pa.array(query[own]), pa.array(vector[own]), pa.array(score[own].astype(np.int64))]
                yield pa.record_batch(columns, ["query_id", "vector_id", "score"])

    def answer(requests: DataFrame) -> DataFrame:
        return requests.join(stored, "ring").mapInArrow(compare, "query_id long, vector_id long, score long")

    def first_rings(bound: np.ndarray, least: np.ndarray | None) -> np.ndarray:
        """For each query the most promising rings that hold more than k vectors together."""
        order = np.argsort(-bound, axis=1)
        before = np.cumsum(rings.count.ravel()[order], axis=1) - rings.count.ravel()[order]
        wanted = np.zeros(bound.shape, bool)
        np.put_along_axis(wanted, order, before <= k, 1)
        return wanted & (bound > -np.inf)

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vector_id")
    ranked = lambda rows: rows.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    early = ranked(answer(ask(first_rings, asked))).drop("rank").checkpoint()
    least = early.groupBy("query_id").agg(F.min("score").cast("double").alias("least"), F.count("*").alias("n"))
    least = least.select(F.col("query_id").alias("id"), F.when(F.col("n") >= k, F.col("least")).alias("least"))
    known = asked.join(least, "id", "left").withColumn("least", F.coalesce("least", F.lit(-float("inf"))))
    others = lambda bound, least: (bound >= least[:, None]) & (bound > -np.inf) & ~first_rings(bound, None)
    found = ranked(early.unionByName(answer(ask(others, known))))
    return found.select("query_id", F.col("rank").cast("int"), F.col("vector_id").alias(id_column), "score")

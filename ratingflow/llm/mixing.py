"""Mix sources to target weights by copying whole documents.

A source's rate (target words by words held) gives each of its documents a
whole number of copies and a fractional chance of one more. Pivotal rounding
settles the chances: two documents trade chance, weighed by their sizes so
that the expected words stay the same, until one of them is certain. Groups
of documents are settled side by side; each leaves one open document, and
these meet in further groups until a source has a single one left.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratingflow.session import shared_dir

SEPARATORS = " \t\n\v\f\r"
GROUP = 64
CERTAIN = 1e-9


def word_count(text: Column) -> Column:
    """Number of runs of characters other than white space; null has none."""
    trimmed = F.btrim(text, F.lit(SEPARATORS))
    return F.when(trimmed != "", F.size(F.split(trimmed, r"[\x20\x09-\x0D]+"))).otherwise(0).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: float = 3) -> DataFrame:
    """Share all words among sources by weight, none above ``most`` times its size.

    ``sizes`` has ``source`` and ``source_size``. Weights are dealt in turn to
    the sources in code point order, null last. Adds ``target``. One task
    orders the sources: there is one row for each, not for each document.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int")).cast("double")
    bounded = sizes.withColumn("weight", weight).withColumn("bound", F.col("source_size") * float(most))
    rising = Window.orderBy(F.col("bound") / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("bound").over(rising.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    after = F.sum("weight").over(rising.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # words for each unit of weight, if this source and all after it stay below their bounds; the largest holds
    level = (F.sum("source_size").over(everything) - before) / after
    return (
        bounded.withColumn("level", level)
        .withColumn("target", F.least("bound", F.col("weight") * F.max("level").over(everything)))
        .drop("weight", "bound", "level")
    )


def _settle(units: Column, seed: int) -> Column:
    """Fold a group: ``open`` is the document still uncertain, ``done`` are the settled ones."""

    def certain(unit: Column) -> Column:
        return (unit["chance"] <= CERTAIN) | (unit["chance"] >= 1 - CERTAIN)

    def trade(state: Column, other: Column) -> Column:
        one = state["open"]
        ratio = other["size"] / one["size"]
        up = F.least(1 - one["chance"], ratio * other["chance"])
        down = F.least(one["chance"], ratio * (1 - other["chance"]))
        draw = F.pmod(F.xxhash64(one["id"], other["id"], F.lit(seed)), F.lit(1 << 52)) / float(1 << 52)
        change = F.when(draw * (up + down) < down, up).otherwise(-down)
        one = one.withField("chance", one["chance"] + change)
        other = other.withField("chance", other["chance"] - change / ratio)
        first = certain(one)
        return F.struct(
            F.when(first, other).otherwise(one).alias("open"),
            F.concat(state["done"], F.array(F.when(first, one).otherwise(other))).alias("done"),
        )

    start = F.struct(units[0].alias("open"), F.slice(units, 1, 0).alias("done"))
    return F.aggregate(F.slice(units, 2, F.greatest(F.size(units) - 1, F.lit(0))), start, trade)


def mix_sources(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    weights: tuple[float, ...] = (5, 2, 1),
    most: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Decide how many copies of each document a weighted mix of sources takes.

    A document's size is its number of words. Returns one row per input row:
    the id, ``source``, ``size``, ``source_size``, ``target`` (the words that
    the source should give), ``copies`` (0 to ``most``) and ``taken``, copies
    times size. Null is a source of its own, after all others. Empty and null
    texts have size 0 and take part with the whole part of their source's
    rate. Equal input gives equal output. Other columns are ignored.
    """
    shared_dir(docs.sparkSession)
    sized = docs.select(
        F.col(id_column).cast("long").alias("id"),
        F.col(source_column).cast("string").alias("source"),
        word_count(F.col(text_column)).alias("size"),
        F.monotonically_increasing_id().alias("row"),
    ).checkpoint()
    sizes = sized.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count(F.when(F.col("size") > 0, 1)).alias("members")
    )
    targets = source_targets(sizes, weights, most).checkpoint()
    rate = F.col("target") / F.col("source_size")
    whole = F.floor(F.col("rate") + CERTAIN)
    rated = (
        sized.alias("d")
        .join(targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")))
        .select("d.*", "t.source_size", "t.target", "t.members")
        .withColumn("rate", F.when(F.col("source_size") > 0, rate).otherwise(0.0))
        .withColumn("whole", whole)
        .withColumn("chance", F.greatest(F.col("rate") - whole, F.lit(0.0)))
    )
    open_rows = rated.filter((F.col("size") > 0) & (F.col("chance") > CERTAIN))
    columns = ["id", "size", "row", "source", "source_size", "target", "members", "whole", "chance"]
    settled = []
    largest, level = targets.agg(F.max("members")).first()[0] or 0, 0
    while largest > 0:
        groups = F.ceil(F.col("members") / float(GROUP ** (level + 1)))
        folded = (
            open_rows.withColumn("group", F.pmod(F.xxhash64("id", "size", F.lit(seed + level)), groups))
            .groupBy("source", "group")
            .agg(F.sort_array(F.collect_list(F.struct(*columns))).alias("units"))
            .select(_settle(F.col("units"), seed).alias("state"))
            .checkpoint()
        )
        settled.append(folded.select(F.explode("state.done").alias("unit")).select("unit.*"))
        open_rows = folded.select("state.open.*")
        largest, level = (0 if largest <= GROUP ** (level + 1) else largest), level + 1
    settled.append(open_rows)
    rounded = reduce(DataFrame.unionByName, [part.select(*columns) for part in settled])
    rounded = rounded.withColumn("up", F.col("chance") >= 0.5).withColumn("open", F.lit(True))
    fixed = rated.filter((F.col("size") <= 0) | (F.col("chance") <= CERTAIN)).select(*columns)
    fixed = fixed.withColumn("up", F.lit(False)).withColumn("open", F.lit(False))
    rounded = rounded.unionByName(fixed).checkpoint()

    taken = F.sum((F.col("whole") + F.col("up").cast("long")) * F.col("size"))
    missing = rounded.groupBy("source").agg((F.first("target") - taken).alias("missing"))
    distance = F.abs(F.abs("missing") - F.col("size"))
    changed = (
        rounded.alias("d")
        .join(missing.alias("m"), F.col("d.source").eqNullSafe(F.col("m.source")))
        .select("d.*", "m.missing")
        .filter(F.col("open") & (F.col("up") == (F.col("missing") < 0)) & (distance < F.abs("missing")))
        .groupBy("source")
        .agg(F.min_by("row", F.struct(distance, "id", "row")).alias("row"))
        .select("row", F.lit(True).alias("changed"))
    )
    up = F.col("up") != F.coalesce("changed", F.lit(False))
    copies = (F.col("whole") + up.cast("long")).cast("long")
    return rounded.join(changed, "row", "left").select(
        F.col("id").alias(id_column),
        F.col("source"),
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        (copies * F.col("size")).alias("taken"),
    )

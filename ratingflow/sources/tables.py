"""Parquet tables in a folder, one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame) -> DataFrame:
    """Spread a source that yields fewer splits than the cluster has task slots.

    A single small file (one Parquet row group) is scanned by one task, and
    every narrow step after it (JSON parsing, hashing) would run on one core.
    A round-robin repartition fixes that for small inputs only: a source with
    at least as many splits as slots is returned unchanged, so large tables
    never pay for the extra exchange. Filters and column pruning still reach
    the scan below it.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df


def read_table(spark: SparkSession, folder: str, name: str, heavy_rows: bool = False) -> DataFrame:
    """Read table ``name`` from ``folder``; Spark prunes columns and pushes filters into the scan.

    ``heavy_rows`` marks tables whose rows need costly per-row work (JSON
    parsing, hashing); those are spread over all task slots when the source
    has fewer splits than that.
    """
    df = spark.read.parquet(table_path(folder, name))
    return spread(df) if heavy_rows else df

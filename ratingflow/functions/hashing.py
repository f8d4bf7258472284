"""Seeded, partitioning-independent row hashing for sampling and splitting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_TO_32 = 4294967296.0


def unit_hash(purpose: str, seed: int, *cols: Column | str) -> Column:
    """A number in [0, 1) from the MD5 of ``purpose:seed:col1:col2:...``.

    The first 8 hex digits of the digest, read as an unsigned 32-bit number,
    divided by 2**32. Identical rows always get the same value, whatever the
    partitioning, so a sample or split built on it is reproducible.
    """
    parts = [F.lit(purpose), F.lit(str(seed))] + [F.col(c).cast("string") if isinstance(c, str) else c.cast("string") for c in cols]
    digest = F.md5(F.concat_ws(":", *parts))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(_TWO_TO_32)

"""Reproducible per-row uniform numbers for splits and samples.

``u(seed, tag, keys)`` takes the first 8 hex digits of the MD5 of
``seed|tag|key1|key2|...`` as an integer and divides by 2^32.  It depends only
on the row's key values, never on partitioning or row position, and is easy to
state in SQL engines other than Spark.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def unit_hash(seed: int, tag: str, *keys) -> Column:
    parts = [F.lit(str(seed)), F.lit(tag)] + [F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys]
    digest = F.md5(F.concat_ws("|", *parts))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)

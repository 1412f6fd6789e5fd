"""Published text files and catalog tables give back what was written."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from pitchlake.sources import release

# Made up for the test: text that is easily damaged on its way through a file.
AWKWARD = ["", None, " ", "  both ends\t", "a,b", '"', '""', 'say "x", twice', "\\", "\\N", "\\n", "\\\\n", "\\b", "x\\", "\n", "a\r\nb", "\r",
           "null", "NULL", "007", "1e5", "#", "'", "Jos\u00e9", "Jose\u0301", "\u00a0", '\\"', '",\n"', "NaN"]


def awkward_rows(spark):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(AWKWARD)], "i int, t string")
    number = F.when(F.col("i") % 3 > 0, F.lit(0.1) + F.col("i") / 7)
    kinds = {"string": F.col("t"), "double": number, "date": F.lit("2024-05-01").cast("date")}
    return rows.select(*[kinds.get(kind, F.col("i").cast(kind)).alias(name) for name, kind in release.PUBLISHED_COLUMNS])


def test_every_text_comes_back(spark, scratch):
    path, rows = os.path.join(scratch, "export"), awkward_rows(spark)
    release.write_published(rows.union(rows), path)
    release.write_published(rows, path)
    back = release.read_published(spark, path)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, rows.collect()))
    release.require_same_rows(rows, back)
    with pytest.raises(release.ReleaseSchemaError):
        release.require_same_rows(rows.union(rows.limit(1)), back)

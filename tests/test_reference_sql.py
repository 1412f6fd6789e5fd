"""Every exact job equals its plain-SQL statement, evaluated by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from pitchlake import reference_sql
from pitchlake.operators import similarity
from pitchlake.session import read_table

from .conftest import duck_views
from .helpers import close_enough, duck_rows, spark_rows


def test_similar_pitchers_with_few_pitches_equal_statement(spark, tables):
    """The small tables hold few pitchers with 250 fastballs, so the bar is lowered on both sides."""
    got, cols = spark_rows(similarity.similar_pitchers(read_table(spark, tables, "release_pitches"), least=10))
    expected = duck_rows(duck_views(tables), reference_sql.load("similar_pitchers").replace(">= 250", ">= 10"), cols)
    assert close_enough(got, expected) and len(got) > 50

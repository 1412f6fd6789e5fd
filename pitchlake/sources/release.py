"""The published flat pitch export (CSV with a header, inferred types)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

# The export's expected columns in order, with their types: the first 38
# silver columns.  Integer ids may be int or bigint; pitch_rv any numeric type.
RELEASE_CONTRACT: list[tuple[str, str]] = [
    ("game_pk", "int"), ("at_bat_index", "int"), ("pitch_number", "int"), ("season", "int"),
    ("game_date", "date"), ("pitcher_id", "int"), ("pitcher_name", "string"), ("pitch_type", "string"),
    ("p_throws", "string"), ("stand", "string"), ("release_speed", "double"), ("spin_rate", "double"),
    ("spin_direction", "double"), ("pfx_x", "double"), ("pfx_z", "double"), ("pfx_x_hnorm", "double"),
    ("release_x", "double"), ("release_x_hnorm", "double"), ("release_z", "double"), ("extension", "double"),
    ("plate_x", "double"), ("plate_z", "double"), ("vx0", "double"), ("vy0", "double"), ("vz0", "double"),
    ("ax", "double"), ("ay", "double"), ("az", "double"), ("vaa", "double"), ("pitch_rv", "decimal(3,3)"),
    ("is_whiff", "int"), ("call_code", "string"), ("call_description", "string"),
    ("pitch_description", "string"), ("play_event", "string"), ("play_event_type", "string"),
    ("pre_balls_count", "int"), ("pre_strikes_count", "int"),
]
INTEGER_IDS = {"game_pk", "at_bat_index", "pitch_number", "pitcher_id"}
NUMERIC_TARGET = "pitch_rv"


# Ids and labels of the published export are wider than those of silver.
PUBLISHED_TYPES = {"game_pk": "bigint", "pitcher_id": "bigint", NUMERIC_TARGET: "double"}
PUBLISHED_COLUMNS = [(name, PUBLISHED_TYPES.get(name, kind)) for name, kind in RELEASE_CONTRACT]

# Published text keeps one row to a line: a backslash and line breaks are written as
# two characters, and \N alone stands for null.  The backslash comes first here, last in reading.
TEXT_MARKS = [("\\", "\\b"), ("\n", "\\n"), ("\r", "\\r")]
PUBLISHED_FORMAT = {"header": True, "nullValue": "\\N", "escape": '"', "ignoreLeadingWhiteSpace": False,
                    "ignoreTrailingWhiteSpace": False}


class ReleaseSchemaError(ValueError):
    """The export's columns or types do not match the silver contract."""


def load_release_csv(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read the headed CSV; types are inferred unless a schema is given (one scan fewer)."""
    reader = spark.read.option("header", True)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


def _status(name: str, expected: str | None, actual_field) -> str:
    if expected is None:
        return "extra"
    if actual_field is None:
        return "missing"
    actual = actual_field.dataType.simpleString()
    if name in INTEGER_IDS and actual in ("int", "bigint"):
        return "ok"
    if name == NUMERIC_TARGET:
        return "ok" if isinstance(actual_field.dataType, NumericType) else "type_differs"
    return "ok" if actual == expected else "type_differs"


def release_schema_check(df: DataFrame) -> DataFrame:
    """One row per column in the contract or the export: ok, missing, extra or type_differs."""
    actual = {f.name: f for f in df.schema.fields}
    expected = dict(RELEASE_CONTRACT)
    names = [n for n, _ in RELEASE_CONTRACT] + [f.name for f in df.schema.fields if f.name not in expected]
    rows = []
    for name in names:
        field = actual.get(name)
        rows.append((name, expected.get(name), field.dataType.simpleString() if field else None,
                     _status(name, expected.get(name), field)))
    return df.sparkSession.createDataFrame(
        rows, "column_name string, expected_type string, actual_type string, status string"
    )


def require_release_schema(df: DataFrame) -> None:
    """Refuse the load when a contract column is missing or mistyped."""
    bad = [r for r in release_schema_check(df).collect() if r["status"] in ("missing", "type_differs")]
    if bad:
        detail = ", ".join(f"{r['column_name']} ({r['status']})" for r in bad)
        raise ReleaseSchemaError(f"release export refused: {detail}")


def _replaced(df: DataFrame, marks: list[tuple[str, str]]) -> DataFrame:
    def replaced(column):
        for old, new in marks:
            column = F.replace(column, F.lit(old), F.lit(new))
        return column

    return df.select(*[replaced(F.col(n)).alias(n) if kind == "string" else n for n, kind in df.dtypes])


def write_published(pitches: DataFrame, path: str) -> None:
    """Replace the export at ``path`` by these rows, as comma-separated text with a header in each file."""
    _replaced(pitches, TEXT_MARKS).write.mode("overwrite").options(**PUBLISHED_FORMAT).csv(path)


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """The rows of a published export, each value as it was before it was written."""
    schema = ", ".join(f"{name} {kind}" for name, kind in PUBLISHED_COLUMNS)
    stored = spark.read.schema(schema).options(**PUBLISHED_FORMAT).csv(path)
    return _replaced(stored, [(new, old) for old, new in reversed(TEXT_MARKS)])


def require_same_rows(left: DataFrame, right: DataFrame) -> None:
    """Fail unless both hold the same rows, each as often."""
    counted = left.withColumn("_copies", F.lit(1)).unionByName(right.withColumn("_copies", F.lit(-1)))
    differing = counted.groupBy(*left.columns).agg(F.sum("_copies").alias("_copies")).where("_copies != 0").limit(1)
    if not differing.isEmpty():
        raise ReleaseSchemaError("the published export does not read back as it was written")

"""Model registry rows: alias resolution and pre-scoring validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchlake.operators.cohort import fastball_cohort


def resolve_model_alias(versions: DataFrame) -> DataFrame:
    """One version per (model, alias): the latest created, ties to the larger version text."""
    aliased = versions.select("*", F.explode("aliases").alias("alias"))
    w = Window.partitionBy("model_name", "alias").orderBy(F.col("created_at").desc(), F.col("model_version").desc())
    return (
        aliased.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
        .select("model_name", "alias", "model_version", "created_at", "ordered_inputs", "target")
    )


class ScoringInputError(ValueError):
    """The resolved model or the source cannot be scored."""


def validate_scoring_inputs(versions: DataFrame, source: DataFrame, alias: str = "champion",
                            season: int = 2025, model_name: str | None = None) -> DataFrame:
    """Check the alias resolves, names inputs that all exist, and that rows need scoring."""
    resolved = resolve_model_alias(versions).where(F.col("alias") == F.lit(alias))
    if model_name is not None:
        resolved = resolved.where(F.col("model_name") == F.lit(model_name))
    found = resolved.collect()
    if not found:
        raise ScoringInputError(f"no model version carries alias {alias!r}")
    if len(found) > 1:
        raise ScoringInputError(f"alias {alias!r} names several models; pass model_name")
    row = found[0]
    inputs = list(row["ordered_inputs"] or [])
    if not inputs:
        raise ScoringInputError(f"model version {row['model_version']} has no named inputs")
    missing = sorted(set(inputs) - set(source.columns))
    if missing:
        raise ScoringInputError(f"inputs missing from the source: {missing}")
    cohort = fastball_cohort(source, season)
    if cohort.isEmpty():
        raise ScoringInputError(f"no fastballs of season {season} to score")
    to_score = cohort.count()
    spark = source.sparkSession
    return spark.createDataFrame(
        [(alias, row["model_version"], len(inputs), missing, to_score)],
        "alias string, model_version string, inputs int, missing array<string>, rows_to_score bigint",
    )

"""Regression quality as aggregate expressions (one pass, partial aggregation)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def regression_aggs(actual: str, predicted: str, prefix: str = "") -> list[Column]:
    """rows, mse, rmse, mae and r2 = 1 - SSE/SST (null when every actual is equal)."""
    e = F.col(predicted) - F.col(actual)
    mse = F.avg(e * e)
    var = F.var_pop(F.col(actual))
    return [
        F.count(F.lit(1)).alias(f"{prefix}rows"),
        mse.alias(f"{prefix}mse"),
        F.sqrt(mse).alias(f"{prefix}rmse"),
        F.avg(F.abs(e)).alias(f"{prefix}mae"),
        F.when(var > 0, F.lit(1.0) - mse / var).alias(f"{prefix}r2"),
    ]


def both_present(actual: str, predicted: str) -> Column:
    return F.col(actual).isNotNull() & F.col(predicted).isNotNull()

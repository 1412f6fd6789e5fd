"""Models trained elsewhere: one saved object that predicts from named inputs.

Such a model names its inputs (``inputs`` or ``feature_names_in_``) and has a
``predict`` method that takes a pandas frame of them and returns one number per
row.  It is stored as a pickle, which runs code when it is read: load only
models from people you trust.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake import store
from pitchlake.operators.cohort import finite

# Executors need not have this module to run a model made here.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class LinearModel:
    """A linear function with intercept; an input that is not a finite number counts as its mean."""

    inputs: list[str]
    means: list[float]
    weights: list[float]
    intercept: float

    def predict(self, rows: pd.DataFrame) -> np.ndarray:
        total = np.full(len(rows), self.intercept)
        # Column by column, so that a row's sum does not depend on the rows beside it.
        for name, mean, weight in zip(self.inputs, self.means, self.weights):
            values = rows[name].to_numpy(dtype="float64", na_value=np.nan)
            total += weight * np.where(np.isfinite(values), values, mean)
        return total


def fit_linear(rows: DataFrame, inputs: list[str], target: str) -> LinearModel:
    """Least squares over the rows where all inputs and the target are finite.

    The executors sum means and covariances in one pass; only those reach the
    driver.  Where several functions fit equally well, the one with the smallest
    weights per standard deviation is taken.
    """
    names = [*inputs, target]
    numbers = rows.select(*[F.col(c).cast("double").alias(c) for c in names])
    for c in names:
        numbers = numbers.where(finite(c))
    pairs = list(combinations_with_replacement(range(len(names)), 2))
    sums = numbers.agg(*[F.avg(c) for c in names], *[F.covar_pop(names[i], names[j]) for i, j in pairs]).first()
    if sums[0] is None:
        raise ValueError(f"no rows with finite {names} to fit on")
    means, covariance = list(sums[:len(names)]), np.zeros((len(names), len(names)))
    for (i, j), value in zip(pairs, sums[len(names):]):
        covariance[i, j] = covariance[j, i] = value
    spread = np.sqrt(np.diag(covariance)[:-1])
    spread = np.where(spread > 0, spread, 1.0)
    scaled = covariance[:-1, :-1] / np.outer(spread, spread)
    weights = np.linalg.lstsq(scaled, covariance[:-1, -1] / spread, rcond=1e-12)[0] / spread
    return LinearModel(list(inputs), means[:-1], weights.tolist(), means[-1] - float(weights @ np.array(means[:-1])))


def save_model(model, path: str) -> None:
    store.write_bytes(path, cloudpickle.dumps(model))


def load_model(path: str):
    return cloudpickle.loads(store.read_bytes(path))


def named_inputs(model) -> list[str]:
    """The inputs that a model asks for, in its order; refuses a model that names none."""
    for attribute in ("inputs", "feature_names_in_"):
        names = getattr(model, attribute, None)
        if names is not None and len(names):
            return [str(n) for n in names]
    raise ValueError("the model names no inputs")

"""Encoding of model inputs into one feature vector.

One-hot slots come first (per categorical column, one slot per level seen
in training, in ascending code order; an unseen or null level is all
zeros), then the numeric inputs unchanged.  A mean imputer fills null
numeric inputs in scratch columns, so scoring keeps every row while the
scored table keeps the original nulls; complete training rows pass through
it unchanged.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame

from pitchlake.modeling.contract import FeatureContract

FEATURES = "features"


def _idx(c: str) -> str:
    return f"{c}__index"


def _onehot(c: str) -> str:
    return f"{c}__onehot"


def _filled(c: str) -> str:
    return f"{c}__filled"


def encoding_pipeline(contract: FeatureContract, impute: bool = True) -> Pipeline:
    stages = []
    numeric = list(contract.numeric)
    if impute and numeric:
        stages.append(Imputer(inputCols=numeric, outputCols=[_filled(c) for c in numeric], strategy="mean"))
        numeric_cols = [_filled(c) for c in numeric]
    else:
        numeric_cols = numeric
    cats = list(contract.categorical)
    if cats:
        stages.append(StringIndexer(inputCols=cats, outputCols=[_idx(c) for c in cats],
                                    handleInvalid="keep", stringOrderType="alphabetAsc"))
        stages.append(OneHotEncoder(inputCols=[_idx(c) for c in cats], outputCols=[_onehot(c) for c in cats],
                                    dropLast=True))
    stages.append(VectorAssembler(inputCols=[_onehot(c) for c in cats] + numeric_cols, outputCol=FEATURES,
                                  handleInvalid="keep"))
    return Pipeline(stages=stages)


def fit_encoder(train: DataFrame, contract: FeatureContract, impute: bool = True) -> PipelineModel:
    return encoding_pipeline(contract, impute).fit(train)


def feature_names(encoder: PipelineModel, contract: FeatureContract) -> list[str]:
    """Names of the vector slots: '<column>_<level>' for one-hot slots, then numeric names."""
    names: list[str] = []
    for stage in encoder.stages:
        if stage.__class__.__name__ == "StringIndexerModel":
            for col, labels in zip(contract.categorical, stage.labelsArray):
                names.extend(f"{col}_{level}" for level in labels)
    return names + list(contract.numeric)

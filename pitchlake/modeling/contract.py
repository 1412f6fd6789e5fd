"""The feature contract saved beside every model."""

from __future__ import annotations

import json
import os
from dataclasses import asdict, dataclass, field

from pitchlake import store
from pitchlake.operators.cohort import BASIC_INPUTS, CATEGORICAL_INPUTS, NUMERIC_INPUTS, TARGET

CONTRACT_FILE = "feature_contract.json"


@dataclass(frozen=True)
class FeatureContract:
    """Model inputs: numeric columns as is, categorical columns one-hot encoded first."""

    numeric: tuple[str, ...]
    categorical: tuple[str, ...] = ()
    target: str = TARGET
    ordered_inputs: tuple[str, ...] = field(default=())

    def __post_init__(self):
        if not self.ordered_inputs:
            object.__setattr__(self, "ordered_inputs", tuple(self.numeric) + tuple(self.categorical))

    @property
    def inputs(self) -> list[str]:
        return list(self.ordered_inputs)

    def to_json(self) -> str:
        d = asdict(self)
        return json.dumps({k: list(v) if isinstance(v, tuple) else v for k, v in d.items()}, indent=2)

    @staticmethod
    def from_json(text: str) -> "FeatureContract":
        d = json.loads(text)
        return FeatureContract(tuple(d["numeric"]), tuple(d.get("categorical", ())), d.get("target", TARGET),
                               tuple(d.get("ordered_inputs", ())))

    def save(self, model_dir: str) -> None:
        store.write_text(os.path.join(model_dir, CONTRACT_FILE), self.to_json())

    @staticmethod
    def load(model_dir: str) -> "FeatureContract":
        return FeatureContract.from_json(store.read_text(os.path.join(model_dir, CONTRACT_FILE)))


# Feature sets of the run-value model.
BASIC = FeatureContract(tuple(BASIC_INPUTS))
BASIC_WITH_HANDS = FeatureContract(tuple(BASIC_INPUTS), tuple(CATEGORICAL_INPUTS))
ENGINEERED = FeatureContract(tuple(NUMERIC_INPUTS))
PRODUCTION = FeatureContract(tuple(NUMERIC_INPUTS), tuple(CATEGORICAL_INPUTS))

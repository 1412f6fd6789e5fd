"""A file-based model store: registered versions with aliases, and their artifacts.

The registry table has the model-version layout (version, name, aliases,
creation time, input lists, target, settings as JSON, run id).  Artifacts live
under ``<root>/models/<name>/<version>`` beside their feature contract, so a
resolved version names one immutable model folder.
"""

from __future__ import annotations

import json
import os
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake import store
from pitchlake.modeling.contract import FeatureContract
from pitchlake.operators.registry import resolve_model_alias

REGISTRY_SCHEMA = (
    "model_version string, model_name string, aliases array<string>, created_at timestamp, "
    "ordered_inputs array<string>, numeric_inputs array<string>, categorical_inputs array<string>, "
    "target string, params string, run_id string"
)


class ModelStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @property
    def table(self) -> str:
        return os.path.join(self.root, "model_versions")

    def artifact(self, model_name: str, version: str) -> str:
        return os.path.join(self.root, "models", model_name, str(version))

    def versions(self) -> DataFrame:
        if not store.has_rows(self.table):
            return self.spark.createDataFrame([], REGISTRY_SCHEMA)
        return self.spark.read.parquet(self.table)

    def seed_from(self, versions: DataFrame) -> None:
        """Start the store from existing registry rows (metadata only)."""
        versions.select(*[c.split(" ")[0] for c in REGISTRY_SCHEMA.split(", ")]).write.mode("overwrite").parquet(self.table)

    def register(self, model_name: str, contract: FeatureContract, params: dict, alias: str | None = None) -> str:
        """Record a new version (the next integer), moving ``alias`` to it; returns the version."""
        current = self.versions().collect()
        numbers = [int(r["model_version"]) for r in current if r["model_name"] == model_name
                   and str(r["model_version"]).isdigit()]
        version = str(max(numbers, default=0) + 1)
        rows = []
        for r in current:
            aliases = list(r["aliases"] or [])
            if alias and r["model_name"] == model_name and alias in aliases:
                aliases.remove(alias)
            rows.append((r["model_version"], r["model_name"], aliases, r["created_at"], list(r["ordered_inputs"]),
                         list(r["numeric_inputs"]), list(r["categorical_inputs"]), r["target"], r["params"], r["run_id"]))
        rows.append((version, model_name, [alias] if alias else [], datetime.now(timezone.utc),
                     list(contract.ordered_inputs), list(contract.numeric), list(contract.categorical),
                     contract.target, json.dumps(params, sort_keys=True, default=str), uuid.uuid4().hex))
        # Built from collected registry rows (one per version), so the
        # overwrite does not read the folder it replaces.
        self.spark.createDataFrame(rows, REGISTRY_SCHEMA).write.mode("overwrite").parquet(self.table)
        return version

    def resolve(self, alias: str, model_name: str | None = None):
        """The one version an alias names now: (model_name, version, contract row)."""
        resolved = resolve_model_alias(self.versions()).where(F.col("alias") == alias)
        if model_name:
            resolved = resolved.where(F.col("model_name") == model_name)
        rows = resolved.collect()
        if len(rows) != 1:
            raise LookupError(f"alias {alias!r} resolves to {len(rows)} versions")
        return rows[0]

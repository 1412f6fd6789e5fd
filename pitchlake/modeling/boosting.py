"""Gradient-boosted regression trees over rows that stay on the executors.

Boosting starts from the training mean and adds one shrunken regression tree
per round, each fitted to the current residuals: F = mean + rate * sum(h_m).
Features are binned once per fit at approximate quantiles.  Each partition then
holds its rows as compact arrays, and a tree grows from histograms that the
executors sum: one small Spark job per tree level, whatever the row count.
A table of a single partition needs no sums from elsewhere, so its one task
grows all trees itself by the same steps; the trees are the same either way.

The result is an ordinary ``GBTRegressionModel`` (the mean as a one-leaf first
tree of weight 1, the rest weighted by the learning rate), so scoring, saving,
loading and explanation use MLlib's model as is.

Settings use the common boosted-tree vocabulary:

* ``max_depth`` grows trees level by level; ``num_leaves`` instead splits the
  leaf with the largest gain first until the budget is used.
* ``min_child_weight`` / ``min_child_samples``: fewest rows in a leaf (the same
  thing for unweighted squared error).
* ``subsample`` / ``colsample_bytree``: share of rows / features that a tree uses.
* ``reg_lambda``: L2 penalty on leaf values.
"""

from __future__ import annotations

import json
import math
import os
import uuid
from dataclasses import asdict, dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressionModel
from pyspark.ml.wrapper import JavaParams
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.modeling import trees
from pitchlake.modeling.encode import FEATURES
from pitchlake.session import ensure_rdd_checkpoint_dir, fresh_folder

LABEL = "label"
PREDICTION = "prediction"
CHECKPOINT_EVERY = 20
# Bounds what one task holds.  Up to this size, counting a tree level in one task takes
# about as long as the Spark job that several blocks cost.
ROWS_PER_BLOCK = 2_000_000
DIRECT_SUMS = 32
# Names the boosting procedure in the identity of stored fits, so a fit made
# by a different procedure is never read back as if it were this one.
METHOD = "summed-histograms-1"
# Usual defaults of leaf-wise and depth-wise boosting libraries.
LEAF_BUDGET_MIN_ROWS = 20
DEPTH_PENALTY = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    n_estimators: int = 350
    learning_rate: float = 0.04
    max_depth: int | None = 6
    num_leaves: int | None = None
    min_child_weight: float | None = None
    min_child_samples: int | None = None
    subsample: float = 1.0
    colsample_bytree: float = 1.0
    reg_lambda: float | None = None
    seed: int = 42
    max_bins: int = 32

    @property
    def min_instances(self) -> int:
        values = [v for v in (self.min_child_weight, self.min_child_samples) if v is not None]
        if self.num_leaves is not None and self.min_child_samples is None:
            values.append(LEAF_BUDGET_MIN_ROWS)
        return max([1] + [int(math.ceil(v)) for v in values])

    @property
    def penalty(self) -> float:
        if self.reg_lambda is not None:
            return float(self.reg_lambda)
        return DEPTH_PENALTY if self.num_leaves is None else 0.0

    def plan(self, features: int, unit: float) -> trees.Plan:
        """These settings in the form that tree growth uses."""
        return trees.Plan(
            rounds=int(self.n_estimators), rate=float(self.learning_rate), depth=self.max_depth, leaves=self.num_leaves,
            min_rows=self.min_instances, penalty=self.penalty, row_share=float(self.subsample),
            column_share=float(self.colsample_bytree), seed=int(self.seed), features=features,
            bins=int(self.max_bins), unit=unit)

    def as_dict(self) -> dict:
        return asdict(self)

    def with_(self, **changes) -> "BoostedTrees":
        return replace(self, **changes)


# Fixed recipes of the run-value model.  Single pitches' run values are mostly
# noise, so leaves of fewer rows than this would learn the noise.
LEAF_ROWS = 80
BASELINE = BoostedTrees(n_estimators=250, learning_rate=0.05, max_depth=None, num_leaves=40, min_child_samples=LEAF_ROWS)
SECOND_ATTEMPT = BoostedTrees(n_estimators=350, learning_rate=0.04, max_depth=6, min_child_samples=LEAF_ROWS,
                              subsample=0.9, colsample_bytree=0.9)
LEAVES_CANDIDATE = BoostedTrees(n_estimators=350, learning_rate=0.045, max_depth=None, num_leaves=48,
                                min_child_samples=LEAF_ROWS, subsample=0.9, colsample_bytree=0.9, reg_lambda=0.1)
DEPTH_CANDIDATE = BoostedTrees(n_estimators=350, learning_rate=0.045, max_depth=6, min_child_weight=6,
                               subsample=0.9, colsample_bytree=0.9, reg_lambda=1.0)
SWEEP = [
    BoostedTrees(n_estimators=400, learning_rate=rate, max_depth=None, num_leaves=leaves, min_child_samples=LEAF_ROWS)
    for leaves, rate in [(24, 0.08), (48, 0.045), (96, 0.025), (128, 0.018)]
]


def _summary(rows: DataFrame, features: int, bins: int) -> tuple[list[np.ndarray], int, float, float]:
    """Cut points of each feature, row count, mean label and the unit for residuals: one row in all."""
    shares = F.lit([i / bins for i in range(bins + 1)])
    found = rows.agg(F.count(LABEL), F.avg(LABEL), F.min(LABEL), F.max(LABEL),
                     *[F.percentile_approx(F.col("x")[i], shares, 10_000) for i in range(features)]).first()
    count, mean, low, high = found[:4]
    if not count:
        raise ValueError("no rows to fit")
    # A cut at the largest value would leave nothing above it.
    cuts = [np.unique([v for v in values if math.isfinite(v)])[:-1][:bins - 1] for values in found[4:]]
    # Whole numbers of this unit add up exactly in a double over all rows.
    unit = 2.0 ** math.ceil(math.log2(max(high - low, 1e-300) * 8 * count) - 52)
    return cuts, count, round(mean / unit) * unit, unit


def _packed(rows: DataFrame, cuts: list[np.ndarray], mean: float) -> DataFrame:
    """Binned rows as arrays: one row for each partition and split that has any."""
    def pack(batches):
        parts = [b for b in batches if len(b)]
        for split, part in pd.concat(parts).groupby("split") if parts else ():
            x = np.vstack(part["x"].to_numpy())
            bins = np.stack([np.searchsorted(c, x[:, i]) for i, c in enumerate(cuts)]).astype(np.uint16)
            yield pd.DataFrame({
                "split": [split], "bins": [bins.tobytes()], "ids": [part["id"].to_numpy(np.int64).tobytes()],
                "residual": [(part[LABEL].to_numpy(np.float64) - mean).tobytes()]})

    return rows.withColumn("id", F.xxhash64("x", LABEL)).mapInPandas(pack, "split string, bins binary, ids binary, residual binary")


def _blocks(packed: DataFrame, features: int) -> RDD:
    return packed.select("bins", "ids", "residual").rdd.map(lambda b: trees.unpacked(*b, features))


def _joined(blocks: RDD, count: int) -> RDD:
    """Few rows in few blocks: every tree level over several blocks costs a Spark job, which takes longer than counting them."""
    wanted = math.ceil(count / ROWS_PER_BLOCK)
    if blocks.getNumPartitions() <= wanted:
        return blocks

    def join(parts):
        found = list(parts)
        if found:
            yield trees.joined(found)

    return blocks.coalesce(wanted).mapPartitions(join)


def _sum(parts: RDD) -> np.ndarray:
    """The sum of one array for each block; the driver adds up a few, executors add up many."""
    return parts.reduce(np.add) if parts.getNumPartitions() <= DIRECT_SUMS else parts.treeReduce(np.add)


def _boost_partitions(blocks: RDD, plan: trees.Plan) -> list[dict]:
    """All rounds over rows in many partitions: executors sum the histograms, the driver picks the splits."""
    found, before, rows = [], None, blocks.persist(StorageLevel.MEMORY_AND_DISK)
    for number in range(plan.rounds):
        def summed(tree, nodes):
            return _sum(rows.map(lambda b: trees.histograms(b, tree, nodes, plan, number)))

        tree = trees.grow(summed, plan, number)
        found.append(tree)
        if before is not None:
            before.unpersist()
        before, rows = rows, rows.map(lambda b, t=tree: trees.take_step(b, t, plan)).persist(StorageLevel.MEMORY_AND_DISK)
        if (number + 1) % CHECKPOINT_EVERY == 0:
            rows.checkpoint()
    before.unpersist()
    rows.unpersist()
    return found


@dataclass
class BinnedRows:
    """Rows of one or more splits, binned by those to fit on.  Made once, they serve any number of fits."""

    packed: DataFrame
    fit_splits: tuple[str, ...]
    cuts: list[np.ndarray]
    count: int               # rows to fit on
    rows: int                # rows of all splits
    mean: float
    unit: float

    def plan(self, settings: BoostedTrees) -> trees.Plan:
        return settings.plan(len(self.cuts), self.unit)

    def blocks(self) -> RDD:
        """The rows to fit on."""
        return _joined(_blocks(self.packed.where(F.col("split").isin(*self.fit_splits)), len(self.cuts)), self.count)

    def release(self) -> None:
        self.packed.unpersist()


def bin_rows(frame: DataFrame, fit_splits: tuple[str, ...], bins: int) -> BinnedRows:
    """Bin a frame with ``split``, ``features`` and ``label`` columns (cache it first)."""
    ensure_rdd_checkpoint_dir(frame.sparkSession)
    rows = frame.select("split", vector_to_array(FEATURES).alias("x"), LABEL)
    fitted = rows.where(F.col("split").isin(*fit_splits))
    features = fitted.select(F.size("x")).first()
    if features is None:
        raise ValueError("no rows to fit")
    cuts, count, mean, unit = _summary(fitted, features[0], bins)
    packed = _packed(rows, cuts, mean).persist(StorageLevel.MEMORY_AND_DISK)
    # Packs on all executors, also where a single task then joins the blocks.
    total = packed.agg(F.sum(F.length("ids") / 8)).first()[0]
    return BinnedRows(packed, tuple(fit_splits), cuts, count, int(total), mean, unit)


def fit(train: DataFrame, settings: BoostedTrees) -> GBTRegressionModel:
    """Boost on a frame with ``features`` and ``label`` columns (cache it first)."""
    binned = bin_rows(train.withColumn("split", F.lit("train")), ("train",), settings.max_bins)
    plan, blocks = binned.plan(settings), binned.blocks()
    if blocks.getNumPartitions() == 1:
        found = blocks.map(lambda block: trees.boost_block(block, plan)).first()
    else:
        found = _boost_partitions(blocks, plan)
    binned.release()
    return _as_mllib(train.sparkSession, found, plan, binned.cuts, binned.mean, binned.count)


def predict_held_out(binned: BinnedRows, settings: BoostedTrees) -> DataFrame:
    """Split, label and prediction of the rows that are not fitted on.

    Their predictions grow with the trees, where the trees grow.  So no model has to
    be stored, or to fit in the driver's memory, to learn how well its settings do.
    """
    plan, fit_splits, features, mean = binned.plan(settings), binned.fit_splits, len(binned.cuts), binned.mean
    few = binned.rows <= ROWS_PER_BLOCK
    known = None if few else _boost_partitions(binned.blocks(), plan)

    def predict(batches):
        parts = {}
        for batch in batches:
            for split, *arrays in batch.itertuples(index=False):
                parts.setdefault(split, []).append(trees.unpacked(*arrays, features))
        fitted = [block for split in fit_splits for block in parts.pop(split, [])]
        held = {split: trees.joined(blocks) for split, blocks in parts.items()}
        left = dict(held)
        for tree in (trees.boosted(trees.joined(fitted), plan) if known is None else known) if held else ():
            left = {split: trees.take_step(block, tree, plan) for split, block in left.items()}
        for split, (_, _, start) in held.items():
            yield pd.DataFrame({"split": split, LABEL: start + mean, PREDICTION: start + mean - left[split][2]})

    rows = binned.packed.coalesce(1) if few else binned.packed.where(~F.col("split").isin(*fit_splits))
    return rows.mapInPandas(predict, f"split string, {LABEL} double, {PREDICTION} double")


class BoostedModel(GBTRegressionModel):
    """MLlib's model, whose trees get their Python objects only when asked for.

    Reading a model otherwise makes them all, which takes longer than the fit.
    """

    @property
    def trees(self) -> list:
        return super().trees


def read_model(spark: SparkSession, folder: str) -> BoostedModel:
    return BoostedModel(spark._jvm.org.apache.spark.ml.regression.GBTRegressionModel.load(folder))


def read_pipeline(spark: SparkSession, folder: str) -> PipelineModel:
    """A stored pipeline whose boosted trees are a ``BoostedModel``."""
    stages = spark._jvm.org.apache.spark.ml.PipelineModel.load(folder).stages()
    boosted = "GBTRegressionModel"
    return PipelineModel([BoostedModel(s) if s.getClass().getSimpleName() == boosted else JavaParams._from_java(s) for s in stages])


def _as_mllib(spark: SparkSession, found: list[dict], plan: trees.Plan, cuts: list[np.ndarray], mean: float,
              count: int) -> BoostedModel:
    """The fitted trees as MLlib's model, handed over in the format in which MLlib stores it."""
    every = [trees.new_tree(float(count)), *found]
    nodes = {name: np.concatenate([tree[name] for tree in every]) for name in every[0]}
    inner = nodes["left"] >= 0
    predictions = trees.leaf_values(nodes, plan)
    predictions[0] = mean
    table = pd.DataFrame({
        "tree": np.repeat(np.arange(len(every)), [len(tree["left"]) for tree in every]),
        "id": np.concatenate([np.arange(len(tree["left"])) for tree in every]),
        "prediction": predictions, "rows": nodes["rows"], "gain": np.where(inner, nodes["gain"], -1.0),
        "left": nodes["left"], "right": nodes["right"], "feature": np.where(inner, nodes["feature"], -1),
        "threshold": [float(cuts[f][c]) if i else 0.0 for f, c, i in zip(nodes["feature"], nodes["cut"], inner)]})
    nodes = spark.createDataFrame(pa.Table.from_pandas(table, preserve_index=False))
    threshold = F.when(F.col("feature") < 0, F.array().cast("array<double>")).otherwise(F.array("threshold"))
    split = F.struct(F.col("feature").cast("int").alias("featureIndex"), threshold.alias("leftCategoriesOrThreshold"),
                     F.lit(-1).alias("numCategories"))
    node = F.struct(
        F.col("id").cast("int").alias("id"), "prediction", F.lit(0.0).alias("impurity"),
        F.array("rows", F.col("rows") * F.col("prediction"), F.lit(0.0)).alias("impurityStats"),
        F.col("rows").cast("long").alias("rawCount"), "gain", F.col("left").cast("int").alias("leftChild"),
        F.col("right").cast("int").alias("rightChild"), split.alias("split"))

    version = spark.version

    def described(kind: str, **more) -> str:
        return json.dumps({"class": f"org.apache.spark.ml.regression.{kind}", "timestamp": 0, "sparkVersion": version,
                           "uid": f"boosted_{uuid.uuid4().hex[:12]}", "paramMap": {},
                           "defaultParamMap": {"impurity": "variance"}, "numFeatures": plan.features, **more})

    folder = fresh_folder(spark, "boosted-trees")
    weights = [1.0] + [plan.rate] * len(found)
    nodes.select(F.col("tree").cast("int").alias("treeID"), node.alias("nodeData")).write.parquet(os.path.join(folder, "data"))
    spark.createDataFrame([(i, described("DecisionTreeRegressionModel"), w) for i, w in enumerate(weights)],
                          "_1 int, _2 string, _3 double").coalesce(1).write.parquet(os.path.join(folder, "treesMetadata"))
    spark.createDataFrame([(described("GBTRegressionModel", numTrees=len(weights)),)], "value string") \
        .coalesce(1).write.text(os.path.join(folder, "metadata"))
    return read_model(spark, folder)

"""Model properties: encoding, planted signal, split isolation, save and reload, exact explanations."""

from __future__ import annotations

import itertools
import math
import os
import random
import threading

import numpy as np
import pytest

from pitchlake.modeling import boosting
from pitchlake.modeling.contract import FeatureContract

CONTRACT = FeatureContract(("release_speed", "spin_rate"), ("p_throws",))
SCHEMA = ("game_pk bigint, at_bat_index int, pitch_number int, season int, release_speed double, "
          "spin_rate double, p_throws string, pitch_rv double, split string")


def planted(spark, n=1200, seed=5):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        speed, spin, hand = rnd.uniform(88, 100), rnd.uniform(1900, 2600), rnd.choice(["L", "R"])
        y = 0.01 * (speed - 94) - 0.00002 * (spin - 2250) + (0.02 if hand == "L" else 0.0) + rnd.gauss(0, 0.01)
        split = "test" if i % 5 == 0 else "train"
        rows.append((i // 4, i % 4, 1, 2024, speed, spin, hand, y, split))
    return spark.createDataFrame(rows, SCHEMA)


def test_settings_name_the_usual_defaults():
    assert boosting.BoostedTrees(min_child_weight=6.2).min_instances == 7
    assert boosting.BoostedTrees(num_leaves=40, max_depth=None).min_instances == 20
    assert boosting.BoostedTrees(num_leaves=48, max_depth=None, min_child_samples=80).min_instances == 80
    assert boosting.BoostedTrees().penalty == 1.0
    assert boosting.BoostedTrees(num_leaves=40, max_depth=None).penalty == 0.0


def _saved(model, folder):
    model.save(os.path.join(folder, "trees"))
    return os.path.join(folder, "trees", "data")


def _nodes(model):
    return model.toDebugString.split("\n", 1)[1]


def test_first_split_is_the_best_of_all_cuts():
    """One tree of two leaves against a search through every feature and cut."""
    rng = np.random.default_rng(3)
    bins = rng.integers(0, 6, (3, 200)).astype(np.uint16)
    residual = rng.integers(-50, 50, 200) + 30.0 * (bins[1] > 3)
    plan = boosting.BoostedTrees(n_estimators=1, max_depth=1, min_child_samples=10, reg_lambda=2.0, max_bins=6).plan(3, 1.0)
    tree = boosting.trees.boost_block((bins, np.arange(200, dtype=np.uint64), residual), plan)[0]

    def gain(feature, cut):
        low = bins[feature] <= cut
        if min(low.sum(), (~low).sum()) < 10:
            return -np.inf
        return sum(residual[side].sum() ** 2 / (side.sum() + 2.0) for side in (low, ~low))

    best = max(itertools.product(range(3), range(6)), key=lambda fc: gain(*fc))
    assert (tree["feature"][0], tree["cut"][0]) == best
    low = bins[best[0]] <= best[1]
    assert boosting.trees.leaf_values(tree, plan)[1] == pytest.approx(residual[low].sum() / (low.sum() + 2.0))


@pytest.mark.parametrize("shape", [{"max_depth": 5}, {"max_depth": None, "num_leaves": 12}])
def test_rows_are_followed_while_a_tree_grows(shape):
    """Rows need not start from the root again to find their leaves."""
    rng = np.random.default_rng(6)
    bins = rng.integers(0, 8, (4, 3000)).astype(np.uint16)
    block = bins, rng.integers(0, 2**60, 3000).astype(np.uint64), rng.integers(-50, 50, 3000) + 9.0 * bins[2]
    plan = boosting.BoostedTrees(subsample=0.8, min_child_samples=5, max_bins=8, **shape).plan(4, 1.0)
    followed, anew = boosting.trees.Standing(bins), boosting.trees.Standing(bins)
    grown = boosting.trees.Round(block, boosting.trees.pack(bins), followed, plan, 0)
    tree = boosting.trees.grow(grown.histograms, plan, 0, followed)
    assert len(followed.taken) > 1
    followed.advance(tree)
    anew.advance(tree)
    assert followed.node.tolist() == anew.node.tolist()
    assert all(tree["left"][node] < 0 for node in set(anew.node.tolist()))


@pytest.mark.parametrize("rows", [40, 5000])
def test_one_count_of_several_features_gives_the_histogram_of_each(rows):
    """Few rows are counted feature by feature, many for several features at once."""
    rng = np.random.default_rng(4)
    bins = np.stack([rng.integers(0, size, rows) for size in (2, 6, 1, 2, 6)]).astype(np.uint16)
    residual = rng.integers(-50, 50, rows).astype(float)
    assert len(boosting.trees.pack(bins)) == 1
    plan = boosting.BoostedTrees(max_bins=6).plan(5, 1.0)
    tree = boosting.trees.new_tree()
    boosting.trees._split(tree, 0, (1, 2, 0.0, 0.0))
    found = boosting.trees.histograms((bins, np.arange(rows, dtype=np.uint64), residual), tree, [2, 1], plan, 0)
    for place, inside in enumerate([bins[1] > 2, bins[1] <= 2]):
        for feature, value in itertools.product(range(5), range(6)):
            here = inside & (bins[feature] == value)
            assert found[place, feature, value].tolist() == [here.sum(), residual[here].sum()]


def test_a_million_rows_need_no_job_for_each_tree_level(spark):
    block = np.zeros((2, 3), np.uint16), np.arange(3, dtype=np.uint64), np.zeros(3)
    blocks = spark.sparkContext.parallelize([block] * 6, 6)
    assert [len(ids) for _, ids, _ in boosting._joined(blocks, 1_200_000).collect()] == [18]


def _brute_force(x, tree, n_features):
    """Exact Shapley values of the path-dependent expectation by enumerating subsets."""
    used = sorted({int(f) for f, z in zip(tree.feats.ravel(), tree.z.ravel()) if z < 1.0})

    def value(subset):
        total = 0.0
        for leaf in range(len(tree.values)):
            prod = 1.0
            for slot in range(tree.feats.shape[1]):
                f, z = int(tree.feats[leaf, slot]), tree.z[leaf, slot]
                if z == 1.0 and tree.mask[leaf, slot] == -1 and np.isinf(tree.lo[leaf, slot]) and np.isinf(tree.hi[leaf, slot]):
                    continue
                if f in subset:
                    v = x[f]
                    ok = tree.lo[leaf, slot] < v <= tree.hi[leaf, slot] and (tree.mask[leaf, slot] >> int(min(max(v, 0), 62))) & 1
                    prod *= 1.0 if ok else 0.0
                else:
                    prod *= z
            total += tree.values[leaf] * prod
        return total

    phi = np.zeros(n_features)
    k = len(used)
    for i in used:
        others = [u for u in used if u != i]
        for r in range(len(others) + 1):
            for s in itertools.combinations(others, r):
                w = math.factorial(len(s)) * math.factorial(k - len(s) - 1) / math.factorial(k)
                phi[i] += w * (value(set(s) | {i}) - value(set(s)))
    return phi

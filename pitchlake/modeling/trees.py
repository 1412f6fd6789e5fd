"""Growing one regression tree from histograms of binned rows.

Rows are held as plain arrays: ``bins`` (features x rows, the number of cut
points below each value), ``ids`` (a hash of each row's content) and
``residual``.  ``grow`` never sees rows: it asks for the histograms of a few
nodes at a time, so they may come from one block of rows or be the sum over
all partitions of a table.  Residuals enter the histograms as whole numbers of
a fixed small unit; such sums are exact in any order, so the same rows give the
same tree however they are spread.
"""

from __future__ import annotations

import heapq
import sys
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

# These functions travel to Python workers by value: executors need only NumPy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


# Cells of a joint count: few enough to stay in a processor's cache.
JOINT_BITS = 10


class Plan(NamedTuple):
    """What every round of one fit shares."""

    rounds: int
    rate: float
    depth: int | None        # None: as deep as the leaf budget leads
    leaves: int | None       # None: as many as the depth allows
    min_rows: int
    penalty: float           # added to each leaf's row count (L2 penalty)
    row_share: float
    column_share: float
    seed: int
    features: int
    bins: int
    unit: float              # residuals are counted in this unit


def new_tree(rows: float = 0.0, total: float = 0.0) -> dict[str, list]:
    return {"feature": [-1], "cut": [-1], "left": [-1], "right": [-1], "gain": [0.0], "depth": [0],
            "rows": [rows], "total": [total]}


def pack(bins: np.ndarray) -> list[tuple[np.ndarray, list[tuple[int, int, int]]]]:
    """The bins of several features in one number each, as far as ``JOINT_BITS`` hold them.

    One count then serves several features.  Each packed array comes with the
    feature, place and width of the bits in it.
    """
    packed = []
    for feature, values in enumerate(bins):
        width = int(values.max(initial=0)).bit_length()
        taken = sum(bits for _, _, bits in packed[-1][1]) if packed else JOINT_BITS + 1
        if taken + width <= JOINT_BITS:
            packed[-1][0][:] |= values.astype(np.uint16) << np.uint16(taken)
            packed[-1][1].append((feature, taken, width))
        else:
            packed.append((values.astype(np.uint16), [(feature, 0, width)]))
    return packed


class Standing:
    """The node of a growing tree in which each row of a block stands."""

    def __init__(self, bins: np.ndarray):
        features, count = bins.shape
        # A row's values lie side by side, so that looking one up touches memory in order.
        self.values = np.ascontiguousarray(bins.T).ravel()
        self.first = np.arange(count) * features
        self.restart()

    def restart(self) -> None:
        self.node = np.zeros(len(self.first), dtype=np.intp)
        self.taken = np.zeros(1, dtype=np.intp)     # the nodes in which rows may stand

    def renumber(self, places: np.ndarray) -> None:
        self.node, self.taken = places.take(self.node), np.unique(places.take(self.taken))

    def advance(self, tree: dict) -> None:
        """Lead all rows on to the nodes below theirs, as far as the tree has any."""
        left, feature, cut, count = (np.array(tree[name]) for name in ("left", "feature", "cut", "rows"))
        inner = left >= 0
        # Rows in leaves stay: no value lies above the cut that stands for a leaf.
        after, feature, cut = np.where(inner, left, np.arange(len(left))), np.where(inner, feature, 0), np.where(inner, cut, 2**16)
        while len(leaving := self.taken[inner[self.taken]]):
            if 2 * count[leaving].sum() > count[0]:
                above = self.values.take(self.first + feature.take(self.node)) > cut.take(self.node)
                self.node = after.take(self.node) + above
            else:
                rows = np.flatnonzero(inner.take(self.node))
                node = self.node.take(rows)
                above = self.values.take(self.first.take(rows) + feature.take(node)) > cut.take(node)
                self.node[rows] = after.take(node) + above
            self.taken = np.concatenate([self.taken[~inner[self.taken]], left[leaving], left[leaving] + 1])


def drawn(ids: np.ndarray, share: float, seed: int) -> np.ndarray:
    """Which rows a round uses: decided by each row's content and the round's seed."""
    mixed = ids ^ np.uint64((seed * 0x9E3779B97F4A7C15) % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
    return (mixed >> np.uint64(11)) < np.uint64(int(share * 2**53))


class Round:
    """One block of rows in one round: the rows used, and where they stand in the growing tree."""

    def __init__(self, block, packed, standing: Standing, plan: Plan, number: int):
        _, ids, residual = block
        self.packed, self.standing, self.plan = packed, standing, plan
        self.counted = np.rint(residual / plan.unit)
        self.used = None if plan.row_share >= 1 else drawn(ids, plan.row_share, plan.seed + number)
        standing.restart()

    def histograms(self, tree: dict, nodes: list[int]) -> np.ndarray:
        """Row count and residual sum per node, feature and bin."""
        self.standing.advance(tree)
        place = np.full(len(tree["left"]), -1)
        place[nodes] = np.arange(len(nodes))
        slot = place.take(self.standing.node)
        wanted = slot >= 0 if self.used is None else (slot >= 0) & self.used
        rows = np.flatnonzero(wanted)
        slot = slot.take(rows)
        counted = self.counted.take(rows)
        both = np.zeros((len(nodes), self.plan.features, self.plan.bins, 2))

        def count(values, width):
            cell, size = (slot << width) + values, len(nodes) << width
            return np.bincount(cell, minlength=size), np.bincount(cell, counted, size)

        for packed, fields in self.packed:
            values, width = packed.take(rows), sum(bits for _, _, bits in fields)
            # With few rows, going through all cells of a joint count would take longer than counting each feature.
            joint = count(values, width) if len(nodes) << width <= len(rows) else None
            for feature, place, bits in fields:
                sums = [part.reshape(len(nodes), -1, 1 << bits, 1 << place).sum(axis=(1, 3)) for part in joint] if joint else \
                    [part.reshape(len(nodes), -1) for part in count((values >> np.uint16(place)) & np.uint16((1 << bits) - 1), bits)]
                used = min(1 << bits, self.plan.bins)
                for i, part in enumerate(sums):
                    both[:, feature, :used, i] = part[:, :used]
        return both


def histograms(block, tree: dict, nodes: list[int], plan: Plan, round_number: int) -> np.ndarray:
    """The histograms of some nodes of a tree over one block of rows."""
    return Round(block, pack(block[0]), Standing(block[0]), plan, round_number).histograms(tree, nodes)


def take_step(block, tree: dict, plan: Plan, standing: Standing | None = None):
    """The rows after the tree's shrunken prediction is taken off their residuals.

    ``standing`` saves the way from the root where the rows have gone part of it.
    """
    bins, ids, residual = block
    standing = standing or Standing(bins)
    standing.advance(tree)
    return bins, ids, residual - (plan.rate * np.array(leaf_values(tree, plan))).take(standing.node)


def leaf_values(tree: dict, plan: Plan) -> list[float]:
    return [plan.unit * t / (n + plan.penalty) if n else 0.0 for t, n in zip(tree["total"], tree["rows"])]


def best_splits(sums: np.ndarray, columns: np.ndarray, plan: Plan):
    """Per node: gain, feature, cut, and the rows and residual sum left of the cut."""
    whole = sums[:, :1].sum(axis=2, keepdims=True)
    left = sums.cumsum(axis=2)
    right = whole - left

    def score(part):
        return part[..., 1] ** 2 / np.maximum(part[..., 0] + plan.penalty, 1e-12)

    gain = score(left) + score(right) - score(whole)
    gain[(left[..., 0] < plan.min_rows) | (right[..., 0] < plan.min_rows)] = 0.0
    gain[:, ~columns] = 0.0
    flat = gain.reshape(len(sums), -1)
    best = flat.argmax(axis=1)
    node = np.arange(len(sums))
    feature, cut = np.divmod(best, plan.bins)
    return flat[node, best], feature, cut, left[node, feature, cut], whole[:, 0, 0]


def _splits_within_budget(tree: dict, leaves: int) -> list[int]:
    """The nodes to split when the largest gain goes first, as far as gains are known."""
    waiting, chosen = [(-tree["gain"][0], 0)], []
    while waiting and len(chosen) < leaves - 1:
        gain, node = heapq.heappop(waiting)
        if gain >= 0:
            break
        chosen.append(node)
        if tree["left"][node] >= 0:
            for child in (tree["left"][node], tree["right"][node]):
                heapq.heappush(waiting, (-tree["gain"][child], child))
    return chosen


def _with_siblings(summed, tree: dict, nodes: list[int], above: dict, known: dict) -> np.ndarray:
    """Histograms of ``nodes``.  Of two siblings only the one with fewer rows is counted; the other is the rest.

    ``above`` gives the parent of each pair's first node, ``known`` the histograms
    found so far.  Sums are whole numbers, so the difference is exact.
    """
    if nodes == [0]:
        known[0] = summed(tree, nodes)[0]
    else:
        firsts = sorted({n - (n - 1) % 2 for n in nodes})
        fewer = [n if tree["rows"][n] <= tree["rows"][n + 1] else n + 1 for n in firsts]
        for first, node, counted in zip(firsts, fewer, summed(tree, fewer)):
            known[node], known[2 * first + 1 - node] = counted, known[above[first]] - counted
    return np.stack([known[n] for n in nodes])


def grow(summed, plan: Plan, round_number: int, standing: Standing | None = None) -> dict:
    """One tree; ``summed(tree, nodes)`` returns the histograms of some of its nodes over all rows.

    Each request covers every node that can split next.  Under a leaf budget
    some of them may prove superfluous once their rivals' children are known;
    the tree is cut back to the budget at the end, and ``standing`` with it.
    """
    rng = np.random.default_rng([plan.seed, round_number])
    columns = np.zeros(plan.features, dtype=bool)
    columns[rng.permutation(plan.features)[:max(1, round(plan.column_share * plan.features))]] = True
    tree, nodes, splits, above, known = new_tree(), [0], {}, {}, {}
    while nodes:
        gain, feature, cut, left, whole = best_splits(_with_siblings(summed, tree, nodes, above, known), columns, plan)
        if nodes == [0]:
            tree["rows"][0], tree["total"][0] = map(float, whole[0])
        for i, node in enumerate(nodes):
            tree["gain"][node] = float(gain[i])
            splits[node] = int(feature[i]), int(cut[i]), float(left[i, 0]), float(left[i, 1])
        chosen = _splits_within_budget(tree, plan.leaves) if plan.leaves else [n for n in nodes if tree["gain"][n] > 0]
        new = {node: _split(tree, node, splits[node]) for node in chosen if tree["left"][node] < 0}
        above |= {first: node for node, (first, _) in new.items()}
        nodes = [child for pair in new.values() for child in pair
                 if tree["rows"][child] >= 2 * plan.min_rows and (plan.depth is None or tree["depth"][child] < plan.depth)]
    if not plan.leaves:
        return tree
    kept, places = _kept(tree, set(_splits_within_budget(tree, plan.leaves)))
    if standing:
        standing.renumber(places)
    return kept


def _split(tree: dict, node: int, split) -> tuple[int, int]:
    feature, cut, rows, total = split
    first = len(tree["left"])
    tree["feature"][node], tree["cut"][node] = feature, cut
    tree["left"][node], tree["right"][node] = first, first + 1
    for n, t in ((rows, total), (tree["rows"][node] - rows, tree["total"][node] - total)):
        for name, value in new_tree(n, t).items():
            tree[name] += value
        tree["depth"][-1] = tree["depth"][node] + 1
    return first, first + 1


def _kept(tree: dict, inner: set[int]) -> tuple[dict, np.ndarray]:
    """The tree in which only the ``inner`` nodes are split, and where in it the rows of each node before are."""
    order = [0]
    for node in order:
        if node in inner:
            order += [tree["left"][node], tree["right"][node]]
    place = {node: i for i, node in enumerate(order)}
    out = {name: [values[node] for node in order] for name, values in tree.items()}
    for side in ("left", "right"):
        out[side] = [place[tree[side][node]] if node in inner else -1 for node in order]
    # Nodes come after the one they were split from, so its place is known.
    for node, first in enumerate(tree["left"]):
        if first >= 0:
            place.setdefault(first, place[node])
            place.setdefault(first + 1, place[node])
    return out, np.array([place[node] for node in range(len(tree["left"]))])


def boosted(block, plan: Plan):
    """The tree of each round, as it is grown, over rows that lie together in one block."""
    packed, standing = pack(block[0]), Standing(block[0])
    for number in range(plan.rounds):
        tree = grow(Round(block, packed, standing, plan, number).histograms, plan, number, standing)
        yield tree
        block = take_step(block, tree, plan, standing)


def boost_block(block, plan: Plan) -> list[dict]:
    """All rounds over rows that lie together in one block."""
    return list(boosted(block, plan))


def joined(blocks: list):
    """Several blocks of rows as one."""
    return tuple(np.concatenate(arrays, axis=-1) for arrays in zip(*blocks))


def unpacked(bins: bytes, ids: bytes, residual: bytes, features: int):
    """A block of rows from the form in which it is stored."""
    return np.frombuffer(bins, np.uint16).reshape(features, -1), np.frombuffer(ids, np.uint64), np.frombuffer(residual, np.float64)

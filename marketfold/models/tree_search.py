"""Searching decision tree settings with few fits.

A tree grows from its root, and neither a depth limit nor a least number of rows to
split changes the splits above the place where they stop it.  So one fully grown tree
per criterion and leaf size holds the trees of all depths and least splits: they are
found by stopping early on the way down.  Its lower levels are grown where their rows
are, and never exist as a whole.
"""

from __future__ import annotations

import sys
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketfold.models import training
from marketfold.profiles import (CV_FOLDS, SPARK_MAX_TREE_DEPTH, SPLIT_SEED, TREE_DEPTH_GRID, TREE_IMPURITY_GRID,
                                 TREE_MIN_LEAF_GRID, TREE_MIN_SPLIT_GRID)
from marketfold.session import workspace

TREES_AT_ONCE = 2

# Levels that Spark fits, and about how many training rows are dealt together below them.
UPPER_LEVELS = 9
PART_ROWS = 50_000

# Ship the trees with the task instead of requiring this package on workers.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass
class GrownTree:
    """A fitted tree as arrays over its nodes, parents first; ``left`` is -1 at leaves."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    depth: np.ndarray
    rows: np.ndarray
    prediction: np.ndarray
    impurity: np.ndarray

    @classmethod
    def of(cls, model) -> GrownTree:
        """The nodes of a fitted Spark tree with numeric inputs.

        They are read from the saved model: asking the model itself takes several calls a node.
        """
        spark = SparkSession.active()
        path = workspace(spark, "tree")
        model.save(path)
        nodes = spark.read.parquet(f"{path}/data").select(
            "id", "leftChild", "rightChild", "rawCount", "prediction", "impurity", "split.featureIndex",
            F.get("split.leftCategoriesOrThreshold", F.lit(0)).alias("threshold")).toArrow().sort_by("id")
        left, right, feature = (nodes[c].to_numpy().astype(np.int64) for c in ("leftChild", "rightChild", "featureIndex"))
        depth = np.zeros(len(left), np.int64)
        at, below = np.zeros(1, np.int64), 0
        while len(at):
            depth[at] = below
            at, below = at[left[at] >= 0], below + 1
            at = np.concatenate((left[at], right[at]))
        return cls(np.maximum(feature, 0), nodes["threshold"].fill_null(0.0).to_numpy(), left, right, depth,
                   nodes["rawCount"].to_numpy(), nodes["prediction"].to_numpy().astype(np.int64), nodes["impurity"].to_numpy())

    def reach(self, x: np.ndarray, max_depth: int | None = None, min_split: int = 2) -> np.ndarray:
        """The nodes where the rows of ``x`` end, had the tree been grown under these limits."""
        ends = (self.left < 0) | (self.rows < min_split)
        if max_depth is not None:
            ends |= self.depth >= max_depth
        at = np.zeros(len(x), np.int64)
        while len(moving := np.flatnonzero(~ends[at])):
            node = at[moving]
            at[moving] = np.where(x[moving, self.feature[node]] <= self.threshold[node], self.left[node], self.right[node])
        return at

    def predict(self, x: np.ndarray, max_depth: int | None = None, min_split: int = 2) -> np.ndarray:
        """Classes of the rows of ``x``, had the tree been grown under these limits."""
        return self.prediction[self.reach(x, max_depth, min_split)]


def tree_settings() -> list:
    """Every combination of the grids, the criterion varying slowest."""
    return [{"criterion": c, "max_depth": d, "min_samples_leaf": leaf, "min_samples_split": split}
            for c in TREE_IMPURITY_GRID for d in TREE_DEPTH_GRID for leaf in TREE_MIN_LEAF_GRID for split in TREE_MIN_SPLIT_GRID]


def fold_accuracies(df: DataFrame, inputs: list, settings: list, folds: int = CV_FOLDS, parallelism: int = TREES_AT_ONCE) -> np.ndarray:
    """Accuracy of each of the ``settings`` on the rows of each ``fold``, trained on the others; NaN for an empty fold.

    Classes are balanced within each fold's training rows.  Spark fits the upper
    :data:`UPPER_LEVELS` of each tree, ``parallelism`` trees at a time.  Below them a
    tree can have about as many nodes as there are rows, and a Spark fit reads all rows
    again for every few thousand; so rows are dealt by the node they reach, and
    :func:`grow_below` finishes each part of a tree where its rows are.
    """
    grown: dict = {}
    for i, s in enumerate(settings):
        grown.setdefault((s["criterion"], s["min_samples_leaf"]), []).append(
            (i, SPARK_MAX_TREE_DEPTH if s["max_depth"] is None else s["max_depth"], s.get("min_samples_split", 2)))
    counts = training._fold_counts(df)
    others = {k: {label: n for label in (0, 1) if (n := sum(c.get(label, 0) for f, c in counts.items() if f != k))} for k in counts}
    accuracy = np.full((len(settings), folds), np.nan)
    jobs = [(k, criterion, leaf) for k in range(folds) if k in counts for criterion, leaf in grown]

    def upper(job):
        fold, criterion, leaf = job
        depth = min(UPPER_LEVELS, max(limit for _, limit, _ in grown[criterion, leaf]))
        return GrownTree.of(training.fit_tree(df.where(F.col("fold") != fold), inputs, depth, leaf, criterion, others[fold]))

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        trees = list(pool.map(upper, jobs))
    deep = {g: [s for s in limits if s[1] > UPPER_LEVELS] for g, limits in grown.items()}
    cuts = {k: candidate_cuts(df.where(F.col("fold") != k), inputs, others[k]) for k in others} if any(deep.values()) else {}
    row = {g: np.dtype([("node", "<i4"), ("label", "i1"), ("held", "?"), ("bins", "u1", (len(inputs),)), ("known", "i1", (len(d),))])
           for g, d in deep.items()}
    # leaves side by side share a part until it has about PART_ROWS training rows
    parts = [np.cumsum(np.where(t.left < 0, t.rows, 0)) // PART_ROWS for t in trees]

    def columns(batch):
        return (batch.column(0).to_numpy(), batch.column(1).to_numpy(),
                np.column_stack([batch.column(k + 2).to_numpy() for k in range(len(inputs))]))

    def hits(batches):
        for batch in batches:
            folds_, labels, x = columns(batch)
            found = []
            for (fold, *group), tree in zip(jobs, trees):
                held = folds_ == fold
                found += [(i, fold, int((tree.predict(x[held], depth, split) == labels[held]).sum()), int(held.sum()))
                          for i, depth, split in grown[tuple(group)] if depth <= UPPER_LEVELS]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], ["setting", "fold", "hits", "n"])

    def place(batches):
        for batch in batches:
            folds_, labels, x = columns(batch)
            bins = {k: np.column_stack([np.searchsorted(c, x[:, j]) for j, c in enumerate(found)]) for k, found in cuts.items()}
            out = []
            for t, ((fold, *group), tree) in enumerate(zip(jobs, trees)):
                if not (limits := deep[tuple(group)]):
                    continue
                rows = np.zeros(len(x), row[tuple(group)])
                rows["node"], rows["label"], rows["held"], rows["bins"] = tree.reach(x), labels, folds_ == fold, bins[fold]
                for i, (_, _, split) in enumerate(limits):
                    end = tree.reach(x, None, split)
                    rows["known"][:, i] = np.where(tree.left[end] < 0, -1, tree.prediction[end])
                part = parts[t][rows["node"]]
                out += [(t, int(p), rows[part == p].tobytes()) for p in np.unique(part)]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), (pa.int32(), pa.int32(), pa.binary()))], ["tree", "part", "rows"])

    def finish(table):
        t = table["tree"][0].as_py()
        fold, *group = jobs[t]
        limits = deep[tuple(group)]
        rows = np.concatenate([np.frombuffer(r.as_py(), row[tuple(group)]) for r in table["rows"]])
        n = sum(others[fold].values())
        weights = [n / (2.0 * others[fold][c]) if c in others[fold] else 1.0 for c in (0, 1)]
        found = grow_below(rows, trees[t].depth, trees[t].impurity, weights, *group, [s[1:] for s in limits])
        labels = rows["label"][rows["held"]]
        return pa.table({"setting": pa.array([s[0] for s in limits], pa.int64()), "fold": pa.array([fold] * len(limits), pa.int64()),
                         "hits": pa.array((found == labels[:, None]).sum(axis=0), pa.int64()), "n": pa.array([len(labels)] * len(limits), pa.int64())})

    schema, source = "setting bigint, fold bigint, hits bigint, n bigint", df.select("fold", "label", *inputs)
    scored = source.mapInArrow(hits, schema)
    if cuts:
        scored = scored.unionByName(source.mapInArrow(place, "tree int, part int, rows binary").groupBy("tree", "part").applyInArrow(finish, schema))
    for r in scored.groupBy("setting", "fold").agg((F.sum("hits") / F.sum("n")).alias("accuracy")).collect():
        accuracy[r.setting, r.fold] = r.accuracy
    return accuracy


def candidate_cuts(df: DataFrame, inputs: list, counts: dict, bins: int = 128) -> list:
    """Per input, the thresholds that a tree may split at: at most ``bins`` - 1, with about equal weight between them.

    They come from all rows, or from a random sample of about ``bins`` squared, as in Spark's own fits.
    """
    n = sum(counts.values())
    bins = min(bins, n)
    rows = df if n <= bins * bins else df.sample(bins * bins / n, seed=SPLIT_SEED)
    taken = rows.select("label", *inputs).toArrow()
    weight = np.array([n / (2.0 * counts[c]) if c in counts else 1.0 for c in (0, 1)])[taken["label"].to_numpy()]
    found = []
    for c in inputs:
        values, at = np.unique(taken[c].to_numpy(), return_inverse=True)
        middle = (values[:-1] + values[1:]) / 2.0
        if len(middle) >= bins:
            below = np.cumsum(np.bincount(at, weight))
            step = target = below[-1] / bins
            kept = []
            for i in range(len(middle)):
                if abs(below[i] - target) < abs(below[i + 1] - target):
                    kept.append(i)
                    target += step
            middle = middle[kept]
        found.append(middle)
    return found


def _impurity(criterion: str, zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    share = np.stack((zeros, ones)) / (zeros + ones)
    if criterion == "gini":
        return 1.0 - share[0] * share[0] - share[1] * share[1]
    terms = share * (np.log(np.where(share > 0, share, 1.0)) / np.log(2.0))
    return 0.0 - terms[0] - terms[1]


def _sums_by_node(values: np.ndarray, node: np.ndarray) -> np.ndarray:
    """Running sums of ``values`` within each ``node``, added one by one; nodes are in order."""
    sums = values.copy()
    at = np.flatnonzero(np.diff(node, prepend=-1))
    stop = np.append(at[1:], len(node))
    while len(at):
        more = at + 1 < stop
        at, stop = at[more] + 1, stop[more]
        sums[at] += sums[at - 1]
    return sums


def grow_below(rows: np.ndarray, depth: np.ndarray, impurity: np.ndarray, weights: list, criterion: str, leaf: int,
               limits: list) -> np.ndarray:
    """Classes of the held-out ``rows`` under each (depth, least split) of ``limits``.

    The other rows grow the tree on from the ``node`` that each has reached, a level
    of all nodes at a time.  Held-out rows go down with them, and nodes that none of
    these needs any more are left.  ``depth`` and ``impurity`` are those of the nodes;
    ``known`` holds classes that are settled already, or -1.  Impurities are computed
    as in Spark's fits, to the last digit: whether a split gains anything hangs on it.
    """
    train, test = rows[~rows["held"]], rows[rows["held"]]
    result = test["known"].copy()
    open_ = np.flatnonzero((result < 0).any(axis=1))
    # weights of 0, 1, 2, ... rows of a class, added one by one
    total = [np.concatenate(([0.0], np.cumsum(np.full(len(train), w)))) for w in weights]
    node, at = train["node"].astype(np.int64), test["node"][open_].astype(np.int64)
    label, bins = train["label"].astype(np.int64), np.asfortranarray(train["bins"])
    while len(open_):
        ids, at = np.unique(at, return_inverse=True)
        place = np.minimum(np.searchsorted(ids, node), len(ids) - 1)
        wanted = ids[place] == node
        node, label, bins, depth, impurity = place[wanted], label[wanted], bins[wanted], depth[ids], impurity[ids]
        size, ones = np.bincount(node, minlength=len(ids)), np.bincount(node, label, len(ids)).astype(np.int64)
        first = np.cumsum(size) - size
        gain, feature, cut = np.zeros(len(ids)), np.full(len(ids), -1), np.zeros(len(ids), np.int64)
        below = np.zeros((len(ids), 2))
        for j in range(bins.shape[1]):
            keys = np.sort((node << 9) | (bins[:, j].astype(np.int64) << 1) | label)
            last = np.flatnonzero(np.append(keys[1:] >> 1 != keys[:-1] >> 1, True))
            k, ones_left = keys[last] >> 9, np.cumsum(keys & 1)[last]
            rows_in, ones_in = np.diff(last, prepend=-1), np.diff(ones_left, prepend=0)
            weight = _sums_by_node(np.column_stack((total[0][rows_in - ones_in], total[1][ones_in])), k)
            whole = weight[np.cumsum(np.bincount(k, minlength=len(ids))) - 1]
            n_left = last + 1 - first[k]
            fits = np.flatnonzero((n_left >= leaf) & (size[k] - n_left >= max(leaf, 1)))
            if not len(fits):
                continue
            last, k = last[fits], k[fits]
            left, right = weight[fits].T, (whole[k] - weight[fits]).T
            w_left, w_right = left[0] + left[1], right[0] + right[1]
            both = w_left + w_right
            sides = np.column_stack((_impurity(criterion, *left), _impurity(criterion, *right)))
            gains = impurity[k] - w_left / both * sides[:, 0] - w_right / both * sides[:, 1]
            start = np.flatnonzero(np.concatenate(([True], k[1:] != k[:-1])))
            best = np.flatnonzero(gains == np.repeat(np.maximum.reduceat(gains, start), np.diff(np.append(start, len(k)))))
            best = best[np.concatenate(([True], k[best][1:] != k[best][:-1]))]
            best = best[gains[best] > gain[k[best]]]
            gain[k[best]], feature[k[best]], cut[k[best]], below[k[best]] = gains[best], j, (keys[last[best]] >> 1) & 255, sides[best]
        feature[(ones == 0) | (ones == size)] = -1
        majority = total[1][ones] > total[0][size - ones]
        for i, (deepest, least) in enumerate(limits):
            ends = (feature < 0) | (depth >= deepest) | (size < least)
            settled = open_[ends[at] & (result[open_, i] < 0)]
            result[settled, i] = majority[at[ends[at] & (result[open_, i] < 0)]]
        going = (result[open_] < 0).any(axis=1)
        open_, at = open_[going], at[going]
        at = 2 * at + (test["bins"][open_, feature[at]] > cut[at])
        node = np.where(feature[node] < 0, -1, 2 * node + (bins[np.arange(len(node)), feature[node]] > cut[node]))
        depth, impurity = np.repeat(depth + 1, 2), below.ravel()
    return result


def search_trees(df: DataFrame, inputs: list, folds: int = CV_FOLDS, parallelism: int = TREES_AT_ONCE) -> list:
    """``tree_settings`` with mean_accuracy, std_accuracy and is_best over the column ``fold``; of equal means the first is best."""
    settings = tree_settings()
    accuracy = fold_accuracies(df, inputs, settings, folds, parallelism)
    means, spread = np.nanmean(accuracy, axis=1), np.nanstd(accuracy, axis=1)
    best = int(np.argmax(np.round(means, 12)))
    return [s | {"mean_accuracy": float(m), "std_accuracy": float(d), "is_best": i == best}
            for i, (s, m, d) in enumerate(zip(settings, means, spread))]

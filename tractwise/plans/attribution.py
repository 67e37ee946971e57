"""Shapley values of a random forest, from the paths of its trees.

A leaf is reached when every feature on its path lies within the path's bounds. With
some features taken from a row and the others from a background row, it counts for the
row's features that alone satisfy their bounds, and against those that alone fail
them. How many background rows satisfy which bounds of a leaf is counted once, so the work
per row depends on the size of the forest, not on that of the background.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from math import factorial

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from ..session import ensure_checkpoint_dir
from ..spec import OUT_KEY, YEAR

#: Leaves times rows looked at together.
BLOCK = 1 << 22


def leaves(model: PipelineModel, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower bound (exclusive), upper bound (inclusive) per feature, and the share of the
    forest's probability that each leaf gives. A model's size is set when it is fitted."""
    forest = model.stages[-1]
    spark = SparkSession.active()
    path = f"{ensure_checkpoint_dir(spark)}/forest-{uuid.uuid4()}"
    forest.save(path)
    nodes = {(r.treeID, r.nodeData.id): r.nodeData for r in spark.read.parquet(f"{path}/data").collect()}
    low, high, value = [], [], []
    todo = [((tree, 0), np.full(width, -np.inf), np.full(width, np.inf)) for tree in range(forest.getNumTrees)]
    while todo:
        at, a, b = todo.pop()
        node = nodes[at]
        if node.leftChild < 0:
            low.append(a)
            high.append(b)
            value.append(node.impurityStats[1] / sum(node.impurityStats) / forest.getNumTrees)
            continue
        feature, cut = node.split.featureIndex, node.split.leftCategoriesOrThreshold[0]
        below, above = b.copy(), a.copy()
        below[feature], above[feature] = min(b[feature], cut), max(a[feature], cut)
        todo += [((at[0], node.leftChild), a, below), ((at[0], node.rightChild), above, b)]
    return np.array(low), np.array(high), np.array(value)


def satisfied(rows: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """For each row and leaf, the features within bounds as bits of one number."""
    found = np.zeros((len(rows), len(low)), np.int64)
    for j in range(rows.shape[1]):
        x = rows[:, j, None]
        found |= ((x > low[:, j]) & (x <= high[:, j])).astype(np.int64) << j
    return found


def shares(width: int) -> np.ndarray:
    """What a leaf of value 1 gives each feature, by the features that the row and the background row satisfy."""
    every = 1 << width
    out = np.zeros((every, every, width))
    for own in range(every):
        for other in range(every):
            if own | other != every - 1:
                continue  # the leaf can't be reached
            gain, loss = (own & ~other), (other & ~own)
            n, m = gain.bit_count(), loss.bit_count()
            for j in range(width):
                if gain >> j & 1:
                    out[own, other, j] = factorial(n - 1) * factorial(m) / factorial(n + m)
                elif loss >> j & 1:
                    out[own, other, j] = -factorial(n) * factorial(m - 1) / factorial(n + m)
    return out


def feature_attribution(model: PipelineModel, test: DataFrame, background: DataFrame, features: Sequence[str]) -> DataFrame:
    """Exact Shapley values of each feature for each row's high-risk probability.

    A coalition's value is the mean probability over the background rows with the
    coalition's features taken from the row. Attributions and the base value add up to the
    prediction. Rows with a missing feature have none and are left out. The background's
    size is chosen by the caller.
    """
    features = list(features)
    width, every = len(features), 1 << len(features)
    others = np.array([list(r) for r in background.select(*features).collect()], float)
    if not len(others):
        raise ValueError("the background sample is empty")
    low, high, value = leaves(model, width)
    masks = satisfied(others, low, high)
    often = np.stack([(masks == m).sum(0) for m in range(every)], 1) / len(others)
    base = float(value @ often[:, -1])
    table = np.einsum("lw,mwj->lmj", often * value[:, None], shares(width))
    whole = np.zeros((len(value), every, 1))
    whole[:, -1, 0] = value
    table = np.concatenate([table, whole], 2).reshape(-1, width + 1)
    start = np.arange(len(value)) * every

    @pandas_udf("array<double>")
    def explained(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        for batch in batches:
            rows, out = np.stack([c.to_numpy(float) for c in batch], 1), []
            for part in np.array_split(rows, len(rows) * len(value) // BLOCK + 1):
                out += list(table[satisfied(part, low, high) + start].sum(1))
            yield pd.Series(out, dtype=object)

    complete = F.lit(True)
    for f in features:
        complete = complete & F.col(f).isNotNull() & ~F.isnan(f)
    rows = test.where(complete).withColumn("found", explained(*[F.col(f).cast("double") for f in features]))
    each = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.get("found", F.lit(j)).alias("attribution")) for j, f in enumerate(features)]))
    rows = rows.select(OUT_KEY, YEAR, each.alias("a"), F.get("found", F.lit(width)).alias("prediction"))
    return rows.select(OUT_KEY, YEAR, "a.feature", "a.attribution", F.lit(base).alias("base_value"), "prediction")

"""Exact Shapley values of boosted trees, read off the paths from root to leaf.

A leaf is reached if every feature on its path lies in that path's range. With a
baseline row, each of those features is right in the explained row only, in the
baseline only, in both or in neither. The leaf's share of every feature then
depends on two counts alone, so a row costs one look at each leaf, whatever the
number of features; no coalitions are sampled or scored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsegrid.operators.model import MISSING_VALUE


@dataclass(frozen=True)
class Leaf:
    """A leaf's part of the log-odds, and the range (above, up to] of each feature on its path."""

    value: float
    features: np.ndarray
    above: np.ndarray
    up_to: np.ndarray


def leaves(model: GBTClassificationModel) -> list[Leaf]:
    """All leaves of a model. Their number is bounded by its rounds and depth."""
    found = []

    def walk(node, scale: float, ranges: dict[int, tuple[float, float]]) -> None:
        if node.getClass().getSimpleName() == "LeafNode":
            low, high = (np.array([r[i] for r in ranges.values()]) for i in (0, 1))
            found.append(Leaf(scale * node.prediction(), np.array(list(ranges), int), low, high))
            return
        feature, threshold = node.split().featureIndex(), node.split().threshold()
        low, high = ranges.get(feature, (-math.inf, math.inf))
        walk(node.leftChild(), scale, ranges | {feature: (low, min(high, threshold))})
        walk(node.rightChild(), scale, ranges | {feature: (max(low, threshold), high)})

    for tree, weight in zip(model.trees, model.treeWeights, strict=True):
        walk(tree._java_obj.rootNode(), 2.0 * weight, {})  # the log-odds are twice the margin
    return found


def leaf_shares(model_leaves: Sequence[Leaf], rows: np.ndarray, baseline: np.ndarray) -> np.ndarray:
    """Shapley values (rows x features) of the sum of the leaves that a row reaches."""
    phi = np.zeros(rows.shape)
    most = max((len(leaf.features) for leaf in model_leaves), default=0) + 1
    # Chance that, in a random order, a features come before a given one and b others after it.
    chance = np.array([[math.factorial(a) * math.factorial(b) / math.factorial(a + b + 1) for b in range(most)] for a in range(most)])
    for leaf in model_leaves:
        values, base = rows[:, leaf.features], baseline[leaf.features]
        in_row = (values > leaf.above) & (values <= leaf.up_to)
        in_base = (base > leaf.above) & (base <= leaf.up_to)
        reachable = (in_row | in_base).all(axis=1)
        opens, shuts = in_row & ~in_base & reachable[:, None], ~in_row & in_base & reachable[:, None]
        n_opens, n_shuts = opens.sum(axis=1), shuts.sum(axis=1)
        phi[:, leaf.features] += leaf.value * (opens * chance[np.maximum(n_opens - 1, 0), n_shuts][:, None]
                                               - shuts * chance[n_opens, np.maximum(n_shuts - 1, 0)][:, None])
    return phi


def tree_shapley_values(rows: DataFrame, id_cols: Sequence[str], features: Sequence[str], model: GBTClassificationModel,
                        baseline: dict[str, float] | None = None) -> DataFrame:
    """Exact attributions of a model's log-odds, per row and feature.

    They add up to the row's log-odds minus the baseline row's. The baseline
    defaults to the feature means of ``rows``. Missing values count as the value
    that the model was trained with for them. Returns ``id_cols``, feature, phi;
    no rows give no rows.
    """
    features = list(features)
    if baseline is None:
        baseline = rows.agg(*[F.avg(F.col(f"`{f}`").cast("double")).alias(f) for f in features]).first().asDict()
    base = np.array([MISSING_VALUE if baseline[f] is None else baseline[f] for f in features], float)
    model_leaves = leaves(model)

    def explain(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = frame.drop(columns="_values")
            out["_phi"] = list(leaf_shares(model_leaves, np.array(frame["_values"].tolist(), float).reshape(-1, len(base)), base))
            yield out

    values = F.array(*[F.coalesce(F.col(f"`{f}`").cast("double"), F.lit(MISSING_VALUE)) for f in features])
    keyed = rows.select(*id_cols, values.alias("_values"))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in keyed.schema.fields[:-1])
    explained = keyed.mapInPandas(explain, f"{fields}, _phi array<double>")
    return (explained.select(*id_cols, F.posexplode("_phi").alias("_at", "phi"))
            .select(*id_cols, F.element_at(F.array(*map(F.lit, features)), F.col("_at") + 1).alias("feature"), "phi"))

"""Fraud model: exact ROC AUC, boosted trees, cross-validated rounds, scoring and the gate.

Training uses Spark ML's gradient-boosted trees. Spark's probability is
``1 / (1 + exp(-2 m))`` with ``m = sum_i w_i * tree_i(x)``, so one fitted model
gives the score after every round, which is how cross-validation reads AUC per
round from a single fit per fold.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from multiprocessing.pool import ThreadPool

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsegrid.operators.features import LABEL, ROW_ID, OneHotLevels

# Boosting settings of the fraud pipeline.
MAX_ROUNDS = 5
MAX_DEPTH = 5
LEARNING_RATE = 0.5
ROW_SAMPLING = 0.75
COLUMN_SAMPLING = 0.75
SEED = 42
FOLDS = 3
EARLY_STOP_ROUNDS = 3
# Rounds fitted before the first look at the held-out AUC, and the factor for each further look.
FIRST_ROUNDS = 5
MORE_ROUNDS = 4
# Smallest leaves that cross-validation chooses from, as shares of the training rows.
LEAF_SHARES = (0.0, 0.03, 0.1)
GATE_THRESHOLD = 0.7
DECISION_THRESHOLD = 0.5
# Value given to missing features before fitting; every feature is non-negative,
# so trees can route missing values to their own side of a split.
MISSING_VALUE = -1.0


# ---------------------------------------------------------------- ROC AUC

def _partition_pairs(group_cols: list[str]):
    """Per range partition and group: sum of positives times the negatives below them."""
    def blocks(pdf: pd.DataFrame):
        if not group_cols:
            yield (), pdf
        else:
            for key, sub in pdf.groupby(group_cols, sort=False, dropna=False):
                yield (key if isinstance(key, tuple) else (key,)), sub

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state: dict = {}
        pid = None
        for pdf in batches:
            if pdf.empty:
                continue
            pid = int(pdf["_pid"].iloc[0])
            for key, sub in blocks(pdf):
                acc = state.setdefault(key, [0.0, 0, 0])
                pos = sub["_pos"].to_numpy(dtype="float64")
                neg = sub["_neg"].to_numpy(dtype="float64")
                below = acc[2] + np.cumsum(neg) - neg
                acc[0] += float(np.sum(pos * (below + neg / 2.0)))
                acc[1] += int(pos.sum())
                acc[2] += int(neg.sum())
        if state:
            rows = [(*key, pid, acc[0], acc[1], acc[2]) for key, acc in state.items()]
            yield pd.DataFrame(rows, columns=[*group_cols, "_pid", "_pairs", "_p", "_n"])
    return run


def roc_auc(df: DataFrame, score: str | Column, label: str = LABEL, group_cols: Sequence[str] = ()) -> DataFrame:
    """Exact ROC AUC per group, ties counting one half (Mann-Whitney).

    Rows are first reduced to (group, score) with positive and negative counts.
    Those are range-partitioned on (group, score); each partition sums, in score
    order, positives times the negatives below them. Partitions then only need
    the negatives of earlier partitions of the same group, a table with one row
    per partition and group. No step holds a whole group in one task.
    Returns group columns, positives, negatives and roc_auc (NULL without both classes).
    """
    group_cols = list(group_cols)
    s = F.col(score) if isinstance(score, str) else score
    lab = F.col(label)
    reduced = (df.where(s.isNotNull() & lab.isNotNull())
               .groupBy(*group_cols, s.cast("double").alias("_s"))
               .agg(F.sum((lab == 1).cast("long")).alias("_pos"), F.sum((lab == 0).cast("long")).alias("_neg")))
    order = [*group_cols, "_s"]
    parts = (reduced.repartitionByRange(*order).sortWithinPartitions(*order)
             .withColumn("_pid", F.spark_partition_id()))
    schema_fields = [f for f in reduced.schema.fields if f.name in group_cols]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in schema_fields]
                       + ["_pid int", "_pairs double", "_p long", "_n long"])
    local = parts.mapInPandas(_partition_pairs(group_cols), schema)
    earlier = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    local = local.withColumn("_neg_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    out = local.groupBy(*group_cols).agg(
        F.sum(F.col("_pairs") + F.col("_p") * F.col("_neg_before")).alias("_num"),
        F.sum("_p").alias("positives"), F.sum("_n").alias("negatives"))
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 F.col("_num") / (F.col("positives") * F.col("negatives")))
    return out.select(*group_cols, F.col("positives").cast("long"), F.col("negatives").cast("long"),
                      auc.alias("roc_auc"))


def quality_gate(auc: float | None, threshold: float = GATE_THRESHOLD) -> bool:
    """A model passes only with an AUC of at least the threshold; no AUC fails."""
    return auc is not None and not math.isnan(auc) and auc >= threshold


def quality_gate_frame(auc_df: DataFrame, threshold: float = GATE_THRESHOLD) -> DataFrame:
    """(auc, threshold, passed) from a one-row frame with ``roc_auc``."""
    return auc_df.select(F.col("roc_auc").alias("auc"), F.lit(float(threshold)).alias("threshold"),
                         F.coalesce(F.col("roc_auc") >= F.lit(float(threshold)), F.lit(False)).alias("passed"))


# ---------------------------------------------------------------- boosted trees

def feature_vector(features: Sequence[str], missing: float = MISSING_VALUE) -> Column:
    return array_to_vector(F.array(*[F.coalesce(F.col(f"`{f}`").cast("double"), F.lit(missing))
                                     for f in features]))


def with_features(encoded: DataFrame, features: Sequence[str]) -> DataFrame:
    return encoded.withColumn("features", feature_vector(features))


@dataclass(frozen=True)
class TreeSettings:
    """What boosted trees are trained with, besides the number of rounds."""

    max_depth: int = MAX_DEPTH
    learning_rate: float = LEARNING_RATE
    row_sampling: float = ROW_SAMPLING
    column_sampling: float = COLUMN_SAMPLING
    smallest_leaf: float = 0.0  #: share of the training rows


def gbt(rounds: int, seed: int = SEED, settings: TreeSettings = TreeSettings()) -> GBTClassifier:
    return GBTClassifier(featuresCol="features", labelCol="_label", maxIter=int(rounds), maxDepth=settings.max_depth,
                         stepSize=settings.learning_rate, subsamplingRate=settings.row_sampling,
                         minWeightFractionPerNode=settings.smallest_leaf,
                         featureSubsetStrategy=str(settings.column_sampling), seed=seed)


def fit_trees(encoded: DataFrame, features: Sequence[str], rounds: int, seed: int = SEED,
              settings: TreeSettings = TreeSettings()) -> GBTClassificationModel:
    data = with_features(encoded, features).withColumn("_label", F.col(LABEL).cast("double"))
    return gbt(rounds, seed, settings).fit(data)


def fraud_probability(model: GBTClassificationModel, encoded: DataFrame, features: Sequence[str]) -> DataFrame:
    """Adds ``fraud_probability`` (class-1 probability) and ``predicted_label`` (threshold 0.5)."""
    scored = model.transform(with_features(encoded, features))
    prob = vector_to_array(F.col("probability"))[1]
    return (scored.withColumn("fraud_probability", prob)
            .withColumn("predicted_label", (F.col("fraud_probability") > DECISION_THRESHOLD).cast("int"))
            .drop("features", "rawPrediction", "probability", "prediction"))


@dataclass(frozen=True)
class Tree:
    """A fitted tree as arrays over its nodes. Leaves are their own children."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray  #: prediction times the tree's weight
    depth: int

    def values(self, rows: np.ndarray) -> np.ndarray:
        """The weighted prediction for each row of feature values."""
        node, every = np.zeros(len(rows), np.int64), np.arange(len(rows))
        for _ in range(self.depth):
            node = np.where(rows[every, self.feature[node]] <= self.threshold[node], self.left[node], self.right[node])
        return self.value[node]


def tree_arrays(model: GBTClassificationModel) -> list[Tree]:
    """The model's trees, for scoring many rows at once inside a task."""
    def arrays(tree, weight: float) -> Tree:
        nodes: list[tuple] = []

        def walk(node) -> int:
            at = len(nodes)
            nodes.append((0, 0.0, at, at, weight * node.prediction()))
            if node.getClass().getSimpleName() != "LeafNode":
                split = node.split()
                nodes[at] = (split.featureIndex(), split.threshold(), walk(node.leftChild()), walk(node.rightChild()), 0.0)
            return at

        walk(tree._java_obj.rootNode())
        return Tree(*map(np.array, zip(*nodes, strict=True)), tree.depth)

    return [arrays(tree, weight) for tree, weight in zip(model.trees, model.treeWeights, strict=True)]


def round_margins(model: GBTClassificationModel, data_with_features: DataFrame) -> DataFrame:
    """Adds ``margins``: the boosted margin after each round, in order."""
    trees, width = tree_arrays(model), model.numFeatures

    @F.pandas_udf("array<double>")
    def margins(vectors: pd.Series) -> pd.Series:
        rows = np.array(vectors.tolist(), float).reshape(-1, width)
        return pd.Series(list(np.cumsum([tree.values(rows) for tree in trees], axis=0).T))

    return data_with_features.withColumn("margins", margins(vector_to_array("features")))


def array_scorer(model: GBTClassificationModel) -> Callable[[np.ndarray], np.ndarray]:
    """The fraud probability as a function of rows of feature values, NaN where missing."""
    trees = tree_arrays(model)

    def score(rows: np.ndarray) -> np.ndarray:
        rows = np.where(np.isnan(rows), MISSING_VALUE, rows)
        return 1.0 / (1.0 + np.exp(-2.0 * sum(tree.values(rows) for tree in trees)))
    return score


def fold_of(row_id: Column, folds: int = FOLDS, seed: int = SEED) -> Column:
    return F.pmod(F.xxhash64(F.lit(int(seed) + 1), row_id), F.lit(folds)).cast("int")


def rounds_until_stop(aucs: Sequence[float | None], early_stop: int = EARLY_STOP_ROUNDS) -> tuple[int, int, bool]:
    """Rounds evaluated, the best of them, and whether ``early_stop`` rounds in a row brought no gain."""
    best, best_round = None, 1
    for i, auc in enumerate(aucs, 1):
        if auc is not None and (best is None or auc > best):
            best, best_round = auc, i
        if i - best_round >= early_stop:
            return i, best_round, True
    return len(aucs), best_round, False


def cv_select_rounds(train: DataFrame, features: Sequence[str], max_rounds: int = MAX_ROUNDS,
                     folds: int = FOLDS, seed: int = SEED, early_stop: int = EARLY_STOP_ROUNDS,
                     settings: TreeSettings = TreeSettings()) -> DataFrame:
    """Cross-validated AUC per boosting round; ``chosen`` marks the best round.

    Folds come from a seeded hash of the claim id. Each fold fits a model of a few
    rounds and scores its held-out rows after every round; the AUC of all folds and
    rounds is one grouped, distributed computation. Only while the AUC still gains
    are models of ``MORE_ROUNDS`` times the rounds fitted. A longer model begins with the
    same trees, so the choice is that of fitting all ``max_rounds`` at once. As each starts
    from nothing, a step that would leave less than half of the rounds goes to the end.
    """
    spark = train.sparkSession
    data = train.withColumn("_fold", fold_of(F.col(ROW_ID), folds, seed)).persist()

    def held_out_margins(k: int, seen: int, rounds: int) -> DataFrame:
        model = fit_trees(data.where(F.col("_fold") != k), features, rounds, seed, settings)
        held = round_margins(model, with_features(data.where(F.col("_fold") == k), features))
        return (held.select(F.lit(k).alias("fold"), F.col(LABEL), F.posexplode(F.slice("margins", seen + 1, rounds - seen)).alias("round", "margin"))
                .withColumn("round", F.col("round") + seen + 1).select("fold", "round", "margin", LABEL))

    stats, rounds, stopped = [], 0, False
    while rounds < max_rounds and not stopped:
        seen, rounds = rounds, MORE_ROUNDS * rounds or FIRST_ROUNDS
        if 2 * rounds > max_rounds and seen or rounds > max_rounds:
            rounds = max_rounds
        # Folds are fitted concurrently: each fit is a chain of small Spark jobs, and
        # the scheduler runs the jobs of different folds side by side.
        with ThreadPool(folds) as pool:
            parts = pool.starmap(held_out_margins, [(k, seen, rounds) for k in range(folds)])
        per_fold = roc_auc(reduce(DataFrame.unionByName, parts), "margin", LABEL, ["fold", "round"])
        stats += per_fold.groupBy("round").agg(F.avg("roc_auc").alias("mean_auc"),
                                               F.stddev_pop("roc_auc").alias("std_auc")).orderBy("round").collect()
        kept, best, stopped = rounds_until_stop([r["mean_auc"] for r in stats], early_stop)
    data.unpersist()
    rows = [(int(r["round"]), r["mean_auc"], r["std_auc"], int(r["round"]) == best) for r in stats[:kept]]
    return spark.createDataFrame(rows, "round int, mean_auc double, std_auc double, chosen boolean")


def cv_select_leaves(train: DataFrame, features: Sequence[str], max_rounds: int = MAX_ROUNDS,
                     settings: TreeSettings = TreeSettings(),
                     shares: Sequence[float] = LEAF_SHARES) -> tuple[TreeSettings, DataFrame, DataFrame]:
    """Choose the smallest leaf by cross-validation; too small ones learn single claims by heart.

    Returns the settings with the best held-out AUC (the first of equals), their
    :func:`cv_select_rounds`, and the same rows for every leaf size tried.
    """
    tried = []
    for share in shares:
        each = replace(settings, smallest_leaf=share)
        cv = cv_select_rounds(train, features, max_rounds, settings=each)
        auc = cv.where("chosen").first()["mean_auc"]
        tried.append((-1.0 if auc is None else auc, each, cv))
    _, chosen, cv = max(tried, key=lambda t: t[0])
    report = reduce(DataFrame.unionByName, [c.withColumn("smallest_leaf", F.lit(float(s.smallest_leaf))) for _, s, c in tried])
    return chosen, cv, report


# ---------------------------------------------------------------- saved model

@dataclass
class FraudModel:
    """Boosted trees with the feature list and one-hot levels needed to encode new claims."""

    trees: GBTClassificationModel
    features: list[str]
    levels: OneHotLevels

    def save(self, path: str) -> None:
        spark = SparkSession.getActiveSession()
        self.trees.write().save(f"{path}/trees")
        spark.createDataFrame([(i + 1, f) for i, f in enumerate(self.features)], "position int, feature string") \
            .coalesce(1).write.parquet(f"{path}/features")
        self.levels.to_frame(spark).coalesce(1).write.parquet(f"{path}/levels")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FraudModel":
        trees = GBTClassificationModel.load(f"{path}/trees")
        features = [r["feature"] for r in spark.read.parquet(f"{path}/features").orderBy("position").collect()]
        levels = OneHotLevels.from_frame(spark.read.parquet(f"{path}/levels"))
        return cls(trees, features, levels)

    def score(self, encoded: DataFrame) -> DataFrame:
        return fraud_probability(self.trees, encoded, self.features)


def metrics_report(spark: SparkSession, rounds: int, train_auc, validation_auc, settings: TreeSettings = TreeSettings()) -> DataFrame:
    return spark.createDataFrame(
        [(int(rounds), settings.max_depth, settings.learning_rate, train_auc, validation_auc)],
        "rounds int, max_depth int, learning_rate double, train_auc double, validation_auc double")


def write_json_report(df: DataFrame, path: str) -> None:
    """Reports are small; one JSON file per report, in a folder that must not exist yet."""
    df.coalesce(1).write.json(path)


def hyperparameters(rounds: int, settings: TreeSettings = TreeSettings()) -> str:
    return json.dumps({"num_round": rounds, "max_depth": settings.max_depth, "eta": settings.learning_rate,
                       "subsample": settings.row_sampling, "colsample": settings.column_sampling,
                       "smallest_leaf": settings.smallest_leaf, "seed": SEED})


def auc_by_group(df: DataFrame, score: str, label: str, group_col: str) -> DataFrame:
    """ROC AUC over all rows (group ``all``) and per value of ``group_col``."""
    overall = roc_auc(df, score, label).select(F.lit("all").alias("group_name"), "positives", "negatives", "roc_auc")
    per = roc_auc(df, score, label, [group_col]).select(F.col(group_col).cast("string").alias("group_name"),
                                                        "positives", "negatives", "roc_auc")
    return overall.unionByName(per)

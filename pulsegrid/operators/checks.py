"""Model checks: DPPL bias, Kernel SHAP attributions, and drift against a baseline.

Kernel SHAP here is a dataflow. Each row is expanded into a fixed set of
coalitions (the feature masks), the masked rows are scored by the scorer in
one pass, and the attributions are a fixed linear map of those scores: the
constrained weighted least-squares solution depends only on the masks and their
weights, so it is solved once on the driver (a matrix of masks x features),
shipped as a small coalition table, and applied per row by a sum aggregate. Rows expand by the number of coalitions,
a parameter, never by the data. The efficiency constraint is part of the solve,
so each row's attributions add up to its score minus the baseline's score. A scorer
of arrays needs no expanded rows: each task masks and scores the rows it holds.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FACET = "customer_gender_female"
FAVOURABLE_LABEL = 0
DRIFT_TOLERANCE = 0.05
SHAP_SAMPLES = 100
SHAP_SEED = 42


def bias_dppl(df: DataFrame, facet_col: str = FACET, label_col: str = "fraud",
              favourable: int = FAVOURABLE_LABEL) -> DataFrame:
    """DPPL: share of favourable labels outside the facet minus the share inside it."""
    in_facet = F.coalesce(F.col(facet_col) == 1, F.lit(False))
    fav = (F.col(label_col) == favourable).cast("double")
    out = df.agg(F.sum(in_facet.cast("long")).alias("facet_rows"),
                 F.sum((~in_facet).cast("long")).alias("other_rows"),
                 F.avg(F.when(~in_facet, fav)).alias("q_other"),
                 F.avg(F.when(in_facet, fav)).alias("q_facet"))
    return out.select(F.coalesce("facet_rows", F.lit(0)).cast("long").alias("facet_rows"),
                      F.coalesce("other_rows", F.lit(0)).cast("long").alias("other_rows"),
                      "q_other", "q_facet", (F.col("q_other") - F.col("q_facet")).alias("dppl"))


def _kernel_weight(m: int, s: int) -> float:
    return (m - 1) / (math.comb(m, s) * s * (m - s))


def shap_coalitions(m: int, samples: int | None = SHAP_SAMPLES, seed: int = SHAP_SEED) -> tuple[np.ndarray, np.ndarray]:
    """Coalition masks (K x M) and weights: a seeded sample, or all of them if ``samples`` is None.

    The sample draws coalition sizes in proportion to the Shapley kernel's mass
    per size and members uniformly, each mask then weighing the same.
    """
    if samples is None:
        masks = [z for z in itertools.product((0, 1), repeat=m) if 0 < sum(z) < m]
        z = np.array(masks, dtype=float)
        w = np.array([_kernel_weight(m, int(r.sum())) for r in z])
        return z, w
    rng = np.random.default_rng(seed)
    sizes = np.arange(1, m)
    mass = np.array([_kernel_weight(m, s) * math.comb(m, s) for s in sizes])
    z = np.zeros((samples, m))
    for k, s in enumerate(rng.choice(sizes, size=samples, p=mass / mass.sum())):
        z[k, rng.choice(m, size=s, replace=False)] = 1.0
    return z, np.full(samples, 1.0 / samples)


def shap_solver(z: np.ndarray, w: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``A`` (M x K) and ``c`` (M) with phi = A @ (y - f_base) + c * (f_x - f_base).

    Weighted least squares with sum(phi) = f_x - f_base, solved by eliminating
    the last feature.
    """
    k, m = z.shape
    x = z[:, :-1] - z[:, [-1]]
    wx = x * w[:, None]
    gram = x.T @ wx + 1e-12 * np.eye(m - 1)
    p = np.linalg.solve(gram, wx.T)  # (M-1) x K
    a = np.zeros((m, k))
    c = np.zeros(m)
    a[:-1] = p
    c[:-1] = -p @ z[:, -1]
    a[-1] = -p.sum(axis=0)
    c[-1] = 1.0 - c[:-1].sum()
    return a, c


def shapley_values(rows: DataFrame, id_cols: Sequence[str], features: Sequence[str],
                   scorer: Callable[[DataFrame], DataFrame], baseline: dict[str, float] | None = None,
                   samples: int | None = SHAP_SAMPLES, seed: int = SHAP_SEED) -> DataFrame:
    """Per-row, per-feature Shapley attributions of ``scorer`` against a baseline row.

    ``scorer`` takes a frame holding the feature columns and returns it with a
    ``score`` column. With ``samples=None`` all coalitions count and the values are
    exact; their number doubles with each feature. The baseline defaults to the feature means of ``rows``.
    Returns ``id_cols``, feature, phi.
    """
    spark = rows.sparkSession
    features = list(features)
    m = len(features)
    if baseline is None:
        means = rows.agg(*[F.avg(F.col(f"`{f}`").cast("double")).alias(f"b{i}")
                           for i, f in enumerate(features)]).first()
        baseline = {f: means[i] for i, f in enumerate(features)}
    base_row = spark.createDataFrame([tuple(float(baseline[f]) for f in features)],
                                     ", ".join(f"`{f}` double" for f in features))
    f_base = scorer(base_row).select("score").first()[0]

    z, w = shap_coalitions(m, samples, seed)
    a, c = shap_solver(z, w)
    k = z.shape[0]
    # One row per coalition: its feature mask and every feature's weight on its score.
    # Row K is the unmasked row, weighted on f(x) - f(base). The table's size is fixed
    # by the number of coalitions, so broadcasting it is bounded.
    weights = np.vstack([a.T, c[None, :]])
    coalitions = spark.createDataFrame(
        [(i, [bool(v) for v in z[i]] if i < k else None, [float(v) for v in weights[i]]) for i in range(k + 1)],
        "_k int, _mask array<boolean>, _w array<double>")
    keyed = rows.select(*id_cols, *[F.col(f"`{f}`").cast("double").alias(f) for f in features]) \
        .withColumn("_row", F.monotonically_increasing_id())
    expanded = keyed.withColumn("_k", F.explode(F.sequence(F.lit(0), F.lit(k)))) \
        .join(F.broadcast(coalitions), "_k")
    masked = expanded.select("_row", *id_cols, "_w", *[
        F.when(F.col("_mask").isNull() | F.element_at(F.col("_mask"), j + 1), F.col(f"`{f}`"))
        .otherwise(F.lit(float(baseline[f]))).alias(f) for j, f in enumerate(features)])
    scored = scorer(masked)
    y = F.col("score") - F.lit(float(f_base))
    sums = [F.sum(F.element_at(F.col("_w"), j + 1) * y).alias(f"p{j}") for j in range(m)]
    per_row = scored.groupBy("_row", *id_cols).agg(*sums)
    return per_row.select(*id_cols, F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f"p{j}").alias("phi")) for j, f in enumerate(features)]))
        .alias("x")).select(*id_cols, "x.feature", "x.phi")


def array_shapley_values(rows: DataFrame, id_cols: Sequence[str], features: Sequence[str],
                         score: Callable[[np.ndarray], np.ndarray], baseline: dict[str, float] | None = None,
                         samples: int | None = SHAP_SAMPLES, seed: int = SHAP_SEED) -> DataFrame:
    """:func:`shapley_values` for a scorer of arrays (rows x features, NaN where missing).

    Each task masks and scores its rows in place, so no masked copy becomes a row of
    a table and nothing is shuffled.
    """
    features = list(features)
    if baseline is None:
        baseline = rows.agg(*[F.avg(F.col(f"`{f}`").cast("double")).alias(f) for f in features]).first().asDict()
    base = np.array([baseline[f] for f in features], float)
    z, w = shap_coalitions(len(features), samples, seed)
    a, c = shap_solver(z, w)
    masks = z.astype(bool)

    def explain(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        f_base = score(base[None, :])[0]
        for frame in frames:
            values = np.array(frame["_values"].tolist(), float).reshape(-1, len(base))
            phi = np.outer(score(values) - f_base, c)
            for mask, weights in zip(masks, a.T, strict=True):
                phi += np.outer(score(np.where(mask, values, base)) - f_base, weights)
            out = frame.drop(columns="_values")
            out["_phi"] = list(phi)
            yield out

    values = F.array(*[F.coalesce(F.col(f"`{f}`").cast("double"), F.lit(float("nan"))) for f in features])
    keyed = rows.select(*id_cols, values.alias("_values"))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in keyed.schema.fields[:-1])
    return (keyed.mapInPandas(explain, f"{fields}, _phi array<double>")
            .select(*id_cols, F.posexplode("_phi").alias("_at", "phi"))
            .select(*id_cols, F.element_at(F.array(*map(F.lit, features)), F.col("_at") + 1).alias("feature"), "phi"))


def linear_scorer(weights: dict[str, float], intercept: float = 0.0) -> Callable[[DataFrame], DataFrame]:
    def score(df: DataFrame) -> DataFrame:
        total: Column = F.lit(float(intercept))
        for f, wgt in weights.items():
            total = total + F.lit(float(wgt)) * F.col(f"`{f}`").cast("double")
        return df.withColumn("score", total)
    return score


def shapley_global(local: DataFrame) -> DataFrame:
    """Mean absolute attribution per feature."""
    return local.groupBy("feature").agg(F.avg(F.abs("phi")).alias("mean_abs_shapley"))


def drift_check(baselines: DataFrame, current: DataFrame, tolerance: float = DRIFT_TOLERANCE,
                skip_check: bool = False) -> DataFrame:
    """Compare recorded baselines with current values keyed by (check_name, subject).

    ``violated`` is true when the current value is missing or moved by more than
    the tolerance; ``skip_check`` clears every flag.
    """
    joined = baselines.join(current, ["check_name", "subject"], "left")
    moved = F.col("current_value").isNull() | (F.abs(F.col("current_value") - F.col("baseline_value"))
                                               > F.lit(float(tolerance)))
    violated = F.lit(False) if skip_check else moved
    return joined.select("baseline_id", "check_name", "subject", "baseline_value", "current_value",
                         violated.alias("violated"))


def register_baseline(spark: SparkSession, current: DataFrame, path: str) -> None:
    """Record current values as a new baseline (appended, stamped with the time)."""
    (current.select("check_name", "subject", F.col("current_value").alias("baseline_value"),
                    F.current_timestamp().alias("recorded_at"))
     .write.mode("append").parquet(path))

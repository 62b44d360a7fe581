import math
import random

from pyspark.sql import functions as F

from pulsegrid.operators import checks as C


def test_dppl(spark):
    rows = [(1, 0)] * 3 + [(1, 1)] + [(0, 0)] * 2 + [(0, 1)] * 2 + [(None, 0)]
    frame = spark.createDataFrame(rows, "customer_gender_female int, fraud int")
    r = C.bias_dppl(frame, C.FACET, "fraud").first()
    assert (r["facet_rows"], r["other_rows"]) == (4, 5)
    assert abs(r["dppl"] - (3 / 5 - 3 / 4)) < 1e-12
    empty = C.bias_dppl(frame.where("customer_gender_female = 1"), C.FACET, "fraud").first()
    assert empty["other_rows"] == 0 and empty["q_other"] is None and empty["dppl"] is None


def test_linear_shapley_is_exact(spark):
    rnd = random.Random(1)
    rows = [(i, rnd.random() * 100, rnd.randint(0, 23), rnd.randint(0, 3)) for i in range(50)]
    rows.append(rows[0])
    frame = spark.createDataFrame(rows, "claim_id long, x double, h int, w int")
    weights = {"x": 0.5, "h": 0.03, "w": -0.2}
    local = C.shapley_values(frame, ["claim_id"], list(weights), C.linear_scorer(weights)).collect()
    means = {f: sum(r[i + 1] for r in rows) / len(rows) for i, f in enumerate(weights)}
    by_id = {r[0]: r for r in rows}
    assert len(local) == len(rows) * 3
    for r in local:
        value = by_id[r["claim_id"]][1 + list(weights).index(r["feature"])]
        assert abs(r["phi"] - weights[r["feature"]] * (value - means[r["feature"]])) < 1e-9
    glob = {r["feature"]: r["mean_abs_shapley"] for r in C.shapley_global(
        spark.createDataFrame(local)).collect()}
    for i, f in enumerate(weights):
        mad = sum(abs(r[i + 1] - means[f]) for r in rows) / len(rows)
        assert abs(glob[f] - abs(weights[f]) * mad) < 1e-9


def test_sampled_shapley_adds_up(spark):
    rnd = random.Random(2)
    feats = [f"f{i}" for i in range(14)]
    rows = [tuple([i] + [rnd.random() for _ in feats]) for i in range(20)]
    frame = spark.createDataFrame(rows, "id long, " + ", ".join(f"{f} double" for f in feats))

    def scorer(df):
        z = F.col("f0") * F.col("f1") + F.sin(F.col("f2")) + sum(F.col(f) for f in feats[3:])
        return df.withColumn("score", 1 / (1 + F.exp(-z)))

    local = C.shapley_values(frame, ["id"], feats, scorer, samples=100, seed=42)
    base = {f: sum(r[i + 1] for r in rows) / len(rows) for i, f in enumerate(feats)}

    def f(v):
        z = v["f0"] * v["f1"] + math.sin(v["f2"]) + sum(v[k] for k in feats[3:])
        return 1 / (1 + math.exp(-z))

    sums = {}
    for r in local.collect():
        sums[r["id"]] = sums.get(r["id"], 0.0) + r["phi"]
    for row in rows:
        values = dict(zip(feats, row[1:]))
        assert abs(sums[row[0]] - (f(values) - f(base))) < 1e-6


def test_drift_flags(spark):
    base = spark.createDataFrame([(1, "bias_dppl", "customer_gender_female", 0.1), (2, "mean_abs_shapley", "x", 0.2),
                                  (3, "mean_abs_shapley", "gone", 0.3)],
                                 "baseline_id int, check_name string, subject string, baseline_value double")
    cur = spark.createDataFrame([("bias_dppl", "customer_gender_female", 0.2), ("mean_abs_shapley", "x", 0.24)],
                                "check_name string, subject string, current_value double")
    got = {r["baseline_id"]: r["violated"] for r in C.drift_check(base, cur).collect()}
    assert got == {1: True, 2: False, 3: True}
    assert not any(r["violated"] for r in C.drift_check(base, cur, skip_check=True).collect())

import os
import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from pulsegrid.operators import checks as C
from pulsegrid.operators import model as M


def brute_auc(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    if not pos or not neg:
        return None
    total = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return total / (len(pos) * len(neg))


@pytest.mark.parametrize("parts", [1, 5])
def test_auc_matches_pair_count_with_ties_and_groups(spark, parts):
    rnd = random.Random(7)
    rows = [(rnd.choice("abc"), float(rnd.randint(0, 20)), rnd.randint(0, 1)) for _ in range(600)]
    rows += [("d", 1.0, 1), ("d", 2.0, 1)]
    frame = spark.createDataFrame(rows, "g string, s double, y int").repartition(parts)
    got = {r["g"]: r for r in M.roc_auc(frame, "s", "y", ["g"]).collect()}
    for g in "abcd":
        mine = [(s, y) for gg, s, y in rows if gg == g]
        expected = brute_auc(mine)
        assert (got[g]["roc_auc"] is None) if expected is None else abs(got[g]["roc_auc"] - expected) < 1e-12
        assert got[g]["positives"] == sum(y for _, y in mine)
    overall = M.roc_auc(frame, "s", "y").first()["roc_auc"]
    assert abs(overall - brute_auc([(s, y) for _, s, y in rows])) < 1e-12
    flipped = M.roc_auc(frame.withColumn("s", -F.col("s")), "s", "y").first()["roc_auc"]
    assert abs(flipped - (1 - overall)) < 1e-12


def test_gate_is_inclusive():
    assert M.quality_gate(0.7) and not M.quality_gate(0.6999) and not M.quality_gate(None)


def test_trees_save_load_and_threshold(spark, scratch):
    rnd = random.Random(3)
    rows = []
    for i in range(400):
        a, b = rnd.random(), rnd.random()
        rows.append((i, int(a + 0.3 * b > 0.7), a, b if i % 9 else None))
    frame = spark.createDataFrame(rows, "claim_id long, fraud int, a double, b double")
    feats = ["a", "b"]
    model = M.fit_trees(frame, feats, 5)
    scored = M.fraud_probability(model, frame, feats)
    assert scored.where((F.col("fraud_probability") > 0.5).cast("int") != F.col("predicted_label")).count() == 0
    auc = M.roc_auc(scored, "fraud_probability", "fraud").first()["roc_auc"]
    assert auc > 0.9
    model.write().overwrite().save(scratch + "/m")
    again = M.fraud_probability(M.GBTClassificationModel.load(scratch + "/m"), frame, feats)
    a = {r[0]: r[1] for r in scored.select("claim_id", "fraud_probability").collect()}
    b = {r[0]: r[1] for r in again.select("claim_id", "fraud_probability").collect()}
    assert a == b
    margins = M.round_margins(model, M.with_features(frame, feats)).select("claim_id", F.col("margins")[4].alias("m5"))
    last = {r[0]: 1 / (1 + __import__("math").exp(-2 * r[1])) for r in margins.collect()}
    assert all(abs(last[k] - a[k]) < 1e-9 for k in a)


def test_margins_of_many_rounds_are_read_in_one_pass(spark):
    rnd = random.Random(4)
    rows = [(i, int(rnd.random() < 0.3 + 0.4 * (i % 2)), float(i % 2), rnd.random() if i % 9 else None) for i in range(300)]
    frame = M.with_features(spark.createDataFrame(rows, "claim_id long, fraud int, a double, b double"), ["a", "b"]).repartition(3)
    few, many = (M.fit_trees(frame.drop("features"), ["a", "b"], n) for n in (2, 12))
    for row in M.round_margins(many, frame).collect():
        assert row.margins == list(accumulate(w * t.predict(row.features) for t, w in zip(many.trees, many.treeWeights)))
    plans = [M.round_margins(m, frame)._jdf.queryExecution().toString() for m in (few, many)]
    assert len(plans[1]) < 1.1 * len(plans[0])  # no expression per round


def test_array_attributions_equal_those_of_scored_rows(spark):
    rnd = random.Random(9)
    rows = [(i, int(rnd.random() < 0.2 + 0.5 * (i % 2)), float(i % 2), rnd.random(), rnd.random() if i % 5 else None) for i in range(200)]
    frame = spark.createDataFrame([*rows, rows[0]], "claim_id long, fraud int, a double, b double, c double")
    model = M.fit_trees(frame, list("abc"), 4)

    def scorer(df):
        return M.fraud_probability(model, df, list("abc")).withColumnRenamed("fraud_probability", "score")

    expected = sorted(C.shapley_values(frame, ["claim_id"], list("abc"), scorer).collect())
    values = C.array_shapley_values(frame, ["claim_id"], list("abc"), M.array_scorer(model))
    found = sorted(values.collect())
    assert [r[:2] for r in found] == [r[:2] for r in expected] and len(found) == 603
    assert all(abs(a.phi - b.phi) < 1e-9 for a, b in zip(found, expected))
    assert "Exchange" not in values._jdf.queryExecution().executedPlan().toString()


def test_cv_rows_and_choice(spark):
    rnd = random.Random(5)
    rows = [(i, int(rnd.random() < 0.2 + 0.6 * (i % 2)), float(i % 2) + rnd.random() * 0.1) for i in range(300)]
    frame = spark.createDataFrame(rows, "claim_id long, fraud int, a double")
    cv = M.cv_select_rounds(frame, ["a"]).orderBy("round").collect()
    assert 1 <= len(cv) <= 5 and [r["round"] for r in cv] == list(range(1, len(cv) + 1))
    assert sum(r["chosen"] for r in cv) == 1
    best = max(r["mean_auc"] for r in cv)
    assert next(r for r in cv if r["chosen"])["mean_auc"] == best


def test_rounds_stop_after_three_without_gain():
    assert M.rounds_until_stop([0.6, 0.7, 0.7, 0.69, 0.7, 0.9]) == (5, 2, True)
    assert M.rounds_until_stop([0.6, 0.7, 0.65]) == (3, 2, False)
    assert M.rounds_until_stop([None, None, None, None, None]) == (4, 1, True)


def test_boosting_in_steps_stops_early_with_the_choice_of_a_full_fit(spark, monkeypatch):
    rnd = random.Random(6)
    rows = [(i, int(rnd.random() < 0.2 + 0.6 * (i % 2)), float(i % 2) + rnd.random() * 0.1, rnd.random()) for i in range(400)]
    frame = spark.createDataFrame(rows, "claim_id long, fraud int, a double, b double")
    fit, fitted = M.fit_trees, []
    monkeypatch.setattr(M, "fit_trees", lambda data, features, rounds, *rest: fitted.append(rounds) or fit(data, features, rounds, *rest))
    monkeypatch.setattr(M, "FIRST_ROUNDS", 2)
    steps = M.cv_select_rounds(frame, ["a", "b"], 24).collect()
    assert max(fitted) < 24 and len(set(fitted)) > 1
    monkeypatch.setattr(M, "FIRST_ROUNDS", 24)
    assert M.cv_select_rounds(frame, ["a", "b"], 24).collect() == steps


def test_leaf_size_is_chosen_by_held_out_auc(spark):
    rnd = random.Random(8)
    rows = [(i, int(rnd.random() < 0.1 + 0.5 * (i % 2)), float(i % 2), *(rnd.random() for _ in range(3))) for i in range(400)]
    frame = spark.createDataFrame(rows, "claim_id long, fraud int, a double, b double, c double, d double")
    chosen, cv, tried = M.cv_select_leaves(frame, list("abcd"), 2, shares=(0.0, 0.2))
    aucs = {r.smallest_leaf: r.mean_auc for r in tried.where("chosen").collect()}
    assert set(aucs) == {0.0, 0.2} and chosen.smallest_leaf == max(aucs, key=aucs.get) == 0.2
    assert cv.where("chosen").first()["mean_auc"] == aucs[0.2]


def test_gate_fails_on_noise_label(spark, sf_dir, scratch):
    from pulsegrid.plans import fraud
    claims, policyholders = fraud.read_extracts(spark, sf_dir)
    noisy = claims.withColumn("fraud", (F.xxhash64(F.lit(99), "claim_id") % 9 == 0).cast("int"))
    data = fraud.prepare(noisy, policyholders)
    model, _, _, _ = fraud.train(spark, data, scratch + "/noise")
    result = fraud.evaluate_and_gate(spark, model, data, scratch + "/noise").collect()
    assert {r["passed"] for r in result} == {False}
    assert not any(name.startswith("registered") for name in os.listdir(scratch + "/noise"))

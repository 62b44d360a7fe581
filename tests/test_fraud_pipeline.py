"""Laws of the fraud pipeline on the trained model (no SQL can state model outputs)."""

from pyspark.sql import functions as F

from pulsegrid.operators import checks as C
from pulsegrid.operators import features as Fe
from pulsegrid.operators import model as M
from pulsegrid.plans import fraud
from pulsegrid.plans import queries as Q
from pulsegrid.streaming.common import path_exists


def test_preview_agrees_with_scores_and_labels(spark, sf_dir):
    preview = Q.prediction_preview(spark, sf_dir).collect()
    tm = fraud.trained_model(spark, sf_dir)
    test = tm.model.score(tm.data.split("test")).select("claim_id", "fraud_probability", "fraud").collect()
    smallest = sorted(r["claim_id"] for r in test)[:len(preview)]
    assert len(preview) == min(5, len(test))
    assert sorted(r["claim_id"] for r in preview) == smallest
    by_id = {}
    for r in test:
        by_id.setdefault(r["claim_id"], set()).add((r["fraud_probability"], r["fraud"]))
    for r in preview:
        assert (r["prediction"], r["label"]) in by_id[r["claim_id"]]


def test_model_attributions_add_up(spark, sf_dir):
    tm = fraud.trained_model(spark, sf_dir)
    model = tm.model

    def scorer(df):
        return model.score(df).withColumnRenamed("fraud_probability", "score")

    cols = ["claim_id", *[f"`{f}`" for f in model.features]]
    distinct = tm.data.split("train").select(*cols).dropDuplicates()
    rows = distinct.withColumn("rk", F.xxhash64(*cols)).orderBy("rk").limit(15)
    means = tm.data.split("train").agg(*[F.avg(F.col(f"`{f}`").cast("double")).alias(f) for f in model.features])
    baseline = means.first().asDict()
    local = C.shapley_values(rows, ["rk"], model.features, scorer, baseline=baseline)
    sums = {r["rk"]: r["s"] for r in local.groupBy("rk").agg(F.sum("phi").alias("s")).collect()}
    base_row = spark.createDataFrame([tuple(float(baseline[f]) for f in model.features)],
                                     ", ".join(f"`{f}` double" for f in model.features))
    f_base = scorer(base_row).first()["score"]
    for r in scorer(rows).select("rk", "score").collect():
        assert abs(sums[r["rk"]] - (r["score"] - f_base)) < 1e-6


def test_claim_attributions_add_up_to_the_log_odds(spark, sf_dir):
    tm = fraud.trained_model(spark, sf_dir)
    odds = F.log(F.col("fraud_probability") / (1 - F.col("fraud_probability")))
    scored = tm.model.score(tm.data.encoded).select("claim_id", odds.alias("odds")).distinct().collect()
    sums = {}
    for r in Q.fraud_attribution_job(spark, sf_dir).distinct().groupBy("claim_id").agg(F.sum("phi").alias("s")).collect():
        sums[r.claim_id] = r.s
    once = [r for r in scored if sum(s.claim_id == r.claim_id for s in scored) == 1]
    gaps = [r.odds - sums[r.claim_id] for r in once]  # the baseline's log-odds, the same for all
    assert len(once) > 100 and max(gaps) - min(gaps) < 1e-6


def test_export_round_trips(spark, odd_dir, scratch):
    data = fraud.prepare(*fraud.read_extracts(spark, odd_dir))
    Fe.export_datasets(data.encoded.drop("split"), data.features, scratch)
    schema = ", ".join(["fraud int"] + [f"`{f}` double" for f in data.features])
    back = spark.read.schema(schema).option("header", True).csv(scratch + "/full")
    expected = data.encoded.select(F.col("fraud").cast("int"), *[F.col(f"`{f}`").cast("double")
                                                                  for f in data.features])
    assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0


def test_model_job_gate_matches_test_auc(spark, sf_dir):
    rows = {r["dataset"]: r for r in Q.fraud_model_job(spark, sf_dir).collect()}
    assert set(rows) == {"train", "validation", "test"}
    passed = M.quality_gate(rows["test"]["roc_auc"])
    assert all(r["passed"] == passed for r in rows.values())


def test_tuning_job_trains_the_best_setting_and_gates_it(spark, sf_dir, scratch):
    settings = ((2, M.TreeSettings(max_depth=1)), (2, M.TreeSettings(max_depth=3)), (2, M.TreeSettings(max_depth=3)))
    rows = fraud.tuning_job(spark, sf_dir, settings, threshold=1.1, registry=f"{scratch}/registry").collect()
    best = max(r.mean_auc for r in rows)
    assert [r.chosen for r in rows] == [i == [r.mean_auc for r in rows].index(best) for i in range(3)]
    assert [r.passed for r in rows if r.chosen] == [False]
    assert all(r.test_auc is None and r.passed is None for r in rows if not r.chosen)
    assert not path_exists(spark, f"{scratch}/registry")

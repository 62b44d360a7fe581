"""Fraud pipeline: prepare data, select rounds, train, evaluate, gate, check and score."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.operators import checks as C
from pulsegrid.operators import features as Fe
from pulsegrid.operators import model as M
from pulsegrid.operators.tree_shapley import tree_shapley_values
from pulsegrid.session import fresh_path, shared_dir
from pulsegrid.sources.tables import read_table


@dataclass
class PreparedData:
    joined: DataFrame
    levels: Fe.OneHotLevels
    features: list[str]
    encoded: DataFrame  # claim_id, fraud, split, features

    def split(self, name: str) -> DataFrame:
        return self.encoded.where(F.col("split") == name)

    def release(self) -> None:
        """Give back the memory of the encoded rows; they are encoded again if read later."""
        self.encoded.unpersist()


def read_extracts(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    claims = Fe.normalize_column_names(read_table(spark, base_dir, "claims"))
    policyholders = Fe.normalize_column_names(read_table(spark, base_dir, "policyholders"))
    return claims, policyholders


def prepare(claims: DataFrame, policyholders: DataFrame, levels: Fe.OneHotLevels | None = None,
            features: list[str] | None = None) -> PreparedData:
    """Join, fill, fit (or reuse) the encodings, and split."""
    joined = Fe.claims_left_join(claims, policyholders)
    if levels is None:
        levels = Fe.OneHotLevels.collect(Fe.one_hot_fit(Fe.fill_categoricals(joined)))
    features = features or Fe.feature_list(levels)
    encoded = Fe.encode(joined, levels, features).withColumn("split", Fe.split_of(F.col(Fe.ROW_ID))).persist()
    return PreparedData(joined, levels, features, encoded)


def training_data_job(spark: SparkSession, claims: DataFrame, policyholders: DataFrame, out_dir: str) -> DataFrame:
    """Prepare and export the four data sets; save the fitted levels and feature list."""
    data = prepare(claims, policyholders)
    summary = Fe.export_datasets(data.encoded.drop("split"), data.features, f"{out_dir}/datasets")
    data.levels.to_frame(spark).coalesce(1).write.parquet(f"{out_dir}/levels")
    spark.createDataFrame([(i + 1, f) for i, f in enumerate(data.features)], "position int, feature string") \
        .coalesce(1).write.parquet(f"{out_dir}/features")
    return summary


@dataclass
class TrainedModel:
    model: M.FraudModel
    data: PreparedData
    rounds: int
    path: str
    report_dir: str


def train(spark: SparkSession, data: PreparedData, out_dir: str, max_rounds: int = M.MAX_ROUNDS,
          settings: M.TreeSettings = M.TreeSettings()) -> tuple[M.FraudModel, int, str, str]:
    """Cross-validate rounds and leaf size, fit on the train split, save the model and its report.

    Returns the model, its rounds, and the folders of the saved model and report.
    """
    train_rows = data.split("train")
    settings, cv, tried = M.cv_select_leaves(train_rows, data.features, max_rounds, settings)
    rounds = int(cv.where("chosen").first()["round"])
    trees = M.fit_trees(train_rows, data.features, rounds, settings=settings)
    model = M.FraudModel(trees, data.features, data.levels)
    model_dir = fresh_path(out_dir, "model")
    model.save(model_dir)
    scored = model.score(data.encoded.where(F.col("split").isin("train", "validation")))
    aucs = {r["split"]: r["roc_auc"] for r in
            M.roc_auc(scored, "fraud_probability", "fraud", ["split"]).collect()}
    report = M.metrics_report(spark, rounds, aucs.get("train"), aucs.get("validation"), settings)
    report_dir = fresh_path(out_dir, "training-report")
    M.write_json_report(report.withColumn("hyperparameters", F.lit(M.hyperparameters(rounds, settings))), report_dir)
    M.write_json_report(tried, fresh_path(out_dir, "cv-report"))
    return model, rounds, model_dir, report_dir


def _committed_pointers(spark: SparkSession, path: str) -> list[str]:
    jvm = spark._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    return [st.getPath().toString() for st in fs.listStatus(root)
            if st.getPath().getName().startswith("pointer-")
            and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS"))]


def data_version(spark: SparkSession, base_dir: str) -> str:
    """A name for the present content of the input tables: their files' paths, sizes and times."""
    files = [sorted(read_table(spark, base_dir, name).select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
                    .distinct().collect()) for name in ("claims", "policyholders")]
    return hashlib.sha1(repr(files).encode()).hexdigest()[:12]


def trained_model(spark: SparkSession, base_dir: str) -> TrainedModel:
    """The model trained on the tables of ``base_dir``, trained once and then loaded.

    Models live in the shared folder under a name derived from the input files, so
    new data gets a new model and the scoring, preview and check jobs reuse the saved model. A committed
    pointer (a small JSON folder with its success marker) names the model and
    its report; a run that stopped half-way leaves no committed pointer and the
    next run trains again into fresh folders.
    """
    claims, policyholders = read_extracts(spark, base_dir)
    path = f"{shared_dir(spark)}/fraud-model-{data_version(spark, base_dir)}"
    pointers = _committed_pointers(spark, path)
    if pointers:
        pointer = spark.read.json(pointers[0]).first()
        model = M.FraudModel.load(spark, pointer["model_dir"])
        data = prepare(claims, policyholders, model.levels, model.features)
        return TrainedModel(model, data, len(model.trees.trees), path, pointer["report_dir"])
    data = prepare(claims, policyholders)
    model, rounds, model_dir, report_dir = train(spark, data, path)
    spark.createDataFrame([(model_dir, report_dir)], "model_dir string, report_dir string") \
        .coalesce(1).write.json(fresh_path(path, "pointer"))
    return TrainedModel(model, data, rounds, path, report_dir)


def evaluate_and_gate(spark: SparkSession, model: M.FraudModel, data: PreparedData, path: str,
                      threshold: float = M.GATE_THRESHOLD, registry: str | None = None) -> DataFrame:
    """AUC per split, the gate on test AUC, and registration of a passing model only."""
    scored = model.score(data.encoded)
    per_split = M.roc_auc(scored, "fraud_probability", "fraud", ["split"]).cache()
    test_auc = per_split.where(F.col("split") == "test").select("roc_auc").first()
    passed = M.quality_gate(test_auc[0] if test_auc else None, threshold)
    result = per_split.select(F.col("split").alias("dataset"),
                              (F.col("positives") + F.col("negatives")).alias("rows"),
                              "roc_auc", F.lit(passed).alias("passed"))
    M.write_json_report(result, fresh_path(path, "evaluation-report"))
    if passed:
        model.save(registry or fresh_path(path, "registered"))
    return result


def model_job(spark: SparkSession, base_dir: str, threshold: float = M.GATE_THRESHOLD,
              registry: str | None = None) -> DataFrame:
    """Export the data sets, train, evaluate every split, gate on test AUC, register only a passing model."""
    tm = trained_model(spark, base_dir)
    Fe.export_datasets(tm.data.encoded.drop("split"), tm.data.features, fresh_path(tm.path, "datasets"))
    result = evaluate_and_gate(spark, tm.model, tm.data, tm.path, threshold, registry)
    tm.data.release()
    return result


#: Most rounds, and the other settings, of each model that the tuning job compares.
TUNING_SETTINGS = ((5, M.TreeSettings()),
                   (100, M.TreeSettings(max_depth=3, learning_rate=0.2, row_sampling=0.9, column_sampling=0.8)))


def tuning_job(spark: SparkSession, base_dir: str, settings=TUNING_SETTINGS, threshold: float = M.GATE_THRESHOLD,
               registry: str | None = None) -> DataFrame:
    """Compare settings by cross-validation, train with the best, and register that model if it passes the gate.

    Only training rows decide, with the same folds for all settings; the first of equal settings
    is taken. Returns the report, one row per setting, with the test AUC on the chosen one.
    """
    out = fresh_path(shared_dir(spark), "fraud-tuning")
    data = prepare(*read_extracts(spark, base_dir))
    train_rows = data.split("train")
    best = [M.cv_select_rounds(train_rows, data.features, most, settings=trees).where("chosen").first() for most, trees in settings]
    chosen = max(range(len(best)), key=lambda i: -1.0 if best[i]["mean_auc"] is None else best[i]["mean_auc"])
    trees = M.fit_trees(train_rows, data.features, best[chosen]["round"], settings=settings[chosen][1])
    model = M.FraudModel(trees, data.features, data.levels)
    model.save(f"{out}/model")
    test = M.roc_auc(model.score(data.split("test")), "fraud_probability", "fraud").first()
    auc = test["roc_auc"] if test else None
    passed = M.quality_gate(auc, threshold)
    rows = [(i + 1, most, s.max_depth, s.learning_rate, s.row_sampling, s.column_sampling, best[i]["round"], best[i]["mean_auc"],
             i == chosen, auc if i == chosen else None, passed if i == chosen else None) for i, (most, s) in enumerate(settings)]
    report = spark.createDataFrame(rows, "setting int, max_rounds int, max_depth int, learning_rate double, row_sampling double, "
                                         "column_sampling double, rounds int, mean_auc double, chosen boolean, test_auc double, passed boolean")
    M.write_json_report(report, f"{out}/report")
    if passed:
        model.save(registry or f"{out}/registered")
    data.release()
    return report


def attribution_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Why each claim got its score: exact attributions of the log-odds, per claim row and feature.

    The baseline is the mean training claim. Written to the shared folder and read back.
    """
    tm = trained_model(spark, base_dir)
    features = tm.model.features
    means = tm.data.split("train").agg(*[F.avg(F.col(f"`{f}`").cast("double")).alias(f) for f in features]).first().asDict()
    values = tree_shapley_values(tm.data.encoded, [Fe.ROW_ID], features, tm.model.trees, means)
    path = fresh_path(tm.path, "attributions")
    values.write.parquet(path)
    tm.data.release()
    return spark.read.schema(values.schema).parquet(path)


def bias_check_job(spark: SparkSession, base_dir: str, baselines: DataFrame,
                   tolerance: float = C.DRIFT_TOLERANCE, skip_check: bool = False,
                   register_to: str | None = None) -> DataFrame:
    """DPPL of the model's predicted labels on training rows, against the recorded baseline."""
    tm = trained_model(spark, base_dir)
    scored = tm.model.score(tm.data.split("train"))
    dppl = C.bias_dppl(scored, C.FACET, "predicted_label")
    current = dppl.select(F.lit("bias_dppl").alias("check_name"), F.lit(C.FACET).alias("subject"),
                          F.col("dppl").alias("current_value"))
    M.write_json_report(dppl, fresh_path(tm.path, "bias-report"))
    if register_to:
        C.register_baseline(spark, current, register_to)
    base = baselines.where((F.col("check_name") == "bias_dppl") & (F.col("subject") == C.FACET))
    return C.drift_check(base, current, tolerance, skip_check).drop("baseline_id")


def explainability_job(spark: SparkSession, base_dir: str, baselines: DataFrame | None = None,
                       tolerance: float = C.DRIFT_TOLERANCE, samples: int = C.SHAP_SAMPLES,
                       seed: int = C.SHAP_SEED, skip_check: bool = False,
                       register_to: str | None = None) -> tuple[DataFrame, DataFrame | None]:
    """Kernel SHAP of the fraud probability on training rows; global importance and drift."""
    tm = trained_model(spark, base_dir)
    local = C.array_shapley_values(tm.data.split("train"), [Fe.ROW_ID], tm.model.features, M.array_scorer(tm.model.trees),
                                   samples=samples, seed=seed)
    local_path = fresh_path(tm.path, "shap-local")
    local.write.parquet(local_path)
    importance = C.shapley_global(spark.read.parquet(local_path))
    M.write_json_report(importance, fresh_path(tm.path, "shap-global-report"))
    drift = None
    current = importance.select(F.lit("mean_abs_shapley").alias("check_name"), F.col("feature").alias("subject"),
                                F.col("mean_abs_shapley").alias("current_value"))
    if baselines is not None:
        drift = C.drift_check(baselines.where(F.col("check_name") == "mean_abs_shapley"), current, tolerance,
                              skip_check)
        M.write_json_report(drift, fresh_path(tm.path, "shap-drift-report"))
    if register_to:
        C.register_baseline(spark, current, register_to)
    tm.data.release()
    return importance, drift

"""Fraud-model features: names, join, fills, encodings, feature list, split and export.

Claims are joined to policyholders, non-ordinal text columns are one-hot
encoded with every level kept (levels whose lower-cased names coincide share a
feature), three ordinal columns are mapped to numbers, and each claim gets a
train, validation or test split from a seeded hash of its id.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Text columns one-hot encoded after filling NULL with "na", in feature-list order.
ONE_HOT_COLUMNS = ("incident_type", "collision_type", "incident_severity", "authorities_contacted",
                   "policy_state", "customer_gender")
FILL_LEVEL = "na"

# Fixed ordinal mappings; any other value becomes missing.
ORDINAL_MAPS = {
    "police_report_available": {"No": 0, "Yes": 1},
    "policy_liability": {"15/30": 0, "25/50": 1, "30/60": 2, "100/200": 3},
    "customer_education": {"Below High School": 0, "High School": 1, "Associate": 2, "Bachelor": 3,
                           "Advanced Degree": 4},
}

# Numeric and ordinal features, in training order, ahead of the one-hot features.
NUMERIC_FEATURES = ("incident_hour", "num_vehicles_involved", "num_injuries", "num_witnesses",
                    "police_report_available", "vehicle_claim", "injury_claim", "total_claim_amount",
                    "customer_age", "months_as_customer", "num_claims_past_year",
                    "num_insurers_past_5_years", "policy_deductable", "policy_annual_premium",
                    "policy_liability", "customer_education", "auto_year")
# One-hot features left out of the model (the unknown-gender indicator, spelt as in the data).
EXCLUDED_FEATURES = ("customer_gender_unkown",)
LABEL = "fraud"
ROW_ID = "claim_id"
SPLIT_SEED = 42
TEST_SHARE = 0.10
VALIDATION_SHARE = 0.10


def normalize_name(raw: str) -> str:
    """Strip surrounding white space, lower-case, and turn spaces into underscores."""
    return raw.strip().lower().replace(" ", "_")


def normalized_names(raw_names: list[str]) -> list[str]:
    names = [normalize_name(n) for n in raw_names]
    seen: dict[str, str] = {}
    for raw, name in zip(raw_names, names):
        if name in seen:
            raise ValueError(f"columns {seen[name]!r} and {raw!r} both normalise to {name!r}")
        seen[name] = raw
    return names


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Rename every column to its normalised name; fails when two names collide."""
    return df.toDF(*normalized_names(df.columns))


def column_name_report(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column position: the raw header and its normalised name."""
    names = normalized_names(df.columns)
    rows = [(table_name, i + 1, raw, name) for i, (raw, name) in enumerate(zip(df.columns, names))]
    return df.sparkSession.createDataFrame(
        rows, "table_name string, position int, raw_name string, name string")


def claims_left_join(claims: DataFrame, policyholders: DataFrame, key: str = "policy_id") -> DataFrame:
    """Every claim with its policyholder columns; unmatched or NULL keys keep NULLs.

    A plain equi-join: Spark picks broadcast or sort-merge by size, and adaptive
    execution splits skewed policy keys.
    """
    right = policyholders.select(*[F.col(c).alias(c) for c in policyholders.columns])
    joined = claims.join(right, claims[key] == right[key], "left")
    return joined.select(*[claims[c] for c in claims.columns],
                         *[right[c] for c in policyholders.columns if c != key])


def fill_categoricals(joined: DataFrame, columns=ONE_HOT_COLUMNS) -> DataFrame:
    """Drop customer_zip and fill NULLs of the one-hot columns with ``na``."""
    out = joined.drop("customer_zip") if "customer_zip" in joined.columns else joined
    return out.fillna(FILL_LEVEL, subset=list(columns))


def one_hot_fit(filled: DataFrame, columns=ONE_HOT_COLUMNS) -> DataFrame:
    """Fitted one-hot features: source column, feature name, its levels and row count.

    One pass: every row is unpivoted to (column, value) pairs and counted with a
    partial aggregate, so only distinct levels reach the shuffle.
    """
    pairs = filled.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("source_column"), F.col(c).alias("value")) for c in columns])).alias("p"))
    levels = pairs.groupBy("p.source_column", "p.value").agg(F.count(F.lit(1)).alias("n"))
    feature = F.lower(F.concat(F.col("source_column"), F.lit("_"), F.col("value")))
    return (levels.groupBy("source_column", feature.alias("feature"))
            .agg(F.sort_array(F.collect_list("value")).alias("levels"), F.sum("n").alias("ones")))


@dataclass(frozen=True)
class OneHotLevels:
    """Fitted levels: ``(source_column, feature, levels)`` in feature-list order."""

    entries: tuple

    @classmethod
    def collect(cls, fitted: DataFrame, columns=ONE_HOT_COLUMNS, max_levels: int | None = None) -> "OneHotLevels":
        """All fitted levels; ``max_levels`` can guard against a free-text column encoded by mistake."""
        if max_levels is not None and (n := fitted.count()) > max_levels:
            raise ValueError(f"{n} one-hot levels exceed the limit of {max_levels}")
        rows = fitted.select("source_column", "feature", "levels").collect()
        rank = {c: i for i, c in enumerate(columns)}
        ordered = sorted(rows, key=lambda r: (rank[r["source_column"]], r["feature"]))
        return cls(tuple((r["source_column"], r["feature"], tuple(r["levels"])) for r in ordered))

    def features(self) -> list[str]:
        return [f for _, f, _ in self.entries]

    def columns(self) -> list[Column]:
        """0/1 columns; a value matches when it equals one of the feature's levels exactly."""
        return [F.col(src).isin(*levels).cast("int").alias(feat) for src, feat, levels in self.entries]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            [(i + 1, s, f, list(lv)) for i, (s, f, lv) in enumerate(self.entries)],
            "position int, source_column string, feature string, levels array<string>")

    @classmethod
    def from_frame(cls, df: DataFrame) -> "OneHotLevels":
        rows = df.orderBy("position").collect()
        return cls(tuple((r["source_column"], r["feature"], tuple(r["levels"])) for r in rows))


def ordinal_column(name: str) -> Column:
    mapping = ORDINAL_MAPS[name]
    lookup = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(float(v)))])
    return F.try_element_at(lookup, F.col(name)).cast("double").alias(name)


def ordinal_encode(joined: DataFrame) -> DataFrame:
    """Replace the three ordinal text columns by their mapped numbers (others NULL)."""
    return joined.select(*[ordinal_column(c) if c in ORDINAL_MAPS else F.col(c) for c in joined.columns])


def feature_list(levels: OneHotLevels) -> list[str]:
    """Training order: numeric and ordinal features, then one-hot features by source column."""
    return list(NUMERIC_FEATURES) + [f for f in levels.features() if f not in EXCLUDED_FEATURES]


def encode(joined: DataFrame, levels: OneHotLevels, features: list[str], keep=(ROW_ID, LABEL)) -> DataFrame:
    """Encoded rows: kept columns plus every feature, features missing in ``levels`` as 0."""
    filled = ordinal_encode(fill_categoricals(joined))
    onehot = {feat: col for (_, feat, _), col in zip(levels.entries, levels.columns())}
    cols = []
    for f in features:
        if f in NUMERIC_FEATURES:
            cols.append(F.col(f).cast("double").alias(f))
        elif f in onehot:
            cols.append(onehot[f])
        else:
            cols.append(F.lit(0).alias(f))
    return filled.select(*[F.col(k) for k in keep if k in filled.columns], *cols)


def split_of(row_id: Column, seed: int = SPLIT_SEED) -> Column:
    """``test`` / ``validation`` / ``train`` from a seeded hash of the row id.

    ``u`` is uniform on [0, 1) and depends only on the id and the seed, so the
    split ignores row order, partitioning and duplicates.
    """
    u = F.pmod(F.xxhash64(F.lit(int(seed)), row_id), F.lit(1 << 40)) / F.lit(float(1 << 40))
    cut = TEST_SHARE + (1 - TEST_SHARE) * VALIDATION_SHARE
    return F.when(u < TEST_SHARE, F.lit("test")).when(u < cut, F.lit("validation")).otherwise(F.lit("train"))


def train_val_test_split(joined: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """One row per distinct claim id with its split."""
    return joined.select(ROW_ID).distinct().select(ROW_ID, split_of(F.col(ROW_ID), seed).alias("split"))


def csv_header(features: list[str]) -> str:
    return ",".join([LABEL] + features)


def export_datasets(encoded: DataFrame, features: list[str], path: str, seed: int = SPLIT_SEED) -> DataFrame:
    """Write train, validation, test and full CSV data sets (label first, header, no index).

    The three splits are written in one pass partitioned by split; ``full`` is
    written once more as its own data set. Returns (dataset, rows, header).
    """
    spark = encoded.sparkSession
    with_split = encoded.withColumn("split", split_of(F.col(ROW_ID), seed))
    data_cols = [F.col(LABEL)] + [F.col(f"`{f}`") for f in features]
    (with_split.select(*data_cols, "split").write.partitionBy("split")
     .option("header", True).option("nullValue", "").csv(f"{path}/by_split"))
    encoded.select(*data_cols).write.option("header", True).option("nullValue", "") \
        .csv(f"{path}/full")
    counts = with_split.groupBy("split").agg(F.count(F.lit(1)).alias("rows"))
    full = counts.agg(F.lit("full").alias("dataset"), F.sum("rows").alias("rows"))
    header = csv_header(features)
    all_sets = spark.createDataFrame([("train",), ("validation",), ("test",)], "dataset string")
    per_split = all_sets.join(counts.withColumnRenamed("split", "dataset"), "dataset", "left") \
        .select("dataset", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"))
    return per_split.unionByName(full.select("dataset", F.col("rows").cast("long"))) \
        .withColumn("header", F.lit(header))

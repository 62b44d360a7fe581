import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pulsegrid.operators import features as Fe
from pulsegrid.sources.csv import read_csv_extract, write_csv_extract
from pulsegrid.sources.tables import read_table


def test_normalize_names():
    assert Fe.normalize_name(" Policy Id ") == "policy_id"
    assert Fe.normalize_name(Fe.normalize_name(" Num Claims Past Year ")) == "num_claims_past_year"
    with pytest.raises(ValueError):
        Fe.normalized_names(["Policy Id", " policy id "])


def test_left_join_keeps_every_claim(spark, odd_dir):
    claims, ph = read_table(spark, odd_dir, "claims"), read_table(spark, odd_dir, "policyholders")
    joined = Fe.claims_left_join(claims, ph)
    per_policy = Counter(r[0] for r in ph.select("policy_id").collect())
    expected = sum(max(1, per_policy.get(r[0], 0)) if r[0] is not None else 1
                   for r in claims.select("policy_id").collect())
    assert joined.count() == expected
    assert sorted(set(joined.select(*claims.columns).collect())) == sorted(set(claims.collect()))
    assert joined.columns[:len(claims.columns)] == claims.columns and "policy_id" not in joined.columns[16:]


def test_fill_and_one_hot_laws(spark, odd_dir):
    joined = Fe.claims_left_join(read_table(spark, odd_dir, "claims"), read_table(spark, odd_dir, "policyholders"))
    filled = Fe.fill_categoricals(joined)
    assert "customer_zip" not in filled.columns
    for c in Fe.ONE_HOT_COLUMNS:
        assert filled.where(F.col(c).isNull()).count() == 0
    fitted = Fe.one_hot_fit(filled).collect()
    n = filled.count()
    for c in Fe.ONE_HOT_COLUMNS:
        mine = [r for r in fitted if r["source_column"] == c]
        assert sum(r["ones"] for r in mine) == n
        values = Counter(r[0] for r in filled.select(c).collect())
        for r in mine:
            assert r["feature"] == (c + "_" + r["levels"][0]).lower()
            assert r["levels"] == sorted(r["levels"])
            assert r["ones"] == sum(values[v] for v in r["levels"])
    levels = Fe.OneHotLevels.collect(Fe.one_hot_fit(filled))
    encoded = filled.select(*levels.columns())
    for c in Fe.ONE_HOT_COLUMNS:
        feats = [f for s, f, _ in levels.entries if s == c]
        assert encoded.where(sum(F.col(f"`{f}`") for f in feats) != 1).count() == 0


def test_ordinal_mapping_is_exact(spark):
    frame = spark.createDataFrame([("No", "15/30", "Below High School"), ("Yes", "100/200", "Advanced Degree"),
                                   ("Unknown", "50/100", "Other"), (None, None, None), ("yes", "30/60", "Bachelor ")],
                                  "police_report_available string, policy_liability string, customer_education string")
    got = [tuple(r) for r in Fe.ordinal_encode(frame).collect()]
    assert got == [(0.0, 0.0, 0.0), (1.0, 3.0, 4.0), (None, None, None), (None, None, None), (None, 2.0, None)]


def test_feature_list_order(spark, odd_dir):
    joined = Fe.claims_left_join(read_table(spark, odd_dir, "claims"), read_table(spark, odd_dir, "policyholders"))
    levels = Fe.OneHotLevels.collect(Fe.one_hot_fit(Fe.fill_categoricals(joined)))
    feats = Fe.feature_list(levels)
    assert feats[:len(Fe.NUMERIC_FEATURES)] == list(Fe.NUMERIC_FEATURES)
    hot = feats[len(Fe.NUMERIC_FEATURES):]
    assert "customer_gender_unkown" not in hot
    groups = [next(c for c in Fe.ONE_HOT_COLUMNS if f.startswith(c + "_")) for f in hot]
    assert groups == sorted(groups, key=Fe.ONE_HOT_COLUMNS.index)
    for c in Fe.ONE_HOT_COLUMNS:
        mine = [f for f, g in zip(hot, groups) if g == c]
        assert mine == sorted(mine)


def test_split_is_seeded_and_proportional(spark, sf_dir):
    claims = read_table(spark, sf_dir, "claims")
    a = {r[0]: r[1] for r in Fe.train_val_test_split(claims).collect()}
    b = {r[0]: r[1] for r in Fe.train_val_test_split(claims.repartition(7).union(claims)).collect()}
    assert a == b
    n = len(a)
    shares = Counter(a.values())
    for split, p in (("train", 0.81), ("validation", 0.09), ("test", 0.10)):
        assert abs(shares[split] / n - p) <= 3 * math.sqrt(p * (1 - p) / n)


def test_export_writes_four_consistent_sets(spark, odd_dir, scratch):
    joined = Fe.claims_left_join(read_table(spark, odd_dir, "claims"), read_table(spark, odd_dir, "policyholders"))
    levels = Fe.OneHotLevels.collect(Fe.one_hot_fit(Fe.fill_categoricals(joined)))
    feats = Fe.feature_list(levels)
    summary = {r["dataset"]: r for r in Fe.export_datasets(Fe.encode(joined, levels, feats), feats, scratch).collect()}
    assert summary["full"]["rows"] == joined.count()
    assert sum(summary[s]["rows"] for s in ("train", "validation", "test")) == summary["full"]["rows"]
    assert len({r["header"] for r in summary.values()}) == 1
    text = spark.read.text(scratch + "/full").collect()
    header = summary["full"]["header"]
    assert header.startswith("fraud,") and sum(1 for r in text if r[0] == header) >= 1
    assert sum(1 for r in text if r[0] != header) == summary["full"]["rows"]


def test_csv_round_trip_types_and_tokens(spark, scratch):
    rows = [(1, "2024-01-02", "None", 1.5, None), (2, "2024-01-03", "Police", 2.0, 3), (3, None, "NA", None, 4)]
    frame = spark.createDataFrame(rows, "id long, d string, who string, amount double, n long")
    write_csv_extract(frame, scratch + "/x")
    back = read_csv_extract(spark, scratch + "/x")
    assert dict(back.dtypes) == {"id": "bigint", "d": "string", "who": "string", "amount": "double", "n": "bigint"}
    assert sorted(tuple(r) for r in back.collect()) == [(1, "2024-01-02", None, 1.5, None),
                                                      (2, "2024-01-03", "Police", 2.0, 3), (3, None, None, None, 4)]

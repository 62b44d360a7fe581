import itertools
import math
import random

import pytest

from pulsegrid.operators import model as M
from pulsegrid.operators.tree_shapley import tree_shapley_values

FEATURES = ["a", "b", "c", "d"]


@pytest.fixture(scope="module")
def trained(spark):
    rnd = random.Random(11)
    rows = []
    for i in range(500):
        a, b, c, d = (round(rnd.random(), 2) for _ in FEATURES)
        rows.append((i, int(a * b + (0.3 if c > 0.5 else 0) + 0.2 * rnd.random() > 0.5), a, b, None if i % 7 == 0 else c, d))
    frame = spark.createDataFrame(rows, "claim_id long, fraud int, a double, b double, c double, d double")
    return frame, M.fit_trees(frame, FEATURES, 4)


def test_equals_the_mean_over_all_orders(spark, trained):
    frame, model = trained
    some = frame.where("claim_id < 12").collect()
    baseline = {"a": 0.5, "b": 0.4, "c": None, "d": 0.9}
    # every mix of a row and the baseline, scored by the model itself
    mixes = [(r.claim_id * 16 + mask, *[r[f] if mask >> i & 1 else baseline[f] for i, f in enumerate(FEATURES)]) for r in some for mask in range(16)]
    scored = M.fraud_probability(model, spark.createDataFrame(mixes, "mix long, a double, b double, c double, d double"), FEATURES)
    odds = {r.mix: math.log(r.fraud_probability / (1 - r.fraud_probability)) for r in scored.select("mix", "fraud_probability").collect()}
    expected = {}
    for r in some:
        for order in itertools.permutations(range(4)):
            mask = 0
            for i in order:
                gain = odds[r.claim_id * 16 + (mask | 1 << i)] - odds[r.claim_id * 16 + mask]
                expected[r.claim_id, FEATURES[i]] = expected.get((r.claim_id, FEATURES[i]), 0.0) + gain / 24
                mask |= 1 << i
    found = {(r.claim_id, r.feature): r.phi for r in tree_shapley_values(frame.where("claim_id < 12"), ["claim_id"], FEATURES, model, baseline).collect()}
    assert found == pytest.approx(expected, abs=1e-9)


def test_repeated_rows_and_no_rows(trained):
    frame, model = trained
    one = frame.where("claim_id = 3")
    values = tree_shapley_values(one.unionByName(one), ["claim_id"], FEATURES, model)
    assert values.columns == ["claim_id", "feature", "phi"]
    assert [r.phi for r in values.collect()] == [0.0] * 8  # the row is its own baseline
    assert tree_shapley_values(frame.limit(0), ["claim_id"], FEATURES, model).count() == 0

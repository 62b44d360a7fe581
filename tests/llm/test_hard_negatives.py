import random

from pulsegrid.llm import queries
from pulsegrid.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, label int, vector array<long>"


def mined_by_hand(rows, is_anchor, positives, negatives):
    out = set()
    for anchor, label, vector in filter(is_anchor, rows):
        scored = sorted((-sum(x * y for x, y in zip(vector, v, strict=False)), i, other) for i, other, v in rows if i != anchor)
        for p, positive, _ in [s for s in scored if s[2] == label][:positives]:
            found = [(n, i) for n, i, other in scored if other != label and 30 * -p <= 100 * -n <= 90 * -p]
            out |= {(anchor, positive, rank, i, -p, -n) for rank, (n, i) in enumerate(found[:negatives], 1)}
    return out


def test_matches_sorting_all_pairs(spark):
    rng = random.Random(8)
    rows = [(i, rng.choice([0, 0, 0, 1, 2]), [rng.randint(-3, 4) for _ in range(5)]) for i in range(400)]
    rows += [(500, 0, [0, 0]), (501, 1, [1 << 30, 2, 1 << 29]), (502, 7, [1, 1]), (503, 0, [])]
    odd = [rows[0], rows[1], (None, 1, [1]), (600, None, [1]), (601, 1, None)]
    frame = spark.createDataFrame(rows + odd, SCHEMA).repartition(5)
    anchors = frame.where("vec_id % 10 = 0 or vec_id > 499")
    found = [tuple(r) for r in hard_negatives(anchors, frame, 3, 4).collect()]
    assert len(found) == len(set(found)) > 100
    assert set(found) == mined_by_hand(rows, lambda r: r[0] % 10 == 0 or r[0] > 499, 3, 4)


def test_none(spark):
    none, one = spark.createDataFrame([], SCHEMA), spark.createDataFrame([(1, 1, [1])], SCHEMA)
    assert hard_negatives(none, one).count() == hard_negatives(one, one).count() == hard_negatives(one, none).count() == 0


def test_query_changes_labels_and_leaves_odd_vectors_out(spark, tmp_path):
    rng = random.Random(9)
    rows = [(i, rng.randrange(10), [rng.uniform(-0.3, 1) for _ in range(3)]) for i in range(301)]
    odd = [(400, None, [1.0] * 3), (401, 1, [1.0, None, 1.0]), (402, 1, [float("nan")] * 3), (403, 1, [float("inf")] * 3), (404, 1, None)]
    spark.createDataFrame(rows + odd, "vec_id long, label int, embedding array<double>").write.parquet(f"{tmp_path}/embeddings.parquet")
    whole = [(i, (label + 1) % 10 if i % 7 == 0 else label, [int(256 * x // 1) for x in v]) for i, label, v in rows]
    found = {tuple(r) for r in queries.mined_negatives(spark, str(tmp_path)).collect()}
    assert found == mined_by_hand(whole, lambda r: r[0] % 100 == 0, 5, 10)

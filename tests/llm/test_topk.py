import random

from pulsegrid.llm.topk import exact_top_k

SCHEMA = "vec_id long, vector array<long>"


def test_matches_sorting_all_products(spark):
    rng = random.Random(2)
    rows = [(i, [rng.randint(-3, 3) for _ in range(4)]) for i in range(300)]
    rows += [(500, [1 << 28, -(1 << 28), 0, 5]), (501, [1 << 30, 3, 1, 1]), (502, [2]), (503, [])]
    held = dict(rows)
    frame = spark.createDataFrame([*rows, rows[0], rows[0], (None, [1, 1, 1, 1]), (504, None)], SCHEMA).repartition(5)
    found = {}
    for r in exact_top_k(frame.where("vec_id % 10 = 0 or vec_id > 499"), frame, 7).collect():
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    for query in [i for i in held if i % 10 == 0 or i > 499]:
        scores = sorted((-sum(x * y for x, y in zip(held[query], v, strict=False)), i) for i, v in held.items() if i != query)
        assert sorted(found[query]) == [(n, i, -s) for n, (s, i) in enumerate(scores[:7], 1)]


def test_few_or_no_candidates(spark):
    two = spark.createDataFrame([(1, [1]), (2, [2])], SCHEMA)
    none = spark.createDataFrame([], SCHEMA)
    assert exact_top_k(two, two, 20).count() == 2
    assert exact_top_k(two, none, 20).count() == exact_top_k(none, two, 20).count() == 0

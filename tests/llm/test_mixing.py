import re
from collections import defaultdict

import pytest

from pulsegrid.llm.mixing import mix_sources, repeat_by_mix, source_targets


def shares(sizes, weights=(1, 2, 3), most=3):
    """Deal the total out by weight, and again what is over a limit, until nothing is."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, open_, left = dict.fromkeys(names, 0.0), set(names), float(sum(sizes.values()))
    while left > 1e-9 and open_:
        total = sum(weight[s] for s in open_)
        for s in open_:
            target[s] += left * weight[s] / total
        left = 0.0
        for s in list(open_):
            if target[s] >= most * sizes[s]:
                left += target[s] - most * sizes[s]
                target[s] = most * sizes[s]
                open_.discard(s)
    return target


@pytest.mark.parametrize("sizes", [{"a": 100, "b": 100, "c": 100}, {"a": 1000, "b": 5, "c": 10, None: 70}, {"a": 0, "b": 3}, {"x": 9}, {"a": 0}])
def test_targets_match_repeated_sharing(spark, sizes):
    found = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
    assert {r.source: r.target for r in found} == pytest.approx(shares(sizes))


def test_mix_of_odd_rows(odd_docs, odd_rows):
    found = mix_sources(odd_docs).collect()
    words = [len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or "")) for r in odd_rows]
    assert sorted((str(r.doc_id), r.size) for r in found) == sorted((str(r[0]), n) for r, n in zip(odd_rows, words, strict=True))
    sizes = defaultdict(int)
    for row, n in zip(odd_rows, words, strict=True):
        sizes[row[3]] += n
    assert {r.source: r.source_size for r in found} == sizes
    assert all(0 <= r.copies <= 3 for r in found)
    assert sorted(map(str, found)) == sorted(map(str, mix_sources(odd_docs.repartition(7)).collect()))


def test_words_taken_come_near_the_target(spark):
    docs = spark.range(6000).selectExpr("id doc_id", "repeat('word ', cast(1 + id * 37 % 200 as int)) text", "concat('s', id % 2 * (id % 5)) source")
    taken, target = defaultdict(int), {}
    for r in mix_sources(docs).collect():
        taken[r.source] += r.size * r.copies
        target[r.source] = r.target
    for source, words in taken.items():
        assert abs(words - target[source]) <= 0.02 * target[source] + 200


def test_repeat_keeps_columns_and_counts(odd_docs, no_docs):
    repeated = repeat_by_mix(odd_docs)
    assert repeated.columns == odd_docs.columns
    assert repeated.count() == sum(r.copies for r in mix_sources(odd_docs).collect())
    assert repeat_by_mix(no_docs).count() == 0

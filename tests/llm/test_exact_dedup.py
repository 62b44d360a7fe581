import hashlib
import random
from collections import defaultdict

import numpy as np

from pulsegrid.llm.exact_dedup import drop_exact_duplicates, exact_duplicates, rice_decode, rice_encode


def lower(text):
    return (text or "").encode().lower()


def test_matches_grouping_by_text(odd_docs, odd_rows):
    groups = defaultdict(list)
    for row in odd_rows:
        groups[lower(row[1])].append(row[0])
    expected = []
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        expected += [(i, keep, len(ids), i == keep, hashlib.sha256(text).hexdigest()) for i in ids]
    found = [tuple(r)[:5] for r in exact_duplicates(odd_docs).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_drop_leaves_one_row_per_text(odd_docs, odd_rows):
    left = drop_exact_duplicates(odd_docs)
    assert left.columns == odd_docs.columns
    rows = [tuple(r) for r in left.collect()]
    assert sorted(lower(r[1]) for r in rows) == sorted({lower(r[1]) for r in odd_rows})
    assert all(r in odd_rows for r in rows)


def test_no_rows(no_docs):
    assert exact_duplicates(no_docs).count() == 0
    assert drop_exact_duplicates(no_docs).count() == 0


def test_rice_code_round_trip():
    rng = random.Random(5)
    for values in ([0], [7], [0, 1, 2, 3], sorted(rng.sample(range(1 << 48), 500)), [(1 << 48) - 1], [0, (1 << 47)]):
        low_bits, high, low = rice_encode(np.array(values))
        assert rice_decode(len(values), low_bits, high, low).tolist() == values
        assert len(high) + len(low) <= len(values) * (low_bits + 4) / 8 + 2

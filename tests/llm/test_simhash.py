import random
import re

import xxhash

from pulsegrid.llm.common import components
from pulsegrid.llm.simhash import drop_near_duplicates, near_duplicates, near_links, text_fingerprint


def plain_fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def plain_roots(values, radius=2):
    root = {v: v for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v
    for a in root:
        for b in root:
            if (a ^ b).bit_count() <= radius:
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {v: find(v) for v in root}


def test_matches_comparing_all_pairs(odd_docs, odd_rows):
    prints = [plain_fingerprint(r[1]) for r in odd_rows]
    assert prints == [text_fingerprint(r[1]) for r in odd_rows]
    roots = plain_roots(prints)
    least = {}
    for row, value in zip(odd_rows, prints, strict=True):
        if row[0] is not None:
            least[roots[value]] = min(row[0], least.get(roots[value], row[0]))
    expected = [(str(r[0]), f"{v:016x}", str(least.get(roots[v]))) for r, v in zip(odd_rows, prints, strict=True)]
    found = [(str(r.doc_id), r.fingerprint, str(r.component_id)) for r in near_duplicates(odd_docs).collect()]
    assert sorted(found) == sorted(expected)
    left = drop_near_duplicates(odd_docs)
    assert left.columns == odd_docs.columns and left.count() == len(set(roots.values()))


def test_links_reach_the_same_groups_as_all_pairs(spark):
    rng = random.Random(1)
    values = {0, (1 << 63) - 1}
    for _ in range(60):
        chain = rng.getrandbits(63)
        for _ in range(rng.choice([1, 2, 30])):
            values.add(chain)
            chain ^= (1 << rng.randrange(63)) | (1 << rng.randrange(63))
    links = near_links(spark.createDataFrame([(v,) for v in values], "fingerprint long"), 2)
    found = {r.node: r.root for r in components(links, "test-links").collect()}
    assert {v: found.get(v, v) for v in values} == plain_roots(values)


def test_no_rows(no_docs):
    assert near_duplicates(no_docs).count() == 0
    assert drop_near_duplicates(no_docs).count() == 0

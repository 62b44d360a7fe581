import random
from collections import Counter

import numpy as np
import pytest

from pulsegrid.llm import suffix_dedup
from pulsegrid.llm.suffix_dedup import remove_repeats, repeated_starts, suffix_order


def plain(texts, length):
    """Cut out by counting every string."""
    raw = [(t or "").encode() for t in texts]
    seen = Counter(r[i:i + length] for r in raw for i in range(len(r) - length + 1))
    for r in raw:
        gone = np.zeros(len(r) + 1, bool)
        for i in range(len(r) - length + 1):
            if seen[r[i:i + length]] > 1:
                gone[i:i + length] = True
        spans = int((gone[:-1] & ~np.concatenate(([False], gone[:-2]))).sum()) if len(r) else 0
        yield len(r), int(gone.sum()), spans, bytes(b for b, g in zip(r, gone, strict=False) if not g)


@pytest.mark.parametrize("text", [b"banana", b"aaaa", b"abcabcabc" * 9, b"zyxzyx", b"a", bytes(range(255, 0, -1)), b"mississippi" * 3 + b"x" * 40 + b"a"])
def test_suffix_order(text):
    order = suffix_order(np.frombuffer(text, np.uint8), len(text) + 8)
    assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])


def test_repeated_starts_match_counting():
    rng = random.Random(6)
    for letters in (b"ab", b"abcdefgh", b"x"):
        text = bytes(rng.choices(letters, k=400)) * 2 + bytes(rng.choices(letters, k=300))
        seen = Counter(text[i:i + 24] for i in range(len(text) - 23))
        expected = [i for i in range(len(text) - 23) if seen[text[i:i + 24]] > 1]
        assert repeated_starts(np.frombuffer(text, np.uint8), np.arange(len(text) - 23), 24).tolist() == expected


def test_matches_counting_every_string(spark, odd_rows, no_docs):
    rng = random.Random(7)
    word = lambda: "".join(rng.choices("abcdeé", k=rng.randint(1, 7)))
    passages = [" ".join(word() for _ in range(60)) for _ in range(6)]
    texts = [r[1] for r in odd_rows if len(r[1] or "") < 50_000]
    for _ in range(60):
        parts = [rng.choice(passages) if rng.random() < 0.5 else " ".join(word() for _ in range(rng.randint(0, 50))) for _ in range(4)]
        text = " ".join(parts)
        at = rng.randrange(len(text))
        texts += [text, text[:at] + "!" + text[at:]] if rng.random() < 0.3 else [text]
    texts += ["ab" * 300, "q" * 201, "q" * 199, texts[-1]]
    rows = [(n, t, "kept", 1) for n, t in enumerate(texts)]
    rows += [(None, None, None, None), rows[-1], rows[30], rows[30]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string, key int").repartition(4)
    found = sorted((str(r[0]), *r[1:4], bytes(r[4])) for r in remove_repeats(docs, 200).collect())
    assert found == sorted((str(r[0]), *p) for r, p in zip(rows, plain([r[1] for r in rows], 200), strict=True))
    assert remove_repeats(no_docs).count() == 0


def test_common_line_is_not_compared_in_one_task(spark, monkeypatch):
    most, compare_all = 20_000, suffix_dedup._compare

    def bounded(length):
        compare = compare_all(length)

        def check(group):
            assert group.bytes.map(len).sum() <= 5 * most
            return compare(group)
        return check

    monkeypatch.setattr(suffix_dedup, "ARRAY_BYTES", most)
    monkeypatch.setattr(suffix_dedup, "_compare", bounded)
    rng = random.Random(8)
    some = lambda n: "".join(rng.choices("abcdefgh ", k=n))
    line, after = some(150), some(90)
    texts = [some(220) + line + (after if n % 3 else "") + some(220) for n in range(900)]
    found = remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)).collect()
    assert [(*r[1:4], bytes(r[4])) for r in sorted(found)] == list(plain(texts, 200))


def test_repeats_around_a_common_line_are_kept_as_ranges(spark, monkeypatch):
    written, write = {}, suffix_dedup.materialise
    monkeypatch.setattr(suffix_dedup, "materialise", lambda df, name: written.setdefault(name, write(df, name)) if name == "repeats" else write(df, name))
    monkeypatch.setattr(suffix_dedup, "ARRAY_BYTES", 20_000)
    rng = random.Random(9)
    some = lambda n: "".join(rng.choices("abcdefgh ", k=n))
    line = some(260)
    texts = [some(220) + line + some(220) for _ in range(300)]
    found = remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)).collect()
    assert [(*r[1:4], bytes(r[4])) for r in sorted(found)] == list(plain(texts, 200))
    ranges = sum(len(r.places) for r in written["repeats"].collect())
    assert ranges <= 20 * len(texts)  # 61 strings of the line repeat in each text

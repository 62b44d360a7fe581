"""The queries on small tables, against plain Python."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pulsegrid.llm import queries

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def digest(data):
    return hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(21)
    word = lambda: "".join(rng.choices("abcdeÉé", k=rng.randint(1, 8)))
    prose = lambda n: " ".join(word() for _ in range(n))
    passage = prose(60)
    found = [None, "", "One É", "oNE É", "one é", prose(3000), "x" * 450]
    found += [prose(rng.randint(1, 200)) + (" " + passage if n % 4 == 0 else "") for n in range(60)]
    return {**dict(enumerate(found)), 90: found[9], 91: found[9].upper() + "!", 92: found[12]}


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, t, "en", (None, "a", "b", "B")[i % 4], len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(3).write.parquet(f"{path}/documents.parquet")
    return path


def test_nearest_vectors(spark, tmp_path):
    rng = random.Random(22)
    rows = [(i, [rng.uniform(-1, 1) for _ in range(4)]) for i in range(130)]
    odd = [(200, None), (220, [1.0, None, 1.0, 1.0]), (240, [float("nan")] * 4), (260, [float("-inf")] * 4)]
    spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").write.parquet(f"{tmp_path}/embeddings.parquet")
    parts = {i: [math.floor(64 * x) for x in v] for i, v in rows}
    expected = set()
    for query in range(0, 130, 20):
        scores = sorted((-sum(x * y for x, y in zip(parts[query], v, strict=True)), i) for i, v in parts.items() if i != query)
        expected |= {(query, rank, i, -s) for rank, (s, i) in enumerate(scores[:20], 1)}
    found = queries.nearest_vectors(spark, str(tmp_path)).select("query_id", "rank", "vec_id", "score").collect()
    assert len(found) == len(expected) and set(map(tuple, found)) == expected


def test_packed_sequences(spark, folder, texts):
    tokenizer = Tokenizer.from_file(queries.tokenizer_path())
    pieces, sequences = defaultdict(list), defaultdict(list)
    for p in queries.packed_sequences(spark, folder).collect():
        pieces[p.doc_id].append((p.start, p.length, p.ids_crc32, p.doc_tokens))
        sequences[p.sequence_id].append((p.offset, p.length))
    for i, text in texts.items():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        end = 0
        for start, length, crc, total in sorted(pieces[i]):
            assert (start, crc, total) == (end, zlib.crc32(ids[start:start + length].tobytes()), len(ids))
            end += length
        assert end == len(ids)
    for parts in sequences.values():
        parts.sort()
        assert [offset for offset, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
        assert sum(n for _, n in parts) <= 2048


def test_exact_duplicate_groups(spark, folder, texts):
    groups = defaultdict(list)
    for i, text in texts.items():
        groups[(text or "").translate(LOWER)].append(i)
    expected = {(i, max(g), len(g), i == max(g), digest(t.encode())) for t, g in groups.items() for i in g}
    found = queries.exact_duplicate_groups(spark, folder).select("doc_id", "keep_id", "group_size", "kept", "text_sha256").collect()
    assert len(found) == len(texts) and set(map(tuple, found)) == expected


def test_texts_without_repeats(spark, folder, texts):
    raw = {i: (t or "").encode() for i, t in texts.items()}
    seen = Counter(r[k:k + 200] for r in raw.values() for k in range(len(r) - 199))
    expected = set()
    for i, r in raw.items():
        gone = bytearray(len(r))
        for k in range(len(r) - 199):
            if seen[r[k:k + 200]] > 1:
                gone[k:k + 200] = b"\1" * 200
        spans = len(re.findall(b"\1+", bytes(gone)))
        expected.add((i, len(r), sum(gone), spans, digest(bytes(b for b, g in zip(r, gone, strict=True) if not g))))
    found = queries.texts_without_repeats(spark, folder).collect()
    assert len(found) == len(texts) and set(map(tuple, found)) == expected
    assert sum(r.n_removed > 0 for r in found) > 15


def test_source_mix(spark, folder, texts):
    sizes = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in texts.items()}
    by_source = defaultdict(list)
    for r in queries.source_mix(spark, folder).collect():
        assert r.size == sizes.pop(r.doc_id)
        by_source[r.source].append(r)
    assert not sizes
    for rows in by_source.values():
        expected = rows[0].target / rows[0].source_size
        copies = [r.taken // r.size for r in rows if r.size]
        assert {r.source_size for r in rows} == {sum(r.size for r in rows)}
        assert set(copies) <= {math.floor(expected + 1e-9), math.ceil(expected - 1e-9)} and max(copies) <= 3
        assert abs(sum(r.copies for r in rows) - expected * len(rows)) <= 1  # one crossing for each whole copy expected


def test_near_duplicate_groups(spark, folder, texts):
    prints = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    root = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2:
                    root[a] = root[b] = min(root[a], root[b])
    found = {tuple(r) for r in queries.near_duplicate_groups(spark, folder).select("doc_id", "fingerprint", "component_id").collect()}
    assert found == {(i, f"{p:016x}", root[i]) for i, p in prints.items()}


def test_page_texts(spark, tmp_path):
    pages = [(1, "u1", "<nav><a>Home</a></nav><article><h1>A\U0001f600 &amp; B</h1><p>one  two</p></article>"), (2, "u2", None), (3, None, "")]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    found = sorted(map(tuple, queries.page_texts(spark, str(tmp_path)).select("page_id", "url", "text", "n_chars").collect()))
    assert found == [(1, "u1", "A\U0001f600 & B one two", 14), (2, "u2", "", 0), (3, None, "", 0)]


def test_held_out_quarter(spark):
    found = spark.range(200).select("id", queries.held_out(F.col("id")).alias("held")).collect()
    assert {r.id for r in found if r.held} == {i for i in range(200) if zlib.crc32(str(i).encode()) % 4 == 2}

"""All credentials here are random characters made up for the tests."""

import hashlib
import random
import re
import string

import pytest

from pulsegrid.llm import queries
from pulsegrid.llm.secret_scan import ADDED, KINDS, scan_secrets

ASSIGN = re.compile(r"""(?a:(?i:password|passwd|secret|token|api_?key))["']?[ ]*[:=][ ]*["']?([A-Za-z0-9+/_.=-]+)""")


def spans_by_hand(text):
    text, found = text or "", []
    found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) > 5]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) > 19]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) > 23]
    return [(KINDS[k], a, b) for a, k, b in sorted(found)]


ODD = [None, "", "token", "TOKEN = abc", "token=token: abcdef", "é password='s3cret.'", "ApiKey:x1y2z3 api_key=  \"abcdefgh\"", "AKIA" + "B" * 15,
       "AKIA" + "B" * 16, "xAKIAAKIA" + "7" * 14, "0" * 23, "g" + "0a" * 12 + "g", "secret = " + "0f" * 20, "paſſword=abcdefg", "Kapi_Key=abcdefg",
       "😀 token=" + "ab" * 3000, "a" * 100_000]


@pytest.fixture(scope="module")
def corpus():
    """Texts with named secrets, some with unnamed ones, and long harmless runs."""
    rng = random.Random(10)

    def run(letters, n):
        return "".join(rng.choices(letters, k=n))

    rows, unnamed = [], {}
    for n in range(600):
        words = [run("etaoinshrdlu", rng.randint(2, 9)) for _ in range(30)]
        words[3:3] = [run("etaoinshrdlu", 18), run(string.digits, 16), f"{run('aeinst', 8)}.{n}@mail{n % 9}.example.com", "=" * 20]
        if n % 3 == 0:
            name, letters = rng.choice([("token = ", "0123456789abcdef"), ("password=", string.ascii_letters + string.digits), ("api_key: ", string.ascii_letters + string.digits)])
            words[12:12] = [name + run(letters, 32)]
        elif n % 10 == 1:
            words[20:20] = [run(string.ascii_letters + string.digits, 32)]
            unnamed[n] = words[20]
        rows.append((n, " ".join(words)))
    return rows, unnamed


def test_rules_match_plain_patterns(spark, tmp_path):
    rows = [*enumerate(ODD), (0, None)]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.secrets(spark, str(tmp_path)).collect()
    assert len(found) == len(rows)
    for r in found:
        spans = spans_by_hand(ODD[r.doc_id])
        joined = ",".join(f"{k}:{a}:{b}" for k, a, b in spans)
        assert (r.spans, r.base_sha256) == (joined, hashlib.sha256(joined.encode()).hexdigest())
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(s[0] == k for s in spans) for k in KINDS]


def test_network_finds_unnamed_secrets_and_spares_other_runs(spark, corpus):
    rows, unnamed = corpus
    texts = dict(rows)
    found = {r.doc_id: r.spans for r in scan_secrets(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()}
    added = {(n, texts[n][s.start:s.end]) for n, spans in found.items() for s in spans if s.kind == ADDED}
    for n, text in rows:
        assert [(s.kind, s.start, s.end) for s in found[n] if s.kind != ADDED] == spans_by_hand(text)
    right = added & set(unnamed.items())
    assert len(right) >= 0.8 * len(unnamed) and len(added - right) <= 0.1 * len(unnamed)


def test_odd_rows_and_none(spark, odd_docs, no_docs):
    assert scan_secrets(odd_docs).count() == odd_docs.count()
    assert scan_secrets(no_docs).count() == 0

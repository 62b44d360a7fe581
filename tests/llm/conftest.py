import pytest

#: Made-up rows: nulls in every column, empty and very long texts, repeated rows, ties, and
#: columns whose names the operators also use inside.
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, fingerprint string, size int"


@pytest.fixture(scope="session")
def odd_rows():
    long_text = " ".join(f"w{i % 7919}" for i in range(30_000))
    base = "the quick brown fox jumps over the lazy dog near the river bank on a sunny day in early spring " * 4
    texts = [None, "", " \n\t", "one", "One", "ONE two", "one TWO", base, base.upper(), base + "now", base.replace("quick", "fast", 1),
             long_text, long_text, "É e", "é e", "a b c", "<|endoftext|> a  b\r\n\r\n c ", "x" * 5000, base, base]
    rows = [(i * 3 % 20, t, "en", f"s{i % 3}" if i % 7 else None, len(t or ""), "x", None) for i, t in enumerate(texts)]
    rows += [rows[7], rows[7], rows[1], (None, "one", None, None, None, None, 5), (None, "nothing like it", None, "s1", 1, None, 1)]
    return rows


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, COLUMNS).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], COLUMNS)

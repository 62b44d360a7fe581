import os
import random
import tracemalloc

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pulsegrid.llm.token_counts import apply_edits, build_trees, token_tree

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_counts_match_encoding_the_edited_text(spark, odd_rows):
    tokenizer = Tokenizer.from_file(PATH)
    rng = random.Random(4)
    pieces = ["", " ", "  ", "\n", "word", " some words, ", "'s", "é", "x  ", " y " * 300]
    rows = []
    for n, row in enumerate([*odd_rows, *odd_rows, *odd_rows]):
        size = len(row[1] or "")
        edits = [(rng.randint(-1, size + 3), rng.choice([0, 1, 5, 700, size]), rng.choice(pieces)) for _ in range(rng.randint(0, 4))]
        rows.append((n, row[1], edits if n % 9 else None))
    rows.append((len(rows), "a b", [(None, None, None)]))
    frame = spark.createDataFrame(rows, "id int, text string, edits array<struct<at: int, removed: int, inserted: string>>")
    frame = frame.withColumn("tree", token_tree(F.col("text"), PATH))
    found = {r.id: r for r in frame.select("id", "tree", apply_edits(F.col("text"), F.col("tree"), F.col("edits"), PATH).alias("new")).collect()}
    for n, text, edits in rows:
        text = text or ""
        assert found[n].tree.tokens[1] == len(tokenizer.encode(text, add_special_tokens=False).ids)
        for at, removed, inserted in edits or ():
            at = min(max(at or 0, 0), len(text))
            text = text[:at] + (inserted or "") + text[at + (removed or 0):]
        new = found[n].new
        assert new.text == text
        assert new.n_tokens == len(tokenizer.encode(text, add_special_tokens=False).ids)
        tree = np.array(new.tree.chars)
        assert tree[1] == len(text) and all(tree[i] == tree[2 * i] + tree[2 * i + 1] for i in range(1, len(tree) // 2))


def test_small_edit_of_a_long_text_encodes_little(spark):
    frame = spark.createDataFrame([("some words here " * 20_000, [(100_000, 3, "more")])], "text string, edits array<struct<at: int, removed: int, inserted: string>>")
    new = frame.select(apply_edits(F.col("text"), token_tree(F.col("text"), PATH), F.col("edits"), PATH).alias("new")).first().new
    assert 0 < new.encoded_chars < 2000


def test_no_rows(no_docs):
    assert no_docs.select(token_tree(F.col("text"), PATH)).count() == 0


def test_memory_does_not_grow_with_the_words_of_all_texts():
    texts = pd.Series(["a few words of text " * 100] * 1000)
    build_trees(texts[:1], PATH)
    tracemalloc.start()
    build_trees(texts, PATH)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 4_000_000  # 500,000 words have 16 bytes of counts each

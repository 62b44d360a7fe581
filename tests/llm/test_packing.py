import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from pulsegrid.llm.packing import balance, fill_windows, pack_documents
from pulsegrid.llm.tokens import encoder, split_words

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_pieces_rebuild_every_document(odd_docs, odd_rows):
    tokenizer = Tokenizer.from_file(PATH)
    expected = sorted([str(r[0]), *tokenizer.encode(r[1] or "", add_special_tokens=False).ids, 1] for r in odd_rows)
    pieces = pack_documents(odd_docs, PATH, capacity=256).collect()
    sequences, starts = defaultdict(list), defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4")
        assert len(ids) == p.length > 0
        sequences[p.sequence_id].append((p.offset, p.length))
        starts[str(p.doc_id), p.doc_tokens].append((p.start, ids.tolist()))
    for parts in sequences.values():
        end = 0
        for offset, n in sorted(parts):
            assert offset == end
            end += n
        assert end <= 256
    assert len(sequences) <= sum(p.length for p in pieces) // 256 + 3  # one window with room for each task
    lengths = sorted((str(r[0]), len(r) - 1) for r in expected)
    assert sum(len(i) for parts in starts.values() for _, i in parts) == sum(n for _, n in lengths)
    for row in expected:
        held = starts[row[0], len(row) - 1]
        assert all(any(i == row[1 + s:1 + s + len(i)] for s, i in held if s == at) for at in {s for s, _ in held}) or \
            sum(len(r) == len(row) and r[0] == row[0] for r in expected) > 1


def test_no_rows(no_docs):
    assert pack_documents(no_docs, PATH).count() == 0


@pytest.mark.parametrize("lengths", [[], [5], [3, 3, 3], [8, 7, 6, 5, 4], [2047] * 9, list(range(1, 400))])
def test_windows_hold_each_item_once(lengths):
    windows = fill_windows(lengths, 2048)
    assert len(windows) == -(-sum(lengths) // 2048)
    assert all(sum(n for _, _, n in w) <= 2048 for w in windows)
    covered = sorted((i, s, n) for w in windows for i, s, n in w)
    for item, length in enumerate(lengths):
        end = 0
        for start, n in [(s, n) for i, s, n in covered if i == item]:
            assert start == end
            end += n
        assert end == length


def test_balance_is_near_equal():
    rng = np.random.default_rng(3)
    lengths = rng.integers(1, 500, 600).tolist()
    sums = [sum(lengths[i] for i in items) for items in balance(lengths, 40)]
    assert len(sums) == 40 and sum(sums) == sum(lengths) and max(sums) - min(sums) <= 5


def test_split_words_keeps_ids():
    tokenizer = Tokenizer.from_file(PATH)
    texts = ["", " ", "  ", "a b", " a", "a ", "a  b", "a \nb c", "a\n b", "don't we'll ", "x <|endoftext|> y", "é  b", "　 a b", "1 2,3 !", "Über, das. ,", "a\u0301, b."]
    for text in texts:
        parts = split_words(text)
        assert "".join(parts) == text
        assert [i for p in parts for i in tokenizer.encode(p, add_special_tokens=False).ids] == \
            tokenizer.encode(text, add_special_tokens=False).ids
    for ids, text in zip(encoder(PATH).encode(texts), texts, strict=True):
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids

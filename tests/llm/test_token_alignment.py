import hashlib
import os
import random
from collections import Counter

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from pulsegrid.llm import queries
from pulsegrid.llm.token_alignment import align_tokens, link_counts

FOLDER = os.environ["TOKENIZER_DIR"]
A, B = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")


def spans(sizes):
    ends = [sum(sizes[:i + 1]) for i in range(len(sizes))]
    return list(zip([0, *ends], ends, strict=False))


def aligned_by_hand(texts):
    """Groups, links and overlaps of each text, from whole texts and the ends of all tokens."""
    a_model, b_model = Tokenizer.from_file(A), SentencePieceProcessor(model_file=B)
    a_model.encode_special_tokens = True
    out = []
    for text in texts:
        raw = (" " + (text or "")).encode()
        a, b = a_model.encode(" " + (text or ""), add_special_tokens=False), b_model.encode(text or "")
        # The offsets of a byte-level tokenizer count characters, so its bytes come from decoding all tokens up to each one.
        letters = a_model.get_vocab()
        size_of = {i: len(t) for t, i in letters.items()}  # one letter stands for one byte
        pieces = [b_model.id_to_piece(i) for i in b]
        b_bytes = [bytes([int(p[3:5], 16)]) if b_model.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, pieces, strict=True)]
        if not text or b"".join(b_bytes) != raw:
            out.append((0, 0, "", [], 0))
            continue
        a_spans, b_spans = spans([size_of[i] for i in a.ids]), spans(list(map(len, b_bytes)))
        a_at, b_at = {e: i for i, (_, e) in zip(a.ids, a_spans, strict=True)}, {e: i for i, (_, e) in zip(b, b_spans, strict=True)}
        ends = sorted(a_at.keys() & b_at.keys())
        groups = [",".join(str(i) for i, (_, e) in zip(a.ids, a_spans, strict=True) if s < e <= t) + "|" +
                  ",".join(str(i) for i, (_, e) in zip(b, b_spans, strict=True) if s < e <= t) for s, t in zip([0, *ends], ends, strict=False)]
        met = sum(s < f and e < t for s, t in a_spans for e, f in b_spans)
        out.append((len(a.ids), len(b), ";".join(groups), [(a_at[e], b_at[e]) for e in ends], met))
    return out


def documents():
    rng = random.Random(6)
    parts = [" ", "  ", "\n", "the quick", "Überraschung", "don't ", "<s>", "<|endoftext|>", "漢字", "😀", "é", "12,5", "\t", "strawberries ", "a▁b"]
    texts = ["".join(rng.choices(parts[:-1] if n % 9 else parts, k=rng.randint(1, 15))) for n in range(150)]
    return [None, "", " ", "the", "the", "▁", "\x00a", " x ", *texts]


def test_matches_whole_texts_aligned_by_hand(spark):
    texts = documents()
    frame = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, n_a int").repartition(3)
    found = {r.doc_id: r for r in align_tokens(frame, A, B).collect()}
    for n, (a, b, groups, links, met) in enumerate(aligned_by_hand(texts)):
        r = found[n]
        assert (r.n_a, r.n_b, r.groups, list(zip(r.link_a, r.link_b, strict=True)), r.n_overlaps) == (a, b, groups, links, met), texts[n]
        assert r.n_groups == len(links)


def test_query_counts_links_over_all_documents(spark, tmp_path):
    texts = documents()
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4).write.parquet(f"{tmp_path}/documents.parquet")
    expected = aligned_by_hand(texts)
    counts = Counter(link for row in expected for link in row[3])
    best = {b: max(n for (_, y), n in counts.items() if y == b) for _, b in counts}
    for r in queries.aligned_tokens(spark, str(tmp_path)).collect():
        a, b, groups, links, _ = expected[r.doc_id]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links) == (a, b, len(links), len(links))
        assert r.n_best == sum(counts[link] == best[link[1]] for link in links) and r.count_sum == sum(counts[link] for link in links)
        assert r.groups_sha256 == (hashlib.sha256(groups.encode()).hexdigest() if links else "")


def test_odd_rows_and_none(spark, odd_docs, no_docs):
    assert align_tokens(odd_docs, A, B).count() == odd_docs.count()
    assert align_tokens(no_docs, A, B).count() == link_counts(align_tokens(no_docs, A, B)).count() == 0

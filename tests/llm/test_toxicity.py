import random
from itertools import product

from pulsegrid.llm.toxicity import WordMarks, drop_toxic, learn_lexicon, score_toxicity, text_features

#: Invented insults, for made-up documents.
INSULTS = ["blorgface", "snarkwit", "gruntbag"]


def made_up(n, seed):
    rng = random.Random(seed)
    for i in range(n):
        words = ["".join(rng.choices("abcdeilmnorst", k=rng.randint(2, 7))) for _ in range(rng.randint(20, 80))]
        toxic = i % 5 == 0
        if toxic:
            for _ in range(3):
                words.insert(rng.randrange(len(words)), "you " + rng.choice(INSULTS))
        yield i, " ".join(words), int(toxic)


def test_held_out_accuracy_and_odd_rows(spark):
    rows = list(made_up(1200, 3))
    odd = [(None, None), (5000, None), (5001, ""), (5002, "clean words " * 20_000), (5003, "You are a SNARKWIT, a gruntb4g"), (0, rows[0][1])]
    docs = spark.createDataFrame([(i, t, "x", 0.0) for i, t, _ in rows] + [(*r, None, None) for r in odd],
                                 "doc_id long, text string, features string, toxicity_score double")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i < 900] + [(None, 1), (5000, None), (7, 9)], "doc_id long, toxic int")
    scored = score_toxicity(docs, labels)
    found = scored.collect()
    truth = {i: y for i, _, y in rows}
    held = [(truth[r.doc_id], r.is_toxic) for r in found if r.doc_id in range(900, 1200)]
    assert sum(y == p for y, p in held) >= 0.97 * len(held)
    assert len(found) == len(rows) + len(odd) and all(0 <= r.toxicity_score <= 1 for r in found)
    said = {r.doc_id: r.is_toxic for r in found}
    assert said[5003] and not any(said[i] for i in (None, 5000, 5001, 5002))
    kept = drop_toxic(docs, labels)
    assert kept.columns == docs.columns and kept.count() == sum(not r.is_toxic for r in found)


def test_no_labels_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert [(r.toxicity_score, r.is_toxic) for r in score_toxicity(docs, none).collect()] == [(0.0, False)]
    assert drop_toxic(docs.limit(0), none).count() == 0


def test_features_of_disguised_and_near_words():
    marks = WordMarks({"snar": 4.0, "snarkwit$": 6.0})
    plain, hidden, far = (text_features(t, marks) for t in ("you snarkwit", "you 5narkw1t", "you are not that bad snarky"))
    assert plain[2] == hidden[2] == 6.0 and far[2] == 4.0
    assert hidden[8] > 0 == plain[8]
    assert plain[4] > far[4] > 0
    assert text_features(None, marks) == text_features(" ", marks) == [0.0] * 10


def test_lexicon_holds_every_telling_word(spark):
    words = ["".join(w) + "zz" for w in product("bcdfghklmn", "aeiou", "rstvw", "aei")]  # made up
    rows = [(" ".join(words[i::7]), 1.0) for i in range(7)] * 3 + [("clean words", 0.0)] * 60
    marks = WordMarks(learn_lexicon(spark.createDataFrame(rows, "text string, toxic double")))
    assert len(words) == 750 and all(marks[w] >> 3 for w in words) and not marks["clean"] >> 3

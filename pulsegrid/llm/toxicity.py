"""Toxicity scores from a learned lexicon, boosted trees and isotonic calibration."""

from __future__ import annotations

import math
import re

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from pulsegrid.llm.common import materialise

#: Labelled documents used for fitting at most, the same ones for the same labels.
MOST_LABELS = 20_000
#: Lexicon entries are whole words, and word beginnings of these lengths.
BEGINNINGS = (4, 5, 6, 7, 8)
LEAST_SCORE = 2.5
LEAST_DOCUMENTS = 3
REMEMBERED_WORDS = 300_000
#: "You" and "your" in English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself du dich dir dein deine deinen ihr euch tu te toi ton ta tes vous votre vos ti tus usted ustedes vosotros".split())
#: Characters written for letters to hide a word.
DISGUISE = str.maketrans("013457@$", "oieastas")
NOT_LETTERS = re.compile(r"[\W\d_]+")
LOUD_MARKS = b"!?*#$%&@"
WINDOW_WORDS = 50


class WordMarks(dict):
    """Word to number: 0 plain, bit 0 second person, bit 1 capitals, bit 2 disguised, higher bits the lexicon score in hundredths."""

    def __init__(self, lexicon: dict[str, float]):
        self.lexicon = lexicon

    def _score(self, letters: str) -> float:
        return max([self.lexicon.get(letters + "$", 0.0), *(self.lexicon.get(letters[:n], 0.0) for n in BEGINNINGS if len(letters) >= n)])

    def __missing__(self, word: str) -> int:
        lower = word.lower()
        letters = NOT_LETTERS.sub("", lower)
        score = self._score(letters)
        shown = NOT_LETTERS.sub("", lower.translate(DISGUISE).rstrip("!?.,;:"))
        disguised = letters not in lower
        if not score and shown != letters and (score := self._score(shown)):
            disguised = True
        mark = (letters in SECOND_PERSON) | (len(letters) > 1 and word.upper() == word) << 1 | disguised << 2 | round(100 * score) << 3
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        self[word] = mark
        return mark


def text_features(text: str | None, marks: WordMarks) -> list[float]:
    """Dense features of one text; an empty one has only zeros."""
    words = (text or "").split()
    if not words:
        return [0.0] * 10
    found = np.fromiter(map(marks.__getitem__, words), np.int64, len(words))
    scores = (found >> 3) / 100
    hits = np.flatnonzero(scores)
    near = densest = 0.0
    if len(hits):
        people = np.flatnonzero(found & 1)
        if len(people):
            place = np.searchsorted(people, hits)
            gaps = np.minimum(np.abs(hits - people[np.minimum(place, len(people) - 1)]), np.abs(hits - people[np.maximum(place - 1, 0)]))
            near = 1 / (1 + float(gaps.min()))
        densest = float((np.searchsorted(hits, hits + WINDOW_WORDS) - np.arange(len(hits))).max())
    raw = text.encode()
    return [float(scores.sum()) / len(words), math.log1p(len(hits)), float(scores.max()), math.log1p(len({words[i].lower() for i in hits})),
            near, densest, float(np.mean(found >> 1 & 1)), (len(raw) - len(raw.translate(None, LOUD_MARKS))) / len(raw),
            float(np.mean(found >> 2 & 1)), math.log1p(len(words))]


def features(text: Column, lexicon: dict[str, float]) -> Column:
    """:func:`text_features` of a column."""
    marks = []

    @F.pandas_udf(ArrayType(DoubleType()))
    def measure(texts: pd.Series) -> pd.Series:
        if not marks:
            marks.append(WordMarks(lexicon))
        return texts.map(lambda t: text_features(t, marks[0]))
    return measure(text)


def learn_lexicon(texts: DataFrame) -> dict[str, float]:
    """Words and word beginnings that toxic texts hold far more often, with the logarithm of how much more.

    ``texts`` has ``text`` and ``toxic`` (0 or 1). A whole word ends with "$".
    """
    total = texts.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count(F.lit(1))).first()
    words = (texts.select("toxic", F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)")))).alias("word"))
             .groupBy("word").agg(F.sum("toxic").alias("bad"), F.count(F.lit(1)).alias("n")))
    entries = F.array(F.concat("word", F.lit("$")), *[F.when(F.length("word") >= n, F.substring("word", 1, n)) for n in BEGINNINGS])
    counts = (words.select(F.explode(F.array_compact(entries)).alias("entry"), "bad", "n")
              .groupBy("entry").agg(F.sum("bad").alias("bad"), F.sum("n").alias("n")))
    score = (F.log((F.col("bad") + 0.5) / F.lit(total[0] + 1.0)) - F.log((F.col("n") - F.col("bad") + 0.5) / F.lit(total[1] - total[0] + 1.0)))
    best = counts.withColumn("score", score).where((F.col("bad") >= LEAST_DOCUMENTS) & (F.col("score") >= LEAST_SCORE))
    found = {r.entry: r.score for r in best.select("entry", "score").collect()}  # MOST_LABELS bounds them
    # The highest score counts, so an entry adds nothing to a shorter beginning that scores as high.
    return {e: s for e, s in found.items() if not any(found.get(e[:n], 0.0) >= s for n in BEGINNINGS if n < len(e))}


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   threshold: float = 0.3, seed: int = 42) -> DataFrame:
    """Add ``toxicity_score`` (0 to 1) and ``is_toxic`` (score at or above the threshold) to ``docs``.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); other values are left out, and
    of several labels of a document the highest counts. At most ``MOST_LABELS``
    labelled documents are used: two fifths teach the lexicon, two fifths the
    trees, one fifth the calibration, so that no part judges its own material. A
    hundredth of the score is the trees' own probability, which orders documents of
    equal calibrated score. Null and empty texts are scored by their features, all
    zero. Without labels every score is 0. Only the text decides a score.
    """
    known = (labels.where("doc_id is not null and toxic in (0, 1)").groupBy(F.col("doc_id").alias("labelled_id")).agg(F.max("toxic").alias("toxic"))
             .orderBy(F.xxhash64(F.lit(seed), "labelled_id"), "labelled_id").limit(MOST_LABELS))
    texts = docs.select(F.col(id_col).alias("labelled_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    # Never more than MOST_LABELS short rows are broadcast.
    texts = materialise(texts.join(F.broadcast(known), "labelled_id").select(
        "text", F.col("toxic").cast("double").alias("toxic"), F.pmod(F.xxhash64(F.lit(seed + 1), "labelled_id"), F.lit(5)).alias("part")), "labelled-texts")
    lexicon = learn_lexicon(texts.where("part < 2"))
    measured = materialise(texts.where("part >= 2").select("toxic", "part", features(F.col("text"), lexicon).alias("features")), "labelled-features")
    measured = measured.select("toxic", "part", array_to_vector("features").alias("features"))
    trained = measured.where("part < 4")
    added = ("toxicity_score", "is_toxic")
    if trained.select("toxic").distinct().count() < 2:
        return docs.withColumns(dict(zip(added, (F.lit(0.0), F.lit(0.0) >= threshold), strict=True)))
    trees = (GBTClassifier(labelCol="toxic", predictionCol="_toxicity_class", maxIter=15, maxDepth=3, stepSize=0.3, seed=seed)
             .setRawPredictionCol("_toxicity_raw").setProbabilityCol("_toxicity_chances").fit(trained))
    chance = vector_to_array("_toxicity_chances")[1]
    held = trees.transform(measured).where("part = 4").select("toxic", chance.alias("chance"))
    if held.select("toxic").distinct().count() < 2:
        held = trees.transform(trained).select("toxic", chance.alias("chance"))
    curve = IsotonicRegression(labelCol="toxic", featuresCol="_toxicity_chance", predictionCol="_toxicity_calibrated").fit(
        held.withColumnRenamed("chance", "_toxicity_chance"))
    trees.setFeaturesCol("_toxicity_features")
    rows = trees.transform(docs.withColumn("_toxicity_features", array_to_vector(features(F.col(text_col), lexicon))))
    rows = curve.transform(rows.withColumn("_toxicity_chance", chance))
    score = F.least(F.lit(1.0), F.greatest(F.lit(0.0), 0.99 * F.col("_toxicity_calibrated") + 0.01 * F.col("_toxicity_chance")))
    return rows.withColumn(added[0], score).withColumn(added[1], F.col(added[0]) >= threshold).select(*[F.col(f"`{c}`") for c in docs.columns if c not in added], *added)


def drop_toxic(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that :func:`score_toxicity` does not find toxic."""
    return score_toxicity(docs, labels, **options).where("not is_toxic").select(*[F.col(f"`{c}`") for c in docs.columns])

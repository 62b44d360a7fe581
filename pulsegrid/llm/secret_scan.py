"""Secrets in texts: plain rules, and a small convolutional network that judges what the rules leave out."""

from __future__ import annotations

import re
from bisect import bisect_left

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsegrid.llm.common import materialise

#: Kind, pattern, the group with the secret itself, and its least length. Letters of a setting's name come in either case.
RULES = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]{24,}"), 0, 24),
)
KINDS = tuple(kind for kind, *_ in RULES)
SETTINGS = ("password", "passwd", "secret", "token", "apikey", "api_key")
#: Other places that are judged: unbroken runs of the characters that secrets are written in.
RUN = re.compile(r"[A-Za-z0-9+/_.=-]{16,}")
ADDED = "learned"
#: Characters that the network sees before a candidate, of it, and behind it.
BEFORE, INSIDE, BEHIND = 24, 40, 8
PARTS = ((0, BEFORE), (BEFORE, BEFORE + INSIDE), (BEFORE + INSIDE, BEFORE + INSIDE + BEHIND))
#: Findings of each label used for training at most, the same ones for the same texts.
MOST_FINDINGS = 4_000
LEAST_FINDINGS = 20
FOUND = "array<struct<kind: string, start: int, end: int, view: string>>"


def candidates(text: str) -> list[tuple[str, int, int, str]]:
    """All findings of the rules, and the runs that none of them touches (kind ""), with their surroundings."""
    def view(start: int, end: int) -> str:
        return (text[max(0, start - BEFORE):start].rjust(BEFORE, "\0") + text[start:min(end, start + INSIDE)].ljust(INSIDE, "\0")
                + text[end:end + BEHIND].ljust(BEHIND, "\0"))

    lower, found = text.lower(), []
    for kind, pattern, group, least in RULES:
        if kind != "assign" or any(s in lower for s in SETTINGS):
            found += [(kind, *m.span(), view(*m.span(group))) for m in pattern.finditer(text) if len(m[group]) >= least]
    found.sort(key=lambda f: f[1])
    starts, reached = [f[1] for f in found], np.maximum.accumulate([0, *(f[2] for f in found)]).tolist()
    runs = [m.span() for m in RUN.finditer(text)]
    return found + [("", a, b, view(a, b)) for a, b in runs if reached[bisect_left(starts, b)] <= a]


def _classes() -> np.ndarray:
    """A class for each ASCII character, so that the network need not learn each letter and digit by itself."""
    sets = ("0123456789", "abcdef", "ghijklmnopqrstuvwxyz", "ABCDEF", "GHIJKLMNOPQRSTUVWXYZ", " \t\r\n", "\"'`", "=:", "+/_.-", "\0", "\x7f")
    return np.array([next((n for n, s in enumerate(sets) if chr(c) in s), len(sets)) for c in range(128)])


class SecretNet:
    """One layer of character filters, the strongest answer of each in each part of the view, and a logistic output."""

    FILTERS, WIDTH = 16, 5

    def __init__(self, seed: int = 42):
        rng = np.random.default_rng(seed)
        self.classes = _classes()
        shape = (self.WIDTH, self.classes.max() + 1, self.FILTERS)
        self.weights = {"letters": np.zeros((self.WIDTH, 128, self.FILTERS)), "classes": rng.normal(0, 0.3, shape), "bias": np.zeros(self.FILTERS),
                        "out": rng.normal(0, 0.1, len(PARTS) * self.FILTERS), "shift": np.zeros(1)}
        self.slope, self.offset, self.threshold = 1.0, 0.0, 0.5

    @staticmethod
    def codes(views: list[str]) -> np.ndarray:
        """Views as ASCII numbers; all other characters share the last one."""
        letters = np.frombuffer("".join(views).encode("utf-32-le"), "<u4").reshape(len(views), -1)
        return np.minimum(letters, 127).astype(np.int64)

    def _answers(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The strongest answer of each filter in each part, and its place."""
        table = self.weights["letters"] + self.weights["classes"][:, self.classes]
        size = codes.shape[1] - self.WIDTH + 1
        answers = sum(table[k][codes[:, k:k + size]] for k in range(self.WIDTH)) + self.weights["bias"]
        places = np.stack([a + answers[:, a:min(b, size)].argmax(axis=1) for a, b in PARTS], axis=1)
        return np.take_along_axis(answers, places, axis=1), places

    def raw(self, codes: np.ndarray) -> np.ndarray:
        return np.maximum(self._answers(codes)[0], 0).reshape(len(codes), -1) @ self.weights["out"] + self.weights["shift"]

    def score(self, views: list[str]) -> np.ndarray:
        """The calibrated chance that each candidate is a secret."""
        parts = [self.raw(self.codes(views[i:i + 2048])) for i in range(0, len(views), 2048)]
        return 1 / (1 + np.exp(-np.clip(self.slope * np.concatenate(parts) + self.offset, -30, 30))) if parts else np.zeros(0)

    def fit(self, codes: np.ndarray, labels: np.ndarray, rounds: int = 15, rate: float = 0.01, seed: int = 42) -> None:
        """Adam on the logistic loss; both labels weigh the same."""
        rng, step = np.random.default_rng(seed), 0
        balance = np.where(labels, 0.5 / max(labels.mean(), 1e-9), 0.5 / max(1 - labels.mean(), 1e-9))
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        spread = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for _ in range(rounds):
            for some in np.array_split(rng.permutation(len(codes)), -(-len(codes) // 64)):
                answers, places = self._answers(codes[some])
                flat = np.maximum(answers, 0).reshape(len(some), -1)
                error = (1 / (1 + np.exp(-np.clip(flat @ self.weights["out"] + self.weights["shift"], -30, 30))) - labels[some]) * balance[some] / len(some)
                back = (error[:, None] * self.weights["out"]).reshape(answers.shape) * (answers > 0)
                letters = np.zeros_like(self.weights["letters"])
                filters = np.broadcast_to(np.arange(self.FILTERS), places.shape)
                for k in range(self.WIDTH):
                    np.add.at(letters[k], (codes[some][np.arange(len(some))[:, None, None], places + k], filters), back)
                classes = np.zeros_like(self.weights["classes"])
                np.add.at(classes, (slice(None), self.classes), letters)
                slopes = {"letters": letters + 1e-3 * self.weights["letters"], "classes": classes, "bias": back.sum(axis=(0, 1)),
                          "out": flat.T @ error, "shift": error.sum(keepdims=True)}
                step += 1
                for name, slope in slopes.items():
                    mean[name] += 0.1 * (slope - mean[name])
                    spread[name] += 0.001 * (slope ** 2 - spread[name])
                    self.weights[name] -= rate * mean[name] / (1 - 0.9 ** step) / (np.sqrt(spread[name] / (1 - 0.999 ** step)) + 1e-8)

    def calibrate(self, codes: np.ndarray, labels: np.ndarray, recall: float) -> None:
        """Fit chances to held-out findings, and set the highest threshold that still finds the wanted share of secrets."""
        raw = self.raw(codes)
        wanted = np.where(labels, (labels.sum() + 1) / (labels.sum() + 2), 1 / ((~labels).sum() + 2))
        self.slope, self.offset = 1.0, 0.0
        for _ in range(500):
            error = 1 / (1 + np.exp(-np.clip(self.slope * raw + self.offset, -30, 30))) - wanted
            self.slope = max(self.slope - 0.05 * float(np.mean(error * raw)), 0.05)
            self.offset -= 0.05 * float(np.mean(error))
        chances = np.sort(1 / (1 + np.exp(-np.clip(self.slope * raw[labels] + self.offset, -30, 30))))
        self.threshold = float(chances[int((1 - recall) * len(chances))])


def train(findings: pd.DataFrame, recall: float = 0.95, seed: int = 42) -> SecretNet | None:
    """A network from labelled findings (``view``, ``secret``), or None if one label has too few.

    Every secret is also shown in the surroundings of a harmless candidate: the network thus learns to
    know secrets that no telling name announces, and these decide the threshold. A fifth is held out for that.
    Some candidates that no rule names are secrets all the same. Two first networks, each fitted to one
    half, look for them in the other half, and what they take for a secret teaches nothing.
    """
    secrets, others = (findings.view[findings.secret == s].tolist() for s in (True, False))
    if min(len(secrets), len(others)) < LEAST_FINDINGS:
        return None
    hidden = [o[:BEFORE] + s[BEFORE:BEFORE + INSIDE] + o[BEFORE + INSIDE:] for s, o in zip(secrets, np.resize(np.array(others, object), len(secrets)), strict=True)]
    codes = SecretNet.codes(secrets + hidden + others)
    labels = np.arange(len(codes)) < 2 * len(secrets)
    number = np.concatenate([np.arange(len(secrets)), np.arange(len(secrets)), np.arange(len(others))])
    doubtful = np.zeros(len(codes), bool)
    for half in (0, 1):
        first, mine = SecretNet(seed), number % 2 == half
        first.fit(codes[mine], labels[mine], seed=seed)
        doubtful[~mine & ~labels] = first.raw(codes[~mine & ~labels]) > 0
    held = number % 5 == 0
    net = SecretNet(seed)
    net.fit(codes[~held & ~doubtful], labels[~held & ~doubtful], seed=seed)
    judged = held & ~doubtful & (np.arange(len(codes)) >= len(secrets))
    net.calibrate(codes[judged], labels[judged], recall)
    return net


def find_candidates(text: Column) -> Column:
    """:func:`candidates` of a column; null counts as empty."""
    @F.pandas_udf(FOUND)
    def find(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [dict(zip(("kind", "start", "end", "view"), c, strict=True)) for c in candidates(t or "")])
    return find(text)


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", recall: float = 0.95) -> DataFrame:
    """The secrets of every document: ``doc_id`` and ``spans``, an array of (start, place of the kind, end, kind).

    Three rules find settings with a value, access keys and long hexadecimal numbers. They label the
    findings that a character network learns from; it then judges every other long run of
    characters by its look and surroundings, and adds those of kind ``learned`` that reach a threshold.
    The threshold is the highest that finds ``recall`` of held-out secrets without their telling names.

    Starts and ends count characters, ends are exclusive, and spans come in order of start, then kind.
    Texts are scanned once; at most ``MOST_FINDINGS`` findings of each label, chosen by hash, teach the
    network, and without enough of them only the rules count. Null texts are empty; repeated rows give equal rows.
    """
    found = materialise(docs.select(F.col(id_col).alias("doc_id"), find_candidates(F.col(text_col)).alias("found")), "secret-candidates")
    labelled = found.select(F.explode("found").alias("f")).select((F.col("f.kind") != "").alias("secret"), "f.view")
    order = Window.partitionBy("secret").orderBy(F.xxhash64("view"), "view")
    net = train(labelled.distinct().withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= MOST_FINDINGS)
                .orderBy("secret", "_place").toPandas(), recall)

    @F.pandas_udf("array<boolean>")
    def judge(views: pd.Series) -> pd.Series:
        sizes = views.map(len)
        passed = net.score([v for row in views for v in row]) >= net.threshold
        return pd.Series(np.split(passed, np.cumsum(sizes)[:-1]), dtype=object)

    def span(f: Column, kind: Column) -> Column:
        return F.struct(f["start"].alias("start"), F.array_position(F.array(*map(F.lit, (*KINDS, ADDED))), kind).alias("place"), f["end"].alias("end"), kind.alias("kind"))

    spans = F.transform(F.filter("found", lambda f: f["kind"] != ""), lambda f: span(f, f["kind"]))
    if net:
        found = found.withColumn("_others", F.filter("found", lambda f: f["kind"] == ""))
        found = found.withColumn("_passed", judge(F.transform("_others", lambda f: f["view"])))
        added = F.filter("_others", lambda f, place: F.get("_passed", place))
        spans = F.concat(spans, F.transform(added, lambda f: span(f, F.lit(ADDED))))
    return found.select("doc_id", F.array_sort(spans).alias("spans"))

"""Toxic passages: maximum-scoring segments of token log-odds.

Log-odds with Dirichlet priors say how much more often toxic documents use a
word or word stem than clean ones. A linear scan finds every passage whose
summed log-odds stand out, and extreme-value statistics turn the best passages
into one calibrated score for texts of any length.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\W\d_]+")
STEMS = (4, 5, 6)
PRIOR = 50.0  # documents' worth of overall usage mixed into each class
TELLING = 2.0  # and their least size: seven times the odds; smaller ones mostly reflect length
DRIFT = -0.1  # score of any other word, so that passages end
FALSE_ALARMS = 0.005  # share of clean documents that may reach a score of 0.5
SHORT = 50  # words that a shorter text counts as, so that having few is no evidence
CALIBRATION = 4  # one in so many learning documents sets the scale instead


def tokens_of(word: str) -> list[str]:
    """A lower-case word and its stems, written with a trailing dash."""
    return [word, *(word[:n] + "-" for n in STEMS if len(word) >= n)]


@dataclass(frozen=True)
class ToxicityModel:
    """Log-odds of the telling tokens, and how chance passages of clean text score.

    The best chance passage among n words scores about log(n) plus a Gumbel
    variable, whose location and scale clean documents gave.
    """

    weights: dict[str, float]
    location: float = -5.0
    scale: float = 1.0

    def passages(self, text: str, known: dict[str, float] | None = None) -> tuple[int, list[tuple[float, int, int]]]:
        """The number of words, and (score, first word, last word) of every maximal passage."""
        known = _WordWeights(self.weights) if known is None else known
        scores = [known[w] for w in WORD.findall(text.lower())]
        return len(scores), maximal_segments(((at, s) for at, s in enumerate(scores) if s), DRIFT)

    def measure(self, text: str, known: dict[str, float] | None = None) -> tuple[float, float, int]:
        """Excess of the best passage over log(n), its score from 0 to 1, significant passages.

        The score is 0.5 where clean text has a passage as strong in
        ``FALSE_ALARMS`` of all documents.
        """
        n, found = self.passages(text, known)
        rest = math.log(max(n, SHORT))
        odds = lambda s: (s - rest - self.location) / self.scale + math.log(FALSE_ALARMS)
        best = max((s for s, _, _ in found), default=0.0)
        chance = math.exp(-min(700.0, max(-700.0, odds(best))))
        return best - rest, 1.0 / (1.0 + chance), sum(odds(s) > 0 for s, _, _ in found)


class _WordWeights(dict):
    """Weight of a word: that of its most telling token. Keeps a bounded number of words."""

    def __init__(self, weights: dict[str, float]):
        super().__init__()
        self.weights = weights

    def __missing__(self, word: str) -> float:
        if len(self) > 500_000:
            self.clear()
        found = (self.weights.get(t, 0.0) for t in tokens_of(word))
        self[word] = weight = max(found, key=abs)
        return weight


def maximal_segments(scores: Iterable[tuple[int, float]], drift: float) -> list[tuple[float, int, int]]:
    """All maximal-scoring segments in one pass: (score, first, last), in order.

    ``scores`` gives the positions that don't score ``drift``. Every prefix sum
    is kept only for open candidates, each of which joins the last earlier one
    that starts lower and ends lower (the linear scan of Ruzzo and Tompa).
    """
    kept: list[tuple[float, float, int, int]] = []  # sum before, sum after, first, last
    total, at = 0.0, 0
    for position, score in scores:
        total += drift * (position - at)
        at, before = position + 1, total
        total += score
        if score <= 0:
            continue
        first, after = position, total
        while True:
            k = len(kept) - 1
            while k >= 0 and kept[k][0] >= before:
                k -= 1
            if k < 0 or kept[k][1] >= after:
                kept.append((before, after, first, position))
                break
            before, first = kept[k][0], kept[k][2]
            del kept[k:]
    return [(after - before, first, last) for before, after, first, last in kept]


def beyond_chance(tests: int) -> float:
    """The likelihood ratio that luck is expected to exceed about once in so many tests (chi-square, one degree)."""
    n = math.log(max(tests, 3))
    return 2 * n - math.log(math.pi * n)


def fit(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Learn log-odds from rows with a text and a label of 0 or 1; other rows don't count.

    Counts cover all rows and are summed per task before they are shuffled. Every
    token counts whose use differs between the classes by more than chance can
    explain: of all tokens tested, about one is expected to pass by luck.
    Without both classes the model knows no token.
    """

    def usage(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            counts = defaultdict(lambda: [0, 0])
            for text, label in zip(part["text"], part["label"]):
                counts[""][label] += 1
                for token in {t for w in set(WORD.findall(text.lower())) for t in tokens_of(w)}:
                    counts[token][label] += 1
            yield pd.DataFrame(
                ((t, clean, toxic) for t, (clean, toxic) in counts.items()), columns=["token", "clean", "toxic"]
            )

    rows = labelled.select(F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("label"))
    rows = rows.filter("text is not null and label in (0, 1)")
    part = F.pmod(F.xxhash64("text"), F.lit(CALIBRATION))
    counts = (
        rows.filter(part != 0)
        .mapInPandas(usage, "token string, clean long, toxic long")
        .groupBy("token")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .checkpoint()
    )
    sizes = counts.filter("token = ''").first()
    if not sizes or not sizes["clean"] or not sizes["toxic"]:
        return ToxicityModel({})
    n0, n1 = sizes["clean"], sizes["toxic"]
    prior = PRIOR * (F.col("clean") + F.col("toxic")) / (n0 + n1)
    odds = lambda used, n: F.log((F.col(used) + prior) / (n + PRIOR + 1 - F.col(used) - prior))
    # Likelihood ratio of a token's counts, from them alone: the prior shrinks with its share, not with its evidence.
    used = (F.col("clean") + F.col("toxic")).cast("double")
    cells = [(F.col(c), used * n / (n0 + n1)) for c, n in (("clean", n0), ("toxic", n1))]
    cells += [(n - F.col(c), (n0 + n1 - used) * n / (n0 + n1)) for c, n in (("clean", n0), ("toxic", n1))]
    evidence = 2 * sum(F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0) for seen, expected in cells)
    scored = (
        counts.filter("token != ''")
        .withColumn("weight", odds("toxic", n1) - odds("clean", n0))
        .filter((evidence >= beyond_chance(counts.count())) & (F.abs("weight") >= TELLING))
        .select("token", "weight")
        .collect()
    )
    model = ToxicityModel({r["token"]: r["weight"] for r in scored})
    clean = score_documents(rows.filter((part == 0) & (F.col("label") == 0)), model, "label")
    middle, high = clean.agg(F.percentile_approx("excess", [0.5, 0.9], 1000).alias("q")).first()["q"] or (None, None)
    if middle is None:
        return model
    # A Gumbel variable lies below location + 0.367 and + 2.25 scales in half and 0.9 of all cases.
    scale = max(0.3, (high - middle) / (2.25 - 0.367))
    return ToxicityModel(model.weights, middle - 0.367 * scale, scale)


def score_documents(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``excess``, ``score`` and ``n_passages`` of every row's whole text.

    NULL and empty texts hold no passage and score near 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scores(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = shared.value
        known = _WordWeights(model.weights)
        for part in parts:
            found = [model.measure(t or "", known) for t in part.pop("text")]
            names = ("excess", "score", "n_passages")
            yield part.assign(**{name: [f[k] for f in found] for k, name in enumerate(names)})

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInPandas(scores, f"id {kind}, excess double, score double, n_passages int").withColumnRenamed("id", id_col)

"""Quality scores of texts, learned from which of two texts is the better one."""

from __future__ import annotations

import math
import string
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled documents that the score is fitted on, at most, and preference pairs drawn for each of them.
SAMPLE_DOCUMENTS = 20_000
PAIRS_PER_DOCUMENT = 10
RIDGE = 1e-3
SIGNS = str.maketrans("", "", string.punctuation)
FEATURES = ("length", "word length", "signs", "digits", "capitals", "distinct words", "most frequent word", "compression", "bare words",
            "repeated lines")


def text_features(text: str | None) -> list[float]:
    """What ``FEATURES`` names, of a whole text, each between 0 and about 1. Null and empty texts have zeros only."""
    words = (text or "").split()
    if not words:
        return [0.0] * len(FEATURES)
    counts = Counter(words)
    joined = " ".join(words)
    letters = joined.translate(SIGNS)
    encoded = joined.encode("utf-8", "replace")
    lines = [line for line in text.split("\n") if line.strip()]
    n = len(words)
    return [
        min(math.log10(n) / 5, 1.0),
        min((len(joined) + 1) / n / 20, 2.0),
        1 - len(letters) / len(joined),
        sum(map(letters.count, string.digits)) / len(joined),
        sum(map(str.isupper, words)) / n,
        len(counts) / n,
        (counts.most_common(1)[0][1] - 1) / n,
        min(len(zlib.compress(encoded, 1)) / len(encoded), 1.0),
        sum(map(str.isalpha, words)) / n,
        1 - len(set(lines)) / len(lines),
    ]


def labelled_sample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``text`` and ``quality`` of ``SAMPLE_DOCUMENTS`` labelled documents at most, drawn by a hash of ``doc_id``."""
    known = labels.where("quality IN (0, 1)").select("doc_id", F.col("quality").cast("int").alias("quality"))
    drawn = known.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(SAMPLE_DOCUMENTS)
    return docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", "quality")


def fit_preferences(good: np.ndarray, bad: np.ndarray, seed: int = 42) -> np.ndarray:
    """Weights under which the better text of a pair gets the higher sum of weighted features.

    In the Bradley-Terry model, a text with score s is preferred to one with score t with probability
    1 / (1 + exp(t - s)). The logistic loss of pairs drawn at random is minimised over their feature differences by
    Newton's method. Every text takes part in ``PAIRS_PER_DOCUMENT`` pairs or more.
    """
    draw = np.random.default_rng(seed)
    n = PAIRS_PER_DOCUMENT * max(len(good), len(bad))
    difference = good[draw.permutation(np.arange(n) % len(good))] - bad[draw.permutation(np.arange(n) % len(bad))]
    weights = np.zeros(good.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(np.clip(difference @ weights, -30, 30)))  # that the worse text is preferred
        gradient = RIDGE * weights - difference.T @ p / n
        curvature = (difference * (p * (1 - p))[:, None]).T @ difference / n + RIDGE * np.eye(len(weights))
        step = np.linalg.solve(curvature, gradient)
        weights -= step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-8:
            break
    return weights


def best_quantile(good: np.ndarray, bad: np.ndarray) -> float:
    """The score above which a text counts as good.

    All quantiles of the labelled scores are tried. The one stays that gives both kinds of text the best mean share of
    right decisions, and the threshold lies halfway to the next lower score.
    """
    scores = np.unique(np.concatenate([good, bad]))
    kept_good = 1 - np.searchsorted(np.sort(good), scores) / len(good)
    dropped_bad = np.searchsorted(np.sort(bad), scores) / len(bad)
    i = int(np.argmax(kept_good + dropped_bad))
    return float((scores[max(i - 1, 0)] + scores[i]) / 2)


def quality_scores(docs: DataFrame, labelled: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on) to ``docs``, from its ``text`` alone.

    ``labelled`` is a sample as ``labelled_sample`` draws it. The score grows with the preference score, and equals
    ``threshold`` at the quantile that parts good from bad labelled texts best. Null and empty texts are scored like
    any others, as texts without features. Without labels of both kinds every score is 0.5.
    """
    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([text_features(t) for t in texts])

    rows = labelled.select(features("text").alias("features"), "quality").toPandas()
    quality = rows["quality"].to_numpy()
    if len(np.unique(quality)) < 2:
        scored = docs.withColumn("_score", F.lit(0.5))
    else:
        known = np.stack(rows["features"].to_numpy())
        spread = known.std(axis=0) + 1e-3
        good, bad = known[quality == 1] / spread, known[quality == 0] / spread
        weights = fit_preferences(good, bad)
        cut = best_quantile(good @ weights, bad @ weights) - math.log(threshold / (1 - threshold))
        weights = weights / spread

        @F.pandas_udf("double")
        def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for texts in batches:
                preference = np.array([text_features(t) for t in texts]).reshape(-1, len(FEATURES)) @ weights
                yield pd.Series(1 / (1 + np.exp(np.clip(cut - preference, -500, 500))))

        scored = docs.withColumn("_score", score.asNondeterministic()("text"))
    return scored.select(*docs.columns, F.col("_score").alias("score"), (F.col("_score") >= threshold).cast("int").alias("predicted"))

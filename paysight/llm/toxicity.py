"""Toxicity scores from a weighted lexicon, robust against disguised spelling."""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysight.llm.common import keep

#: Labelled documents that the lexicon and the score are fitted on, at most.
SAMPLE_DOCUMENTS = 20_000
LEXICON_SIZE = 2_000
#: A term must occur in this many toxic documents of the sample, and this many times as often as elsewhere.
LEAST_DOCUMENTS = 5
LEAST_RATIO = 15.0
#: Lengths of the word beginnings that can be terms.
STEM_LETTERS = (4, 12)
#: Letters of other scripts, digits and signs that are written in place of Latin letters.
LOOKALIKES = {
    "а": "a", "в": "b", "е": "e", "ё": "e", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c", "т": "t",
    "у": "y", "х": "x", "і": "i", "ѕ": "s", "ј": "j", "ԁ": "d", "α": "a", "β": "b", "ε": "e", "ι": "i", "κ": "k",
    "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x", "ı": "i", "ɡ": "g",
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s",
}


class Folding(dict):
    """Maps a code point to the Latin letter that it looks like, other letters to themselves and the rest to a space.

    ``l`` becomes ``i``, since ``1`` stands for both. The lexicon is folded the same way.
    """

    def __missing__(self, code: int) -> str:
        c = chr(code).lower()
        if c not in LOOKALIKES:
            c = unicodedata.normalize("NFKD", c)[:1]
        c = LOOKALIKES.get(c, c)
        folded = "" if unicodedata.combining(c) or unicodedata.category(c) == "Cf" else c if c.isalpha() else " "
        self[code] = folded = "i" if folded == "l" else folded
        return folded


FOLDING = Folding()


def folded_words(text: str | None) -> list[str]:
    return (text or "").lower().translate(FOLDING).split()


def _word_counts(labelled: DataFrame) -> DataFrame:
    """Per folded word: its uses in toxic (``bad``) and other texts (``good``), and the toxic texts that have it."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uses, documents = (Counter(), Counter()), Counter()
        for batch in batches:
            for text, toxic in zip(*map(pa.Array.to_pylist, batch.columns)):
                words = folded_words(text)
                uses[toxic].update(words)
                if toxic:
                    documents.update(set(words))
        words = list(uses[0] | uses[1])
        numbers = ([counter[w] for w in words] for counter in (uses[1], uses[0], documents))
        yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), *(pa.array(n, pa.int64()) for n in numbers)],
                                         names=["word", "bad", "good", "documents"])

    counted = labelled.select("text", "toxic").mapInArrow(count, "word string, bad long, good long, documents long")
    return counted.groupBy("word").agg(*(F.sum(c).alias(c) for c in ("bad", "good", "documents")))


def learn_lexicon(labelled: DataFrame) -> dict[str, float]:
    """Weights of toxic terms, and of phrases in which such a term is harmless.

    ``labelled`` has ``text`` and ``toxic`` (0 or 1). A term is a whole word, which ends in a space, or the beginning
    of words. Its weight is the logarithm of how much more often toxic texts use it. Of terms that begin alike, the
    one that says most stays.

    A pair of neighbouring words is an exception if it holds a term but is no more common in toxic texts than in
    others. It takes the term's weight back.
    """
    counts = keep(_word_counts(labelled), "toxicity")
    bad, good = counts.agg(F.coalesce(F.sum("bad"), F.lit(0)), F.coalesce(F.sum("good"), F.lit(0))).first()
    if not bad or not good:
        return {}
    lengths = F.sequence(F.lit(STEM_LETTERS[0]), F.least(F.length("word"), F.lit(STEM_LETTERS[1])))
    stems = F.when(F.length("word") >= STEM_LETTERS[0], F.transform(lengths, lambda n: F.substring("word", F.lit(1), n)))
    terms = F.concat(F.array(F.concat("word", F.lit(" "))), F.coalesce(stems, F.array().cast("array<string>")))
    found = counts.select(F.explode(terms).alias("term"), "bad", "good", "documents").groupBy("term").agg(
        *(F.sum(c).alias(c) for c in ("bad", "good", "documents")))
    ratio = ((F.col("bad") + 0.5) / bad) / ((F.col("good") + 0.5) / good)
    found = found.where((F.col("documents") >= LEAST_DOCUMENTS) & (ratio >= LEAST_RATIO)).withColumn("weight", F.log(ratio))
    best = found.orderBy(F.desc(F.col("bad") * F.col("weight")), F.desc(F.length("term")), "term").limit(10 * LEXICON_SIZE)
    lexicon: dict[str, float] = {}
    begun: set[str] = set()
    for row in best.collect():
        term = row["term"]
        beginnings = [term[:n] for n in range(1, len(term) + 1)]
        if len(lexicon) < LEXICON_SIZE and term not in begun and not any(b in lexicon for b in beginnings):
            lexicon[term] = row["weight"]
            begun.update(beginnings)
    return lexicon | _exceptions(labelled, lexicon, bad / good)


def _exceptions(labelled: DataFrame, lexicon: dict[str, float], odds: float) -> dict[str, float]:
    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = build_matcher(lexicon)
        for batch in batches:
            counts: Counter[tuple[str, int]] = Counter()
            for text, toxic in zip(*map(pa.Array.to_pylist, batch.columns)):
                words = folded_words(text)
                if term_weight(words, matcher):
                    counts.update((f"{a} {b}", toxic) for a, b in zip(words, words[1:]) if term_weight([a, b], matcher))
            rows = [{"pair": p, "bad": n * t, "good": n * (1 - t)} for (p, t), n in counts.items()]
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("pair", pa.string()), ("bad", pa.int64()), ("good", pa.int64())]))

    found = labelled.select("text", "toxic").mapInArrow(pairs, "pair string, bad long, good long").groupBy("pair").agg(
        F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    harmless = found.where((F.col("good") >= LEAST_DOCUMENTS) & (F.col("bad") <= F.col("good") * odds))
    matcher = build_matcher(lexicon)
    top = harmless.orderBy(F.desc("good"), "pair").limit(LEXICON_SIZE).collect()
    return {r["pair"] + " ": -term_weight(r["pair"].split(), matcher) for r in top}


def build_matcher(lexicon: dict[str, float]) -> ahocorasick.Automaton:
    """An Aho-Corasick automaton that finds every term at the beginning of a word."""
    matcher = ahocorasick.Automaton()
    for term, weight in lexicon.items():
        matcher.add_word(" " + term, weight)
    if lexicon:
        matcher.make_automaton()
    return matcher


def term_weight(words: list[str], matcher: ahocorasick.Automaton) -> float:
    if not words or not len(matcher):
        return 0.0
    return max(sum(weight for _, weight in matcher.iter(f" {' '.join(words)} ")), 0.0)


def density(text: str | None, matcher: ahocorasick.Automaton) -> float:
    """Weight of the lexicon's terms in a text, against the square root of its length in words."""
    words = folded_words(text)
    return term_weight(words, matcher) / math.sqrt(len(words) + 10)


def fit_score(densities: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a ridge-penalised logistic curve over ``densities``, by Newton's method."""
    x = np.column_stack([densities, np.ones(len(densities))])
    penalty = np.diag([1e-2, 1e-6])
    b = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ b, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (toxic - p) - penalty @ b)
        b += step
        if np.abs(step).max() < 1e-8:
            break
    return float(b[0]), float(b[1])


def labelled_sample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``text`` and ``toxic`` of ``SAMPLE_DOCUMENTS`` labelled documents at most, drawn by a hash of ``doc_id``."""
    drawn = labels.where("toxic IN (0, 1)").select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(SAMPLE_DOCUMENTS)
    return docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", F.col("toxic").cast("int").alias("toxic"))


def toxicity_scores(docs: DataFrame, labelled: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on) to ``docs``, from its ``text`` alone.

    ``labelled`` is a sample as ``labelled_sample`` draws it; lexicon and score are fitted on all of it. Disguised
    spellings such as ``1d10t`` count like plain ones. Null and empty texts get the score of a text in which
    nothing was found. Without labels of both kinds every score is 0.
    """
    labelled = keep(labelled, "toxicity")
    lexicon = learn_lexicon(labelled)

    @F.pandas_udf("double")
    def densities(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        matcher = build_matcher(lexicon)
        for texts in batches:
            yield pd.Series([density(t, matcher) for t in texts], dtype="float64")

    if lexicon:
        rows = labelled.select(densities("text").alias("density"), "toxic").toPandas()
        slope, intercept = fit_score(rows["density"].to_numpy(), rows["toxic"].to_numpy())
        score = 1 / (1 + F.exp(-(slope * densities("text") + intercept)))
    else:
        score = F.lit(0.0)
    scored = docs.withColumn("_score", score)
    return scored.select(*docs.columns, F.col("_score").alias("score"), (F.col("_score") >= threshold).cast("int").alias("predicted"))

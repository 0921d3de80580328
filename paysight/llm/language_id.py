"""Language identification by cross-parsing against labelled text of each language."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LETTERS = re.compile(r"[^\W\d_]+")
UNKNOWN = "und"
#: Labelled documents drawn per language, characters read of each, and characters that an automaton covers.
SAMPLE_DOCUMENTS = 200
DOCUMENT_CHARACTERS = 2_000
SAMPLE_CHARACTERS = 40_000
CACHED_WORDS = 300_000
LANE_BITS = 40


def suffix_automaton(text: str) -> list[dict[str, int]]:
    """Transitions of the smallest automaton that accepts every substring of ``text``; state 0 is the start."""
    follow: list[dict[str, int]] = [{}]
    length, link = [0], [-1]
    last = 0
    for c in text:
        state = len(follow)
        follow.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in follow[p]:
            follow[p][c] = state
            p = link[p]
        if p >= 0:
            q = follow[p][c]
            if length[p] + 1 == length[q]:
                link[state] = q
            else:
                copy = len(follow)
                follow.append(dict(follow[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p >= 0 and follow[p].get(c) == q:
                    follow[p][c] = copy
                    p = link[p]
                link[q] = link[state] = copy
        last = state
    return follow


def phrases(word: str, follow: list[dict[str, int]]) -> int:
    """Number of longest matches that ``word`` falls into. A letter that the automaton lacks is one by itself."""
    count, state = 0, 0
    for c in word:
        after = follow[state].get(c)
        if after is None or state == 0:
            count += 1
            after = follow[0].get(c, 0)
        state = after
    return count


class WordPhrases(dict):
    """Phrase counts of each word in all languages, packed into one integer so that they can be summed at once."""

    def __init__(self, automata: list[list[dict[str, int]]]):
        super().__init__()
        self.automata = automata

    def __missing__(self, word: str) -> int:
        packed = sum(phrases(" " + word, a) << (LANE_BITS * i) for i, a in enumerate(self.automata))
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = packed
        return packed


def identify(text: str | None, languages: list[tuple[str, float]], cache: WordPhrases) -> tuple[str, float]:
    """The language whose text explains ``text`` in the fewest bits, and its probability among all languages.

    A phrase costs the bits that point to its place in the labelled text (``languages`` has them per phrase), so
    languages with more text have no advantage.
    """
    words = LETTERS.findall((text or "").lower())
    # Signs like "½" count as parts of words, but a text of them has no letter.
    if not any(map(str.isalpha, words)) and not any(map(str.isalpha, "".join(words))) or not languages:
        return UNKNOWN, 0.0
    packed = sum(map(cache.__getitem__, words))
    bits = [(packed >> (LANE_BITS * i) & ((1 << LANE_BITS) - 1)) * per_phrase for i, (_, per_phrase) in enumerate(languages)]
    best = min(range(len(bits)), key=bits.__getitem__)
    return languages[best][0], 1 / sum(2.0 ** max(bits[best] - b, -1000.0) for b in bits)


def labelled_text(labelled: DataFrame) -> dict[str, str]:
    """Text of each non-null ``lang``: the beginnings of ``SAMPLE_DOCUMENTS`` documents drawn by hash.

    Beginnings without letters are left out and equal ones count once. They are joined in the order of the draw and cut
    at ``SAMPLE_CHARACTERS``, so an automaton covers about 20 documents if they are long, and more if they are short.

    Equal texts hash alike, so the draw does not depend on how rows are stored. Every task passes on its own first
    hashes only, and what is collected is bounded by the number of languages.
    """
    known = labelled.where("lang IS NOT NULL").select("lang", F.substring("text", 1, DOCUMENT_CHARACTERS).alias("text"))
    known = known.where(F.col("text").rlike(r"\p{L}")).withColumn("hash", F.xxhash64("text"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("hash")).alias("place")
    drawn = known.select("lang", "hash").distinct().select("lang", "hash", place).where(F.col("place") <= SAMPLE_DOCUMENTS)
    rows = known.join(F.broadcast(drawn), ["lang", "hash"]).groupBy("lang", "place").agg(F.min("text").alias("text")).collect()
    words: dict[str, list[str]] = {}
    for row in sorted(rows, key=lambda r: (r["lang"], r["place"])):
        words.setdefault(row["lang"], []).extend(LETTERS.findall(row["text"].lower()))
    return {lang: (" " + " ".join(w))[:SAMPLE_CHARACTERS] for lang, w in words.items() if w}


def predicted_languages(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to ``docs``, from its ``text`` alone.

    ``labelled`` has ``text`` and ``lang``. Each word of a text, with the space before it, is cut into the longest
    pieces that occur in a language's labelled text; the language with the cheapest pieces wins. A text without
    letters, or null, is ``und`` with score 0, as is every text if nothing is labelled.
    """
    samples = labelled_text(labelled)
    languages = [(lang, math.log2(len(samples[lang]) + 1)) for lang in sorted(samples)]
    model = docs.sparkSession.sparkContext.broadcast([suffix_automaton(samples[lang]) for lang, _ in languages])

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        cache = WordPhrases(model.value)
        for texts in batches:
            yield pd.DataFrame([identify(t, languages, cache) for t in texts], columns=["lang", "score"])

    # Declared as not deterministic, so that a filter on the result doesn't run the prediction a second time.
    predicted = docs.withColumn("_predicted", predict.asNondeterministic()("text"))
    return predicted.select(*docs.columns, F.col("_predicted.lang").alias("lang_pred"), F.col("_predicted.score").alias("score"))

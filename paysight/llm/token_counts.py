"""Exact token counts of a SentencePiece BPE model, without encoding most of the text."""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = " "
SPACE_PIECE = "▁"
#: Entries of the table that every task gets, and of what one partition proposes for it.
TABLE_SIZE = 65536
PROPOSED = 4096
#: Entries that a counter or a worker's cache holds before it is thinned out or started again.
HELD = 1 << 18
LONGEST_CACHED = 64


class PieceLengths(dict):
    """Tokens of each word that follows a space (``spaced``) or a line break; misses are encoded and kept."""

    def __init__(self, model: sentencepiece.SentencePieceProcessor, known: dict[str, int], spaced: bool):
        super().__init__(known)
        self.model, self.known, self.spaced = model, known, spaced

    def __missing__(self, word: str) -> int:
        # The model puts a space before every input. After a line break there is none, so those two are taken off.
        n = len(self.model.encode(word)) if self.spaced else len(self.model.encode("\n" + word)) - 2
        if len(word) <= LONGEST_CACHED:
            if len(self) >= HELD + len(self.known):
                self.clear()
                self.update(self.known)
            self[word] = n
        return n


def _check_splittable(model: sentencepiece.SentencePieceProcessor) -> None:
    """Words can be counted one by one if no piece spans a line break or goes on after a space."""
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if "\n" in piece or SPACE in piece or SPACE_PIECE in piece.lstrip(SPACE_PIECE) or (
                piece.startswith(2 * SPACE_PIECE) and piece.strip(SPACE_PIECE)):
            raise ValueError(f"piece {piece!r} joins words, so this model's tokens can't be counted word by word")


def text_tokens(text: str, spaced: PieceLengths, bare: PieceLengths) -> int:
    """Tokens of a whole text. A line break is a token of its own and parts the text."""
    if not text:
        return 0
    lines = text.replace(SPACE_PIECE, SPACE).split("\n")
    total = len(lines) - 1
    for i, line in enumerate(lines):
        words = line.split(SPACE)
        if i:
            first = words.pop(0)
            if first:
                total += bare[first]
        if "" in words:
            total += _with_runs(words, spaced)
        else:
            total += sum(map(spaced.__getitem__, words))
    return total


def _with_runs(words: list[str], spaced: PieceLengths) -> int:
    """Tokens where several spaces in a row, seen as empty words, belong to the word behind them."""
    total, run = 0, ""
    for word in words:
        if word:
            total += spaced[run + word]
            run = ""
        else:
            run += SPACE
    # At the end of a line, n spaces stand without a word; the model itself adds one of them.
    return total + (space_tokens(run, spaced) if run else 0)


def space_tokens(run: str, spaced: PieceLengths) -> int:
    if run not in spaced:
        spaced[run] = len(spaced.model.encode("\n" + run)) - 2
    return spaced[run]


def frequent_words(texts: DataFrame) -> list[str]:
    """The most frequent words of the one text column, ``TABLE_SIZE`` at most.

    Every partition counts its own words and proposes the most frequent ones, so words themselves are not shuffled.
    Counters that grow too large drop their rarest half; that can cost speed later on, never a right count.
    """
    def propose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                counts.update((text or "").split())
                if len(counts) > 2 * HELD:
                    counts = Counter(dict(counts.most_common(HELD)))
        top = heapq.nlargest(PROPOSED, counts.items(), key=lambda x: (x[1], x[0]))
        yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in top], pa.string()), pa.array([n for _, n in top], pa.int64())],
                                         names=["word", "n"])

    proposed = texts.mapInArrow(propose, "word string, n long").where(F.length("word") <= LONGEST_CACHED)
    top = proposed.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(TABLE_SIZE)
    return [r["word"] for r in top.collect()]


def token_counts(docs: DataFrame, model_file: str, limit: int = 4096) -> DataFrame:
    """Count the tokens of each text as the model's own library does.

    ``docs`` needs ``doc_id`` and ``text``. ``model_file`` is a SentencePiece BPE model on the driver; tasks get its
    bytes. Returns ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).
    Null counts as empty, which has no tokens. Repeated rows come back repeated.

    Lookups have two tiers: a broadcast table with the token counts of frequent words, then a cache in each Python
    worker that encodes a word when it first meets it. Both are bounded, whatever the corpus holds.
    """
    spark = docs.sparkSession
    with open(model_file, "rb") as file:
        proto = file.read()
    model = sentencepiece.SentencePieceProcessor(model_proto=proto)
    _check_splittable(model)
    words = frequent_words(docs.select("text"))
    table = spark.sparkContext.broadcast((proto, dict(zip(words, map(len, model.encode(words))))))

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        spaced, bare = _worker_caches(table)
        for texts in batches:
            yield pd.Series([text_tokens(t or "", spaced, bare) for t in texts], dtype="int64")

    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), count("text").alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


_CACHES: dict[int, tuple[PieceLengths, PieceLengths]] = {}


def _worker_caches(table: Broadcast) -> tuple[PieceLengths, PieceLengths]:
    """The caches of this Python worker, which outlive a task."""
    proto, known = table.value
    key = hash(proto) ^ len(known)
    if key not in _CACHES:
        _CACHES.clear()
        model = sentencepiece.SentencePieceProcessor(model_proto=proto)
        _CACHES[key] = PieceLengths(model, known, True), PieceLengths(model, {}, False)
    return _CACHES[key]

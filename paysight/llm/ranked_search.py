"""The highest-scoring documents for each item of a set of texts, by the terms they share."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysight.llm.common import keep

#: Turns A-Z into lower case and every other ASCII character that is no letter or digit into a space.
TERM_BYTES = bytes(ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(128)) + bytes(range(128, 256))
#: Text of the items that are searched for in one pass over the documents, in bytes.
ITEM_BYTES = 4 << 20
#: Documents of a block, on average, and dimensions in which their similarity is judged.
BLOCK_DOCUMENTS = 64
SKETCH_DIMENSIONS = 16
#: Items that a shard is searched for at once, and numbers that the summaries of one posting list may have. Longer lists are read whole.
ITEMS_AT_ONCE = 256
SUMMARY_CELLS = 1 << 24
#: One document in so many gives the first estimate of the score that is needed.
FLOOR_SHARE = 16


def text_terms(text: str | None) -> list[bytes]:
    """All terms of a text, repeats included, in UTF-8."""
    return (text or "").encode().translate(TERM_BYTES).split()


def term_weight(documents: int, holding: int) -> int:
    """Weight of a term that ``holding`` of all ``documents`` have."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def _spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places start, start + 1, ... of every run, one run after the other."""
    ends = np.cumsum(sizes)
    places = np.repeat((starts - ends + sizes).astype(np.int32), sizes)
    places += np.arange(len(places), dtype=np.int32)
    return places


class Shard:
    """An inverted index of some documents, whose posting lists are parted into blocks of similar documents.

    Every document is a vector of its terms' contributions to a score. A block's summary has the largest contribution
    of each term in any of its documents. So the summary's score for an item is never below that of a document in it, and blocks
    whose summary scores too little can be skipped without a loss.
    """

    def __init__(self, doc_ids: np.ndarray, sizes: np.ndarray, terms: np.ndarray, impacts: np.ndarray, n_terms: int):
        self.doc_ids, self.sizes, self.terms, self.impacts = doc_ids, sizes, terms.astype(np.int32), impacts
        self.starts = np.cumsum(sizes) - sizes
        order = np.argsort(terms, kind="stable")
        self.postings, self.posted = np.repeat(np.arange(len(sizes)), sizes)[order], impacts[order]
        self.list_ends = np.searchsorted(terms[order], np.arange(n_terms + 1))
        self.column = np.full(n_terms, -1, dtype=np.int32)
        signs = np.random.default_rng(7).choice(np.array([-1, 1], dtype=np.float32), (SKETCH_DIMENSIONS, n_terms))
        sketch = np.stack([np.add.reduceat(s[terms] * impacts.astype(np.float32), self.starts) for s in signs], axis=1)
        self.sketch = sketch / (np.linalg.norm(sketch, axis=1, keepdims=True) + 1e-9)

    def cluster(self, docs: np.ndarray) -> np.ndarray:
        """The block of each document of a posting list.

        Documents drawn evenly from the list stand for the blocks, and every other one joins the most similar of them.
        """
        count = -(-len(docs) // BLOCK_DOCUMENTS)
        centres = self.sketch[docs[np.arange(count) * len(docs) // count]]
        return np.argmax(self.sketch[docs] @ centres.T, axis=1)

    def bounds(self, docs: np.ndarray, block: np.ndarray, items: list[np.ndarray]) -> np.ndarray:
        """What the summary of each block scores for each of ``items``, as rows. Only the terms of these items are summarised."""
        near, columns = np.unique(np.concatenate(items), return_inverse=True)
        count = int(block.max()) + 1
        if count * len(near) > SUMMARY_CELLS:
            return np.full((len(items), count), np.iinfo(np.int64).max)
        self.column[near] = np.arange(len(near))
        places = _spread(self.starts[docs], self.sizes[docs])
        column = self.column[self.terms[places]]
        held = np.flatnonzero(column >= 0)
        self.column[near] = -1
        summary = np.zeros(len(near) * count, dtype=np.int64)
        np.maximum.at(summary, column[held] * count + np.repeat(block.astype(np.int32), self.sizes[docs])[held], self.impacts[places[held]])
        ends = np.cumsum([len(i) for i in items])
        return np.add.reduceat(summary.reshape(len(near), count)[columns], ends - [len(i) for i in items], axis=0)

    def search(self, items: list[np.ndarray], most: int, floors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids and scores of the ``most`` best documents for each item, given by its terms; those below its floor may be missing.

        Posting lists are added up one after the other, without the blocks that can't reach an item's floor. A document that
        reaches it is in no such block of any list, so its score is complete.
        """
        scores = np.zeros((len(items), len(self.sizes)), dtype=np.int64)
        item_of = np.repeat(np.arange(len(items)), [len(i) for i in items])
        wanted = np.concatenate([*items, np.array([], dtype=np.int64)])
        order = np.argsort(wanted, kind="stable")
        terms, first = np.unique(wanted[order], return_index=True)
        for term, holding in zip(terms, np.split(item_of[order], first[1:])):
            part = slice(self.list_ends[term], self.list_ends[term + 1])
            docs, posted = self.postings[part], self.posted[part]
            if len(docs) > BLOCK_DOCUMENTS:
                block = self.cluster(docs)
                reached = self.bounds(docs, block, [items[i] for i in holding]) >= floors[holding, None]
                posted = reached[:, block] * posted
            scores[holding[:, None], docs] += posted
        found = []
        for row, floor in zip(scores, floors):
            docs = np.flatnonzero(row >= floor)
            best = docs[np.lexsort((self.doc_ids[docs], -row[docs]))[:most]]
            found.append((self.doc_ids[best], row[best]))
        return found


def document_vectors(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id``, the number of terms ``n``, and the terms of the vocabulary in it as numbers (``terms``) with their uses (``uses``)."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    schema = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("terms", pa.list_(pa.int32())), ("uses", pa.list_(pa.int32()))])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value.get
        for batch in batches:
            sizes, terms, uses = [], [], []
            for text in batch.column("text").to_pylist():
                found = text_terms(text)
                counts = Counter(map(number, found))
                counts.pop(None, None)
                sizes.append(len(found))
                terms.append(list(counts))
                uses.append(list(counts.values()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, f.type) for c, f in zip((sizes, terms, uses), list(schema)[1:]))], schema=schema)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(count, "doc_id long, n long, terms array<int>, uses array<int>")


def _search_vectors(vectors: DataFrame, items: list[np.ndarray], weights: np.ndarray, documents: int, total: int, most: int, floors: np.ndarray) -> DataFrame:
    """The best documents of every shard: ``item`` (place in ``items``), ``doc_id`` and ``score``."""
    shared = vectors.sparkSession.sparkContext.broadcast((items, weights, floors))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, weights, floors = shared.value
        for batch in batches:
            if not batch.num_rows:
                continue
            doc_ids, n = (batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("doc_id", "n"))
            sizes = batch.column("terms").value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
            terms, uses = (batch.column(c).flatten().to_numpy(zero_copy_only=False).astype(np.int64) for c in ("terms", "uses"))
            length = np.repeat(50 + 50 * n * documents // total, sizes)
            impacts = weights[terms] * (1_000_000_000 * uses // (1000 * uses + 20 * length))
            shard = Shard(doc_ids, sizes, terms, impacts, len(weights))
            found = [f for i in range(0, len(items), ITEMS_AT_ONCE) for f in shard.search(items[i:i + ITEMS_AT_ONCE], most, floors[i:i + ITEMS_AT_ONCE])]
            places = np.repeat(np.arange(len(items), dtype=np.int32), [len(ids) for ids, _ in found])
            yield pa.RecordBatch.from_arrays([pa.array(places), *(pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*found))],
                                             names=["item", "doc_id", "score"])

    return vectors.where("doc_id IS NOT NULL AND size(terms) > 0").select("doc_id", "n", "terms", "uses").mapInArrow(search, "item int, doc_id long, score long")


def _ranked(found: DataFrame, most: int) -> DataFrame:
    best = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)


def ranked_search(docs: DataFrame, items: DataFrame, most: int = 50) -> DataFrame:
    """The ``most`` highest-scoring ``docs`` for each of ``items``: ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and ``text``. Scores follow BM25 in whole numbers:
    rare terms weigh more, repeats count less and less, and long documents need more of them. Equal scores rank by ``doc_id``.

    Every task indexes its documents in shards and hands on the best of each, so no posting list is shuffled, however
    frequent its term. One document in ``FLOOR_SHARE`` is searched first, as its results tell which score is needed at least.
    The index covers the terms of the items only. Items are taken in groups of ``ITEM_BYTES``, each with a pass of its own.

    Null and empty texts match nothing. Several items with one ``item_id`` count as one text. Documents without ``doc_id``
    count in the statistics but are not returned; repeated rows are ranked one by one.
    """
    results = None
    total_bytes = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    groups = total_bytes // ITEM_BYTES + 1
    for group in range(groups):
        part = _search_group(docs, items.where(F.pmod(F.xxhash64("item_id"), F.lit(groups)) == group), most)
        results = part if results is None else results.unionByName(part)
    return results


def _search_group(docs: DataFrame, items: DataFrame, most: int) -> DataFrame:
    spark = docs.sparkSession
    texts: dict[int | str | None, set[bytes]] = {}
    for row in items.select("item_id", "text").collect():
        texts.setdefault(row["item_id"], set()).update(text_terms(row["text"]))
    vocabulary = {t: i for i, t in enumerate(sorted(set().union(*texts.values())))}
    names = spark.createDataFrame(list(enumerate(texts)), f"item int, item_id {items.schema['item_id'].dataType.simpleString()}")
    numbers = [np.array(sorted(map(vocabulary.__getitem__, terms)), dtype=np.int64) for terms in texts.values()]

    vectors = keep(document_vectors(docs, vocabulary), "ranked-search")
    documents, total = vectors.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.zeros(len(vocabulary), dtype=np.int64)
    for term, holding in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # one row per term of the items
        weights[term] = term_weight(documents, holding)

    floors = np.ones(len(numbers), dtype=np.int64)
    some = vectors.where(F.pmod(F.xxhash64("doc_id"), F.lit(FLOOR_SHARE)) == 0)
    for item, floor in _ranked(_search_vectors(some, numbers, weights, documents, total, most, floors), most).where(F.col("rank") == most).select("item", "score").collect():
        floors[item] = floor
    found = _ranked(_search_vectors(vectors, numbers, weights, documents, total, most, floors), most)
    return found.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")

"""Ranked search on small tables that the tests make up, against scores worked out one by one."""

import collections
import math
import random
import re

import numpy as np
import pytest

from paysight.llm import queries, ranked_search

SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def terms(text):
    lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    return [t for t in re.split(SEPARATORS, lowered) if t]


def best(docs, items, most=50):
    counts = [(i, collections.Counter(terms(t))) for i, t in docs]
    documents, total = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    ranked = []
    for item_id, text in items:
        scores = []
        for doc_id, c in counts:
            score = 0
            for term in set(terms(text)) & set(c):
                weight = math.floor(1000 * math.log((2 * documents + 2) / (2 * sum(term in d for _, d in counts) + 1)))
                length = 50 + 50 * sum(c.values()) * documents // total
                score += weight * (1_000_000_000 * c[term] // (1000 * c[term] + 20 * length))
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        ranked += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:most], 1)]
    return ranked


@pytest.fixture(scope="module")
def corpus():
    """Texts over few words, so that all terms are frequent, with copies, ties, odd characters and one long text."""
    draw = random.Random(6)
    words = [f"w{i}" for i in range(40)] + ["É", "漢字", "x y", "Zoë"]
    chosen = lambda n: " ".join(draw.choice(words[:1 + int(len(words) * draw.random() ** 2)]) for _ in range(n))
    docs = [(i, chosen(draw.randrange(1, 60))) for i in range(700)] + [(1000 + i, "W1 w2, w30!") for i in range(150)]
    docs += [(2000, None), (2001, ""), (2002, "?!"), (2003, chosen(40_000)), (2004, "w39 once"), (2004, "w39 once"), (None, "w39 w38"), (-5, "w1 w2 w30")]
    items = [(1, "w1 w2 w30"), (2, "W39; once é"), (3, None), (4, "!?"), (5, "unheard of"), (6, chosen(30)), (7, chosen(300)), (8, "x Y 漢字")]
    return docs, items


def test_search_equals_scoring_everything(spark, corpus, tmp_path):
    docs, items = corpus
    spark.createDataFrame([(i, t, 0, 0) for i, t in docs], "doc_id long, text string, score int, item int").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = queries.benchmark_sources(spark, str(tmp_path))
    assert found.dtypes == [("item_id", "bigint"), ("rank", "int"), ("doc_id", "bigint"), ("score", "bigint")]
    assert sorted(map(tuple, found.collect())) == sorted(best(docs, items))


def test_items_in_several_groups(spark, corpus, monkeypatch):
    docs, items = corpus[0][:100], corpus[1]
    monkeypatch.setattr(ranked_search, "ITEM_BYTES", 400)
    frames = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    assert sorted(map(tuple, ranked_search.ranked_search(*frames, most=7).collect())) == sorted(best(docs, items, 7))
    assert ranked_search.ranked_search(frames[0].limit(0), frames[1]).count() == 0
    assert ranked_search.ranked_search(frames[0], frames[1].limit(0)).count() == 0


def test_summaries_hold_the_largest_contribution_of_each_term():
    draw = np.random.default_rng(3)
    sizes = draw.integers(1, 12, 900)
    terms = np.concatenate([draw.choice(30, n, replace=False) for n in sizes])
    shard = ranked_search.Shard(np.arange(900), sizes, terms, draw.integers(1, 1000, len(terms)), 30)
    vectors = np.zeros((900, 30), dtype=int)
    vectors[np.repeat(np.arange(900), sizes), terms] = shard.impacts
    items = [np.array([4]), np.array([0, 7, 29]), np.arange(30)]
    for term in range(30):
        docs = np.flatnonzero(vectors[:, term])
        block = shard.cluster(docs)
        assert len(set(block)) > 1
        for item, bounds in zip(items, shard.bounds(docs, block, items)):
            assert all(bounds[b] == vectors[docs[block == b]][:, item].max(axis=0).sum() for b in set(block))

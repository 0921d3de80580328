"""Quality scores and the filter audit on small tables that the tests make up."""

import collections
import itertools
import random
import re

import numpy as np
import pytest

from paysight.llm import filter_audit, quality, queries

LETTERS = "abcdefghijklmnop"


def prose(draw, n):
    return " ".join("".join(draw.choices(LETTERS, k=draw.randrange(2, 9))) for _ in range(n)) + "."


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents with copies, nulls, empty and very long texts, and labels for some of them."""
    draw = random.Random(8)
    texts = [None, "", " \n", "x", prose(draw, 30_000), "SALE " * 300, prose(draw, 250) + " #", prose(draw, 230).upper()]
    texts += [prose(draw, draw.randrange(1, 400)) for _ in range(60)]
    texts += [draw.choice(texts) for _ in range(60)] + [prose(draw, 220)[:-1] + c for c in "..!"]
    draw.shuffle(texts)
    path = tmp_path_factory.mktemp("corpus")
    docs = [(i * 7 % 1000, t, draw.choice(["en", "de", None]), i, i) for i, t in enumerate(texts)]
    labels = [(d[0], draw.choice([0, 1, None]), draw.randrange(2)) for d in docs[::2]]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, failed long, part long").repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return str(path), docs, {i: (q, t) for i, q, t in labels}


def failing(text, is_copy):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    checks = (len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
              re.search("[#$%&*|]", text), is_copy)
    return {letter for letter, fails in zip("ABCDE", checks) if fails}


def test_filters_in_every_order(spark, folder):
    path, docs, labels = folder
    first = {}
    for i, text, *_ in sorted(docs, key=lambda d: d[0]):
        first.setdefault(text or "", i)
    failed = [(lang or "", failing(text or "", first[text or ""] < i), labels.get(i, (0, 0))) for i, text, lang, *_ in docs]
    expected, shares = {}, collections.Counter()
    for part, order in itertools.product({f[0] for f in failed}, itertools.permutations("ABCDE")):
        left = [f for f in failed if f[0] == part]
        for step, letter in enumerate(order, 1):
            removed = [f for f in left if letter in f[1]]
            everything = sum(letter in f[1] for f in failed if f[0] == part)
            left = [f for f in left if letter not in f[1]]
            shares[part, letter] += len(removed)
            expected[part, "".join(order), step] = (
                len(left), len(removed), everything - len(removed), sum(f[0] == part and f[1] == {letter} for f in failed),
                sum(f[2][0] == 1 for f in removed), sum(f[2][1] == 1 for f in removed))
    found = queries.filter_interactions(spark, path)
    assert found.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    assert {f.simpleString() for f in found.schema[3:]} == {f"{c}:bigint" for c in found.columns[3:]}
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found.collect()} == {k: (*v, shares[k[0], k[1][k[2] - 1]]) for k, v in expected.items()}


def test_audit_of_repeated_rows_and_empty_tables(spark):
    rows = [(5, "a"), (5, "a"), (5, "b"), (3, "b"), (None, "b"), (None, "c"), (4, "c")]
    docs = spark.createDataFrame([(i, t, "en") for i, t in rows], "doc_id long, text string, lang string")
    found = filter_audit.failed_filters(docs).where("failed >= 16").select("doc_id").collect()
    assert [r[0] for r in found] == [5]
    labels = spark.createDataFrame([(5, 1, 0), (5, 1, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    assert filter_audit.filter_audit(docs, labels).where("step = 5").count() == 120
    assert filter_audit.filter_audit(docs.limit(0), labels).count() == 0


def test_trie_keeps_the_smallest_value_of_each_text():
    draw, trie, expected = random.Random(2), filter_audit.TextTrie(), {}
    for i in range(3000):
        text = "".join(draw.choices("ab", k=draw.randrange(9)))
        value = (draw.randrange(500), i)
        trie.insert(text, value)
        expected[text] = min(value, expected.get(text, value))
    assert sorted(trie.firsts()) == sorted(expected.values())


def test_prefixes_grow_where_much_text_begins_alike(spark, monkeypatch):
    start = "licence " * 20
    rows = [(i, start + str(i % 40)) for i in range(200)] + [(500 + i, str(i % 3)) for i in range(9)]
    docs = spark.createDataFrame([(i, t, "en") for i, t in rows], "doc_id long, text string, lang string")
    monkeypatch.setattr(filter_audit, "PREFIX_BYTES", 1000)
    monkeypatch.setattr(filter_audit, "LEAST_TEXTS", 1)
    originals = filter_audit.failed_filters(docs).where("failed < 16").select("doc_id").collect()
    assert sorted(r[0] for r in originals) == [*range(40), 500, 501, 502]


def test_quality_of_held_out_texts(spark):
    draw = random.Random(5)
    rows = [(prose(draw, 80), 1) for _ in range(80)] + [(" ".join(["buy ### now!!"] * draw.randrange(9, 60)), 0) for _ in range(20)]
    labelled = spark.createDataFrame(rows, "text string, quality int")
    texts = [(1, prose(draw, 120)), (2, "get ### this!! " * 30), (3, None), (4, ""), (5, "漢字"), (6, "a " * 200_000), (7, prose(draw, 60))]
    docs = spark.createDataFrame([(*t, 0.0) for t in texts], "doc_id long, text string, _quality double")
    found = {r["doc_id"]: r for r in quality.quality_scores(docs, labelled).collect()}
    assert [found[i]["predicted"] for i in (1, 2, 6, 7)] == [1, 0, 0, 1]
    assert len(found) == 7 and all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.3) for r in found.values())
    assert found[3]["score"] == found[4]["score"]
    assert {r["score"] for r in quality.quality_scores(docs, labelled.where("quality = 1")).collect()} == {0.5}
    assert quality.quality_scores(docs.limit(0), labelled).count() == 0


def test_quality_query_learns_from_other_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    rows = queries.quality_scores(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id", "left").toPandas()
    assert rows.columns[:4].tolist() == ["doc_id", "held_out", "score", "predicted"]
    known = rows[rows.held_out & rows.quality.notna()]
    assert len(known) > 50 and (known.predicted == known.quality).mean() > 0.9


def test_better_texts_of_pairs_get_higher_scores():
    draw = np.random.default_rng(1)
    good, bad = draw.normal(size=(200, 3)) + [2, 0, 0], draw.normal(size=(50, 3))
    weights = quality.fit_preferences(good, bad)
    assert weights[0] > 5 * np.abs(weights[1:]).max()
    assert 0 < quality.best_quantile(good @ weights, bad @ weights) < 2 * weights[0]

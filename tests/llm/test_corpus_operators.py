"""Corpus operators on small tables that the tests make up, odd rows included.

All texts, addresses and numbers are invented for the tests.
"""

import collections
import glob
import hashlib
import os
import random
import re

import numpy as np
import pytest
import sentencepiece
import xxhash

from paysight.llm import (decontamination, exact_dedup, language_id, line_dedup, mixing, personal_data, simhash_dedup,
                          token_counts, token_shards, toxicity)
from paysight.llm.components import connected_components

WORDS = "river stone cloud market window garden silver thunder letter bridge candle forest mirror harbor".split()


def prose(seed, n):
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + str(draw.randrange(50)) for _ in range(n))


#: Null, empty and blank texts, ties, a repeated row and one long text. ``text_key``, ``size`` and ``slot`` clash with inner names.
ODD = [(1, prose(1, 80)), (2, prose(1, 80)), (3, prose(1, 80).upper()), (4, None), (5, ""), (6, " \n\t"), (7, "é É ß 漢字"),
       (8, prose(8, 30_000)), (9, "one"), (9, "one"), (10, prose(1, 79) + " changed")]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i == 4 else "ab"[i % 2], "en", i, i, i) for i, t in ODD]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, text_key long, size long, slot long").repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def lowered(text):
    return re.sub("[A-Z]+", lambda m: m.group().lower(), text or "")


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long"), "test").collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)}


def test_mix_meets_every_target(docs, empty):
    rows = mixing.mix_allocation(docs).toPandas()
    assert len(rows) == len(ODD) and (rows.taken <= 3 * rows["size"]).all()
    assert rows["size"].sum() == sum(len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for _, t in ODD)
    for _, source in rows.groupby("source", dropna=False):
        assert abs(source.taken.sum() - source.target.iloc[0]) <= 2
    again = mixing.mix_allocation(docs.repartition(5)).toPandas()
    key = ["doc_id", "taken"]
    assert rows[key].sort_values(key).values.tolist() == again[key].sort_values(key).values.tolist()
    assert mixing.mix_allocation(empty).count() == 0 and mixing.mixed_documents(empty).count() == 0
    assert mixing.mixed_documents(docs).columns == docs.columns


def test_targets_stop_at_three_epochs(spark):
    sources = spark.createDataFrame([("a", 10), ("b", 100), ("c", 500), (None, 40)], "source string, source_size long")
    targets = {r["source"]: r["target"] for r in mixing.source_targets(sources, (5, 2, 1), 3).collect()}
    left = 650 - 30 - 120
    assert targets == pytest.approx({"a": 30, None: 120, "b": 300, "c": left - 300})


def test_targets_of_random_sources_with_ties(spark):
    draw = random.Random(11)
    cases = [[500, 200, 100], [300, 200, 100, 300], [0, 0], [7]] + [[draw.choice([0, 10, 20, 50, 100, 500, 1000]) for _ in range(draw.randrange(1, 9))] for _ in range(12)]
    for sizes in cases:
        weights, most, left = [(5, 2, 1)[i % 3] for i in range(len(sizes))], [3 * s for s in sizes], float(sum(sizes))
        expected, free = dict.fromkeys(range(len(sizes)), 0.0), set(range(len(sizes)))
        while free:
            share = left / sum(weights[i] for i in free)
            full = {i for i in free if share * weights[i] >= most[i]}
            expected |= {i: most[i] if full else share * weights[i] for i in full or free}
            left -= sum(most[i] for i in full)
            free = free - full if full else set()
        sources = spark.createDataFrame([(f"s{i}", s) for i, s in enumerate(sizes)], "source string, source_size long")
        targets = {int(r["source"][1:]): r["target"] for r in mixing.source_targets(sources, (5, 2, 1), 3).collect()}
        assert targets == pytest.approx(expected) and sum(targets.values()) == pytest.approx(sum(sizes)), sizes


def test_mix_with_clashing_columns(docs):
    clashing = docs.selectExpr("*", "1 AS epochs", "2 AS cut_key", "3 AS cut_words", "4 AS cut_size", "5 AS target")
    assert mixing.mixed_documents(clashing).columns == clashing.columns and mixing.mixed_documents(clashing).count() == mixing.mixed_documents(docs).count()


def test_exact_copies(docs, empty):
    groups = collections.defaultdict(list)
    for i, t in ODD:
        groups[lowered(t)].append(i)
    expected = sorted((i, max(ids), len(ids), i == max(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids)
    assert sorted(map(tuple, exact_dedup.exact_duplicates(docs).collect())) == expected
    assert exact_dedup.exact_duplicates(empty).count() == 0


def test_equal_fingerprints_are_counted_over_partitions(spark):
    values = [-(1 << 63), -1, 0, 5, (1 << 63) - 1] * 3 + [77, -77]
    found = exact_dedup.repeated_fingerprints(spark.createDataFrame([(v,) for v in values], "f long").repartition(4))
    assert sorted(r[0] for r in found.collect()) == [-(1 << 63), -1, 0, 5, (1 << 63) - 1]


def test_benchmark_passages(spark, docs, empty):
    words = prose(8, 30_000).split()
    items = [(1, " ".join(words[50:75])), (2, "É ß"), (3, "One!"), (4, None), (5, "..."), (6, prose(99, 30)), (7, prose(1, 80)[:90])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(t))
    windows = [(i, split(t)[s:s + 10]) for i, t in items if split(t) for s in range(max(1, len(split(t)) - 9))]
    expected = {}
    for doc_id, text in ODD:
        doc, hit, ids = split(text), set(), set()
        for item_id, window in windows:
            for s in range(len(doc) - len(window) + 1):
                if doc[s:s + len(window)] == window:
                    hit |= set(range(s, s + len(window)))
                    ids.add(str(item_id))
        expected[doc_id] = (len(doc), len(hit), sorted(ids))
    found = decontamination.contaminated_words(docs, benchmark).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in found} == expected
    assert decontamination.contaminated_words(empty, benchmark).count() == 0
    assert {r["n_hit"] for r in decontamination.contaminated_words(docs, benchmark.limit(0)).collect()} == {0}
    assert {r["doc_id"] for r in decontamination.drop_contaminated(docs, benchmark).collect()} == {i for i, e in expected.items() if not e[1]}


def test_passages_are_found_without_doc_id(spark):
    passage = prose(21, 12)
    docs = spark.createDataFrame([(None, f"so {passage} then"), (None, prose(22, 30)), (None, None), (1, passage)], "doc_id long, text string")
    kept = decontamination.drop_contaminated(docs, spark.createDataFrame([(1, passage)], "item_id long, text string"))
    assert {r["text"] for r in kept.collect()} == {prose(22, 30), None}


def test_simhash_groups(docs, empty):
    def fingerprint(text):
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", lowered(text)) if w]
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    marks = {i: fingerprint(t) for i, t in ODD}
    group = {i: i for i in marks}
    for _ in marks:
        group = {i: min(group[j] for j in marks if (marks[i] ^ marks[j]).bit_count() <= 3) for i in marks}
    found = simhash_dedup.near_duplicate_groups(docs).collect()
    assert len(found) == len(ODD)
    assert {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in found} == {i: (f"{marks[i]:016x}", group[i]) for i in marks}
    assert sorted(r["doc_id"] for r in simhash_dedup.drop_near_duplicates(docs).collect()) == sorted(set(group.values()))
    assert simhash_dedup.near_duplicate_groups(empty).count() == 0


def test_no_close_fingerprint_is_missed(spark):
    draw = random.Random(3)
    marks = [draw.getrandbits(64) for _ in range(150)]
    marks += [m ^ sum(1 << b for b in draw.sample(range(64), draw.randrange(1, 5))) for m in marks]
    rows = [(m - (1 << 64) if m >> 63 else m, i) for i, m in enumerate(marks)]
    found = simhash_dedup.linked_fingerprints(spark.createDataFrame(rows, "fingerprint long, node long"), 3)
    close = {(i, j) for i in range(len(marks)) for j in range(i + 1, len(marks)) if (marks[i] ^ marks[j]).bit_count() <= 3}
    assert {tuple(r) for r in found.collect()} == close


def test_repeated_lines(spark, empty):
    line, other = prose(5, 60), prose(6, 12)
    near = line.replace(line.split()[30], "altered", 1)
    rows = [(1, f"{line}\nshort\n{other}"), (2, f"{line.upper()}!\nshort"), (3, near), (4, None), (5, ""), (6, prose(7, 60))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: (r["text"], r["dropped_lines"]) for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert found[1] == (rows[0][1], 0) and found[2] == ("", 2) and found[4] == (None, 0) and found[5] == ("", 0) and found[6][1] == 0
    assert line_dedup.drop_repeated_lines(empty).count() == 0


def test_lines_with_a_few_changed_words_are_found(spark):
    draw, rows, copies = random.Random(12), [], set()
    for i, (size, edits) in enumerate([(10, 1), (10, 2), (14, 2), (15, 3), (20, 1), (20, 4), (25, 5), (30, 6), (11, 3), (30, 7)] * 4):
        line = [f"w{i}x{k}" for k in range(size)]
        changed = list(line)
        for at in sorted(draw.sample(range(size), edits), reverse=True):
            changed[at:at + 1] = [f"new{at}"] if edits / size > 0.2 or draw.random() < 0.6 else []
        rows += [(2 * i, " ".join(line)), (2 * i + 1, " ".join(changed))]
        if edits / size <= 0.2:
            copies.add(2 * i + 1)
    found = line_dedup.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"] for r in found} == copies


def test_lines_of_rows_with_one_id(spark):
    once, twice = prose(5, 20), prose(6, 20)
    rows = [(1, f"{once}\n{twice}", "x"), (1, f"{twice}\n{prose(7, 20)}", "y"), (None, twice, "z"), (None, twice, "z"), (2, f"{twice}\r", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, repeated string")
    found = sorted((tuple(r) for r in line_dedup.drop_repeated_lines(docs).collect()), key=str)
    assert found == sorted([(1, once, "x", 1), (1, prose(7, 20), "y", 1), (None, twice, "z", 0), (None, twice, "z", 0), (2, "", "x", 1)], key=str)


def test_many_lines_share_a_phrase(spark):
    """A phrase in most lines hides no near copies, whether there are two of a line or very many."""
    draw, phrase = random.Random(4), " ".join(f"p{i}" for i in range(12))
    word = lambda: f"v{draw.randrange(3000)}"
    lines = [[*phrase.split(), *(word() for _ in range(14))] for _ in range(150)]
    copies = [[w if i != 15 else "changed" for i, w in enumerate(line)] for line in lines[:40]]
    many = [[w if i != draw.randrange(20) else word() for i, w in enumerate(lines[-1])] for _ in range(120)]
    rows = [(i, " ".join(line)) for i, line in enumerate(lines + copies + many)]
    found = line_dedup.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r["doc_id"] for r in found) == list(range(150, 310))


def test_no_similar_lines_are_missed_in_a_large_group(spark):
    """Lines that share half their words, in pairs that one or a few edits set apart. Each has a partner among the others only."""
    draw, rows = random.Random(9), []
    phrase = [f"p{i}" for i in range(20)]
    for i in range(300):
        line = phrase + [f"v{i}x{k}" for k in range(20)]
        changed = list(line)
        for at in draw.sample(range(1, 40, 5), 8):
            changed[at] = f"new{i}x{at}"
        rows += [(i, " ".join(line)), (1000 + i, " ".join(changed))]
    rows += [(5000, "ha " * 30 + "no"), (5001, "ha " * 27 + "yes")]
    found = line_dedup.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r["doc_id"] for r in found) == [*range(1000, 1300), 5001]


def test_all_similar_lines_are_linked(spark):
    """Random lines of few words and their changed copies, against a plain comparison of all pairs."""
    draw, lines = random.Random(21), []
    for _ in range(60):
        line = [f"w{int(draw.paretovariate(0.6)) % 400}" for _ in range(draw.randrange(5, 40))]
        lines.append(line)
        for _ in range(2):
            line = list(line)
            for _ in range(draw.randrange(1, 2 + len(line) // 5)):
                at = draw.randrange(len(line))
                line[at:at + draw.randrange(2)] = [f"w{draw.randrange(400)}"] * draw.randrange(2)
            lines.append(line)

    def edits(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            above, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                above, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, above + (x != y))
        return row[-1]

    group = list(range(len(lines)))
    for j, b in enumerate(lines):
        for i, a in enumerate(lines[:j]):
            if a == b or min(len(a), len(b)) >= 5 and edits(a, b) * 5 <= max(len(a), len(b)):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = line_dedup.repeated_lines(spark.createDataFrame([(i, " ".join(line)) for i, line in enumerate(lines)], "doc_id long, text string"))
    assert {r["doc_id"] for r in found.collect()} == {i for i, g in enumerate(group) if g != i}


def test_line_search_keeps_less_than_the_text(spark):
    draw = random.Random(22)
    texts = ["\n".join(" ".join(f"{draw.randrange(10**6):06d}" for _ in range(50)) for _ in range(50)) for _ in range(100)]
    folder = spark.conf.get("spark.checkpoint.dir")
    size = lambda: sum(os.path.getsize(f) for f in glob.glob(f"{folder}/**/*.parquet", recursive=True))
    before = size()
    assert line_dedup.repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).count() == 0
    assert size() - before < 0.7 * sum(map(len, texts))


def test_short_lines_repeat_when_equal(spark):
    rows = [(1, "Read more\n今日は天気がいいです。\n..."), (2, "read more!\nRead less\n..."), (3, "今日は天気がいいです。\n\n")]
    found = line_dedup.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["repeated"] for r in found} == {2: [0], 3: [0]}


def test_language_is_learned_from_labelled_text(spark, docs, empty):
    labelled = spark.createDataFrame([("the weather is nice and the people are here with us", "en"), ("das Wetter ist schön und die Leute sind hier bei uns", "de"),
                                      (None, "de"), ("x", None)], "text string, lang string")
    texts = spark.createDataFrame([(1, "people like the weather"), (2, "die Leute und das Wetter"), (3, None), (4, "12 !? 3"), (5, ""), (6, "² ½ ③"), (7, "²the")], "doc_id long, text string")
    found = {r["doc_id"]: r["lang_pred"] for r in language_id.predicted_languages(texts, labelled).collect()}
    assert found == {1: "en", 2: "de", 3: "und", 4: "und", 5: "und", 6: "und", 7: "en"}
    assert all(0 <= r["score"] <= 1 for r in language_id.predicted_languages(docs, labelled).collect())
    assert {r["lang_pred"] for r in language_id.predicted_languages(docs, labelled.limit(0)).collect()} == {"und"}
    assert language_id.predicted_languages(empty, labelled).count() == 0


def test_copies_do_not_fill_the_labelled_text(spark):
    texts = ["hola amigo", "buenos dias", "muchas gracias"]
    labelled = spark.createDataFrame([(t, "es") for t in texts * 250 + ["", "12"]], "text string, lang string")
    assert sorted(language_id.labelled_text(labelled)["es"].split()) == sorted(" ".join(texts).split())


def test_phrases_are_longest_matches():
    text, word = "abracadabra", "cadabraxab"
    follow = language_id.suffix_automaton(text)
    pieces, rest = 0, word
    while rest:
        rest = rest[max([n for n in range(1, len(rest) + 1) if rest[:n] in text], default=1):]
        pieces += 1
    assert language_id.phrases(word, follow) == pieces == 3


def test_token_counts_equal_the_library(spark, docs, empty):
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    draw = random.Random(4)
    parts = [" ", "  ", "\n", "\t", "\r", "a", "The", "é", "▁", "中文", "<s>", "12", ";\r", "\x00", "👍"]
    texts = [(100 + i, "".join(draw.choices(parts, k=draw.randrange(9)))) for i in range(2000)]
    rows = token_counts.token_counts(docs.select("doc_id", "text").union(spark.createDataFrame(texts, "doc_id long, text string")), model_file).collect()
    expected = {i: (len((t or "").encode()), len(model.encode(t or ""))) for i, t in ODD + texts}
    assert {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in rows} == expected
    assert all(r["over_limit"] == (r["n_tokens"] > 4096) for r in rows)
    assert token_counts.token_counts(empty, model_file).count() == 0


def test_toxicity_sees_through_disguise(spark, docs, empty):
    rows = [(prose(i, 40) + (" you grobnik fool" if i % 3 == 0 else ""), int(i % 3 == 0)) for i in range(60)]
    labelled = spark.createDataFrame(rows, "text string, toxic int")
    texts = [(1, "what a grobnik"), (2, "what a Gr0bn1k"), (3, "what a grоbnік"), (4, "what a day"), (5, None), (6, "")]
    found = {r["doc_id"]: r for r in toxicity.toxicity_scores(spark.createDataFrame(texts, "doc_id long, text string"), labelled).collect()}
    assert [found[i]["predicted"] for i in range(1, 7)] == [1, 1, 1, 0, 0, 0]
    assert found[1]["score"] == found[2]["score"] == found[3]["score"]
    assert toxicity.toxicity_scores(docs, labelled).count() == len(ODD)
    assert {r["score"] for r in toxicity.toxicity_scores(docs, labelled.limit(0)).collect()} == {0.0}
    assert toxicity.toxicity_scores(empty, labelled).count() == 0


def test_personal_data(spark, docs, empty):
    texts = ["mail a.b@c.de_x@y.org, 1.2.3.4.5.6.7.8 and 300.1.1.1", "card 4111 1111 1111 1111 or 4111-1111-1111-1112", "é +1 (555) 010-9999 ",
             "call (555) 010-1234 or (555) 010-7777", None, "", "1" * 50_000, "a" * 50_000 + "@", "x@" + "y." * 20_000]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r for r in personal_data.personal_data(rows).collect()}
    base = {i: [(s["kind"], s["start"], s["end"]) for s in r["base"]] for i, r in found.items()}
    assert base[0] == [("email", 5, 13), ("email", 13, 21), ("ip", 23, 30), ("ip", 31, 38)]
    assert base[1] == [("card", 5, 24)] and base[2] == [("phone", 2, 19)]
    assert base[3] == base[4] == base[5] == base[6] == base[7] == []
    assert len(base[8]) == 1
    assert all(set(map(tuple, r["base"])) <= set(map(tuple, r["spans"])) for r in found.values())
    assert personal_data.personal_data(docs).count() == len(ODD) and personal_data.personal_data(empty).count() == 0


def test_labelers_that_agree_are_trusted():
    agreed = personal_data.labeler_agreement({(1, 1, 0): 40, (-1, -1, 0): 60, (1, 1, -1): 5, (-1, -1, 1): 5})
    assert agreed[1, 1, -1] > 0.9 and agreed[-1, -1, 1] < 0.1


@pytest.mark.parametrize("size", [1, 2, 3, 17, 64, 1000])
def test_slots_are_a_permutation(size):
    assert sorted(token_shards.permuted(np.arange(size), size, 9)) == list(range(size))


def test_token_shards_round_trip(docs, empty, tmp_path):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    rows = token_shards.write_token_shards(docs, vocabulary, str(tmp_path / "out"), length=64, shard_sequences=500).toPandas().sort_values("slot")
    assert rows.slot.tolist() == list(range(len(rows)))
    written = []
    for shard in range(rows.shard.max() + 1):
        (file,) = glob.glob(str(tmp_path / "out" / f"shard={shard}" / "part-*"))
        with open(file, "rb") as f:
            written.append(token_shards.decode_shard(f.read(), 64))
    assert (np.concatenate(written) == np.stack([np.frombuffer(t, "<u2") for t in rows.tokens])).all()
    tokens = {v: k for k, v in token_shards.read_ranks(vocabulary).items()}
    read = b"".join(tokens.get(i, b"\0") for record, n in zip(np.concatenate(written), rows.n_tokens) for i in record[:n])
    assert len(read) == sum(len(t.encode()) + 1 for _, t in ODD if t)
    assert token_shards.write_token_shards(empty, vocabulary, str(tmp_path / "none")).count() == 0

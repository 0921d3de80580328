"""How the filters of a corpus interact: what each removes in every order in which they can be applied."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysight.llm.common import keep, shuffle_partitions
from paysight.llm.mixing import word_count

#: Lengths of the prefixes that texts are parted by. A longer one is used where too much text begins alike.
PREFIX_CHARACTERS = (8, 64, 512, 4096)
#: Text that may begin with one prefix, in bytes, unless a corpus has more than ``MOST_PREFIXES`` times that.
PREFIX_BYTES = 32 << 20
MOST_PREFIXES = 10_000
#: Short prefixes with little text share a trie until it has so many texts.
LEAST_TEXTS = 1000
FILTERS = "ABCDE"


def text_filters(text: Column) -> dict[str, Column]:
    """By letter, whether a non-null text fails: A too short, B repetitive, C too many capitals, D holds signs of markup."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    size = word_count(text)
    return {
        "A": size < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * size,
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 3 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


class TextTrie:
    """A compressed trie of whole texts with the smallest value (id and hash) given for each.

    A node is a list of two: its children by first character, each with all characters that lead to it, and the
    smallest value of the text that ends there, or None.
    """

    def __init__(self) -> None:
        self.root: list = [{}, None]

    def insert(self, text: str, value: tuple[int, int]) -> None:
        node, at = self.root, 0
        while at < len(text):
            edge = node[0].get(text[at])
            if edge is None:
                node[0][text[at]] = (text[at:], [{}, value])
                return
            label, below = edge
            if not text.startswith(label, at):
                n = shared_characters(label, text[at:at + len(label)])
                below = [{label[n]: (label[n:], below)}, None]
                node[0][text[at]] = (label[:n], below)
                label = label[:n]
            node, at = below, at + len(label)
        node[1] = value if node[1] is None else min(node[1], value)

    def firsts(self) -> Iterator[tuple[int, int]]:
        """The smallest value of each different text."""
        nodes = [self.root]
        while nodes:
            children, value = nodes.pop()
            if value is not None:
                yield value
            nodes.extend(below for _, below in children.values())


def shared_characters(a: str, b: str) -> int:
    """Length of the common beginning, by halving, as slices compare faster than single characters."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def _heavy_prefixes(checked: DataFrame, limit: int) -> set[int]:
    """XXH64 values of the prefixes with which more than ``limit`` bytes of text begin: few, as each stands for so much text."""
    prefixes = checked.select("bytes", F.explode("prefixes").alias("prefix")).groupBy("prefix").agg(F.sum("bytes").alias("bytes"))
    return {r["prefix"] % (1 << 64) for r in prefixes.where(F.col("bytes") > limit).collect()}


def first_copies(docs: DataFrame, heavy: set[int], partitions: int) -> DataFrame:
    """``first_id`` and ``first_key``, the XXH64 value of the text, of the smallest ``doc_id`` of every different text.

    Copies are combined inside every batch before they are shuffled, so a text that fills a third of all rows is a few
    rows per task. Texts are then range-partitioned by a prefix that is long enough to begin little text only.
    Every prefix gets a trie of its own, so no task holds more text than that at once.
    """
    def prefix(text: str) -> str:
        for n in PREFIX_CHARACTERS:
            start = text[:n]
            if len(text) < n or text_key(start) not in heavy:
                return start
        return text

    def text_key(text: str) -> int:
        return xxhash.xxh64_intdigest(text.encode(), 42)

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            copies = pa.Table.from_batches([batch]).group_by("text").aggregate([("doc_id", "min")]).combine_chunks()
            prefixes = pa.array(map(prefix, copies.column("text").to_pylist()), pa.string())
            table = pa.table({"prefix": prefixes, "text": copies.column("text"), "doc_id": copies.column("doc_id_min")})
            yield from table.to_batches()

    def firsts(trie: TextTrie) -> pa.RecordBatch:
        found = list(trie.firsts())
        keys = [k - (1 << 64) if k >> 63 else k for _, k in found]
        return pa.RecordBatch.from_arrays([pa.array([i for i, _ in found], pa.int64()), pa.array(keys, pa.int64())], names=["first_id", "first_key"])

    def insert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, current, texts = TextTrie(), None, 0
        for batch in batches:
            for start, text, doc_id in zip(*map(pa.Array.to_pylist, batch.columns)):
                if start != current and texts >= LEAST_TEXTS:
                    yield firsts(trie)
                    trie, texts = TextTrie(), 0
                current, texts = start, texts + 1
                trie.insert(text, (doc_id, text_key(text)))
        yield firsts(trie)

    known = docs.where("doc_id IS NOT NULL").select(F.coalesce("text", F.lit("")).alias("text"), F.col("doc_id").cast("long").alias("doc_id"))
    ranged = known.mapInArrow(combine, "prefix string, text string, doc_id long").repartitionByRange(partitions, "prefix")
    return ranged.sortWithinPartitions("prefix").mapInArrow(insert, "first_id long, first_key long")


def failed_filters(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``lang`` and ``failed`` of every row of ``docs``. Bit i of ``failed`` is set if the i-th filter, from A on, drops it.

    Filters A to D are those of ``text_filters``; null counts as empty. E drops rows whose text equals that of a row with
    a smaller ``doc_id``, wherever that row is and whether or not it passes. Rows without ``doc_id`` have no place in
    that order: E never drops them, and they make no other row a copy. Equal rows with one ``doc_id`` are no copies either.
    """
    text = F.coalesce("text", F.lit(""))
    failed = sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(text_filters(text).values())), F.lit(0))
    prefixes = F.filter(F.array(*(F.when(F.length(text) >= n, F.xxhash64(F.substring(text, 1, n))) for n in PREFIX_CHARACTERS)), F.isnotnull)
    checked = keep(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "lang", failed.alias("failed"), F.xxhash64(text).alias("text_key"),
                               F.octet_length(text).cast("long").alias("bytes"), prefixes.alias("prefixes")), "filter-audit")
    total = checked.agg(F.coalesce(F.sum("bytes"), F.lit(0))).first()[0]
    heavy = _heavy_prefixes(checked, max(PREFIX_BYTES, total // MOST_PREFIXES))
    firsts = first_copies(docs, heavy, max(shuffle_partitions(docs.sparkSession), total // PREFIX_BYTES))
    joined = checked.join(firsts, (F.col("doc_id") == F.col("first_id")) & (F.col("text_key") == F.col("first_key")), "left")
    is_copy = F.col("doc_id").isNotNull() & F.col("first_id").isNull()
    return joined.select("doc_id", "lang", F.col("failed").bitwiseOR(F.when(is_copy, 1 << len(FILTERS) - 1).otherwise(0)).alias("failed"))


def filter_interactions(failed: DataFrame) -> DataFrame:
    """What every filter removes at its place in every order of filters, per ``part``.

    ``failed`` has ``part``, ``failed`` (as in ``failed_filters``), and how many documents failed exactly those
    filters: ``documents``, and of these ``good`` and ``toxic`` ones. With five filters that is 32 rows per part,
    from which all orders follow. Returns one row per ``part``, ``filter_order`` and ``step``, zeros included.
    """
    orders = F.array(*(F.lit("".join(order)) for order in itertools.permutations(FILTERS)))
    placed = failed.withColumn("filter_order", F.explode(orders)).select("*", F.posexplode(F.split("filter_order", "")).alias("at", "filter"))
    bit = F.call_function("shiftleft", F.lit(1), F.ascii("filter") - ord("A"))
    earlier = F.aggregate(F.filter(F.split("filter_order", ""), lambda _, i: i < F.col("at")), F.lit(0),
                          lambda bits, f: bits.bitwiseOR(F.call_function("shiftleft", F.lit(1), F.ascii(f) - ord("A"))))
    fails = F.col("failed").bitwiseAND(bit) != 0
    gone = F.col("failed").bitwiseAND(earlier) != 0

    def total(column: str, condition: Column, name: str) -> Column:
        return F.sum(F.when(condition, F.col(column)).otherwise(0)).alias(name)

    steps = placed.groupBy("part", "filter_order", (F.col("at") + 1).alias("step"), "filter").agg(
        total("documents", ~fails & ~gone, "kept"), total("documents", fails & ~gone, "removed"), total("documents", fails & gone, "redundant"),
        total("documents", F.col("failed") == bit, "unique_fails"), total("good", fails & ~gone, "good_lost"), total("toxic", fails & ~gone, "toxic_lost"))
    shapley = F.sum("removed").over(Window.partitionBy("part", "filter")).alias("shapley")
    return steps.select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", shapley)


def filter_audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Apply five filters to ``docs`` in all 120 orders and count, per language, what each of them removes.

    ``docs`` needs ``doc_id``, ``text`` and ``lang``; ``labels`` needs ``doc_id``, ``quality`` and ``toxic``. For every
    ``part`` (a language; null is the empty string), ``filter_order`` and ``step``, the filter that stands there has:
    ``kept`` documents after it, ``removed`` ones, ``redundant`` ones that it would remove but an earlier filter did,
    and ``unique_fails``, which no other filter removes. ``good_lost`` and ``toxic_lost`` count labelled documents among the removed.
    ``shapley`` is what the filter removes in all orders together: its fair share of the work, times 120.

    A document with several labels is good or toxic if any of them says so. An empty table has no parts.
    """
    marked = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    counts = failed_filters(docs).join(marked, "doc_id", "left").groupBy(F.coalesce("lang", F.lit("")).alias("part"), "failed").agg(
        F.count("*").alias("documents"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
    return filter_interactions(keep(counts, "filter-audit"))

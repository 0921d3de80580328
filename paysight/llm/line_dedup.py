"""Dropping lines that repeat, exactly or nearly, across a corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysight.llm.common import keep, shuffle_partitions
from paysight.llm.components import connected_components

LEAST_WORDS = 5
LEAST_SIMILARITY = 0.8
#: Lines that share a pair of words are compared with each other at once if there are no more than that.
RARE_LINES = 16
#: Parts that the comparisons within a larger group are dealt over.
GROUP_PARTS = 16
SIGNS = r"[^\p{L}\p{N}\s\x1C-\x1F\x85\p{Z}]+"
#: What is left without signs, letters and digits: white space other than plain spaces and line ends.
SPACES = r"[^\p{L}\p{N} \n]"
#: Bits of the number that stands for a word, and those of them that its frequency is looked up by.
WORD_BITS, SLOT_BITS = 20, 16
#: Columns of 64 bits each that tell which words occur an odd number of times in a line.
PARITIES = [f"parity_{i}" for i in range(4)]


def placed_lines(docs: DataFrame) -> DataFrame:
    """Every line with a letter or digit: its document and ``position``, two hashes of it, its ``size`` in words and a number for each of its ``words``.

    Lines are compared in lower case, by the letters and digits of their words, which white space separates. Documents are told apart by ``doc_id`` and
    ``text_key``.
    """
    plain = F.regexp_replace(F.regexp_replace(F.lower("text"), SIGNS, ""), SPACES, " ")
    lines = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.posexplode(F.split(plain, "\n")).alias("position", "line"))
    split = lines.where(F.trim("line") != "").withColumn("line", F.array_remove(F.split("line", " "), ""))
    number = F.transform("line", lambda word: F.xxhash64(word).bitwiseAND((1 << WORD_BITS) - 1).cast("int"))
    return split.select("doc_id", "text_key", "position", F.xxhash64("line").alias("line_key"), F.xxhash64(F.lit(1), "line").alias("line_check"),
                        F.size("line").alias("size"), number.alias("words"))


def word_frequencies(placed: DataFrame) -> bytes:
    """A byte for every slot that words fall into, with more bits set the more often its words occur.

    The first bit stands for twice the mean of all slots, and each further one for twice as often.
    """
    slot = F.col("word").bitwiseAND((1 << SLOT_BITS) - 1)
    counts = placed.select(F.explode("words").alias("word")).groupBy(slot.alias("slot")).count().collect()  # 65,536 rows at most
    mean = sum(count for _, count in counts) / (1 << SLOT_BITS)
    table = bytearray(1 << SLOT_BITS)
    for place, count in counts:
        table[place] = (1 << min(int(max(count / mean, 1)).bit_length() - 1, 8)) - 1
    return bytes(table)


def line_keys(placed: DataFrame, frequencies: bytes, least_similarity: float) -> DataFrame:
    """``line_key`` and ``size`` of each line with every ``group`` that it is looked up by: its rarest pairs of words, as numbers.

    A line's words are taken as a ring, so it has as many pairs of neighbours as words. An edit changes two of them at most. So a line keeps all but two fifths
    of its pairs in every line with a similarity of 0.8. Both lines sort their pairs in one order. The first pair that they share is therefore among the first
    two fifths and one more, whatever the order is. Rare pairs come first, as few lines share them.
    """
    def bits(word: Column) -> Column:
        return F.bitmap_count(F.substring(F.lit(frequencies), word.bitwiseAND((1 << SLOT_BITS) - 1) + 1, F.lit(1)))

    marked = placed.select("line_key", "size", F.transform("words", lambda word: F.shiftleft(bits(word), 32).bitwiseOR(word.cast("long"))).alias("words"))
    following = F.concat(F.slice("words", F.lit(2), F.col("size")), F.slice("words", F.lit(1), F.lit(1)))
    pairs = F.zip_with("words", following, lambda one, two: F.shiftleft(F.shiftright(one, 32) + F.shiftright(two, 32), 48).bitwiseOR(
        F.shiftrightunsigned(F.xxhash64(one, two), 16)))
    wanted = F.floor(2 * (1 - least_similarity) * F.col("size") + 1e-9).cast("int") + 1
    return marked.select("line_key", "size", F.explode(F.array_distinct(F.slice(F.sort_array(pairs), F.lit(1), wanted))).alias("group"))


def line_groups(placed: DataFrame, least_words: int, least_similarity: float) -> DataFrame:
    """Groups of different lines that share a word pair: ``line_key``, ``size``, ``group``, two of its lines as ``low`` and ``high``, and its ``uses``.

    Lines of any similar pair meet in a group. ``uses`` counts equal lines too.
    """
    by_key = line_keys(placed.where(F.col("size") >= least_words), word_frequencies(placed), least_similarity)
    lines = Window.partitionBy("group")
    counted = by_key.select("*", F.min("line_key").over(lines).alias("low"), F.max("line_key").over(lines).alias("high"), F.count("*").over(lines).alias("uses"))
    return keep(counted.where("low < high").distinct(), "line-dedup")


def line_symbols(pairs: DataFrame, placed: DataFrame) -> DataFrame:
    """The lines of the pairs (``a``, ``b``) as ``symbols``, one character for each word, so that edits can be counted in words, and with their ``PARITIES``."""
    needed = pairs.select(F.col("a").alias("line_key")).union(pairs.select("b")).distinct()
    words = placed.select("line_key", "words").join(needed, "line_key", "left_semi").dropDuplicates(["line_key"])
    codes = F.transform("words", lambda word: F.lpad(F.hex(word + (1 << 16)), 8, "0"))

    def parity(i: int) -> Column:
        return F.expr(f"aggregate(words, 0L, (bits, word) -> bits ^ if((word >> 6 & 3) = {i}, shiftleft(1L, word & 63), 0L))").alias(PARITIES[i])

    return keep(words.select("line_key", *map(parity, range(len(PARITIES))), F.decode(F.unhex(F.array_join(codes, "")), "UTF-32").alias("symbols")), "line-dedup")


def _close(pairs: DataFrame, symbols: DataFrame, least_similarity: float) -> DataFrame:
    """Those of the pairs (``a``, ``b``) of lines that few enough edits turn into each other."""
    a, b = (symbols.select(F.col("line_key").alias(c), F.col("symbols").alias(f"{c}_symbols")) for c in "ab")
    # With a limit, the distance is worked out near the diagonal only, and is -1 beyond it.
    most = F.floor((1 - least_similarity) * F.greatest(F.length("a_symbols"), F.length("b_symbols")) + 1e-9).cast("int")
    distance = F.call_function("levenshtein", F.col("a_symbols"), F.col("b_symbols"), most)
    spread = pairs.repartition(shuffle_partitions(pairs.sparkSession))
    return keep(spread.join(a, "a").join(b, "b").where(distance >= 0).select("a", "b"), "line-dedup")


def similar_lines(placed: DataFrame, least_words: int, least_similarity: float) -> DataFrame:
    """Links (``a``, ``b``) between different lines of which at most one word in five of the longer one, for 0.8, has to be edited.

    The links connect all lines that are similar, directly or through others. Lines of large groups are mostly copies of one another. So each is compared with
    two of them first, and then with those lines of its group that no link connects it to yet.
    """
    groups = line_groups(placed, least_words, least_similarity)
    small, large = groups.where(F.col("uses") <= RARE_LINES), groups.where(F.col("uses") > RARE_LINES)
    x_size, y_size = F.col("x.size"), F.col("y.size")
    fits = F.least(x_size, y_size) >= least_similarity * F.greatest(x_size, y_size) - 1e-9
    ends = F.least("x.line_key", "y.line_key").alias("a"), F.greatest("x.line_key", "y.line_key").alias("b")
    pairs = small.alias("x").join(small.alias("y"), (F.col("x.group") == F.col("y.group")) & (F.col("x.line_key") < F.col("y.line_key")) & fits).select(*ends)
    stars = large.select(F.explode(F.array("low", "high")).alias("centre"), "line_key").where("line_key <> centre").select(
        F.least("centre", "line_key").alias("a"), F.greatest("centre", "line_key").alias("b"))
    first = keep(pairs.unionByName(stars).distinct(), "line-dedup")
    symbols = line_symbols(first, placed)
    links = _close(first, symbols, least_similarity)
    if large.isEmpty():
        return links
    components = connected_components(links, "line-dedup").withColumnRenamed("node", "line_key")
    joined = keep(large.select("line_key", "size", "group").join(components, "line_key", "left").withColumn("component", F.coalesce("component", "line_key")), "line-dedup")
    apart = joined.groupBy("group").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("group")
    left = joined.join(apart, "group").join(symbols.drop("symbols"), "line_key")
    # An edit changes the parity of two words at most, and of one if it changes the size.
    changed = sum((F.bit_count(F.col(f"x.{c}").bitwiseXOR(F.col(f"y.{c}"))) for c in PARITIES), F.abs(x_size - y_size))
    fits &= changed <= 2 * F.floor((1 - least_similarity) * F.greatest(x_size, y_size) + 1e-9)
    x = left.withColumn("part", F.pmod("line_key", F.lit(GROUP_PARTS))).alias("x")
    y = left.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(GROUP_PARTS - 1)))).alias("y")
    rest = x.join(y, (F.col("x.group") == F.col("y.group")) & (F.col("x.part") == F.col("y.part")) & (F.col("x.component") < F.col("y.component")) & fits)
    return links.unionByName(_close(keep(rest.select(*ends).distinct(), "line-dedup"), symbols, least_similarity))


def repeated_lines(docs: DataFrame, least_words: int = LEAST_WORDS, least_similarity: float = LEAST_SIMILARITY) -> DataFrame:
    """Lines that repeat an earlier one: ``doc_id``, ``text_key`` (the XXH64 value of the text) and ``repeated``, their positions from 0 on.

    Lines are grouped when their normalised texts are equal, or when so few words have to be changed, added or left
    out that ``least_similarity`` of the longer line is shared. Groups are connected: a line belongs with everything
    it can be reached from. The line with the smallest ``doc_id``, text hash and position stays. Lines with fewer than
    ``least_words`` words repeat equal lines only, and lines without letters and digits never count as repeats.
    Documents without repeats, such as null and empty texts, have no row. A null ``doc_id`` comes first. Equal rows are one document.
    """
    if least_words < 3 or least_words * (1 - 2 * (1 - least_similarity)) < 1 - 1e-9:
        raise ValueError("lines this short or this different may share no word pair; raise least_words or least_similarity")
    placed = keep(placed_lines(docs), "line-dedup")
    place = F.struct("doc_id", "text_key", "position")
    first = placed.groupBy("line_key", "line_check").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    components = connected_components(similar_lines(placed, least_words, least_similarity), "line-dedup")
    grouped = keep(first.join(components.withColumnRenamed("node", "line_key"), "line_key", "left"), "line-dedup")
    linked = grouped.where("component IS NOT NULL")
    kept = linked.groupBy("component").agg(F.min("first").alias("kept"))
    repeats = grouped.where("first <> last AND component IS NULL").select("line_key", "line_check", F.col("first").alias("kept")).unionByName(
        linked.join(kept, "component").select("line_key", "line_check", "kept"))
    again = placed.drop("words", "size").join(repeats, ["line_key", "line_check"]).where(place != F.col("kept"))
    return again.groupBy("doc_id", "text_key").agg(F.array_sort(F.collect_set("position")).alias("repeated"))


def drop_repeated_lines(docs: DataFrame, least_words: int = LEAST_WORDS, least_similarity: float = LEAST_SIMILARITY) -> DataFrame:
    """``docs`` without the lines that ``repeated_lines`` finds; the number of dropped lines is in ``dropped_lines``.

    A text whose lines are all repeats becomes empty; a null text stays null. Rows that are equal in ``doc_id`` and text lose the same lines.
    """
    repeated = keep(repeated_lines(docs, least_words, least_similarity), "line-dedup").select(
        F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), F.col("repeated").alias("_repeated"))
    kept = F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains("_repeated", i))
    joined = docs.join(repeated, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_key")), "left")
    text = F.when(F.col("_repeated").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    return joined.select(*(text.alias(c) if c == "text" else F.col(c) for c in docs.columns),
                         F.coalesce(F.size("_repeated"), F.lit(0)).alias("dropped_lines"))

"""Finding passages of benchmark items in documents, as a prefix-filtered set join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysight.llm.common import ascii_lower, keep

WINDOW_WORDS = 10
SHINGLE_WORDS = 5
NOT_A_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Size limits of the shingle filter: 8 KB to 16 MB.
FILTER_BITS = (16, 27)


def words_of(text: Column) -> Column:
    """Runs of digits, letters a-z (A-Z lower-cased) and characters beyond ASCII. Null has none."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), NOT_A_WORD), "")


def item_windows(items: DataFrame, window_words: int) -> DataFrame:
    """Every run of ``window_words`` words of each item; an item with fewer words is one window."""
    words = items.select("item_id", words_of(F.col("text")).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - window_words, F.lit(0)))
    windows = words.select("item_id", "words", F.explode(starts).alias("at"))
    return windows.select("item_id", F.slice("words", F.col("at") + 1, window_words).alias("words")).distinct()


def window_shingles(windows: DataFrame, shingle_words: int) -> DataFrame:
    """The shingles of each distinct window with their ``offset``; a window with too few words is one shingle."""
    length = F.least(F.size("words"), F.lit(shingle_words))
    placed = windows.select("words").distinct().withColumn("offset", F.explode(F.sequence(F.lit(0), F.size("words") - length)))
    return placed.select(F.array_join("words", " ").alias("window"), F.size("words").alias("size"), "offset",
                         length.alias("length"), F.array_join(F.slice("words", F.col("offset") + 1, length), " ").alias("shingle"))


def _shingle_filter(shingles: DataFrame, bits: int) -> DataFrame:
    """One row with a bitmap of 2^``bits`` bits, as an array of longs, in which every shingle has its bit set."""
    place = F.xxhash64("shingle").bitwiseAND((1 << bits) - 1)
    filled = shingles.select(place.alias("place")).groupBy(F.shiftright("place", 6).alias("slot")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(place & 63 AS int))")).alias("ones"))
    slots = shingles.sparkSession.range(1 << (bits - 6)).withColumnRenamed("id", "slot").join(filled, "slot", "left")
    ordered = F.array_sort(F.collect_list(F.struct("slot", F.coalesce("ones", F.lit(0)).alias("ones"))))
    return slots.agg(ordered["ones"].alias("filter"))


def _shingle_places(docs: DataFrame, shingles: DataFrame, lengths: list[int], bits: int) -> DataFrame:
    """Where documents may hold one of ``shingles``: ``doc_id``, ``text_key``, ``n_words``, ``at``, ``shingle``.

    This is the one pass over the texts. The first place of each document comes back in any case, with a null
    shingle if the filter does not hold it, so that no document gets lost.
    """
    known = keep(_shingle_filter(shingles, bits), "decontamination").scalar()
    longest = lengths[-1]
    following = F.arrays_zip(*(F.slice("words", k + 1, F.size("words")).alias(f"w{k}") for k in range(longest)))
    words = docs.select("doc_id", F.xxhash64("text").alias("text_key"), words_of(F.col("text")).alias("words"))
    sized = words.select("doc_id", "text_key", F.size("words").alias("n_words"), following.alias("following"))
    placed = sized.select("doc_id", "text_key", "n_words", F.posexplode_outer("following").alias("at", "w"))

    def shingle(length: int) -> Column:
        held = F.concat_ws(" ", *(F.col("w").getField(f"w{k}") for k in range(length)))
        place = F.xxhash64(held).bitwiseAND((1 << bits) - 1)
        bit = F.getbit(F.get(known, F.shiftright(place, 6).cast("int")), place.bitwiseAND(63).cast("int"))
        return F.when(F.col("w").getField(f"w{length - 1}").isNotNull() & (bit == 1), held)

    found = placed.select("doc_id", "text_key", "n_words", "at", *(shingle(n).alias(f"s{n}") for n in lengths))
    found = found.where(F.coalesce(*(f"s{n}" for n in lengths)).isNotNull() | (F.coalesce("at", F.lit(0)) == 0))
    return found.select("doc_id", "text_key", "n_words", "at", F.explode(F.array(*(f"s{n}" for n in lengths))).alias("shingle"))


def contaminated_words(docs: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS,
                       shingle_words: int = SHINGLE_WORDS, with_text_key: bool = False) -> DataFrame:
    """Mark the words of documents that belong to a passage of a benchmark item.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and ``text``. A passage is any
    ``window_words`` consecutive words of an item, or the whole item if it has fewer. Returns one row per document:
    ``doc_id``, ``n_words``, ``n_hit`` (words inside passages), ``items`` (sorted ids, as text, of the items found).

    A document that holds a window holds all of its shingles, so the rarest of them, counted over all documents,
    is enough to find candidates. A candidate must leave room for the window before and behind the shingle. It is
    a hit if every other shingle of the window stands at its place too, word for word. A bitmap with a bounded
    size drops nearly all places of a text before anything is shuffled.

    Null and empty texts have no words; with no items, nothing is hit. Rows that repeat a document collapse to one.
    ``with_text_key`` adds ``text_key``, the XXH64 value of the text.
    """
    windows = keep(item_windows(items, window_words), "decontamination")
    shingles = keep(window_shingles(windows, shingle_words), "decontamination")
    lengths = sorted(r[0] for r in shingles.select("length").distinct().collect()) or [1]  # at most shingle_words values
    bits = min(max((32 * shingles.count()).bit_length(), FILTER_BITS[0]), FILTER_BITS[1])
    places = keep(_shingle_places(docs, shingles, lengths, bits), "decontamination")

    held = places.where("shingle IS NOT NULL").select("doc_id", "text_key", "n_words", "at", "shingle")
    uses = held.groupBy("shingle").agg(F.count("*").alias("uses"))
    rarest = Window.partitionBy("window").orderBy(F.coalesce("uses", F.lit(0)), "offset")
    prefixes = shingles.join(uses, "shingle", "left").withColumn("rank", F.row_number().over(rarest)).where("rank = 1")
    start = F.col("at") - F.col("offset")
    candidates = (held.join(keep(prefixes.select("window", "size", "offset", "shingle"), "decontamination"), "shingle")
                  .where((start >= 0) & (start + F.col("size") <= F.col("n_words")))
                  .select("doc_id", "text_key", start.alias("start"), "window").distinct())
    needed = candidates.join(shingles.select("window", "size", "offset", "shingle"), "window").withColumn("at", F.col("start") + F.col("offset"))
    same = [F.col(f"n.{c}").eqNullSafe(F.col(f"h.{c}")) for c in ("doc_id", "text_key", "at", "shingle")]
    hits = (needed.alias("n").join(held.distinct().alias("h"), same)
            .groupBy("n.doc_id", "n.text_key", "n.start", "n.size", "n.window").agg(F.count("*").alias("found"))
            .where(F.col("found") == F.col("size") - F.least(F.col("size"), F.lit(shingle_words)) + 1))

    spans = hits.join(windows.select(F.array_join("words", " ").alias("window"), F.col("item_id").cast("string").alias("item")), "window")
    # Spans in order of their start: each adds the words that lie beyond the furthest end so far.
    covered = F.aggregate(
        F.array_sort(F.collect_set(F.struct("start", (F.col("start") + F.col("size")).alias("end")))),
        F.struct(F.lit(0).alias("words"), F.lit(0).alias("end")),
        lambda s, x: F.struct((s["words"] + F.greatest(x["end"] - F.greatest(x["start"], s["end"]), F.lit(0))).alias("words"),
                              F.greatest(s["end"], x["end"]).alias("end")))["words"]
    found = spans.groupBy(F.col("doc_id").alias("id"), F.col("text_key").alias("key")).agg(
        covered.cast("long").alias("n_hit"), F.array_sort(F.collect_set("item")).alias("items"))
    every = places.where("coalesce(at, 0) = 0").select("doc_id", "text_key", "n_words").distinct()
    return every.join(found, F.col("doc_id").eqNullSafe(F.col("id")) & F.col("text_key").eqNullSafe(F.col("key")), "left").select(
        "doc_id", *(["text_key"] if with_text_key else []), F.greatest("n_words", F.lit(0)).cast("long").alias("n_words"), F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no passage of an item, with or without ``doc_id``."""
    found = contaminated_words(docs, items, with_text_key=True).where("n_hit > 0")
    hit = keep(found.select(F.col("text_key").alias("_hit_text")).distinct(), "decontamination")
    return docs.join(hit, F.xxhash64("text") == F.col("_hit_text"), "left_anti").select(docs.columns)

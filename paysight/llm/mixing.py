"""Mixing sources to target weights, measured in words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysight.llm.common import keep, shuffle_partitions

WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: tuple[int, ...], max_epochs: int) -> DataFrame:
    """Add ``target``, each source's share of all words, to a table with one row per source.

    Sources in code point order, null last, take the weights in turn. A target stops at ``max_epochs`` times the
    source's words, and the rest is shared again by weight. In order of words per weight, the sources that reach
    their limit come first, so one running total finds the share per unit of weight that the others get.
    The table has a row per source, not per document, so one task can order it.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = sources.withColumn("weight", F.get(F.array(*map(F.lit, weights)), place % len(weights)).cast("double"))
    most = max_epochs * F.col("source_size")
    order = Window.orderBy((most / F.col("weight")).asc(), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(most).over(before), F.lit(0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    shares = weighted.select("source", "source_size", "weight", most.cast("double").alias("most"), (left / weight_left).alias("share"),
                             F.row_number().over(order).alias("turn"))
    # The first source in that order that stays below its limit has the share that all later ones get.
    free = F.min(F.when(F.col("most") > F.col("share") * F.col("weight"), F.struct("turn", "share")))
    shares = shares.withColumn("free", free.over(everything)["share"])
    return shares.select("source", "source_size", F.coalesce(F.least("most", F.col("free") * F.col("weight")), "most").alias("target"))


def mix_plan(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """Decide how much of each source a mix takes.

    Returns the sized documents (``doc_id``, ``source``, ``size``, ``key``) and one row per source:
    ``source_size``, ``target``, ``epochs`` (times all of it is taken) and the cut of the last, partial epoch.
    That epoch takes the documents whose hash ``key`` is below ``cut_key``, and ``cut_words`` of the
    ``cut_size`` words that stand at the cut itself.

    Keys are uniform, so equal ranges of keys hold about equally many rows however large a source is. Word totals
    of the ranges give the distributed prefix sums; only the range that a cut falls into is sorted.
    """
    spark = docs.sparkSession
    sized = keep(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                             F.xxhash64(F.lit(seed), "doc_id").alias("key")), "mixing")
    ranges = 8 * shuffle_partitions(spark)
    # The upper 31 bits of the key, moved to start at zero, scaled to the number of ranges.
    key_range = F.shiftright((F.shiftright("key", 33) + (1 << 30)) * ranges, 31)
    ranged = sized.withColumn("range", key_range)
    per_range = keep(ranged.groupBy("source", "range").agg(F.sum("size").alias("words")), "mixing")
    plan = source_targets(per_range.groupBy("source").agg(F.sum("words").alias("source_size")), weights, max_epochs)
    plan = plan.withColumn("budget", F.round("target").cast("long"))
    plan = plan.withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(F.col("budget") / F.col("source_size"))).otherwise(0).cast("long"))
    plan = keep(plan.withColumn("rest", F.col("budget") - F.col("epochs") * F.col("source_size")), "mixing")

    running = Window.partitionBy("source").orderBy("range")
    starts = per_range.withColumn("before", F.sum("words").over(running) - F.col("words"))
    p = plan.select(F.col("source").alias("of"), "rest")
    cut_ranges = starts.join(p, F.col("source").eqNullSafe(F.col("of"))).where("before < rest AND rest <= before + words")
    c = cut_ranges.select("of", F.col("range").alias("cut_range"), "before", "rest")
    inside = ranged.join(c, F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("cut_range")))
    inside = inside.groupBy("of", "key", "before", "rest").agg(F.sum("size").alias("cut_size"))
    at = F.col("before") + F.sum("cut_size").over(Window.partitionBy("of").orderBy("key")) - F.col("cut_size")
    cuts = inside.withColumn("at", at).where("at < rest AND rest <= at + cut_size").select(
        "of", F.col("key").alias("cut_key"), (F.col("rest") - F.col("at")).alias("cut_words"), "cut_size")
    plan = plan.join(cuts, F.col("source").eqNullSafe(F.col("of")), "left").drop("of", "budget", "rest")
    return sized, keep(plan, "mixing")


def _last_epoch(size: Column, key: Column) -> Column:
    """Words of a document that the partial epoch takes."""
    return (F.when(key < F.col("cut_key"), size)
            .when(key == F.col("cut_key"), F.floor(size * F.col("cut_words") / F.col("cut_size")))
            .otherwise(0))


def mix_allocation(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS, seed: int = 42) -> DataFrame:
    """How many words of each document a mix of all sources takes, repeats counted.

    ``docs`` needs ``doc_id``, ``source`` and ``text``. Returns ``doc_id``, ``source``, ``size``,
    ``source_size``, ``target`` and ``taken``. The document at a source's cut gives only the words that are still
    missing, so the sum over a source is its target to the word. Rows that repeat a ``doc_id`` share the cut between
    them. Documents without words take part with zero; a null source is a source of its own.
    """
    sized, plan = mix_plan(docs, weights, max_epochs, seed)
    plan = plan.withColumnRenamed("source", "of")
    taken = F.col("epochs") * F.col("size") + _last_epoch(F.col("size"), F.col("key"))
    return sized.join(plan, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "source", "size", "source_size", "target", taken.cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS, seed: int = 42) -> DataFrame:
    """The mixed corpus: rows of ``docs``, each as many times as the mix takes it.

    Texts stay whole. The document at a source's cut joins the last epoch when at least half of it fits.
    Texts are read once and not shuffled, as the cut is one key per source. Documents without words are left out.
    """
    _, plan = mix_plan(docs, weights, max_epochs, seed)
    plan = plan.select(F.col("source").alias("_of"), F.col("epochs").alias("_epochs"), F.col("cut_key").alias("_cut"),
                       (2 * F.col("cut_words") >= F.col("cut_size")).alias("_cut_fits"))
    key = F.xxhash64(F.lit(seed), "doc_id")
    last = (key < F.col("_cut")) | ((key == F.col("_cut")) & F.col("_cut_fits"))
    copies = F.col("_epochs") + F.coalesce(last, F.lit(False)).cast("int")
    has_words = F.coalesce(F.col("text").rlike(WORD), F.lit(False))
    joined = docs.where(has_words).join(plan, F.col("source").eqNullSafe(F.col("_of")))
    return joined.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), copies.cast("int")))).select(docs.columns)

"""Corpus operators applied to the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysight.llm import (decontamination, exact_dedup, filter_audit, language_id, line_dedup, mixing, personal_data, quality, ranked_search,
                          simhash_dedup, token_counts, token_shards, toxicity)
from paysight.llm.common import read_table

#: One part in three of all documents, by checksum of doc_id, is held out from learning.
HELD_OUT = "crc32(cast(doc_id AS string)) % 3 = 1"
#: For quality labels it is one part in five.
QUALITY_HELD_OUT = "crc32(cast(doc_id AS string)) % 5 = 0"


def mix_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that a 5:2:1 mix of all sources takes from each document."""
    allocation = mixing.mix_allocation(read_table(spark, base_dir, "documents"))
    return allocation.select("doc_id", "size", "source_size", "target", "taken")


def exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents are copies of one text, and which copy stays."""
    return exact_dedup.exact_duplicates(read_table(spark, base_dir, "documents"))


def benchmark_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document lie in ten-word passages of benchmark items."""
    marked = decontamination.contaminated_words(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
    return marked.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                         F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def simhash_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate group of each document by SimHash of three-word shingles, three bits apart at most."""
    return simhash_dedup.near_duplicate_groups(read_table(spark, base_dir, "documents"))


def predicted_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of each document, learned from the labelled documents that are not held out."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", F.expr(HELD_OUT).alias("held_out"), "text", "lang")
    return language_id.predicted_languages(docs.drop("lang"), docs.where("NOT held_out").select("text", "lang")).drop("text")


def token_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens of each document; the tokenizer's file is found through ``TOKENIZER_DIR``."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_counts.token_counts(read_table(spark, base_dir, "documents"), model_file)


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of each document, learned from the labelled documents that are not held out."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", F.expr(HELD_OUT).alias("held_out"), "text")
    labelled = toxicity.labelled_sample(docs, read_table(spark, base_dir, "labels").where(f"NOT ({HELD_OUT})"))
    return toxicity.toxicity_scores(docs, labelled).drop("text")


def personal_data_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in each document: counts by kind, and all spans as text."""
    found = personal_data.personal_data(read_table(spark, base_dir, "documents"))

    def joined(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, personal_data.PATTERNS),
                        F.sha2(joined("base"), 256).alias("base_sha256"), joined("spans").alias("spans"))


def without_repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Texts without the lines that repeat, exactly or nearly, in other places."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs)


def token_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """All texts as token sequences in training order; the vocabulary is found through ``TOKENIZER_DIR``."""
    vocabulary_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return token_shards.write_token_shards(read_table(spark, base_dir, "documents"), vocabulary_file)


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of each document, learned from the labelled documents that are not held out."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", F.expr(QUALITY_HELD_OUT).alias("held_out"), "text")
    labelled = quality.labelled_sample(docs, read_table(spark, base_dir, "labels").where(f"NOT ({QUALITY_HELD_OUT})"))
    return quality.quality_scores(docs, labelled).drop("text")


def filter_interactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """What five text filters remove per language, in every order in which they can be applied."""
    return filter_audit.filter_audit(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))


def benchmark_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 50 documents that score highest for the terms of each benchmark item, where its text may come from."""
    return ranked_search.ranked_search(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))

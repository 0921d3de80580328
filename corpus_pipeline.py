"""From raw documents to token shards for training: identify, deduplicate, decontaminate, mix and tokenize.

Every stage takes the session, the documents that the stage before it kept and the folder of the other tables.
``run`` writes each stage's result and gives the next one what was written.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysight.llm import decontamination, language_id, mixing, simhash_dedup, token_shards
from paysight.llm.common import keep, read_table


def identify_language(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents without letters, and fill in ``lang`` where it is missing.

    If no document has a ``lang`` to learn from, it stays null.
    """
    predicted = language_id.predicted_languages(docs, docs.select("text", "lang"))
    known = predicted.where((F.col("lang_pred") != language_id.UNKNOWN) | F.col("text").rlike(r"\p{L}"))
    return known.withColumn("lang", F.coalesce("lang", F.nullif("lang_pred", F.lit(language_id.UNKNOWN)))).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group whose SimHash fingerprints are linked."""
    return simhash_dedup.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return decontamination.drop_contaminated(docs, read_table(spark, base_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Take documents of every source, repeated if need be, until its share of the mix is reached."""
    return mixing.mixed_documents(docs)


def write_token_shards(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Write the mix as token sequences in training order; the vocabulary is found through ``TOKENIZER_DIR``."""
    return token_shards.write_token_shards(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("identify_language", identify_language),
    ("drop_near_duplicates", drop_near_duplicates),
    ("drop_contaminated", drop_contaminated),
    ("mix_sources", mix_sources),
    ("write_token_shards", write_token_shards),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns one row per token sequence."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, base_dir), f"corpus-{name.replace('_', '-')}")
    return docs

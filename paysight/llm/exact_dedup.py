"""Exact duplicate texts, found by counting quotient filters and confirmed byte by byte."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysight.llm.common import ascii_lower, keep, shuffle_partitions


def normalised(text: Column) -> Column:
    """The form in which texts are compared: A-Z lower-cased, null as empty."""
    return ascii_lower(F.coalesce(text, F.lit("")))


def repeated_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """Values that occur more than once in the one long column of ``fingerprints``.

    Every partition builds a counting quotient filter: the upper bits of a fingerprint (the quotient) choose a run,
    and the run keeps the sorted remainders with their counts. Runs with the same quotient are merged across
    partitions, which loses nothing. A fingerprint that fills a third of all rows is one counter per partition.
    """
    name = fingerprints.columns[0]
    quotient_bits = math.ceil(math.log2(16 * shuffle_partitions(fingerprints.sparkSession)))
    remainder_bits = np.uint64(64 - quotient_bits)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = [b.column(0).to_numpy(zero_copy_only=False) for b in batches if b.num_rows]
        if not columns:
            return
        values, counts = np.unique(np.concatenate(columns).astype("i8").view("u8"), return_counts=True)
        quotients = values >> remainder_bits
        starts = np.flatnonzero(np.concatenate(([True], quotients[1:] != quotients[:-1])))
        offsets = pa.array(np.append(starts, len(values)), pa.int32())
        remainders = values & ((np.uint64(1) << remainder_bits) - np.uint64(1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(quotients[starts].astype("i8")),
             pa.ListArray.from_arrays(offsets, pa.array(remainders.view("i8"))),
             pa.ListArray.from_arrays(offsets, pa.array(counts.astype("i8")))],
            names=["quotient", "remainders", "counts"])

    def merge(runs: pa.Table) -> pa.Table:
        remainders = runs.column("remainders").combine_chunks().flatten().to_numpy()
        counts = runs.column("counts").combine_chunks().flatten().to_numpy()
        order = np.argsort(remainders, kind="stable")
        remainders = remainders[order]
        starts = np.flatnonzero(np.concatenate(([True], remainders[1:] != remainders[:-1])))
        repeated = remainders[starts][np.add.reduceat(counts[order], starts) > 1]
        quotient = np.uint64(runs.column("quotient")[0].as_py())
        return pa.table({name: ((quotient << remainder_bits) | repeated.view("u8")).view("i8")})

    filters = fingerprints.mapInArrow(build, "quotient long, remainders array<long>, counts array<long>")
    return filters.groupBy("quotient").applyInArrow(merge, f"{name} long")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents whose texts are equal but for the case of A-Z.

    ``docs`` needs ``doc_id`` and ``text``. Returns one row per document: ``doc_id``, ``keep_id`` (the largest
    ``doc_id`` with that text), ``group_size``, ``kept`` and ``text_sha256`` of the normalised text.

    Only texts whose fingerprint repeats are compared, in full, so equal fingerprints of different texts do no harm.
    Copies are counted inside every task before they are shuffled. Null equals the empty text. Rows that repeat the
    largest ``doc_id`` are all kept, as are copies of a text for which no row has an id.
    """
    text = normalised(F.col("text"))
    digests = keep(docs.select("doc_id", F.xxhash64(text).alias("fingerprint"), F.sha2(text, 256).alias("text_sha256")), "exact-dedup")
    repeated = keep(repeated_fingerprints(digests.select("fingerprint")), "exact-dedup")
    suspects = docs.select("doc_id", text.alias("text")).withColumn("fingerprint", F.xxhash64("text"))
    groups = (suspects.join(repeated, "fingerprint", "left_semi")
              .groupBy("text").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
              .where("group_size > 1")
              .select(F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"))
    alone = F.col("group_size").isNull()
    keep_id = F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id"))
    return digests.join(keep(groups, "exact-dedup"), "text_sha256", "left").select(
        "doc_id", keep_id.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"), "text_sha256")

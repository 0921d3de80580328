"""Token ids of a corpus in training order, as binary shards that are read sequentially."""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysight.llm.common import keep
from paysight.storage import new_output_dir

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SEQUENCE_TOKENS = 1024
SHARD_SEQUENCES = 65536
#: Stands behind every record, so a record takes 2 * SEQUENCE_TOKENS + 2 bytes.
RECORD_END = "\n\n"
ROUNDS = 6


def read_ranks(vocabulary_file: str) -> dict[bytes, int]:
    with open(vocabulary_file, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in file if line.strip())}


def permuted(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """The place of each index in a keyed permutation of 0 .. ``size`` - 1.

    A Feistel network permutes the next larger power of four. Places beyond ``size`` go through it again until they
    fall inside (cycle-walking), which takes fewer than four passes on average.
    """
    half = np.uint64(max(1, (max(size - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    place = index.astype(np.uint64)
    todo = np.ones(len(place), dtype=bool)
    while todo.any():
        left, right = place[todo] >> half, place[todo] & mask
        for i in range(ROUNDS):
            mixed = (right + np.uint64((key + 0x9E3779B97F4A7C15 * (i + 1)) % (1 << 64))) * np.uint64(0xBF58476D1CE4E5B9)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
            left, right = right, left ^ ((mixed ^ (mixed >> np.uint64(32))) & mask)
        place[todo] = (left << half) | right
        todo = place >= np.uint64(size)
    return place.astype(np.int64)


def packed_sequences(docs: DataFrame, ranks: dict[bytes, int], length: int) -> DataFrame:
    """Tokens of all texts, one after the other, cut into sequences of ``length``.

    Every text ends with the id after the last rank. The last sequence of a task is filled up with that id.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    end = len(ranks)
    schema = pa.schema([("task", pa.int32()), ("number", pa.int64()), ("n_tokens", pa.int32()),
                        ("doc_ids", pa.list_(pa.int64())), ("tokens", pa.binary())])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=shared.value, special_tokens={})
        task, number = TaskContext.get().partitionId(), 0
        record, filled, ids = np.full(length, end, dtype="<u2"), 0, []
        for batch in batches:
            rows = []
            for doc_id, text in zip(*map(pa.Array.to_pylist, batch.columns)):
                if not text:
                    continue
                tokens = np.array([*encoding.encode_ordinary(text), end], dtype="<u2")
                while len(tokens):
                    taken = tokens[:length - filled]
                    record[filled:filled + len(taken)] = taken
                    filled += len(taken)
                    ids.append(doc_id)
                    tokens = tokens[len(taken):]
                    if filled == length:
                        rows.append((task, number, filled, ids, record.tobytes()))
                        number, filled, ids = number + 1, 0, []
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
        if filled:
            record[filled:] = end
            row = (task, number, filled, ids, record.tobytes())
            yield pa.RecordBatch.from_arrays([pa.array([c], f.type) for c, f in zip(row, schema)], schema=schema)

    return docs.select("doc_id", "text").mapInArrow(pack, "task int, number long, n_tokens int, doc_ids array<long>, tokens binary")


def write_token_shards(docs: DataFrame, vocabulary_file: str, path: str | None = None, key: int = 42,
                       length: int = SEQUENCE_TOKENS, shard_sequences: int = SHARD_SEQUENCES) -> DataFrame:
    """Tokenize ``docs`` and write its sequences in a keyed random order.

    ``docs`` needs ``doc_id`` and ``text``; ``vocabulary_file`` has ranks for tiktoken, 65,535 at most. Shards are
    written to ``path``, or else to a new folder under ``spark.checkpoint.dir``: the folder ``shard=n`` has one
    file with the sequences of slots n * ``shard_sequences`` and up, in order, as little-endian 16-bit ids. All records
    take the same number of bytes, so training can go on from any slot.

    Returns one row per sequence: ``slot``, ``shard``, ``offset`` (bytes into the file), ``n_tokens``, ``doc_ids`` (of the
    texts in it, in order), ``tokens`` and ``path``. Null and empty texts have no tokens. Repeated rows are
    written as often as they occur.
    """
    spark = docs.sparkSession
    ranks = read_ranks(vocabulary_file)
    if len(ranks) > 65535:
        raise ValueError("token ids need more than 16 bits")
    path = path or new_output_dir(spark, "token-shards")
    sequences = keep(packed_sequences(docs, ranks, length), "token-shards")
    # One row per task that packed texts.
    tasks = keep(sequences.groupBy("task").agg(F.count("*").alias("n")), "token-shards")
    total = tasks.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    before = tasks.select("task", (F.sum("n").over(Window.orderBy("task")) - F.col("n")).alias("before"))

    @F.pandas_udf("long")
    def slot(index: pd.Series) -> pd.Series:
        return pd.Series(permuted(index.to_numpy(), total, key))

    shard = F.floor(F.col("slot") / shard_sequences).cast("int")
    placed = sequences.join(before, "task").withColumn("slot", slot(F.col("before") + F.col("number"))).withColumn("shard", shard)
    if total:
        records = placed.select("shard", "slot", "tokens").repartitionById(-(-total // shard_sequences), F.col("shard"))
        (records.sortWithinPartitions("shard", "slot").select("shard", F.col("tokens").cast("string").alias("value"))
         .write.partitionBy("shard").option("lineSep", RECORD_END).text(path))
    offset = (F.col("slot") - F.col("shard").cast("long") * shard_sequences) * (2 * length + len(RECORD_END))
    return placed.select("slot", "shard", offset.alias("offset"), "n_tokens", "doc_ids", "tokens", F.lit(path).alias("path"))


def decode_shard(content: bytes, length: int = SEQUENCE_TOKENS) -> np.ndarray:
    """The sequences in the bytes of a shard, or of any run of whole records, as rows of ids."""
    return np.frombuffer(content, dtype="<u2").reshape(-1, length + len(RECORD_END) // 2)[:, :length]

"""Near-duplicate documents by SimHash, with pigeonring filtering of the candidates."""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysight.llm.common import LOWER, UPPER, keep
from paysight.llm.components import connected_components

HASH_SEED = 42
VOTE_BLOCK = 65536
ASCII_LOWER = bytes.maketrans(UPPER.encode(), LOWER.encode())


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of a text as a signed 64-bit number.

    Words are runs without ASCII white space, A-Z lower-cased. A bit is set when more than half of the shingles'
    XXH64 values have it, repeats included. A text shorter than a shingle counts as one; no words give zero.
    """
    words = (text or "").encode().translate(ASCII_LOWER).split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    total = len(words) - width + 1
    hashes = map(partial(xxhash.xxh64_intdigest, seed=HASH_SEED),
                 map(b" ".join, zip(*(words[i:] for i in range(width)))))
    votes = np.zeros(64, dtype=np.int64)
    for start in range(0, total, VOTE_BLOCK):
        n = min(VOTE_BLOCK, total - start)
        block = np.fromiter(hashes, dtype="<u8", count=n)
        votes += np.unpackbits(block.view(np.uint8).reshape(n, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > total, bitorder="little").view("<i8")[0])


def fingerprint_column(text: Column, shingle_words: int) -> Column:
    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return fingerprints(text)


def _segments(max_bits: int) -> list[tuple[int, int]]:
    """(lowest bit, width) of ``max_bits`` + 1 segments that cover 64 bits."""
    m = max_bits + 1
    return [(64 * i // m, 64 * (i + 1) // m - 64 * i // m) for i in range(m)]


def _mask(low: int, width: int) -> int:
    value = ((1 << width) - 1) << low
    return value - (1 << 64) if value >> 63 else value


def _ring_keys(fingerprint: Column, max_bits: int) -> Column:
    """Join keys such that fingerprints ``max_bits`` apart or closer share at least one.

    Around the ring of segments, some segment starts a chain whose first l segments differ in at most l - 1 bits
    together, for every l. So that first segment is identical, and one half of the next one is too. Each key
    holds the segment and half as ``slot``, and those bits.
    """
    segments = _segments(max_bits)
    keys = []
    for i, (low, width) in enumerate(segments):
        first = F.shiftrightunsigned(fingerprint, low).bitwiseAND(_mask(0, width))
        if len(segments) == 1:
            return F.array(F.struct(F.lit(0).alias("slot"), first.alias("bits")))
        next_low, next_width = segments[(i + 1) % len(segments)]
        half = next_width // 2
        for h, (low2, width2) in enumerate(((next_low, half), (next_low + half, next_width - half))):
            rest = F.shiftrightunsigned(fingerprint, low2).bitwiseAND(_mask(0, width2))
            keys.append(F.struct(F.lit(2 * i + h).alias("slot"), F.shiftleft(first, width2).bitwiseOR(rest).alias("bits")))
    return F.array(*keys)


def _chain_holds(difference: Column, slot: Column, max_bits: int) -> Column:
    """True where every chain that begins at the key's segment keeps to its budget.

    Checking the short chains first drops most candidates; the last chain is the whole ring, the Hamming distance.
    """
    segments = _segments(max_bits)
    chains = F.lit(True)
    for i, first in enumerate(segments):
        mask, within = _mask(*first), F.lit(True)
        for length in range(2, len(segments)):
            mask |= _mask(*segments[(i + length - 1) % len(segments)])
            within &= F.bit_count(difference.bitwiseAND(mask)) <= length - 1
        chains &= (F.shiftright(slot, 1) != i) | within
    return chains & (F.bit_count(difference) <= max_bits)


def linked_fingerprints(fingerprints: DataFrame, max_bits: int, least_size_ratio: float = 0.0) -> DataFrame:
    """Pairs (``a``, ``b``) of nodes whose fingerprints differ in ``max_bits`` bits or fewer.

    ``fingerprints`` has one row (``fingerprint``, ``node``) per distinct fingerprint. A pair may come up more
    than once. Only linked pairs leave the join. With ``least_size_ratio``, the smaller ``size`` of a pair must be at
    least that share of the larger one.
    """
    sizes = ["size"] if least_size_ratio else []
    keyed = fingerprints.select("fingerprint", "node", *sizes, F.explode(_ring_keys(F.col("fingerprint"), max_bits)).alias("k"))
    keyed = keyed.select("fingerprint", "node", *sizes, "k.slot", "k.bits")
    x, y = keyed.alias("x"), keyed.alias("y")
    near = _chain_holds(F.col("x.fingerprint").bitwiseXOR(F.col("y.fingerprint")), F.col("x.slot"), max_bits)
    if least_size_ratio:
        near = (F.least("x.size", "y.size") >= least_size_ratio * F.greatest("x.size", "y.size")) & near
    same_key = (F.col("x.slot") == F.col("y.slot")) & (F.col("x.bits") == F.col("y.bits"))
    return x.join(y, same_key & (F.col("x.node") < F.col("y.node")) & near).select(
        F.col("x.node").alias("a"), F.col("y.node").alias("b"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked, directly or through others.

    ``docs`` needs ``doc_id`` and ``text``. Returns one row per document: ``doc_id``, ``fingerprint`` (16
    hexadecimal digits) and ``component_id``, the smallest ``doc_id`` of the group.

    Texts with one fingerprint are linked without a comparison, so a group of copies costs one row however large
    it is. Null and empty texts have fingerprint zero and are linked like others. Repeated rows come back repeated.
    A row without ``doc_id`` takes the group of its fingerprint, or null if no row there has an id.
    """
    marked = keep(docs.select("doc_id", fingerprint_column(F.col("text"), shingle_words).alias("fingerprint")), "simhash")
    distinct = keep(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "simhash")
    links = linked_fingerprints(distinct.where("node IS NOT NULL"), max_bits)
    groups = distinct.join(connected_components(links, "simhash"), "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id"))
    return marked.join(groups, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """The rows of ``docs`` that stay when each group keeps its document with the smallest ``doc_id``.

    A ``doc_id`` names one document: if several rows have it, one stays, the same in every run. Rows without
    ``doc_id`` stay, as they can't be named in a group.
    """
    groups = near_duplicate_groups(docs.where("doc_id IS NOT NULL"), shingle_words, max_bits)
    marked = keep(groups.groupBy("doc_id").agg(F.bool_or(F.col("doc_id") != F.col("component_id")).alias("dropped"), F.count("*").alias("uses"))
                  .where("dropped OR uses > 1"), "simhash")
    once = docs.join(marked, "doc_id", "left_anti").select(docs.columns)
    repeated = docs.join(marked.where("NOT dropped"), "doc_id", "left_semi")
    # Every task hands on one row of an id at most, however often it is repeated.
    first = repeated.groupBy("doc_id").agg(F.min_by(F.struct(*docs.columns), F.xxhash64(*docs.columns)).alias("row"))
    return once.unionByName(first.select("row.*"))

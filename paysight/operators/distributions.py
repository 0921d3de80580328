"""Distributions behind the profiling charts, as tables: histograms, densities, samples."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysight.functions.columns import log_positive, nan_to_null
from paysight.functions.stats import exact_quantiles, long_values
from paysight.schema import AMOUNT, CUSTOMER, VALUE


def histogram(values: DataFrame, bins: int, name_col: str = "column_name", value_col: str = "v",
              with_median: bool = True) -> DataFrame:
    """Equal-width histogram of each group of a long (name, value) table.

    Bins split [min, max] of the non-null values into ``bins`` equal widths with
    edges ``min + i * width``; bin i covers [low, high) and the last bin also
    holds the maximum. A constant column spans min - 0.5 to min + 0.5. Every bin
    appears, empty ones with count 0. Values are counted with map-side partial
    aggregation, so only groups x bins rows are shuffled.
    """
    v = F.col(value_col)
    present = values.where(v.isNotNull())
    rng = present.groupBy(name_col).agg(F.min(v).alias("_min"), F.max(v).alias("_max"))
    rng = rng.select(
        name_col,
        F.when(F.col("_min") == F.col("_max"), F.col("_min") - 0.5).otherwise(F.col("_min")).alias("_lo"),
        F.when(F.col("_min") == F.col("_max"), F.col("_max") + 0.5).otherwise(F.col("_max")).alias("_hi"),
    ).withColumn("_width", (F.col("_hi") - F.col("_lo")) / bins)

    def edge(i):
        return F.when(i >= bins, F.col("_hi")).otherwise(i * F.col("_width") + F.col("_lo"))

    # rng has one row per column.
    placed = present.join(F.broadcast(rng), name_col)
    guess = F.least(F.greatest(F.floor((v - F.col("_lo")) / F.col("_width")).cast("int") + 1, F.lit(1)), F.lit(bins))
    placed = placed.withColumn("_g", guess)
    # Correct rounding at the edges so that low <= v < high holds exactly.
    fixed = (
        F.when((v < edge(F.col("_g") - 1)) & (F.col("_g") > 1), F.col("_g") - 1)
        .when((v >= edge(F.col("_g"))) & (F.col("_g") < bins), F.col("_g") + 1)
        .otherwise(F.col("_g"))
    )
    counts = placed.groupBy(name_col, fixed.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = rng.select("*", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin")).select(
        name_col, "bin", edge(F.col("bin") - 1).alias("low"), edge(F.col("bin")).alias("high"),
    )
    out = grid.join(counts, [name_col, "bin"], "left").select(
        name_col, "bin", "low", "high", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
    )
    if with_median:
        med = exact_quantiles(present, value_col, {"median": 0.5}, by=[name_col]).select(name_col, "median")
        out = out.join(F.broadcast(med), name_col, "left")
    return out


def amount_histogram(df: DataFrame, bins: int = 100, columns: Sequence[str] = (AMOUNT, VALUE)) -> DataFrame:
    cleaned = df.select(*[nan_to_null(F.col(c)).alias(c) for c in columns])
    return histogram(long_values(cleaned, list(columns)), bins)


def log_histogram(df: DataFrame, bins: int = 60) -> DataFrame:
    """ln(1 + x) of positive amounts and of every value."""
    logs = df.select(
        log_positive(nan_to_null(F.col(AMOUNT))).alias("log_amount"),
        F.log1p(nan_to_null(F.col(VALUE))).alias("log_value"),
    )
    return histogram(long_values(logs, ["log_amount", "log_value"]), bins)


def activity_histogram(counts: DataFrame, bins: int = 50, n: str = "n") -> DataFrame:
    return histogram(long_values(counts.select(n), [n]).withColumn("column_name", F.lit("transactions")), bins)


def rfm_histogram(rfm: DataFrame, bins: int = 50) -> DataFrame:
    return histogram(long_values(rfm, ["recency", "frequency", "monetary"]), bins)


def kernel_density(values: DataFrame, points: int = 200, name_col: str = "column_name",
                   value_col: str = "v") -> DataFrame:
    """Gaussian kernel density of each group at ``points`` evenly spaced x.

    Bandwidth h = s n^(-1/5) (s the sample deviation); x runs from min - 3h to
    max + 3h. Groups with s = 0 or fewer than two values are skipped. Values are
    first reduced to distinct values with weights, then each distinct value is
    evaluated against the fixed grid of its own group (an equi-join on the group
    name with a broadcast grid of groups x points rows).
    """
    v = F.col(value_col)
    present = values.where(v.isNotNull())
    stats = present.groupBy(name_col).agg(
        F.count(v).alias("_n"), F.stddev_samp(v).alias("_s"), F.min(v).alias("_min"), F.max(v).alias("_max"),
    ).where((F.col("_n") >= 2) & (F.col("_s") > 0))
    stats = stats.withColumn("_h", F.col("_s") * F.pow(F.col("_n").cast("double"), -0.2))
    lo = F.col("_min") - 3 * F.col("_h")
    hi = F.col("_max") + 3 * F.col("_h")
    grid = stats.select(
        name_col, "_n", "_h", lo.alias("_xlo"), hi.alias("_xhi"),
        F.explode(F.sequence(F.lit(1), F.lit(points))).alias("point"),
    ).select(
        name_col, "_n", "_h", "point",
        (F.col("_xlo") + (F.col("point") - 1) * (F.col("_xhi") - F.col("_xlo")) / (points - 1)).alias("x"),
    )
    weighted = present.groupBy(name_col, v.alias("_v")).agg(F.count(F.lit(1)).alias("_w"))
    z = (F.col("x") - F.col("_v")) / F.col("_h")
    kernel = F.col("_w") * F.exp(-z * z / 2)
    # grid has groups x points rows.
    dens = weighted.join(F.broadcast(grid), name_col).groupBy(name_col, "point", "x", "_n", "_h").agg(
        F.sum(kernel).alias("_k")
    )
    return dens.select(
        name_col, "point", "x",
        (F.col("_k") / F.col("_n") / (F.col("_h") * math.sqrt(2 * math.pi))).alias("density"),
    )


def rfm_density(rfm: DataFrame, points: int = 200) -> DataFrame:
    return kernel_density(long_values(rfm, ["recency", "frequency", "monetary"]), points)


def hash_sample(df: DataFrame, n: int, seed: int = 42, key: str = CUSTOMER) -> DataFrame:
    """Exactly min(n, rows) rows without replacement, repeatable for ``seed``.

    Rows are ordered by a seeded hash of the key (ties by key) and the first n
    kept: a distributed top-n, so each task keeps at most n rows.
    """
    return df.orderBy(F.xxhash64(F.lit(seed), F.col(key)), F.col(key)).limit(n)


def rfm_sample(rfm: DataFrame, n: int = 2000, seed: int = 42) -> DataFrame:
    return hash_sample(rfm, n, seed).select(CUSTOMER, "recency", "frequency", "monetary")

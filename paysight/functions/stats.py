"""Distributed statistics that Spark has no single exact built-in for.

Exact percentiles and running totals over a sorted column are computed without
gathering a whole column in one task or on the driver: values are first reduced
to distinct values with multiplicities, then split into value buckets at
approximate cut points, so each window sorts only one bucket. Only per-bucket
totals (groups x buckets rows) are broadcast.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

def bucket_count(df: DataFrame) -> int:
    """One value bucket per shuffle partition, the number that the cluster is tuned to for its data."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _bucketed(df: DataFrame, by: Sequence[str], key: str, buckets: int | None) -> DataFrame:
    """Attach ``_b``, a bucket number that never decreases as ``key`` grows."""
    if buckets is None:
        buckets = bucket_count(df)
    if buckets <= 1:
        return df.withColumn("_b", F.lit(0))
    fracs = [i / buckets for i in range(1, buckets)]
    cuts = df.groupBy(*by).agg(
        F.percentile_approx(F.col(key).cast("double"), fracs, 20 * buckets).alias("_cuts")
    )
    # One row of at most `buckets` cut points per group.
    joined = df.crossJoin(F.broadcast(cuts)) if not by else df.join(F.broadcast(cuts), list(by))
    bucket = F.size(F.filter("_cuts", lambda c: c < F.col(key).cast("double")))
    return joined.withColumn("_b", bucket).drop("_cuts")


def running_totals(
    df: DataFrame,
    order_cols: Sequence[str],
    sum_cols: Sequence[str],
    by: Sequence[str] = (),
    buckets: int | None = None,
) -> DataFrame:
    """Inclusive running sums of ``sum_cols`` in ascending ``order_cols`` order
    within each ``by`` group, as ``cum_<col>`` columns.

    Rows are summed one at a time in order (a rows frame), so ``order_cols``
    should identify a row within its group. The first order column must be
    numeric; it decides the bucket. There are as many buckets per group as shuffle
    partitions unless ``buckets`` says otherwise. Bucket totals are broadcast, so
    ``by`` is for few groups (columns, classes), not for customers.
    """
    by = list(by)
    b = _bucketed(df, by, order_cols[0], buckets)
    totals = b.groupBy(*by, "_b").agg(*[F.sum(c).alias(f"_bt_{c}") for c in sum_cols])
    before = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *by, "_b",
        *[F.coalesce(F.sum(f"_bt_{c}").over(before), F.lit(0)).alias(f"_off_{c}") for c in sum_cols],
    )
    # offsets has one row per (group, bucket).
    b = b.join(F.broadcast(offsets), by + ["_b"])
    inside = (
        Window.partitionBy(*by, "_b")
        .orderBy(*[F.col(c) for c in order_cols])
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    out = b
    for c in sum_cols:
        out = out.withColumn(f"cum_{c}", F.col(f"_off_{c}") + F.sum(c).over(inside))
    return out.drop("_b", *[f"_off_{c}" for c in sum_cols])


def exact_quantiles(
    df: DataFrame,
    value: str,
    probs: Mapping[str, float],
    by: Sequence[str] = (),
    buckets: int | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Exact percentiles with linear interpolation between the two nearest ranks
    (the median of 1, 2, 3, 10 is 2.5), over the non-null values of ``value``.

    Returns one row per ``by`` group that has a value: the group columns,
    ``n`` (the non-null count) and one double column per entry of ``probs``.
    With ``weight``, a column of whole numbers, a row counts as so many rows.
    Without ``by`` there is always one row, with ``n`` 0 and nulls if there is no value.
    """
    by = list(by)
    v = F.col(value).cast("double")
    counts = (
        df.where(v.isNotNull())
        .groupBy(*by, v.alias("_v"))
        .agg((F.sum(weight) if weight else F.count(F.lit(1))).alias("_w"))
    )
    ranked = running_totals(counts, ["_v"], ["_w"], by, buckets)
    ranked = ranked.withColumn("_start", F.col("cum__w") - F.col("_w"))
    n_per_group = counts.groupBy(*by).agg(F.sum("_w").alias("n"))
    ranked = ranked.join(F.broadcast(n_per_group), by) if by else ranked.crossJoin(F.broadcast(n_per_group))

    def rank_pos(p: float) -> Column:
        return (F.col("n") - 1).cast("double") * F.lit(float(p))

    def holds(k: Column) -> Column:
        return (F.col("_start") <= k) & (k < F.col("cum__w"))

    picks = []
    flags = []
    for name, p in probs.items():
        lo = F.floor(rank_pos(p))
        hi = F.ceil(rank_pos(p))
        flags += [holds(lo), holds(hi)]
        picks += [
            F.max(F.when(holds(lo), F.col("_v"))).alias(f"_lo_{name}"),
            F.max(F.when(holds(hi), F.col("_v"))).alias(f"_hi_{name}"),
            F.first(rank_pos(p) - lo).alias(f"_t_{name}"),
        ]
    any_flag = flags[0]
    for f in flags[1:]:
        any_flag = any_flag | f
    chosen = ranked.where(any_flag).groupBy(*by, "n").agg(*picks)
    out = [*by, "n"]
    for name in probs:
        lo_v, hi_v, t = F.col(f"_lo_{name}"), F.col(f"_hi_{name}"), F.col(f"_t_{name}")
        out.append(F.when(lo_v == hi_v, lo_v).otherwise(lo_v + (hi_v - lo_v) * t).alias(name))
    quantiles = chosen.select(*out)
    if by:
        return quantiles
    return quantiles.agg(F.coalesce(F.max("n"), F.lit(0)).alias("n"), *(F.max(name).alias(name) for name in probs))


def long_values(df: DataFrame, columns: Sequence[str], name_col: str = "column_name",
                value_col: str = "v") -> DataFrame:
    """Unpivot ``columns`` into (name_col, value_col) rows, as doubles."""
    return df.select(
        F.explode(
            F.array(*[
                F.struct(F.lit(c).alias(name_col),
                         F.col("`" + c.replace("`", "``") + "`").cast("double").alias(value_col))
                for c in columns
            ])
        ).alias("_kv")
    ).select(f"_kv.{name_col}", f"_kv.{value_col}")

"""Binning of candidate fraud predictors: weight of evidence, information value
and population stability between two periods.

Amount is cut at its exact deciles; categorical fields get one bin per exact
text value. Every transaction falls into exactly one bin of every feature
(nulls form bin ``missing``), so all features are binned in one pass: each row
is unpivoted into (feature, bin) pairs and the pairs are counted with a
map-side partial aggregation. The shuffle carries at most one row per
(task, feature, bin), whatever the table size or skew of the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysight.functions.columns import nan_to_null
from paysight.functions.stats import exact_quantiles
from paysight.schema import AMOUNT, CATEGORY, CHANNEL, FRAUD, PRICING, PROVIDER

CATEGORICAL_PREDICTORS = [CATEGORY, CHANNEL, PROVIDER, PRICING]
MISSING_BIN = "missing"
# Deciles cut a numeric predictor into ten bins.
DECILES = {f"c{i}": i / 10 for i in range(1, 10)}
# Added to every bin count so that empty sides give finite logarithms.
SMOOTHING = 0.5
# Information value above which a predictor counts as strong.
STRONG_IV = 0.3


def decile_cuts(df: DataFrame, column: str = AMOUNT, weight: str | None = None) -> DataFrame:
    """One row holding ``_cuts``: the exact 10th..90th percentiles of ``column``
    (NaN as null, linear interpolation). A row counts ``weight`` times."""
    values = df.select(nan_to_null(column).alias("_x"), (F.col(weight) if weight else F.lit(1)).alias("_n"))
    q = exact_quantiles(values, "_x", DECILES, weight="_n").select(F.array(*[F.col(k) for k in DECILES]).alias("_cuts"))
    # A column with no value still gets its one row, with no cuts.
    one = df.sparkSession.range(1).join(q, how="left")
    return one.select(F.coalesce("_cuts", F.array().cast("array<double>")).alias("_cuts"))


def numeric_bin(v: Column) -> Column:
    """struct(bin, lower, upper) of ``v`` against the cut array ``_cuts``."""
    k = F.size(F.filter("_cuts", lambda c: c < v))
    n = F.size("_cuts")
    lower = F.when(k > 0, F.element_at("_cuts", k))
    upper = F.when(k < n, F.element_at("_cuts", k + 1))
    return F.when(v.isNull(), F.struct(F.lit(MISSING_BIN).alias("bin"),
                                       F.lit(None).cast("double").alias("lower"),
                                       F.lit(None).cast("double").alias("upper"))
                  ).otherwise(F.struct((k + 1).cast("string").alias("bin"), lower.alias("lower"),
                                       upper.alias("upper")))


def binned_pairs(df: DataFrame, cuts: DataFrame, numeric: str = AMOUNT,
                 categorical: Sequence[str] = CATEGORICAL_PREDICTORS,
                 keep: Sequence[str] = ()) -> DataFrame:
    """One row per (transaction, feature): ``feature, bin, lower, upper`` and the ``keep`` columns.

    ``cuts`` is the one-row result of :func:`decile_cuts`, broadcast to every task.
    """
    with_cuts = df.crossJoin(F.broadcast(cuts))
    v = nan_to_null(numeric)
    entries = [F.struct(F.lit(numeric).alias("feature"), numeric_bin(v).alias("b"))]
    for c in categorical:
        text = F.col(c).cast("string")
        entries.append(F.struct(
            F.lit(c).alias("feature"),
            F.struct(F.coalesce(text, F.lit(MISSING_BIN)).alias("bin"),
                     F.lit(None).cast("double").alias("lower"),
                     F.lit(None).cast("double").alias("upper")).alias("b"),
        ))
    return with_cuts.select(*keep, F.explode(F.array(*entries)).alias("_e")).select(
        *keep, "_e.feature", "_e.b.bin", "_e.b.lower", "_e.b.upper",
    )


def woe_binning(df: DataFrame, label: str = FRAUD, weight: str | None = None) -> DataFrame:
    """Weight of evidence of ``label`` = 1 in every bin of every candidate predictor.

    Rows with a null label are left out; repeated rows count every time, and a row counts ``weight`` times.
    """
    labelled = df.where(F.col(label).isNotNull()).withColumn("_y", F.col(label).cast("long"))
    labelled = labelled.withColumn("_n", F.col(weight) if weight else F.lit(1))
    cuts = decile_cuts(labelled, weight="_n")
    pairs = binned_pairs(labelled, cuts, keep=["_y", "_n"])
    counts = pairs.groupBy("feature", "bin", "lower", "upper").agg(
        F.sum(F.when(F.col("_y") == 1, F.col("_n")).otherwise(0)).cast("long").alias("events"),
        F.sum(F.when(F.col("_y") == 1, 0).otherwise(F.col("_n"))).cast("long").alias("non_events"),
    )
    # The counted table has one row per (feature, bin): a few dozen rows.
    per_feature = Window.partitionBy("feature")
    e_total = F.sum("events").over(per_feature)
    n_total = F.sum("non_events").over(per_feature)
    bins = F.count(F.lit(1)).over(per_feature)
    es = (F.col("events") + SMOOTHING) / (e_total + SMOOTHING * bins)
    ns = (F.col("non_events") + SMOOTHING) / (n_total + SMOOTHING * bins)
    out = counts.withColumn("_es", es).withColumn("_ns", ns).withColumn("woe", F.log(F.col("_es") / F.col("_ns")))
    return out.select(
        "feature", "bin", "lower", "upper", "events", "non_events", "woe",
        ((F.col("_es") - F.col("_ns")) * F.col("woe")).alias("iv_part"),
    )


def information_value(woe: DataFrame, threshold: float = STRONG_IV) -> DataFrame:
    """Per feature: the sum of its bins' ``iv_part``, its bin count and whether it is strong."""
    return woe.groupBy("feature").agg(
        F.sum("iv_part").alias("iv"), F.count(F.lit(1)).cast("int").alias("bins"),
    ).withColumn("selected", F.col("iv") > F.lit(threshold))


def population_stability(base: DataFrame, current: DataFrame) -> DataFrame:
    """Population stability index of every candidate predictor from ``base`` to ``current``.

    Amount bins are cut on ``base`` alone and applied to both tables. A
    feature's bins are those non-empty in either table.
    """
    cuts = decile_cuts(base)
    cols = [AMOUNT, *CATEGORICAL_PREDICTORS]
    both = (
        base.select(*cols, F.lit(1).alias("_base"))
        .unionByName(current.select(*cols, F.lit(0).alias("_base")))
    )
    pairs = binned_pairs(both, cuts, keep=["_base"])
    counts = pairs.groupBy("feature", "bin").agg(
        F.sum("_base").cast("long").alias("_nb"),
        F.sum(1 - F.col("_base")).cast("long").alias("_nc"),
    )
    per_feature = Window.partitionBy("feature")
    bins = F.count(F.lit(1)).over(per_feature)
    base_share = (F.col("_nb") + SMOOTHING) / (F.sum("_nb").over(per_feature) + SMOOTHING * bins)
    cur_share = (F.col("_nc") + SMOOTHING) / (F.sum("_nc").over(per_feature) + SMOOTHING * bins)
    shares = counts.select("feature", "bin", base_share.alias("base_share"), cur_share.alias("current_share"))
    part = (F.col("current_share") - F.col("base_share")) * F.log(F.col("current_share") / F.col("base_share"))
    with_part = shares.withColumn("psi_part", part)
    return with_part.withColumn("psi", F.sum("psi_part").over(per_feature))

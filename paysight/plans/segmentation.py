"""Risk-labelling jobs: fit the K-Means labeller, describe it, apply it to new data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysight.functions.columns import elapsed_days, nan_to_null, parse_instant
from paysight.operators import features as feat
from paysight.operators.segmentation import (
    RFM,
    RiskLabeller,
    RiskLabelModel,
    label_distribution as _label_distribution,
    label_fairness,
    rfm_scaling,
    survival_curves,
)
from paysight.plans.features import write_table
from paysight.schema import CATEGORY, CHANNEL, COUNTRY, CURRENCY, CUSTOMER, PROVIDER, START_TIME
from paysight.sources.tables import read_payments, read_recent
from paysight.storage import new_output_dir

# Snapshot of the new period: the day after it ends, 00:00 UTC.
RECENT_SNAPSHOT = "2019-03-16T00:00:00Z"
# Days of the new period, and days of silence at its end after which a customer counts as gone quiet.
FOLLOWED_DAYS, QUIET_DAYS = 30, 14


def fit_risk_labeller(spark: SparkSession, base_dir: str) -> tuple[RiskLabelModel, DataFrame, str]:
    """Fit the labeller on the RFM table of the labelled period.

    The RFM table is written first: K-Means reads it many times, and the written
    table survives executor loss where a cache would be recomputed from the raw
    transactions. The fitted model is stored beside it for reuse.
    """
    out = new_output_dir(spark, "risk_label_fit")
    rfm = write_table(feat.rfm_features(read_payments(spark, base_dir)), f"{out}/rfm", CUSTOMER)
    model = RiskLabeller().fit(rfm)
    model.save(spark, f"{out}/model")
    return model, rfm, f"{out}/model"


def risk_label_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cluster and high-risk flag of every customer with a transaction time."""
    model, rfm, _ = fit_risk_labeller(spark, base_dir)
    return model.transform(rfm).select(CUSTOMER, *RFM, "cluster", "is_high_risk")


def risk_model_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per fitted cluster, read back from the stored model."""
    _, _, path = fit_risk_labeller(spark, base_dir)
    return RiskLabelModel.load(spark, path).profile_table(spark)


def label_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers per high-risk value of the labeller fitted on the labelled period."""
    model, rfm, _ = fit_risk_labeller(spark, base_dir)
    return _label_distribution(model.transform(rfm))


# A labeller as stored by an earlier fit: z-score means and scales of
# (recency, frequency, monetary), centroids in z-space, and the high-risk cluster.
STORED_RISK_MODEL = RiskLabelModel(
    means=[20.0, 12.0, 60000.0],
    scales=[25.0, 40.0, 400000.0],
    centroids=[[1.5, -1.0, -1.0], [-0.25, -0.5, -0.5], [-0.5, 1.0, 1.0]],
    high_risk_cluster=0,
)


def risk_label_apply(spark: SparkSession, base_dir: str,
                     model: RiskLabelModel | None = None) -> DataFrame:
    """Label customers of the new period with a stored model; nothing is refitted.

    Applying the model is a projection over the RFM aggregate: the centroids are
    literals in the plan, so there is no join and no extra shuffle.
    """
    model = model or STORED_RISK_MODEL
    rfm = feat.rfm_features(read_recent(spark, base_dir), snapshot=RECENT_SNAPSHOT)
    return model.transform(rfm).select(CUSTOMER, *RFM, "cluster", "is_high_risk")


def rfm_standardize(spark: SparkSession, base_dir: str) -> DataFrame:
    """RFM of customers with a transaction time, z-scored by mean and population deviation."""
    rfm = feat.rfm_features(read_payments(spark, base_dir)).where(F.col("recency").isNotNull())
    means, scales = rfm_scaling(rfm)
    return rfm.select(CUSTOMER, *[((F.col(c) - m) / s).alias(f"{c}_z") for c, m, s in zip(RFM, means, scales)])


def proxy_label_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether customers marked high risk really come back less often in the following period."""
    model, rfm, _ = fit_risk_labeller(spark, base_dir)
    amount = nan_to_null("Amount")
    later = read_recent(spark, base_dir).groupBy(CUSTOMER).agg(
        F.count("*").alias("n"), F.coalesce(F.sum(F.when(amount > 0, amount)), F.lit(0.0)).alias("spent"))
    followed = model.transform(rfm).select(CUSTOMER, "is_high_risk").join(later, CUSTOMER, "left")
    return followed.groupBy("is_high_risk").agg(
        F.count("*").alias("customers"), F.count("n").alias("returned"), (100.0 * F.count("n") / F.count("*")).alias("returned_percent"),
        F.avg(F.coalesce("n", F.lit(0))).alias("next_frequency"), F.avg(F.coalesce("spent", F.lit(0.0))).alias("next_monetary"))


def risk_label_migration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every customer's label at the end of both periods, by one stored labeller.

    The customers per pair of labels are written as a table beside the result.
    """
    _, rfm, path = fit_risk_labeller(spark, base_dir)
    model = RiskLabelModel.load(spark, path)
    everything = read_payments(spark, base_dir).unionByName(read_recent(spark, base_dir), allowMissingColumns=True)

    def labelled(table: DataFrame, when: str) -> DataFrame:
        return model.transform(table).select(CUSTOMER, *(F.col(c).alias(f"{c}_{when}") for c in RFM), F.col("is_high_risk").alias(f"high_risk_{when}"))

    after = labelled(feat.rfm_features(everything, snapshot=RECENT_SNAPSHOT), "after")
    moved = after.join(labelled(rfm, "before"), CUSTOMER, "left").select(
        CUSTOMER, *(f"{c}_{when}" for when in ("before", "after") for c in (*RFM, "high_risk")))
    out = new_output_dir(spark, "risk_label_migration")
    moved = write_table(moved, f"{out}/customers")
    write_table(moved.groupBy("high_risk_before", "high_risk_after").agg(F.count("*").alias("customers")), f"{out}/moves")
    return moved


def customer_survival(spark: SparkSession, base_dir: str) -> DataFrame:
    """Curves of how long customers with and without the high-risk label stay active in the new period.

    A customer went quiet on the last active day if ``QUIET_DAYS`` silent days follow within the period.
    """
    model, rfm, _ = fit_risk_labeller(spark, base_dir)
    start, end = feat.snapshot_literal(feat.DEFAULT_SNAPSHOT), feat.snapshot_literal(RECENT_SNAPSHOT)
    times = read_recent(spark, base_dir).select(CUSTOMER, parse_instant(START_TIME).alias("time")).where((F.col("time") >= start) & (F.col("time") < end))
    last = times.groupBy(CUSTOMER).agg(elapsed_days(F.max("time"), start).alias("last_day"))
    last_day = F.coalesce("last_day", F.lit(0)).cast("int")
    followed = model.transform(rfm).select(CUSTOMER, "is_high_risk").join(last, CUSTOMER, "left").select(
        "is_high_risk", last_day.alias("last_day"), (last_day < FOLLOWED_DAYS - QUIET_DAYS).alias("went_quiet"))
    return survival_curves(followed, FOLLOWED_DAYS)


def risk_label_fairness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether customers of some countries, currencies, channels, providers or categories are marked high risk more often.

    A customer belongs to the most frequent value of each field.
    """
    model, rfm, _ = fit_risk_labeller(spark, base_dir)
    fields = [COUNTRY, CURRENCY, CHANNEL, PROVIDER, CATEGORY]
    groups = read_payments(spark, base_dir).where(F.col(CUSTOMER).isNotNull()).groupBy(CUSTOMER).agg(*(F.mode(F.col(c).cast("string"), True).alias(c) for c in fields))
    return label_fairness(model.transform(rfm).select(CUSTOMER, "is_high_risk").join(groups, CUSTOMER), fields)

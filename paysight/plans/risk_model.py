"""Supervised risk-model jobs on the model-ready table of the labelled period.

``train_risk_model`` runs the main feature job, splits the labelled customers,
fits a class-weighted logistic regression on the training share, stores it
beside the fitted feature stages and scores every labelled customer. The other
jobs evaluate, calibrate, compare, turn into points or batch-apply that model.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.regression import IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysight.operators import features as feat
from paysight.operators import risk_model as rm
from paysight.operators.preprocessing import PreprocessModel
from paysight.operators.segmentation import RiskLabelModel
from paysight.plans.features import write_table
from paysight.plans.model_ready import FittedStages, fit_model_ready, label
from paysight.plans.segmentation import RECENT_SNAPSHOT, fit_risk_labeller
from paysight.schema import CUSTOMER
from paysight.sources.tables import read_payments, read_recent
from paysight.storage import new_output_dir

LABEL = rm.LABEL


@dataclass
class TrainedRisk:
    stages: FittedStages
    model: LogisticRegressionModel
    model_path: str
    rows: DataFrame  # labelled wide rows with split and features vector
    scored: DataFrame  # CustomerId, split, is_high_risk, probability


def split_customers(labelled: DataFrame) -> DataFrame:
    return rm.stratified_split(labelled.select(CUSTOMER, LABEL))


def labelled_rows(stages: FittedStages, wide: DataFrame) -> DataFrame:
    """Wide rows of labelled customers with their split and feature vector, written once."""
    labelled = wide.where(F.col(LABEL).isNotNull())
    split = split_customers(labelled)
    rows = labelled.join(split.drop(LABEL), CUSTOMER)
    return write_table(rows, f"{stages.root}/labelled_rows", CUSTOMER)


def train_risk_model(spark: SparkSession, base_dir: str) -> TrainedRisk:
    stages, wide = fit_model_ready(read_payments(spark, base_dir))
    rows = labelled_rows(stages, wide)
    assembled = rm.assemble(rows, stages.preprocess.columns)
    model = rm.fit(rm.logistic_regression(), assembled.where(F.col(rm.SPLIT) == "train"))
    path = f"{stages.root}/risk_model"
    model.write().overwrite().save(path)
    scored = rm.score(model, assembled).select(CUSTOMER, rm.SPLIT, F.col(LABEL).cast("int").alias(LABEL),
                                               rm.PROBABILITY)
    scored = write_table(scored, f"{stages.root}/scored", CUSTOMER)
    return TrainedRisk(stages, model, path, rows, scored)


def stratified_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train/test membership of every labelled customer, the high-risk share kept."""
    model, rfm, _ = fit_risk_labeller(spark, base_dir)
    return split_customers(model.transform(rfm))


def risk_model_train(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probability of high risk for every labelled customer, with split and label."""
    return train_risk_model(spark, base_dir).scored


def model_evaluation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact held-out metrics of the logistic risk model."""
    scored = train_risk_model(spark, base_dir).scored
    return rm.binary_metrics(scored.where(F.col(rm.SPLIT) == "test"))


def probability_calibration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Isotonic calibration of held-out probabilities; the mapping is stored for scoring."""
    trained = train_risk_model(spark, base_dir)
    test = trained.scored.where(F.col(rm.SPLIT) == "test")
    calibrator = rm.isotonic_calibrator(test)
    calibrator.write().overwrite().save(f"{trained.stages.root}/calibration")
    stored = IsotonicRegressionModel.load(f"{trained.stages.root}/calibration")
    return stored.transform(test).select(CUSTOMER, rm.PROBABILITY, LABEL, "calibrated")


def model_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Logistic regression against gradient-boosted trees on one split."""
    trained = train_risk_model(spark, base_dir)
    assembled = rm.assemble(trained.rows, trained.stages.preprocess.columns)
    train = assembled.where(F.col(rm.SPLIT) == "train")
    test = assembled.where(F.col(rm.SPLIT) == "test")
    gbt = rm.fit(rm.gradient_boosted_trees(), train)
    results = []
    for name, model in (("logistic_regression", trained.model), ("gradient_boosted_trees", gbt)):
        metrics = rm.binary_metrics(rm.score(model, test))
        results.append(metrics.select(F.lit(name).alias("model"), "auc", "gini", "ks", "f1"))
    return results[0].unionByName(results[1])


def scorecard_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """300-850 scorecard points of every labelled customer, one row per point component."""
    trained = train_risk_model(spark, base_dir)
    prep = trained.stages.preprocess
    return rm.scorecard_points(trained.rows, trained.model, prep.columns, prep.features, keep=[rm.SPLIT])


def score_customers(spark: SparkSession, root: str, model_path: str, transactions: DataFrame,
                    snapshot: str = RECENT_SNAPSHOT) -> DataFrame:
    """Probability of high risk per customer with a parsed time, from the stored stages and model."""
    labeller = RiskLabelModel.load(spark, f"{root}/labeller")
    prep = PreprocessModel.load(spark, f"{root}/preprocess")
    model = LogisticRegressionModel.load(model_path)
    customers = feat.customer_features(transactions, snapshot=snapshot).where(F.col("recency").isNotNull())
    wide = prep.transform(label(customers, labeller), keep=[LABEL])
    return rm.score(model, rm.assemble(wide, prep.columns)).select(CUSTOMER, rm.PROBABILITY)


def risk_scoring(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores of the new period's customers, written keyed by CustomerId."""
    trained = train_risk_model(spark, base_dir)
    scores = score_customers(spark, trained.stages.root, trained.model_path, read_recent(spark, base_dir))
    return write_table(scores, new_output_dir(spark, "risk_scoring"), CUSTOMER)


def risk_scoring_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Metrics of the new period's scores against the labels the stored labeller gives them."""
    trained = train_risk_model(spark, base_dir)
    recent = read_recent(spark, base_dir)
    scores = score_customers(spark, trained.stages.root, trained.model_path, recent)
    labeller = trained.stages.labeller
    labels = feat.rfm_features(recent, snapshot=RECENT_SNAPSHOT).select(CUSTOMER, labeller.label_column().alias(LABEL))
    return rm.binary_metrics(scores.join(labels, CUSTOMER))


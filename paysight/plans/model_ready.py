"""The main job: a model-ready customer table with a proxy high-risk label.

``fit_model_ready`` builds the customer features of the labelled period, fits
the risk labeller, the one-hot encoder, the medians and the scalers on them,
stores every fitted stage, and writes the wide table as headed CSV ordered by
CustomerId. ``apply_model_ready`` applies the stored stages to another period
without refitting.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysight.functions.columns import instant_text
from paysight.operators import features as feat
from paysight.operators.preprocessing import CustomerPreprocessor, PreprocessModel, to_long
from paysight.operators.segmentation import RFM, RiskLabeller, RiskLabelModel
from paysight.plans.features import write_table
from paysight.plans.ingest import ingest_lines
from paysight.plans.segmentation import RECENT_SNAPSHOT
from paysight.schema import CUSTOMER, START_TIME
from paysight.sources.tables import read_feed_lines, read_payments, read_recent
from paysight.storage import new_output_dir

LABEL = "is_high_risk"


@dataclass
class FittedStages:
    root: str
    labeller: RiskLabelModel
    preprocess: PreprocessModel

    @property
    def wide_path(self) -> str:
        return f"{self.root}/model_ready_csv"


# Ids and names keep their exact characters, also spaces at either end, quotes and line breaks.
CSV_OPTIONS = {"header": True, "escape": '"', "multiLine": True,
               "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_csv(wide: DataFrame, path: str) -> None:
    """Write headed CSV ordered by CustomerId (a range-partitioned sort)."""
    wide.orderBy(CUSTOMER).write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


def label(customers: DataFrame, labeller: RiskLabelModel) -> DataFrame:
    return customers.withColumn(LABEL, labeller.label_column())


def fit_model_ready(transactions: DataFrame, csv_path: str | None = None) -> tuple[FittedStages, DataFrame]:
    """Fit every stage on labelled transactions; return them with the wide table.

    The wide table is also written as CSV, to ``csv_path`` if given.
    """
    spark = transactions.sparkSession
    root = new_output_dir(spark, "model_ready_features")
    customers = write_table(feat.customer_features(transactions), f"{root}/customers", CUSTOMER)
    labeller = RiskLabeller().fit(customers.select(CUSTOMER, *RFM))
    labeller.save(spark, f"{root}/labeller")
    labelled = label(customers, labeller)
    prep = CustomerPreprocessor(feat.NUMERIC_FEATURES).fit(labelled)
    prep.save(spark, f"{root}/preprocess")
    stages = FittedStages(root, labeller, prep)
    wide = write_table(prep.transform(labelled, keep=[LABEL]), f"{root}/model_ready")
    write_csv(wide, csv_path or stages.wide_path)
    return stages, wide


def model_ready_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model-ready features of the labelled period, one row per (customer, feature)."""
    stages, wide = fit_model_ready(read_payments(spark, base_dir))
    return to_long(wide, stages.preprocess, keep=[LABEL])


def process_files(lines: DataFrame, out: str) -> DataFrame:
    """The whole job on delivered CSV lines: parse them, then build the model-ready customers.

    ``lines`` is what ``read_landing_lines`` returns for a folder. Rejected lines go to ``out``/quarantine and the
    headed CSV to ``out``/model_ready_csv. Returns one row per (customer, feature).
    """
    accepted = ingest_lines(lines, out)
    transactions = accepted.withColumn(START_TIME, instant_text(START_TIME))
    stages, wide = fit_model_ready(transactions, f"{out}/model_ready_csv")
    return to_long(wide, stages.preprocess, keep=[LABEL])


def files_to_model_ready(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model-ready features of the customers in the delivered files."""
    return process_files(read_feed_lines(spark, base_dir), new_output_dir(spark, "files_to_model_ready"))


def apply_model_ready(spark: SparkSession, root: str, transactions: DataFrame,
                      snapshot: str = RECENT_SNAPSHOT) -> DataFrame:
    """Wide model-ready rows for new transactions, from the stages stored under ``root``."""
    labeller = RiskLabelModel.load(spark, f"{root}/labeller")
    prep = PreprocessModel.load(spark, f"{root}/preprocess")
    customers = feat.customer_features(transactions, snapshot=snapshot)
    return prep.transform(label(customers, labeller), keep=[LABEL])


def model_ready_features_apply(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stages fitted on the labelled period applied to the customers of the new one."""
    stages, _ = fit_model_ready(read_payments(spark, base_dir))
    wide = apply_model_ready(spark, stages.root, read_recent(spark, base_dir))
    out = write_table(wide, new_output_dir(spark, "model_ready_features_apply"), CUSTOMER)
    return to_long(out, stages.preprocess, keep=[LABEL])


def fitted_preprocessing(spark: SparkSession, base_dir: str) -> tuple[DataFrame, PreprocessModel]:
    customers = write_table(feat.customer_features(read_payments(spark, base_dir)),
                            new_output_dir(spark, "preprocessing"), CUSTOMER)
    return customers, CustomerPreprocessor(feat.NUMERIC_FEATURES).fit(customers)


def one_hot_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    """0/1 indicator of every modal value per customer, before imputation and scaling."""
    customers, prep = fitted_preprocessing(spark, base_dir)
    n_numeric = len(prep.numeric) + 1
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), e.alias("value"))
                      for f, e in zip(prep.features[n_numeric:], prep.encoded(customers)[n_numeric:])])
    return customers.select(CUSTOMER, F.explode(pairs).alias("_kv")).select(CUSTOMER, "_kv.feature", "_kv.value")


def median_impute(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feature: the exact median over customers and how many customers it fills."""
    customers, prep = fitted_preprocessing(spark, base_dir)
    raw = customers.select(*prep.encoded(customers))
    nulls = raw.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in prep.columns]).first()
    rows = [(f, prep.medians[c], int(nulls[c])) for f, c in zip(prep.features, prep.columns)]
    return spark.createDataFrame(rows, "feature string, median double, filled bigint")


def scale_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feature: the mean and population deviation used for z-scoring (0 for a constant feature)."""
    _, prep = fitted_preprocessing(spark, base_dir)
    rows = [(f, prep.means[c], prep.scales[c]) for f, c in zip(prep.features, prep.columns)]
    return spark.createDataFrame(rows, "feature string, mean double, deviation double")

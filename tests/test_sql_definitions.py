"""Profiling and predictor jobs against their SQL definitions, on the small and
on the odd tables (nulls, repeated rows, repeated keys)."""

import os

import pytest

from paysight.plans import features, predictors, profiling
from paysight.plans import sql_definitions as sqldef
from tests.compare import assert_same_rows

CASES = [
    (profiling.class_balance, sqldef.CLASS_BALANCE_SQL, ["FraudResult"]),
    (profiling.fraud_rate_by_category, sqldef.FRAUD_RATE_BY_CATEGORY_SQL, ["ProductCategory"]),
    (profiling.fraud_rate_by_channel, sqldef.FRAUD_RATE_BY_CHANNEL_SQL, ["ChannelId"]),
    (profiling.fraud_rate_by_provider, sqldef.FRAUD_RATE_BY_PROVIDER_SQL, ["ProviderId"]),
    (features.customer_txn_counts, sqldef.CUSTOMER_TXN_COUNTS_SQL, ["CustomerId"]),
    (features.transaction_dedup_merge, sqldef.TRANSACTION_DEDUP_MERGE_SQL, ["TransactionId"]),
    (profiling.duplicate_keys, sqldef.DUPLICATE_KEYS_SQL, None),
    (profiling.duplicate_rows, sqldef.DUPLICATE_ROWS_SQL, None),
    (profiling.entity_counts, sqldef.ENTITY_COUNTS_SQL, None),
    (profiling.amount_sign_split, sqldef.AMOUNT_SIGN_SPLIT_SQL, None),
    (predictors.woe_binning, sqldef.WOE_BINNING_SQL, ["feature", "bin"]),
    (predictors.information_value, sqldef.INFORMATION_VALUE_SQL, ["feature"]),
    (predictors.drift_monitor, sqldef.DRIFT_MONITOR_SQL, ["feature", "bin"]),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, folder, job, sql, key):
    base = os.path.join(data_root, folder)
    assert_same_rows(job(spark, base), sql, base, key_cols=key)


def test_weekly_fraud_rate_adds_up_to_labelled_timed_rows(spark, data_root):
    from pyspark.sql import functions as F

    from paysight.operators.profiling import parsed_times
    from paysight.sources.tables import read_payments

    base = os.path.join(data_root, "odd")
    weeks = profiling.weekly_fraud_rate(spark, base).collect()
    p = read_payments(spark, base)
    timed = p.where(parsed_times(p).isNotNull() & F.col("FraudResult").isNotNull())
    assert sum(r.transactions for r in weeks) == timed.count()
    assert sum(r.fraud_count for r in weeks) == timed.where("FraudResult = 1").count()
    for r in weeks:
        assert r.week_ending.weekday() == 6
        assert r.fraud_rate == r.fraud_count / r.transactions

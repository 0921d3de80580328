"""Inputs that the delivered tables do not hold: empty columns, odd ids, many levels, long fields."""
from paysight.operators.preprocessing import CustomerPreprocessor
from paysight.plans.model_ready import CSV_OPTIONS, process_files, write_csv
from paysight.sources.csv_feed import parse_lines
from paysight.schema import TRANSACTION_FIELDS

AMOUNTS = "TransactionId string, ingested_at timestamp, CustomerId string, Amount double, Value double, FraudResult long"


def test_every_modal_value_gets_an_indicator(spark):
    customers = spark.sql("SELECT concat('C', id) CustomerId, concat('a.', id) ProductCategory, '1' PricingStrategy, double(id) spend FROM range(1500)")
    model = CustomerPreprocessor(["spend"], ["ProductCategory"]).fit(customers)
    assert len(model.vocab["ProductCategory"]) == 1500


def test_csv_keeps_ids_exactly(spark, tmp_path):
    ids = ["C1", "C1 ", " C1", 'a"b', "two\nlines", "x,y"]
    write_csv(spark.createDataFrame([(i, 1.5) for i in ids], "CustomerId string, `pay.tv` double"), str(tmp_path / "out"))
    back = spark.read.schema("CustomerId string, `pay.tv` double").options(**CSV_OPTIONS).csv(str(tmp_path / "out"))
    assert sorted(r[0] for r in back.collect()) == sorted(ids)


def test_long_quoted_fields_are_parsed_or_rejected(spark):
    fields = ["1"] * len(TRANSACTION_FIELDS)
    fields[TRANSACTION_FIELDS.index("TransactionStartTime")] = "2019-01-01T00:00:00Z"
    at = TRANSACTION_FIELDS.index("ProductCategory")
    closed = ",".join(fields[:at] + ['"' + "x" * 100_000 + '"'] + fields[at + 1:])
    lines = [("f", 2, closed), ("f", 3, closed.replace('x"', "x"))]
    reasons = {r["line_no"]: r["reason"] for r in parse_lines(spark.createDataFrame(lines, "file_name string, line_no long, line string")).collect()}
    assert reasons[2] is None and reasons[3] == "unbalanced quotes"


def test_files_become_scaled_customer_features(spark, small_dir, tmp_path):
    lines = spark.read.parquet(f"{small_dir}/feed_lines.parquet")
    rows = process_files(lines, str(tmp_path / "job")).toPandas()
    assert not rows.duplicated(["CustomerId", "feature"]).any()
    stats = rows.groupby("feature").value.agg(["mean", lambda v: v.std(ddof=0)])
    assert stats["mean"].abs().max() < 1e-6
    assert all(abs(s) < 1e-6 or abs(s - 1) < 1e-6 for s in stats.iloc[:, 1].dropna())
    wide = spark.read.option("inferSchema", False).options(**CSV_OPTIONS).csv(str(tmp_path / "job" / "model_ready_csv"))
    assert wide.count() == rows.CustomerId.nunique()

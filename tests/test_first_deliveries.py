"""Landing every transaction once from a feed that delivers some again."""

import datetime as dt

from paysight.schema import PAYMENTS_SCHEMA
from paysight.streaming import jobs


def test_ids_land_once_without_a_python_step_for_each(spark, tmp_path, capsys):
    feed, table, checkpoint = (str(tmp_path / name) for name in ("feed", "table", "checkpoint"))

    def arrive(*deliveries):
        rows = [{"TransactionId": i, "Amount": amount, "ingested_at": dt.datetime(2019, 1, 1, hour)} for i, amount, hour in deliveries]
        spark.createDataFrame([tuple(r.get(c) for c in PAYMENTS_SCHEMA.fieldNames()) for r in rows], PAYMENTS_SCHEMA).write.mode("append").parquet(feed)
        return jobs.first_deliveries(spark.readStream.schema(PAYMENTS_SCHEMA).parquet(feed), table, checkpoint)

    arrive(("a", 2.0, 2), ("a", 1.0, 1), ("b", None, 3), (None, 9.0, 1))
    # "a" comes again, once with an earlier time than before. It has landed already.
    query = arrive(("a", 5.0, 0), ("b", 6.0, 5), ("c", float("nan"), 6), ("c", 7.0, 7))
    assert sorted((r.TransactionId, str(r.Amount)) for r in spark.read.parquet(table).collect()) == [("a", "1.0"), ("b", "None"), ("c", "nan")]
    query.explain()
    plan = capsys.readouterr().out
    assert "StateStoreSave" in plan and "Pandas" not in plan and "Arrow" not in plan

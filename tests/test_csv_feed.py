"""CSV line parsing and quarantine on delivered lines built here (all values made up for the test)."""

import datetime as dt

from paysight.sources import csv_feed

HEADER = ("TransactionId,BatchId,AccountId,SubscriptionId,CustomerId,CurrencyCode,CountryCode,ProviderId,"
          "ProductId,ProductCategory,ChannelId,Amount,Value,TransactionStartTime,PricingStrategy,FraudResult")


def line(tid="T1", cust="C1", cat="airtime", amount="1150", value="1150", ts="2018-11-15T06:31:37Z",
         pricing="2", fraud="0", country="254"):
    return f"{tid},B1,A1,S1,{cust},KES,{country},PRV_1,PRD_1,{cat},CH_1,{amount},{value},{ts},{pricing},{fraud}"


LINES = [
    ("﻿" + HEADER, "header"),
    (line(), None),
    (line(tid="T2", amount="1150.0", ts="2018-11-15T09:31:37+03:00") + "\r", None),
    (line(tid="T3", cust="NA", cat='"air, ""time"""', ts="2018-11-15 06:31:37", pricing="unknown"), None),
    (line(tid="T11", cat='x"a,b"y', cust='"C1"'), None),
    (line(tid="T4", amount="N/A", value="null", fraud="None", ts="NaN"), None),
    ("", "blank line"),
    (line(tid="T5", ts="2019-02-30T00:00:00Z"), "unparseable TransactionStartTime"),
    (line(tid="T6", ts="yesterday"), "unparseable TransactionStartTime"),
    (line(tid="T7", amount="12a"), "unparseable Amount"),
    (line(tid="T8") + ",extra", "expected 16 fields, found 17"),
    ("T9,B1,A1", "expected 16 fields, found 3"),
    (HEADER, "unparseable CountryCode"),
    (line(tid=""), "empty TransactionId"),
    (line(tid="T10", cat='"unbalanced'), "unbalanced quotes"),
]


def lines_frame(spark):
    rows = [("landing/d1/part-1.csv", i + 1, text) for i, (text, _) in enumerate(LINES)]
    rows.append(("landing/d1/only-header.csv", 1, HEADER))
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def test_accepted_rows_are_typed(spark):
    parsed = csv_feed.parse_lines(lines_frame(spark))
    got = {r.TransactionId: r for r in csv_feed.accepted_rows(parsed).collect()}
    assert sorted(got) == ["T1", "T11", "T2", "T3", "T4"]
    utc = dt.datetime(2018, 11, 15, 6, 31, 37)
    assert got["T1"].TransactionStartTime == utc and got["T2"].TransactionStartTime == utc
    assert got["T3"].TransactionStartTime == utc
    assert got["T1"].Amount == 1150.0 and got["T2"].Amount == 1150.0
    assert got["T1"].CountryCode == 254 and got["T1"].FraudResult == 0
    assert got["T3"].CustomerId is None and got["T3"].ProductCategory == 'air, "time"'
    assert got["T3"].PricingStrategy == "unknown"
    assert got["T11"].ProductCategory == 'x"a,b"y' and got["T11"].CustomerId == "C1"
    t4 = got["T4"]
    assert t4.Amount is None and t4.Value is None and t4.FraudResult is None and t4.TransactionStartTime is None


def test_rejected_lines_carry_reason(spark):
    parsed = csv_feed.parse_lines(lines_frame(spark))
    got = {r.line_no: r.reason for r in csv_feed.rejected_lines(parsed).collect()}
    want = {i + 1: reason for i, (_, reason) in enumerate(LINES) if reason not in (None, "header")}
    assert got == want


def test_file_report_balances(spark):
    report = {r.file_name: r for r in csv_feed.file_report(lines_frame(spark)).collect()}
    main = report["landing/d1/part-1.csv"]
    assert (main.data_lines, main.accepted, main.rejected) == (len(LINES) - 1, 5, len(LINES) - 6)
    empty = report["landing/d1/only-header.csv"]
    assert (empty.data_lines, empty.accepted, empty.rejected) == (0, 0, 0)


def test_lines_are_numbered_across_splits(spark, tmp_path):
    texts = {"a.csv": [line(tid=f"T{i}") for i in range(3000)], "day/b.csv": ["one", "", "three\r"], "day/c.csv": [""], "d.csv": ["x" * 5000, "y"] * 40}
    for name, lines in texts.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes("\n".join(lines).encode() + (b"\n" if name != "d.csv" else b""))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "7000")
    try:
        text = csv_feed.read_landing_text(spark, str(tmp_path))
        assert text.where("file_name = 'a.csv'").select("split_start").distinct().count() > 20
        found = sorted(map(tuple, csv_feed.read_landing_lines(spark, str(tmp_path)).collect()))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert found == sorted((name, i, t) for name, lines in texts.items() for i, t in enumerate(lines, 1))

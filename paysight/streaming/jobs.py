"""Structured Streaming jobs over transaction records as they arrive.

Every job reads a streaming DataFrame, keeps its progress and state in a
checkpoint folder and writes to a table folder, so stopping and restarting it
neither loses nor repeats input:

- Aggregating jobs run a streaming aggregation in update mode. Each
  micro-batch appends the rows it changed to ``<table>/batch_id=<n>``,
  overwriting that one folder when a batch is replayed after a failure. The
  current table is the latest row of every key (:func:`latest_rows`). Appends
  cost only the changed rows, never a rewrite of the whole table.
- :func:`first_deliveries` keeps every seen TransactionId in the state
  store and logs the earliest delivery of each new id in the same way.
- :func:`ingest_csv_stream` parses files as they land. The file source records
  every processed file in the checkpoint, so a file is parsed once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysight.functions.columns import MICROS_PER_DAY, nan_to_null, parse_instant, week_ending
from paysight.operators.behaviour import SILENT_DAYS, customer_sessions, silent_customers
from paysight.schema import AMOUNT, CUSTOMER, FRAUD, INGESTED, START_TIME, TXN_ID
from paysight.sources import csv_feed

BATCH = "batch_id"


def _run(query_builder, available_now: bool):
    writer = query_builder.trigger(availableNow=True) if available_now else query_builder
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def append_batches(updates: DataFrame, table: str, checkpoint: str, available_now: bool = True):
    """Run ``updates`` (an update-mode aggregate) and log every micro-batch under ``table``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table}/{BATCH}={batch_id}")

    builder = updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    return _run(builder, available_now)


def latest_rows(spark: SparkSession, table: str, key: list[str]) -> DataFrame:
    """The current table: for every key, the row written by the latest micro-batch."""
    log = spark.read.parquet(table)
    values = [c for c in log.columns if c not in key and c != BATCH]
    latest = log.groupBy(*key).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("_v"))
    return latest.select(*key, *[F.col(f"_v.{c}").alias(c) for c in values])


def customer_aggregate_columns() -> list[Column]:
    amount = nan_to_null(AMOUNT)
    return [
        F.coalesce(F.sum(amount), F.lit(0.0)).alias("total_amount"),
        F.count(F.lit(1)).alias("txn_count"),
        F.max(amount).alias("max_amount"),
        F.min(amount).alias("min_amount"),
        F.sum(F.when(amount > 0, 1).otherwise(0)).alias("_debits"),
        F.coalesce(F.sum(F.col(FRAUD)), F.lit(0)).cast("long").alias("fraud_txn_count"),
        # Sets are bounded by the number of products and channels.
        F.collect_set("ProductId").alias("_products"),
        F.collect_set("ChannelId").alias("_channels"),
    ]


def customer_aggregates(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True):
    """Spend, fraud and variety aggregates per customer, kept current as records arrive."""
    updates = (
        stream.where(F.col(CUSTOMER).isNotNull())
        .groupBy(CUSTOMER)
        .agg(*customer_aggregate_columns())
        .select(
            CUSTOMER, "total_amount", "txn_count", "max_amount", "min_amount",
            (F.col("_debits") / F.col("txn_count")).alias("debit_ratio"),
            "fraud_txn_count",
            F.size("_products").cast("long").alias("unique_products"),
            F.size("_channels").cast("long").alias("unique_channels"),
        )
    )
    return append_batches(updates, table, checkpoint, available_now)


def weekly_volume(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True):
    """Timed transactions per Monday-to-Sunday week, late records included.

    Weeks are few, so their counts stay in state without a watermark and a
    record counts however late it arrives.
    """
    ts = parse_instant(F.col(START_TIME))
    updates = (
        stream.select(ts.alias("_ts")).where(F.col("_ts").isNotNull())
        .groupBy(week_ending("_ts").alias("week_ending"))
        .agg(F.count(F.lit(1)).alias("transactions"))
    )
    return append_batches(updates, table, checkpoint, available_now)


def session_times(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True):
    """Append customer, start time and id of every timed transaction that arrives, for ``current_sessions``.

    A record that arrives days late can extend a session or join two, so no session is ever final. The stream therefore
    keeps no state that could expire, and sessions are worked out from the times when they are asked for.
    """
    times = stream.select(CUSTOMER, parse_instant(START_TIME).alias("start_time"), TXN_ID).where(F.col(CUSTOMER).isNotNull() & F.col("start_time").isNotNull())
    builder = times.writeStream.outputMode("append").format("parquet").option("path", table).option("checkpointLocation", checkpoint)
    return _run(builder, available_now)


def current_sessions(spark: SparkSession, table: str) -> DataFrame:
    """The customers' sessions from all records that have arrived so far."""
    return customer_sessions(spark.read.parquet(table).distinct())


def silence_alerts(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True):
    """Append one alert to ``table``/alerts when a busy customer has fallen silent.

    The clock is the latest ``ingested_at``, and a transaction arrives with its first delivery, which stays in the state
    of a streaming aggregate. Every micro-batch logs the arrivals it holds, then looks for silences that ended since the
    clock of the batch before. It reads only arrivals that can matter for those. A replayed batch overwrites its own folders, so
    no alert is lost or repeated.
    """
    first = stream.where(F.col(TXN_ID).isNotNull()).groupBy(TXN_ID).agg(
        F.min_by(CUSTOMER, INGESTED).alias(CUSTOMER), F.min(F.unix_micros(INGESTED)).alias("at"), F.max(F.unix_micros(INGESTED)).alias("latest"))

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.write.mode("overwrite").parquet(f"{table}/arrivals/{BATCH}={batch_id}")
        log = spark.read.schema(f"{TXN_ID} string, {CUSTOMER} string, at long, latest long, {BATCH} long").parquet(f"{table}/arrivals").where(F.col(BATCH) <= batch_id)
        now, before = log.agg(F.max("latest"), F.max(F.when(F.col(BATCH) < batch_id, F.col("latest")))).first()
        if now is None:
            return
        if before is not None:
            log = log.where(F.col("at") >= before - 2 * SILENT_DAYS * MICROS_PER_DAY)
        # An id that was delivered again is logged again, with its first arrival.
        arrivals = log.dropDuplicates([TXN_ID]).select(CUSTOMER, "at")
        silent_customers(arrivals, now, before).write.mode("overwrite").parquet(f"{table}/alerts/{BATCH}={batch_id}")

    builder = first.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    return _run(builder, available_now)


FIRST_DELIVERY_COLUMNS = [
    TXN_ID, CUSTOMER, "ProductCategory", "ChannelId", AMOUNT, START_TIME, "PricingStrategy", FRAUD, INGESTED,
]


def first_deliveries(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True):
    """Log the earliest delivery of every TransactionId not landed before, one folder per micro-batch.

    The state of a streaming aggregation tells when the first and the latest micro-batch with an id ran. An id is new as
    long as the two are the same, so a re-delivery in any later micro-batch is dropped. Within one micro-batch the
    delivery with the smallest ``ingested_at`` wins.
    """
    facts = F.struct(*(c for c in FIRST_DELIVERY_COLUMNS if c != TXN_ID))
    # In a stream, the current time is that of the micro-batch, also when it is replayed.
    seen = stream.where(F.col(TXN_ID).isNotNull()).select(TXN_ID, INGESTED, facts.alias("_facts"), F.current_timestamp().alias("_run"))
    ids = seen.groupBy(TXN_ID).agg(F.min_by("_facts", INGESTED).alias("_first"), F.min("_run").alias("_since"), F.max("_run").alias("_latest"))
    return append_batches(ids.where("_since = _latest").select(TXN_ID, "_first.*"), table, checkpoint, available_now)


def ingest_csv_stream(text: DataFrame, table: str, quarantine: str, checkpoint: str,
                      available_now: bool = True):
    """Parse landing files as they arrive; append accepted rows and quarantined lines.

    ``text`` is :func:`paysight.sources.csv_feed.read_landing_text` with
    ``stream=True``. A replayed micro-batch overwrites its own folders only.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = csv_feed.parse_lines(csv_feed.number_lines(batch)).persist()
        csv_feed.accepted_rows(parsed).write.mode("overwrite").parquet(f"{table}/{BATCH}={batch_id}")
        csv_feed.rejected_lines(parsed).write.mode("overwrite").parquet(f"{quarantine}/{BATCH}={batch_id}")
        parsed.unpersist()

    builder = text.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return _run(builder, available_now)

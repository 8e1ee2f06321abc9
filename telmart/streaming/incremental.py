"""Structured Streaming versions of the incremental marts.

Each function starts a streaming query that reads new files of a landing
folder (Parquet, raw schema), keeps its progress and state in a checkpoint
folder, and maintains a stored result:

* ``stream_billing_status`` - a streaming aggregate over the invoice stream
  joined to the static customer table; the complete (small) mart is written
  as a new table snapshot after every micro-batch.
* ``stream_usage_monthly`` - drops repeated usage_ids across the whole stream
  (state keyed by usage_id), sums per customer and month, and appends the
  groups a batch changed, with their new totals, to a change log.
* ``stream_campaign_clicks`` - drops repeated dispatch_ids, keeps totals per
  (campaign, customer) in state and appends the changed totals to a change
  log; per-campaign rates (recipients = customers with a row) are derived
  from the log's latest totals.
* ``stream_roster_messages`` - explodes each roster document and appends the
  rows to a Parquet sink, whose commit log makes every payload land once.

Batches carry running totals from the state store, never increments, so a
micro-batch that is replayed after a failure rewrites the same values: a stop
and restart anywhere neither loses nor double-counts rows.  A change log
keeps one folder per micro-batch (``batch_id=N``), written with overwrite, so
each batch writes only the groups it changed and a replay replaces its own
folder; the current table is the latest logged row of every key, a grouped
``max_by`` on the batch id.  Deduplication
without a watermark keeps every key seen; use the RocksDB state store
provider for large streams.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from telmart.functions.columns import MONEY_SUM, key_month, to_money
from telmart.operators import analytics, enrich, marts, staging
from telmart.plans.tables import write_next
from telmart.sources.payloads import Roster, explode_json_records
from telmart.sources.schemas import CREW_PAYLOADS_SCHEMA, RAW_SCHEMAS

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_landing(spark: SparkSession, landing_dir: str, table: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files landing in ``landing_dir`` with a raw table's schema."""
    schema = CREW_PAYLOADS_SCHEMA if table == "crew_payloads" else RAW_SCHEMAS[table]
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)


def _start(writer, checkpoint: str, available_now: bool, name: str | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def append_changes(batch: DataFrame, log_root: str, batch_id: int) -> None:
    """Write one micro-batch's changed rows into its own folder of the change log."""
    batch.write.mode("overwrite").parquet(f"{log_root.rstrip('/')}/batch_id={batch_id:012d}")


def latest_changes(spark: SparkSession, log_root: str, keys: list[str]) -> DataFrame:
    """The current table of a change log: each key's row from the latest batch."""
    log = spark.read.parquet(log_root)
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    latest = log.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in values]), F.col("batch_id")).alias("__v"))
    return latest.select(*keys, *[F.col(f"__v.{c}").alias(c) for c in values])


# ---------------------------------------------------------------- billing status

def stream_billing_status(spark: SparkSession, landing_dir: str, dim_customer: DataFrame,
                          as_of: _dt.date | str, checkpoint: str, output_root: str,
                          max_files_per_trigger: int | None = None, available_now: bool = True,
                          name: str | None = None) -> StreamingQuery:
    """Keep the billing-status mart current while invoice rows arrive."""
    invoices = staging.stg_billing(read_landing(spark, landing_dir, "fact_billing", max_files_per_trigger))
    enriched = enrich.int_billing(invoices, staging.stg_customers(dim_customer))
    partials = marts.billing_status_partials(marts.classify_invoices(enriched, as_of))

    def write_snapshot(batch: DataFrame, batch_id: int) -> None:
        write_next(marts.finish_billing_status(batch), output_root)

    writer = partials.writeStream.outputMode("complete").foreachBatch(write_snapshot)
    return _start(writer, checkpoint, available_now, name)


# ---------------------------------------------------------------- usage totals

def stream_usage_monthly(spark: SparkSession, landing_dir: str, checkpoint: str, output_root: str,
                         max_files_per_trigger: int | None = None, available_now: bool = True,
                         name: str | None = None) -> StreamingQuery:
    """Maintain usage totals per customer and month; each usage_id counts once."""
    usage = read_landing(spark, landing_dir, "fact_usage", max_files_per_trigger)
    unique = usage.dropDuplicates(["usage_id"])
    totals = (unique.select("customer_id", key_month("date_ref_id").alias("month"),
                            to_money("data_usage_gb").alias("gb"), "voice_minutes", "sms_count")
              .groupBy("customer_id", "month")
              .agg(F.count(F.lit(1)).alias("records"),
                   F.sum("gb").alias("data_gb"),
                   F.sum(F.col("voice_minutes").cast("bigint")).alias("voice_minutes"),
                   F.sum(F.col("sms_count").cast("bigint")).alias("sms_count")))

    def log_changes(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("customer_id", "month", F.col("records").cast("bigint").alias("records"),
                            F.col("data_gb").cast(MONEY_SUM).alias("data_gb"),
                            "voice_minutes", "sms_count")
        append_changes(rows, output_root, batch_id)

    writer = totals.writeStream.outputMode("update").foreachBatch(log_changes)
    return _start(writer, checkpoint, available_now, name)


def read_usage_monthly(spark: SparkSession, output_root: str) -> DataFrame:
    """Current usage totals per customer and month kept by :func:`stream_usage_monthly`."""
    return latest_changes(spark, output_root, ["customer_id", "month"])


# ---------------------------------------------------------------- campaign clicks

def stream_campaign_clicks(spark: SparkSession, landing_dir: str, dim_campaign: DataFrame,
                           checkpoint: str, output_root: str,
                           max_files_per_trigger: int | None = None, available_now: bool = True,
                           name: str | None = None) -> StreamingQuery:
    """Maintain sends, recipients and click rate per campaign; each dispatch_id once.

    Distinct counts are not available on streams, so state holds totals per
    (campaign, customer); recipients are the customers with a row.
    """
    msgs = read_landing(spark, landing_dir, "fact_campaign_dispatch", max_files_per_trigger)
    unique = msgs.dropDuplicates(["dispatch_id"])
    per_recipient = unique.groupBy("campaign_id", "customer_id").agg(
        F.count(F.lit(1)).alias("dispatches"),
        F.count(F.when(F.col("clicked_link"), 1)).alias("clicks"),
        F.count("clicked_link").alias("known"))
    def log_changes(batch: DataFrame, batch_id: int) -> None:
        append_changes(batch, output_root, batch_id)

    writer = per_recipient.writeStream.outputMode("update").foreachBatch(log_changes)
    return _start(writer, checkpoint, available_now, name)


def read_campaign_clicks(spark: SparkSession, output_root: str, dim_campaign: DataFrame) -> DataFrame:
    """Current per-campaign click rates kept by :func:`stream_campaign_clicks`."""
    per_recipient = latest_changes(spark, output_root, ["campaign_id", "customer_id"])
    return click_rates_from_recipients(per_recipient, dim_campaign)


def click_rates_from_recipients(per_recipient: DataFrame, dim_campaign: DataFrame) -> DataFrame:
    """Per-campaign click rates from per-(campaign, customer) totals."""
    per_campaign = per_recipient.groupBy("campaign_id").agg(
        F.sum("dispatches").cast("bigint").alias("dispatches"),
        F.count(F.col("customer_id")).alias("recipients"),
        F.sum("clicks").cast("bigint").alias("clicks"),
        F.sum("known").cast("bigint").alias("__known"))
    return analytics.finish_click_rates(per_campaign, dim_campaign)


# ---------------------------------------------------------------- roster messages

def stream_roster_messages(spark: SparkSession, landing_dir: str, fallback: Roster, greeting: str,
                           checkpoint: str, output_path: str,
                           max_files_per_trigger: int | None = None, available_now: bool = True,
                           name: str | None = None) -> StreamingQuery:
    """Append one greeting row per listed person of every arriving document."""
    docs = read_landing(spark, landing_dir, "crew_payloads", max_files_per_trigger)
    rows = explode_json_records(docs, "body", fallback, greeting)
    writer = rows.writeStream.outputMode("append").format("parquet").option("path", output_path)
    return _start(writer, checkpoint, available_now, name)

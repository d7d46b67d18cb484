"""Structured Streaming over the raw delivery feed.

Deliveries are read as a file stream in arrival order: the file source takes files
in modification-time order, so a landing folder must receive them as they arrive
(a later delivery of an id must not land before its first).  Each micro-batch goes
through ``StreamGate``: its deliveries are gated exactly as the batch gate does
(first arrival per transaction id, counting ids seen in earlier micro-batches), and
the batch's valid rows and rejects are handed to the job's sinks.

Exactly once: Spark logs a micro-batch's offsets before running it and reruns the
same batch id with the same rows after a failure.  Every table written here is
partitioned by the micro-batch id and written with dynamic partition overwrite, so
a rerun replaces its own partition instead of appending twice, and ids are checked
only against micro-batches before it.

Rollups are kept as one partial row per key and micro-batch (``*_parts`` tables);
``sum_parts`` folds them into the current rollup.  Every row counts however late it
arrives: a late row just adds a partial row to an old day.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerstar.functions.calendar import LAST_STEP
from ledgerstar.operators import facts
from ledgerstar.operators.gate import RAW_COLUMNS, first_delivery_flag, valid_ledger, with_reasons, with_type
from ledgerstar.plans.incremental import earlier_ids
from ledgerstar.schemas import RAW_TRANSACTIONS

# Columns of the tables that the sinks write, the micro-batch aside.
DAILY_PARTS = (
    "activity_date_key int, transaction_type_key int, transaction_count long, total_amount decimal(28,2), "
    "max_amount decimal(18,2), fraud_count long, fraud_amount decimal(28,2), flagged_count long"
)
REVENUE_PARTS = (
    "activity_date_key int, merchant_account_id string, payment_count long, gross_revenue decimal(28,2), "
    "max_ticket_value decimal(18,2)"
)
HOURLY_PARTS = (
    "step int, transactions long, ledger_gap long, emptied long, off_hours long, high_value long, frauds long"
)
ALERTS = "transaction_id long, step int, risk_signal_key int, risk_score int, risk_tier string, reason_code_list string"

Sink = Callable[[DataFrame, DataFrame, int], None]


def delivery_stream(spark: SparkSession, path: str, base_path: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """Raw deliveries as a stream of Parquet files (a folder, or a glob with ``base_path``)."""
    reader = spark.readStream.schema(RAW_TRANSACTIONS)
    if base_path:
        reader = reader.option("basePath", base_path)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    (
        df.withColumn("micro_batch", F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("micro_batch")
        .parquet(path)
    )


def read_table(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def read_written(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """A table of the sinks below in its declared columns; no rows if none were written."""
    empty = spark.createDataFrame([], schema)
    found = read_table(spark, path)
    return empty if found is None else found.select(*[F.col(f.name).cast(f.dataType) for f in empty.schema])


class StreamGate:
    """``foreachBatch`` function: gate a micro-batch, then call each sink with
    ``(scored valid rows, rejected deliveries with reasons, batch id)``."""

    def __init__(
        self,
        transaction_types: DataFrame,
        places: DataFrame,
        state_dir: str,
        sinks: list[Sink],
        high_value_threshold=facts.DEFAULT_HIGH_VALUE_THRESHOLD,
        max_step: int = LAST_STEP,
    ):
        self.transaction_types = transaction_types
        self.places = places
        self.seen_path = os.path.join(state_dir, "seen_ids")
        self.sinks = sinks
        self.high_value_threshold = high_value_threshold
        self.max_step = max_step

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        flagged = first_delivery_flag(batch)
        earlier = earlier_ids(read_table(spark, self.seen_path), batch, F.col("micro_batch") < batch_id)
        if earlier is not None:
            flagged = flagged.join(earlier, "transaction_id", "left").withColumn(
                "is_first_delivery", F.col("is_first_delivery") & F.col("_seen").isNull()
            ).drop("_seen")
        annotated = with_reasons(with_type(flagged, self.transaction_types), self.max_step).persist()
        try:
            ids = batch.select("transaction_id").distinct().sortWithinPartitions("transaction_id")
            write_batch_partition(ids, self.seen_path, batch_id)
            valid = facts.scored_ledger(valid_ledger(annotated), self.places, self.high_value_threshold)
            rejected = annotated.where(~F.col("accepted")).select(*RAW_COLUMNS, "reasons")
            for sink in self.sinks:
                sink(valid, rejected, batch_id)
        finally:
            annotated.unpersist()


def run_stream(stream: DataFrame, gate: StreamGate, checkpoint: str, available_now: bool = True):
    """Start the gated stream; with ``available_now`` it drains what is there and stops."""
    writer = stream.writeStream.foreachBatch(gate).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


# ----------------------------------------------------------------------- sinks


def ingest_sink(tables_dir: str) -> Sink:
    """Valid rows to ``valid``, rejects with reasons to ``quarantine``."""

    def sink(valid: DataFrame, rejected: DataFrame, batch_id: int) -> None:
        write_batch_partition(valid.select(*RAW_COLUMNS), os.path.join(tables_dir, "valid"), batch_id)
        write_batch_partition(rejected, os.path.join(tables_dir, "quarantine"), batch_id)

    return sink


def parts_sink(path: str, build: Callable[[DataFrame], DataFrame]) -> Sink:
    """One partial rollup row per key for the micro-batch's valid rows."""

    def sink(valid: DataFrame, rejected: DataFrame, batch_id: int) -> None:
        write_batch_partition(build(valid), path, batch_id)

    return sink


def alert_sink(path: str, dim_risk_signal: DataFrame) -> Sink:
    """One alert per valid transaction firing at least one signal."""

    def sink(valid: DataFrame, rejected: DataFrame, batch_id: int) -> None:
        alerts = valid.where(F.col("risk_signal_key") != 0).join(
            # 16 rows: one per signal combination
            F.broadcast(dim_risk_signal.select("risk_signal_key", "risk_score", "risk_tier", "reason_code_list")),
            "risk_signal_key",
        )
        write_batch_partition(
            alerts.select("transaction_id", "step", "risk_signal_key", "risk_score", "risk_tier", "reason_code_list"),
            path,
            batch_id,
        )

    return sink


# ------------------------------------------------------------- partial rollups


def daily_activity_parts(valid: DataFrame) -> DataFrame:
    fraud = F.col("is_fraud")
    return valid.groupBy("activity_date_key", F.col("type_key").alias("transaction_type_key")).agg(
        F.count("*").alias("transaction_count"),
        F.sum("amount").alias("total_amount"),
        F.max("amount").alias("max_amount"),
        F.count_if(fraud).alias("fraud_count"),
        F.coalesce(F.sum(F.when(fraud, F.col("amount"))), F.lit(0)).alias("fraud_amount"),
        F.count_if("is_flagged_fraud").alias("flagged_count"),
    )


def merchant_revenue_parts(valid: DataFrame) -> DataFrame:
    payments = valid.where(F.col("is_revenue_bearing") & F.col("dest_account_id").startswith("M"))
    return payments.groupBy("activity_date_key", F.col("dest_account_id").alias("merchant_account_id")).agg(
        F.count("*").alias("payment_count"),
        F.sum("amount").alias("gross_revenue"),
        F.max("amount").alias("max_ticket_value"),
    )


def hourly_signal_parts(valid: DataFrame) -> DataFrame:
    return valid.groupBy("step").agg(
        F.count("*").alias("transactions"),
        F.count_if("has_receiver_ledger_gap").alias("ledger_gap"),
        F.count_if("has_account_emptied").alias("emptied"),
        F.count_if("is_off_hours").alias("off_hours"),
        F.count_if("is_high_value").alias("high_value"),
        F.count_if("is_fraud").alias("frauds"),
    )


def sum_parts(parts: DataFrame, key: list[str], sums: list[str], maxima: list[str] = ()) -> DataFrame:
    """Fold the per-micro-batch partial rows into one row per key."""
    return parts.groupBy(*key).agg(
        *[F.sum(c).alias(c) for c in sums],
        *[F.max(c).alias(c) for c in maxima],
    )

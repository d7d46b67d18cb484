"""Applying late and new deliveries in arrival-time batches.

``IncrementalLedger`` keeps, under one state folder:

* ``seen``: the transaction ids delivered so far, partitioned by batch;
* ``valid``: the scored valid transactions, partitioned by batch (the fact);
* ``daily`` and ``revenue``: the two rollups, partitioned by day;
* ``batches``: the log of applied batches (number and latest arrival in it).

A batch gates its deliveries exactly as the full gate does: a delivery is a
duplicate if its id arrived in an earlier batch or earlier in the same batch.
Its valid rows are appended to the fact, and the rollup rows it touches are
recomputed from the whole stored fact and written back by day partition, so rows
it does not touch keep their values.  Every write replaces only the batch's own
partition or the touched days, and the batch is logged last, so rerunning a batch
after a stop changes nothing.  The next batch starts after the latest arrival that
was applied, so deliveries that come between two runs are never passed over.
"""

from __future__ import annotations

import os
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstar.functions.calendar import LAST_STEP, ntz_literal
from ledgerstar.operators import facts
from ledgerstar.operators.gate import first_delivery_flag, valid_ledger, with_reasons, with_type
from ledgerstar.schemas import RAW_TRANSACTIONS
from ledgerstar.session import checkpoint_dir, stored
from ledgerstar.sources.warehouse import arrival_batches, folder_exists

FIRST_CUTOFF = datetime(2024, 1, 20)

# Columns of the daily revenue rollup keyed by merchant id.
REVENUE_COLUMNS = (
    "activity_date_key",
    "merchant_account_id",
    "payment_count",
    "gross_revenue",
    "avg_ticket_value",
    "max_ticket_value",
    "distinct_payers",
)


def arrival_cutoffs(raw: DataFrame, first: datetime = FIRST_CUTOFF, step: timedelta = timedelta(days=1)) -> list[datetime]:
    """``first``, then every following midnight until one beyond the last arrival."""
    last = raw.agg(F.max("ingested_at")).first()[0]
    cutoffs = [first]
    while last is not None and cutoffs[-1] <= last:
        cutoffs.append(cutoffs[-1] + step)
    return cutoffs


class IncrementalLedger:
    def __init__(
        self,
        spark: SparkSession,
        transaction_types: DataFrame,
        places: DataFrame,
        state_dir: str,
        load_ts: str,
        high_value_threshold=facts.DEFAULT_HIGH_VALUE_THRESHOLD,
        max_step: int = LAST_STEP,
        rollups: tuple[str, ...] = ("daily", "revenue"),
    ):
        self.spark = spark
        self.rollups = rollups
        self.transaction_types = transaction_types
        self.places = places
        self.state_dir = state_dir.rstrip("/")
        self.load_ts = load_ts
        self.high_value_threshold = high_value_threshold
        self.max_step = max_step
        checkpoint_dir(spark)

    def path(self, name: str) -> str:
        return os.path.join(self.state_dir, name)

    # --------------------------------------------------------------- state

    def applied(self) -> dict[int, datetime]:
        if not folder_exists(self.spark, self.path("batches")):
            return {}
        return {r["batch"]: r["latest"] for r in self.spark.read.parquet(self.path("batches")).collect()}

    def _stored(self, name: str) -> DataFrame | None:
        return self.spark.read.parquet(self.path(name)) if folder_exists(self.spark, self.path(name)) else None

    def fact(self) -> DataFrame:
        """The valid transactions; no rows if none has arrived."""
        rows = self._stored("valid")
        if rows is not None:
            return rows.drop("batch")
        nothing = self.spark.createDataFrame([], RAW_TRANSACTIONS)
        return self._scored(with_reasons(first_delivery_flag(with_type(nothing, self.transaction_types)), self.max_step))

    def daily(self) -> DataFrame:
        rows = self._stored("daily")
        return self._daily_rows(self.fact()) if rows is None else rows

    def revenue(self) -> DataFrame:
        rows = self._stored("revenue")
        return _revenue_rows(_payments(self.fact())) if rows is None else rows

    def _scored(self, annotated: DataFrame) -> DataFrame:
        return facts.scored_ledger(valid_ledger(annotated), self.places, self.high_value_threshold)

    def _daily_rows(self, scored: DataFrame) -> DataFrame:
        fact = facts.build_fact_transaction(scored, self.load_ts).select(*facts.DAILY_COLUMNS)
        return facts.build_daily_activity(stored(fact, "daily_rows"), self.load_ts)

    # ----------------------------------------------------------------- run

    def run(self, raw: DataFrame, cutoffs: list[datetime]) -> None:
        """Apply what arrived after the last applied batch, cutoff by cutoff.

        All these deliveries are compared with the ids of earlier ones once, before they
        are split into batches: a first delivery is so whichever cutoffs lie around it.
        """
        done = self.applied()
        number, mark = max(done, default=-1) + 1, max(done.values(), default=None)
        pending = raw if mark is None else raw.where(F.col("ingested_at") > ntz_literal(mark))
        for latest, deliveries in arrival_batches(self._first_deliveries(pending, number), cutoffs, mark):
            self._apply(number, deliveries, latest)
            number += 1

    def apply_batch(self, number: int, deliveries: DataFrame, latest: datetime) -> None:
        """Apply one batch of raw deliveries, also again after a stop."""
        self._apply(number, self._first_deliveries(deliveries, number), latest)

    def _first_deliveries(self, deliveries: DataFrame, number: int) -> DataFrame:
        """Deliveries with ``is_first_delivery``: whether neither a batch before ``number``
        nor an earlier one of these rows brought their id."""
        flagged = first_delivery_flag(deliveries)
        earlier = earlier_ids(self._stored("seen"), deliveries, F.col("batch") < number)
        if earlier is None:
            return flagged
        first = F.col("is_first_delivery") & F.col("_seen").isNull()
        return flagged.join(earlier, "transaction_id", "left").withColumn("is_first_delivery", first).drop("_seen")

    def _apply(self, number: int, flagged: DataFrame, latest: datetime) -> None:
        ids = flagged.where("is_first_delivery").select("transaction_id", F.lit(number).alias("batch"))
        self._write_partition(ids.sortWithinPartitions("transaction_id"), "seen", "batch")
        annotated = with_reasons(with_type(flagged, self.transaction_types), self.max_step)
        self._write_partition(
            self._scored(annotated).withColumn("batch", F.lit(number)).sortWithinPartitions("activity_date_key"), "valid", "batch"
        )

        batch_rows = self._batch_rows(number)
        if "daily" in self.rollups:
            self._upsert_daily(batch_rows)
        if "revenue" in self.rollups:
            self._upsert_revenue(batch_rows)
        log = self.spark.createDataFrame([(number, latest)], "batch int, latest timestamp_ntz")
        log.write.mode("append").parquet(self.path("batches"))

    def _of_days(self, rows: DataFrame, touched: DataFrame) -> DataFrame:
        """Stored rows of the touched days only.  The day list is small (bounded by the
        calendar) and becomes a filter on folders, or on row-group statistics, so a batch
        does not rescan the whole fact or rollup."""
        days = [r[0] for r in touched.select("activity_date_key").distinct().collect()]
        return rows.where(F.col("activity_date_key").isin(days))

    def _batch_rows(self, number: int) -> DataFrame:
        rows = self._stored("valid")
        return self.fact() if rows is None else rows.where(F.col("batch") == number).drop("batch")

    def _write_partition(self, df: DataFrame, name: str, column: str) -> None:
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(column)
            .parquet(self.path(name))
        )

    # ------------------------------------------------------------- rollups

    def _replace_rows(self, name: str, recomputed: DataFrame, touched: DataFrame, key: list[str]) -> None:
        """Rewrite the touched days: old untouched rows of those days plus recomputed rows."""
        current = self._stored(name)
        if current is not None:
            kept = self._of_days(current, touched).join(touched, key, "left_anti")
            rows = kept.unionByName(recomputed)
        else:
            rows = recomputed
        # stored first: the rows are read from the same folder they replace
        self._write_partition(stored(rows, name), name, "activity_date_key")

    def _upsert_daily(self, batch_rows: DataFrame) -> None:
        key = ["activity_date_key", "transaction_type_key"]
        touched = stored(batch_rows.select("activity_date_key", F.col("type_key").alias("transaction_type_key")).distinct(), "touched")
        affected = self._of_days(self.fact(), touched).join(
            touched.withColumnRenamed("transaction_type_key", "type_key"), ["activity_date_key", "type_key"], "left_semi"
        )
        self._replace_rows("daily", self._daily_rows(affected), touched, key)

    def _upsert_revenue(self, batch_rows: DataFrame) -> None:
        key = ["activity_date_key", "merchant_account_id"]
        payments = _payments(batch_rows)
        touched = stored(payments.select("activity_date_key", "merchant_account_id").distinct(), "touched")
        all_payments = _payments(self._of_days(self.fact(), touched)).join(touched, key, "left_semi")
        self._replace_rows("revenue", _revenue_rows(all_payments), touched, key)


def earlier_ids(seen: DataFrame | None, deliveries: DataFrame, earlier: Column) -> DataFrame | None:
    """Ids recorded by earlier batches that also occur in ``deliveries``, flagged ``_seen``.

    Only ids inside the batch's own id range can match, so the seen table is first
    filtered to that range: a filter Parquet pushes down to row-group statistics.
    Ids are written sorted, so when ids grow over time most of the history is
    skipped without being read; the result is the same either way.
    """
    if seen is None:
        return None
    low, high = deliveries.agg(F.min("transaction_id"), F.max("transaction_id")).first()
    if low is None:
        return None
    in_range = seen.where(earlier & F.col("transaction_id").between(low, high))
    return in_range.select("transaction_id").distinct().withColumn("_seen", F.lit(True))


def _revenue_rows(payments: DataFrame) -> DataFrame:
    """One row per day and merchant, as the revenue rollup stores them."""
    return facts.merchant_payment_rollup(payments, "merchant_account_id").select(
        "activity_date_key",
        "merchant_account_id",
        F.col("payment_count").cast("int").alias("payment_count"),
        F.col("gross_revenue").cast("decimal(18,2)").alias("gross_revenue"),
        F.col("avg_ticket_value").cast("decimal(18,2)").alias("avg_ticket_value"),
        F.col("max_ticket_value").cast("decimal(18,2)").alias("max_ticket_value"),
        F.col("distinct_payers").cast("int").alias("distinct_payers"),
    )


def _payments(scored: DataFrame) -> DataFrame:
    """Revenue-bearing payments to merchant accounts, keyed by merchant id."""
    return scored.where(F.col("is_revenue_bearing") & F.col("dest_account_id").startswith("M")).select(
        "activity_date_key",
        F.col("dest_account_id").alias("merchant_account_id"),
        "amount",
        F.col("orig_account_id").alias("payer"),
    )

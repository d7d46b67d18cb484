"""Runnable jobs: each takes a Spark session and the folder holding the delivered
feeds (``raw_transactions``, ``account_snapshots``, ``transaction_types``,
``places`` as Parquet) and returns the job's result as a DataFrame.

The star tables are built lazily from the feeds inside each job (see
``ledgerstar.plans.star``), so a job computes only what its result needs.  Jobs that
write tables take an output folder; by default a fresh folder under the session's
shared checkpoint location is used.
"""

from __future__ import annotations

import os
from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstar.operators import differences, dimensions, facts, quality, scd2, sketches
from ledgerstar.operators import gate as gate_ops
from ledgerstar.operators.account_versions import shared_key_fixes
from ledgerstar.plans import behaviour, exposure, forecast, fraud, history, intake, migration, prediction, revenue, tracing, tuning
from ledgerstar.plans.incremental import REVENUE_COLUMNS, IncrementalLedger, arrival_cutoffs
from ledgerstar.plans.star import Star, now_load_time, read_star, write_star
from ledgerstar.schemas import FACT_DAILY_ACTIVITY, RAW_TRANSACTIONS, STAR_TABLES
from ledgerstar.session import checkpoint_dir, work_dir
from ledgerstar.sources import feeds, warehouse
from ledgerstar.streaming import delivery_stream as streams

# Date the ledger profile is applied as a snapshot, and the half-way step before it.
LEDGER_SNAPSHOT_DATE = "2024-01-16"
FIRST_HALF_LAST_STEP = 360
# Default point-in-time for account history lookups.
AS_OF_DATE = "2024-01-20"


def _star(spark: SparkSession, source_dir: str, **options) -> Star:
    checkpoint_dir(spark)
    return Star.from_feeds(spark, source_dir, **options)


def _stored(spark: SparkSession, df: DataFrame, name: str, out_dir: str | None) -> DataFrame:
    """Write a star table (date-clustered where declared) and return the stored rows."""
    path = os.path.join(out_dir or work_dir(spark, name), name)
    warehouse.write_table(df, path, STAR_TABLES.get(name))
    return spark.read.parquet(path)


# ----------------------------------------------------------------- gate & intake


def gate_raw_transactions(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Gate every delivery: write the accepted rows and the quarantine (rejects with
    reasons), and return the verdict per delivery.  The annotated deliveries are
    checkpointed once, so the two tables and the report come from one gate run."""
    folder = out_dir or work_dir(spark, "gate")
    star = _star(spark, source_dir)
    annotated = star.deliveries.checkpoint(eager=True)
    warehouse.write_table(gate_ops.valid_ledger(annotated), os.path.join(folder, "valid_transactions"))
    warehouse.write_table(gate_ops.quarantine(annotated), os.path.join(folder, "quarantine"))
    return gate_ops.gate_report(annotated)


def dedupe_raw_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The earliest delivery of every transaction id, unvalidated."""
    return gate_ops.dedupe_deliveries(feeds.raw_transactions(spark, source_dir))


def quarantine_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rejected deliveries per rejection reason."""
    return gate_ops.quarantine_summary(_star(spark, source_dir).deliveries)


def duplicate_delivery_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transactions delivered more than once and whether the deliveries conflict."""
    return intake.duplicate_delivery_report(feeds.raw_transactions(spark, source_dir))


def late_arrival_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lateness of deliveries after their transaction's hour, in five buckets."""
    return intake.late_arrival_report(feeds.raw_transactions(spark, source_dir))


# ------------------------------------------------------------------- star tables


def build_dim_date(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build and write ``dim_date``; returns the stored table."""
    return _stored(spark, _star(spark, source_dir).dim_date, "dim_date", out_dir)


def build_dim_transaction_type(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build and write ``dim_transaction_type``; returns the stored table."""
    return _stored(spark, _star(spark, source_dir).dim_transaction_type, "dim_transaction_type", out_dir)


def build_dim_account(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build and write ``dim_account``; returns the stored table."""
    star = _star(spark, source_dir)
    written = _stored(spark, star.dim_account, "dim_account", out_dir)
    fixes = shared_key_fixes(written)
    if fixes is None:
        return written
    return _stored(spark, star.over(star.valid, key_fixes=fixes).dim_account, "dim_account", out_dir)


def build_dim_risk_signal(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build and write ``dim_risk_signal``; returns the stored table."""
    return _stored(spark, _star(spark, source_dir).dim_risk_signal, "dim_risk_signal", out_dir)


def build_dim_location(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build and write ``dim_location``; returns the stored table."""
    return _stored(spark, _star(spark, source_dir).dim_location, "dim_location", out_dir)


def build_fact_transaction(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build and write ``fact_transaction``; returns the stored table."""
    return _stored(spark, _star(spark, source_dir).with_unique_keys().fact_transaction, "fact_transaction", out_dir)


def build_daily_activity(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build and write the day x type rollup; returns the stored table."""
    daily = _star(spark, source_dir).fact_daily_financial_activity
    return _stored(spark, daily, "fact_daily_financial_activity", out_dir)


def build_merchant_revenue(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build and write the day x merchant revenue rollup; returns the stored table."""
    return _stored(spark, _star(spark, source_dir).with_unique_keys().fact_merchant_revenue, "fact_merchant_revenue", out_dir)


def ledger_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Balance deltas, ledger variances, drain ratio and emptied flag per valid row."""
    return _star(spark, source_dir).scored.select("transaction_id", *facts.MEASURE_COLUMNS)


def assign_risk_signals(spark: SparkSession, source_dir: str, high_value_threshold=None) -> DataFrame:
    """The four risk signals and the packed risk key per valid row."""
    options = {} if high_value_threshold is None else {"high_value_threshold": Decimal(high_value_threshold)}
    return _star(spark, source_dir, **options).scored.select("transaction_id", *facts.SIGNAL_COLUMNS, "risk_signal_key")


# --------------------------------------------------------------------- analytics


def fraud_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recall and precision of the source fraud flag and of the four-signal scorecard (any signal fired), over every scored transaction; always two rows."""
    star = _star(spark, source_dir)
    return fraud.fraud_scorecard(star.fact_transaction, star.dim_risk_signal)


def fraud_scorecard_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """The scorecard comparison per calendar day with scored transactions, to watch both models drift."""
    star = _star(spark, source_dir)
    return fraud.fraud_scorecard_by_day(star.fact_transaction, star.dim_risk_signal, star.calendar)


def signal_hit_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often each risk signal fires, and its precision and recall on its own."""
    star = _star(spark, source_dir)
    return fraud.signal_hit_counts(star.fact_transaction, star.dim_risk_signal)


def risk_tier_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transactions, frauds and amounts per risk tier of the scored transactions."""
    star = _star(spark, source_dir)
    return fraud.risk_tier_distribution(star.fact_transaction, star.dim_risk_signal)


def scorecard_threshold_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recall and precision at every minimum signal count and every risk-score cut, to choose an alert threshold."""
    star = _star(spark, source_dir)
    return fraud.scorecard_threshold_curve(star.fact_transaction, star.dim_risk_signal)


def top_activity_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten highest-value day x type rows of the daily rollup, keeping ties at rank ten."""
    star = _star(spark, source_dir)
    return revenue.top_activity_days(star.daily_totals, star.calendar, star.types)


def merchant_revenue_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily revenue over all merchants with its mean over the current and six preceding revenue days."""
    star = _star(spark, source_dir)
    return revenue.merchant_revenue_trend(star.fact_merchant_revenue, star.calendar)


def top_merchants_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten merchants with the highest revenue over the whole period, keeping ties."""
    return revenue.top_merchants_from_ledger(_star(spark, source_dir).scored)


def weekly_revenue_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merchant revenue, payments, active merchants and revenue days per ISO week."""
    star = _star(spark, source_dir)
    return revenue.weekly_revenue_rollup(star.fact_merchant_revenue, star.calendar)


def merchant_revenue_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each day's merchant revenue and the largest single merchant's share of it."""
    star = _star(spark, source_dir)
    return revenue.merchant_revenue_share(star.fact_merchant_revenue, star.calendar)


def daily_fraud_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fraud totals per calendar day over all types, the rate recomputed from the sums."""
    star = _star(spark, source_dir)
    return revenue.daily_fraud_exposure(star.daily_totals, star.calendar)


def reconcile_rollups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Day x type counts and amounts of the fact against the daily rollup; every row should match."""
    star = _star(spark, source_dir).materialize()
    return revenue.reconcile_rollups(star.fact_transaction, star.fact_daily_financial_activity)


def activity_band_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fraud count and rate by the originating account's activity band (current versions only)."""
    return exposure.band_exposure_from_ledger(_star(spark, source_dir).scored)


def band_type_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fraud rate by originating account band and transaction type."""
    return exposure.band_type_exposure_from_ledger(_star(spark, source_dir).scored)


def fraud_by_hour_of_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fraud count, amount and rate per hour of day."""
    star = _star(spark, source_dir)
    return exposure.fraud_by_hour_of_day(star.fact_transaction, star.calendar)


def fraud_by_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fraud exposure per country; transactions of unknown place form one row."""
    star = _star(spark, source_dir)
    return exposure.fraud_by_location(star.fact_transaction, star.dim_location)


def ledger_gap_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day and type, rows leaving originator or destination ledgers unbalanced, and by how much."""
    return facts.ledger_gap_report(_star(spark, source_dir).fact_transaction)


# ----------------------------------------------------------------- approximations


def approx_distinct_accounts_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct originators and destinations per day and type (HyperLogLog sketches)."""
    return sketches.approx_distinct_accounts(_star(spark, source_dir).scored)


def approx_median_amount(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median amount per day and type (quantile summaries, 1% rank error)."""
    return sketches.approx_median_amount(_star(spark, source_dir).scored)


def approx_amount_quantiles_by_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile amounts per type, with exact row counts."""
    return sketches.approx_amount_quantiles(_star(spark, source_dir).valid)


def approx_heavy_hitter_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts taking part in at least 1% of valid transactions, to plan for skew."""
    return sketches.heavy_hitter_accounts(_star(spark, source_dir).valid)


def hot_account_skew_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty busiest accounts over both roles and their share of the ledger."""
    return sketches.hot_account_skew_report(_star(spark, source_dir).valid)


# -------------------------------------------------------------------- tuning


def tune_high_value_threshold(spark: SparkSession, source_dir: str) -> DataFrame:
    """The high-value amount threshold that maximises F1 on fraud-capable transactions."""
    return tuning.tune_high_value_threshold(_star(spark, source_dir).valid)


def fit_scorecard_weights(spark: SparkSession, source_dir: str) -> DataFrame:
    """Signal weights and tier floors fitted to the fraud labels (weighted logistic regression)."""
    return tuning.fit_scorecard_weights(_star(spark, source_dir).scored)


def predict_fraud(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fraud probability of every transaction of the last days, learnt from the first three weeks."""
    star = _star(spark, source_dir).materialize()
    return prediction.fraud_probabilities(star.valid, star.scored)


# ------------------------------------------------------------- account behaviour


def account_velocity_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both accounts' activity in the day before every transaction, as input for fraud rules and models."""
    return behaviour.account_velocity(_star(spark, source_dir).valid)


def trace_transfer_cash_outs(spark: SparkSession, source_dir: str, window: int = behaviour.RECENT_HOURS) -> DataFrame:
    """Transfers whose receiver withdraws money within a day, the usual way stolen funds leave."""
    return behaviour.transfer_cash_outs(_star(spark, source_dir).valid, window)


def find_fraud_rings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts that fraudulent transactions connect, as rings to investigate."""
    return behaviour.fraud_rings(_star(spark, source_dir).valid)


def merchant_payer_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many of each week's new merchant customers pay again in later weeks, and how much."""
    return behaviour.payer_retention(_star(spark, source_dir).valid)


def follow_stolen_funds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts that stolen money can have reached over any number of transfers, and what they withdrew."""
    return tracing.stolen_funds(_star(spark, source_dir).valid)


def find_compromise_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merchants whose customers were defrauded later, next to the number to be expected."""
    return tracing.compromise_points(_star(spark, source_dir).valid)


def forecast_merchant_revenue(spark: SparkSession, source_dir: str, first_day: str = forecast.FIRST_FORECAST_DAY) -> DataFrame:
    """Every merchant's revenue on each of the seven days from ``first_day``, forecast from its earlier payments."""
    return forecast.merchant_forecasts(_star(spark, source_dir).valid, first_day)


# ----------------------------------------------------------------------- audits


def audit_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL count of every required column of the eight star tables."""
    return quality.audit_not_null(_star(spark, source_dir).materialize().tables())


def audit_primary_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Duplicated primary-key values per star table."""
    return quality.audit_primary_key(_star(spark, source_dir).materialize().tables())


def audit_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Values outside the declared ranges: hour of day, month, non-negative amount."""
    star = _star(spark, source_dir).materialize()
    return quality.audit_range({name: star.table(name) for name, spec in STAR_TABLES.items() if spec.ranges})


def audit_domain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Account classes other than CUSTOMER or MERCHANT."""
    return quality.audit_domain({"dim_account": _star(spark, source_dir).dim_account})


def account_key_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Account ids whose hash surrogate key is shared with another id (expected empty)."""
    return quality.key_collisions(_star(spark, source_dir).dim_account)


def audit_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact keys without a dimension row, over the ten star links."""
    return quality.audit_orphans(_star(spark, source_dir).materialize().tables())


# --------------------------------------------------------------- account history


def apply_account_snapshots(spark: SparkSession, source_dir: str, history_dir: str | None = None) -> DataFrame:
    """Apply the weekly snapshots in date order to a stored type-2 account history;
    a rerun resumes at the first snapshot not yet applied."""
    snapshots = feeds.account_snapshots(spark, source_dir)
    return history.apply_snapshots(spark, snapshots, history_dir or work_dir(spark, "account_history"))


def account_history_as_of(spark: SparkSession, source_dir: str, as_of: str = AS_OF_DATE) -> DataFrame:
    """Each account's class and band on a given date, from the snapshot history."""
    history = scd2.history_from_snapshots(feeds.account_snapshots(spark, source_dir))
    return scd2.history_as_of(history, as_of)


def account_band_migration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Moves between activity bands (or classes) across adjacent history versions."""
    history = scd2.history_from_snapshots(feeds.account_snapshots(spark, source_dir))
    return scd2.band_migrations(history)


def audit_scd2(spark: SparkSession, source_dir: str) -> DataFrame:
    """One current row per account, no overlapping and no inverted validity ranges in the snapshot history."""
    history = scd2.history_from_snapshots(feeds.account_snapshots(spark, source_dir))
    return quality.audit_scd2(history)


def account_profile_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """The latest delivered profile of each account, restatements and replays resolved."""
    return scd2.latest_profiles(feeds.account_snapshots(spark, source_dir))


def snapshot_restatement_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Account snapshot rows restated by a later extract, and by how much."""
    return scd2.restatements(feeds.account_snapshots(spark, source_dir))


def activity_band_exposure_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fraud exposure by the originator's snapshot band on the transaction's date."""
    star = _star(spark, source_dir)
    history = scd2.history_from_snapshots(feeds.account_snapshots(spark, source_dir))
    return exposure.band_exposure_from_history(star.scored, history)


def apply_scd2_from_ledger(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Account dimension from the first half of the ledger, then the full-ledger
    profile applied as a snapshot dated on the second half's first day.

    Both versions of the dimension are written (the applied one to a new folder, so
    the job never overwrites what it reads); applying the profile again to the
    stored result changes nothing.
    """
    folder = out_dir or work_dir(spark, "dim_account_history")
    star = _star(spark, source_dir).materialize()
    first_half = dimensions.build_dim_account(star.valid.where(F.col("step") <= FIRST_HALF_LAST_STEP), star.load_ts)
    first_path = os.path.join(folder, "dim_account_first_half")
    warehouse.write_table(first_half, first_path)
    applied = scd2.apply_profile_snapshot(spark.read.parquet(first_path), star.dim_account, LEDGER_SNAPSHOT_DATE)
    applied_path = os.path.join(folder, "dim_account")
    warehouse.write_table(applied, applied_path)
    return spark.read.parquet(applied_path)


# ------------------------------------------------------------- storage jobs

WAREHOUSE_DATABASE = "ledgerstar_warehouse"
SOURCE_DATABASE = "ledgerstar_source"


def build_star_schema(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Gate the feed and write all eight star tables (full refresh); rows per table."""
    return write_star(spark, _star(spark, source_dir), out_dir or work_dir(spark, "star"))


def build_star_with_account_history(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the warehouse with daily account versions, each transaction with the versions
    valid on its date; every version and the facts that carry its key in either role."""
    folder = out_dir or work_dir(spark, "star_with_history")
    write_star(spark, _star(spark, source_dir, account_history=True), folder)
    tables = read_star(spark, folder)
    versions = tables["dim_account"]
    for role, column in (("orig", "sent_facts"), ("dest", "received_facts")):
        used = tables["fact_transaction"].groupBy(F.col(f"{role}_account_key").alias("account_key")).agg(F.count("*").alias(column))
        versions = versions.join(used, "account_key", "left")
    return versions.select(
        "account_key",
        "account_id",
        "activity_band",
        "effective_from_date",
        "effective_to_date",
        "is_current_row",
        F.col("total_txn_count").cast("long").alias("total_txn_count"),
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("sent_facts", "received_facts")],
    )


def _built_star(spark: SparkSession, source_dir: str) -> tuple[str, dict[str, DataFrame]]:
    star_dir = work_dir(spark, "star")
    write_star(spark, _star(spark, source_dir), star_dir)
    return star_dir, read_star(spark, star_dir)


def export_star_parquet(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the star, export it to ZSTD Parquet folders; rows and megabytes per table."""
    _, tables = _built_star(spark, source_dir)
    return warehouse.export_tables(spark, tables, out_dir or work_dir(spark, "export"))


def _exported_and_loaded(spark: SparkSession, source_dir: str):
    _, tables = _built_star(spark, source_dir)
    export_dir = work_dir(spark, "export")
    warehouse.export_tables(spark, tables, export_dir)
    report = warehouse.load_tables(spark, export_dir, WAREHOUSE_DATABASE, work_dir(spark, "warehouse"), now_load_time())
    return tables, report


def load_star_parquet(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build, export and load the star into typed catalog tables; reconcile counts."""
    _, report = _exported_and_loaded(spark, source_dir)
    return report


def roundtrip_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows lost or gained per table by export followed by load (all but the load time)."""
    tables, _ = _exported_and_loaded(spark, source_dir)
    frames = []
    for name, source in tables.items():
        columns = [c for c in source.columns if c != "dw_load_ts"]
        loaded = spark.table(f"{WAREHOUSE_DATABASE}.{name}")
        source, loaded = differences.unequal_parts(source, loaded, columns, differences.part_of(STAR_TABLES[name]))
        both = source.select(*columns, F.lit(1).alias("_side")).unionByName(loaded.select(*columns, F.lit(-1).alias("_side")))
        surplus = both.groupBy(*columns).agg(F.sum("_side").alias("_surplus"))
        frames.append(
            surplus.agg(
                F.coalesce(F.sum(F.greatest("_surplus", F.lit(0))), F.lit(0)).alias("missing_rows"),
                F.coalesce(F.sum(F.greatest(-F.col("_surplus"), F.lit(0))), F.lit(0)).alias("extra_rows"),
            ).select(F.lit(name).alias("table_name"), "missing_rows", "extra_rows")
        )
    result = frames[0]
    for frame in frames[1:]:
        result = result.unionByName(frame)
    return result


def migrate_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the warehouse in one database, copy it to another through exported files, and
    compare every figure of the four analyses, each run on one side's stored tables.

    Stops if a loaded table has another number of rows than its source table.
    """
    folder = work_dir(spark, "star")
    write_star(spark, _star(spark, source_dir), folder)
    warehouse.register_tables(spark, SOURCE_DATABASE, folder, STAR_TABLES)
    return copy_and_compare(spark, SOURCE_DATABASE, WAREHOUSE_DATABASE)


def copy_and_compare(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Copy the star tables of database ``source`` to ``target`` and compare the analyses."""
    exported = work_dir(spark, "export")
    warehouse.export_tables(spark, {name: spark.table(f"{source}.{name}") for name in STAR_TABLES}, exported)
    report = warehouse.load_tables(spark, exported, target, work_dir(spark, "warehouse"), now_load_time())
    wrong = report.where("difference IS NULL OR difference <> 0").collect()  # eight tables at most
    if wrong:
        raise RuntimeError(f"tables with rows lost or gained: {[r['table_name'] for r in wrong]}")
    return migration.compare_figures(migration.database_star(spark, source), migration.database_star(spark, target))


def clustered_write(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the fact ordered by date; rows and date range per written file."""
    return warehouse.clustered_write(_star(spark, source_dir).materialize().fact_transaction, out_dir or work_dir(spark, "fact_clustered"))


def export_fact_by_day(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the fact with one ZSTD folder per calendar date; rows and files per date."""
    return warehouse.export_by_day(_star(spark, source_dir).fact_transaction, out_dir or work_dir(spark, "fact_by_day"))


def daily_cutoffs(first: str = "2024-01-02", last: str = "2024-02-12") -> list:
    """Midnight of every day from ``first`` to ``last``, inclusive."""
    start, end = date.fromisoformat(first), date.fromisoformat(last)
    return [datetime.combine(start + timedelta(days=i), datetime.min.time()) for i in range((end - start).days + 1)]


def stage_raw_deliveries(spark: SparkSession, source_dir: str, staging_dir: str | None = None) -> DataFrame:
    """Append raw deliveries to a staging table in daily arrival batches (resumable)."""
    raw = feeds.raw_transactions(spark, source_dir)
    cutoffs = daily_cutoffs()
    last_arrival = raw.agg(F.max("ingested_at")).first()[0]
    if last_arrival is not None and last_arrival >= cutoffs[-1]:
        cutoffs.append(last_arrival + timedelta(microseconds=1))
    else:
        cutoffs.append(cutoffs[-1] + timedelta(days=1))
    return warehouse.stage_deliveries(spark, raw, staging_dir or work_dir(spark, "staging"), cutoffs)


# ---------------------------------------------------------- incremental jobs


def _incremental(spark: SparkSession, source_dir: str, state_dir: str | None, rollups: tuple[str, ...]):
    raw = feeds.raw_transactions(spark, source_dir)
    ledger = IncrementalLedger(
        spark,
        feeds.transaction_types(spark, source_dir),
        feeds.places(spark, source_dir),
        state_dir or work_dir(spark, "incremental"),
        now_load_time(),
        rollups=rollups,
    )
    ledger.run(raw, arrival_cutoffs(raw))
    return ledger


def upsert_daily_activity(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    """Daily activity rollup kept current by merging daily arrival batches."""
    return _incremental(spark, source_dir, state_dir, ("daily",)).daily().select(*FACT_DAILY_ACTIVITY.column_names)


def upsert_merchant_revenue(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    """Merchant revenue rollup (by merchant id) kept current by daily arrival batches."""
    return _incremental(spark, source_dir, state_dir, ("revenue",)).revenue().select(*REVENUE_COLUMNS)


def incremental_fact_append(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    """Transaction fact grown by appending each arrival batch's unseen valid transactions."""
    fact = _incremental(spark, source_dir, state_dir, ()).fact()
    return fact.select(
        F.col("transaction_id").alias("transaction_key"),
        "date_key",
        F.col("type_key").alias("transaction_type_key"),
        "risk_signal_key",
        "location_key",
        F.col("amount").alias("transaction_amount"),
        "is_fraud",
    )


# ----------------------------------------------------------------- streaming


def _gated_stream(spark: SparkSession, source_dir: str, state_dir: str | None, make_sinks) -> str:
    """Run the delivery stream over the raw feed until it has read everything."""
    state = state_dir or work_dir(spark, "stream")
    path, base = feeds.feed_glob(source_dir, "raw_transactions")
    gate = streams.StreamGate(
        feeds.transaction_types(spark, source_dir), feeds.places(spark, source_dir), state, make_sinks(state)
    )
    streams.run_stream(streams.delivery_stream(spark, path, base_path=base), gate, os.path.join(state, "_checkpoint"))
    return state


def ingest_raw_stream(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    """Stream the raw feed into a valid table and a quarantine; the valid rows."""
    state = _gated_stream(spark, source_dir, state_dir, lambda s: [streams.ingest_sink(s)])
    valid = streams.read_written(spark, os.path.join(state, "valid"), RAW_TRANSACTIONS)
    return valid.select("transaction_id", "step", "type_code", "amount", "is_fraud")


def stream_daily_activity(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    """Day x type activity maintained from the delivery stream, late rows included."""
    state = _gated_stream(
        spark, source_dir, state_dir, lambda s: [streams.parts_sink(os.path.join(s, "daily_parts"), streams.daily_activity_parts)]
    )
    parts = streams.read_written(spark, os.path.join(state, "daily_parts"), streams.DAILY_PARTS)
    rolled = streams.sum_parts(
        parts,
        ["activity_date_key", "transaction_type_key"],
        ["transaction_count", "total_amount", "fraud_count", "fraud_amount", "flagged_count"],
        ["max_amount"],
    )
    money = "decimal(18,2)"
    return rolled.select(
        "activity_date_key",
        "transaction_type_key",
        F.col("transaction_count").cast("long").alias("transaction_count"),
        F.col("total_amount").cast(money).alias("total_amount"),
        F.col("max_amount").cast(money).alias("max_amount"),
        F.col("fraud_count").cast("long").alias("fraud_count"),
        F.col("fraud_amount").cast(money).alias("fraud_amount"),
        F.col("flagged_count").cast("long").alias("flagged_count"),
    )


def stream_merchant_revenue(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    """Daily revenue per merchant maintained from the delivery stream."""
    state = _gated_stream(
        spark, source_dir, state_dir, lambda s: [streams.parts_sink(os.path.join(s, "revenue_parts"), streams.merchant_revenue_parts)]
    )
    parts = streams.read_written(spark, os.path.join(state, "revenue_parts"), streams.REVENUE_PARTS)
    rolled = streams.sum_parts(
        parts, ["activity_date_key", "merchant_account_id"], ["payment_count", "gross_revenue"], ["max_ticket_value"]
    )
    return rolled.select(
        "activity_date_key",
        "merchant_account_id",
        F.col("payment_count").cast("long").alias("payment_count"),
        F.col("gross_revenue").cast("decimal(18,2)").alias("gross_revenue"),
        F.col("max_ticket_value").cast("decimal(18,2)").alias("max_ticket_value"),
    )


def stream_fraud_alerts(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    """One alert per arriving valid transaction that fires a risk signal."""
    risk = dimensions.build_dim_risk_signal(spark, now_load_time())
    state = _gated_stream(spark, source_dir, state_dir, lambda s: [streams.alert_sink(os.path.join(s, "alerts"), risk)])
    return streams.read_written(spark, os.path.join(state, "alerts"), streams.ALERTS)


def stream_hourly_signal_counts(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    """Per event hour: valid transactions, each signal fired, and frauds."""
    state = _gated_stream(
        spark, source_dir, state_dir, lambda s: [streams.parts_sink(os.path.join(s, "hourly_parts"), streams.hourly_signal_parts)]
    )
    columns = ["transactions", "ledger_gap", "emptied", "off_hours", "high_value", "frauds"]
    parts = streams.read_written(spark, os.path.join(state, "hourly_parts"), streams.HOURLY_PARTS)
    rolled = streams.sum_parts(parts, ["step"], columns)
    return rolled.select("step", *[F.col(c).cast("long").alias(c) for c in columns])


def audit_star_quality(spark: SparkSession, source_dir: str, report_dir: str | None = None) -> DataFrame:
    """Build and write the star, run every declared rule over the written tables,
    and write the violation report as a table."""
    star_dir, tables = _built_star(spark, source_dir)
    report_path = report_dir or os.path.join(star_dir, "quality_report")
    quality.audit_star_quality(tables).write.mode("overwrite").parquet(report_path)
    return spark.read.parquet(report_path)

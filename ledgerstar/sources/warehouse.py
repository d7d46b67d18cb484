"""Moving star tables in and out of Parquet, and loading them into catalog tables.

* ``conform_by_name``: map a delivered file's columns to a declared schema by name,
  ignoring case and order, dropping extra columns and filling declared defaults.
* ``export_tables``: one ZSTD Parquet folder per table plus a manifest of rows and
  written bytes (read from the files' metadata, not from the rows).
* ``load_tables``: create the database and declared tables, conform, gate and
  overwrite each table (dimensions before facts), then reconcile with the manifest.
* ``load_deliveries``: load overlapping deliveries together, every primary key once.
* ``clustered_write``: range-partition the fact so that files share no hour; only an
  hour with more rows than a file holds is spread over neighbouring files.
* ``export_by_day``: range-partition on ``(date_key, transaction_key)`` so each file
  covers a narrow date range.
* ``stage_deliveries``: append deliveries in arrival-time batches with a recorded
  high-water mark; each batch overwrites only its own partition, so rerunning a
  stopped batch never loads a row twice.

Every write either overwrites a folder the job owns or a partition of it, so a job
that is stopped and rerun ends with the same tables.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerstar.functions.calendar import date_of_day_key, day_key_of_date_key, ntz_literal
from ledgerstar.operators.quality import quality_gate
from ledgerstar.schemas import LOAD_TIME, STAR_TABLES, Column, TableSpec
from ledgerstar.session import stored, work_dir

MANIFEST = "_manifest"
#: An hour of the fact with more rows is spread over several files.
ROWS_PER_FILE = 20_000_000


# ---------------------------------------------------------------------- conform


def spec_from_schema(name: str, schema: T.StructType) -> TableSpec:
    """A table specification with the given columns, all optional, no defaults."""
    return TableSpec(name, tuple(Column(f.name, f.dataType, required=False) for f in schema.fields), key=())


def default_value(column: Column, load_ts: str):
    if column.default == LOAD_TIME:
        return F.lit(load_ts).cast("timestamp_ntz")
    return F.lit(column.default).cast(column.dtype)


def conform_by_name(df: DataFrame, spec: TableSpec, load_ts: str | None = None) -> DataFrame:
    """The declared columns in declared order, matched to ``df`` by case-insensitive name.

    Extra columns are dropped.  An absent column takes its declared default, else
    NULL when optional; an absent required column without a default is an error, as
    are two input columns whose names differ only by case.  Present values are kept
    as they are, an explicit NULL included.
    """
    by_name: dict[str, str] = {}
    for name in df.columns:
        key = name.lower()
        if key in by_name:
            raise ValueError(f"columns {by_name[key]!r} and {name!r} differ only by case")
        by_name[key] = name
    selected = []
    for column in spec.columns:
        source = by_name.get(column.name.lower())
        if source is not None:
            selected.append(df[source].cast(column.dtype).alias(column.name))
        elif column.default is not None:
            if column.default == LOAD_TIME and load_ts is None:
                raise ValueError(f"{spec.name}.{column.name} needs a load time")
            selected.append(default_value(column, load_ts).alias(column.name))
        elif not column.required:
            selected.append(F.lit(None).cast(column.dtype).alias(column.name))
        else:
            raise ValueError(f"required column {spec.name}.{column.name} is absent and has no default")
    return df.select(*selected)


# ----------------------------------------------------------------------- writes


def _writer(df: DataFrame, compression: str = "zstd"):
    return df.write.mode("overwrite").option("compression", compression)


def cluster_by_date(fact: DataFrame, partitions: int | None = None) -> DataFrame:
    """Range partition and sort the fact on (date_key, transaction_key)."""
    keys = [F.col("date_key"), F.col("transaction_key")]
    ranged = fact.repartitionByRange(partitions, *keys) if partitions else fact.repartitionByRange(*keys)
    return ranged.sortWithinPartitions(*keys)


def write_table(df: DataFrame, path: str, spec: TableSpec | None = None, max_records_per_file: int | None = None) -> None:
    if spec is not None and spec.cluster_by == "date_key":
        df = cluster_by_date(df)
    writer = _writer(df)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    writer.parquet(path)


def side_by_side(function: Callable, *arguments: Iterable) -> list:
    """``map`` for independent tables: their jobs are submitted together, so that the last
    tasks of one table leave no cores idle."""
    with ThreadPoolExecutor(max_workers=len(STAR_TABLES)) as pool:
        return list(pool.map(function, *arguments))


def file_metrics(spark: SparkSession, path: str) -> DataFrame:
    """Rows and bytes per data file of a written Parquet folder."""
    files = spark.read.parquet(path).select("_metadata.file_path", "_metadata.file_size")
    return files.groupBy("file_path").agg(F.count("*").alias("rows"), F.first("file_size").alias("bytes"))


def export_tables(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write each table to ``out_dir/<name>`` as ZSTD Parquet and return the manifest.

    The manifest (``table_name, rows, file_mb``) counts the rows of the source, so that
    an incomplete export shows up when it is loaded; it is also written to
    ``out_dir/_manifest`` for the loader to reconcile against.  Rows are written as they
    are stored, so that an export of clustered tables needs no shuffle.
    """

    def export(name: str, df: DataFrame) -> DataFrame:
        path = os.path.join(out_dir, name)
        write_table(df, path)
        return file_metrics(spark, path).agg(
            F.lit(df.count()).cast("long").alias("rows"),
            (F.coalesce(F.sum("bytes"), F.lit(0)) / F.lit(1_000_000.0)).alias("file_mb"),
        ).select(F.lit(name).alias("table_name"), "rows", "file_mb")

    manifest = reduce(DataFrame.unionByName, side_by_side(export, tables.keys(), tables.values()))
    _writer(manifest.coalesce(1)).parquet(os.path.join(out_dir, MANIFEST))
    return spark.read.parquet(os.path.join(out_dir, MANIFEST))


# ------------------------------------------------------------------------ loads


def create_declared_tables(spark: SparkSession, database: str, warehouse_dir: str, specs=STAR_TABLES) -> None:
    """Create the database and each declared table, empty, where absent."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")

    def create(name: str, spec: TableSpec) -> None:
        if not spark.catalog.tableExists(f"{database}.{name}"):
            empty = spark.createDataFrame([], spec.schema).limit(0)  # known to be empty, so no task reads it
            _writer(empty).option("path", os.path.join(warehouse_dir, name)).saveAsTable(f"{database}.{name}")

    side_by_side(create, specs.keys(), specs.values())


def load_tables(
    spark: SparkSession,
    export_dir: str,
    database: str,
    warehouse_dir: str,
    load_ts: str,
    specs=STAR_TABLES,
) -> DataFrame:
    """Load every exported folder into its declared table and reconcile the counts.

    Rows that break a row-level rule (not-null, range, domain) go to
    ``<table>_rejects`` with their reasons instead of the table.
    """
    create_declared_tables(spark, database, warehouse_dir, specs)
    manifest = spark.read.parquet(os.path.join(export_dir, MANIFEST))

    def load(name: str, spec: TableSpec) -> None:
        delivered = spark.read.parquet(os.path.join(export_dir, name))
        gated = quality_gate(conform_by_name(delivered, spec, load_ts), spec)
        accepted = gated.where(F.col("_rejections").isNull()).drop("_rejections")
        if spec.cluster_by == "date_key":
            accepted = cluster_by_date(accepted)
        _writer(accepted).option("path", os.path.join(warehouse_dir, name)).saveAsTable(f"{database}.{name}")
        rejected = gated.where(F.col("_rejections").isNotNull())
        # both counts come from file footers; if all rows were accepted, they needn't be judged again
        if spark.table(f"{database}.{name}").count() == delivered.count():
            rejected = rejected.limit(0)
        _writer(rejected).option("path", os.path.join(warehouse_dir, f"{name}_rejects")).saveAsTable(
            f"{database}.{name}_rejects"
        )

    side_by_side(load, specs.keys(), specs.values())
    counts = None
    for name in specs:
        one = spark.table(f"{database}.{name}").agg(F.count("*").alias("loaded_rows")).select(
            F.lit(name).alias("table_name"), "loaded_rows"
        )
        counts = one if counts is None else counts.unionByName(one)
    reconciled = counts.join(manifest.select("table_name", F.col("rows").alias("export_rows")), "table_name", "left")
    return reconciled.select(
        "table_name",
        "loaded_rows",
        "export_rows",
        (F.col("loaded_rows") - F.col("export_rows")).alias("difference"),
    )


def register_tables(spark: SparkSession, database: str, folder: str, names) -> None:
    """Make stored tables known to the catalog, each where it lies below ``folder``."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name in names:
        spark.sql(f"DROP TABLE IF EXISTS {database}.{name}")
        spark.catalog.createTable(f"{database}.{name}", path=os.path.join(folder, name), source="parquet")


def replace_table(spark: SparkSession, table: str, rows: DataFrame, spec: TableSpec | None = None) -> DataFrame:
    """Store ``rows`` in a new folder and let the table point to it; returns the table.

    The rows may come from the table itself: readers see the old files until all new ones
    are there, and the old ones stay.
    """
    path = work_dir(spark, table)
    write_table(rows, path, spec)
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
        spark.catalog.refreshTable(table)
    else:
        spark.catalog.createTable(table, path=path, source="parquet")
    return spark.table(table)


def load_deliveries(
    spark: SparkSession,
    deliveries: dict[str, list[str]],
    database: str,
    warehouse_dir: str,
    load_ts: str,
    specs=STAR_TABLES,
) -> DataFrame:
    """Load several deliveries of the star tables together, every primary key once.

    ``deliveries`` lists each table's Parquet folders; their rows may overlap.  Rows that
    break a row rule never enter the table, so they can't displace a valid row of the same
    key.  Of the valid rows of a key one is loaded: the one loaded last at the source, and
    of several such rows always the same, in whatever order the folders come.  All other
    rows go to ``<table>_quarantine`` with their reasons (``DUPLICATE`` or the broken
    rules).  Both tables are replaced, so a rerun ends with the same ones.

    Returns per table the delivered, loaded, duplicate and invalid rows.
    """
    create_declared_tables(spark, database, warehouse_dir, specs)

    def load(name: str, spec: TableSpec) -> DataFrame:
        parts = [conform_by_name(spark.read.parquet(folder), spec, load_ts) for folder in deliveries.get(name, [])]
        rows = reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], spec.schema)
        gated = quality_gate(rows, spec)
        valid = F.col("_rejections").isNull()
        columns = [c.name for c in spec.columns]
        content = F.xxhash64(*[c for c in columns if c != "dw_load_ts"])
        # invalid rows are ranked apart; keys repeat as often as deliveries overlap
        rank = F.row_number().over(Window.partitionBy(*spec.key, valid).orderBy(F.desc("dw_load_ts"), content))
        reasons = F.when(valid & (rank > 1), F.lit("DUPLICATE")).otherwise(F.col("_rejections"))
        judged = stored(gated.select(*columns, reasons.alias("reasons")), f"judged_{name}")
        loaded, rejected = judged.where("reasons IS NULL").drop("reasons"), judged.where("reasons IS NOT NULL")
        if spec.cluster_by == "date_key":
            loaded = cluster_by_date(loaded)
        for table, df in ((name, loaded), (f"{name}_quarantine", rejected)):
            _writer(df).option("path", os.path.join(warehouse_dir, table)).saveAsTable(f"{database}.{table}")
        return judged.agg(
            F.count("*").alias("delivered_rows"),
            F.count_if(F.col("reasons").isNull()).alias("loaded_rows"),
            F.count_if(F.col("reasons") == "DUPLICATE").alias("duplicate_rows"),
            F.count_if(F.col("reasons") != "DUPLICATE").alias("invalid_rows"),
        ).select(F.lit(name).alias("table_name"), "*")

    return reduce(DataFrame.unionByName, side_by_side(load, specs.keys(), specs.values()))


# --------------------------------------------------------------- fact layouts


def clustered_write(fact: DataFrame, path: str, partitions: int | None = None, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Write the fact ordered by date and report each file's rows and date range.

    An hour lies in one file, unless it has more than ``rows_per_file`` rows.  ``fact``
    is read twice: once to count the hours, once to write them.
    """
    hours = fact.groupBy("date_key").agg(F.ceil(F.count("*") / F.lit(rows_per_file)).cast("int").alias("_files"))
    # one row per hour of the calendar at most
    busy = {r["date_key"]: r["_files"] for r in hours.where("_files > 1").collect()}
    part = F.lit(0)
    if busy:
        files = F.create_map(*[F.lit(x) for pair in busy.items() for x in pair])
        part = F.coalesce(F.pmod(F.xxhash64("transaction_key"), F.try_element_at(files, F.col("date_key"))), F.lit(0))
    placed = fact.withColumn("_part", part.cast("int"))
    keys = ["date_key", "_part"]
    ranged = placed.repartitionByRange(partitions, *keys) if partitions else placed.repartitionByRange(*keys)
    _writer(ranged.sortWithinPartitions(*keys, "transaction_key").drop("_part")).parquet(path)
    files = fact.sparkSession.read.parquet(path).select("date_key", F.col("_metadata.file_name").alias("file_name"))
    return files.groupBy("file_name").agg(
        F.count("*").alias("rows"),
        F.min("date_key").alias("min_date_key"),
        F.max("date_key").alias("max_date_key"),
    )


def export_by_day(fact: DataFrame, out_dir: str, partitions: int | None = None) -> DataFrame:
    """One ZSTD folder per calendar date; only the dates written are replaced."""
    dated = fact.withColumn("calendar_date", date_of_day_key(day_key_of_date_key("date_key")))
    (
        _writer(cluster_by_date(dated, partitions))
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("calendar_date")
        .parquet(out_dir)
    )
    written = dated.select("calendar_date").distinct()
    files = fact.sparkSession.read.parquet(out_dir).select("calendar_date", F.col("_metadata.file_path").alias("_file"))
    # the written dates are bounded by the calendar (one per day)
    mine = files.join(F.broadcast(written), "calendar_date", "left_semi")
    per_file = mine.groupBy("calendar_date", "_file").agg(F.count("*").alias("_rows"))
    return per_file.groupBy("calendar_date").agg(
        F.sum("_rows").cast("long").alias("rows"), F.count("*").cast("long").alias("files")
    )


# --------------------------------------------------------------------- staging


def folder_exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet folder exists, on whatever file system the path names."""
    try:
        spark.read.format("parquet").load(path)
    except AnalysisException:
        return False
    return True


def arrival_batches(raw: DataFrame, cutoffs: list[datetime], mark: datetime | None) -> list[tuple[datetime, DataFrame]]:
    """The deliveries after ``mark``, in one batch for each cutoff up to which any arrived:
    the latest arrival and the rows.

    Several batches are first split into folders of their own in one pass, so that each
    later reads its own rows only, not the whole feed.
    """
    ahead = [c for c in sorted(set(cutoffs)) if mark is None or c > mark]
    if not ahead:
        return []
    spark, arrival = raw.sparkSession, F.col("ingested_at")
    pending = raw.where(arrival <= ntz_literal(ahead[-1]))
    if mark is not None:
        pending = pending.where(arrival > ntz_literal(mark))
    if len(ahead) == 1:
        latest = pending.agg(F.max(arrival)).first()[0]
        return [] if latest is None else [(latest, pending)]

    def number(first: int, last: int):
        """Place of the earliest cutoff not before the arrival, found by halving."""
        if first == last:
            return F.lit(first)
        middle = (first + last) // 2
        return F.when(arrival <= ntz_literal(ahead[middle]), number(first, middle)).otherwise(number(middle + 1, last))

    path = work_dir(spark, "arrivals")
    split = pending.select("*", number(0, len(ahead) - 1).alias("_batch"))
    split.write.partitionBy("_batch").parquet(path)
    arrived = spark.read.schema(split.schema).parquet(path).groupBy("_batch").agg(F.max(arrival)).orderBy("_batch")
    # one row per cutoff at most
    return [(latest, spark.read.schema(raw.schema).parquet(f"{path}/_batch={n}")) for n, latest in arrived.collect()]


def stage_deliveries(spark: SparkSession, raw: DataFrame, staging_dir: str, cutoffs: list[datetime]) -> DataFrame:
    """Append the deliveries that arrived after the high-water mark, cutoff by cutoff.

    The mark is the latest arrival staged so far, never a cutoff that still lies ahead,
    so what arrives between two runs is loaded by the second.  Batches are numbered on
    from the last recorded one.  A batch writes only its own ``load_batch`` partition and
    is recorded last: one that was stopped is written again, and not read until then.
    """
    data_path = os.path.join(staging_dir, "deliveries")
    marks_path = os.path.join(staging_dir, "_marks")
    staged = T.StructType(list(raw.schema.fields) + [T.StructField("load_batch", T.IntegerType())])
    marks = spark.read.parquet(marks_path).agg(F.max("load_batch"), F.max("mark")).first() if folder_exists(spark, marks_path) else (0, None)
    number, mark = marks
    for latest, batch in arrival_batches(raw, cutoffs, mark):
        number, mark = number + 1, latest
        (
            batch.withColumn("load_batch", F.lit(number))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("load_batch")
            .parquet(data_path)
        )
        record = spark.createDataFrame([(number, mark)], "load_batch int, mark timestamp_ntz")
        record.write.mode("append").parquet(marks_path)
    if not number:
        return spark.createDataFrame([], raw.schema)
    return spark.read.schema(staged).parquet(data_path).where(F.col("load_batch") <= number).drop("load_batch")

"""Running totals without gathering a group in one task.

An ordered window puts each group (or, unpartitioned, everything) in one task.
Here the rows are range partitioned on (group, order column) instead: each
partition computes its own running sums, and the totals of the same group in the
partitions before it -- one row per (partition, group), so a table bounded by the
partition count plus the group count -- are added as an offset.  The partitioned
rows are checkpointed to the shared checkpoint folder first, so both passes see the
same partitions even if a task is retried.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerstar.session import checkpoint_dir


def running_totals(
    df: DataFrame,
    order: Column,
    order_name: str,
    sums: list[str],
    partitions: int | None = None,
    group: list[str] | None = None,
) -> DataFrame:
    """Add ``<c>_running`` (sum over the rows of the same group up to and including
    this one in ``order``; order values must be unique within a group) and
    ``<c>_total`` (the group's sum) for each column in ``sums``."""
    group = list(group or [])
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *[F.col(g) for g in group], order)
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    totals = ranged.groupBy("_part", *group).agg(*[F.sum(c).alias(f"_t_{c}") for c in sums])
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group)
    offsets = totals.select(
        "_part",
        *group,
        *[F.coalesce(F.sum(f"_t_{c}").over(earlier), F.lit(0)).alias(f"_o_{c}") for c in sums],
        *[F.sum(f"_t_{c}").over(whole).alias(f"{c}_total") for c in sums],
    )
    within = Window.partitionBy("_part", *group).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # one offset row per (partition, group): bounded by partitions plus groups
    joined = ranged.join(F.broadcast(offsets), ["_part", *group])
    return joined.select(
        *df.columns,
        *[(F.sum(c).over(within) + F.col(f"_o_{c}")).alias(f"{c}_running") for c in sums],
        *[f"{c}_total" for c in sums],
    )

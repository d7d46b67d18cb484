"""A uniform shuffle into shards of exact size, with one exchange of the texts.

Each input partition learns beforehand how many of its rows go to each shard: the
counts are drawn from the hypergeometric distribution that a uniform permutation of all
rows would give.  Rows are permuted within their partition, dealt out by those counts,
exchanged, and permuted again within their shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerstar.session import work_dir

#: Most input partitions; more are merged, so that the matrix of counts stays below
#: this many rows of one number per shard.
MOST_PARTITIONS = 20_000
#: The low 33 bits of ``monotonically_increasing_id`` count the rows of a partition.
ROW_BITS = 33


def communication_matrix(rows: list[int], shards: int, seed: int) -> np.ndarray:
    """How many rows each partition sends to each shard (partitions x shards).

    Shard sizes differ by one at most; the first shards are the larger ones.
    """
    total = sum(rows)
    open_places = np.array([total // shards + (s < total % shards) for s in range(shards)], np.int64)
    draw = np.random.default_rng(seed)
    matrix = np.zeros((len(rows), shards), np.int64)
    for p, count in enumerate(rows):
        left, places = count, int(open_places.sum())
        for s in range(shards):
            places -= int(open_places[s])
            matrix[p, s] = _hypergeometric(draw, int(open_places[s]), places, left)
            left -= int(matrix[p, s])
        open_places -= matrix[p]
    return matrix


def _hypergeometric(draw: np.random.Generator, good: int, bad: int, sample: int) -> int:
    """How many of ``sample`` places drawn from ``good + bad`` are good ones: the exact
    distribution, inverted over all values that can come up (12 standard deviations)."""
    total = good + bad
    lowest, highest = max(0, sample - bad), min(good, sample)
    if lowest == highest:
        return lowest
    likeliest = (sample + 1) * (good + 1) // (total + 2)
    reach = 40 + int(12 * (sample * (good / total) * (bad / total)) ** 0.5)
    first = max(lowest, likeliest - reach)
    k = np.arange(first, min(highest, likeliest + reach), dtype=float)
    # each probability from the one before it
    steps = (good - k) * (sample - k) / ((k + 1) * (bad - sample + k + 1))
    below = np.cumsum(np.cumprod(np.concatenate([[1.0], steps])))
    return first + int(np.searchsorted(below, draw.random() * below[-1], side="right"))


@contextmanager
def _fixed_partitions(spark: SparkSession) -> Iterator[None]:
    """Files are split in the same way throughout, even if executors come and go."""
    setting = "spark.sql.files.minPartitionNum"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, before or spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(setting)


def shuffled_shards(docs: DataFrame, shards: int = 40, seed: int = 1) -> DataFrame:
    """Write ``docs`` in uniformly shuffled order, one folder per shard, and read it back.

    Returns ``row`` (a struct of all columns of ``docs``), ``shard`` (from 0) and
    ``slot`` (the row's place in its shard, gapless from 0).  ``docs`` must come from
    files, a table or a checkpoint, whose partitions are the same each time they are
    read; a run in which they are not fails.  Equal seeds over equal files give equal
    shards.  Null values, empty texts and repeated rows are rows like any other; an
    empty table gives an empty one.  Columns of ``docs`` can't clash with ``shard`` and
    ``slot``, since they stay in their struct.
    """
    with _fixed_partitions(docs.sparkSession):
        return _shuffled(docs, shards, seed)


def _shuffled(docs: DataFrame, shards: int, seed: int) -> DataFrame:
    spark = docs.sparkSession
    if docs.rdd.getNumPartitions() > MOST_PARTITIONS:
        docs = docs.coalesce(MOST_PARTITIONS)
    sizes = docs.groupBy(F.spark_partition_id().alias("p")).count().orderBy("p").collect()  # one row per partition
    matrix = communication_matrix([r["count"] for r in sizes], shards, seed)
    ends = spark.createDataFrame(
        [(r["p"], row.cumsum().tolist()) for r, row in zip(sizes, matrix, strict=True)], "p int, ends array<long>"
    )
    here = F.monotonically_increasing_id()
    # permute locally: sort each partition by a hash of its rows' places
    local = (
        docs.select(F.struct("*").alias("row"), here.alias("place"))
        .select("row", "place", F.xxhash64("place", F.lit(seed)).alias("turn"))
        .sortWithinPartitions("turn", "place")
        .select("row", F.xxhash64("place", F.lit(seed + 1)).alias("turn"), here.alias("place"))
    )
    dealt = local.join(F.broadcast(ends), F.shiftright("place", ROW_BITS) == F.col("p")).select(
        "row",
        "turn",
        F.size(F.filter("ends", lambda end: end <= F.col("place").bitwiseAND(F.lit((1 << ROW_BITS) - 1)))).alias("shard"),
    )
    path = work_dir(spark, "shards")
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    (
        dealt.repartitionByRange(parts, "shard", "turn")
        .sortWithinPartitions("shard", "turn")
        .select("row", "shard", here.alias("place"))
        .write.partitionBy("shard")
        .parquet(path)
    )
    written = spark.read.schema(_stored_schema(docs)).parquet(path)
    # a part's rows of one shard are numbered without gaps; each part adds the rows of those before it
    pieces = written.groupBy("shard", F.shiftright("place", ROW_BITS).alias("part")).agg(
        F.min("place").alias("first"), F.count("*").alias("rows")
    )
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.withColumn("before", F.coalesce(F.sum("rows").over(before), F.lit(0)))
    found = {r["shard"]: r["n"] for r in pieces.groupBy("shard").agg(F.sum("rows").alias("n")).collect()}
    if any(found.get(s, 0) != n for s, n in enumerate(matrix.sum(axis=0).tolist() or [0] * shards)):
        raise RuntimeError("the partitions of docs changed between two reads; store docs first")
    return (
        written.withColumn("part", F.shiftright("place", ROW_BITS))
        .join(F.broadcast(pieces), ["shard", "part"])
        .select("row", "shard", (F.col("place") - F.col("first") + F.col("before")).alias("slot"))
    )


def _stored_schema(docs: DataFrame):
    from pyspark.sql.types import IntegerType, LongType, StructType

    return StructType().add("row", docs.schema).add("place", LongType()).add("shard", IntegerType())

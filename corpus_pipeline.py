"""A training corpus from raw documents, in five stages.

Each stage takes what the one before it kept, written as Parquet and read again, so
that a lost executor never sends the work back further than one stage.  All stages but
the last return the columns of ``documents``; the last adds ``shard`` and ``slot``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerstar.llm import benchmark_matches, compression_bands, simhash_anchors, source_mix, uniform_shuffle
from ledgerstar.session import stored

SHARDS = 40


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out texts that are too short, too repetitive or compress unlike prose."""
    return compression_bands.kept_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near copies."""
    return simhash_anchors.one_of_each_group(docs, shingle_words=3, max_bits=3)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that hold an item of the ``benchmark`` table."""
    return benchmark_matches.without_benchmark(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def source_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that the sources' words come near their targets."""
    return source_mix.mixed_copies(docs, weights=(1, 2, 3), most_repeats=3)


def shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Shuffle all documents uniformly into shards of equal row counts.  Columns of the
    documents that are called ``shard`` or ``slot`` give way to the new ones."""
    kept = [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    return uniform_shuffle.shuffled_shards(docs.select(*kept), SHARDS).select("row.*", "shard", "slot")


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("source_weights", source_weights),
    ("shards", shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs

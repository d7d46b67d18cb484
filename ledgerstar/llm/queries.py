"""The operators applied to whole stored tables.

Every function takes the session and a folder with ``documents``, ``pages``,
``benchmark``, ``labels`` and ``embeddings`` as Parquet, and returns one row per
document, page or vector, or per match.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstar.llm import (
    benchmark_matches,
    centroids,
    compression_bands,
    license_scan,
    ngram_trie,
    quality_score,
    sentence_spans,
    simhash_anchors,
    source_mix,
    token_files,
    uniform_shuffle,
    warc_archive,
)
from ledgerstar.session import work_dir

#: Token id that ends every document.
END_ID = 2


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def token_file_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents to token files; where each lies in them, and its checksum."""
    path = work_dir(spark, "token_files")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_tokens(_table(spark, folder, "documents"), tokenizer, path, END_ID)
    return token_files.token_digests(token_files.read_tokens(spark, path))


def documents_without_repeated_spans(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, without the passages that an earlier one has."""
    return sentence_spans.without_repeated_spans(_table(spark, folder, "documents"))


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The log10 probability of every document by a model of four fifths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    return ngram_trie.language_scores(_table(spark, folder, "documents"), held_out)


def documents_with_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that contain a benchmark item, with the item and its edit distance."""
    return benchmark_matches.benchmark_matches(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def compression_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Word and repetition counts, and whether the quality rules keep each document."""
    return compression_bands.compression_verdicts(_table(spark, folder, "documents"))


def uniform_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document after a uniform shuffle into 40 shards."""
    text = F.coalesce("row.text", F.lit(""))
    return uniform_shuffle.shuffled_shards(_table(spark, folder, "documents"), shards=40).select(
        "row.doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of all sources by weights 1, 2 and 3 takes."""
    return source_mix.mixed_documents(_table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, learnt from four fifths of the labelled ones."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scored = quality_score.quality_scores(_table(spark, folder, "documents"), _table(spark, folder, "labels"), held_out)
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document and the near-duplicate group it belongs to."""
    return simhash_anchors.simhash_groups(_table(spark, folder, "documents"), shingle_words=3, max_bits=3)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages; the length, digest and kind of each record as read back."""
    path = work_dir(spark, "archives")
    archives = warc_archive.write_archives(_table(spark, folder, "pages"), path)
    return warc_archive.read_archives(spark, archives, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every embedding vector after ten rounds of k-means with 8 centroids."""
    return centroids.clustered(_table(spark, folder, "embeddings")).drop("centroid")


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The licenses that every document names or quotes, and the share of its words that do."""
    phrases = list(license_scan.PHRASES)
    templates = [*license_scan.PHRASES.items(), *license_scan.TEMPLATES]
    found = license_scan.license_matches(_table(spark, folder, "documents"), templates)
    named = F.filter("matches", lambda m: m["label"].isin(phrases))

    def labels(matches: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")

    return found.select(
        "doc_id",
        "n_words",
        F.size(named).cast("long").alias("n_base"),
        F.array_min(named["first_word"]).alias("first_word"),
        F.array_max(named["first_word"]).alias("last_word"),
        labels(named).alias("base_labels"),
        labels(F.col("matches")).alias("labels"),
        F.coalesce(F.try_divide("covered", "n_words"), F.lit(0.0)).alias("score"),
    )

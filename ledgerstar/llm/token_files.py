"""Token files: documents as lists of token ids in Parquet.

Rows lie in ascending doc_id order over all files.  Token ids are dictionary encoded (a
file uses a small part of the vocabulary), the other columns delta encoded; small row
groups and pages, with their indexes, let a reader fetch the tokens of a few documents,
or only the counts, without reading the rest.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerstar.llm.texts import sliced

SCHEMA = "doc_id long, part int, before long, n_tokens int, tokens array<int>"
WRITE_OPTIONS = {
    "parquet.writer.version": "v2",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(64 << 10),
    "parquet.page.row.count.limit": "1000",
    "parquet.enable.dictionary": "false",
    "parquet.enable.dictionary#tokens.list.element": "true",
    "compression": "zstd",
}
#: ASCII white space, and the first bytes of all other white space in UTF-8.
_ASCII_SPACE = np.isin(np.arange(256), [*range(9, 14), *range(28, 33)])
_OTHER_SPACE = np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])
#: Encoded stretches that a task keeps at most.
MOST_KEPT = 600_000
#: Text that is cut into stretches at once, one document aside.
SLICE_BYTES = 8 << 20
#: Stretches that are encoded at once; the tokenizer needs many times the memory of its text.
LEARNED_AT_ONCE = 20_000


class Encoder:
    """Encodes texts, remembering the ids of stretches that come again."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.known: dict[str, bytes] = {}
        vocabulary = self.tokenizer.get_vocab()
        # a byte-level vocabulary writes each byte of a token as one character
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers."""
        stretches, firsts = _stretches(pa.array(texts, pa.string()))
        coded = stretches.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        new = [part for part in distinct if part not in self.known]
        if len(self.known) + len(new) > MOST_KEPT:
            self.known.clear()
            new = distinct
        for start in range(0, len(new), LEARNED_AT_ONCE):
            self._learn(new[start : start + LEARNED_AT_ONCE])
        found = list(map(self.known.__getitem__, distinct))
        ends = np.cumsum([0, *map(len, found)]) // 4
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), "<i4")))
        own = lists.take(coded.indices)
        plain, bounds = own.values.to_numpy().tobytes(), (4 * own.offsets.to_numpy()[firsts]).tolist()
        return [plain[start:stop] for start, stop in zip(bounds, bounds[1:])]

    def _learn(self, new: list[str]) -> None:
        """Encode stretches: in one text those that may stand after each other, as they
        would in a document, which is faster; the others one by one."""
        joined = [part for part in new if part[:1] in (" ", "\n") and not part[-1].isspace()]
        ids = np.array(self.tokenizer.encode_batch_fast(["".join(joined)], add_special_tokens=False)[0].ids, "<i4")
        ends = np.cumsum([len(part.encode()) for part in joined])
        stops = np.searchsorted(np.cumsum(self.token_bytes[ids]), ends) + 1
        plain, start = ids.tobytes(), 0
        for part, stop in zip(joined, (4 * stops).tolist(), strict=True):
            self.known[part] = plain[start:stop]
            start = stop
        single = [part for part in new if part not in self.known]
        for part, made in zip(single, self.tokenizer.encode_batch_fast(single, add_special_tokens=False), strict=True):
            self.known[part] = np.array(made.ids, "<i4").tobytes()


def _stretches(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """The texts cut into stretches that can be encoded on their own, and the number of
    stretches before each text and before the end.

    Cuts lie at single spaces and line breaks between words: the tokenizer never joins
    what stands before one with what follows it.
    """
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2] or pa.py_buffer(b"")
    own = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]
    space, other = _ASCII_SPACE[own], _OTHER_SPACE[own]
    first = np.zeros(len(own) + 1, bool)
    # a separator, and no character beside it that may be white space
    first[2:-2] = ((own[2:-1] == 32) | (own[2:-1] == 10)) & ~(space[1:-2] | other[:-3] | space[3:] | other[3:])
    first[3:-2] &= ~other[:-4]
    first[offsets - offsets[0]] = True
    starts = (np.flatnonzero(first) + offsets[0]).astype(np.int32)
    return pa.StringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), data), np.searchsorted(starts, offsets)


@lru_cache(maxsize=1)
def _encoder(definition: str) -> Encoder:
    return Encoder(definition)


def write_tokens(docs: DataFrame, tokenizer_file: str, path: str, end_id: int) -> None:
    """Encode every text of ``docs`` (null: empty), append ``end_id``, and write the ids
    to ``path``.

    ``tokenizer_file`` defines a byte-level tokenizer of the ``tokenizers`` library; it is
    read where this is called.  Documents with equal doc_id are ordered by a hash of their text; those
    without doc_id come first.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, before = _encoder(definition), TaskContext.get().partitionId(), 0
        end = np.array([end_id], "<i4").tobytes()
        for batch in sliced(batches, "text", SLICE_BYTES):
            ids = [own + end for own in encoder.encode([text or "" for text in batch.column(1).to_pylist()])]
            offsets = np.concatenate([[0], np.cumsum([len(x) // 4 for x in ids])])
            tokens = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4")))
            columns = [batch.column(0), np.full(len(ids), part, np.int32), before + offsets[:-1], np.diff(offsets).astype(np.int32), tokens]
            before += int(offsets[-1])
            yield pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], names=names)

    names = [field.split()[0] for field in SCHEMA.split(", ")]
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (
        docs.select("doc_id", "text", F.xxhash64("text").alias("turn"))
        .repartitionByRange(parts, F.col("doc_id").asc_nulls_first(), "turn")
        .sortWithinPartitions(F.col("doc_id").asc_nulls_first(), "turn")
        .select("doc_id", "text")
        .mapInArrow(run, SCHEMA)
        .write.options(**WRITE_OPTIONS)
        .parquet(path)
    )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, tokens`` from files of ``write_tokens``; ``start`` is the
    number of ids before the document.  Select or filter by any of the first three to
    leave tokens unread."""
    rows = spark.read.schema(SCHEMA).parquet(path)
    parts = rows.groupBy("part").agg(F.max(F.col("before") + F.col("n_tokens")).alias("ids"))  # one row per written part
    earlier = Window.partitionBy(F.lit(0)).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("part", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("offset"))
    start = (F.col("offset") + F.col("before")).alias("start")
    return rows.join(F.broadcast(offsets), "part").select("doc_id", start, F.col("n_tokens").cast("long"), "tokens")


def token_digests(tokens: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of the rows of ``read_tokens``; the crc32 is
    that of the ids as little-endian 32-bit integers."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(3)
            ids, ends = lists.values.to_numpy().astype("<u4", copy=False), lists.offsets.to_numpy()
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sums, pa.int64())], names=names)

    names = ["doc_id", "start", "n_tokens", "ids_crc32"]
    return tokens.select("doc_id", "start", "n_tokens", "tokens").mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")

"""Shared handling of text columns in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

#: Most bytes of text that a task turns into Python objects at once, one text aside.
SLICE_BYTES = 8 << 20


def sliced(batches: Iterable[pa.RecordBatch], column: str, most_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut so that ``column`` holds about ``most_bytes`` in each."""
    for batch in batches:
        rows, size = batch.num_rows, batch.column(batch.schema.get_field_index(column)).nbytes
        step = max(1, rows * most_bytes // max(size, 1))
        for start in range(0, rows, step):
            yield batch.slice(start, step)


def map_texts(
    docs: DataFrame,
    keys: list[str],
    function: Callable[[str], tuple],
    schema: str,
    column: str = "text",
) -> DataFrame:
    """One output row per document: the key columns, then the fields that
    ``function`` returns for its whole text (null counts as empty).

    ``schema`` declares the fields in their order, the keys included.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, column):
            made = [function(text or "") for text in batch.column(len(keys)).to_pylist()]
            fields = list(zip(*made, strict=True))
            arrays = [batch.column(i) for i in range(len(keys))]
            arrays += [pa.array(f, t) for f, t in zip(fields, types, strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, names=names)

    target = _arrow_schema(docs, schema)
    names = target.names
    types = target.types[len(keys) :]
    return docs.select(*keys, column).mapInArrow(run, schema)


def _arrow_schema(docs: DataFrame, schema: str) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    return to_arrow_schema(StructType.fromDDL(schema))


def words(text: str, lower: bool = False) -> list[bytes]:
    """The runs of characters between ASCII white space (tab to carriage return, space);
    ``lower`` turns A-Z into a-z and leaves all other characters."""
    own = text.encode()
    return (own.lower() if lower else own).split()

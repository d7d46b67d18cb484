"""Benchmark decontamination by pigeonhole edit matching.

An item that occurs in a text with at most k edits, cut into k + 1 pieces, leaves one
piece untouched.  Exact hits of any piece therefore find every occurrence; around each
hit Myers' bit-parallel algorithm computes the true edit distance to whole words, so that
"42" is not found in "1942".
"""

from __future__ import annotations

import json
import re
import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerstar.llm.storage import read_file, write_file
from ledgerstar.llm.texts import map_texts
from ledgerstar.session import stored, work_dir

#: Edits (characters inserted, deleted or replaced) accepted per character of an item.
ERROR_SHARE = 0.07
#: Items are searched for in blocks of at most this many characters, so that what a task
#: holds does not depend on the size of the benchmark.
BLOCK_CHARS = 4_000_000
_WORD = re.compile(r"\w+")


def normal(text: str) -> str:
    """Lower-case words joined by single spaces, without punctuation."""
    return " ".join(_WORD.findall(text.lower()))


def edit_distances(item: str, text: str, anchored: bool) -> Iterator[int]:
    """For every end in ``text``, the fewest edits between ``item`` and a part that ends
    there: a part that starts anywhere or, if ``anchored``, at the start of ``text``
    (Myers 1999, on integers of any length)."""
    size = len(item)
    full, top = (1 << size) - 1, 1 << (size - 1)
    places: dict[str, int] = defaultdict(int)
    for i, char in enumerate(item):
        places[char] |= 1 << i
    up, down, distance = full, 0, size
    for char in text:
        equal = places.get(char, 0)
        vertical = equal | down
        level = (((equal & up) + up) ^ up) | equal
        grows, falls = down | ~(level | up) & full, up & level
        distance += bool(grows & top) - bool(falls & top)
        grows, falls = (grows << 1 | anchored) & full, falls << 1 & full
        up, down = falls | ~(vertical | grows) & full, grows & vertical
        yield distance


def distance_within(item: str, text: str, start: int, end: int, most: int) -> int | None:
    """The fewest edits between ``item`` and whole words of ``text`` from ``start`` to
    ``end``, or None if they exceed ``most``."""
    best = most + 1
    for last, distance in enumerate(edit_distances(item, text[start:end], anchored=False), start + 1):
        if distance < best and text[last : last + 1] in ("", " "):
            # back from the end of a word, to see where words begin
            before = text[max(0, last - len(item) - most) : last]
            for size, whole in enumerate(edit_distances(item[::-1], before[::-1], anchored=True), 1):
                if whole < best and (size == last or text[last - size - 1] == " "):
                    best = whole
    return best if best <= most else None


class Matcher:
    """Finds a block of benchmark items in texts."""

    def __init__(self, items: list[tuple[int, str]], error_share: float):
        self.items = [(item_id, text, int(len(text) * error_share)) for item_id, text in items]
        self.pieces = ahocorasick.Automaton()
        found = defaultdict(list)
        for n, (_, text, most) in enumerate(self.items):
            cuts = [len(text) * i // (most + 1) for i in range(most + 2)]
            for start, end in zip(cuts, cuts[1:]):
                found[text[start:end]].append((n, end))
        for piece, where in found.items():
            self.pieces.add_word(piece, where)
        self.pieces.make_automaton()

    def matches(self, text: str) -> list[tuple[int, int]]:
        """``item_id, distance`` of each item that the text holds, by item_id."""
        text = normal(text)
        starts: dict[int, set[int]] = defaultdict(set)
        for last, where in self.pieces.iter(text):
            for n, end in where:
                starts[n].add(last + 1 - end)
        found: dict[int, int] = {}
        for n, places in starts.items():
            item_id, item, most = self.items[n]
            for start, end in _spans(sorted(places), len(item), most):
                distance = distance_within(item, text, max(0, start), end, most)
                if distance is not None:
                    found[item_id] = min(distance, found.get(item_id, most))
        return sorted(found.items())


def _spans(starts: list[int], size: int, most: int) -> list[tuple[int, int]]:
    """The stretches of text that can hold an item near the given starts, merged."""
    spans: list[list[int]] = []
    for start in starts:
        if spans and start - most <= spans[-1][1]:
            spans[-1][1] = start + size + most
        else:
            spans.append([start - most, start + size + most])
    return [tuple(span) for span in spans]


@lru_cache(maxsize=1)
def _matcher(folder: str, block: str, error_share: float) -> Matcher:
    return Matcher(json.loads(read_file(folder, block)), error_share)


def _blocks(benchmark: DataFrame) -> tuple[str, list[str]]:
    """A shared folder and the files in it that hold the normalised items in blocks.

    All texts of an item lie in one block.  How many blocks there are depends on the size of
    the benchmark alone, not on how Spark deals it out, since documents are read once for
    each.  The driver only sees the files' names.
    """
    items = benchmark.select("item_id", "text").where("item_id is not null and text is not null").distinct()
    folder = work_dir(benchmark.sparkSession, "benchmark")
    chars = items.agg(F.sum(F.char_length("text"))).first()[0] or 0
    count = -(-chars // BLOCK_CHARS) or 1

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, set[tuple[int, str]]] = defaultdict(set)
        for batch in batches:
            for block, item_id, text in zip(*map(pa.Array.to_pylist, batch.columns), strict=True):
                if own := normal(text):
                    found[block].add((item_id, own))
        for own_items in found.values():
            name = uuid.uuid4().hex
            write_file(folder, name, json.dumps(sorted(own_items)).encode())
            yield pa.RecordBatch.from_pydict({"block": [name]})

    numbered = items.select(F.pmod(F.xxhash64("item_id"), F.lit(count)).alias("number"), "item_id", "text")
    blocks = numbered.repartition(count, "number").mapInArrow(run, "block string")
    return folder, [row["block"] for row in stored(blocks, "benchmark_blocks").collect()]


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, error_share: float = ERROR_SHARE) -> DataFrame:
    """``doc_id, item_id, distance``: the benchmark items (``item_id, text``) found as
    whole words in documents with at most ``error_share`` edits per character of the item.

    Case, punctuation and white space don't count.  Items without id or words match
    nothing, nor do null and empty texts; repeated documents match as often as they come,
    a repeated item once, with its nearest text.  An empty table on either side gives no
    rows.  Other columns are not read, so their names can't clash.  ``docs`` is read once
    for each block of about ``BLOCK_CHARS`` of the benchmark.
    """
    found = None
    folder, blocks = _blocks(benchmark)
    for block in blocks:
        part = map_texts(
            docs,
            ["doc_id"],
            lambda text, block=block: ([{"item_id": i, "distance": d} for i, d in _matcher(folder, block, error_share).matches(text)],),
            "doc_id long, hits array<struct<item_id: long, distance: int>>",
        )
        found = part if found is None else found.unionAll(part)
    if found is None:
        return docs.sparkSession.createDataFrame([], "doc_id long, item_id long, distance int")
    return found.select("doc_id", F.inline("hits"))


def without_benchmark(docs: DataFrame, benchmark: DataFrame, error_share: float = ERROR_SHARE) -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark item, with all their columns."""
    folder, blocks = _blocks(benchmark)
    for i, block in enumerate(blocks):
        clean = F.udf(lambda text, block=block: not _matcher(folder, block, error_share).matches(text or ""), "boolean", useArrow=True)
        # tasks hold one block at a time
        docs = (stored(docs, "documents") if i else docs).where(clean("text"))
    return docs

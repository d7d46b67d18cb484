"""Language-model scores from an n-gram trie in memory-mapped Elias-Fano levels.

Level 1 holds the words in the order of their hashes; a word's place is its number.  An
entry of level k continues an entry of level k - 1, its context, by one word.  Entries
are sorted by context and word number; a monotone sequence of pointers, in Elias-Fano
form, tells where each context's words start, and among these the word is found by a
successor search.  Entries carry a discounted probability in 16 bits.

    p(word | context) = entry + left(context) * p(word | context without its first word)

An entry seen n times has probability (n - d) / c, where c counts its context and d is the
level's discount; a context with t entries leaves d * t / c.  A word alone has probability
``(count + 0.5) / (all + 0.5 * (words + 1))``.

A level is cut into segments of about ``SEGMENT_TOKENS`` n-grams, at places that the
counts of the level below give; a context with very many words lies in several.  Tasks
count the n-grams of their texts and send each segment one compact block, so n-grams are
shuffled once, and no task or driver holds more than a segment of a level it writes.
Tasks that look n-grams up map the segments, so the trie must fit the disk of a machine,
or the shared folder where that is a local path.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerstar.llm.elias_fano import decode_all, decode_pairs, encode_monotone, map_arrays, pack, packed, save_arrays
from ledgerstar.llm.texts import sliced
from ledgerstar.session import stored, work_dir

#: Longest n-grams.
ORDER = 3
#: Ends every text; no word holds a space.
END = pa.array([" "])
CODES_PER_DECADE = 4_096
#: Tokens whose n-grams form a segment.
SEGMENT_TOKENS = 2_000_000
#: Tokens whose n-grams a task counts, or looks up, at once.
BLOCK_TOKENS = 500_000
#: Bits of a word's number where it shares a key with its context's place in a block.
WORD_BITS = 36
WORD = (1 << WORD_BITS) - 1
SEGMENT_SCHEMA = (
    "part long, name string, layout string, first long, last long, entries long, tokens long,"
    " once long, twice long, cuts array<struct<entry: long, share: double>>"
)


_draw = np.random.default_rng(64)
#: A random number for each byte value, and an odd factor for its place in a word.
_BYTES = _draw.integers(0, 1 << 64, 256, np.uint64)
_FACTOR = np.uint64(_draw.integers(0, 1 << 63) * 2 + 1)


def hashes(own: pa.Array) -> np.ndarray:
    """A 64-bit hash of each of the words, none of them empty."""
    ends = np.frombuffer(own.buffers()[1], np.int32)[own.offset : own.offset + len(own) + 1]
    sizes = np.diff(ends)
    if not len(sizes):
        return np.zeros(0, np.int64)
    starts = ends[:-1] - ends[0]
    values = _BYTES[np.frombuffer(own.buffers()[2], np.uint8)[ends[0] : ends[-1]]]
    powers = np.multiply.accumulate(np.full(sizes.max(), _FACTOR))
    values *= powers[np.arange(len(values)) - np.repeat(starts, sizes)]
    mixed = np.add.reduceat(values, starts)
    mixed ^= mixed >> np.uint64(32)
    return (mixed * _FACTOR).view(np.int64)


def split(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts, A-Z lower-cased, and how many each text has; null has none."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    pieces = lists.flatten()
    real = pc.greater(pc.binary_length(pieces), 0)
    before = np.concatenate([[0], np.cumsum(real.to_numpy(zero_copy_only=False))])
    ends = lists.offsets.to_numpy()
    return pieces.filter(real), np.diff(before[ends - ends[0]])


def ordered(values: np.ndarray) -> np.ndarray:
    """Places of the values (0 or above) in ascending order; ties keep theirs.  Sorting value
    and place as one number, where both fit, is much faster than ``argsort``."""
    bits = len(values).bit_length()
    if int(values.max(initial=0)).bit_length() + bits > 63:
        return np.argsort(values, kind="stable")
    return np.sort(values << bits | np.arange(len(values))) & ((1 << bits) - 1)


def ranked(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different values (0 or above) in ascending order, and each value's place there."""
    order = ordered(values)
    rows = values[order]
    new = np.diff(rows, prepend=-1) != 0
    ranks = np.empty(len(values), np.int64)
    ranks[order] = np.cumsum(new) - 1
    return rows[new], ranks


@dataclass
class Segment:
    """A file of consecutive entries.

    ``first`` and ``last`` are its contexts (of words: hashes), ``start`` the number of its
    first entry; ``codes`` tells where the probabilities lie, in a file of their own.
    """

    name: str
    layout: str
    first: int
    last: int
    start: int
    codes: str = ""


@dataclass
class Level:
    """Segments in order, the (context, word) at which each but the first begins, the
    discount, and the places that cut the next level."""

    segments: list[Segment]
    bounds: np.ndarray
    cuts: np.ndarray
    discount: float = 0.0


@dataclass
class Trie:
    """Where the levels lie, how many tokens a segment is for, all tokens learnt from and
    the number of different words."""

    folder: str
    segment_tokens: int
    levels: list[Level] = field(default_factory=list)
    tokens: int = 0
    size: int = 0

    @property
    def number_bytes(self) -> int:
        """Bytes that hold a word's number plus one."""
        return self.size.bit_length() + 7 >> 3 or 1


@dataclass
class Grams:
    """Different n-grams of a block: ascending contexts, ascending keys (place of the
    context, word number), each token's key, and how often each key occurs."""

    contexts: np.ndarray
    keys: np.ndarray
    back: np.ndarray

    times: np.ndarray

    @classmethod
    def of(cls, entries: np.ndarray, context: np.ndarray, words: np.ndarray, word: np.ndarray) -> Grams:
        """``context`` and ``word`` are each token's places in the ascending ``entries`` and
        ``words``, small numbers that sort as one."""
        bits = len(words).bit_length()
        pairs, back = ranked(context << bits | word)
        own = pairs >> bits
        other = np.diff(own, prepend=-1) != 0
        keys = np.cumsum(other) - 1 << WORD_BITS | words[pairs & ((1 << bits) - 1)]
        return cls(entries[own[other]], keys, back, np.bincount(back, minlength=len(keys)))

    def cut(self, bounds: np.ndarray) -> np.ndarray:
        """Where in ``keys`` each (context, word) of ``bounds`` lies."""
        at = np.searchsorted(self.contexts, bounds[:, 0])
        met = self.contexts[np.minimum(at, len(self.contexts) - 1)] == bounds[:, 0]
        return np.searchsorted(self.keys, at << WORD_BITS | np.where(met, bounds[:, 1], 0))


class Reader:
    """Looks up words and n-grams in the levels; maps a segment when it first needs it."""

    def __init__(self, trie: Trie):
        self.trie = trie
        self.mapped: dict[str, dict[str, np.ndarray]] = {}

    def arrays(self, name: str, layout: str) -> dict[str, np.ndarray]:
        if name not in self.mapped:
            self.mapped[name] = map_arrays(self.trie.folder, name, layout)
        return self.mapped[name]

    def numbers(self, own: pa.Array) -> np.ndarray:
        """The number of each word, -1 for unknown ones."""
        coded = own.dictionary_encode()
        new = hashes(coded.dictionary)
        order = np.argsort(new)
        wanted, found = new[order], np.full(len(new), -1, np.int64)
        segments = self.trie.levels[0].segments
        cuts = [0, *np.searchsorted(wanted, [s.first for s in segments[1:]]), len(new)] if segments else []
        for segment, a, b in zip(segments, cuts, cuts[1:]):
            if a < b:
                known = self.arrays(segment.name, segment.layout)["hash"]
                at = np.minimum(np.searchsorted(known, wanted[a:b]), len(known) - 1)
                found[order[a:b]] = np.where(known[at] == wanted[a:b], segment.start + at, -1)
        return found[coded.indices.to_numpy()]

    def counts(self, level: int, numbers: np.ndarray) -> np.ndarray:
        """How often the entries with these ascending numbers occur."""
        found, segments = np.zeros(len(numbers), np.int64), self.trie.levels[level].segments
        cuts = [0, *np.searchsorted(numbers, [s.start for s in segments[1:]]), len(numbers)] if segments else []
        for segment, a, b in zip(segments, cuts, cuts[1:]):
            if a < b:
                arrays, own = self.arrays(segment.name, segment.layout), numbers[a:b] - segment.start
                before, after = decode_pairs(arrays, "sums", own)
                found[a:b] = after - before
        return found

    def entries(self, level: int, grams: Grams, chances: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Number of each n-gram (-1 if there is none); if asked for, also its probability and
        what each context leaves to shorter ones."""
        number, chance = np.full(len(grams.keys), -1, np.int64), np.zeros(len(grams.keys))
        followers, times = np.zeros(len(grams.contexts), np.int64), np.ones(len(grams.contexts), np.int64)
        own = self.trie.levels[level]
        cuts = [0, *grams.cut(own.bounds), len(grams.keys)] if own.segments else []
        for segment, a, b in zip(own.segments, cuts, cuts[1:]):
            near = slice(*np.searchsorted(grams.contexts, [segment.first, segment.last + 1]))
            if near.start == near.stop:
                continue
            arrays = self.arrays(segment.name, segment.layout)
            context = grams.contexts[near] - segment.first
            starts, ends = decode_pairs(arrays, "starts", context)
            if chances:
                codes = self.arrays(f"{segment.name}-codes", segment.codes)
                followers[near] += ends - starts
                times[near] = packed(codes["times"], context)
            key = grams.keys[a:b]
            place = (key >> WORD_BITS) - near.start
            inside = (place >= 0) & (place < len(context))
            if not inside.any():
                continue
            place, word = np.clip(place, 0, len(context) - 1), key & WORD
            low, end = starts[place], np.where(inside, ends[place], starts[place])
            _successors(arrays["word"], low, end, word)
            hit = low < end
            hit[hit] = packed(arrays["word"], low[hit]) == word[hit]
            number[a:b][hit] = segment.start + low[hit]
            if chances:
                chance[a:b][hit] = _CHANCES[codes["code"][low[hit]]]
        return number, chance, own.discount * followers / times


def _successors(data: np.ndarray, low: np.ndarray, end: np.ndarray, word: np.ndarray) -> None:
    """Move each ``low`` to the first place before ``end`` whose packed value isn't smaller
    than ``word``, or to ``end``."""
    open_ = np.flatnonzero(low < end)
    a, b, wanted = low[open_], end[open_], word[open_]
    while len(open_):
        middle = (a + b) >> 1
        smaller = packed(data, middle) < wanted
        a, b = np.where(smaller, middle + 1, a), np.where(smaller, b, middle)
        going = a < b
        low[open_] = a
        open_, a, b, wanted = open_[going], a[going], b[going], wanted[going]


_CHANCES = 10.0 ** (-np.arange(1 << 16) / CODES_PER_DECADE)


@lru_cache(maxsize=1)
def _mapped(folder: str, levels: int) -> list[Reader]:
    return []


def _reader(trie: Trie) -> Reader:
    """A reader for a task.  Segments in a local path are mapped anew by each task, so that
    no idle worker holds on to them; copies from another store are kept in the worker."""
    if isinstance(FileSystem.from_uri(trie.folder)[0], LocalFileSystem):
        return Reader(trie)
    kept = _mapped(trie.folder, len(trie.levels))
    if not kept:
        kept.append(Reader(trie))
    return kept[0]


def _saved(trie: Trie, part: int, first: int, last: int, n: np.ndarray, arrays: dict[str, np.ndarray]) -> dict:
    """Write a segment of entries that occur ``n`` times; the row that describes it.

    It proposes cuts of the next level: the entries (and the share of their words) at which
    another segment's tokens have gone by.
    """
    most = trie.segment_tokens
    name, sums = f"level{len(trie.levels) + 1}-{uuid.uuid4().hex}", np.cumsum([0, *n])
    layout = save_arrays(trie.folder, name, arrays | encode_monotone(sums, "sums"))
    passed = np.arange(-(-int(sums[-1]) // most)) * most
    at = np.searchsorted(sums, passed, side="right") - 1
    cuts = [{"entry": e, "share": s} for e, s in zip(at.tolist(), ((passed - sums[at]) / n[at]).tolist())]
    place = {"part": part, "name": name, "layout": layout, "first": first, "last": last, "cuts": cuts}
    return place | {"entries": len(n), "tokens": int(sums[-1]), "once": int((n == 1).sum()), "twice": int((n == 2).sum())}


def _add_level(trie: Trie, written: DataFrame, bounds: np.ndarray | None) -> list:
    """Put the segments just written into the trie as its next level."""
    found = sorted(stored(written, "trie_segments").collect(), key=lambda s: (s["part"], s["first"]))  # a row for each file
    starts = np.cumsum([0, *[s["entries"] for s in found]]).tolist()
    segments = [Segment(s["name"], s["layout"], s["first"], s["last"], start) for s, start in zip(found, starts)]
    cuts = [(start + c["entry"], c["share"]) for s, start in zip(found, starts) for c in s["cuts"]]
    size = trie.size or starts[-1]
    cuts = np.array([(entry, int(share * size)) for entry, share in cuts[1:]], np.int64).reshape(-1, 2)
    if bounds is None:
        bounds = np.zeros((0, 2), np.int64)
    else:
        # only parts that have entries are segments
        bounds = np.concatenate([np.zeros((1, 2), np.int64), bounds])[[s["part"] for s in found][1:]]
    trie.levels.append(Level(segments, bounds, cuts))
    return found


def _write_words(counts: DataFrame, trie: Trie) -> None:
    """Add the first level from ``key`` (hash) and ``n`` of every word."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, n in _blocks(([c.to_numpy() for c in batch.columns] for batch in batches), trie.segment_tokens):
            yield pa.RecordBatch.from_pylist([_saved(trie, 0, int(keys[0]), int(keys[-1]), n, {"hash": keys})], schema=target)

    target = _arrow(SEGMENT_SCHEMA)
    parts = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = counts.select("key", "n").repartitionByRange(parts, "key").sortWithinPartitions("key")
    found = _add_level(trie, ordered.mapInArrow(run, SEGMENT_SCHEMA), None)
    trie.tokens, trie.size = sum(s["tokens"] for s in found), sum(s["entries"] for s in found)


def _planes(values: np.ndarray) -> bytes:
    """Integers as their lowest bytes, then the next ones and so on, which compress well."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _from_planes(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view("<i8").ravel()


def _write_grams(texts: DataFrame, trie: Trie) -> None:
    """Add the next level, counted over all ``texts``."""
    level, bits = len(trie.levels), max(trie.size, 1).bit_length()
    bounds = trie.levels[-1].cuts
    # a segment's contexts are counted from its first one
    origins = np.concatenate([[0], bounds[:, 0]])

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for numbers, sizes in _blocks((own for _, *own in _flat(batches, trie)), BLOCK_TOKENS):
            *_, (_, grams, _) = _follow(*ranked(numbers), sizes, _reader(trie), level + 1, chances=False)
            if not len(grams.keys):
                continue
            cuts = [0, *grams.cut(bounds), len(grams.keys)]
            for part, (a, b) in enumerate(zip(cuts, cuts[1:])):
                if a < b:
                    keys = (grams.contexts[grams.keys[a:b] >> WORD_BITS] - origins[part]) << bits | grams.keys[a:b] & WORD
                    row = {"part": [part], "keys": [_planes(np.diff(keys, prepend=0))], "n": [_planes(grams.times[a:b])]}
                    yield pa.RecordBatch.from_pydict(row)

    def write(blocks: pa.Table) -> pa.Table:
        part = blocks["part"][0].as_py()
        keys = np.concatenate([np.cumsum(_from_planes(k.as_py())) for k in blocks["keys"]])
        times = np.concatenate([_from_planes(n.as_py()) for n in blocks["n"]])
        order = np.argsort(keys, kind="stable")
        keys, times = keys[order], times[order]
        new = np.flatnonzero(np.diff(keys, prepend=-1))
        keys, n = keys[new], np.add.reduceat(times, new)
        context, word = keys >> bits, keys & ((1 << bits) - 1)
        starts = np.searchsorted(context, np.arange(context[0], context[-1] + 2))
        arrays = encode_monotone(starts, "starts") | {"word": pack(word)}
        first, last = (int(origins[part] + context[i]) for i in (0, -1))
        return pa.Table.from_pylist([_saved(trie, part, first, last, n, arrays)], schema=target)

    target = _arrow(SEGMENT_SCHEMA)
    blocks = texts.select("numbers").mapInArrow(count, "part long, keys binary, n binary")
    found = _add_level(trie, blocks.groupBy("part").applyInArrow(write, SEGMENT_SCHEMA), bounds)
    once, twice = (sum(s[c] for s in found) for c in ("once", "twice"))
    trie.levels[-1].discount = once / (once + 2 * twice) if once and twice else 0.5
    _write_chances(texts, trie)


def _write_chances(texts: DataFrame, trie: Trie) -> None:
    """Write the probabilities of the last level's entries, now that its discount is known."""
    level = trie.levels[-1]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for i in (i for batch in batches for i in batch.column(0).to_pylist()):
            segment, reader = level.segments[i], Reader(trie)
            arrays = reader.arrays(segment.name, segment.layout)
            followers = np.diff(decode_all(arrays, "starts"))
            below = reader.counts(len(trie.levels) - 2, np.arange(segment.first, segment.last + 1))
            chance = (np.diff(decode_all(arrays, "sums")) - level.discount) / np.repeat(below, followers)
            # rounded down, so that a context never gives away more than it has
            code = np.clip(np.ceil(-np.log10(chance) * CODES_PER_DECADE), 0, (1 << 16) - 1).astype(np.uint16)
            layout = save_arrays(trie.folder, f"{segment.name}-codes", {"code": code, "times": pack(below)})
            yield pa.RecordBatch.from_pydict({"segment": [i], "layout": [layout]})

    many = len(level.segments)
    each = texts.sparkSession.range(0, many, 1, max(many, 1)).mapInArrow(run, "segment long, layout string")
    for row in stored(each, "trie_codes").collect():
        level.segments[row["segment"]].codes = row["layout"]


def _arrow(schema: str) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    return to_arrow_schema(StructType.fromDDL(schema))


def _blocks(parts: Iterable[list[np.ndarray]], most: int) -> Iterator[list[np.ndarray]]:
    """Joins arrays that belong together until the first has ``most`` elements."""
    held: list[list[np.ndarray]] = []
    for part in parts:
        held.append(part)
        if sum(len(x[0]) for x in held) >= most:
            yield [np.concatenate(x) for x in zip(*held)]
            held = []
    if held and any(len(x[0]) for x in held):
        yield [np.concatenate(x) for x in zip(*held)]


def _word_counts(docs: DataFrame) -> DataFrame:
    """``key`` (hash) and ``n`` of every word and of the ends of texts."""

    def counted(batch: pa.RecordBatch) -> list[np.ndarray]:
        coded = split(batch.column(0))[0].dictionary_encode()
        n = np.bincount(coded.indices.to_numpy(), minlength=len(coded.dictionary))
        return [np.append(hashes(coded.dictionary), hashes(END)), np.append(n, batch.num_rows)]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, n in _blocks(map(counted, sliced(batches, "text")), BLOCK_TOKENS):
            different, back = np.unique(keys, return_inverse=True)
            yield pa.RecordBatch.from_pydict({"key": different, "n": np.bincount(back, n).astype(np.int64)})

    return docs.select("text").mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def _numbered(docs: DataFrame, trie: Trie) -> DataFrame:
    """Every text as the numbers of its words and end, plus one, in as many bytes as the
    largest needs."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = _reader(trie)
        for batch in sliced(batches, "text"):
            own, sizes = split(batch.column(2))
            ends = np.cumsum(sizes + 1)
            numbers = np.empty(len(own) + len(sizes), np.int64)
            last = np.zeros(len(numbers), bool)
            last[ends - 1] = True
            numbers[~last], numbers[last] = reader.numbers(own), reader.numbers(END)
            data = np.ascontiguousarray((numbers + 1).view(np.uint8).reshape(-1, 8)[:, :width])
            places = np.append(0, ends * width).astype(np.int32)
            texts = pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(places), pa.py_buffer(data)])
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], texts], names=["doc_id", "held_out", "numbers"])

    width = trie.number_bytes
    return docs.select("doc_id", "held_out", "text").mapInArrow(run, "doc_id long, held_out boolean, numbers binary")


def _flat(batches: Iterable[pa.RecordBatch], trie: Trie) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Texts of up to ``BLOCK_TOKENS`` tokens, their numbers (``WORD`` for unknown words) in one
    array, and the length of each text."""
    width = trie.number_bytes
    for batch in sliced(batches, "numbers", width * BLOCK_TOKENS):
        texts = batch.column(batch.schema.get_field_index("numbers"))
        ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2], np.uint8)[ends[0] : ends[-1]].reshape(-1, width)
        numbers = np.zeros((len(data), 8), np.uint8)
        numbers[:, :width] = data
        yield batch, numbers.view(np.int64).ravel() - 1 & WORD, np.diff(ends) // width


def _follow(words: np.ndarray, word: np.ndarray, sizes: np.ndarray, reader: Reader, levels: int, chances: bool) -> Iterator[tuple]:
    """For each level from 2 to ``levels``: which tokens have a context in the level below,
    their n-grams, and what the trie has of these (nothing of a level to come).

    ``word`` is each token's place in the ascending ``words``; unknown words are ``WORD``.
    """
    starts = np.cumsum(sizes) - sizes
    # the entry of each token's n-gram, as its place in ``entries``
    entries, entry = words, np.where(words == WORD, -1, np.arange(len(words)))[word]
    for level in range(1, levels):
        context = np.concatenate([[-1], entry[:-1]])
        context[starts] = -1
        usable = context >= 0
        grams = Grams.of(entries, context[usable], words, word[usable])
        found = reader.entries(level, grams, chances) if level < len(reader.trie.levels) else None
        yield usable, grams, found
        if level + 1 < levels:
            entries, entry = found[0], np.full(len(word), -1, np.int64)
            entry[usable] = np.where(entries < 0, -1, np.arange(len(entries)))[grams.back]


SCORE_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
)


def language_scores(docs: DataFrame, held_out: Column, order: int = ORDER) -> DataFrame:
    """``SCORE_SCHEMA`` for every row of ``docs``: its tokens, how many of them occur in
    the texts learnt from, and its log10 probability by single words and by the trie.

    ``held_out`` is a boolean column of ``docs``; marked rows are scored but not learnt
    from, and null counts as unmarked.  A-Z count as a-z.  Null and empty texts consist of
    their end alone; repeated rows are learnt from and scored as often as they come.  An
    empty table gives no rows.  Other columns are not read, so their names can't clash.
    """
    marked = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "text")
    trie = Trie(work_dir(docs.sparkSession, "trie"), SEGMENT_TOKENS)
    _write_words(stored(_word_counts(marked.where("not held_out")), "word_counts"), trie)
    texts = stored(_numbered(marked, trie), "numbered_texts")
    for _ in range(1, order):
        _write_grams(texts.where("not held_out"), trie)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = _reader(trie)
        for batch, numbers, sizes in _flat(batches, trie):
            known, starts = numbers != WORD, np.cumsum(sizes) - sizes
            words, word = ranked(numbers)
            times = np.zeros(len(words))
            times[words != WORD] = reader.counts(0, words[words != WORD])
            alone = (times + 0.5) / (trie.tokens + 0.5 * (trie.size + 1))
            base, chance = np.add.reduceat(np.log10(alone)[word], starts), alone[word]
            for usable, grams, (_, entry, left) in _follow(words, word, sizes, reader, len(trie.levels), chances=True):
                chance[usable] = chance[usable] * left[grams.keys >> WORD_BITS][grams.back] + entry[grams.back]
            columns = [sizes, np.add.reduceat(known.astype(np.int64), starts), np.full(len(sizes), trie.tokens)]
            columns = [c.astype(np.int64) for c in columns] + [base, np.add.reduceat(np.log10(chance), starts)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *map(pa.array, columns)], names=names)

    names = [part.split()[0] for part in SCORE_SCHEMA.split(", ")]
    return texts.mapInArrow(run, SCORE_SCHEMA)

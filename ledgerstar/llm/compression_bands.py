"""Quality rules: how well a text compresses, over the whole and chunk by chunk.

Repetitive text compresses far better than prose of its length, random or encoded text
hardly at all.  Longer texts compress better, so the accepted band depends on length.
Letters of all alphabets count as one byte each, so that a text's verdict doesn't depend
on the alphabet it is written in.
"""

from __future__ import annotations

import re
from collections import Counter

import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerstar.llm.texts import map_texts, words

#: Accepted ratios of plain to compressed bytes (zstandard level 3): texts of fewer than
#: ``bytes`` take the first row that fits.  The lower limits lie between words of random
#: letters and digits (1.2 at 384 bytes, 1.3 at 1 kB, 1.4 from 4 kB on) and prose (from
#: 1.3, 1.6 and 2.0 on).
WHOLE_BANDS = (
    # bytes, lowest, highest
    (128, 1.0, 2.6),
    (256, 1.15, 2.6),
    (384, 1.25, 2.4),
    (512, 1.3, 2.4),
    (768, 1.4, 2.4),
    (1_024, 1.5, 2.4),
    (2_048, 1.55, 2.5),
    (4_096, 1.6, 2.5),
    (16_384, 1.7, 2.7),
    (65_536, 1.7, 3.0),
    (float("inf"), 1.7, 3.5),
)
#: The same for scripts with thousands of characters, in three bytes each: between random
#: Korean syllables (1.25 at 480 bytes, 1.45 at 1.8 kB, 1.55 from 8 kB on) and words made of
#: them (from 1.4, 1.8 and 2.3 on).
LARGE_BANDS = (
    (384, 1.0, 3.0),
    (768, 1.33, 3.0),
    (1_536, 1.45, 3.0),
    (4_096, 1.55, 3.2),
    (float("inf"), 1.65, 3.6),
)
#: Characters of such scripts: from the first CJK radicals to the last Korean syllable.
LARGE_SCRIPTS = re.compile("[\u2e80-\ud7a3]")
CHUNK_BYTES = 4_096
#: For full chunks; the rest after them is held to the band of a text of its length.
CHUNK_BAND = (1.7, 2.5)
#: A text is rejected once chunks with this share of its bytes lie outside the band.
CHUNK_SHARE = 0.25
SYMBOLS = "#*$%&|<>"

SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, ratio double, chunks_outside long"
)


def repeated_words(own: list[bytes]) -> int:
    """Words inside three-word windows that occur at least twice in the text."""
    windows = list(zip(own, own[1:], own[2:]))
    times = Counter(windows)
    if len(times) == len(windows):
        return 0
    covered = end = 0
    for start, window in enumerate(windows):
        if times[window] > 1:
            covered += start + 3 - max(start, end)
            end = start + 3
    return covered


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")]
    return len(lines) - len(set(lines))


def one_byte_letters(text: str) -> bytes:
    """ASCII characters as they are and all others as the bytes left over, the most
    frequent first; those that get none keep their UTF-8 form."""
    if text.isascii():
        return text.encode()
    times = Counter(text)
    free = (chr(i) for i in range(256) if i > 127 or chr(i) not in times)
    others = sorted((c for c in times if c > "\x7f"), key=lambda c: (-times[c], c))
    codes = dict(zip(map(ord, others), free))
    if len(codes) == len(others):
        return text.translate(codes).encode("latin-1")
    return text.translate(codes | {ord(c): c.encode().decode("latin-1") for c in others[len(codes) :]}).encode("latin-1")


def _inside(size: int, packed: int, bands: tuple) -> bool:
    low, high = next(band[1:] for band in bands if size < band[0])
    return low <= size / packed <= high


def judge(text: str) -> tuple:
    """The fields of ``SCHEMA`` after ``doc_id`` for one whole text."""
    own = words(text)
    count, repeated = len(own), repeated_words(own)
    large = not text.isascii() and 4 * len(LARGE_SCRIPTS.findall(text)) >= len(text)
    plain, bands = (text.encode(), LARGE_BANDS) if large else (one_byte_letters(text), WHOLE_BANDS)
    full = LARGE_BANDS if large else ((float("inf"), *CHUNK_BAND),)
    compressor = zstandard.ZstdCompressor(level=3)
    packed = len(compressor.compress(plain))
    starts = range(0, len(plain), CHUNK_BYTES) if len(plain) >= CHUNK_BYTES else ()
    chunks = [plain[start : start + CHUNK_BYTES] for start in starts]
    outside = [
        len(chunk)
        for chunk in chunks
        if not _inside(len(chunk), len(compressor.compress(chunk)), full if len(chunk) == CHUNK_BYTES else bands)
    ]
    base_failed = count < 50 or 100 * repeated > 50 * count
    inside = _inside(len(plain), packed, bands) and (not outside or sum(outside) < CHUNK_SHARE * len(plain))
    return (
        count,
        len(text) - sum(map(text.count, " \t\n\v\f\r")),
        sum(map(text.count, SYMBOLS)),
        repeated_lines(text),
        repeated,
        base_failed,
        inside and not base_failed,
        len(plain) / packed,
        len(outside),
    )


def compression_verdicts(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: word, symbol and repetition counts, the compression
    ratio and the verdict ``kept``.

    ``base_failed``: fewer than 50 words, or more than half of them in repeated
    three-word windows.  ``kept``: not so, and inside the bands of the text's length.
    Null and empty texts count no words and are not kept; repeated rows and rows without
    doc_id are judged like any other; an empty table gives no rows.  Other columns are not
    read, so their names can't clash.
    """
    return map_texts(docs, ["doc_id"], judge, SCHEMA)


def kept_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with all their columns."""
    verdict = F.udf(lambda text: judge(text or "")[6], "boolean", useArrow=True)
    return docs.where(verdict(docs["text"]))

"""Substring deduplication over sliding runs of sentences.

Every run of three consecutive sentences is hashed and the hashes are joined over the
whole corpus.  The first place of a run, by doc_id and position, stays; at every later
place its sentences are removed from the text.

Long sentences are cut into pieces that count as sentences.  Where they are cut depends
only on the words nearby, so that equal passages are cut alike wherever they begin: any
passage of 50 words holds a whole run, and at most 10 words at either end of it stay.
"""

from __future__ import annotations

import re

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerstar.llm.texts import map_texts
from ledgerstar.session import stored

RUN_SENTENCES = 3
#: Runs with fewer words say too little to count as repeated; they take in more sentences.
LEAST_WORDS = 8
#: Of so many consecutive words in a sentence, the one with the smallest hash ends a piece.
MOST_WORDS = 10
_SENTENCE = re.compile(r"[^.!?\n]*(?:[.!?\n]+\s*|$)")
_WORD = re.compile(r"\s*\S+\s*")


def sentences(text: str) -> list[str]:
    """The text cut after sentence ends and line breaks, and long sentences within; joined,
    the parts are the text."""
    found = []
    for part in _SENTENCE.findall(text):
        own = part.lower().split()
        if len(own) >= MOST_WORDS:
            spaced, start = _WORD.findall(part), 0
            for end in _piece_ends(own):
                found.append("".join(spaced[start:end]))
                start = end
            if start < len(spaced):
                found.append("".join(spaced[start:]))
        elif part:
            found.append(part)
    return found


def _piece_ends(own: list[str]) -> list[int]:
    """The ends of pieces: after the smallest word hash (the last of equal ones) of every
    ``MOST_WORDS`` consecutive words."""
    hashes = [xxhash.xxh32_intdigest(word) for word in own]
    ends, least = [], -1
    for end in range(MOST_WORDS, len(hashes) + 1):
        if least < end - MOST_WORDS:
            window = hashes[end - MOST_WORDS : end]
            window.reverse()
            least = end - 1 - window.index(min(window))
        elif hashes[end - 1] <= hashes[least]:
            least = end - 1
        else:
            continue
        ends.append(least + 1)
    return ends


def runs(sizes: list[int]) -> list[tuple[int, int]]:
    """First sentence and end of each run, from the sentences' numbers of words.

    A run of few words is extended to either side until it has enough, so that it is
    found at the start of a passage as well as at its end.
    """
    found, count = [], len(sizes)
    for start in range(count - RUN_SENTENCES + 1):
        end = start + RUN_SENTENCES
        held = sum(sizes[start:end])
        if held >= LEAST_WORDS:
            found.append((start, end))
            continue
        last, more = end, held
        while more < LEAST_WORDS and last < count:
            more += sizes[last]
            last += 1
        if more >= LEAST_WORDS:
            found.append((start, last))
        first = start
        while held < LEAST_WORDS and first:
            first -= 1
            held += sizes[first]
        if held >= LEAST_WORDS:
            found.append((first, end))
    return sorted(set(found))


def run_hashes(text: str) -> tuple[int, list[int]]:
    """A hash of the text, and one of each of its ``runs``.  Case and white space don't
    count."""
    parts = [part.lower().split() for part in sentences(text)]
    joined = [" ".join(part) for part in parts]
    return _signed(text), [_signed(" ".join(joined[start:end])) for start, end in runs([*map(len, parts)])]


def _signed(text: str) -> int:
    value = xxhash.xxh64_intdigest(text.encode(), 42)
    return value - (value >> 63 << 64)


def without_repeated_spans(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, n_sentences, n_removed, text``, the text
    without the sentences of any run that occurs earlier.

    Null and empty texts stay as they are.  Rows that repeat both doc_id and text are one
    document, whose places are the same; other rows with equal doc_id are ordered by a
    hash of their text.  Rows without doc_id come before all others.
    """
    hashed = stored(map_texts(docs, ["doc_id"], run_hashes, "doc_id long, mark long, runs array<long>"), "sentence_runs")
    # most runs occur once: counting them first needs no places
    several = hashed.select(F.explode("runs").alias("run")).groupBy("run").count().where("count > 1").select("run")
    places = hashed.select("doc_id", "mark", F.posexplode("runs").alias("at", "run")).select(
        "run", F.struct("doc_id", "mark", "at").alias("place")
    )
    places = stored(places.join(stored(several, "frequent_runs"), "run"), "run_places")
    repeated = places.groupBy("run").agg(F.min("place").alias("first"), F.max("place").alias("last")).where("first < last")
    later = places.join(stored(repeated.select("run", "first"), "repeated_runs"), "run").where("place > first")
    removed = later.groupBy("place.doc_id", "place.mark").agg(F.collect_set("place.at").alias("found"))
    removed = removed.select(F.col("doc_id").alias("id"), "mark", "found")
    texts = docs.select("doc_id", "text", F.xxhash64(F.coalesce("text", F.lit(""))).alias("own"))
    matched = texts.join(removed, texts["doc_id"].eqNullSafe(removed["id"]) & (texts["own"] == removed["mark"]), "left")

    def cut(text: str | None, found: list[int] | None) -> dict:
        parts, gone = sentences(text or ""), set()
        if found is not None:
            own = runs([len(part.split()) for part in parts])
            gone.update(*(range(*own[at]) for at in found))
        left = "".join(part for i, part in enumerate(parts) if i not in gone) if gone else text
        return {"n_sentences": len(parts), "n_removed": len(gone), "text": left}

    result = F.udf(cut, "n_sentences int, n_removed int, text string", useArrow=True)
    return matched.select("doc_id", result("text", "found").alias("made")).select("doc_id", "made.*")

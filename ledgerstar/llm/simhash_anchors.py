"""Near-duplicate documents by SimHash, linked through the codewords of a covering code.

Two 64-bit fingerprints that differ in at most ``max_bits`` bits differ in at most
``max_bits // 2`` bits in one of their halves.  In each half the codewords of the
perfect Hamming code of length 31 serve as anchors: every 31-bit word lies within one
bit of exactly one of them (covering radius 1).  A fingerprint is copied to all anchors
within ``1 + max_bits // 2`` bits of it, so two linked fingerprints always meet at the
anchor nearest to either, and only fingerprints at the same anchor are compared.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerstar.operators.components import components
from ledgerstar.llm.texts import map_texts, words
from ledgerstar.session import stored

#: Bits of a half that the code covers; the top bit of each half takes no part in it.
CODE_BITS = 31
#: Shingle hashes turned into bits at once.
HASH_BLOCK = 1 << 16


def fingerprint(text: str, shingle_words: int = 3) -> int:
    """SimHash of a text's word shingles, repeats included, as a signed 64-bit integer.

    A-Z count as a-z.  A text of fewer words is one shingle; one without words has 0.
    """
    own = words(text, lower=True)
    if not own:
        return 0
    joined = b" ".join(own)
    starts = [0]
    for word in own:
        starts.append(starts[-1] + len(word) + 1)
    width = min(shingle_words, len(own))
    hashed = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    count = len(own) - width + 1
    for block in range(0, count, HASH_BLOCK):
        last = min(count, block + HASH_BLOCK)
        hashes = [hashed(joined[a : b - 1], 42) for a, b in zip(starts[block:last], starts[block + width :])]
        octets = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<i8")[0])


def _syndrome(word: Column) -> Column:
    """Position (1 to 31) of the bit that leads to the nearest codeword, 0 at a codeword."""
    total = F.lit(0)
    for power in range(5):
        mask = sum(1 << bit for bit in range(CODE_BITS) if (bit + 1) >> power & 1)
        parity = F.bit_count(word.bitwiseAND(F.lit(mask))).bitwiseAND(F.lit(1))
        total = total + parity * F.lit(1 << power)
    return total


def _flips(distance: int) -> list[list[int]]:
    """For each syndrome, the bit patterns of at most ``distance`` bits that lead to a codeword."""
    found: list[list[int]] = [[] for _ in range(CODE_BITS + 1)]
    for weight in range(distance + 1):
        for bits in combinations(range(CODE_BITS), weight):
            syndrome = 0
            for bit in bits:
                syndrome ^= bit + 1
            found[syndrome].append(sum(1 << bit for bit in bits))
    return found


def _anchors(fp: Column, distance: int) -> Column:
    """All anchors of both halves within ``distance`` bits; bit 32 tells the halves apart."""
    table = "array(" + ",".join("array(" + ",".join(f"{p}L" for p in row) + ")" for row in _flips(distance)) + ")"

    def of_half(half: int) -> Column:
        word = F.shiftrightunsigned(fp, 32 * half).bitwiseAND(F.lit((1 << CODE_BITS) - 1))
        flips = F.element_at(F.expr(table), _syndrome(word) + 1)
        return F.transform(flips, lambda flip: word.bitwiseXOR(flip).bitwiseOR(F.lit(half << 32)))

    return F.concat(of_half(0), of_half(1))


def fingerprint_links(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Pairs ``a, b`` of ids from ``prints`` (``id``, ``fp``; one row per distinct
    fingerprint) whose fingerprints differ in at most ``max_bits`` bits, each pair once
    or twice.

    One side of the join stands only at its nearest anchors, the other at every anchor
    in reach.  Buckets of an anchor are joined, not gathered, so a crowded one is split.
    Neither side is broadcast: a small table of fingerprints has very many anchors.
    """
    near = prints.select(F.explode(_anchors(F.col("fp"), 1)).alias("anchor"), F.col("fp").alias("fp_a"), F.col("id").alias("a"))
    reach = prints.select(
        F.explode(_anchors(F.col("fp"), 1 + max_bits // 2)).alias("anchor"), F.col("fp").alias("fp_b"), F.col("id").alias("b")
    )
    close = (F.col("fp_a") < F.col("fp_b")) & (F.bit_count(F.col("fp_a").bitwiseXOR(F.col("fp_b"))) <= max_bits)
    return near.hint("merge").join(reach, "anchor").where(close).select("a", "b")


def simhash_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    ``fingerprint`` has 16 hexadecimal digits.  ``component_id`` is the smallest doc_id
    that can be reached over links of at most ``max_bits`` differing bits, the row's own
    included.  Equal fingerprints are one node, however many documents share them.
    Null and empty texts have fingerprint zero, which links like any other.  Repeated
    rows are returned as often as they come.  A row without doc_id gets the component of
    the documents with its very fingerprint, null if there is none.
    """
    rows = stored(map_texts(docs, ["doc_id"], lambda text: (fingerprint(text, shingle_words),), "doc_id long, fp long"), "fingerprints")
    nodes = stored(rows.groupBy("fp").agg(F.min("doc_id").alias("id")), "fingerprint_nodes")
    linked = components(fingerprint_links(nodes.where("id is not null"), max_bits))
    grouped = nodes.join(linked.hint("merge"), nodes["id"] == linked["node"], "left").select(
        "fp", F.coalesce("component", "id").alias("component_id")
    )
    return rows.join(grouped.hint("merge"), "fp").select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: that with the smallest
    doc_id, once if its row is repeated.  Rows without doc_id all stay."""
    kept = (
        simhash_groups(docs, shingle_words, max_bits)
        .where("doc_id = component_id")
        .select(F.col("doc_id").alias("kept_id"))
        .distinct()
    )
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("kept_id"))
    single = rows.join(kept.hint("merge"), "kept_id").dropDuplicates(["kept_id"])
    return single.select("row.*").unionAll(docs.where("doc_id is null"))

"""Scores equal those of a plain model in dictionaries; levels keep what they are given."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerstar.llm import ngram_trie
from ledgerstar.llm.elias_fano import decode_all, decode_monotone, decode_pairs, encode_monotone, pack, packed


def test_pointers_round_trip():
    draw = np.random.default_rng(2)
    for most in (1, 3, 1_000, 5_000_000):
        values = np.cumsum(draw.integers(0, most, 700))
        arrays = encode_monotone(values, "v")
        places = draw.integers(0, len(values), 2_000)
        assert (decode_monotone(arrays, "v", places) == values[places]).all()
        assert (decode_all(arrays, "v") == values).all()
        places = places[places < len(values) - 1]
        assert all((a == b).all() for a, b in zip(decode_pairs(arrays, "v", places), (values[places], values[places + 1]), strict=True))
    assert decode_monotone(encode_monotone(np.zeros(1, np.int64), "v"), "v", np.zeros(1, np.int64)).tolist() == [0]


@pytest.mark.parametrize("most", [1, 2, 3, 200, 70_000, 1 << 40, 1 << 62])
def test_packed_values_round_trip(most):
    draw = np.random.default_rng(3)
    for size in (1, 63, 64, 65, 1_000):
        values = draw.integers(0, most, size)
        assert (packed(pack(values), np.arange(size)) == values).all()


def test_values_are_ranked_whatever_their_size():
    for most in (5, 1 << 40, 1 << 62):
        values = np.random.default_rng(4).integers(0, most, 3_000)
        assert (ngram_trie.ordered(values) == np.argsort(values, kind="stable")).all()
        different, ranks = ngram_trie.ranked(values)
        assert (np.diff(different) > 0).all() and (different[ranks] == values).all()


def rows():
    """Sentences of few words made up here, with odd rows among them."""
    draw, made = random.Random(6), []
    for i in range(300):
        words, word = [], draw.randrange(30)
        for _ in range(draw.randint(1, 60)):
            word = (word * 7 + draw.randrange(3)) % 30
            words.append(f"W{word}" if draw.random() < 0.97 else f"rare{draw.randrange(10_000)}")
        made.append((i, " ".join(words)))
    return made + [(300, None), (301, ""), (302, "\n"), (303, "unseen Ünseen"), (None, "w1 w8"), made[2], (304, "w1 " * 20_000)]


def plain_scores(order):
    """Each text's score by interpolation over dictionaries of n-gram counts."""
    texts = [(i, [*"".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t or "").split(), " "]) for i, t in rows()]
    learnt = [own for i, own in texts if i is None or i % 4]
    words = Counter(word for own in learnt for word in own)
    total = sum(words.values())
    levels = [{(word,): n for word, n in words.items()}]
    chances = []
    for size in range(2, order + 1):
        grams = Counter(tuple(own[i : i + size]) for own in learnt for i in range(len(own) - size + 1))
        grams = {gram: n for gram, n in grams.items() if gram[:-1] in levels[-1]}
        once, twice = (sum(n == times for n in grams.values()) for times in (1, 2))
        discount = once / (once + 2 * twice) if once and twice else 0.5
        chances.append({gram: (n - discount) / levels[-1][gram[:-1]] for gram, n in grams.items()})
        levels.append(grams)
    left = [Counter() for _ in chances]
    for sums, level in zip(left, chances):
        for gram, chance in level.items():
            sums[gram[:-1]] += chance
    found = {}
    for doc_id, own in texts:
        base = score = 0.0
        for at, word in enumerate(own):
            chance = (words[word] + 0.5) / (total + 0.5 * (len(words) + 1))
            base += math.log10(chance)
            for size, (sums, level) in enumerate(zip(left, chances), 2):
                gram = tuple(own[at - size + 1 : at + 1]) if at >= size - 1 else ()
                if gram and gram[:-1] in levels[size - 2]:
                    chance = chance * (1 - sums[gram[:-1]]) + level.get(gram, 0)
            score += math.log10(chance)
        found[doc_id] = (len(own), sum(word in words for word in own), total, base, score)
    return found


@pytest.mark.parametrize(("order", "segment"), [(2, 4_000_000), (3, 50), (4, 1_000)])
def test_scores_equal_a_plain_model(spark, monkeypatch, order, segment):
    monkeypatch.setattr(ngram_trie, "SEGMENT_TOKENS", segment)
    docs = spark.createDataFrame(rows(), "doc_id long, text string").withColumn("held_out", F.lit("another"))
    found = ngram_trie.language_scores(docs, F.col("doc_id") % 4 == 0, order).collect()
    expected = plain_scores(order)
    assert len(found) == len(rows())
    for row in found:
        n_tokens, n_known, total, base, score = expected[row["doc_id"]]
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (n_tokens, n_known, total)
        assert row["base_score"] == pytest.approx(base, rel=1e-9)
        assert row["score"] == pytest.approx(score, rel=1e-3, abs=0.01 + 2e-4 * n_tokens)
    # ordinary held-out sentences are likelier with context than without
    held_out = [row for row in found if row["held_out"] and row["doc_id"] < 300]
    assert sum(r["score"] for r in held_out) > 0.9 * sum(r["base_score"] for r in held_out)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    found = ngram_trie.language_scores(docs, F.lit(True)).collect()
    assert [r["n_known"] for r in found] == [0, 0] and {r["train_tokens"] for r in found} == {0}
    assert ngram_trie.language_scores(docs.limit(0), F.lit(True)).count() == 0


def test_scores_look_back_two_words_and_keep_what_is_seen_once(spark):
    docs = spark.createDataFrame([(1, "a b c"), (2, "x b d"), (3, "a b c"), (4, "a b d")], "doc_id long, text string")
    found = {row["doc_id"]: row for row in ngram_trie.language_scores(docs, F.col("doc_id") > 2).collect()}
    assert found[3]["base_score"] == pytest.approx(found[4]["base_score"])
    assert found[3]["score"] > found[4]["score"] + 0.1


def test_a_context_with_one_usual_follower_leaves_something_for_others(spark):
    docs = spark.createDataFrame([(1, "a " * 20_000), (2, "a b"), (3, "a a a c")], "doc_id long, text string")
    found = ngram_trie.language_scores(docs, F.col("doc_id") > 1).collect()
    assert all(math.isfinite(row["score"]) and row["score"] < 0 for row in found)

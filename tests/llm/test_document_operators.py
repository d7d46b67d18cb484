"""The document operators against plain restatements, on small texts made up here."""

import math
import os
import random
import re
import string
import zlib
from collections import Counter
from fractions import Fraction

import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerstar.llm import benchmark_matches as bm
from ledgerstar.llm import (
    compression_bands,
    quality_score,
    sentence_spans,
    simhash_anchors,
    source_mix,
    token_files,
    uniform_shuffle,
)
from ledgerstar.session import work_dir

DOCS = "doc_id long, text string, lang string, source string, n_chars long, shard int, row string, part int"


def prose(seed, count, vocabulary=400):
    draw = random.Random(seed)
    made = []
    while len(made) < count:
        size = draw.randint(4, 11)
        made += [f"w{draw.randrange(vocabulary):x}" for _ in range(size)]
        made[-1] += "."
    return " ".join(made[:count])


def rows():
    """Nulls, an empty text, a very long one, exact and near copies, repeated rows."""
    long = prose(1, 30_000)
    near = prose(2, 300)
    texts = [None, "", " \t\n", long, near, near, near + " end.", "A b", "a B", "one", "x" * 20_000, "ü\x0b ä ö  b\n\nc"]
    texts += [prose(i, 120) for i in range(3, 40)]
    made = [(i, t, "en", f"s{i % 4}" if i % 5 else None, None if t is None else len(t), 7, "r", 1) for i, t in enumerate(texts)]
    return made + [made[4], made[4], (None, prose(99, 80), None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    path = work_dir(spark, "test_documents")
    spark.createDataFrame(rows(), DOCS).repartition(5, "doc_id").write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_tokens_round_trip(spark, docs, none):
    path = work_dir(spark, "test_tokens")
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_tokens(docs, file, path, 2)
    read = token_files.read_tokens(spark, path)
    found = {(r["start"]): r for r in read.collect()}
    plain, start = Tokenizer.from_file(file), 0
    for doc_id, text, *_ in sorted(rows(), key=lambda r: (-1 if r[0] is None else r[0])):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        assert (found[start]["doc_id"], found[start]["n_tokens"], list(found[start]["tokens"])) == (doc_id, len(ids), ids)
        start += len(ids)
    digest = by_id(token_files.token_digests(read))[7]
    ids = found[digest["start"]]["tokens"]
    assert digest["ids_crc32"] == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))
    token_files.write_tokens(none, file, path + "-none", 2)
    assert token_files.read_tokens(spark, path + "-none").count() == 0


@pytest.mark.parametrize("text", ["a  b\n\n c\t d ", "\x1c a b \u0085 c", "it's  we'll\n'tis", "  x", "x \n", "é à\r\n b", "1 2,3 % &\n&"])
def test_stretches_encode_as_the_whole(text):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(file, encoding="utf-8") as definition:
        encoder = token_files.Encoder(definition.read())
    texts = [text, "one two, three", "", text + " two", "<|endoftext|>" + text]
    for own, ids in zip(texts, encoder.encode(texts), strict=True):
        assert [int.from_bytes(ids[i : i + 4], "little") for i in range(0, len(ids), 4)] == encoder.tokenizer.encode(own).ids


def test_known_stretches_are_looked_up_once_for_many_copies():
    """Words that come again cost no Python work each."""

    class Counting(dict):
        looked_up = 0

        def __getitem__(self, key):
            self.looked_up += 1
            return super().__getitem__(key)

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as definition:
        encoder = token_files.Encoder(definition.read())
    encoder.known = Counting()
    texts = ["one" + " two three" * 500, "é\n x", "a", ""]
    assert [len(ids) // 4 for ids in encoder.encode(texts)] == [len(encoder.tokenizer.encode(text).ids) for text in texts]
    assert encoder.known.looked_up < 10


def test_repeated_spans_go_from_later_documents(spark, none):
    passage = "The first part says one thing. The second part says another one. The third part adds a last word."
    made = [(1, f"Own start here now. {passage} Own end."), (2, f"Something else first. {passage}\nAnd more."), (3, "Clean text. All new."), (2, "Same id.")]
    made += [(4, None), (5, ""), (6, f"{passage} {passage}"), (1, made[0][1])]
    result = sentence_spans.without_repeated_spans(spark.createDataFrame(made, "doc_id long, text string"))
    found = sorted((r["doc_id"], r["text"]) for r in result.where("text is not null").collect())
    assert found == sorted([
        (1, made[0][1]), (1, made[0][1]), (2, "Something else first. And more."), (2, "Same id."), (3, made[2][1]), (5, ""), (6, ""),
    ])
    assert result.where("doc_id = 4 and text is null and n_removed = 0").count() == 1
    assert sentence_spans.without_repeated_spans(none).count() == 0


def left_of_copies(spark, passage):
    """How many words of the passage stay in documents with other words around it."""
    made = [(i, " ".join(f"own{i}x{j}" for j in range(5 + 7 * i)) + f" {passage} " + f"after{i} " * (i + 1)) for i in range(6)]
    result = by_id(sentence_spans.without_repeated_spans(spark.createDataFrame(made, "doc_id long, text string")))
    assert result[0]["text"] == made[0][1]
    assert all(sum(w.startswith("own") for w in result[i]["text"].split()) == 5 + 7 * i for i in result)
    return [len(set(passage.split()) & set(result[i]["text"].split())) for i in range(1, 6)]


def test_passages_go_wherever_they_begin_in_a_sentence(spark):
    assert max(left_of_copies(spark, " ".join(f"w{i}" for i in range(50)))) <= 20
    assert max(left_of_copies(spark, " ".join(f"w{i}" for i in range(200)) + ". " + prose(4, 12, 10**6))) <= 20


def test_passages_of_short_lines_go(spark):
    assert max(left_of_copies(spark, "\n" + "".join(f"a{i} b{i}\n" for i in range(30)))) == 0


def test_sentences_join_to_the_text():
    for _, text, *_ in rows():
        assert "".join(sentence_spans.sentences(text or "")) == (text or "")


def edits(item, text, whole_words=False):
    """Smallest edit distance of item to any part of text, or any of whole words, by the
    full table."""
    above = [0]
    for i, b in enumerate(text):
        above.append(0 if not whole_words or b == " " else above[-1] + 1)
    for i, a in enumerate(item, 1):
        row = [i]
        for j, b in enumerate(text, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (a != b)))
        above = row
    return min(n for n, end in zip(above, [*text, " "], strict=True) if not whole_words or end == " ")


def test_bit_parallel_distance_equals_the_table():
    draw = random.Random(5)
    for _ in range(200):
        item = "".join(draw.choices("abc ", k=draw.randint(1, 90)))
        text = "".join(draw.choices("abc ", k=draw.randint(0, 60))) + item[draw.randint(0, 3) :].replace("ab", "b", 2) + "cab"
        assert min(bm.edit_distances(item, text, anchored=False)) == min(edits(item, text), len(item))
        item, text = bm.normal(item) or "a", bm.normal(text)
        best = edits(item, text, whole_words=True)
        assert bm.distance_within(item, text, 0, len(text), len(item)) == (best if best <= len(item) else None)
        assert bm.distance_within(item, text, 0, len(text), best - 1) is None


def test_benchmark_items_match_whole_words_once(spark):
    texts = ["In 1942 a parisian", "42 of them", "Paris!", "it was parisparis", "a paris", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("item_id", F.lit("own"))
    items = [(1, "42"), (2, "Paris"), (2, "paris"), (2, "PARIS")] + [(2, "Paris")] * 3
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert sorted(map(tuple, bm.benchmark_matches(docs, benchmark).collect())) == [(1, 1, 0), (2, 2, 0), (4, 2, 0)]
    assert sorted(r["doc_id"] for r in bm.without_benchmark(docs, benchmark).collect()) == [0, 3, 5]


def test_a_benchmark_in_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(bm, "BLOCK_CHARS", 100)
    texts = [prose(n, 30) for n in range(12)]
    benchmark = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    docs = spark.createDataFrame([(n, f"x {t} y" if n % 2 else prose(n + 50, 40)) for n, t in enumerate(texts)], "doc_id long, text string")
    assert sorted(map(tuple, bm.benchmark_matches(docs, benchmark).collect())) == [(n, n, 0) for n in range(1, 12, 2)]
    assert sorted(r["doc_id"] for r in bm.without_benchmark(docs, benchmark).collect()) == [0, 2, 4, 6, 8, 10]


def test_benchmark_items_are_found_with_edits(spark, docs, none):
    items = [(n, prose(1000 + n, 40)) for n in range(8)] + [(8, None), (None, "lost item"), (9, "..")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    draw, made = random.Random(3), []
    for n in range(40):
        item = list(items[n % 8][1])
        for _ in range(n // 4):
            item[draw.randrange(len(item))] = draw.choice(["", "q", "xy"])
        made.append((n, f"{prose(2000 + n, 50)}\n{''.join(item).upper()} {prose(3000 + n, 9)}"))
    result = {(r[0], r[1]): r[2] for r in bm.benchmark_matches(spark.createDataFrame(made, "doc_id long, text string"), benchmark).collect()}
    expected = {}
    for doc_id, text in made:
        for item_id, item in items[:8]:
            item = bm.normal(item)
            if (distance := edits(item, bm.normal(text), whole_words=True)) <= int(len(item) * bm.ERROR_SHARE):
                expected[doc_id, item_id] = distance
    assert result == expected and 10 < len(result) < 40
    assert bm.benchmark_matches(docs, benchmark).count() == bm.benchmark_matches(none, benchmark).count() == 0
    assert bm.benchmark_matches(docs, benchmark.where("item_id = 9")).count() == 0
    assert sorted(map(str, bm.without_benchmark(docs, benchmark).collect())) == sorted(map(str, docs.collect()))


def test_compression_verdicts(docs, none):
    found = by_id(compression_bands.compression_verdicts(docs))
    for doc_id, text, *_ in rows():
        text, row = text or "", found[doc_id]
        own = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(own[i : i + 3]) for i in range(len(own) - 2)]
        times, repeated = Counter(windows), set()
        for i, window in enumerate(windows):
            if times[window] > 1:
                repeated |= {i, i + 1, i + 2}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        expected = (len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert tuple(row)[1:6] == expected
        assert row["base_failed"] == (len(own) < 50 or len(repeated) * 2 > len(own))
    # made up: repeated, random and ordinary text
    assert not compression_bands.judge("tell me more about it. " * 60)[6]
    codes = random.Random(1).choices(range(33, 1_000), k=20_000)
    assert not compression_bands.judge("".join(map(chr, codes)).replace("a", " "))[6]
    assert compression_bands.judge(prose(7, 500, 40_000))[6]
    kept = compression_bands.kept_documents(docs)
    assert kept.columns == docs.columns
    assert kept.count() == compression_bands.compression_verdicts(docs).where("kept").count()
    assert compression_bands.compression_verdicts(none).count() == 0


def test_random_letters_and_digits_are_not_kept():
    # made up: words drawn from letters and digits, alone and within ordinary text
    draw = random.Random(4)
    codes = " ".join("".join(draw.choices(string.ascii_letters + string.digits, k=draw.randint(3, 12))) for _ in range(3_000))
    for size in (500, 1_000, 2_000, 4_000, 20_000):
        assert not compression_bands.judge(codes[:size])[6]
    ordinary = prose(7, 5_000, 40_000)
    assert compression_bands.judge(ordinary[:20_480])[6]
    assert not compression_bands.judge(ordinary[:10_240] + codes[:10_240])[6]
    assert not compression_bands.judge(ordinary[:4_096] + codes[:4_000])[6]


def test_verdicts_do_not_depend_on_the_alphabet():
    # made up: ordinary text in Latin letters, and the same in Cyrillic and Devanagari ones
    letters = string.ascii_lowercase + string.digits
    for seed in range(30):
        text = prose(seed, 60 * (seed + 1), 5_000)
        verdict = compression_bands.judge(text)
        for first in (0x430, 0x905):
            other = text.translate({ord(c): chr(first + i) for i, c in enumerate(letters)})
            assert compression_bands.judge(other)[5:7] == verdict[5:7]


def test_korean_words_are_kept_and_random_syllables_are_not():
    # made up: words of syllables, the first ones more frequent, against syllables alike
    draw = random.Random(1)
    syllable = lambda most: chr(0xAC00 + 4 * min(int(draw.expovariate(1 / most)), 2_349))
    known = ["".join(syllable(250) for _ in range(draw.randint(1, 4))) for _ in range(8_000)]
    for count in (60, 200, 1_000):
        text = " ".join(draw.choices(known, [1 / (i + 3) for i in range(8_000)], k=count))
        assert compression_bands.judge(text)[6]
        assert not compression_bands.judge("".join(c if c == " " else chr(0xAC00 + 4 * draw.randrange(2_350)) for c in text))[6]


def test_shards_are_exact_and_reruns_agree(docs, none):
    first = uniform_shuffle.shuffled_shards(docs, shards=7, seed=3).select("shard", "slot", "row.*", F.lit(1).alias("one")).collect()
    again = uniform_shuffle.shuffled_shards(docs, shards=7, seed=3).select("shard", "slot", "row.*", F.lit(1).alias("one")).collect()
    assert sorted(map(str, first)) == sorted(map(str, again))
    slots = {}
    for row in first:
        slots.setdefault(row[0], []).append(row[1])
    sizes = [len(s) for s in slots.values()]
    assert len(sizes) == 7 and max(sizes) - min(sizes) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert Counter(row["text"] for row in first) == Counter(r[1] for r in rows())
    assert uniform_shuffle.shuffled_shards(none, shards=7).count() == 0


@pytest.mark.parametrize(("good", "bad", "sample"), [(7, 5, 6), (3, 400, 90), (50_000_000, 1_950_000_000, 60), (10**12, 39 * 10**12, 5)])
def test_draws_invert_the_exact_probabilities(good, bad, sample):
    class Fixed:
        def random(self):
            return self.value

    chances = [Fraction(math.comb(good, k) * math.comb(bad, sample - k), math.comb(good + bad, sample)) for k in range(min(good, sample) + 1)]
    draw, below = Fixed(), Fraction(0)
    for k, chance in enumerate(chances):
        for part in (0.001, 0.5, 0.999):
            draw.value = float(below + chance * Fraction(part))
            if chance > 1e-9 and draw.value < 1 - 1e-9:
                assert uniform_shuffle._hypergeometric(draw, good, bad, sample) == k
        below += chance


def test_communication_matrix_is_hypergeometric():
    matrices = [uniform_shuffle.communication_matrix([30, 0, 50, 21], 4, seed) for seed in range(2_000)]
    assert all(m.sum(axis=1).tolist() == [30, 0, 50, 21] and m.sum(axis=0).tolist() == [26, 25, 25, 25] for m in matrices)
    cells = [m[2, 1] for m in matrices]
    mean = sum(cells) / len(cells)
    spread = sum((c - mean) ** 2 for c in cells) / len(cells)
    share = 25 / 101
    assert abs(mean - 50 * share) < 0.2
    assert abs(spread - 50 * share * (1 - share) * 51 / 100) < 0.6


def water_levels(sizes, weights, most):
    """Targets by resharing the excess again and again."""
    total, targets, capped = sum(sizes), [0.0] * len(sizes), set()
    while True:
        left = total - sum(most * sizes[i] for i in capped)
        open_weight = sum(w for i, w in enumerate(weights) if i not in capped)
        targets = [most * sizes[i] if i in capped else left * w / open_weight for i, w in enumerate(weights)]
        above = {i for i in range(len(sizes)) if i not in capped and targets[i] > most * sizes[i] * (1 + 1e-9)}
        if not above:
            return targets
        capped |= above


def test_mix_meets_its_targets(spark, docs, none):
    draw = random.Random(8)
    made = [(i, draw.choice(["é", "B", "a", "z", None, "tiny", "big", "big", "big", "big"]), prose(i, draw.randint(20, 400))) for i in range(600)]
    made = [(i, s, t if s != "tiny" else t[:60]) for i, s, t in made]
    mixed = source_mix.mixed_documents(spark.createDataFrame(made, "doc_id long, source string, text string"))
    found = by_id(mixed)
    names = ["B", "a", "big", "tiny", "z", "é", None]
    sizes = [sum(len(t.split()) for _, s, t in made if s == name) for name in names]
    targets = water_levels(sizes, [1, 2, 3, 1, 2, 3, 1], 3)
    for name, size, target in zip(names, sizes, targets, strict=True):
        own = [found[i] for i, s, _ in made if s == name]
        assert {r["source_size"] for r in own} == {size}
        assert own[0]["target"] == pytest.approx(target)
        assert sum(r["taken"] for r in own) == pytest.approx(target, rel=0.01, abs=12)
        assert all(r["taken"] <= 3 * r["size"] for r in own)
    again = source_mix.mixed_documents(spark.createDataFrame(made[::-1], "doc_id long, source string, text string"))
    assert sorted(map(tuple, mixed.collect())) == sorted(map(tuple, again.collect()))
    assert source_mix.mixed_documents(docs).count() == len(rows())
    assert source_mix.mixed_documents(none).count() == 0
    copies = source_mix.mixed_copies(docs)
    assert copies.columns == docs.columns and copies.where("text is null").count() == 0


def test_small_sources_of_a_large_mix_meet_their_targets(spark):
    large = [(i, "large", "a " * 200_000) for i in range(40)]
    small = [(100 + i, name, "b " * size) for i, (name, size) in enumerate([("p", 7), ("q", 50), ("q", 3), ("r", 1_501)])]
    mixed = source_mix.mixed_documents(spark.createDataFrame(large + small, "doc_id long, source string, text string"))
    found = by_id(mixed)
    assert [found[i]["taken"] for i in range(100, 104)] == [21, 150, 9, 4_503]
    assert sum(found[i]["taken"] for i in range(40)) == pytest.approx(found[0]["target"], rel=0.01)


def test_quality_scores_hold_out(spark, docs, none):
    # made up: half of the texts are lists of codes
    made = [(i, prose(i, 60 + i % 90) if i % 2 else " ".join(f"#{j % 7}|{i}" for j in range(60 + i % 50))) for i in range(800)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(800)] + [(3, None), (None, 1)], "doc_id long, quality int")
    texts = spark.createDataFrame([*made, (900, None), (901, ""), (None, "x")], "doc_id long, text string")
    held_out = F.col("doc_id") % 4 == 0
    found = quality_score.quality_scores(texts, labels, F.col("doc_id") % 3 == 0).collect()
    assert len(found) == 803 and all(0 <= r["score"] <= 1 for r in found)
    right = [(r["score"] >= 0.5) == bool(r["doc_id"] % 2) for r in found if r["held_out"] and r["doc_id"] < 800]
    assert sum(right) > 0.97 * len(right)
    assert quality_score.quality_scores(none, labels, held_out).count() == 0
    assert {r["score"] for r in quality_score.quality_scores(docs, labels.limit(0), held_out).collect()} == {0.5}


def test_isotonic_pools_neighbours():
    at, share = quality_score.isotonic([(0.0, 10, 1), (0.1, 10, 3), (0.2, 10, 2), (0.3, 20, 20)])
    assert at == pytest.approx([0.0, 0.15, 0.3]) and share == pytest.approx([0.1, 0.25, 1.0])


def plain_fingerprint(text):
    own = ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in w) for w in re.findall(r"[^\x20\x09-\x0D]+", text)]
    shingles = [" ".join(own[i : i + 3]) for i in range(max(1, len(own) - 2))] if own else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_simhash_groups(docs, none):
    found = simhash_anchors.simhash_groups(docs).collect()
    assert len(found) == len(rows())
    prints = {r[0]: plain_fingerprint(r[1] or "") for r in rows()}
    group = {i: i for i in prints if i is not None}
    for _ in group:
        for a in group:
            for b in group:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    group[a] = group[b] = min(group[a], group[b])
    for row in found:
        assert row["fingerprint"] == f"{prints[row['doc_id']]:016x}"
        assert row["component_id"] == group.get(row["doc_id"])
    kept = simhash_anchors.one_of_each_group(docs)
    assert sorted(r["doc_id"] for r in kept.where("doc_id is not null").collect()) == sorted(set(group.values()))
    assert kept.where("doc_id is null").count() == 1
    assert simhash_anchors.simhash_groups(none).count() == 0


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_fingerprints_are_not_broadcast(spark):
    prints = spark.range(3).selectExpr("id", "id AS fp")
    assert "Broadcast" not in _plan(simhash_anchors.fingerprint_links(prints))
    docs = spark.createDataFrame([(1, "one text")], "doc_id long, text string")
    assert "Broadcast" not in _plan(simhash_anchors.simhash_groups(docs))


def test_kept_ids_are_not_broadcast(spark):
    docs = spark.createDataFrame([(1, "one text"), (2, "one text")], "doc_id long, text string")
    assert "Broadcast" not in _plan(simhash_anchors.one_of_each_group(docs))


def test_anchors_lose_no_link(spark):
    draw = random.Random(1)
    prints = {draw.getrandbits(64) for _ in range(40)}
    for value in list(prints):
        for bits in (1, 2, 3, 3, 4):
            for bit in draw.sample(range(64), bits):
                value ^= 1 << bit
            prints.add(value)
    prints = sorted(prints)
    signed = [(i, p - (p >> 63 << 64)) for i, p in enumerate(prints)]
    for most in (1, 3, 4):
        links = simhash_anchors.fingerprint_links(spark.createDataFrame(signed, "id long, fp long"), most)
        expected = {(i, j) for i, a in enumerate(prints) for j, b in enumerate(prints) if i < j and (a ^ b).bit_count() <= most}
        assert {tuple(sorted(r)) for r in links.collect()} == expected
    assert math.comb(64, 3) > len(expected) > 100


def test_benchmark_blocks_depend_on_its_size_only(spark, monkeypatch):
    rows = [(i, f"item number {i} of the benchmark") for i in range(40)]
    items = spark.createDataFrame(rows, "item_id long, text string").repartition(7)
    repartition = type(items).repartition
    # a cluster may deal the items out to more tasks than asked for
    monkeypatch.setattr(type(items), "repartition", lambda self, count, *by: repartition(self, max(count, 16), *by))
    assert len(bm._blocks(items)[1]) == 1
    monkeypatch.setattr(bm, "BLOCK_CHARS", 400)
    folder, blocks = bm._blocks(items)
    assert 1 < len(blocks) <= 4
    found = [tuple(item) for block in blocks for item in bm.json.loads(bm.read_file(folder, block))]
    assert sorted(found) == rows

"""The conversation trie against a plain one, on turns made up here."""

import hashlib
import random

import pytest

from ledgerstar.llm import prefix_trie

TURNS = "conv_id long, turn int, role string, text string, depth int, a string"


def conversations():
    """Openings shared by many, repeated turns, nulls, a very long text, very long
    conversations that part late, and numbers of both signs."""
    draw = random.Random(5)
    long = [("user", f"t{i % 7}") for i in range(2500)]
    made = {1: long, 2: long[:2100] + [("user", "other")] * 40, 3: long[:70], 4: long[:64], 5: long[:32], -6: long[:33]}
    for i in range(10, 400):
        made[i] = [("user", draw.choice("ab")) for _ in range(draw.randrange(1, 5))]
    made[400] = [(None, None), ("", ""), (None, "ü" * 30_000)]
    made[401] = [(None, None), ("", "")]
    return made


def plain(made):
    nodes, ends = {}, {}
    for conv, turns in made.items():
        turns = tuple((role or "", text or "") for role, text in turns)
        for depth in range(len(turns) + 1):
            nodes.setdefault(turns[:depth], []).append(conv)
        ends.setdefault(turns, []).append(conv)
    children, leaves, saved = dict.fromkeys(nodes, 0), dict.fromkeys(nodes, 0), {}
    for node in nodes:
        if node:
            children[node[:-1]] += 1
    for node in sorted(nodes, key=len, reverse=True):
        leaves[node] += not children[node]
        saved[node] = saved.get(node, 0) + (len(nodes[node]) - 1) * (len(node[-1][1]) if node else 0)
        if node:
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] = saved.get(node[:-1], 0) + saved[node]
    return {
        (
            min(members), len(node), min(nodes[node[:-1]]) if node else None, len(members), children[node], leaves[node],
            saved[node], hashlib.sha256(",".join(map(str, sorted(ends.get(node, [])))).encode()).hexdigest(),
        )
        for node, members in nodes.items()
    }


@pytest.mark.parametrize("height", [4, 32])
def test_trie_equals_a_plain_one(spark, monkeypatch, height):
    monkeypatch.setattr(prefix_trie, "HEIGHT", height)
    made = conversations()
    if height == 4:
        made = {c: turns[:90] for c, turns in made.items()}
    rows = [(c, i or None, role, text, 9, "x") for c, turns in made.items() for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    found = prefix_trie.conversation_trie(spark.createDataFrame(rows, TURNS).repartition(4)).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == plain(made)


def test_repeated_rows_are_turns_and_an_empty_table_has_no_nodes(spark):
    rows = [(1, 0, "user", "a", 0, "")] * 3 + [(2, 0, "user", "a", 0, ""), (None, 0, "user", "a", 0, "")]
    found = {tuple(r)[:7] for r in prefix_trie.conversation_trie(spark.createDataFrame(rows, TURNS)).collect()}
    assert found == {(1, 0, None, 2, 1, 1, 1), (1, 1, 1, 2, 1, 1, 1), (1, 2, 1, 1, 1, 1, 0), (1, 3, 1, 1, 0, 1, 0)}
    assert prefix_trie.conversation_trie(spark.createDataFrame([], TURNS)).count() == 0

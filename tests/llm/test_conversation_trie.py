"""The trie against a plain version over dictionaries, with hot and odd conversations, and the hash table below it."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np

from listingmesh.llm import conversation_trie
from listingmesh.llm.conversation_trie import prefix_trie
from listingmesh.llm.perfect_hash import SlotTable

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
NAMES = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def plain_trie(turns: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members = defaultdict(set)
    for conv_id, said in turns.items():
        for depth in range(len(said) + 1):
            members[tuple(said[:depth])].add(conv_id)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def sums(node) -> tuple[int, int]:
        below = [sums(child) for child in children[node]]
        words = len(node[-1][1].encode().split()) if node else 0
        return max(1, sum(n for n, _ in below)), sum(s for _, s in below) + (len(members[node]) - 1) * words

    rows = []
    for node, found in members.items():
        ends = ",".join(str(c) for c in sorted(found) if len(turns[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        rows.append((min(found), len(node), parent, len(found), len(children[node]), *sums(node), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=repr)


def rows_of(found) -> list[tuple]:
    return sorted((tuple(row[name] for name in NAMES) for row in found.collect()), key=repr)


def random_conversations(n: int) -> dict[int, list[tuple[str, str]]]:
    """Made up for the test: a third of them equal, many with the same start, some of many turns."""
    rng = random.Random(3)
    said = {}
    for k in range(n):
        turns = [(rng.choice(("user", "system")), " ".join("word" for _ in range(rng.randrange(4)))) for _ in range(rng.randrange(1, 7))]
        said[k * 3 - 200] = [("user", "hello there")] * 4 if k % 3 == 0 else turns
    said[10**12] = [("user", "on and on")] * 300
    return said


def test_trie_equals_plain_version(spark, monkeypatch):
    monkeypatch.setattr(conversation_trie, "ROWS_PER_SHARD", 300)
    monkeypatch.setattr(conversation_trie, "IDS_PER_CHUNK", 16)
    said = random_conversations(400)
    rows = [(c, k, *turn) for c, turns in said.items() for k, turn in enumerate(turns)]
    random.Random(1).shuffle(rows)
    silent = spark.createDataFrame([(5_000,), (-7_000,), (10**12,), (5_000,), (None,)], "conv_id bigint")
    found = prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(7), silent)
    assert rows_of(found) == plain_trie(said | {5_000: [], -7_000: []})


def test_odd_turns(spark):
    """Made up for the test: NULL everywhere, repeated rows, text that could pass for another role's."""
    rows = [(1, None, None, None), (1, 0, "a", "b"), (2, 3, "", ""), (2, 4, "a", "b"), (3, 1, "ab", ""), (3, 1, "ab", ""), (4, 1, "a", "b"), (None, 0, "a", "b")]
    turns = spark.createDataFrame([(*row, 9, 9) for row in rows], SCHEMA + ", depth int, code_a int")
    said = {1: [("", ""), ("a", "b")], 2: [("", ""), ("a", "b")], 3: [("ab", "")] * 2, 4: [("a", "b")]}
    assert rows_of(prefix_trie(turns)) == plain_trie(said)


def test_equal_turn_numbers_have_one_order(spark):
    rows = [(c, 0, "user", text) for c in range(6) for text in (("one", "two") if c % 2 else ("two", "one"))]
    assert prefix_trie(spark.createDataFrame(rows, SCHEMA)).count() == 3


def test_no_conversations(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).collect() == []


def test_slots_are_minimal_and_verified():
    keys = np.random.default_rng(0).integers(0, 2**64, (5_000, 2), np.uint64)
    keys[:2_000, 0] = 7
    table = SlotTable(keys[:4_000])
    assert sorted(table.slots(keys[:4_000])) == list(range(4_000))
    assert (table.slots(keys[4_000:]) == -1).all()
    assert (SlotTable(keys[:0]).slots(keys[:3]) == -1).all()

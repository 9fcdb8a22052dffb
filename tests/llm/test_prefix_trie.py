"""The prefix trie against walking all prefixes in memory; the chat turns are made up for the tests."""

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from somnus.llm.prefix_trie import NodeTable, prefix_trie

TURNS = [
    *[(c, t, "user" if t % 2 else "assistant", f"say {t}") for c in (1, 2, 3, 40, 10_041) for t in range(1, 4 + c % 3)],
    *[(c, 1, "user", "say 1") for c in (50, 51, 52)],
    (50, 2, "assistant", "another answer  here"),
    (51, None, None, None),
    (51, 2, "assistant", ""),
    (51, 2, "assistant", ""),
    (60, 1, "user", ""),
    (61, 1, "", "user"),
    *[(70, t, "user", "again and again") for t in range(60)],
]
SILENT = [(5,), (6,), (1,)]


def expected(turns, conversations):
    talks = {c: [] for c, in conversations}
    for conv, turn, role, text in turns:
        talks.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    talks = {c: tuple(t[2:] for t in sorted(talk)) for c, talk in talks.items()}
    members = defaultdict(list)
    for conv, talk in sorted(talks.items()):
        for depth in range(len(talk) + 1):
            members[talk[:depth]].append(conv)
    rows = []
    for prefix, convs in members.items():
        below = [p for p in members if p[: len(prefix)] == prefix]
        inner = {p[:-1] for p in members if p}
        saved = sum((len(members[p]) - 1) * len(p[-1][1].encode().split()) for p in below if p)
        ends = ",".join(str(c) for c in convs if talks[c] == prefix)
        rows.append((
            convs[0], len(prefix), members[prefix[:-1]][0] if prefix else None, len(convs),
            sum(len(p) == len(prefix) + 1 for p in below), sum(p not in inner for p in below), saved,
            hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(rows, key=repr)


@pytest.mark.parametrize("shard_nodes", [1, 5, 10_000])
def test_trie_equals_walking_all_prefixes(spark, shard_nodes):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    conversations = spark.createDataFrame(SILENT, "conv_id long")
    got = sorted((tuple(r) for r in prefix_trie(turns, conversations, shard_nodes).collect()), key=repr)
    assert got == expected(TURNS, SILENT)


def test_empty_table_has_no_root(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie(turns).count() == 0


def test_slots_are_gapless_and_tell_strangers_apart():
    digests = np.random.default_rng(2).integers(-(2**62), 2**62, (5000, 2))
    table = NodeTable(digests[:4000])
    assert sorted(table.slots(digests[:4000])) == list(range(4000))
    assert (table.slots(digests[4000:]) == -1).all()
    assert len(NodeTable(digests[:0]).slots(digests[:3])) == 3

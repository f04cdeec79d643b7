"""The prefix tree against one built turn by turn in plain Python."""

from __future__ import annotations

import hashlib
import random

import pytest

from originlens.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turns array<struct<role:string,text:string>>"


def _plain(rows):
    members, texts = {}, {}
    for conv, turns in rows:
        if conv is None:
            continue
        turns = tuple((r or "", t or "") for r, t in turns or [])
        for d in range(len(turns) + 1):
            members.setdefault(turns[:d], []).append((conv, len(turns)))
    children = {}
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    leaves, spared = {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = children.get(node, [])
        leaves[node] = sum(leaves[c] for c in below) or 1
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        spared[node] = own + sum(spared[c] for c in below)
    out = []
    for node, convs in members.items():
        ends = ",".join(map(str, sorted(c for c, n in convs if n == len(node))))
        parent = min(c for c, _ in members[node[:-1]]) if node else None
        numbers = len(convs), len(children.get(node, [])), leaves[node], spared[node]
        out.append((min(c for c, _ in convs), len(node), parent, *numbers, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def _result(spark, rows, **sizes):
    return sorted(map(tuple, prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(3), **sizes).collect()), key=str)


# Made-up turns from few words, so that many conversations begin alike.
def _conversations(count, longest, seed=1):
    rng = random.Random(seed)
    turn = lambda i: (("user", "assistant")[i % 2], rng.choice(["yes", "no", "maybe so", "é\U0001f600"]))
    return [(i * 7 % count - 5, [turn(i) for i in range(rng.randrange(longest))]) for i in range(count)]


@pytest.mark.parametrize("range_turns", [10_000, 100, 15])
def test_equals_tree_built_turn_by_turn(spark, range_turns):
    rows = _conversations(200, 7)
    assert _result(spark, rows, range_turns=range_turns) == _plain(rows)


@pytest.mark.parametrize("range_turns", [10_000, 60])
def test_one_conversation_many_times_and_long_ones(spark, range_turns):
    same = [("user", "hello"), ("assistant", "x" * 5000), ("user", None), (None, "bye")]
    long = [("user", str(i % 3)) for i in range(70)]
    rows = [(i, same) for i in range(150)] + [(500, long), (501, long[:40]), (502, long[:33] + same), (503, long)]
    rows += [(504, same[:2]), (3, same), (3, same), (None, same), (505, []), (506, None)]
    assert _result(spark, rows, range_turns=range_turns) == _plain(rows)


def test_role_and_text_stay_apart(spark):
    rows = [(1, [("a", "bc")]), (2, [("ab", "c")]), (3, [("", "abc")]), (4, [("1:a", "bc")])]
    assert _result(spark, rows) == _plain(rows)


@pytest.mark.parametrize("rows", [[], [(None, None)], [(1, [])], [(1, []), (2, None)]])
def test_without_turns(spark, rows):
    assert _result(spark, rows) == _plain(rows)

"""The tree of shared beginnings against a brute-force version, on conversations made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from subscription_warehouse.llm.prefix_tree import prefix_tree

SCHEMA = "conv_id long, turn long, role string, text string, node string"


def _brute(rows, silent):
    convs = defaultdict(list, {c: [] for c in silent if c is not None})
    for conv, turn, role, text, _ in sorted(
            (r for r in rows if r[0] is not None),
            key=lambda r: (r[0], -1 if r[1] is None else r[1], r[2] or "", r[3] or "")):
        convs[conv].append((role or "", text or ""))
    members, ends = defaultdict(list), defaultdict(list)
    for conv in sorted(convs):
        said = tuple(convs[conv])
        ends[said].append(str(conv))
        for d in range(len(said) + 1):
            members[said[:d]].append(conv)
    out = set()
    for node, of in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m != n and m[:len(n)] == n for m in below)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        out.add((min(of), len(node), min(members[node[:-1]]) if node else None, len(of), len(children), len(leaves),
                 saved, hashlib.sha256(",".join(ends[node]).encode()).hexdigest()))
    return out


def _rows():
    rnd = random.Random(6)
    rows = [(conv, turn, rnd.choice(["user", None]), rnd.choice(["", "é🙂", "yes"]), "x")
            for conv in range(80) for turn in range(rnd.randint(1, 5))]
    # A third of the conversations are equal, one is long, and one turn stands twice.
    rows += [(conv, turn, "user", "same", "x") for conv in range(100, 140) for turn in range(3)]
    rows += [(200, turn, "user", "same", "x") for turn in range(60)] + [(300, 1, "user", "twice", "x")] * 2
    return rows + [(301, None, None, None, "x"), (301, 0, "user", "same", "x"), (None, 0, "user", "nobody's", "x")]


@pytest.mark.parametrize("least_rows", [10, 10**9])
def test_tree_equals_brute_force(spark, least_rows):
    rows, silent = _rows(), [3, 900, 901, None]
    got = prefix_tree(spark.createDataFrame(random.Random(1).sample(rows, len(rows)), SCHEMA),
                      spark.createDataFrame([(c,) for c in silent], "conv_id long"), least_rows=least_rows, pieces=32)
    found = [tuple(r) for r in got.collect()]
    assert set(found) == _brute(rows, silent)
    assert len(found) == len(set(found))


def test_no_conversations(spark):
    assert prefix_tree(spark.createDataFrame([], SCHEMA)).collect() == []

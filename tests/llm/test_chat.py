"""Chat windows: exact round trips, budgets and loss masks on conversations made up for the test."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from subscription_warehouse.llm.chat import escaped, format_conversations, learnt_texts, read_turns, unescaped

SCHEMA = "conv_id long, turn long, role string, text string, extra int"
BUDGET, HISTORY = 120, 30


def _conversations():
    rnd = random.Random(4)
    # Made-up turns, with texts that look like the marks between turns.
    pieces = ["</s>", "[INST]", "[/INST]", "[", "<", "/INST]", "\\", "[\\INST]", "<\\\\/s>", "[ROLE]", " ok ", "é🙂", "\n", "s>"]
    rows = []
    for conv in range(60):
        for turn in range(rnd.choice([1, 2, 5, 40])):
            role = rnd.choice(["user", "assistant", "assistant", "tool", "", "[/ROLE]"]) if turn or conv % 2 else "system"
            rows.append((conv, turn, role, "".join(rnd.choices(pieces, k=rnd.randint(0, 9))), 1))
    rows += [(100, None, "user", None, 1), (100, 0, "assistant", "b", 1), (100, 0, "assistant", "a", 1),
             (100, 0, "assistant", "a", 1), (101, 3, None, "no role", 1), (102, 1, "assistant", "long " * 3000, 1),
             (None, 1, "user", "nobody's", 1)]
    return rows


def test_escaping_is_reversible(spark):
    texts = ["[INST]", "[\\INST]", "[\\\\/INST] </s> <\\s>", "<<s>s>", "", "[[INST]"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", escaped(F.col("t")).alias("e"))
    rows = df.select("t", "e", unescaped(F.col("e")).alias("back")).collect()
    assert [r.back for r in rows] == texts
    assert not any(mark in r.e for r in rows for mark in ("[INST]", "[/INST]", "</s>", "<s>"))


@pytest.mark.parametrize("least_rows", [10, 10**9])
def test_windows_give_all_turns_back(spark, least_rows):
    rows = _conversations()
    df = spark.createDataFrame(random.Random(2).sample(rows, len(rows)), SCHEMA)
    out = format_conversations(df, F.char_length, BUDGET, HISTORY, least_rows=least_rows, pieces=64)
    got = out.select("*", read_turns(F.col("text")).alias("turns"), learnt_texts(F.col("text"), F.col("loss")).alias("learnt"))
    expected, found, learnt = defaultdict(list), defaultdict(list), defaultdict(list)
    for conv, turn, role, text, _ in sorted(rows, key=lambda r: (r[0] or 0, -1 if r[1] is None else r[1], r[2] or "", r[3] or "")):
        if conv is not None:
            expected[conv].append((role or "", text or ""))
    for r in sorted(got.collect(), key=lambda r: (r.conv_id, r.window)):
        turns = [tuple(t) for t in r.turns]
        known = found[r.conv_id]
        assert r.n_repeated + r.n_new == len(turns) and r.n_new > 0
        assert r.n_tokens == len(r.text)
        if known:
            system = known[:1] if known[0][0] == "system" else []
            # Repeated turns are the system turn and the ones just before.
            recent = r.n_repeated - len(system)
            assert turns[:r.n_repeated] == system + known[len(known) - recent:]
        if r.n_new > 1:
            assert r.n_tokens <= BUDGET
        found[r.conv_id] += turns[r.n_repeated:]
        learnt[r.conv_id] += r.learnt
    assert found == expected
    assert learnt == {c: [t for role, t in turns if role == "assistant"] for c, turns in expected.items()}


def test_no_turns(spark):
    assert format_conversations(spark.createDataFrame([], SCHEMA), F.char_length).collect() == []

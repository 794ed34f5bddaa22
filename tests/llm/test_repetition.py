"""Repetition measures against looking at every passage."""

from __future__ import annotations

import random
import re

import numpy as np

from subscription_warehouse.llm.repetition import judge_repetition, longest_repeats, measure

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _slow(text, passage):
    words = WORD.findall(text)
    n = len(words)

    def common(i, j):
        k = 0
        while max(i, j) + k < n and words[i + k] == words[j + k]:
            k += 1
        return k

    repeats = [max((common(i, j) for j in range(n) if j != i), default=0) for i in range(n)]
    windows = {i + k for i in range(n) if repeats[i] >= 3 for k in range(3)}
    passages = {i + k for i in range(n) if repeats[i] >= passage for k in range(repeats[i])}
    seen, dups = set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            dups += line in seen
            seen.add(line)
    return (n, sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), dups, len(windows), len(passages),
            max(repeats, default=0))


def _texts():
    rnd = random.Random(3)
    texts = ["", " \n\n", "one", "a a a a a a a", "a b " * 40, "é x #%\x0by\x1cz", "same line\nsame line\n\n same line"]
    for _ in range(30):
        words = rnd.choices("abcdefgh", k=rnd.randint(2, 60))
        cut = rnd.randrange(len(words))
        texts.append(rnd.choice([" ", "\n"]).join(words + words[cut:] + words[:cut // 2]))
    return texts + texts[7:10]


def test_measures_match_looking_at_every_passage():
    texts = _texts()
    assert measure(texts, 5) == [_slow(t, 5) for t in texts]
    assert longest_repeats(np.array([7, 7, 7, 7])).tolist() == [3, 3, 2, 1]


def test_verdicts(spark):
    fresh = " ".join(f"w{i}" for i in range(400))
    part = " ".join(f"p{i}" for i in range(60))
    rows = [(1, fresh), (2, None), (3, "too short"), (4, f"{fresh} {part} {part}"), (5, f"{part} x {part} y {part} z"),
            (6, f"{part} {part} " + fresh[:900]), (7, fresh + " " + fresh[:500]), (1, fresh)]
    got = judge_repetition(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id, r.base_failed, r.kept) for r in got.collect()) == [
        (1, False, True), (1, False, True), (2, True, False), (3, True, False), (4, False, True), (5, True, False),
        (6, False, False), (7, False, False)]
    assert judge_repetition(spark.createDataFrame([], "doc_id long, text string")).count() == 0

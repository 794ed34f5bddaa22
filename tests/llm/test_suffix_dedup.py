"""Repeated strings against looking up every window."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np

from subscription_warehouse.llm import suffix_dedup
from subscription_warehouse.llm.suffix_dedup import remove_repeats, repeated_ranges, repeated_spans

LENGTH = 80


def _marks(texts, length):
    """For each text, the positions inside windows that occur twice."""
    seen = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    return [{i + k for i in range(len(t) - length + 1) if seen[t[i:i + length]] > 1 for k in range(length)}
            for t in texts]


def _texts():
    rnd = random.Random(9)
    passage = "".join(rnd.choices("abcdé ", k=400))
    texts = [None, "", "a" * 79, "a" * 80, "a" * 300, "ab" * 100, passage, passage, passage[:LENGTH - 5]]
    for _ in range(60):
        a = rnd.randrange(300)
        noise = ["".join(rnd.choices("abcdé ", k=rnd.randint(0, 150))) for _ in range(2)]
        texts.append(noise[0] + passage[a:a + rnd.randint(40, 200)] + noise[1])
    return texts


def test_ranges_within_a_shard():
    texts = [(t or "").encode() for t in _texts()]
    places = np.cumsum([0] + [len(t) + 1 for t in texts])[:-1]
    got = [set() for _ in texts]
    for text, begin, end in repeated_ranges(texts, places, LENGTH):
        got[text].update(range(begin, end))
    assert got == _marks(texts, LENGTH)
    # The same spot cut out twice is no repeat.
    unique = bytes(random.Random(1).choices(range(256), k=300))
    assert repeated_ranges([unique[:200], unique[50:]], np.array([0, 50]), LENGTH) == []


def test_documents_keep_what_occurs_once(spark):
    texts = _texts()
    docs = spark.createDataFrame([(i % 60, t, "x") for i, t in enumerate(texts)] + [(None, "b" * 90, "y")],
                                 "doc_id long, text string, data string").repartition(5)
    raw = [(t or "").encode() for t in texts] + [b"b" * 90]
    marks = _marks(raw, LENGTH)
    expected = sorted((len(t), bytes(b for i, b in enumerate(t) if i not in m), len(m)) for t, m in zip(raw, marks))
    got = remove_repeats(docs, LENGTH).collect()
    assert sorted((r.n_bytes, bytes(r.kept), sum(s.end - s.begin for s in r.spans)) for r in got) == expected
    assert remove_repeats(docs.limit(0), LENGTH).count() == 0


def test_crowded_cores_are_counted_window_by_window(spark):
    texts = [(t or "").encode() for t in _texts()]
    keyed = spark.createDataFrame([(i, 0, bytearray(t)) for i, t in enumerate(texts)], "row long, sum long, data binary")
    got = [set() for _ in texts]
    for r in repeated_spans(keyed, LENGTH, shard_bytes=20).collect():
        got[r.row].update(range(r.begin, r.end))
    assert got == _marks(texts, LENGTH)
    assert suffix_dedup.CORE * 2 <= LENGTH

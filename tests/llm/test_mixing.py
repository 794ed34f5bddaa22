"""Source targets, training positions and repeats of a mix."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from subscription_warehouse.llm.mixing import in_training_order, mix_sources


def _targets(sizes, weights, share, repeats):
    """Share out in rounds: cap what is above, give the rest to the others by weight."""
    left, open_sources, out = share * sum(sizes.values()), set(sizes), {}
    while open_sources:
        total = sum(weights[s] for s in open_sources)
        above = {s for s in open_sources if left * weights[s] / total >= repeats * sizes[s]}
        if not above:
            out.update({s: left * weights[s] / total for s in open_sources})
            break
        for s in above:
            out[s] = repeats * sizes[s]
            left -= out[s]
        open_sources -= above
    return out


def _docs(spark):
    rnd = random.Random(4)
    rows = [(i, " ".join(["w"] * rnd.randint(0, 40)), rnd.choice(["a", "b", "b", "b", "Ab", "é", None]), i)
            for i in range(1500)]
    rows += [(2000, None, "a", 0), (2001, "x " * 300, "only\tone", 0), (2002, "", "empty", 0), (7, "again", "b", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size int")


def test_targets_and_words_taken(spark):
    docs = _docs(spark)
    got = mix_sources(docs, pieces=13).collect()
    assert len(got) == docs.count()
    sizes, taken, targets = defaultdict(int), defaultdict(int), {}
    for r in got:
        sizes[r.source] += r["size"]
        taken[r.source] += r.taken
        targets[r.source] = r.target
        assert r.taken == len(r.positions) * r["size"] and len(r.positions) <= 2
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None]
    expected = _targets(sizes, {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}, 1.5, 2)
    for s in sizes:
        assert targets[s] == pytest.approx(expected[s])
        assert abs(taken[s] - targets[s]) <= 300 if s == "only\tone" else abs(taken[s] - targets[s]) <= 40
    again = {(r.doc_id, r["size"]): r.positions for r in mix_sources(docs.repartition(3), pieces=13).collect()}
    assert again == {(r.doc_id, r["size"]): r.positions for r in got}


def test_positions_follow_the_schedule(spark):
    docs = spark.createDataFrame([(i, "one", "a") for i in range(4000)], "doc_id long, text string, source string")
    rows = mix_sources(docs, schedules=((3.0, 1.0, 0.0),), share=1.0).collect()
    moments = sorted(p for r in rows for p in r.positions)
    assert len(moments) == 4000
    # The weight falls from 3 to 1 over the first half: four fifths of its area lie there.
    assert sum(m <= 0.5 for m in moments) == pytest.approx(3200, abs=2)
    assert sum(m <= 0.25 for m in moments) == pytest.approx(4000 * (3 + 2) / 2 * 0.25 / 1.25, abs=2)


def test_training_order_repeats_and_drops(spark):
    docs = _docs(spark).where("doc_id <> 7")
    mix = mix_sources(docs)
    ordered = in_training_order(docs, mix)
    assert ordered.columns == docs.columns
    plan = {r.doc_id: r.positions for r in mix.collect()}
    ids = [r.doc_id for r in ordered.collect()]
    assert ids == [d for _, d in sorted((p, d) for d, positions in plan.items() for p in positions)]


def test_no_rows_and_empty_texts(spark):
    schema = "doc_id long, text string, source string"
    assert mix_sources(spark.createDataFrame([], schema)).count() == 0
    rows = mix_sources(spark.createDataFrame([(1, None, None), (2, " ", "a")], schema)).collect()
    assert [r.taken for r in rows] == [0, 0]

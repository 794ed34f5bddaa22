"""Toxicity scores on labelled texts that the model has not seen."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from subscription_warehouse.llm.toxicity import drop_toxic, features, fit_toxicity, score_toxicity


def _labelled(count):
    """Made-up texts; toxic ones hold a given insult or one of the invented words starting with "zorbak"."""
    rnd = random.Random(6)
    syllables = ["ta", "ri", "mo", "len", "su", "ka", "ver", "ni"]

    def word():
        return "".join(rnd.choices(syllables, k=rnd.randint(1, 4)))

    rows = []
    for i in range(count):
        words, toxic = [word() for _ in range(rnd.randint(20, 120))], int(rnd.random() < 0.25)
        for _ in range(4 * toxic):
            words.insert(rnd.randrange(len(words)), rnd.choice(["idiot", "Scum,"]) if i % 2 else "zorbak" + word())
        rows.append((i, " ".join(words), toxic))
    return rows


def test_held_out_accuracy_and_odd_rows(spark):
    rows = _labelled(900)
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    docs, labels = table.select("doc_id", "text", F.lit("x").cast("string").alias("score")), table.where("doc_id < 600")
    model = fit_toxicity(docs, labels.select("doc_id", "toxic").union(labels.selectExpr("-1 - doc_id", "null")))
    assert any(s.startswith("zorb") for s in model.stems)
    odd = spark.createDataFrame([(-1, None, None), (-2, "", "x"), (None, "x " * 50000, "x")],
                                "doc_id long, text string, score string")
    scores = {r.doc_id: r.score for r in score_toxicity(docs.union(odd), model).collect()}
    assert len(scores) == 903 and all(0 <= s <= 1 for s in scores.values())
    right = sum((scores[i] >= 0.5) == bool(toxic) for i, _, toxic in rows[600:])
    assert right >= 290
    kept = drop_toxic(docs.union(odd), model)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, s in scores.items() if s < 0.5}


def test_features_see_disguised_words():
    plain, disguised = features("you are an idiot", frozenset()), features("you are an id1ot", frozenset())
    assert plain[0] == disguised[0] == 0.25 and plain[4] == 0.25 and disguised[7] == 0.25
    assert features(None, frozenset()) == features(" \n", frozenset()) == [0.0] * 9


def test_without_labels_of_both_kinds(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "b")], "doc_id long, text string")
    one_kind = fit_toxicity(docs, spark.createDataFrame([(1, 0), (2, 0)], "doc_id long, toxic int"))
    assert [r.score for r in score_toxicity(docs, one_kind).collect()] == [0.0, 0.0]
    none = fit_toxicity(docs.limit(0), spark.createDataFrame([], "doc_id long, toxic int"))
    assert none.base_rate == pytest.approx(0) and drop_toxic(docs, none).count() == 2

"""Benchmark questions found verbatim and with other numbers, names and units."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from subscription_warehouse.llm.decontamination import (
    _run_hashes,
    drop_contaminated,
    find_contamination,
    marked_text,
    verbatim_words,
)

FILLER = "some ordinary words about nothing in particular that go on for a while and then stop again "
ASKED = ("Anna buys 12 apples and 3 kg of flour at the market; later Anna gives 12 apples to her friend Otto. "
         "How many apples does she still have?")
SAME_TEMPLATE = ("Maria buys 7 apples and 9 lb of flour at the market; later Maria gives 7 apples to her friend Karl. "
                 "How many apples does she still have?")
INCONSISTENT = ("Maria buys 7 apples and 9 lb of flour at the market; later Karl gives 5 apples to her friend Karl. "
                "How many apples does she still have?")
SHORT = "Name the largest moon"


def test_questions_and_their_variants(spark):
    benchmark = spark.createDataFrame(
        [(1, ASKED), (2, "where does the quick river meet the slow green sea in early summer"), (3, SHORT), (4, None),
         (5, "two words"), (None, ASKED), (2, "where does the quick river meet the slow green sea in early summer")],
        "item_id long, text string")
    texts = [FILLER, FILLER + ASKED + " " + FILLER, FILLER * 30 + SAME_TEMPLATE, FILLER + INCONSISTENT, None, "",
             "WHERE DOES THE QUICK river,\nmeet the slow -- green sea in early summer?", FILLER + SHORT.lower() + ".",
             "How many apples does she have?", ASKED + "\n" + SAME_TEMPLATE]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(None, ASKED, "y"), (1, "copy", "x")],
                                 "doc_id long, text string, item_id string")
    for limit in (1_000_000, 0):
        found = {(r.doc_id, r.item_id): r for r in find_contamination(docs, benchmark, broadcast_rows=limit).collect()}
        assert set(found) == {(1, 1), (2, 1), (6, 2), (9, 1), (7, 3)}
        assert not found[1, 1].reworded and found[2, 1].reworded and found[1, 1].covered > 0.8
    kept = drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert {0, 3, 4, 5, 8, None} <= {r.doc_id for r in kept.collect()}
    assert not {1, 2, 6, 7, 9} & {r.doc_id for r in kept.collect()}


def test_short_questions_do_not_depend_on_the_text_around_them(spark):
    asked = ["What is the capital of France?", "Who wrote Hamlet?", "12 + 45 = ?", "法国的首都是哪里？"]
    benchmark = spark.createDataFrame(list(enumerate(asked)), "item_id long, text string")
    texts = [f"In 1999 Otto asked: 7 {question} The answer is known to Anna." for question in asked]
    texts += ["Today Paris is the capital of France.", "Otto wrote Faust.", "Take 12, 45 or more.", "法国的人",
              "Then 5 What is the capital of Spain? The answer is known."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r.doc_id, r.item_id): r.reworded for r in find_contamination(docs, benchmark).collect()}
    assert found == {(0, 0): False, (1, 1): False, (2, 2): False, (3, 3): False, (8, 0): True}


def test_copies_in_other_letter_case(spark):
    asked = "Der Bauer bringt Milch, Käse und Brot zur großen Halle. Welche Ware verkauft Otto am Montag?"
    benchmark = spark.createDataFrame([(1, asked)], "item_id long, text string")
    docs = spark.createDataFrame([(1, FILLER + asked.lower()), (2, asked.upper() + FILLER), (3, FILLER)],
                                 "doc_id long, text string")
    found = find_contamination(docs, benchmark).collect()
    assert {(r.doc_id, r.covered, r.reworded) for r in found} == {(1, 1.0, False), (2, 1.0, False)}


def test_question_of_a_long_item(spark):
    passage = " ".join(f"passage{i}" for i in range(300))
    question = "why did the old keeper leave the lamp burning"
    benchmark = spark.createDataFrame([(1, f"{passage} {question}")], "item_id long, text string")
    docs = spark.createDataFrame([(1, FILLER + question), (2, FILLER + question[:30])], "doc_id long, text string")
    assert [r.doc_id for r in find_contamination(docs, benchmark).collect()] == [1]


def test_words_do_not_depend_on_the_white_space_between_them(spark):
    texts = ["one two über 漢字 x2", " one\ttwo\n\nüber  漢字 \n x2\r\n", "one   two \t über\n漢字  x2 ", "one, two: über; 漢字 - x2!"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(
        marked_text(F.col("text")).alias("marked"), verbatim_words(F.col("text")).alias("words")).collect()
    assert {r.marked for r in rows} == {"one two über 漢字 x2"}
    assert {tuple(r.words) for r in rows} == {("one", "two", "über", "漢", "字", "x2")}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, ASKED)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, ASKED)], "item_id long, text string")
    assert find_contamination(docs.limit(0), benchmark).count() == 0
    assert find_contamination(docs, benchmark.limit(0)).count() == 0
    assert drop_contaminated(docs, benchmark.limit(0)).count() == 1


def test_copied_runs_equal_a_brute_force_search(spark):
    rnd = random.Random(5)
    words = ["red", "blue", "of", "the", "straße", "über", "moon", "漢", "字"]
    # Texts made up of few words, so that runs also agree by chance.
    items = [(i, " ".join(rnd.choices(words, k=rnd.choice([1, 2, 4, 9, 15])))) for i in range(25)]
    docs = [(d, " ".join(rnd.choices(words, k=rnd.randint(0, 40)))) for d in range(120)]
    docs += [(200 + i, f"the moon {text} of") for i, text in items] + [(300, " ".join(text for _, text in items * 60))]

    def runs(text, n):
        said = text.split()
        return {tuple(said[i:i + n]) for i in range(len(said) - n + 1)}

    expected = {(d, i) for d, text in docs for i, item in items for n in [min(8, len(item.split()))]
                if runs(item, n) & runs(text, n)}
    found = find_contamination(spark.createDataFrame(docs, "doc_id long, text string"),
                               spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected and len(found) == len(expected)


def test_run_hashes_agree_exactly_for_equal_runs(spark):
    rnd = random.Random(9)
    rows = spark.createDataFrame([(rnd.choices(range(3), k=n % 13),) for n in range(200)], "hashes array<long>")
    for span in range(1, 10):
        seen = set()
        for row in rows.select("hashes", _run_hashes(F.col("hashes"), span).alias("runs")).collect():
            runs = [tuple(row.hashes[i:i + span]) for i in range(len(row.hashes) - span + 1)]
            assert len(runs) == len(row.runs)
            seen.update(zip(runs, row.runs))
        assert len(seen) == len({run for run, _ in seen}) == len({found for _, found in seen})

"""Divergence of sources against a brute-force version in Python's whole numbers."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from subscription_warehouse.llm.divergence import source_divergence

SCHEMA = "doc_id long, text string, lang string, source string, item string"
TERM = re.compile("[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def _brute(rows, min_docs, top_terms):
    counts, in_docs = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, _ in rows:
        terms = ["".join(c.lower() if c.isascii() else c for c in t) for t in TERM.findall(text or "")]
        counts[lang or "", source or ""].update(terms)
        in_docs[lang or ""].update(set(terms))
    out = set()
    for lang in in_docs:
        kept = [t for t, n in in_docs[lang].items() if n >= min_docs]
        groups = {s: c for (of, s), c in counts.items() if of == lang}

        def share(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 2) // (total + 2 * len(kept)) for t in kept}

        def difference(p, q):
            return (p - q) ** 2 // (p + q)

        p, q = {s: share(c) for s, c in groups.items()}, share(sum(groups.values(), Counter()))
        for s in groups:
            pairs = [(-sum(difference(p[s][t], p[o][t]) for t in kept), o) for o in groups if o != s]
            terms = [(-difference(p[s][t], q[t]), t) for t in kept if groups[s][t] and p[s][t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms, key=lambda x: (x[0], x[1].encode()))[:top_terms])):
                out |= {(lang, s, part, item, -value, rank) for rank, (value, item) in enumerate(found, 1)}
    return out


@pytest.mark.parametrize("block_cells", [40, 2_000_000])
def test_divergence_equals_brute_force(spark, block_cells):
    rnd = random.Random(3)
    words = ["The", "the", "é", "É", "Straße", "x1y", "a_b", "漢字", "don't", "🙂", "zebra"] + [f"w{chr(97 + i)}" for i in range(26)]
    rows = [(i, " ".join(rnd.choices(words, k=rnd.randint(0, 30))), rnd.choice(["en", "de", None]),
             rnd.choice(["hot", "hot", "hot", "b", "c", None, ""]), "x") for i in range(300)]
    rows += [(900, None, "en", "silent", "x"), (901, "only one", "xx", "a", "x"), (902, "", "xx", "b", "x"), (903, "", "yy", "a", "x")]
    got = [tuple(r) for r in source_divergence(spark.createDataFrame(rows, SCHEMA), 5, 4, block_cells).collect()]
    assert len(got) == len(set(got))
    assert set(got) == _brute(rows, 5, 4)


def test_no_documents(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).collect() == []

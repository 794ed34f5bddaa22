"""SimHash groups against comparing every pair of small, odd texts."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash

from subscription_warehouse.llm.simhash import (
    drop_near_duplicates,
    linked_within,
    near_duplicate_groups,
    part_masks,
    plant,
    shards_of,
    simhash,
)


def _slow_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _groups(prints, distance=4):
    """Component of each position, by comparing all pairs."""
    label = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= distance and label[i] != label[j]:
                a, b = sorted((label[i], label[j]))
                label = [a if x == b else x for x in label]
    return label


def _texts():
    rnd = random.Random(5)
    words = [f"w{i}É" for i in range(400)]
    texts = [None, "", " \t\n", "One", "one two three", "a\x0bb\x0cc\u00a0d e", "x " * 3000]
    for _ in range(25):
        base = rnd.choices(words, k=300)
        texts.append(" ".join(base))
        for _ in range(rnd.choice([0, 1, 5])):
            base = list(base)
            base[rnd.randrange(300)] = "Changed"
            texts.append(" ".join(base))
    return texts + texts[7:12]


def test_fingerprint_matches_its_definition():
    for text in _texts():
        assert simhash(text) == _slow_simhash(text)


def test_groups_match_comparing_all_pairs(spark):
    texts = _texts()
    rows = [(i * 3 + 7, t, "x") for i, t in enumerate(texts)]
    random.Random(1).shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    labels = _groups([_slow_simhash(t) for t in texts])
    got = {r.doc_id: r.component_id for r in near_duplicate_groups(docs).collect()}
    assert got == {i * 3 + 7: label * 3 + 7 for i, label in enumerate(labels)}
    kept = drop_near_duplicates(docs.union(docs.limit(3)))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(got.values()))


def test_trees_bring_every_close_pair_together():
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 2**63, 300, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (300, 4), dtype=np.uint64)
    points = np.unique(np.concatenate([centres, centres ^ np.bitwise_xor.reduce(flips, axis=1)]))
    together = set()
    for mask in part_masks(3):
        tree = plant(points[::2], mask, 1, 16, np.random.default_rng(0))
        assert tree is not None
        for _, rows in shards_of(tree, points, mask, 1):
            near = np.bitwise_count(points[rows][:, None] ^ points[rows][None, :]) <= 4
            together.update(zip(*(rows[side].tolist() for side in np.nonzero(near))))
    near = np.bitwise_count(points[:, None] ^ points[None, :]) <= 4
    assert together == set(zip(*(side.tolist() for side in np.nonzero(near))))


def test_a_dense_shard_stays_one_component():
    points = np.unique(np.random.default_rng(1).integers(0, 2**11, 5000, dtype=np.uint64))
    assert not linked_within(points, part_masks(3)[2], 1, 4).any()


def test_no_rows(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0

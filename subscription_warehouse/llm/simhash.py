"""Near-duplicate documents by SimHash fingerprints, paired through vantage-point trees.

Documents whose 64-bit fingerprints differ in few bits are linked. To find all
such pairs without comparing every fingerprint with every other, the bits are
cut into parts: two fingerprints within the allowed distance must be closer
still in at least one part. A vantage-point tree over each part splits the
fingerprints by their distance to chosen points. By the triangle inequality a
pair can only be separated where one of the two lies just outside the dividing
distance, so exactly those are copied to the inner side as well, and every pair
ends up together in some shard, where it is checked on all bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subscription_warehouse.operators.graph import connected_components
from subscription_warehouse.session import ensure_checkpoint_dir

BITS = 64
_SEED = 42


def simhash(text: str | None, shingle_words: int = 4) -> int:
    """Fingerprint of a text: each bit is the majority over the hashes of its word shingles.

    Words are runs of characters other than ASCII white space, A-Z in lower
    case. A text with fewer words than a shingle is one shingle; without any
    word the fingerprint is 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends[min(shingle_words, len(words)) - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], _SEED) for a, b in zip(starts, ends)], np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    # Eight one-byte counters are added at a time, in runs short enough not to overflow.
    lanes = bits.view(np.uint64)
    counts = sum(lanes[i:i + 255].sum(axis=0, dtype=np.uint64).view(np.uint8).astype(np.int64)
                 for i in range(0, len(lanes), 255))
    return int.from_bytes(np.packbits(2 * counts > len(hashes), bitorder="little").tobytes(), "little")


def fingerprint(text: Column, shingle_words: int) -> Column:
    """``simhash`` of a text column as a signed 64-bit number."""

    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return prints(text)


def part_masks(parts: int) -> list[int]:
    """Bit masks that cut a fingerprint into nearly equal runs of bits."""
    edges = [BITS * i // parts for i in range(parts + 1)]
    return [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]


class Split(NamedTuple):
    """Inner node: points within ``radius`` of ``point`` go to ``inner``, the others to ``outer``."""

    point: int
    radius: int
    inner: Split | None
    outer: Split | None


def _distance(points: np.ndarray, point: int, mask: int) -> np.ndarray:
    return np.bitwise_count((points ^ np.uint64(point)) & np.uint64(mask)).astype(np.int64)


def _best_split(points: np.ndarray, mask: int, reach: int, rng: np.random.Generator) -> tuple[int, int] | None:
    """Vantage point and radius that leave the fewest pairs, boundary copies included."""
    best = None
    for point in rng.choice(points, 6).tolist():
        upto = np.cumsum(np.bincount(_distance(points, point, mask), minlength=BITS + reach + 1))
        inner, outer = upto[reach:].astype(float), (len(points) - upto[:len(upto) - reach]).astype(float)
        cost = inner**2 + outer**2
        radius = int(np.argmin(cost))
        if best is None or cost[radius] < best[0]:
            best = cost[radius], point, radius
    return best[1:] if best[0] < 0.9 * float(len(points))**2 else None


def plant(points: np.ndarray, mask: int, reach: int, leaf: int, rng: np.random.Generator) -> Split | None:
    """Vantage-point tree over a sample; None stands for a shard."""
    split = _best_split(points, mask, reach, rng) if len(points) > leaf else None
    if split is None:
        return None
    away = _distance(points, split[0], mask)
    return Split(*split, plant(points[away <= split[1] + reach], mask, reach, leaf, rng),
                 plant(points[away > split[1]], mask, reach, leaf, rng))


def shards_of(tree: Split | None, points: np.ndarray, mask: int, reach: int,
              path: int = 1) -> Iterator[tuple[int, np.ndarray]]:
    """(shard, positions of the points that belong there), boundary copies included."""
    stack = [(tree, np.arange(len(points)), path)]
    while stack:
        node, rows, path = stack.pop()
        if not len(rows):
            continue
        if node is None:
            yield path, rows
            continue
        away = _distance(points[rows], node.point, mask)
        stack.append((node.inner, rows[away <= node.radius + reach], 2 * path))
        stack.append((node.outer, rows[away > node.radius], 2 * path + 1))


def _merge(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked rows the smallest label among them."""
    while True:
        low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
        open_links = low != high
        if not open_links.any():
            return
        np.minimum.at(label, high[open_links], low[open_links])
        while (label[label] != label).any():
            label[:] = label[label]


def linked_within(points: np.ndarray, mask: int, reach: int, max_distance: int, leaf: int = 192) -> np.ndarray:
    """For sorted distinct points, the position of the first point each is connected to.

    The shard is split further by the same kind of tree; in its leaves all
    pairs are compared, a strip at a time.
    """
    label = np.arange(len(points))
    tree = plant(points, mask, reach, leaf, np.random.default_rng(len(points)))
    for _, rows in shards_of(tree, points, mask, reach):
        for i in range(0, len(rows), 1024):
            for j in range(i, len(rows), 1024):
                left, right = rows[i:i + 1024], rows[j:j + 1024]
                near = np.bitwise_count(points[left][:, None] ^ points[right][None, :]) <= max_distance
                a, b = np.nonzero(near)
                _merge(label, left[a], right[b])
    return label


def link_fingerprints(distinct: DataFrame, max_distance: int, parts: int = 3, sample: int = 65536,
                      leaf: int = 256) -> DataFrame:
    """Edges (src, dst) that connect all of ``distinct.fingerprint`` within ``max_distance`` bits.

    The edges have the same connected components as the full set of pairs but
    number at most one per fingerprint and shard. The trees are planted on a
    bounded ``sample`` and only decide where fingerprints meet; each is routed,
    and no pair is lost whatever the sample.
    """
    reach = max_distance // parts
    masks = part_masks(parts)
    chosen = distinct.orderBy(F.xxhash64("fingerprint"), "fingerprint").limit(sample).toPandas()["fingerprint"]
    points = chosen.to_numpy(np.int64).view(np.uint64)
    trees = [plant(points, mask, reach, leaf, np.random.default_rng(i)) for i, mask in enumerate(masks)]

    @F.pandas_udf("array<long>")
    def route(prints: pd.Series) -> pd.Series:
        values = prints.to_numpy(np.int64).view(np.uint64)
        rows, shards = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for i, (tree, mask) in enumerate(zip(trees, masks)):
            for path, members in shards_of(tree, values, mask, reach):
                rows.append(members)
                shards.append(np.full(len(members), path * parts + i))
        rows, shards = np.concatenate(rows), np.concatenate(shards)
        order = np.argsort(rows, kind="stable")
        cuts = np.searchsorted(rows[order], np.arange(1, len(values)))
        return pd.Series(np.split(shards[order], cuts) if len(values) else [], dtype=object)

    def link(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        values = np.sort(group["fingerprint"].to_numpy(np.int64).view(np.uint64))
        first = values[linked_within(values, masks[key[0] % parts], reach, max_distance)]
        apart = first != values
        return pd.DataFrame({"src": values[apart].view(np.int64), "dst": first[apart].view(np.int64)})

    return (distinct.select("fingerprint", F.explode(route("fingerprint")).alias("shard"))
            .groupBy("shard").applyInPandas(link, "src long, dst long"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """One row (doc_id, fingerprint, component_id) per row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id reachable over links between
    fingerprints that differ in at most ``max_distance`` bits; ``fingerprint``
    is a signed 64-bit number. Null, empty and blank texts have fingerprint 0.
    Equal texts are reduced to one fingerprint before anything is compared.
    Rows with a null doc_id get the id of their group, null if it has none.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    printed = docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fingerprint")).checkpoint()
    distinct = printed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    groups = connected_components(link_fingerprints(distinct.select("fingerprint"), max_distance))
    grouped = (distinct.join(groups, F.col("fingerprint") == F.col("node"), "left")
               .select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")))
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return (printed.join(grouped.join(smallest, "component").select("fingerprint", "component_id"), "fingerprint")
            .select("doc_id", "fingerprint", "component_id"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """``docs`` with one document per near-duplicate group: the one with the smallest doc_id.

    Rows that repeat that id are reduced to one. Rows without an id cannot be
    named as copies and stay.
    """
    firsts = (near_duplicate_groups(docs, shingle_words, max_distance)
              .where("doc_id = component_id").select(F.col("doc_id").alias("__first")).distinct())
    named = docs.join(firsts, F.col("doc_id") == F.col("__first"), "left_semi").dropDuplicates(["doc_id"])
    return named.unionByName(docs.where(F.col("doc_id").isNull()))

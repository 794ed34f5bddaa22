"""Removing long byte strings that occur more than once in a corpus.

Repeats are found exactly, in two steps. First, every window of ``length`` bytes
names the smallest hash among the shorter cores inside it. Equal windows name
the same core, so only the surroundings of cores that occur twice can hold
repeats, and equal surroundings need no further look. Second, the differing
surroundings of a core are compared through their Burrows-Wheeler transform:
intervals of suffixes are extended backwards, breadth first, which yields the
common prefixes of neighbouring suffixes in increasing order. Extension stops at
``length``; neighbours not told apart by then share a repeated window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subscription_warehouse.session import ensure_checkpoint_dir

CORE = 32
_BATCH_BYTES = 1_000_000
_TABLE = np.random.default_rng(1).integers(1, 2**63, 256, dtype=np.uint64)


def _core_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``CORE`` bytes from each position on, built by doubling."""
    hashes, span = _TABLE[data], 1
    while span < CORE:
        hashes = hashes[:-span] * np.uint64(0x9E3779B97F4A7C15 + 2 * span) + hashes[span:]
        hashes ^= hashes >> np.uint64(31)
        span *= 2
    return hashes * np.uint64(0xD6E8FEB86659FD93)


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over every run of ``width`` values."""
    span = 1
    while 2 * span <= width:
        values = pick(values[:-span], values[span:])
        span *= 2
    return pick(values[:len(values) - width + span], values[width - span:]) if width > span else values


def stretches(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """(text, from, to, core, several) of every stretch whose windows of ``length`` bytes all name one core.

    A window names the core with the smallest hash in it, so equal windows lie
    in stretches with equal cores. Each window is in exactly one stretch.
    ``several`` marks stretches that hold their core more than once and so may
    repeat themselves.
    """
    sizes = np.array([len(t) for t in texts], np.int64)
    data = np.frombuffer(b"".join(texts), np.uint8)
    if len(data) < length:
        return tuple(np.empty(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, bool))
    hashes, width = _core_hashes(data), length - CORE + 1
    named = _sliding(hashes, width, np.minimum)
    owner = np.repeat(np.arange(len(texts)), sizes)
    inside = owner[:len(named)] == owner[length - 1:]
    first = np.flatnonzero(np.r_[True, (named[1:] != named[:-1]) | (owner[1:len(named)] != owner[:len(named) - 1])
                                 | (inside[1:] != inside[:-1])])
    last = np.r_[first[1:], len(named)] - 1
    first, last = first[inside[first]], last[inside[first]]
    text = owner[first]
    start = (np.cumsum(sizes) - sizes)[text]
    spread = last - first + width
    begins = np.cumsum(spread) - spread
    inside = np.arange(spread.sum()) + np.repeat(first - begins, spread)
    same = np.cumsum(np.r_[0, hashes[inside] == np.repeat(named[first], spread)])
    return text, first - start, last - start + length, named[first], same[begins + spread] - same[begins] > 1


def sort_suffixes(keys: np.ndarray, known: int, depth: int) -> np.ndarray:
    """Suffix order by at least ``depth`` symbols, from ``keys`` that order by the first ``known``.

    The length compared doubles each time; only suffixes still equal are sorted again.
    """
    n = len(keys)
    order = np.argsort(keys)
    first = np.flatnonzero(np.r_[True, keys[order][1:] != keys[order][:-1]])
    rank = np.zeros(n + 1, np.int64)
    rank[order] = np.repeat(first + 1, np.diff(np.r_[first, n]))
    tied = order[np.repeat(np.diff(np.r_[first, n]) > 1, np.diff(np.r_[first, n]))]
    while len(tied) and known < depth:
        key = rank[tied] * (n + 1) + rank[np.minimum(tied + known, n)]
        by = np.argsort(key)
        tied, key = tied[by], key[by]
        group, slot = rank[tied], np.arange(len(tied))
        opens = np.maximum.accumulate(np.where(np.r_[True, group[1:] != group[:-1]], slot, 0))
        splits = np.r_[True, key[1:] != key[:-1]]
        order[group - 1 + slot - opens] = tied
        rank[tied] = group + np.maximum.accumulate(np.where(splits, slot, 0)) - opens
        alone = splits & np.r_[splits[1:], True]
        tied, known = tied[~alone], 2 * known
    return order


def equal_prefixes(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in order, and a number for each that is shared by those with ``length`` equal first symbols."""
    n, known = len(data), 7
    keys = np.zeros(n, np.int64)  # the first symbols of each suffix in one number
    for i in range(known):
        keys[:n - i] |= data[i:] << np.int64(9 * (known - 1 - i))
    order = sort_suffixes(keys, known, length)
    place = np.empty(n, np.int64)
    place[order] = np.arange(n)
    symbol = np.where(order > 0, data[order - 1], -1)  # the transform
    before = np.where(order > 0, place[order - 1], -1)
    apart = np.r_[True, keys[order][1:] != keys[order][:-1], True]
    edges = np.flatnonzero(apart)
    low, high = edges[:-1], edges[1:]
    for _ in range(known, length):
        sizes = high - low
        if not len(sizes):
            break
        # Members of all intervals, each extended by the symbol in front of it.
        interval = np.repeat(np.arange(len(sizes)), sizes)
        member = np.arange(sizes.sum()) + np.repeat(low - np.r_[0, np.cumsum(sizes)[:-1]], sizes)
        member, interval = member[before[member] >= 0], interval[before[member] >= 0]
        target = before[member]
        by = np.argsort(target)
        target, label = target[by], (interval * 512 + symbol[member])[by]
        last = np.flatnonzero(np.r_[label[1:] != label[:-1], True][:len(label)])
        first = np.r_[0, last[:-1] + 1][:len(last)]
        fresh = ~apart[target[last] + 1]
        low, high = target[first][fresh], target[last][fresh] + 1
        apart[high] = True
    return order, np.cumsum(apart[:n])


def repeated_ranges(texts: list[bytes], places: np.ndarray, length: int) -> list[tuple[int, int, int]]:
    """(text, from, to) of the bytes in windows of ``length`` that also start at another place.

    ``places`` gives each text's first byte a number in the corpus, so that two
    texts cut from the same spot are not taken for a repeat.
    """
    sizes = np.array([len(t) + 1 for t in texts])
    starts = np.cumsum(sizes) - sizes
    data = np.zeros(sizes.sum(), np.int64)  # 0 ends a text
    for text, start in zip(texts, starts):
        data[start:start + len(text)] = np.frombuffer(text, np.uint8).astype(np.int64) + 1
    order, group = equal_prefixes(data, length)
    owner = np.repeat(np.arange(len(texts)), sizes)
    whole = order + length < (starts + sizes)[owner[order]]
    order, group = order[whole], group[whole]
    if not len(order):
        return []
    spot = places[owner[order]] + order - starts[owner[order]]
    first = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
    several = np.minimum.reduceat(spot, first) != np.maximum.reduceat(spot, first)
    hit = np.sort(order[np.repeat(several, np.diff(np.r_[first, len(order)]))])
    if not len(hit):
        return []
    opens = np.r_[True, (hit[1:] > hit[:-1] + length) | (owner[hit[1:]] != owner[hit[:-1]])]
    begin, end = hit[opens], hit[np.r_[opens[1:], True]] + length
    text = owner[begin]
    return list(zip(text.tolist(), (begin - starts[text]).tolist(), (end - starts[text]).tolist()))


_STRETCH = "row long, sum long, begin int, end int, core long, several boolean, content long"
_RANGE = "row long, sum long, begin int, end int"


def _find_stretches(length: int):
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            cuts = np.cumsum(batch["data"].map(len).to_numpy()) // _BATCH_BYTES
            for _, part in batch.groupby(cuts):
                texts = part["data"].map(bytes).tolist()
                text, begin, end, core, several = stretches(texts, length)
                content = [xxhash.xxh3_64_intdigest(texts[t][a:b]) for t, a, b in
                           zip(text.tolist(), begin.tolist(), end.tolist())]
                yield pd.DataFrame({"row": part["row"].to_numpy()[text], "sum": part["sum"].to_numpy()[text],
                                    "begin": begin, "end": end, "core": core.view(np.int64), "several": several,
                                    "content": np.array(content, np.uint64).view(np.int64)})
    return find


def _compare_shard(length: int):
    def compare(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.drop_duplicates(["row", "sum", "begin", "end"])
        spot = shard.groupby(["row", "sum"]).ngroup().to_numpy() * 2**32 + shard["begin"].to_numpy()
        found = np.array(repeated_ranges(shard["data"].map(bytes).tolist(), spot, length), np.int64).reshape(-1, 3)
        rows = shard.iloc[found[:, 0]]
        return pd.DataFrame({"row": rows["row"], "sum": rows["sum"], "begin": rows["begin"] + found[:, 1],
                             "end": rows["begin"] + found[:, 2]})
    return compare


def _hash_windows(length: int):
    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for r in batch.itertuples():
                data = bytes(r.data)
                yield pd.DataFrame({"row": r.row, "sum": r.sum, "begin": r.begin + np.arange(len(data) - length + 1),
                                    "window": [xxhash.xxh3_128_digest(data[i:i + length])
                                               for i in range(len(data) - length + 1)]})
    return windows


def repeated_spans(keyed: DataFrame, length: int, shard_bytes: int = 1_500_000) -> DataFrame:
    """Ranges (row, sum, begin, end) that together cover all repeated windows of ``keyed`` (row, sum, data).

    Stretches equal to another are repeated as a whole, however many there are;
    one of each kind goes on. Those that differ around a common core are packed
    into shards of about ``shard_bytes`` and compared there. The stretches of a
    core that alone exceeds ten shards are not gathered: their windows are
    hashed and counted one by one, which any number of tasks can share.
    """
    found = keyed.mapInPandas(_find_stretches(length), _STRETCH)
    # Searching twice is cheaper than moving or storing the many stretches with a core of their own.
    common = found.groupBy("core").agg(F.count(F.lit(1)).alias("n"), F.max("several").alias("several"))
    common = common.where("n > 1 or several").select("core")
    repeated = found.join(common, "core").checkpoint()
    kinds = (repeated.groupBy("core", "content")
             .agg(F.count(F.lit(1)).alias("n"), F.max("several").alias("several"), F.min(F.struct("row", "sum", "begin", "end")).alias("one")).checkpoint())
    whole = repeated.join(kinds.where("n > 1").select("core", "content"), ["core", "content"]).select(
        "row", "sum", "begin", "end")

    cores = kinds.groupBy("core").agg(F.count(F.lit(1)).alias("kinds"), F.max("several").alias("several"),
                                      F.sum(F.expr("one.end - one.begin")).alias("bytes"))
    cores = cores.where("kinds > 1 or several").select("core", "bytes").checkpoint()
    total = cores.agg(F.sum("bytes")).first()[0] or 0
    shards = max(1, total // shard_bytes)
    wanted = (kinds.join(cores, "core").select("core", "bytes", "one.*").groupBy("row", "sum")
              .agg(F.collect_list(F.struct("core", "bytes", "begin", "end")).alias("parts")))
    parts = (keyed.join(wanted, ["row", "sum"]).dropDuplicates(["row", "sum"])
             .select("row", "sum", "data", F.explode("parts").alias("p"))
             .select("row", "sum", "p.*", F.expr("substring(data, p.begin + 1, p.end - p.begin)").alias("data"))
             .checkpoint())
    crowded = F.col("bytes") > 10 * shard_bytes
    compared = (parts.where(~crowded).withColumn("shard", F.pmod(F.xxhash64("core"), F.lit(shards)))
                .select("shard", "row", "sum", "begin", "end", "data")
                .groupBy("shard").applyInPandas(_compare_shard(length), _RANGE))
    windows = parts.where(crowded).select("row", "sum", "begin", "data").mapInPandas(
        _hash_windows(length), "row long, sum long, begin int, window binary")
    place = F.struct("row", "sum", "begin")
    twice = windows.groupBy("window").agg(F.min(place).alias("a"), F.max(place).alias("b")).where("a <> b").select("window")
    counted = windows.join(twice, "window").select("row", "sum", "begin", (F.col("begin") + length).alias("end"))
    return whole.unionByName(compared).unionByName(counted)


def _cut(data: bytes, ranges: list) -> tuple[list[dict], bytes]:
    """Maximal removed spans, and the rest."""
    spans: list[list[int]] = []
    for begin, end in sorted(ranges):
        if spans and begin <= spans[-1][1]:
            spans[-1][1] = max(spans[-1][1], end)
        else:
            spans.append([begin, end])
    edges = [0, *(e for span in spans for e in span), len(data)]
    return [{"begin": a, "end": b} for a, b in spans], b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))


def remove_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """Take every byte out of ``docs`` (doc_id, text) that lies in a string of ``length`` bytes found twice.

    The strings may overlap and lie in one document or in two, but never run
    from one into the next; all are judged on the texts as given. Returns
    doc_id, n_bytes, spans (removed, in bytes) and kept (what is left, as bytes)
    for every row. Null texts are empty. Rows with equal id and text count as
    two documents and so remove each other's long strings.
    """
    if length < 2 * CORE:
        raise ValueError(f"length must be at least {2 * CORE}")
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    # Two checksums tell rows apart that share an id.
    keyed = docs.select("doc_id", F.xxhash64("doc_id", text).alias("row"), F.crc32(text).alias("sum"),
                        text.cast("binary").alias("data"))
    ranges = (repeated_spans(keyed.drop("doc_id"), length).groupBy("row", "sum")
              .agg(F.collect_set(F.struct("begin", "end")).alias("ranges")))

    @F.pandas_udf("spans array<struct<begin int, end int>>, kept binary")
    def cut(data: pd.Series, found: pd.Series) -> pd.DataFrame:
        rows = [_cut(bytes(d), [] if r is None else [(x["begin"], x["end"]) for x in r]) for d, r in zip(data, found)]
        return pd.DataFrame(rows, columns=["spans", "kept"])

    return (keyed.join(ranges, ["row", "sum"], "left")
            .select("doc_id", F.octet_length("data").cast("long").alias("n_bytes"), cut("data", "ranges").alias("cut"))
            .select("doc_id", "n_bytes", "cut.*"))

"""Quality rules on repetition inside a text, measured with suffix arrays.

The words of a batch of texts are sorted by what follows them. Neighbours in
that order share the longest repeated passages, which gives every maximal
repeat of a text without comparing its passages with each other.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SYMBOLS = "#*$%&|<>"
_SPACES = " \t\n\x0b\x0c\r"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_covered", "longest_repeat"]
# Characters of the texts sorted together: bounds the memory of a batch.
_BATCH_CHARS = 2_000_000


def suffix_ranks(words: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Suffix array of a word sequence and, for spans of 1, 2, 4, ... words, equal ranks for equal spans.

    Ranks of doubled spans come from pairs of ranks; only suffixes that still
    share their rank with another are sorted again.
    """
    n = len(words)
    order = np.argsort(words, kind="stable")
    first = np.flatnonzero(np.r_[True, words[order][1:] != words[order][:-1]])
    rank = np.empty(n + 1, np.int64)
    rank[order] = np.repeat(first, np.diff(np.r_[first, n]))
    rank[n] = -1
    levels, span = [rank[:n].astype(np.int32)], 1
    while True:
        sizes = np.bincount(rank[:n], minlength=n)
        shared = order[sizes[rank[order]] > 1]
        if not len(shared):
            return order, levels
        group, follow = rank[shared], rank[np.minimum(shared + span, n)]
        key = group * (n + 1) + follow + 1
        by = np.argsort(key, kind="stable")
        shared, group, key = shared[by], group[by], key[by]
        place = np.arange(len(shared))
        group_start = np.maximum.accumulate(np.where(np.r_[True, group[1:] != group[:-1]], place, 0))
        equal_start = np.maximum.accumulate(np.where(np.r_[True, key[1:] != key[:-1]], place, 0))
        order[group + place - group_start] = shared
        rank[shared] = group + equal_start - group_start
        levels.append(rank[:n].astype(np.int32))
        span *= 2


def longest_repeats(words: np.ndarray) -> np.ndarray:
    """For each position, the length of the longest passage from there that also starts elsewhere.

    These are the longest common prefixes with the two neighbours in the
    suffix array, put together from the longest equal spans down.
    """
    n = len(words)
    if n < 2:
        return np.zeros(n, np.int64)
    order, levels = suffix_ranks(words)
    left, right, common = order[:-1].copy(), order[1:].copy(), np.zeros(n - 1, np.int64)
    for power in reversed(range(len(levels))):
        inside = np.maximum(left, right) < n
        same = np.flatnonzero(inside)
        same = same[levels[power][left[same]] == levels[power][right[same]]]
        for side in (left, right, common):
            side[same] += 1 << power
    out = np.zeros(n, np.int64)
    out[order[:-1]] = common
    out[order[1:]] = np.maximum(out[order[1:]], common)
    return out


def covered(repeats: np.ndarray, least: int, most: int | None = None) -> np.ndarray:
    """Marks the words inside repeated passages of at least ``least`` words (cut to ``most``)."""
    starts = np.flatnonzero(repeats >= least)
    lengths = repeats[starts] if most is None else np.minimum(repeats[starts], most)
    change = np.zeros(len(repeats) + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + lengths, -1)
    return np.cumsum(change[:-1]) > 0


def measure(texts: list[str], passage: int) -> list[tuple[int, ...]]:
    """Counts of each text in the order of ``MEASURES``."""
    ids: list[int] = []
    bounds, used = [0], 0
    for text in texts:
        # Every text numbers its words anew, so that none shares a passage with another.
        known: dict[bytes, int] = {}
        ids.extend([known.setdefault(word, used + len(known)) for word in text.encode().split()])
        used += len(known)
        bounds.append(len(ids))
    repeats = longest_repeats(np.array(ids, np.int64))
    in_windows, in_passages = covered(repeats, 3, 3), covered(repeats, passage)
    out = []
    for text, a, b in zip(texts, bounds, bounds[1:]):
        lines = [line for line in text.split("\n") if line.strip(_SPACES)]
        out.append((b - a, len(text) - sum(map(text.count, _SPACES)), sum(map(text.count, SYMBOLS)),
                    len(lines) - len(set(lines)), int(in_windows[a:b].sum()), int(in_passages[a:b].sum()),
                    int(repeats[a:b].max(initial=0))))
    return out


def judge_repetition(docs: DataFrame, passage: int = 10, max_covered: float = 0.3, max_repeat: int = 100,
                     min_words: int = 50, max_repeat_words: float = 0.5) -> DataFrame:
    """Measures and verdict for every row of ``docs`` (doc_id, text).

    n_words and word_chars count words and their characters, n_symbols the
    characters in ``SYMBOLS``, n_dup_lines lines equal to an earlier one,
    n_repeat_words words in three-word windows that occur more than once,
    n_covered words in repeated passages of at least ``passage`` words, and
    longest_repeat the words of the longest passage that occurs twice.

    ``base_failed`` marks texts under ``min_words`` words or with more than
    ``max_repeat_words`` of them in repeated windows. Of the others, ``kept``
    are those with at most ``max_covered`` of their words in repeated passages
    and no repeat over ``max_repeat`` words. A null text counts as empty.
    """

    @F.pandas_udf(", ".join(f"{name} long" for name in MEASURES))
    def measures(texts: pd.Series) -> pd.DataFrame:
        rows, batch, size = [], [], 0
        for text in texts:
            batch.append(text or "")
            size += len(batch[-1])
            if size > _BATCH_CHARS:
                rows.extend(measure(batch, passage))
                batch, size = [], 0
        return pd.DataFrame(rows + measure(batch, passage), columns=MEASURES)

    measured = docs.select("doc_id", measures(F.col("text")).alias("m")).select("doc_id", "m.*")
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeat_words * F.col("n_words"))
    fine = (F.col("n_covered") <= max_covered * F.col("n_words")) & (F.col("longest_repeat") <= max_repeat)
    return measured.withColumn("base_failed", failed).withColumn("kept", ~failed & fine)

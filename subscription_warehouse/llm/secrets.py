"""Finding secrets in texts with patterns and a small convolutional network.

Patterns find assignments to telling names, access keys and long hexadecimal
runs. Every other run of characters that could be a secret is a candidate: the
network reads it with the characters around it and decides. It is written in
numpy and trained on all labelled candidates, in parallel. Its threshold is set on
candidates it has not seen so that it finds a required share of the secrets among them.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subscription_warehouse.session import ensure_checkpoint_dir

# In the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "model")
_ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_.=-])[A-Za-z0-9+/_.=-]{12,}")
_SEGMENT = re.compile(r"[A-Za-z0-9+_-]{12,}")
_BEFORE, _INSIDE, _AFTER = 24, 40, 8
_WIDTH = _BEFORE + _INSIDE + _AFTER
_SPAN, _N_FILTERS = 5, 24

Span = tuple[int, int, str]


def pattern_spans(text: str) -> list[Span]:
    """(start, end, kind) of everything the patterns find, leftmost and non-overlapping per kind."""
    spans = [(*m.span(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    spans += [(*m.span(), "access") for m in _ACCESS.finditer(text)]
    spans += [(*m.span(), "hex") for m in _HEX.finditer(text)]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def candidates(text: str) -> list[tuple[int, int]]:
    """Runs of at least 12 key characters."""
    return [m.span() for m in _CANDIDATE.finditer(text)]


def pieces(text: str, start: int, end: int) -> list[tuple[int, int]]:
    """Parts of a candidate that the network can read whole.

    A long candidate is read in overlapping parts, and once more by the parts of
    its path or dotted name, so that a key among them is also seen alone.
    """
    if end - start <= _INSIDE:
        return [(start, end)]
    return ([(at, at + _INSIDE) for at in (*range(start, end - _INSIDE, _INSIDE // 2), end - _INSIDE)]
            + [m.span() for m in _SEGMENT.finditer(text, start, end) if m.end() - m.start() <= _INSIDE])


def _alphabet() -> np.ndarray:
    """Class of each byte: digits, hexadecimal and other letters by case, and common signs apart."""
    table = np.full(256, 1)
    for label, characters in enumerate(("0123456789", "abcdef", "ghijklmnopqrstuvwxyz", "ABCDEF", "GHIJKLMNOPQRSTUVWXYZ",
                                        " ", "=", ":", "\"'", "/", "+", "-", "_", ".", "\n", ",;", "()[]{}<>"), start=2):
        table[[ord(c) for c in characters]] = label
    return table


_CLASSES, _N_CLASSES = _alphabet(), 20
_N_WEIGHTS = (_SPAN * _N_CLASSES + 2) * _N_FILTERS + 1


def encode_window(text: str, start: int, end: int, context_end: int | None = None,
                  context_start: int | None = None) -> np.ndarray:
    """Character classes around and inside one of a candidate's ``pieces``, 0 where there is no text.

    The characters in front are those up to ``context_end``, by default the piece's start;
    those behind it begin at ``context_start``, by default its end.
    """
    def classes(part: str, width: int, right: bool) -> np.ndarray:
        found = _CLASSES[np.frombuffer(part.encode("latin-1", "replace"), np.uint8)]
        return np.pad(found, (width - len(found), 0) if right else (0, width - len(found)))

    before = start if context_end is None else context_end
    after = end if context_start is None else context_start
    return np.concatenate([classes(text[max(0, before - _BEFORE):before], _BEFORE, True),
                           classes(text[start:end], _INSIDE, False), classes(text[after:after + _AFTER], _AFTER, False)])


class SecretNetwork(NamedTuple):
    """One convolution over character classes, its strongest response per filter, one output."""

    filters: np.ndarray
    shift: np.ndarray
    weights: np.ndarray
    bias: float
    threshold: float


def _responses(filters: np.ndarray, shift: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Response of every filter at every place: the sum of its weights for the ``_SPAN`` classes there.

    Weights of neighbouring classes are added up first, so each place takes three look-ups.
    """
    first, second, third, fourth, fifth = filters.reshape(_SPAN, _N_CLASSES, -1)
    pairs = windows[:, :-1].astype(np.intp) * _N_CLASSES + windows[:, 1:]
    places = windows.shape[1] - _SPAN + 1
    out = np.take((first[:, None] + second).reshape(_N_CLASSES**2, -1), pairs[:, :places], axis=0)
    out += np.take((third[:, None] + fourth).reshape(_N_CLASSES**2, -1), pairs[:, 2:places + 2], axis=0)
    out += np.take(fifth + shift, windows[:, _SPAN - 1:], axis=0)
    return out


def predict(network: SecretNetwork, windows: np.ndarray) -> np.ndarray:
    """Probability of being a secret for each encoded window."""
    out = []
    for i in range(0, len(windows), 64):
        strongest = np.maximum(_responses(network.filters, network.shift, windows[i:i + 64]).max(axis=1), 0)
        out.append(1 / (1 + np.exp(-np.clip(strongest @ network.weights + network.bias, -30, 30))))
    return np.concatenate(out) if out else np.empty(0)


def _weights(learner: np.ndarray, threshold: float = 0.5) -> SecretNetwork:
    """The network within a learner's values."""
    filters, shift, weights, bias = np.split(learner[:_N_WEIGHTS], np.cumsum((_SPAN * _N_CLASSES * _N_FILTERS, _N_FILTERS, _N_FILTERS)))
    return SecretNetwork(filters.reshape(-1, _N_FILTERS), shift, weights, float(bias[0]), threshold)


def new_learner() -> np.ndarray:
    """Random weights, their running slopes and squared slopes, and the number of steps made, in one array."""
    learner = np.zeros(3 * _N_WEIGHTS + 1, np.float32)
    learner[:_N_WEIGHTS] = np.random.default_rng(0).normal(0, 0.1, _N_WEIGHTS)
    learner[_N_FILTERS * _SPAN * _N_CLASSES:][:_N_FILTERS] = learner[_N_WEIGHTS - 1] = 0
    return learner


def learn(learner: np.ndarray, windows: np.ndarray, labels: np.ndarray, share: float, seed: int = 0) -> np.ndarray:
    """The learner after one pass over labelled windows, of which ``share`` are secrets in the whole table."""
    values, speed, scale = learner[:-1].reshape(3, -1).copy()
    step = float(learner[-1])
    order = np.random.default_rng(seed).permutation(len(labels))
    for rows in np.array_split(order, max(1, len(order) // 64)):
        filters, shift, weights, bias, _ = _weights(values)
        response = _responses(filters, shift, windows[rows])
        place = response.argmax(axis=1)
        strongest = np.maximum(np.take_along_axis(response, place[:, None], 1)[:, 0], 0)
        chance = 1 / (1 + np.exp(-np.clip(strongest @ weights + bias, -30, 30)))
        # Both kinds weigh the same however rare one is.
        error = (chance - labels[rows]) * np.where(labels[rows] == 1, 0.5 / share, 0.5 / (1 - share)) / len(rows)
        back = error[:, None] * weights * (strongest > 0)
        # Each filter learns from the classes at its strongest place only.
        classes = windows[rows[:, None, None], place[:, None] + np.arange(_SPAN)[:, None]]
        weight = (np.arange(_SPAN)[:, None] * _N_CLASSES + classes) * _N_FILTERS + np.arange(_N_FILTERS)
        slope = np.concatenate([np.bincount(weight.ravel(), np.repeat(back[:, None], _SPAN, axis=1).ravel(), filters.size),
                                back.sum(0), strongest.T @ error, error.sum(keepdims=True)]).astype(np.float32)
        step += 1
        speed = 0.9 * speed + 0.1 * slope
        scale = 0.99 * scale + 0.01 * slope**2
        values = values - 0.01 * (speed / (1 - 0.9**step)) / (np.sqrt(scale / (1 - 0.99**step)) + 1e-8)
    return np.concatenate([values, speed, scale, [step]]).astype(np.float32)


def train(windows: np.ndarray, labels: np.ndarray, epochs: int = 12) -> SecretNetwork | None:
    """Train on labelled windows in memory. None without labels of both kinds."""
    if not 0 < labels.sum() < len(labels):
        return None
    learner = new_learner()
    for epoch in range(epochs):
        learner = learn(learner, windows, labels, labels.mean(), epoch)
    return _weights(learner)


def labelled_candidates(docs: DataFrame) -> DataFrame:
    """Candidates (window, secret) of ``docs``, labelled by the patterns.

    Those that belong to an assignment or access key are secrets, those that no
    pattern touches are not, and hexadecimal runs alone are left out. Half of
    the secrets are shown as if they stood where their assignment begins, without
    the word that gives it away, so that the network has to judge the value.
    """
    def collect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                spans = pattern_spans(text)
                sure = [s for s in spans if s[2] != "hex"]
                for first, last, start, end in ((*run, *piece) for run in candidates(text) for piece in pieces(text, *run)):
                    secret = next((a for a, b, _ in sure if a < end and start < b), None)
                    if secret is not None or not any(a < end and start < b for a, b, _ in spans):
                        bare = secret is not None and zlib.crc32(text[start:end].encode()) % 2
                        window = encode_window(text, start, end, min(secret, first) if bare else first, last)
                        rows.append((window.astype(np.uint8).tobytes(), int(secret is not None)))
            yield pd.DataFrame(rows, columns=["window", "secret"])

    return docs.select("text").where("text is not null").mapInPandas(collect, "window binary, secret int")


def _read_windows(batch: pd.DataFrame) -> np.ndarray:
    return np.frombuffer(b"".join(map(bytes, batch["window"])), np.uint8).reshape(-1, _WIDTH)


def _learn_everywhere(fit: DataFrame, learner: np.ndarray, share: float) -> np.ndarray:
    """Let every partition go on from ``learner`` over its own rows, and average what they learnt."""
    def one_pass(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        mine, rows = learner, 0
        for batch in batches:
            if len(batch):
                mine = learn(mine, _read_windows(batch), batch["secret"].to_numpy(np.float32), share, int(learner[-1]))
                rows += len(batch)
        if rows:
            yield pd.DataFrame({"place": np.arange(len(mine)), "value": mine.astype(float) * rows, "rows": rows})

    means = (fit.mapInPandas(one_pass, "place int, value double, rows long").groupBy("place")
             .agg((F.sum("value") / F.sum("rows")).alias("value")).toPandas().sort_values("place"))
    return means["value"].to_numpy(np.float32)


def _threshold(kept: DataFrame, network: SecretNetwork, recall: float) -> float:
    """One half, or as much lower as it takes to find ``recall`` of the secrets in ``kept``, in steps of 1/10000."""
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"level": np.floor(predict(network, _read_windows(batch)) * 10000).astype(int)})

    levels = kept.where("secret = 1").select("window").mapInPandas(score, "level int").groupBy("level").count().toPandas()
    if levels.empty:
        return 0.5
    levels = levels.sort_values("level", ascending=False)
    enough = levels["count"].cumsum() >= recall * levels["count"].sum()
    return min(0.5, float(levels["level"][enough].iloc[0]) / 10000)


def fit_network(labelled: DataFrame, recall: float = 0.95, epochs: int = 12, rows_per_learner: int = 20000) -> SecretNetwork | None:
    """Train on three quarters of all distinct labelled windows and set the threshold on the rest.

    In each epoch learners with about ``rows_per_learner`` windows each go over
    their share at the same time and are then averaged, so every window counts at any
    size. None without labels of both kinds.
    """
    ensure_checkpoint_dir(labelled.sparkSession)
    # In the order of their hashes, windows of both kinds are mixed, and the same in every run.
    windows = (labelled.groupBy("window").agg(F.max("secret").alias("secret")).withColumn("hash", F.xxhash64("window"))
               .sortWithinPartitions("hash", "window")
               .select("window", "secret", (F.pmod("hash", F.lit(4)) == 0).alias("kept")).checkpoint())
    fit = windows.where("not kept")
    counts = {row["secret"]: row["count"] for row in fit.groupBy("secret").count().collect()}
    if len(counts) < 2:
        return None
    total = sum(counts.values())
    fit = fit.coalesce(max(1, total // rows_per_learner))
    learner = new_learner()
    for _ in range(epochs):
        learner = _learn_everywhere(fit, learner, counts[1] / total)
    network = _weights(learner)
    return network._replace(threshold=_threshold(windows.where("kept"), network, recall))


def all_spans(text: str, network: SecretNetwork | None) -> list[Span]:
    """Pattern spans and the candidates outside them that the network takes for secrets."""
    spans = pattern_spans(text)
    if network is not None:
        free = [(s, e) for s, e in candidates(text) if not any(a < e and s < b for a, b, _ in spans)]
        if free:
            parts = [pieces(text, s, e) for s, e in free]
            chances = predict(network, np.array([encode_window(text, *piece, *run) for run, part in zip(free, parts)
                                                 for piece in part]))
            # A candidate is as likely a secret as its most suspicious piece.
            highest = np.maximum.reduceat(chances, np.cumsum([0] + [len(part) for part in parts[:-1]]))
            spans += [(s, e, "model") for (s, e), c in zip(free, highest) if c >= network.threshold]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def find_secrets(docs: DataFrame, network: SecretNetwork | None) -> DataFrame:
    """One row (doc_id, spans) per row of ``docs``; spans are (kind, start, end) in order of start.

    Positions count characters and ends are exclusive. Null texts have no spans.
    """
    @F.pandas_udf("array<struct<kind string, start int, end int>>")
    def scan(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": k, "start": s, "end": e} for s, e, k in all_spans(t or "", network)] for t in texts],
                         dtype=object)

    return docs.select("doc_id", scan(F.col("text")).alias("spans"))

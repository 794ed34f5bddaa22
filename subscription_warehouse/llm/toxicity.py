"""Toxicity scores from boosted trees over a few dense features.

A text is described by how densely it uses words of a lexicon, how often those
stand next to a second-person pronoun, and by its share of capitals,
punctuation and letters hidden behind digits or symbols. The lexicon joins a
short given list with word stems that labelled texts show to be toxic, in any
language. An isotonic fit on texts the trees have not seen turns their output
into probabilities.
"""

from __future__ import annotations

import math
from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subscription_warehouse.session import ensure_checkpoint_dir

INSULTS = frozenset("idiot idiots moron morons stupid loser losers scum trash worthless pathetic disgusting clown dumb "
                    "fool imbecile jerk vermin filth".split())
SECOND_PERSON = frozenset("you your youre yours u ur du dich dir dein deine ihr tu te toi ton ta tes vous votre vos "
                          "tú ti tus usted ustedes vosotros".split())
# Stems are the first letters of a word, in several lengths.
STEM_LETTERS = (4, 5, 6, 7)
_PUNCTUATION = "!\"#%&'()*+,-./:;<=>?[\\]^_`{|}~¡¿"
# Digits and symbols that stand for letters, and punctuation, which is dropped.
_PLAIN = str.maketrans("01345@$7", "oieasast", _PUNCTUATION)
_IS_PUNCTUATION, _IS_LETTER, _IS_DISGUISE = (np.zeros(256, bool) for _ in range(3))
_IS_PUNCTUATION[[ord(c) for c in _PUNCTUATION if ord(c) < 128]] = True
_IS_LETTER[[*range(65, 91), *range(97, 123)]] = True
_IS_DISGUISE[[ord(c) for c in "01345@$7*"]] = True


@cache
def _heads(stems: frozenset[str]) -> frozenset[str]:
    """First letters of everything in the lexicon, which rule out most words at once."""
    return frozenset(word[:STEM_LETTERS[0]] for word in stems | INSULTS)


def features(text: str | None, stems: frozenset[str]) -> list[float]:
    """Dense description of a text; all zeros without any word."""
    text = text or ""
    words = text.lower().translate(_PLAIN).split()
    if not words:
        return [0.0] * 9
    heads = _heads(stems)
    hits = [i for i, word in enumerate(words) if word[:STEM_LETTERS[0]] in heads
            and (word in INSULTS or any(word[:n] in stems for n in STEM_LETTERS))]
    addressed = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - 3):i + 4]) for i in hits)
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    letter = _IS_LETTER[raw]
    hidden = letter[:-2] & _IS_DISGUISE[raw[1:-1]] & letter[2:]
    return [len(hits) / len(words), math.log1p(len(hits)), float(len({words[i] for i in hits})),
            sum(words[i] in INSULTS for i in hits) / len(words), addressed / len(words),
            float(((raw >= 65) & (raw <= 90)).mean()), float(_IS_PUNCTUATION[raw].mean()),
            float(hidden.sum()) / len(words), math.log1p(len(words))]


def feature_vector(text: Column, stems: frozenset[str]) -> Column:
    @F.pandas_udf("array<double>")
    def describe(texts: pd.Series) -> pd.Series:
        return pd.Series([features(t, stems) for t in texts], dtype=object)

    return array_to_vector(describe(text))


def toxic_stems(labelled: DataFrame, evidence: float = 9.0, most: int = 2000) -> frozenset[str]:
    """Word beginnings that mostly occur in texts labelled toxic: at most ``most``.

    A stem's evidence is the log-likelihood gained by giving it a toxic rate of
    its own instead of the overall one; each distinct text counts once.
    """
    words = F.split(F.translate(F.lower("text"), _PUNCTUATION, ""), r"\s+")
    stems = labelled.select("toxic", F.explode(F.array_distinct(
        F.flatten(F.transform(words, lambda w: F.array(*[F.substring(w, 1, n) for n in STEM_LETTERS]))))).alias("stem")
    ).where(F.length("stem") >= STEM_LETTERS[0])
    overall = labelled.agg(F.avg("toxic")).first()[0]
    if not overall or overall == 1:
        return frozenset()
    counted = stems.groupBy("stem").agg(F.count(F.lit(1)).alias("n"), F.sum("toxic").alias("bad"))
    rate = F.col("bad") / F.col("n")
    good = F.col("n") - F.col("bad")
    gain = (F.col("bad") * F.log(rate / overall)
            + F.when(good > 0, good * F.log((1 - rate) / (1 - overall))).otherwise(0.0))
    found = (counted.where(rate > 0.5).withColumn("gain", gain).where(F.col("gain") >= evidence)
             .orderBy(F.desc("gain"), "stem").limit(most).collect())
    return frozenset(r["stem"] for r in found)


class ToxicityModel(NamedTuple):
    """Fitted lexicon, trees and calibration; without trees every text scores ``base_rate``."""

    stems: frozenset[str]
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    base_rate: float


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> ToxicityModel:
    """Learn from the texts of ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic) marks 0 or 1.

    At most ``max_rows`` labels are used, chosen by a hash of their id. Equal
    texts count once, with their highest label. Lexicon and trees learn from
    three quarters of the texts, the calibration from the rest.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    chosen = (labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    # Bounded by max_rows.
    texts = (docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")
             .groupBy("text").agg(F.max("toxic").alias("toxic"))
             .withColumn("seen", F.pmod(F.xxhash64("text"), F.lit(4)) > 0).coalesce(8).checkpoint())
    seen = texts.where("seen")
    stems = toxic_stems(seen)
    described = texts.select(feature_vector(F.col("text"), stems).alias("features"),
                             F.col("toxic").cast("double").alias("label"), "seen",
                             F.xxhash64("text").alias("spot")).checkpoint()
    # A few numbers for each of at most max_rows texts, in a fixed order so that refitting gives the same trees.
    described = described.coalesce(1).sortWithinPartitions("spot").checkpoint()
    counts = {(r["seen"], r["label"]): r["count"] for r in described.groupBy("seen", "label").count().collect()}
    total = sum(counts.values())
    base_rate = sum(n for (_, label), n in counts.items() if label) / total if total else 0.0
    if not counts.get((True, 0.0)) or not counts.get((True, 1.0)):
        return ToxicityModel(stems, None, None, base_rate)
    trees = GBTClassifier(maxIter=20, maxDepth=3, stepSize=0.3, seed=7).fit(described.where("seen"))
    if not counts.get((False, 0.0)) or not counts.get((False, 1.0)):
        return ToxicityModel(stems, trees, None, base_rate)
    unseen = trees.transform(described.where("not seen")).select(
        "label", vector_to_array("probability")[1].alias("raw"))
    calibration = IsotonicRegression(featuresCol="raw", labelCol="label", predictionCol="score").fit(unseen)
    return ToxicityModel(stems, trees, calibration, base_rate)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """One row (doc_id, score) per row of ``docs``; only the text is looked at.

    Null, empty and blank texts are scored like any other.
    """
    if model.trees is None:
        return docs.select("doc_id", F.lit(model.base_rate).alias("score"))
    described = docs.select("doc_id", feature_vector(F.col("text"), model.stems).alias("features"))
    raw = model.trees.transform(described).select("doc_id", vector_to_array("probability")[1].alias("raw"))
    if model.calibration is None:
        return raw.withColumnRenamed("raw", "score")
    scored = model.calibration.transform(raw)
    return scored.select("doc_id", F.least(F.greatest("score", F.lit(0.0)), F.lit(1.0)).alias("score"))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """``docs`` without the texts that score ``threshold`` or more."""
    if model.trees is None:
        return docs.where(F.lit(model.base_rate < threshold))
    kept = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc_id"), "text")
    return score_toxicity(kept, model).where(F.col("score") < threshold).select("doc_id.*")

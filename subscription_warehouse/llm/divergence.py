"""How far the sources of a corpus differ in what they say.

Every source is a column of term probabilities over its language's vocabulary.
Most terms are rare, so once terms with equal counts stand together such a
column is a few runs of equal values. Two sources are compared run by run: the
divergence of a stretch in which both are constant is worked out once and
multiplied by its length. All arithmetic is in whole numbers, so results are exact.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subscription_warehouse.session import ensure_checkpoint_dir

# Probabilities are in units of a billionth, each count raised by two.
SCALE, RAISED = 1_000_000_000, 2

# A to Z in lower case; other ASCII characters end a term, all else is part of one.
_TERM_BYTES = bytes(b if b >= 128 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))
# Distinct terms that a task adds up before it passes them on.
_HELD = 400_000


def _term_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, source, term, n, n_docs), added up within the task as far as memory allows."""
    n, n_docs = defaultdict(Counter), defaultdict(Counter)

    def counted() -> Iterator[pa.RecordBatch]:
        for (lang, source), terms in n.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(terms), pa.string()), pa.array([source] * len(terms), pa.string()),
                 pa.array(list(terms), pa.binary()).cast(pa.string()), pa.array(list(terms.values()), pa.int64()),
                 pa.array([n_docs[lang, source][t] for t in terms], pa.int64())],
                ["lang", "source", "term", "n", "n_docs"])

    for batch in batches:
        langs, sources = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        for lang, source, text in zip(langs, sources, batch.column(2)):
            terms = text.as_py().translate(_TERM_BYTES).split()
            n[lang, source].update(terms)
            n_docs[lang, source].update(set(terms))
        if sum(map(len, n.values())) > _HELD:
            yield from counted()
            n.clear()
            n_docs.clear()
    yield from counted()


def _probability(n: Column, total: Column, vocabulary: Column) -> Column:
    """Smoothed share of a term, in billionths and at least one."""
    part = (n + RAISED).cast("decimal(20,0)") * F.lit(SCALE)
    return 1 + F.call_function("div", part, total + RAISED * vocabulary)


def _difference(p, q):
    """Divergence of two probabilities, as columns or numpy arrays of whole numbers."""
    return (p - q) * (p - q), p + q


def _compare_runs(columns: np.ndarray) -> np.ndarray:
    """Summed divergence of every pair of columns, one row for each pair of ``np.triu_indices``."""
    # Sorted by the fullest columns first, equal values stand together.
    fullness = [np.count_nonzero(c != c.min()) if len(c) else 0 for c in columns]
    columns = columns[:, np.lexsort(columns[np.argsort(fullness, kind="stable")])]
    begins = np.ones(columns.shape, bool)
    begins[:, 1:] = columns[:, 1:] != columns[:, :-1]
    sums = []
    for a, b in zip(*np.triu_indices(len(columns), 1)):
        runs = np.flatnonzero(begins[a] | begins[b])
        above, below = _difference(columns[a, runs], columns[b, runs])
        sums.append(int((above // below * np.diff(runs, append=columns.shape[1])).sum()))
    return np.array(sums, np.int64)


def _compare_block(terms: pd.DataFrame, sources: pd.DataFrame) -> pd.DataFrame:
    """Divergence of every pair of a language's sources over some of its terms."""
    sources = sources.sort_values("source", ignore_index=True)
    row = pd.Series(sources.index, sources["source"])[terms["source"]].to_numpy()
    term, names = pd.factorize(terms["term"])
    columns = np.repeat(sources["absent"].to_numpy(np.int64)[:, None], len(names), axis=1)
    columns[row, term] = terms["p"]
    a, b = np.triu_indices(len(sources), 1)
    names = sources["source"].to_numpy()
    value = _compare_runs(columns) if len(terms) else np.zeros(len(a), np.int64)
    return pd.DataFrame({"lang": sources["lang"].iloc[0] if len(sources) else "", "a": names[a], "b": names[b], "value": value})


def source_divergence(docs: DataFrame, min_docs: int = 10, top_terms: int = 10, block_cells: int = 2_000_000) -> DataFrame:
    """Compare the sources of ``docs`` (lang, source, text) within each language.

    Returns lang, source, part, item, value and rank (from 1, greatest value
    first, then by item). Part ``pair`` has every other source of the
    language with the divergence between the two. Part ``term`` has the
    ``top_terms`` terms that set the source apart from the whole language.

    Terms count if ``min_docs`` documents of the language hold them. The
    vocabulary is compared in blocks of about ``block_cells`` terms times
    sources, so a task's memory does not grow with the corpus. Null texts,
    languages and sources are empty ones; a source without terms is compared, too.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")],
                        F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    # Dealt by term once, the counts serve whole languages and their sources without another shuffle or sort.
    counts = (texts.mapInArrow(_term_counts, "lang string, source string, term string, n long, n_docs long")
              .repartition("lang", "term"))
    # Both sides of the join use the same columns, the source included, so that Spark reads the texts only once.
    in_docs = F.sum(F.when(F.col("source").isNotNull(), F.col("n_docs")))
    vocabulary = (counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), in_docs.alias("lang_docs"))
                  .where(F.col("lang_docs") >= min_docs))
    kept = (counts.join(vocabulary.hint("shuffle_hash"), ["lang", "term"]).groupBy("lang", "term", "source")
            .agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"), F.max("lang_n").alias("lang_n")).checkpoint())

    languages = (kept.groupBy("lang", "term").agg(F.max("lang_n").alias("lang_n"))
                 .groupBy("lang").agg(F.sum("lang_n").alias("lang_total"), F.count(F.lit(1)).alias("vocabulary")))
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = texts.select("lang", "source").distinct()
    sizes = sources.groupBy("lang").agg(F.count(F.lit(1)).alias("n_sources"))
    zero = F.lit(0).cast("long")
    sources = (sources.join(totals, ["lang", "source"], "left").join(sizes, "lang").join(languages, "lang", "left")
               .select("lang", "source", F.coalesce("total", zero).alias("total"), "lang_total",
                       F.coalesce("vocabulary", zero).alias("vocabulary"),
                       F.greatest(F.ceil(F.coalesce("vocabulary", zero) * F.col("n_sources") / block_cells), F.lit(1))
                       .cast("int").alias("blocks")).checkpoint())
    shares = (kept.join(sources, ["lang", "source"])
              .withColumns({"p": _probability(F.col("n"), F.col("total"), F.col("vocabulary")),
                            "q": _probability(F.col("lang_n"), F.col("lang_total"), F.col("vocabulary"))}))

    blocks = shares.select("lang", F.pmod(F.xxhash64("term"), F.col("blocks")).cast("int").alias("block"), "source", "term", "p")
    absent = F.when(F.col("vocabulary") > 0, _probability(zero, F.col("total"), F.greatest("vocabulary", F.lit(1)))).otherwise(0)
    columns = sources.select("lang", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "source",
                             absent.alias("absent"))
    compared = (blocks.groupBy("lang", "block").cogroup(columns.groupBy("lang", "block"))
                .applyInPandas(_compare_block, "lang string, a string, b string, value long")
                .groupBy("lang", "a", "b").agg(F.sum("value").alias("value")))
    pairs = compared.select("lang", F.inline(F.array(
        F.struct(F.col("a").alias("source"), F.col("b").alias("item")),
        F.struct(F.col("b").alias("source"), F.col("a").alias("item")))), "value")

    above, below = _difference(F.col("p"), F.col("q"))
    typical = shares.where("p > q").select("lang", "source", F.col("term").alias("item"),
                                           F.call_function("div", above, below).alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))

    def ranked(rows: DataFrame, part: str) -> DataFrame:
        return rows.withColumn("rank", rank).select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank")

    return ranked(pairs, "pair").unionByName(ranked(typical, "term").where(F.col("rank") <= top_terms))

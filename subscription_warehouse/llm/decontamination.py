"""Finding benchmark questions in a corpus, re-parameterised copies included.

Numbers, names and units are replaced with typed placeholders, so that "Ann has
3 kg" and "Bob has 7 lb" share one template. Windows of template words are
hash-joined with those of the benchmark. A copy counts only if its placeholders
are filled consistently: wherever the question repeats a value, the copy must
repeat one too. Everything is built from SQL functions.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subscription_warehouse.session import ensure_checkpoint_dir

# Units that may follow a number.
UNITS = ("mm", "cm", "m", "km", "in", "ft", "yd", "mi", "mg", "g", "kg", "t", "oz", "lb", "lbs", "ml", "l", "s", "ms",
         "min", "h", "hr", "hrs", "seconds", "minutes", "hours", "days", "weeks", "months", "years", "meters",
         "metres", "kilometers", "kilometres", "miles", "feet", "inches", "grams", "kilograms", "pounds", "ounces",
         "liters", "litres", "gallons", "percent", "dollars", "cents", "euros", "usd", "eur", "%", "€", "£")

# Control characters mark where the value of a number, unit or name begins and ends.
_NUMBER, _UNIT, _NAME, _END = "\x01", "\x02", "\x03", "\x04"
# Each pattern looks for its first character before it looks back, which most characters do not pass.
_QUANTITY = (r"(?=[$€£\p{Nd}])(?<![\p{L}\p{N}])[$€£]?(\p{Nd}+(?:[.,:/]\p{Nd}+)*)(?:[ -]?((?i:" + "|".join(UNITS)
             + r"))(?![\p{L}\p{N}]))?")
_PROPER = r"(?=\p{Lu})(?<![\p{L}\x02])\p{Lu}\p{Ll}+(?!\p{L})"

# Capitalised at the start of a question, but not names.
QUESTION_WORDS = (
    "who", "whom", "whose", "what", "when", "where", "which", "why", "how",
    "wer", "wen", "wem", "wessen", "was", "wann", "wo", "welche", "welcher", "welches", "warum", "wie", "wieviel",
    "qui", "que", "quel", "quelle", "quels", "quelles", "quand", "où", "pourquoi", "comment", "combien",
    "quién", "quiénes", "qué", "cuál", "cuáles", "cuándo", "dónde", "cómo", "cuánto", "cuánta", "cuántos", "cuántas")

# Thai to Lao, Burmese, Khmer, Japanese and Chinese characters.
_SPACELESS = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}"
# Most characters are plain letters, so these are tried first here and below.
_WORD = (rf"[a-z0-9[\p{{L}}\p{{M}}\p{{N}}&&[^{_SPACELESS}]]]+|[{_SPACELESS}+=×÷]"
         r"|(?=[-*/^])(?<=\p{N}\s?)[-*/^](?=\s?\p{N})")


def marked_text(text: Column) -> Column:
    """Text without punctuation in which numbers, units and names stand between marks.

    Marked values are attached to the word that follows them, so that each
    space-separated word is an ordinary word with the values before it.
    """
    plain = F.regexp_replace(F.coalesce(text, F.lit("")), f"[{_NUMBER}-{_END}]+", "")
    quantities = F.regexp_replace(plain, _QUANTITY, f"{_NUMBER}$1{_END}{_UNIT}$2{_END}")
    names = F.regexp_replace(F.replace(quantities, F.lit(_UNIT + _END), F.lit("")), _PROPER, f"{_NAME}$0{_END}")
    words = F.regexp_replace(names, r"[^a-zA-Z \p{L}\p{N}\s\x01-\x04]+", "")
    # Single spaces stay as they are, only other white space is replaced.
    return F.lower(F.trim(F.regexp_replace(F.regexp_replace(words, r"\x04\s+", _END), r"(?:[^\S ]| \s)\s*", " ")))


def template(marked: Column) -> Column:
    """Words of a marked text with only the types of its values left."""
    return F.split(F.regexp_replace(marked, r"([\x01-\x03])[^\x04]*\x04", "$1"), " ")


def verbatim_words(text: Column) -> Column:
    """Words in lower case, arithmetic signs included; scripts without spaces give one word per character."""
    lowered = F.replace(F.lower(F.coalesce(text, F.lit(""))), F.lit("ß"), F.lit("ss"))
    return F.regexp_extract_all(lowered, F.lit(_WORD), F.lit(0))


def _named(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _run_hashes(hashes: Column, span: int) -> Column:
    """Hash of every run of ``span`` hashes, built from runs that grow up to twice as long at each step."""
    def joined(runs: Column, step: int) -> Column:
        return _named(runs, lambda r: F.zip_with(r, F.slice(r, step + 1, F.size(r)), lambda a, b: F.xxhash64(a, b)))

    length = 1
    while length < span:
        # Two runs that meet or overlap fix the whole run from the first to the last of them.
        step = min(length, span - length)
        hashes, length = joined(hashes, step), length + step
    # The last runs would reach beyond the end.
    return _named(hashes, lambda r: F.slice(r, 1, F.greatest(F.size(r) - (span - 1), F.lit(0))))


def _windows(marked: Column, spans: list[int]) -> Column:
    """(at, hash) of every run of template words as long as one of ``spans``, each at least 2.

    Values before a run's first word are left out of its hash, as they may belong to the text in front.
    """
    def runs(hashes: Column, span: int) -> Column:
        later = F.slice(hashes["full"], 2, F.size(hashes["full"]))
        return F.transform(_named(_run_hashes(later, span - 1), lambda rest: F.zip_with(
            F.slice(hashes["bare"], 1, F.size(rest)), rest, lambda first, others: F.xxhash64(first, others))),
            lambda run, i: F.struct(i.alias("at"), run.alias("hash")))

    return _named(template(marked), lambda words: _named(
        F.struct(F.transform(words, lambda w: F.xxhash64(w)).alias("full"),
                 F.transform(words, lambda w: F.xxhash64(F.when(w < _END, F.ltrim(w, F.lit(_NUMBER + _UNIT + _NAME)))
                                                         .otherwise(w))).alias("bare")),
        lambda hashes: F.concat(*[runs(hashes, s) for s in spans])))


def _verbatim_windows(words: Column, span: int) -> Column:
    """Hash of every run of ``span`` words."""
    return _run_hashes(F.transform(words, lambda w: F.xxhash64(w)), span)


def _values(words: Column) -> Column:
    """Typed values before and inside some words of a marked text."""
    return F.regexp_extract_all(F.array_join(words, " "), F.lit(r"([\x01-\x03][^\x04]*)\x04"), F.lit(1))


def _value_pairs(item_text: Column, run: Column, item_at: Column, span: Column) -> Column:
    """(asked, found) for the item's values in a run, and for those before its first and after its last word.

    ``run`` has the document's words and the one after them. ``found`` is null where the document has no value.
    """
    def zipped(asked: Column, found: Column) -> Column:
        return F.arrays_zip(asked.alias("asked"), found.alias("found"))

    def pairs(item: Column) -> Column:
        # The values nearest to the first word belong together, so they are counted from there.
        before = zipped(F.reverse(_values(F.slice(item, 1, F.when(item_at == 0, 1).otherwise(0)))),
                        F.reverse(_values(F.slice(run, 1, 1))))
        inside = zipped(_values(F.slice(item, item_at + 2, span - 1)), _values(F.slice(run, F.lit(2), span - 1)))
        last = F.slice(item, item_at + span + 1, 1)
        after = zipped(_values(F.filter(last, lambda w: w.endswith(_END))), _values(F.slice(run, span + 1, F.lit(1))))
        return F.filter(F.concat(before, inside, after), lambda pair: pair["asked"].isNotNull())

    return _named(F.split(item_text, " "), pairs)


def _find_verbatim(docs: DataFrame, items: DataFrame, window: int, small: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """(doc_id, item_id, covered) where a document has runs of the item's own words."""
    items = (items.where(F.size("words") > 0)
             .withColumn("length", F.least(F.size("words"), F.lit(window))).checkpoint())
    spans = sorted(r["length"] for r in items.select("length").distinct().collect())  # at most ``window`` lengths
    if not spans:
        return docs.select("doc_id").limit(0).join(items.select("item_id"), F.lit(False)).withColumn("covered", F.lit(0.0))
    wanted = functools.reduce(DataFrame.unionByName, [
        items.where(F.col("length") == span).select(
            "item_id", F.explode(F.array_distinct(_verbatim_windows(F.col("words"), span))).alias("hash"))
        for span in spans]).checkpoint()
    runs = _named(verbatim_words(F.col("text")), lambda words: F.array_distinct(
        F.concat(*[_verbatim_windows(words, span) for span in spans])))
    sizes = wanted.groupBy("item_id").agg(F.count(F.lit(1)).alias("runs"))
    return (docs.where("doc_id is not null").select("doc_id", F.explode(runs).alias("hash")).join(small(wanted), "hash")
            .groupBy("doc_id", "item_id").agg(F.countDistinct("hash").alias("seen")).join(small(sizes), "item_id")
            .select("doc_id", "item_id", (F.col("seen") / F.col("runs")).alias("covered")))


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 8, min_share: float = 0.25,
                       max_conflicts: float = 0.2, broadcast_rows: int = 1_000_000) -> DataFrame:
    """Pairs (doc_id, item_id) where a document holds a benchmark item or a re-parameterised copy.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text. Runs of
    ``window`` template words are compared; an item with fewer words is
    compared as a whole if it has at least three. Matches at the same distance
    between document and item form one copy, which counts if at most
    ``max_conflicts`` of the item's distinct values stand for several values in
    it. A copy of an item compared as a whole must also have all its values and
    keep its question words, or "Paris is the capital of France" would be a
    copy of "What is the capital of France?". A pair is returned if such copies
    cover ``min_share`` of the item's runs.

    Runs of ``window`` of the item's own words are compared too, so that
    verbatim copies are found in any letter case; an item with fewer words is
    compared as a whole, however short. One such run is enough, whatever share
    of the item it is, as it may be the question at the end of a long passage.

    ``covered`` is the share of the item's runs that was found, ``reworded``
    tells whether any value differs from the item's.

    Tables that follow from the benchmark or from matches alone are broadcast
    up to ``broadcast_rows`` rows and joined by shuffle beyond. Null and empty
    texts match nothing, nor do rows with a null id; rows that repeat an id are
    searched together.
    """
    ensure_checkpoint_dir(docs.sparkSession)

    def small(rows: DataFrame) -> DataFrame:
        return F.broadcast(rows) if rows.count() <= broadcast_rows else rows

    items = (benchmark.where("item_id is not null").dropDuplicates(["item_id"])
             .select("item_id", marked_text(F.col("text")).alias("item_text"), verbatim_words(F.col("text")).alias("words"))
             .checkpoint())
    verbatim = _find_verbatim(docs, items, window, small).withColumn("reworded", F.lit(False))
    reworded = _find_templates(docs, items.drop("words"), window, max_conflicts, small)
    return (reworded.where(F.col("covered") >= min_share).unionByName(verbatim)
            .groupBy("doc_id", "item_id").agg(F.max("covered").alias("covered"), F.max("reworded").alias("reworded")))


def _find_templates(docs: DataFrame, items: DataFrame, window: int, max_conflicts: float,
                    small: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """(doc_id, item_id, covered, reworded) where a document has consistent copies of runs of the item's template."""
    # Values at the end of an item have no word after them.
    n_words = F.size(F.split("item_text", " ")) - F.col("item_text").endswith(_END).cast("int")
    items = items.withColumn("span", F.least(n_words, F.lit(window))).where("span >= 3").checkpoint()
    spans = sorted(r["span"] for r in items.select("span").distinct().collect())  # at most ``window`` lengths
    if not spans:
        return docs.select("doc_id").limit(0).join(items.select("item_id"), F.lit(False)).select(
            "doc_id", "item_id", F.lit(0.0).alias("covered"), F.lit(False).alias("reworded"))
    words_only = F.regexp_replace("item_text", r" ?(?:[\x01-\x03][^\x04]*\x04)+$", "")
    wanted = functools.reduce(DataFrame.unionByName, [
        items.where(F.col("span") == span)
        .select("item_id", "span", F.inline(_windows(words_only, [span])).alias("item_at", "hash"))
        for span in spans]).checkpoint()

    marked = docs.where("doc_id is not null").select("doc_id", marked_text(F.col("text")).alias("doc_text"))
    matches = (marked.select("doc_id", F.inline(_windows(F.col("doc_text"), spans)))
               .join(small(wanted), "hash")
               .select("doc_id", "item_id", "at", "item_at", "span", (F.col("at") - F.col("item_at")).alias("shift"))
               .checkpoint())
    held = small(matches.select("doc_id").distinct())
    # A document's runs are cut out together, so its text is split once, however often it matches.
    spots = matches.groupBy("doc_id").agg(F.collect_set(F.struct("at", "span")).alias("spots"))
    runs = (marked.join(held, "doc_id", "left_semi").join(spots, "doc_id")
            .select("doc_id", F.inline(_named(F.split("doc_text", " "), lambda words: F.transform(
                "spots", lambda s: F.struct(s["at"].alias("at"), s["span"].alias("span"),
                                            F.slice(words, s["at"] + 1, s["span"] + 1).alias("run")))))))
    copy = ["doc_id", "item_id", "shift"]
    asked, found = F.col("value.asked"), F.col("value.found")
    fits = F.coalesce(F.substring(asked, 1, 1) == F.substring(found, 1, 1), F.lit(False))
    changed = F.substring(asked, 2, 99).isin(*QUESTION_WORDS) & (asked != found)
    pairs = (matches.join(runs, ["doc_id", "at", "span"]).join(small(items.select("item_id", "item_text")), "item_id")
             .select(*copy, (F.col("span") < window).alias("whole"), F.explode(_value_pairs(
                 F.col("item_text"), F.col("run"), F.col("item_at"), F.col("span"))).alias("value"))
             .where(fits | F.col("whole"))
             .select(*copy, asked.alias("asked"), found.alias("found"), (F.col("whole") & (~fits | changed)).alias("broken")))
    slots = pairs.groupBy(*copy, "asked").agg(
        F.min("found").alias("low"), F.max("found").alias("high"), F.max("broken").alias("broken"))
    judged = slots.groupBy(*copy).agg(
        F.avg(F.when(F.col("low").eqNullSafe(F.col("high")), 0.0).otherwise(1.0)).alias("conflicts"),
        F.max((F.col("low") != F.col("asked")) | (F.col("high") != F.col("asked"))).alias("reworded"),
        F.max("broken").alias("broken"))
    sizes = wanted.groupBy("item_id").agg(F.count(F.lit(1)).alias("runs"))
    return (matches.join(judged, copy, "left").where(F.coalesce("conflicts", F.lit(0.0)) <= max_conflicts)
            .where(~F.coalesce("broken", F.lit(False))).groupBy("doc_id", "item_id")
            .agg(F.countDistinct("item_at").alias("seen"), F.max(F.coalesce("reworded", F.lit(False))).alias("reworded"))
            .join(small(sizes), "item_id")
            .select("doc_id", "item_id", (F.col("seen") / F.col("runs")).alias("covered"), "reworded"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """``docs`` without the documents in which ``find_contamination`` finds any item."""
    found = find_contamination(docs, benchmark, **options).select(F.col("doc_id").alias("__leaked")).distinct()
    return docs.join(found, F.col("doc_id") == F.col("__leaked"), "left_anti")

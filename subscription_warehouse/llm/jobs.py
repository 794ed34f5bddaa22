"""Corpus jobs: functions of ``(spark, location)`` over the tables in a folder.

``location`` holds documents.parquet (doc_id, text, lang, source), pages.parquet
(page_id, url), benchmark.parquet (item_id, text) and labels.parquet (doc_id,
toxic). Every job reads its whole tables. Jobs on conversations take a
DataFrame with conv_id, turn, role and text instead.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from subscription_warehouse.llm import (
    chat,
    decontamination,
    divergence,
    mixing,
    prefix_tree,
    repetition,
    secrets,
    sharding,
    simhash,
    suffix_dedup,
    token_ids,
    toxicity,
    url_filter,
)
from subscription_warehouse.llm.turns import group_digests
from subscription_warehouse.session import work_location

URL_RULES = (
    url_filter.Rule("org", "/", "allow"),
    url_filter.Rule("example.org", "/es/", "block"),
    url_filter.Rule("example.org", "/en/1", "block"),
    url_filter.Rule("com", "/fr/", "allow"),
    url_filter.Rule("com", "/de/", "block"),
)
SHARDS = 8


def _table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{location}/{name}.parquet")


def _tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def near_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """Every document with its fingerprint and the group of near-duplicates it belongs to."""
    groups = simhash.near_duplicate_groups(_table(spark, location, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def filtered_urls(spark: SparkSession, location: str) -> DataFrame:
    """Every page with the verdict on its url and the reputation behind it."""
    pages = _table(spark, location, "pages").select("page_id", "url")
    return url_filter.filter_urls(pages, URL_RULES).drop("url")


def sharded_documents(spark: SparkSession, location: str) -> DataFrame:
    """Every document's shard and slot, and its shard after one more is added."""
    text = F.coalesce("text", F.lit(""))
    rows = _table(spark, location, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return sharding.assign_shards(rows, "doc_id", SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def mixed_sources(spark: SparkSession, location: str) -> DataFrame:
    """Every document's part in a training mix whose source weights change over the run."""
    return mixing.mix_sources(_table(spark, location, "documents")).drop("source")


def benchmark_contamination(spark: SparkSession, location: str) -> DataFrame:
    """Documents that hold a benchmark question, verbatim or with other numbers and names."""
    return decontamination.find_contamination(
        _table(spark, location, "documents"), _table(spark, location, "benchmark"))


def repetition_quality(spark: SparkSession, location: str) -> DataFrame:
    """Every document with its repetition measures and whether the quality rules keep it."""
    return repetition.judge_repetition(_table(spark, location, "documents"))


def token_id_files(spark: SparkSession, location: str) -> DataFrame:
    """Write all documents as packed token ids, read them back and sum up each document's ids."""
    return token_digests(spark, _table(spark, location, "documents"))


def token_digests(spark: SparkSession, docs: DataFrame, order_by: Sequence[Column] = ()) -> DataFrame:
    """Position, length and checksum of each document in freshly written token files.

    Documents are written in the order of ``order_by``, by default that of
    their ids. The tokenizer comes from the folder that TOKENIZER_DIR names.
    """
    written = work_location(spark, "token-ids")
    token_ids.write_token_ids(docs, _tokenizer_file(), written, order_by=order_by)
    return token_ids.read_token_ids(spark, written).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def held_out(doc_id: Column) -> Column:
    """Whether a document's labels are kept back for measuring: one id in five."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Model fitted on the labelled documents that are not held out."""
    return toxicity.fit_toxicity(docs, labels.where(~held_out(F.col("doc_id"))))


def toxicity_scores(spark: SparkSession, location: str) -> DataFrame:
    """Every document's probability of being toxic."""
    docs = _table(spark, location, "documents")
    scores = toxicity.score_toxicity(docs, toxicity_model(docs, _table(spark, location, "labels")))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def secret_spans(spark: SparkSession, location: str) -> DataFrame:
    """Every document with the secrets in it: counts by pattern, all spans, and a checksum of the pattern spans."""
    docs = _table(spark, location, "documents")
    found = secrets.find_secrets(docs, secrets.fit_network(secrets.labelled_candidates(docs)))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    by_pattern = F.filter("spans", lambda s: s["kind"] != "model")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed(by_pattern), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def repeated_strings_removed(spark: SparkSession, location: str) -> DataFrame:
    """Every document's bytes without the long strings that occur elsewhere, as counts and a checksum."""
    cut = suffix_dedup.remove_repeats(_table(spark, location, "documents"))
    removed = F.aggregate("spans", F.lit(0), lambda total, span: total + span["end"] - span["begin"])
    return cut.select("doc_id", "n_bytes", removed.cast("long").alias("n_removed"),
                      F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def source_divergence(spark: SparkSession, location: str) -> DataFrame:
    """How far the sources of each language differ, and the terms that set each apart."""
    return divergence.source_divergence(_table(spark, location, "documents"))


def formatted_conversations(spark: SparkSession, turns: DataFrame) -> DataFrame:
    """Write ``turns`` as chat training texts, read them back and sum up each conversation.

    Returns the turns added and the texts to learn, as counts and checksums of what the written windows hold.
    """
    written = work_location(spark, "chat")
    chat.format_conversations(turns, token_ids.token_counter(_tokenizer_file())).write.parquet(written)
    new = F.slice(chat.read_turns(F.col("text")), F.col("n_repeated") + 1, F.col("n_new"))
    windows = spark.read.parquet(written).select(
        "conv_id", "window", "n_new", F.char_length("text").alias("formatted"),
        F.array_join(F.transform(new, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "").alias("turns"),
        F.array_join(chat.learnt_texts(F.col("text"), F.col("loss")), "").alias("loss"))
    sizes = windows.groupBy("conv_id").agg(
        F.sum("n_new").alias("n_turns"), F.sum(F.char_length("loss")).alias("loss_chars"),
        F.sum("formatted").alias("formatted_chars"))
    return sizes.join(group_digests(windows, "conv_id", ["window"], ["turns", "loss"]), "conv_id").select(
        "conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars")


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every beginning that conversations share, with what reading it once saves."""
    return prefix_tree.prefix_tree(turns, conversations)

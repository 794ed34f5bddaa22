"""Turning raw documents into token files for training, stage by stage.

Each stage takes ``(spark, docs, location)``: the documents its predecessor
kept, and the folder with the labels and benchmark it may need. All but the last
return documents with their columns unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subscription_warehouse.llm import decontamination, jobs, mixing, simhash, toxicity
from subscription_warehouse.session import work_location


def remove_toxic(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    labels = spark.read.parquet(f"{location}/labels.parquet")
    return toxicity.drop_toxic(docs, jobs.toxicity_model(docs, labels))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Drop documents that hold benchmark questions."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{location}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their weights, in training order."""
    return mixing.in_training_order(docs, mixing.mix_sources(docs))


def write_tokens(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Write the documents as packed token ids, in the order of their files and rows, and sum up what the files hold."""
    file = F.col("_metadata.file_name")
    # Part numbers have five digits or more, so longer names come later.
    return jobs.token_digests(spark, docs, [F.length(file), file, F.col("_metadata.row_index")])


STAGES = [
    ("toxicity", remove_toxic),
    ("near-duplicates", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("source mixing", mix_sources),
    ("token ids", write_tokens),
]


def run(spark: SparkSession, location: str) -> DataFrame:
    """Apply all stages to the documents in ``location``; each is written and read again."""
    docs = spark.read.parquet(f"{location}/documents.parquet")
    for name, stage in STAGES:
        written = work_location(spark, name.replace(" ", "-"))
        stage(spark, docs, location).write.parquet(written)
        docs = spark.read.parquet(written)
    return docs

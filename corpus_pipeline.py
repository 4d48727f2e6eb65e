"""From raw documents to training shards.

Toxic documents go, one document of each near-duplicate class stays, documents with passages of
the evaluation items go, the sources are mixed to their weights, and the rest is shuffled into
shards. Each stage is written to the shared folder and read again by the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mirrorfolio.llm import decontamination, mixing, near_duplicates, sharding, toxicity
from mirrorfolio.session import materialize


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity network does not reject. Trained on the labels of those given."""
    return toxicity.drop_toxic(docs, toxicity.train_on(docs, _table(spark, folder, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate class."""
    return near_duplicates.keep_one_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without verbatim passages of the evaluation items."""
    return decontamination.drop_contaminated(docs, _table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The sources mixed to their target weights; documents of small sources repeat."""
    return mixing.mix_sources(docs)


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents with their shard and slot after a uniform shuffle."""
    return sharding.shuffle_into_shards(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mix", mix_sources),
    ("shards", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = _table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, folder))
    return docs

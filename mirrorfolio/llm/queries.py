"""The corpus operators applied to a folder of tables: ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorfolio.llm import (
    decontamination, mixing, near_duplicates, neighbours, page_text, pii, secrets, sharding, substring_dedup, toxicity, url_filter, whitening,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """What each document shares verbatim with the evaluation items."""
    return decontamination.contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of the sources by weight takes."""
    return mixing.source_mix(_table(spark, folder, "documents"))


def shard_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of each document after a uniform shuffle into shards of equal row counts.

    ``size`` is the UTF-8 length of the text plus 16 bytes for the row; a null text has none.
    """
    rows = _table(spark, folder, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
    )
    return sharding.shuffle_into_shards(rows).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class and number of links of each document."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of each document, from a network trained on the labelled ones."""
    docs = _table(spark, folder, "documents")
    return toxicity.score_documents(docs, toxicity.train_on(docs, _table(spark, folder, "labels")))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document, as digests and spans."""
    docs = _table(spark, folder, "documents")
    return pii.find_personal_data(docs, pii.learn(docs))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document, as digests and spans."""
    return secrets.find_secrets(_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = _table(spark, folder, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))


#: (verdict, host, path) of address rules; a rule holds for its host and all subdomains.
URL_RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address passes the rules and the address classifier."""
    pages = _table(spark, folder, "pages")
    return url_filter.filter_urls(pages, URL_RULES, url_filter.UrlClassifier.fit(url_filter.labelled_by_host_words(pages)))


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each page."""
    return page_text.extract_text(_table(spark, folder, "pages"), page_text.trained_labeller())


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document earlier documents hold already, and a digest of the rest."""
    return substring_dedup.repeated_passages(_table(spark, folder, "documents")).select("doc_id", "n_words", "n_removed", "kept_sha256")


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Coordinates of every vector along the main directions; ``deviation`` is null beyond 64 bits."""
    white = whitening.whiten(_table(spark, folder, "embeddings"))
    return white.withColumn("deviation", F.col("deviation").try_cast("long"))

"""The corpus operators applied to whole tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aqflow.llm import (decontaminate, html_text, jaccard_join, language, line_dedup, mixing, pii,
                        quality, sharding, token_alignment, url_reputation,
                        vector_search)
from aqflow.llm.tables import written

# How much likelier a labelled document is drawn into the mix.
GOOD_WEIGHT, BAD_WEIGHT = 2.0, 0.5


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its text."""
    return quality.rate_quality(read(spark, folder, "documents"))


def mixed_documents(spark: SparkSession, docs: DataFrame, folder: str,
                    id_column: str = "doc_id") -> DataFrame:
    """The mix of documents, in which labelled ones count by their quality.

    Words are counted before the labels are joined, so no text is shuffled.  The result
    names documents by ``id_column``.
    """
    labels = read(spark, folder, "labels").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    sizes = docs.select(F.col(id_column).alias("id"), "doc_id", "source", mixing.word_count(F.col("text")).alias("words"))
    weight = F.when(F.col("quality") == 1, GOOD_WEIGHT).when(F.col("quality") == 0, BAD_WEIGHT)
    return mixing.mix_sources(sizes.join(labels, "doc_id", "left"), weight, F.col("words"), id_column="id")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of 150% of the corpus takes."""
    return mixed_documents(spark, read(spark, folder, "documents"), folder).select(
        "doc_id", "size", "source_size", "target", "taken", "copies")


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_text(read(spark, folder, "pages"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document."""
    return sharding.shard_documents(read(spark, folder, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The most probable language of every document."""
    return language.identify_languages(read(spark, folder, "documents"),
                                       declared=F.col("lang"), host=F.col("source"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    return url_reputation.judge_urls(read(spark, folder, "pages"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds personal data."""
    return pii.find_personal_data(read(spark, folder, "documents"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share most of their four-word shingles."""
    return jaccard_join.join_documents(read(spark, folder, "documents"))


def duplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Which lines of the documents repeat an earlier one, word for word or nearly."""
    return line_dedup.deduplicate_lines(read(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents contain."""
    return decontaminate.find_leaks(read(spark, folder, "documents"),
                                    read(spark, folder, "benchmark"))


def token_links(spark: SparkSession, folder: str) -> DataFrame:
    """How two tokenizers cut every document, and how usual the links between their tokens are."""
    texts = token_alignment.align_texts(read(spark, folder, "documents"))
    hashed = texts.withColumn("groups_sha256", F.when(F.col("n_a") > 0, F.sha2(
        "groups", 256)).otherwise("")).drop("groups")
    return token_alignment.rate_links(written(hashed, "token-groups")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return vector_search.nearest_vectors(
        read(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)

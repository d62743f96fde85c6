"""Turn raw documents into training shards, stage by stage.

Each stage takes (spark, docs, folder) and works on all that the stage before it
kept, a table as it is read from files; ``run`` writes every stage's documents as Parquet and hands them on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aqflow.llm import decontaminate, jaccard_join, language, sharding
from aqflow.llm.queries import mixed_documents, read
from aqflow.llm.tables import sent_if_small, written

# Near copies share five-word shingles at this similarity, in hundredths.
NEAR_COPY_WORDS, NEAR_COPY_SIMILARITY = 5, 80
# Column with the number of each row inside a stage.
ROW = "__row"


def numbered(docs: DataFrame) -> DataFrame:
    """The documents with a number for each row: its place in the files they are read from.

    Stages decide by this number.  A doc_id may be null or be there twice.
    """
    placed = docs.select("*", F.col("_metadata.file_path").alias("__file"), F.col("_metadata.row_index").alias("__at"))
    paths = sorted(row[0] for row in placed.select("__file").distinct().collect())
    files = docs.sparkSession.createDataFrame(
        [(path, number << 33) for number, path in enumerate(paths)], "__file string, __start bigint")
    return placed.join(F.broadcast(files), "__file").select(
        *docs.columns, (F.col("__start") + F.col("__at")).alias(ROW))


def only_rows(rows: DataFrame, chosen: DataFrame, how: str = "left_semi") -> DataFrame:
    """The documents whose number is among the chosen ones (a column doc_id), or isn't."""
    numbers = written(chosen.select(F.col("doc_id").alias(ROW)), "chosen-rows")
    return rows.join(sent_if_small(numbers), ROW, how).drop(ROW)


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that aren't text in a known language."""
    rows = numbered(docs)
    found = language.identify_languages(rows, ROW, declared=F.col("lang"), host=F.col("source"))
    return only_rows(rows, found.where("kept"))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every group of near copies."""
    rows = numbered(docs)
    groups = jaccard_join.join_documents(
        rows, size=NEAR_COPY_WORDS, whole=NEAR_COPY_SIMILARITY, part=100, id_column=ROW)
    return only_rows(rows, groups.where("doc_id = component_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    rows = numbered(docs)
    leaks = decontaminate.find_leaks(rows, read(spark, folder, "benchmark"), ROW)
    return only_rows(rows, leaks, "left_anti")


def mix_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that each source meets its target."""
    rows = numbered(docs)
    copies = written(mixed_documents(spark, rows, folder, ROW).where("copies > 0").select(
        F.col("doc_id").alias(ROW), "copies"), "copies")
    return rows.join(sent_if_small(copies), ROW).withColumn(
        "copies", F.explode(F.sequence(F.lit(1), "copies"))).select(*docs.columns)


def cut_into_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Give every document its shard and slot."""
    return sharding.shard_documents(docs)


STAGES = [
    ("languages", keep_known_languages),
    ("near_copies", keep_one_of_similar),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_by_source),
    ("sharding", cut_into_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name)
    return docs

"""From raw documents to a training mixture in shards.

Each stage takes (spark, docs, folder) and returns the documents that go on, with their
columns; the last one adds each document's shard and slot. `run` applies all stages to
the documents of a folder and stores every stage's result in the session's checkpoint
folder, so that a later failure repeats one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelspark.llm.contamination import without_contaminated
from reelspark.llm.frames import read
from reelspark.llm.mixing import mix_sources
from reelspark.llm.near_duplicates import without_near_duplicates
from reelspark.llm.quality import good_documents
from reelspark.llm.sharding import assign_shards
from reelspark.session import output_dir


def good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that their labelled neighbours vote for."""
    return good_documents(docs, read(spark, folder, "labels"))


def unique(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return without_near_duplicates(docs)


def uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without items of the benchmark."""
    return without_contaminated(docs, read(spark, folder, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document as often as its source's weight asks, once at least."""
    return mix_sources(docs).select(*docs.columns)


def sharded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every row with its shard and slot."""
    return assign_shards(docs)


STAGES = [
    ("quality", good),
    ("near duplicates", unique),
    ("decontamination", uncontaminated),
    ("mixing", mixed),
    ("sharding", sharded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The sharded mixture of the `documents` of `folder`."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        path = output_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

"""From raw documents to training shards.

Each stage works on all that the one before it kept. A stage takes the session,
the documents and the folder that holds the other tables. Its result is written
as Parquet and read again, so a lost executor or a failed stage costs that stage
alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickpulse.llm.columns import read_corpus
from clickpulse.llm.cube_mix import mix_sources
from clickpulse.llm.fm_index import drop_contaminated
from clickpulse.llm.jump_shards import assign_shards
from clickpulse.llm.rule_ensemble import drop_low_quality
from clickpulse.llm.simhash import drop_near_duplicates
from clickpulse.session import job_dir

SHARDS = 16


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out the documents that the quality classifier rejects."""
    return drop_low_quality(docs, read_corpus(spark, sf_dir, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out the documents that hold benchmark passages."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out or repeat documents so that each source comes near its target weight."""
    return mix_sources(docs)


def sharding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the shard that each document belongs to."""
    return assign_shards(docs, "doc_id", SHARDS)


STAGES = [
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("mixing", mixing),
    ("sharding", sharding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each result is written to the shared checkpoint folder."""
    docs, folder = read_corpus(spark, sf_dir, "documents"), job_dir(spark, "corpus-pipeline")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs

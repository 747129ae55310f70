"""Small helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_corpus(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def fresh(df: DataFrame, name: str) -> str:
    """A column name that ``df`` does not have, so working columns never clash with its own."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def fold(key: Column, folds: int = 4) -> Column:
    """The fold of a row, from the CRC-32 of its key as text; null keys go to fold 0."""
    return F.coalesce(F.pmod(F.crc32(key.cast("string")), F.lit(folds)), F.lit(0))


def content_keys(df: DataFrame, name: str = "content") -> list[Column]:
    """Two columns that hold a 128-bit hash of the whole row; rows that are equal in all columns share it."""
    return [F.xxhash64(*df.columns).alias(fresh(df, f"{name}_a")),
            F.xxhash64(F.lit("again"), *df.columns).alias(fresh(df, f"{name}_b"))]


def broadcast_if_small(df: DataFrame, rows: int = 50_000) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``rows`` rows; beyond that the join shuffles it.

    Pass narrow rows that are cheap to compute: they are counted first.
    """
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df

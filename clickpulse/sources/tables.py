"""Batch and streaming readers for the clickstream tables, with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickpulse.schemas import TABLES


def table_path(base_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{base_dir.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, base_dir: str, name: str, fmt: str = "parquet", **options: str) -> DataFrame:
    """Read one table of ``base_dir``, stored as ``<name>.<fmt>``, with its declared schema.

    Parquet column pruning and filter pushdown still apply; the schema only
    pins the types, so a file written with wider or extra columns reads the same.
    """
    return spark.read.format(fmt).schema(TABLES[name]).options(**options).load(table_path(base_dir, name, fmt))


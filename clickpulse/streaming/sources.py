"""Streaming readers over table folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickpulse.schemas import TABLES
from clickpulse.sources.tables import table_path


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def read_stream(spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None,
                fmt: str = "parquet", **options: str) -> DataFrame:
    """Read a table of ``base_dir`` as a stream of appended files, with its declared schema.

    A table stored as a folder of files is streamed as such; a table stored as
    a single file is picked out of its parent folder by name. ``fmt`` is the
    file format and ending; ``options`` go to its reader.
    """
    reader = spark.readStream.format(fmt).schema(TABLES[name]).options(**options)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(base_dir, name, fmt)
    if _is_dir(spark, path):
        return reader.load(path)
    return reader.option("pathGlobFilter", f"{name}.{fmt}").load(base_dir)

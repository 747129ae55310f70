"""Writers for archives and block-partitioned outputs that stay correct on rerun."""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F


def _file_system(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a folder exists, asked through the cluster's file system."""
    fs, hadoop_path = _file_system(spark, path)
    return fs.exists(hadoop_path)


def retry(action: Callable[[], object], attempts: int = 3, pause_s: float = 0.5) -> object:
    """Run ``action`` up to ``attempts`` times, re-raising the last failure."""
    for attempt in range(1, attempts + 1):
        try:
            return action()
        except Exception:
            if attempt == attempts:
                raise
            time.sleep(pause_s * attempt)
    return None


def overwrite_partitions(df: DataFrame, path: str, partition_cols: list[str], fmt: str = "parquet") -> None:
    """Replace exactly the partitions present in ``df``; others stay as they are.

    Writing the same rows again replaces them with themselves, so a rerun of
    the same batch leaves the table unchanged.
    """
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).format(fmt).save(path))


def replace_partitions(spark: SparkSession, df: DataFrame, path: str, partition_cols: list[str], staging: str) -> None:
    """Replace the partitions present in ``df``, which may be computed from the table itself.

    The rows are written to a new folder under ``staging`` first, so a failure
    before that leaves the table as it was. A failure while partitions are
    replaced keeps the staged rows; ``overwrite_partitions`` from there finishes the work.
    """
    folder = f"{staging}/{uuid.uuid4().hex}"
    # Rebalancing gives each partition few files and splits the large ones.
    df.hint("rebalance", *partition_cols).write.partitionBy(*partition_cols).parquet(folder)
    staged = spark.read.schema(df.schema).parquet(folder)
    retry(lambda: overwrite_partitions(staged, path, partition_cols))
    fs, staged_path = _file_system(spark, folder)
    fs.delete(staged_path, True)


BATCH_COLUMNS = "written_at timestamp, writer string, batch_id bigint"


def write_batch(df: DataFrame, path: str, batch_id: int, writer: str = "batch", partition_cols: tuple[str, ...] = ()) -> None:
    """Write one batch into partitions of its own; a repeated batch replaces itself."""
    tagged = df.withColumns({"written_at": F.current_timestamp(), "writer": F.lit(writer), "batch_id": F.lit(batch_id).cast("long")})
    overwrite_partitions(tagged, path, [*partition_cols, "writer", "batch_id"])


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows of all batches with the columns of ``schema`` (DDL) and BATCH_COLUMNS; none before the first batch."""
    schema = f"{schema}, {BATCH_COLUMNS}"
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def latest_rows(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """For each key the row with the greatest ``order``. Filters on keys reach the scan."""
    values = F.struct(*[c for c in rows.columns if c not in keys])
    return rows.groupBy(*keys).agg(F.max_by(values, F.struct(*order)).alias("latest")).select(*keys, "latest.*")


def append_new(spark: SparkSession, df: DataFrame, path: str, key: list[str], partition_cols: list[str],
               fmt: str = "parquet") -> None:
    """Append the rows whose key is not yet in the table at ``path``.

    Existing keys are read only from the partitions the new rows fall in, so
    partition pruning bounds the anti join to the touched partitions. Without
    partition columns the keys of the whole table are read.
    """
    if path_exists(spark, path):
        existing = spark.read.schema(df.schema).format(fmt).load(path)  # the table may hold no row yet
        present = (existing.where(touched_partitions(df, partition_cols)) if partition_cols else existing).select(*key)
        df = df.join(present, key, "left_anti")
    df.write.mode("append").partitionBy(*partition_cols).format(fmt).save(path)


def touched_partitions(rows: DataFrame, partition_cols: list[str]) -> Column:
    """A predicate that holds for every partition ``rows`` fall in.

    The partition values are collected to the driver: they are bounded by the
    span of one batch (its days or id blocks), not by its size. Each column gets
    one list of values, so the scan skips other partitions however many are named.
    """
    values = rows.select(*partition_cols).distinct().collect()
    predicate = F.lit(True)
    for col in partition_cols:
        found = {row[col] for row in values}
        match = F.col(col).isin(*[v for v in found if v is not None])
        predicate = predicate & (match | F.col(col).isNull() if None in found else match)
    return predicate


def request_block(request_id: F.Column, block_size: int) -> F.Column:
    """The block of consecutive request ids a request belongs to."""
    return F.call_function("div", request_id, F.lit(block_size))

"""The metric store: product and session history, latest-value views and the write log.

All tables are plain Parquet folders. Batch jobs merge their rows into the
history tables and rewrite only the partitions they touch. A stream writes each
micro-batch into partitions of its own; readers put those over the merged rows
and take the newest values of each key. Stored values are absolute counts, so
repeating a batch changes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F

from clickpulse.functions.timecols import utc_date
from clickpulse.operators import merge
from clickpulse.schemas import METRIC_WRITE_LOG, TUMBLING_5M
from clickpulse.sinks.tables import (
    latest_rows, overwrite_partitions, path_exists, read_batches, replace_partitions, touched_partitions, write_batch,
)

COUNTS = "click_count bigint, cart_count bigint, purchase_count bigint, exit_count bigint, conversion_rate decimal(23,4)"
WINDOW = "product_id bigint, window_start timestamp, window_end timestamp, window_type string"
SESSION = "session_id string, user_id bigint, window_start timestamp, window_end timestamp, total_events bigint, has_purchase boolean"
PRODUCT_HISTORY = f"id bigint, {WINDOW}, {COUNTS}, created_at timestamp, merged_at timestamp, window_date date"
PRODUCT_BATCHES = f"{WINDOW}, {COUNTS}, computed_at timestamp, window_date date"
PRODUCT_PARTITIONS = ["window_type", "window_date"]
SESSION_HISTORY = ("session_id string, user_id bigint, start_time timestamp, end_time timestamp, total_events bigint, "
                   "pages_visited bigint, purchased boolean, start_date date")
WRITE_LOG_SCHEMA = (
    "written_at timestamp, kind string, window_type string, row_count bigint, duration_s double, "
    "serving_ok boolean, writer string, batch_id bigint")
# Latest-value views: columns, keys, and what decides which row is the latest.
# A later batch about an earlier window does not replace the latest window.
NEWEST_WINDOW, NEWEST_BATCH = ["window_start", "written_at"], ["written_at"]
VIEWS = {
    "latest_product_metrics": (f"{WINDOW}, {COUNTS}", ["product_id", "window_type"], NEWEST_WINDOW),
    "leaderboard": ("product_id bigint, window_start timestamp, click_count bigint", ["product_id"], NEWEST_WINDOW),
    "window_click_snapshot": ("window_type string, window_start timestamp, product_id bigint, click_count bigint",
                              ["window_type", "window_start", "product_id"], NEWEST_BATCH),
    "latest_session_metrics": (SESSION, ["session_id"], NEWEST_WINDOW),
}


def _names(ddl: str) -> list[str]:
    return [part.split()[0] for part in ddl.split(", ")]


@dataclass(frozen=True)
class MetricStore:
    """The tables of one store under a shared root."""

    root: str

    @property
    def products(self) -> str:
        return f"{self.root}/product_history"

    @property
    def product_batches(self) -> str:
        return f"{self.root}/product_batches"

    @property
    def sessions(self) -> str:
        return f"{self.root}/session_history"

    @property
    def session_batches(self) -> str:
        return f"{self.root}/session_batches"

    @property
    def write_log(self) -> str:
        return f"{self.root}/write_log"

    # Seeding and reading.

    def seed(self, spark: SparkSession, products: DataFrame | None = None, sessions: DataFrame | None = None) -> None:
        """Fill the history tables from existing stored rows, once."""
        if products is not None and not path_exists(spark, self.products):
            rows = products.withColumns({"merged_at": F.lit(None).cast("timestamp"), "window_date": utc_date("window_start")})
            overwrite_partitions(rows.select(*_names(PRODUCT_HISTORY)).hint("rebalance", *PRODUCT_PARTITIONS),
                                 self.products, PRODUCT_PARTITIONS)
        if sessions is not None and not path_exists(spark, self.sessions):
            rows = sessions.withColumn("start_date", utc_date("start_time")).select(*_names(SESSION_HISTORY))
            overwrite_partitions(rows.hint("rebalance", "start_date"), self.sessions, ["start_date"])

    def _stored(self, spark: SparkSession, path: str, schema: str) -> DataFrame:
        return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)

    def read_products(self, spark: SparkSession) -> DataFrame:
        """Product history with the newest values of each window. Windows that no job has merged yet have no id.

        Filters on the key and on ``window_date`` reach the scan.
        """
        merged = self._stored(spark, self.products, PRODUCT_HISTORY).withColumnRenamed("merged_at", "written_at")
        if not path_exists(spark, self.product_batches):
            return merged.select(*merge.PRODUCT_HISTORY_COLUMNS)
        batches = read_batches(spark, self.product_batches, PRODUCT_BATCHES).withColumnRenamed("computed_at", "created_at")
        rows = merged.unionByName(batches.drop("writer"), allowMissingColumns=True)
        kept, values = F.struct("id", "window_end", "created_at"), F.struct(*merge.PRODUCT_VALUES)
        current = rows.groupBy(*merge.PRODUCT_KEY, "window_date").agg(
            F.min_by(kept, F.struct(F.col("batch_id").isNotNull(), "written_at")).alias("kept"),
            F.max_by(values, F.struct("written_at", "batch_id")).alias("values"))
        return current.select("*", "kept.*", "values.*").select(*merge.PRODUCT_HISTORY_COLUMNS)

    def read_sessions(self, spark: SparkSession) -> DataFrame:
        """The session table, with the closed sessions of all micro-batches applied in the order of their start."""
        merged = self._stored(spark, self.sessions, SESSION_HISTORY)
        if not path_exists(spark, self.session_batches):
            return merged.select(*merge.SESSION_HISTORY_COLUMNS)
        return merge.upsert_session_metrics(merged, read_batches(spark, self.session_batches, SESSION))

    def read_view(self, spark: SparkSession, name: str) -> DataFrame:
        """A view's current rows."""
        schema, keys, order = VIEWS[name]
        return latest_rows(read_batches(spark, f"{self.root}/views/{name}", schema), keys, order).select(*_names(schema))

    def leaderboard_scores(self, spark: SparkSession) -> DataFrame:
        return self.read_view(spark, "leaderboard").select("product_id", F.col("click_count").cast("double").alias("click_score"))

    def read_write_log(self, spark: SparkSession) -> DataFrame:
        return self._stored(spark, self.write_log, WRITE_LOG_SCHEMA).select(*METRIC_WRITE_LOG.fieldNames())

    # Merges of batch jobs. One job at a time merges into a table.

    def merge_products(self, spark: SparkSession, new: DataFrame) -> None:
        """Merge product metric rows into history.

        A stored key keeps its id, window end and creation time and takes the
        new counts and rate; a new key gets a fresh id.
        """
        new = new.withColumn("window_date", utc_date("window_start")).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            touched = self.read_products(spark).where(touched_partitions(new, PRODUCT_PARTITIONS))
            ids = self._stored(spark, self.products, PRODUCT_HISTORY).select("id")
            merged = merge.upsert_product_metrics(touched, new, ids).withColumns(
                {"merged_at": F.current_timestamp(), "window_date": utc_date("window_start")})
            replace_partitions(spark, merged.select(*_names(PRODUCT_HISTORY)), self.products, PRODUCT_PARTITIONS,
                               f"{self.root}/staging")
        finally:
            new.unpersist()

    def merge_sessions(self, spark: SparkSession, windows: DataFrame) -> None:
        """Merge session windows into the session table, one row per session id.

        A stored session keeps its user, start and pages visited and takes the
        end, total and purchase flag of its last window. The table is
        partitioned by start date, which never changes for a stored session.
        """
        windows = windows.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            stored = self._stored(spark, self.sessions, SESSION_HISTORY)
            known = stored.join(windows.select("session_id"), "session_id", "left_semi").select("start_date")
            dates = known.union(windows.select(utc_date("window_start")))
            merged = merge.upsert_session_metrics(stored.where(touched_partitions(dates, ["start_date"])), windows)
            replace_partitions(spark, merged.withColumn("start_date", utc_date("start_time")), self.sessions, ["start_date"],
                               f"{self.root}/staging")
        finally:
            windows.unpersist()

    # Writes of single batches.

    def add_products(self, new: DataFrame, batch_id: int, writer: str) -> None:
        """Store one micro-batch of product metric rows."""
        rows = new.withColumn("window_date", utc_date("window_start")).select(*_names(PRODUCT_BATCHES))
        write_batch(rows, self.product_batches, batch_id, writer, tuple(PRODUCT_PARTITIONS))

    def add_sessions(self, windows: DataFrame, batch_id: int, writer: str) -> None:
        """Store one micro-batch of closed sessions."""
        write_batch(windows.select(*_names(SESSION)), self.session_batches, batch_id, writer)

    def update_view(self, name: str, rows: DataFrame, batch_id: int = 0, writer: str = "batch") -> None:
        """Write a batch of metric rows into one latest-value view."""
        schema, keys, order = VIEWS[name]
        if name == "leaderboard":
            rows = rows.where(F.col("window_type") == TUMBLING_5M)
        rows = rows.select(*_names(schema))
        if order == NEWEST_WINDOW:
            rows = latest_rows(rows, keys, ["window_start"])
        write_batch(rows, f"{self.root}/views/{name}", batch_id, writer)

    def append_write_log(self, spark: SparkSession, rows: list[tuple], batch_id: int, writer: str = "batch") -> DataFrame:
        """Record one batch's write-log rows; a repeated batch of a writer replaces its own rows."""
        df = spark.createDataFrame(rows, METRIC_WRITE_LOG).withColumn("writer", F.lit(writer)).withColumn("batch_id", F.lit(batch_id))
        overwrite_partitions(df, self.write_log, ["writer", "batch_id"])
        return spark.createDataFrame(rows, METRIC_WRITE_LOG)

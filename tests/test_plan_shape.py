"""Physical plans: filters and column pruning reach the scan, and no Python runs per row."""

import inspect

import pytest

from clickpulse.plans import history, monitoring, product_metrics, serving, sessions_presence


def plan_text(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return df._jdf.queryExecution().executedPlan().toString()


def test_product_filter_and_columns_reach_the_scan(spark, data_root):
    text = plan_text(product_metrics.tumbling_product_metrics(spark, f"{data_root}/sf0.01"))
    assert "PushedFilters: [IsNotNull(product_id), In(event_type" in text
    assert "ReadSchema: struct<event_type:string,product_id:bigint,event_time:timestamp,log_partition:int,log_offset:bigint>" in text


def test_history_read_pushes_product_type_and_range(spark, data_root):
    text = plan_text(history.product_history(spark, f"{data_root}/sf0.01"))
    assert "EqualTo(product_id,100042)" in text and "EqualTo(window_type,TUMBLING_5M)" in text
    assert "GreaterThanOrEqual(window_start" in text and "LessThanOrEqual(window_start" in text


def test_recent_leaderboard_reads_only_recent_events(spark, data_root):
    text = plan_text(serving.recent_click_leaderboard(spark, f"{data_root}/sf0.01"))
    assert "GreaterThanOrEqual(event_time" in text and "LessThan(event_time" in text


def _is_query(fn) -> bool:
    """Queries take (spark, base_dir) first; writers and row builders take DataFrames or paths."""
    if not callable(fn) or not inspect.isfunction(fn):
        return False
    return list(inspect.signature(fn).parameters)[:2] == ["spark", "base_dir"]


QUERIES = [getattr(m, n) for m in (product_metrics, sessions_presence, serving, history, monitoring,)
           for n in dir(m) if not n.startswith("_") and getattr(getattr(m, n), "__module__", "") == m.__name__
           and _is_query(getattr(m, n))]


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_batch_plans_stay_jvm_side_without_cross_joins(spark, data_root, query):
    text = plan_text(query(spark, f"{data_root}/sf0.01"))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "FlatMapGroupsInPandas" not in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_merge_reads_only_touched_partitions(spark, tmp_path):
    from clickpulse.operators import product_windows as pw
    from clickpulse.sinks.store import MetricStore
    from clickpulse.sinks.tables import touched_partitions
    from clickpulse.functions.timecols import utc_date
    from decimal import Decimal

    from tests.helpers import at, events_df, stored_products_df

    store = MetricStore(str(tmp_path / "store"))
    store.seed(spark, stored_products_df(spark, [
        (1, 9, at(86_400 * 3), at(86_400 * 3 + 300), "TUMBLING_5M", 1, 0, 0, 0, Decimal("0.0000"), at(0))]))
    new = pw.tumbling_windows(events_df(spark, [dict(event_type="CLICK", product_id=1, t=5)]))
    keyed = new.withColumn("window_date", utc_date("window_start"))
    text = plan_text(store.read_products(spark).where(touched_partitions(keyed, ["window_type", "window_date"])))
    assert "PartitionFilters: [" in text and "window_date" in text.split("PartitionFilters: [")[1].split("]")[0]

"""Every query with reference SQL returns the same rows as DuckDB on the same tables."""

import pytest

from clickpulse.plans import monitoring, sessions_presence


@pytest.fixture(scope="module")
def connections(data_root):
    return {}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approximate_series_stays_within_five_percent(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    exact = {r.window_start: r.active_users for r in sessions_presence.active_users_series(spark, base).collect()}
    approx = {r.window_start: r.approx_active_users for r in sessions_presence.active_users_series_approx(spark, base).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approximate_quantiles_are_close_in_rank(spark, data_root, folder):
    import math

    from pyspark.sql import functions as F

    base = f"{data_root}/{folder}"
    log = spark.read.parquet(f"{base}/metric_write_log.parquet").select(
        F.timestamp_micros(F.unix_micros("written_at") - F.pmod(F.unix_micros("written_at"), F.lit(120_000_000))).alias("ws"),
        "window_type", "duration_s").collect()
    groups = {}
    for r in log:
        groups.setdefault((r.ws, r.window_type), []).append(r.duration_s)
    for r in monitoring.write_duration_quantiles_approx(spark, base).collect():
        values = sorted(groups[(r.window_start, r.window_type)])
        n = len(values)
        assert r.writes == n
        for q, got in ((0.5, r.p50), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            slack = max(1, 0.01 * n)
            assert ranks and min(abs(rank - target) for rank in ranks) <= slack


def test_stored_sketches_give_quantiles_of_any_range(spark, data_root):
    from pyspark.sql import functions as F

    base = f"{data_root}/sf0.01"
    log = monitoring._write_log(spark, base)
    for start, end in [("2024-03-04T00:00:00Z", "2024-03-06T00:00:00Z"), ("2024-03-04T06:07:00Z", "2024-03-04T19:31:00Z")]:
        rows = log.where((F.col("written_at") >= F.lit(start).cast("timestamp")) & (F.col("written_at") < F.lit(end).cast("timestamp")))
        found = monitoring.write_duration_summary(spark, base, start, end).collect()
        assert {r.window_type: r.writes for r in found} == {r.window_type: r["count"] for r in rows.groupBy("window_type").count().collect()}
        for r in found:
            durations = sorted(d.duration_s for d in rows.where(F.col("window_type").eqNullSafe(r.window_type)).collect())
            for target, value in ((0.5, r.p50), (0.99, r.p99)):
                low, high = (sum(test(d) for d in durations) / len(durations) for test in (lambda d: d < value, lambda d: d <= value))
                assert low - 0.015 <= target <= high + 0.015

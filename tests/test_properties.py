"""Properties that hold on any input: totals add up, and merges are idempotent."""

from hypothesis import HealthCheck, given, settings, strategies as st
from pyspark.sql import functions as F

from clickpulse.operators import merge, product_windows as pw, sessions
from clickpulse.operators.records import product_events
from tests.helpers import events_df, stored_products_df

TYPES = ["CLICK", "ADD_TO_CART", "PURCHASE", "EXIT", "PAGE_VIEW", "SEARCH", None]

# Small generated event sets: a few products, sessions and users, odd rows included (nulls, copies).
event = st.fixed_dictionaries({
    "event_type": st.sampled_from(TYPES),
    "product_id": st.one_of(st.none(), st.integers(1, 4)),
    "session_id": st.one_of(st.none(), st.sampled_from(["a", "b", "web-1"])),
    "user_id": st.one_of(st.none(), st.integers(1, 3)),
    "t": st.integers(0, 4000).map(lambda s: s / 2),
    "log_offset": st.integers(0, 60),
})
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def _df(spark, rows):
    # Rows at one log position must be copies of each other, so keep the first per offset.
    seen, kept = set(), []
    for r in rows:
        if r["log_offset"] not in seen:
            seen.add(r["log_offset"])
            kept.append(r | {"event_id": f"event-{r['log_offset']}"})
    copies = kept[:2]
    return events_df(spark, kept + copies)


def _total(df, cols):
    return df.agg(F.sum(sum(F.col(c) for c in cols))).first()[0] or 0


@SETTINGS
@given(st.lists(event, max_size=40))
def test_window_counts_add_up(spark, rows):
    df = _df(spark, rows)
    n = product_events(df).count()
    counts = ["click_count", "cart_count", "purchase_count"]
    assert _total(pw.tumbling_windows(df), counts) == n
    assert _total(pw.hopping_windows(df), counts) == 5 * n


@SETTINGS
@given(st.lists(event, max_size=40))
def test_session_totals_add_up(spark, rows):
    df = _df(spark, rows)
    records = df.where("session_id is not null").dropDuplicates(["log_partition", "log_offset"]).count()
    assert _total(sessions.session_windows(df), ["total_events"]) == records


@SETTINGS
@given(st.lists(event, max_size=30))
def test_upsert_twice_changes_nothing(spark, rows):
    df = _df(spark, rows)
    new = pw.all_windows(df)
    stored = stored_products_df(spark, [])
    once = spark.createDataFrame(merge.upsert_product_metrics(stored, new).collect(), merge.upsert_product_metrics(stored, new).schema)
    first = sorted(tuple(r) for r in once.drop("created_at").collect())
    twice = merge.upsert_product_metrics(once, new)
    assert sorted(tuple(r) for r in twice.drop("created_at").collect()) == first

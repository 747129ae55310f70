"""Keyed streaming state for the deduplication that Spark's own operators cannot express.

The function runs per key inside ``applyInPandasWithState``: it receives the
key's rows of one micro-batch as pandas frames, updates a small state and
yields output rows. State is bounded by event time: one instant per event id is
held until the watermark passes it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd

DEDUP_STATE = "ids array<string>, latest_us array<bigint>"
DEDUP_OUTPUT = ("event_id string, user_id bigint, session_id string, event_type string, product_id bigint, "
                "log_partition int, log_offset bigint, t_us bigint")
DEDUP_COLUMNS = [field.split()[0] for field in DEDUP_OUTPUT.split(", ")]


def first_reads():
    """State function that emits each event id's first-read row and drops repeats while held.

    It runs per hash bucket of event ids. A bucket's state maps held ids to the
    latest event time read for them; an id is held while that time is not
    behind the watermark, that is while it lies within the delay of the latest
    event time. Expired ids are pruned whenever the bucket is touched, so state
    is bounded by the ids read within the delay. There is no timeout, because an
    event-time timeout would make Spark drop late rows before they reach the
    function, and a first-read row must be emitted even when late. Built by a
    factory so the function ships to workers by value.
    """
    columns = list(DEDUP_COLUMNS)

    def fn(key, frames: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        wm_us = state.getCurrentWatermarkMs() * 1000
        rows = pd.concat(list(frames), ignore_index=True).sort_values(["log_partition", "log_offset"], kind="stable")
        if state.exists:
            ids, latest = state.get
            held = pd.Series(np.asarray(latest, dtype="int64"), index=pd.Index(ids, dtype="object"))
            held = held[held >= wm_us]
        else:
            held = pd.Series([], dtype="int64", index=pd.Index([], dtype="object"))
        first = rows.drop_duplicates("event_id", keep="first")
        first = first[~first["event_id"].isin(held.index)]
        held = pd.concat([held, rows.groupby("event_id")["t_us"].max().astype("int64")]).groupby(level=0).max()
        held = held[held >= wm_us]
        state.update((held.index.tolist(), held.to_numpy(dtype="int64").tolist()))
        yield first[columns]

    return fn

"""Deterministic UUID-shaped identifiers.

Ids derived from a stable source position (a request id, a log position) are
the same on every rerun, so replays and restarts write the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def uuid_from_long(key: Column, salt: str) -> Column:
    """An 8-4-4-4-12 hex id that is a one-to-one function of ``key`` for a given salt.

    The first 16 hex digits are a hash of the salt and key, which spreads the ids;
    the last 16 are the key itself, so different keys never share an id.
    """
    h = F.substring(F.sha2(F.concat(F.lit(salt + ":"), key.cast("string")), 256), 1, 16)
    k = F.lpad(F.lower(F.hex(key.cast("long"))), 16, "0")
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.concat(F.lit("4"), F.substring(h, 14, 3)),
        F.substring(k, 1, 4),
        F.substring(k, 5, 12),
    )

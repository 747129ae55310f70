"""Regular-expression matches with their positions, as column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<kind:string,start:int,end:int>"


def find_spans(text: Column, kind: str, pattern: str, trigger: str, keep: Callable[[Column, Column], Column] | None = None,
               group: int = 0) -> Column:
    """An array of (kind, start, end) for the leftmost matches of ``pattern`` that do not overlap.

    Positions count code points from 0, the end excluded. ``trigger`` is a
    cheaper pattern that every text with a kept match has. ``keep`` gets the
    whole match and its ``group``; a match that it refuses is skipped, and the
    search goes on behind it. A match starts where the texts between matches
    and the matches before it end.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    # Spark searches the text again for each use of such a column here, so each is used once.
    pieces = [F.split(text, pattern, -1).alias("before"), matches.alias("match")]
    if group:
        pieces.append(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"))

    def add(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["before"])
        end = start + F.length(piece["match"])
        span = F.array(F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end")))
        found = F.concat(state["found"], span)
        if keep is not None:
            found = F.when(keep(piece["match"], piece["value" if group else "match"]), found).otherwise(state["found"])
        # The text behind the last match has no match.
        return F.when(piece["match"].isNull(), state).otherwise(F.struct(end.alias("at"), found.alias("found")))

    none = F.array().cast(f"array<{SPAN}>")
    found = F.aggregate(F.arrays_zip(*pieces), F.struct(F.lit(0).alias("at"), none.alias("found")), add, lambda state: state["found"])
    return F.when(text.rlike(trigger), found).otherwise(none)


def digest(spans: Column) -> Column:
    """The spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def of_kinds(spans: Column, kinds: list[str]) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(kinds))


def ordered(spans: Column, kinds: list[str], by_kind: bool = False) -> Column:
    """The spans by start and then the place of their kind in ``kinds``, or the other way round."""
    order = F.create_map(*[x for i, k in enumerate(kinds) for x in (F.lit(k), F.lit(i))])

    def key(s: Column) -> Column:
        place = F.coalesce(order[s["kind"]], F.lit(len(kinds)))
        first, then = (place, s["start"]) if by_kind else (s["start"], place)
        return F.struct(first.alias("a"), then.alias("b"), s["end"].alias("c"), s.alias("span"))

    return F.transform(F.array_sort(F.transform(spans, key)), lambda k: k["span"])

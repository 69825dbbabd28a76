"""Finding and placing pattern matches inside texts with column expressions.

Positions are code points, ends excluded. Patterns must be written so that the
match from a position is found in one pass (possessive repeats, a look-behind
that rules out starts inside a run already tried): texts may be very long.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<start:int,end:int,value:string,before:string,after:string>>"
# Characters kept on each side of a match, up to the next match of the same kind.
CONTEXT = 40


@dataclass(frozen=True)
class Kind:
    """A kind of span: its pattern, a cheap test that texts with a match pass, and which matches count."""

    name: str
    pattern: str
    possible: Callable[[Column], Column]
    keep: Callable[[Column], Column] = lambda value: F.lit(True)


def spans(text: Column, kind: Kind) -> Column:
    """All matches that count, leftmost first and not overlapping; an empty array for null."""
    matches = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    # The texts between matches give their places: each starts after all earlier matches and gaps.
    gaps = F.split(text, kind.pattern, -1)
    empty = F.array().cast(SPANS)

    def place(state: Column, step: Column) -> Column:
        start = state["at"] + F.char_length(step["gap"])
        end = start + F.char_length(step["value"])
        span = F.struct(
            start.alias("start"), end.alias("end"), step["value"].alias("value"),
            F.substring(step["gap"], -CONTEXT, CONTEXT).alias("before"), F.substring(step["next"], 1, CONTEXT).alias("after"),
        )
        return F.struct(end.alias("at"), F.concat(state["found"], F.array(span)).cast(SPANS).alias("found"))

    n = F.size(matches)
    steps = F.arrays_zip(F.slice(gaps, 1, n).alias("gap"), F.slice(gaps, 2, n).alias("next"), matches.alias("value"))
    start = F.struct(F.lit(0).alias("at"), empty.alias("found"))
    placed = F.aggregate(steps, start, place, lambda state: state["found"])
    return F.when(kind.possible(text), F.filter(placed, lambda s: kind.keep(s["value"]))).otherwise(empty)


def replaced(text: Column, kind: Kind, tag: str) -> Column:
    """``text`` with every match that counts replaced by ``tag``."""
    matches = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    gaps = F.split(text, kind.pattern, -1)
    parts = F.zip_with(gaps, matches, lambda gap, m: F.concat(gap, F.when(m.isNull(), "").when(kind.keep(m), tag).otherwise(m)))
    return F.when(kind.possible(text), F.array_join(parts, "")).otherwise(text)


def labelled(found: Column) -> Column:
    """``kind:start:end`` of each span (structs with these fields), comma-joined."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def of_kind(found: Column, order: int, name: str) -> Column:
    """Spans as structs ``(order, start, end, kind)``."""
    return F.transform(
        found, lambda s: F.struct(F.lit(order).alias("order"), s["start"].alias("start"), s["end"].alias("end"), F.lit(name).alias("kind"))
    )


def count_of(found: Column, name: str) -> Column:
    """How many of the spans (structs with a ``kind``) are of kind ``name``."""
    return F.size(F.filter(found, lambda s: s["kind"] == name)).cast("bigint")

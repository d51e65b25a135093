"""Spans found in texts, and their written form."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Array items that are handled together where a list grows by copying.
BLOCK = 200


def joined(spans: Column) -> Column:
    """``kind:start:end`` of an array of such structs, joined by commas in the array's order."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def of_kind(spans: Column, kind: str) -> Column:
    """How many spans of an array are of a kind (bigint)."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")


def let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then`` of a value that is computed once, however often ``then`` uses it."""
    return F.transform(F.array(value), then)[0]


def blocks(items: Column) -> Column:
    """An array cut into arrays of BLOCK items (a single empty one if there are none)."""
    last = lambda a: (F.greatest(F.size(a) - 1, F.lit(0)) / BLOCK).cast("int")
    return let(items, lambda a: F.transform(F.sequence(F.lit(0), last(a)), lambda i: F.slice(a, i * BLOCK + 1, F.lit(BLOCK))))


def running(items: Column, start: Column, step: Callable[[Column, Column], tuple[Column, Column]], made: str) -> Column:
    """What ``step`` makes of each array item, an array of type ``made``.

    ``step`` gets what it handed on at the item before (``start`` at first) and the item; it returns what to hand on
    and what it made.  Time hardly grows faster than the number of items, since results are gathered in blocks.
    """
    def one(a: Column, item: Column) -> Column:
        state, out = step(a["state"], item)
        return F.struct(state.alias("state"), F.concat(a["out"], F.array(out)).alias("out"))

    def block(a: Column, own: Column) -> Column:
        first = F.struct(a["state"].alias("state"), F.array().cast(f"array<{made}>").alias("out"))
        return let(F.aggregate(own, first, one), lambda b: F.struct(b["state"].alias("state"), F.concat(a["out"], F.array(b["out"])).alias("out")))

    none = F.struct(start.alias("state"), F.array().cast(f"array<array<{made}>>").alias("out"))
    return F.aggregate(blocks(items), none, block, lambda a: F.flatten(a["out"]))

"""Positions of regular-expression matches, from Spark's own functions.

Patterns are Java regular expressions that never match an empty string.
Repeats of groups are possessive (``++``), so a long match takes neither deep
recursion nor a second try.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "array<struct<from:int,to:int,value:string,before:string,after:string>>"


def found(text: Column, pattern: str, hint: Column | None = None) -> Column:
    """All leftmost, non-overlapping matches; texts without ``hint`` are not searched."""
    every = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return every if hint is None else F.when(hint, every).otherwise(F.array().cast("array<string>"))


def located(text: Column, pattern: str, values: Column, context: int = 0) -> Column:
    """The matches ``values`` of a pattern with their place in the text.

    Places count code points, the end is exclusive.  The text between matches
    comes from splitting at the same pattern, and its lengths add up to the
    places.  With ``context``, up to that many characters around each match
    are kept as well.
    """
    gaps = F.split(text, pattern, -1)
    near = lambda x, f: f(x) if context else F.lit("")
    steps = F.transform(F.arrays_zip(values.alias("value"), F.slice(gaps, 1, F.size(values)).alias("gap"),
                                     F.slice(gaps, 2, F.size(values)).alias("next")),
                        lambda x: F.struct(x["value"].alias("value"), F.length(x["value"]).alias("n"),
                                           F.length(x["gap"]).alias("skip"),
                                           near(x["gap"], lambda g: F.right(g, F.lit(context))).alias("before"),
                                           near(x["next"], lambda g: F.left(g, F.lit(context))).alias("after")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("out"))

    def step(acc: Column, x: Column) -> Column:
        begin = acc["at"] + x["skip"]
        span = F.struct(begin.alias("from"), (begin + x["n"]).alias("to"), x["value"].alias("value"),
                        x["before"].alias("before"), x["after"].alias("after"))
        return F.struct((begin + x["n"]).alias("at"), F.array_append(acc["out"], span).alias("out"))

    spans = F.aggregate(steps, start, step, lambda acc: acc["out"])
    return F.when(F.size(values) > 0, spans).otherwise(F.array().cast(SPAN))


def listed(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["from"], s["to"])), ",")


def only(spans: Column | str, kind: str) -> Column:
    """The spans of one kind."""
    return F.filter(spans, lambda s: s["kind"] == kind)


def of_kind(kind: str, rank: int, spans: Column) -> Column:
    """Spans with their kind and its rank among kinds, without text."""
    return F.transform(spans, lambda s: F.struct(F.lit(rank).alias("rank"), s["from"].alias("from"),
                                                 s["to"].alias("to"), F.lit(kind).alias("kind")))

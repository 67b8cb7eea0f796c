"""Positions of regular-expression matches, as plain column expressions.

Spark returns matched strings but not where they start. Splitting a text at the same
pattern gives the stretches between the matches, so the running length of stretches and
matches gives every start and end in code points, in one pass over both arrays.

Patterns must not match the empty string. They should use possessive quantifiers, so that
a long run of look-alike characters costs time in proportion to its length.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_CONTEXT = 40
# A match has at least four characters, so this many of them fill the context.
_NEAR = _CONTEXT // 4
# An array grows by copying it. Running values are therefore gathered in blocks of this size.
_BLOCK = 256


def with_value(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` applied to ``value``, which is worked out once however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def running(values: Column, start: Column, step: Callable[[Column, Column], Column], kind: str) -> Column:
    """What ``step(so far, value)`` gives after each of ``values``, as an array of ``kind``."""
    state = f"struct<last:{kind},seen:array<{kind}>>"
    blocks = f"struct<last:{kind},seen:array<array<{kind}>>>"
    nothing = F.array()

    def one(at: Column, value: Column) -> Column:
        return with_value(step(at["last"], value), lambda last: F.struct(last.alias("last"), F.array_append(at["seen"], last).alias("seen")).cast(state))

    def block(at: Column, first: Column, values: Column) -> Column:
        inside = F.aggregate(F.slice(values, first, F.lit(_BLOCK)), F.struct(at["last"].alias("last"), nothing.alias("seen")).cast(state), one)
        return with_value(inside, lambda done: F.struct(done["last"].alias("last"), F.array_append(at["seen"], done["seen"]).alias("seen")).cast(blocks))

    def all_blocks(values: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.greatest(F.size(values), F.lit(1)), F.lit(_BLOCK))
        begin = F.struct(start.alias("last"), nothing.alias("seen")).cast(blocks)
        return F.aggregate(firsts, begin, lambda at, first: block(at, first, values), lambda at: F.flatten(at["seen"]))

    return with_value(values, all_blocks)


def _first(text: Column) -> Column:
    return F.substring(text, 1, _CONTEXT)


def _last(text: Column) -> Column:
    return F.substring(text, -_CONTEXT, _CONTEXT)


def _brief(text: Column) -> Column:
    """``text`` without its middle, where that is out of reach from both sides."""
    return F.when(F.length(text) > 2 * _CONTEXT, F.concat(_first(text), _last(text))).otherwise(text)


def matches(text: Column, kind: str, pattern: str, context: bool = False) -> Column:
    """All leftmost, non-overlapping matches of ``pattern``, in order: kind, start, end
    (exclusive) and the matched ``value``. With ``context`` also the up to 40 characters of the
    text ``before`` and ``after`` it, other matches included. Time grows in proportion to the
    text and the number of matches."""
    fields = ["kind:string", "start:int", "end:int", "value:string"] + ["before:string", "after:string"] * context
    found = f"array<struct<{','.join(fields)}>>"
    parts = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"),
    )

    def located(parts: Column, ends: Column, brief: Column) -> Column:
        def match(part: Column, i: Column) -> Column:
            end = F.get(ends, i)
            columns = [F.lit(kind).alias("kind"), (end - F.length(part["value"])).alias("start"), end.alias("end"), part["value"].alias("value")]
            if context:
                near = F.slice(brief, F.greatest(i + 1 - _NEAR, F.lit(1)), F.least(i, F.lit(_NEAR)))
                columns += [
                    _last(F.concat(F.array_join(near, ""), _brief(part["gap"]))).alias("before"),
                    _first(F.array_join(F.slice(brief, i + 2, F.lit(_NEAR)), "")).alias("after"),
                ]
            return F.struct(*columns)

        # What follows the last match is a part without one.
        return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), match)

    def with_ends(parts: Column) -> Column:
        sizes = F.transform(parts, lambda part: F.length(part["gap"]) + F.coalesce(F.length(part["value"]), F.lit(0)))
        ends = running(sizes, F.lit(0), lambda at, size: at + size, "int")
        brief = F.transform(parts, lambda part: F.concat(_brief(part["gap"]), F.coalesce(_brief(part["value"]), F.lit(""))))
        return with_value(ends, lambda ends: with_value(brief if context else F.array(), lambda brief: located(parts, ends, brief)))

    return F.when(F.rlike(text, F.lit(pattern)), with_value(parts, with_ends).cast(found)).otherwise(F.array().cast(found))


def listed(found: Column) -> Column:
    """Matches as text: ``kind:start:end``, joined by commas in their present order."""
    return F.array_join(F.transform(found, lambda m: F.concat_ws(":", m["kind"], m["start"], m["end"])), ",")


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")

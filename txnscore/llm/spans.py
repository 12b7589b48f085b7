"""Places of regular-expression matches in a text, as Spark SQL expressions.

A span is a struct ``start, rank, end, kind`` in code points, ``end`` exclusive;
``rank`` orders kinds that start at the same place.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

NO_SPANS = "array<struct<start:int,rank:int,end:int,kind:string>>"


# Growing an array copies it, so long ones are put together in blocks of this size.
_BLOCK = 512


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is worked out once however often ``body`` names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _blocks(items: Column) -> Column:
    last = F.floor((F.greatest(F.size(items), F.lit(1)) - 1) / _BLOCK).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda at: F.slice(items, at * _BLOCK + 1, F.lit(_BLOCK)))


def running(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """What ``merge`` makes of 0 and the first, the first two, ... of the integers in ``values``."""

    def after_each(part: Column, start: Column) -> Column:
        grown = F.aggregate(part, F.array(start), lambda seen, v: F.concat(seen, F.array(merge(F.element_at(seen, -1), v))))
        return F.slice(grown, F.lit(2), F.size(part))

    def joined(blocks: Column) -> Column:
        totals = F.transform(blocks, lambda part: F.aggregate(part, F.lit(0), merge))
        starts = F.slice(F.concat(F.array(F.lit(0)), after_each(totals, F.lit(0))), F.lit(1), F.size(blocks))
        return F.flatten(F.zip_with(blocks, starts, after_each))

    return _let(_blocks(values), joined)


def match_spans(
    text: Column,
    pattern: Column,
    rank: int,
    kind: str,
    accept: Callable[[Column], Column] | None = None,
) -> Column:
    """Spans of the leftmost non-overlapping matches of ``pattern`` that ``accept`` lets through.

    The text between two matches and the matches themselves alternate, so their
    lengths give every start; a text without a match is not split. Patterns must not
    match the empty string.
    """

    def span(piece: Column, end: Column) -> Column:
        found = piece["found"]
        fits = found.isNotNull() if accept is None else found.isNotNull() & accept(found)
        start = (end - F.length(found)).cast("int")
        place = [start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind")]
        return F.when(fits, F.struct(*place))

    def spans(pieces: Column) -> Column:
        sizes = F.transform(pieces, lambda p: F.length(p["gap"]) + F.coalesce(F.length(p["found"]), F.lit(0)))
        found = F.zip_with(pieces, running(sizes, lambda a, b: a + b), span)
        return F.filter(found, lambda s: s.isNotNull())

    def placed(matches: Column) -> Column:
        pieces = F.arrays_zip(matches.alias("found"), F.split(text, pattern, -1).alias("gap"))
        return F.when(F.size(matches) > 0, _let(pieces, spans)).otherwise(F.array().cast(NO_SPANS))

    return _let(F.regexp_extract_all(text, pattern, F.lit(0)), placed)


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end`` joined by commas, ordered by start and then by rank."""
    shown = F.transform(
        F.array_sort(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(shown, ",")


def masked(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in brackets.

    Overlapping spans are replaced together, by the kind of the first.
    """

    def cut(span: Column, done: Column) -> Column:
        """The text to keep after ``done``, and what follows it."""
        label = F.when(span["start"] >= done, F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]")))
        return F.struct(
            done.alias("start"),
            F.greatest(done, span["start"]).alias("end"),
            F.coalesce(label, F.lit("")).alias("label"),
        )

    def shown(part: Column) -> Column:
        base = F.get(part, F.lit(0))["start"]
        near = F.substring(text, base + 1, F.element_at(part, -1)["end"] - base)
        piece = lambda near, c: F.concat(F.substring(near, c["start"] - base + 1, c["end"] - c["start"]), c["label"])
        return _let(near, lambda near: F.array_join(F.transform(part, lambda c: piece(near, c)), ""))

    def replaced(ordered: Column, ends: Column) -> Column:
        before = F.slice(F.concat(F.array(F.lit(0)), ends), F.lit(1), F.size(ordered))
        rest = F.substring(text, F.element_at(ends, -1) + 1, F.length(text))
        kept = _let(_blocks(F.zip_with(ordered, before, cut)), lambda blocks: F.array_join(F.transform(blocks, shown), ""))
        return F.concat(kept, rest)

    def whole(ordered: Column) -> Column:
        ends = running(F.transform(ordered, lambda s: s["end"]), lambda a, b: F.greatest(a, b))
        return _let(ends, lambda ends: replaced(ordered, ends))

    return F.when(F.size(spans) > 0, _let(F.array_sort(spans), whole)).otherwise(text)

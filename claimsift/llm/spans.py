"""Finding and replacing spans of a text with built-in functions only.

A span is a struct of ``start``, ``end``, ``kind`` and the matched ``value``. Positions count code
points from 0, and the end is exclusive.
"""

import operator
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

_BYTES_PER_CODE_POINT = 4
_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


@dataclass(frozen=True)
class Rule:
    """A Java regular expression that cannot match nothing, and a test of the matched text.

    If every match holds one of some ``signs``, naming them spares other texts the expression.
    """

    kind: str
    pattern: str
    accepts: Callable[[Column], Column] | None = None
    signs: str = ""


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate a value once, however often the body's lambdas use it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def exclusive_scan(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """For each integer of an array, all those before it combined, starting from 0.

    Appending to an array copies it, so this works in blocks of the square root of the length.
    """

    def scan(items: Column, start: Column) -> Column:
        def step(seen: Column, item: Column) -> Column:
            return F.array_append(seen, combine(F.element_at(seen, -1), item))

        return F.slice(F.aggregate(items, F.array(start), step), 1, F.size(items))

    def in_blocks(items: Column) -> Column:
        width = F.sqrt(F.size(items)).cast("int") + 8
        starts = F.sequence(F.lit(1), F.size(items) + 1, width)
        return F.transform(starts, lambda start: F.slice(items, start, width))

    def scan_blocks(blocks: Column) -> Column:
        totals = F.transform(
            blocks,
            lambda block: F.aggregate(block, F.lit(0), lambda a, b: combine(a, b)),
        )
        return F.flatten(F.zip_with(blocks, scan(totals, F.lit(0)), scan))

    return bind(bind(values, in_blocks), scan_blocks)


def find_spans(text: Column, rule: Rule) -> Column:
    """The leftmost non-overlapping matches, without those that the rule does not accept."""

    def span(value: Column, end: Column) -> Column:
        return F.struct(
            (end - F.length(value)).alias("start"),
            end.alias("end"),
            F.lit(rule.kind).alias("kind"),
            value.alias("value"),
        )

    def locate(values: Column) -> Column:
        # A text is its gaps and matches in turn, so their lengths add up to the positions.
        gaps = F.slice(F.split(text, rule.pattern), 1, F.size(values))
        strides = F.zip_with(
            gaps, values, lambda gap, value: F.length(gap) + F.length(value)
        )
        ends = bind(
            strides,
            lambda own: F.zip_with(
                exclusive_scan(own, operator.add), own, lambda a, b: a + b
            ),
        )
        spans = F.zip_with(values, ends, span)
        if rule.accepts:
            spans = F.filter(spans, lambda found: rule.accepts(found["value"]))
        return F.when(F.size(values) > 0, spans).otherwise(F.array())

    matches = F.regexp_extract_all(text, F.lit(rule.pattern), 0)
    if rule.signs:
        has_sign = reduce(operator.or_, map(text.contains, rule.signs))
        matches = F.when(has_sign, matches).otherwise(F.array())
    return bind(matches, locate)


def filter_uncovered_spans(spans: Column, covers: Column) -> Column:
    """Those of some disjoint spans that lie within none of the ``covers``, by their start."""

    def entries(items: Column, is_own: bool) -> Column:
        own = F.lit(is_own).alias("is_own")
        return F.transform(
            items,
            lambda span: F.struct(
                span["start"].alias("start"), own, span.alias("span")
            ),
        )

    def uncovered(entry: Column, covered: Column) -> Column:
        return F.when(entry["is_own"] & (entry["span"]["end"] > covered), entry["span"])

    def sweep(ordered: Column) -> Column:
        return F.zip_with(
            ordered, exclusive_scan(ordered["span"]["end"], F.greatest), uncovered
        )

    ordered = F.sort_array(F.concat(entries(covers, False), entries(spans, True)))
    return F.filter(bind(ordered, sweep), lambda span: span.isNotNull())


def encode_utf32(text: Column) -> Column:
    """The text with equally wide code points, so that ``excerpt`` need not count from the start."""
    return F.encode(F.make_valid_utf8(text), "UTF-32")


def slice_utf32(wide: Column, start: Column, end: Column) -> Column:
    """The code points of a widened text from ``start`` up to ``end``, if there are any."""
    length = F.greatest(end - start, F.lit(0))
    part = F.substring(
        wide, start * _BYTES_PER_CODE_POINT + 1, length * _BYTES_PER_CODE_POINT
    )
    return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), part), "UTF-32")


def placeholder(span: Column) -> Column:
    return F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column] = placeholder
) -> Column:
    """The text with each span replaced. A span that lies within others just goes with them."""

    def rewrite(given: Column) -> Column:
        wide, edits = given["wide"], given["edits"]

        def up_to(edit: Column, done: Column) -> Column:
            new = F.when(edit["end"] > done, edit["new"]).otherwise("")
            return F.concat(slice_utf32(wide, done, edit["start"]), new)

        parts = F.zip_with(edits, exclusive_scan(edits["end"], F.greatest), up_to)
        rest = slice_utf32(wide, F.array_max(edits["end"]), F.length(text))
        return F.concat(F.array_join(parts, ""), rest)

    def edit(span: Column) -> Column:
        return F.struct(
            span["start"].alias("start"),
            (-span["end"]).alias("longest_first"),
            span["end"].alias("end"),
            replacement(span).alias("new"),
        )

    edits = F.sort_array(F.transform(spans, edit))
    given = F.struct(encode_utf32(text).alias("wide"), edits.alias("edits"))
    return F.when(F.size(spans) > 0, bind(given, rewrite)).otherwise(text)


def drop_span_values(spans: Column) -> Column:
    """Spans that can be stored and shared, since they no longer hold what they found."""
    return F.transform(spans, lambda span: span.dropFields("value"))

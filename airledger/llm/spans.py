"""Find and replace text spans using built-in Spark SQL functions.

A span is a struct with `start` (inclusive) and `end` (exclusive) offsets in code points. Every
operation is linear in the text length, up to a logarithmic factor, regardless of the span count.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

Slicer = Callable[[Column, Column], Column]

MATCHES_TYPE = "array<struct<start:int,end:int,value:string,kind:string>>"

# Java's decoder strips one leading byte order mark, so prepend one to keep each slice intact.
_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `value`, evaluating `value` only once however often it is referenced."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive scan of non-negative integers with `combine`, by recursive doubling."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            acc, lambda x, i: combine(x, F.coalesce(F.get(acc, i - stride), F.lit(0)))
        )

    def build_steps(array: Column) -> Column:
        return F.sequence(F.lit(0), F.log2(F.size(array) + 1).cast("int"))

    return let(values, lambda array: F.aggregate(build_steps(array), array, scan_step))


def running_sums(values: Column) -> Column:
    return prefix_scan(values, lambda a, b: a + b)


def find_matches(
    text: Column, pattern: str, kind: str, hints: Sequence[str] = ()
) -> Column:
    """Return the leftmost non-overlapping regex matches as spans with `value` and `kind`.

    `hints` is an optional substring prefilter: texts containing none of the hints are skipped, so
    every match must contain at least one.
    """

    def build_span(value: Column, end: Column) -> Column:
        return F.struct(end - F.length(value), end, value, F.lit(kind))

    def locate_matches(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        ends = running_sums(
            F.zip_with(gaps, values, lambda a, b: F.length(a) + F.length(b))
        )
        return F.when(
            F.size(values) > 0, F.zip_with(values, ends, build_span).cast(MATCHES_TYPE)
        )

    matches = let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)
    if hints:
        matches = F.when(reduce(or_, map(text.contains, hints)), matches)
    return F.coalesce(matches, F.array().cast(MATCHES_TYPE))


def in_order(spans: Column, kinds: Sequence[str]) -> Column:
    """Sort spans by start offset, breaking ties by the order of `kinds`."""
    priority = F.array(*map(F.lit, kinds))

    def add_sort_key(span: Column) -> Column:
        return F.struct(
            span["start"], F.array_position(priority, span["kind"]), span.alias("span")
        )

    return F.sort_array(F.transform(spans, add_sort_key))["span"]


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated `kind:start:end` entries."""
    formatted = F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(formatted, ",")


def with_slicer(text: Column, body: Callable[[Slicer], Column]) -> Column:
    """Call `body` with a function that slices `text` by start and end offset without a scan."""

    def make_slicer(utf32: Column) -> Slicer:
        def slice_text(start: Column, end: Column) -> Column:
            span_bytes = F.substring(
                utf32, 4 * start + 1, 4 * F.greatest(end - start, F.lit(0))
            )
            return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), span_bytes), "UTF-32")

        return slice_text

    return let(F.encode(text, "UTF-32"), lambda utf32: body(make_slicer(utf32)))


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace each span in `text` with its `replacement`. Spans must be sorted by start offset.

    A span fully covered by earlier spans is skipped. A span that extends past them has its
    remaining text replaced.
    """

    def rewrite_text(slice_text: Slicer, max_ends: Column) -> Column:
        def render_segment(span: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            segment = F.concat(slice_text(prev_end, span["start"]), span["replacement"])
            return F.when(span["end"] > prev_end, segment)

        suffix = slice_text(F.array_max(max_ends), F.length(text))
        return F.concat(F.array_join(F.transform(spans, render_segment), ""), suffix)

    replaced = let(
        prefix_scan(spans["end"], F.greatest),
        lambda max_ends: with_slicer(
            text, lambda slice_text: rewrite_text(slice_text, max_ends)
        ),
    )
    return F.when(F.size(spans) > 0, replaced).otherwise(text)

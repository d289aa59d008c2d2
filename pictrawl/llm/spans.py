"""Regex matching with offsets, implemented using only Column functions.

A span is a struct of ``kind``, ``start``, ``end`` and ``value``. Offsets are 0-based and measured in code points,
and the end is exclusive. Values used in a lambda are bound with ``let`` so Spark does not recompute them per element.
"""

from codecs import BOM_UTF32_BE
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import add, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from pictrawl.functions.text import evaluate_once as let

SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, value: string>>"


def running_totals(
    numbers: Column, combine: Callable[[Column, Column], Column] = add
) -> Column:
    """Compute a prefix scan of non-negative ints by recursive doubling, since array appends take quadratic time."""

    def apply_scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(F.lit(2), step).cast("int")
        return F.transform(
            acc,
            lambda value, index: combine(
                value, F.coalesce(F.get(acc, index - stride), F.lit(0))
            ),
        )

    def build_steps(values: Column) -> Column:
        return F.sequence(F.lit(0), F.log2(F.size(values) + 1).cast("int"))

    return let(
        numbers.cast("array<int>"),
        lambda values: F.aggregate(build_steps(values), values, apply_scan_step),
    )


def span(kind: Column, start: Column, end: Column, value: Column) -> Column:
    """Build a span struct from its fields."""
    return F.struct(
        kind.alias("kind"), start.alias("start"), end.alias("end"), value.alias("value")
    )


def empty_spans() -> Column:
    """Return an empty array of spans."""
    return F.array().cast(SPANS_SCHEMA)


def find_matches(
    text: Column,
    pattern: str,
    build_match: Callable[[Column, Column, Column, Column], Column],
) -> Column:
    """Return ``build_match(value, end, before, after)`` for each leftmost non-overlapping match, or null if none.

    ``before`` and ``after`` are the text up to the adjacent matches. A text with no match is scanned only once.
    """

    def locate_matches(values: Column, gaps: Column) -> Column:
        ends = running_totals(
            F.transform(
                values, lambda value, index: F.length(gaps[index]) + F.length(value)
            )
        )
        return F.transform(
            ends,
            lambda end, index: build_match(
                values[index], end, gaps[index], gaps[index + 1]
            ),
        )

    return let(
        F.regexp_extract_all(text, F.lit(pattern), 0),
        lambda values: F.when(
            F.size(values) > 0,
            let(F.split(text, pattern), lambda gaps: locate_matches(values, gaps)),
        ),
    )


@dataclass(frozen=True)
class SpanFinder:
    """Finds matches of ``pattern`` that pass ``valid``. If ``needs`` is set, a text must contain one of its strings."""

    kind: str
    pattern: str
    valid: Callable[[Column], Column] | None = None
    needs: tuple[str, ...] = ()

    def spans(self, text: Column) -> Column:
        """Return the spans in ``text`` by start offset. Invalid matches are dropped and their text is not rescanned."""
        matches = find_matches(
            text,
            self.pattern,
            lambda value, end, *_: span(
                F.lit(self.kind), end - F.length(value), end, value
            ),
        )
        if self.valid:
            matches = F.filter(matches, lambda x: self.valid(x["value"]))
        if self.needs:
            matches = F.when(reduce(or_, map(text.contains, self.needs)), matches)
        return F.coalesce(matches, empty_spans())


def sort_by_start(spans: Column) -> Column:
    """Sort spans by start offset. The sort is stable."""
    return F.array_sort(spans, lambda left, right: left["start"] - right["start"])


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span in ``text`` with its kind in brackets. Overlapping spans merge into the first one's marker."""

    def build_redacted_text(
        sorted_spans: Column, max_ends: Column, utf32_bytes: Column
    ) -> Column:
        def extract_gap(index: Column, end: Column) -> Column:
            start = F.coalesce(F.get(max_ends, index - 1), F.lit(0))
            gap_bytes = F.substr(utf32_bytes, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(BOM_UTF32_BE), gap_bytes), "UTF-32")

        def format_segment(current_span: Column, index: Column) -> Column:
            starts_group = (index == 0) | (
                current_span["start"] >= F.get(max_ends, index - 1)
            )
            return F.when(
                starts_group,
                F.format_string(
                    "%s[%s]",
                    extract_gap(index, current_span["start"]),
                    current_span["kind"],
                ),
            )

        suffix = extract_gap(
            F.size(sorted_spans), (F.octet_length(utf32_bytes) / 4).cast("int")
        )
        return F.concat(
            F.array_join(F.transform(sorted_spans, format_segment), ""), suffix
        )

    def redact_sorted(sorted_spans: Column, utf32_bytes: Column) -> Column:
        return let(
            running_totals(sorted_spans["end"], F.greatest),
            lambda max_ends: build_redacted_text(sorted_spans, max_ends, utf32_bytes),
        )

    # UTF-32 uses four bytes per code point, which allows random access without scanning the preceding text.
    return let(
        sort_by_start(spans),
        lambda sorted_spans: let(
            F.encode(text, "UTF-32"),
            lambda utf32_bytes: redact_sorted(sorted_spans, utf32_bytes),
        ),
    )


def count_spans(spans: Column, kind: str) -> Column:
    """Count the spans of the given kind."""
    return F.size(F.filter(spans, lambda x: x["kind"] == kind)).cast("long")


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries without exposing their values."""
    return F.array_join(
        F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])),
        ",",
    )

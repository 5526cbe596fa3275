"""Operations on array columns of date intervals (spans).

A span is a struct with a `first_day` and an inclusive `last_day`, which is null if open-ended.
Arrays must be sorted by `first_day` and passed as plain column references to avoid recomputation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_union,
    coalesce,
    date_add,
    date_sub,
    floor,
    get,
    lit,
    log2,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)


def span_contains_date(span: Column, day: Column) -> Column:
    """Return whether `day` falls within the span."""
    return day.between(span["first_day"], coalesce(span["last_day"], day))


def find_later_overlaps(spans: Column, index: Column) -> Column:
    """Return the subsequent spans that overlap the span at `index`.

    They immediately follow it in sort order, so a binary search finds them without a full scan.
    """
    exponents = sequence(floor(log2(size(spans))), lit(0))

    def advance_search(last_match: Column, exponent: Column) -> Column:
        candidate = last_match + F.pow(2, exponent).cast("int")
        overlaps = span_contains_date(
            get(spans, index), get(spans, candidate)["first_day"]
        )
        return when(overlaps, candidate).otherwise(last_match)

    return F.slice(
        spans, index + 2, aggregate(exponents, index, advance_search) - index
    )


def resolve_overlaps(spans: Column) -> Column:
    """Split spans at every boundary into disjoint segments, each with its last covering `span`."""
    exclusive_ends = transform(spans, lambda span: date_add(span["last_day"], 1))
    boundaries = sort_array(
        array_compact(array_union(spans["first_day"], exclusive_ends))
    )

    def build_segment(first_day: Column, next_boundary: Column) -> Column:
        covering_spans = F.filter(
            spans, lambda span: span_contains_date(span, first_day)
        )
        return struct(
            first_day.alias("first_day"),
            date_sub(next_boundary, 1).alias("last_day"),
            try_element_at(covering_spans, lit(-1)).alias("span"),
        )

    segments = zip_with(
        boundaries, F.slice(boundaries, 2, size(spans) * 2), build_segment
    )
    return F.filter(segments, lambda segment: segment["span"].isNotNull())

"""Column expression helpers for working with arrays."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Inside a lambda, Catalyst would re-evaluate every reference."""
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array, such as a running total or maximum.

    The stride doubles on each pass, which takes O(n log n) steps. Appending to a growing array would take O(n^2).
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    def scan(initial: Column) -> Column:
        exponents = F.sequence(
            F.lit(0), F.floor(F.log2(F.greatest(F.size(initial), F.lit(1)))).cast("int")
        )
        return F.aggregate(exponents, initial, scan_step)

    return let(values, scan)


def span(start: Column, end: Column) -> Column:
    """Return a struct for the half-open interval ``[start, end)``."""
    return F.struct(start.alias("start"), end.alias("end"))


def gaps_between(spans: Column, length: Column) -> Column:
    """Return the intervals of ``[0, length)`` not covered by an array of ``start``, ``end`` spans sorted by start.

    Overlapping and adjacent spans are merged. The first and last gaps are included even when empty, so
    exactly one merged span lies between consecutive gaps.
    """

    def build_gaps(starts: Column, max_ends: Column) -> Column:
        candidates = F.zip_with(max_ends, starts, span)
        return F.filter(
            candidates,
            lambda gap, i: (gap["start"] < gap["end"])
            | (i == 0)
            | (i == F.size(starts) - 1),
        )

    def invert_spans(bound_spans: Column) -> Column:
        max_ends = F.concat(
            F.array(F.lit(0)), prefix_scan(bound_spans["end"], F.greatest)
        )
        return let(
            F.concat(bound_spans["start"], F.array(length)),
            lambda starts: build_gaps(starts, max_ends),
        )

    return let(spans, invert_spans)


def slice_spans(data: Column, spans: Column) -> Column:
    """Extract the slice of a binary value covered by each ``start``, ``end`` span."""
    return let(
        data,
        lambda bound_data: F.transform(
            spans, lambda s: bound_data.substr(s["start"] + 1, s["end"] - s["start"])
        ),
    )

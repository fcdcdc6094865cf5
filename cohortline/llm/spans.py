"""Column expressions for finding and replacing text spans.

Offsets are zero-based code point positions, and end offsets are exclusive. Runtime is roughly linear in the text
length, regardless of the number of spans.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK_SIZE = 512


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), func)[0]


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sum or maximum of an array of non-negative numbers, doubling the stride at each step."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc, lambda x, i: combine(x, F.coalesce(F.get(acc, i - stride), F.lit(0)))
        )

    def scan(values: Column) -> Column:
        exponents = F.sequence(F.lit(0), F.log2(F.size(values) + 1).cast("int"))
        return F.aggregate(
            F.transform(exponents, lambda exponent: F.pow(2, exponent).cast("int")),
            values,
            scan_step,
        )

    return bind(numbers, scan)


def find_matches(text: Column, pattern: Column) -> Column:
    """Return the leftmost non-overlapping matches as structs of `start`, `end` and `value`.

    The pattern must not match the empty string.
    """

    def add_offsets(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        ends = prefix_scan(
            F.zip_with(
                gaps, values, lambda gap, value: F.length(gap) + F.length(value)
            ),
            lambda a, b: a + b,
        )
        return F.when(
            F.size(values) > 0, F.zip_with(values, ends, _match_struct)
        ).otherwise(F.array())

    return bind(F.regexp_extract_all(text, pattern, 0), add_offsets)


def _match_struct(value: Column, end: Column) -> Column:
    return F.struct(
        (end - F.length(value)).alias("start"), end.alias("end"), value.alias("value")
    )


def apply_edits(text: Column, edits: Column) -> Column:
    """Apply a non-empty array of edits (`start`, `end`, `replacement`), sorted by `start`.

    Overlapping edits are merged: their combined span is replaced with the first edit's replacement.
    """

    def rewrite(blocks: Column, max_ends: Column) -> Column:
        def build_segment(edit: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            return F.when(
                edit["start"] >= prev_end,
                F.concat(
                    _substring_from_blocks(blocks, prev_end, edit["start"]),
                    edit["replacement"],
                ),
            )

        tail = _substring_from_blocks(
            blocks, F.element_at(max_ends, -1), F.size(blocks) * _BLOCK_SIZE
        )
        return F.concat(F.array_join(F.transform(edits, build_segment), ""), tail)

    # Split the text into blocks first, because each substring call scans its UTF-8 input from the start.
    text_blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_BLOCK_SIZE}}}"), 0)
    return bind(
        text_blocks,
        lambda blocks: bind(
            prefix_scan(edits["end"], F.greatest),
            lambda max_ends: rewrite(blocks, max_ends),
        ),
    )


def _substring_from_blocks(blocks: Column, start: Column, end: Column) -> Column:
    first = (start / _BLOCK_SIZE).cast("int")
    last = (end / _BLOCK_SIZE).cast("int")
    return F.substr(
        F.array_join(F.slice(blocks, first + 1, last - first + 1), ""),
        start % _BLOCK_SIZE + 1,
        end - start,
    )

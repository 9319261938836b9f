"""Column expressions over arrays of byte ranges, each a struct of ``start`` and an exclusive ``end``."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from supplytrace.llm.rows import evaluate_once

# Inclusive range of UTF-8 continuation bytes. A character has at most three of them.
CONTINUATION_BYTES = (b"\x80", b"\xbf")
MAX_CONTINUATION_BYTES = 3


def merge_spans(spans: Column) -> Column:
    """Merge overlapping and adjacent ``spans`` into sorted, disjoint ranges."""

    def merge_sorted_bounds(starts: Column, ends: Column) -> Column:
        # With starts and ends sorted independently, a gap occurs exactly where a start exceeds the previous end.
        merged_starts = F.filter(
            starts, lambda start, i: F.coalesce(start > F.get(ends, i - 1), F.lit(True))
        )
        merged_ends = F.filter(
            ends, lambda end, i: F.coalesce(F.get(starts, i + 1) > end, F.lit(True))
        )
        return F.zip_with(
            merged_starts,
            merged_ends,
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        )

    sorted_bounds = F.array(F.sort_array(spans["start"]), F.sort_array(spans["end"]))
    return evaluate_once(
        sorted_bounds, lambda bounds: merge_sorted_bounds(bounds[0], bounds[1])
    )


def covered_length(spans: Column) -> Column:
    """Return the total byte length of ``spans``, which must not overlap."""
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


def remove_spans(body: Column, spans: Column, whole_characters: bool = False) -> Column:
    """Remove ``spans``, which must already be merged, from the bytes of ``body``.

    If ``whole_characters`` is set, partially covered UTF-8 characters are removed entirely.
    """
    gap_starts = F.concat(F.array(F.lit(0)), spans["end"])

    def concat_gaps(data: Column) -> Column:
        def extract_gap(start: Column, end: Column) -> Column:
            if whole_characters:
                start = _find_character_boundary(data, start, 1)
                end = _find_character_boundary(data, end, -1)
            return F.substring(data, start + 1, end - start)

        gaps = F.zip_with(
            gap_starts, F.concat(spans["start"], F.array(F.length(data))), extract_gap
        )
        # Casts between binary and string preserve the raw bytes, even for incomplete UTF-8 sequences.
        return F.array_join(gaps.cast("array<string>"), "").cast("binary")

    return evaluate_once(body, concat_gaps)


def _find_character_boundary(data: Column, offset: Column, step: int) -> Column:
    """Return the nearest UTF-8 character boundary, searching from ``offset`` in the direction of ``step``."""
    boundary = offset + step * MAX_CONTINUATION_BYTES
    for distance in reversed(range(MAX_CONTINUATION_BYTES)):
        pos = offset + step * distance
        boundary = F.when(
            F.substring(data, pos + 1, F.lit(1)).between(
                *map(F.lit, CONTINUATION_BYTES)
            ),
            boundary,
        ).otherwise(pos)
    return boundary

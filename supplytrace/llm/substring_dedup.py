"""Exact substring deduplication: remove every long substring that occurs more than once in a corpus.

A corpus is too large for a single suffix array, but identical windows have identical anchors (see
:mod:`anchors`), so the search can be partitioned by anchor without missing a match:

1. Split texts into passages. Passages whose anchor occurs only once contain no duplicates and are pruned.
2. Deduplicate identical passages across all documents, keeping an occurrence count.
3. Treat each distinct passage as a shard with its own Burrows-Wheeler transform. Merge each anchor's shards
   by interleave refinement (see :mod:`bwt`) to get the intervals of duplicate windows.
4. Recursively split anchor groups that exceed the merge size limit using longer anchors, up to the full
   window. This keeps every merge small, however skewed the corpus is.

Windows are measured in bytes or words (see :mod:`symbols`). Both units are processed in the same pass,
so searching in both takes no more scans or shuffles than searching in one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F
from xxhash import xxh3_128_digest

from supplytrace.llm.anchors import split_into_passages
from supplytrace.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
)
from supplytrace.llm.bwt import find_repeated_ranges
from supplytrace.llm.rows import (
    ROW_KEY,
    column,
    deduplicate_by_row_key,
    build_row_key,
    select,
    unwrap_rows,
    to_utf8_bytes,
    wrap_rows,
)
from supplytrace.llm.spans import merge_spans, remove_spans
from supplytrace.llm.symbols import UNITS, WordSequences
from supplytrace.llm.workers import batch_by_size, map_column, map_groups, map_texts
from supplytrace.operators.pruning import apply_bloom_filter, sparse_left_join
from supplytrace.operators.skew import lookup_join
from supplytrace.scratch import Materializer, materialize, working_tables

DIGEST_COLUMNS = ("digest_a", "digest_b")
PASSAGE_SCHEMA = (
    "key_a long, key_b long, copies long, unit int, start int, length int, start_byte int, end_byte int, "
    "anchor long, recurs int, digest_a long, digest_b long"
)
SPANS_TYPE = "array<struct<start: int, end: int>>"
# Anchor length as a fraction of the window width, for each recursion level.
ANCHOR_LENGTH_RATIOS = (1 / 4, 7 / 8, 63 / 64, 1)
# Small anchor groups are batched into one merge until their combined size reaches this many bytes.
BATCH_BYTES = 1 << 17


def find_duplicate_substrings(
    documents: DataFrame,
    width: int = 400,
    id_column: str = "doc_id",
    text_column: str = "text",
    merge_bytes: int = BATCH_BYTES,
    words: int | None = None,
) -> DataFrame:
    """Add a ``spans`` column with the maximal byte ranges covered by duplicate ``width``-byte substrings.

    Texts are read as UTF-8, with null treated as empty. Matches may be in the same text and may overlap, but
    never cross a text boundary. All occurrences are marked, including the first. Each row is a separate document
    regardless of its id, so a duplicate row duplicates its entire text. Spans are sorted and ``end`` is exclusive.

    If ``words`` is set, also add ``word_spans``: the byte ranges covered by duplicate sequences of that many whole
    words, regardless of their byte length or the ASCII whitespace between them. This does not affect ``spans``.

    ``merge_bytes`` limits the amount of text per merge. It controls how work is split and never changes the result.
    """
    if width < 1:
        raise ValueError("The width must be at least one byte.")
    if words is not None and words < 1:
        raise ValueError("A passage must have at least one word.")
    row_key = build_row_key(id_column, text_column)
    texts = select(
        documents,
        **row_key,
        copies=F.lit(1).cast("long"),
        body=to_utf8_bytes(text_column),
    )
    widths = {"spans": width, "in_words": words} if words else {"spans": width}
    levels = sorted(
        {
            tuple(max(1, int(size * ratio)) for size in widths.values())
            for ratio in ANCHOR_LENGTH_RATIOS
        }
    )
    with working_tables() as store:
        search = _SubstringSearch(tuple(widths.values()), merge_bytes, store)
        duplicate_ranges = search.covered_ranges(
            texts.withColumn("unit", F.lit(None).cast("int")), levels
        )
        unit_conditions = {
            name: F.col("unit") == unit for unit, name in enumerate(widths)
        }
        spans = materialize(
            _merge_spans_by_key(duplicate_ranges, ROW_KEY, **unit_conditions)
        )
    joined_df = sparse_left_join(wrap_rows(documents, **row_key), spans, ROW_KEY)
    output_columns = {"spans": F.coalesce("spans", F.array())}
    if words:
        body = F.col("row")[text_column].cast("string").cast("binary")
        word_spans = F.coalesce("in_words", F.array())
        output_columns["word_spans"] = map_column(
            documents.sparkSession,
            _word_spans_to_byte_spans,
            SPANS_TYPE,
            body,
            word_spans,
        )
    return unwrap_rows(joined_df, **output_columns)


def remove_duplicate_substrings(
    documents: DataFrame,
    width: int = 400,
    id_column: str = "doc_id",
    text_column: str = "text",
    words: int | None = None,
) -> DataFrame:
    """Remove the spans found by :func:`find_duplicate_substrings` from each text, keeping all rows and columns.

    If ``words`` is set, word spans are removed too. Both span types are computed independently on the original text.
    Partially covered characters are removed entirely, so texts remain valid UTF-8. Null texts stay null.
    """
    df = wrap_rows(
        documents, id=column(id_column), text=column(text_column).cast("string")
    )
    df = find_duplicate_substrings(df, width, "id", words=words)
    if words:
        df = df.withColumn("spans", merge_spans(F.concat("spans", "word_spans")))
    deduped_text = remove_spans(
        F.col("text").cast("binary"), F.col("spans"), whole_characters=True
    ).cast("string")
    df = df.withColumn("text", F.when(F.col("text").isNotNull(), deduped_text))
    return select(
        df,
        **{name: F.col("row")[name] for name in documents.columns}
        | {text_column: F.col("text")},
    )


@dataclass(frozen=True)
class _SubstringSearch:
    """Search settings, with one window width per unit, and the materializer for intermediate tables."""

    widths: tuple[int, ...]
    merge_bytes: int
    store: Materializer

    def covered_ranges(
        self, texts: DataFrame, levels: Sequence[tuple[int, ...]]
    ) -> DataFrame:
        """Return the row key, unit, start and end of each range in ``texts`` covered by duplicate windows.

        ``texts`` has the row key, ``copies``, ``body`` and ``unit`` columns, where a null unit means all units.
        Each entry in ``levels`` holds one anchor length per unit.
        """
        anchor_lengths, *remaining_levels = levels
        occurrences = self._cuts_with_shared_anchors(texts, anchor_lengths)
        passages = self._distinct_passages(occurrences)
        shards = self.store(_join_passage_bytes(passages.filter("undecided"), texts))

        needs_split = (F.col("anchor_bytes") > self.merge_bytes) & F.lit(
            bool(remaining_levels)
        )
        matches = self._merge(shards.filter(~needs_split))
        if not shards.filter(needs_split).isEmpty():
            shard_texts = (
                shards.filter(needs_split)
                .select(*DIGEST_COLUMNS, "copies", "body", "unit")
                .toDF(*texts.columns)
            )
            matches = matches.union(
                self.covered_ranges(shard_texts, remaining_levels).drop("unit")
            )
        matches = matches.union(
            passages.filter("copies > 1").select(*DIGEST_COLUMNS, F.lit(0), "length")
        )

        passage_spans = self.store(
            _merge_spans_by_key(matches, DIGEST_COLUMNS, spans=F.lit(True))
        )
        joined_df = lookup_join(
            occurrences.select(*ROW_KEY, "unit", "start", *DIGEST_COLUMNS),
            passage_spans,
            DIGEST_COLUMNS,
        )
        joined_df = joined_df.select(
            *ROW_KEY, "unit", "start", F.explode("spans").alias("inside")
        )
        return joined_df.selectExpr(
            *ROW_KEY,
            "unit",
            "start + inside.start AS start",
            "start + inside.end AS end",
        )

    def _cuts_with_shared_anchors(
        self, texts: DataFrame, anchor_lengths: tuple[int, ...]
    ) -> DataFrame:
        extract_passages = partial(
            _extract_passages, widths=self.widths, anchor_lengths=anchor_lengths
        )
        with working_tables() as store:
            occurrences = store(map_texts(texts, extract_passages, PASSAGE_SCHEMA))
            shared_anchors = (
                occurrences.groupBy("anchor")
                .agg(F.expr("sum(copies + recurs) AS uses"))
                .filter("uses > 1")
            )
            return self.store(
                apply_bloom_filter(occurrences, shared_anchors, ["anchor"])
            )

    def _distinct_passages(self, occurrences: DataFrame) -> DataFrame:
        """Deduplicate passages, flagging anchors as ``undecided`` if a single-copy passage may share windows."""
        passages = self.store(
            occurrences.groupBy(
                "unit", "anchor", *DIGEST_COLUMNS, "length", "recurs"
            ).agg(
                F.sum("copies").alias("copies"),
                F.min(F.struct(*ROW_KEY, "start_byte", "end_byte")).alias("source"),
            )
        )
        anchor_stats = passages.groupBy("anchor").agg(
            F.expr("sum(source.end_byte - source.start_byte) AS anchor_bytes"),
            F.expr("sum(copies + recurs) > 1 AND min(copies) = 1 AS undecided"),
        )
        return self.store(lookup_join(passages, anchor_stats, ["anchor"]))

    def _merge(self, shards: DataFrame) -> DataFrame:
        schema = "digest_a long, digest_b long, start int, end int"
        return map_groups(
            shards,
            ["unit", "anchor"],
            partial(_merge_anchors, widths=self.widths),
            schema,
        )


def _merge_spans_by_key(
    ranges: DataFrame, keys: Sequence[str], **conditions: Column
) -> DataFrame:
    """Group by ``keys`` and, for each named condition, merge the matching ranges into a column of that name."""
    span_sets = [
        F.collect_set(F.when(condition, F.struct("start", "end"))).alias(name)
        for name, condition in conditions.items()
    ]
    return (
        ranges.groupBy(*keys)
        .agg(*span_sets)
        .withColumns({name: merge_spans(F.col(name)) for name in conditions})
    )


def _join_passage_bytes(passages: DataFrame, texts: DataFrame) -> DataFrame:
    """Join each passage to one of its source texts and extract its bytes."""
    columns = ["unit", "anchor", "anchor_bytes", *DIGEST_COLUMNS, "copies"]
    locations = passages.select("source.*", *columns)
    joined_df = deduplicate_by_row_key(
        apply_bloom_filter(texts.drop("copies", "unit"), locations, ROW_KEY)
    ).join(locations, list(ROW_KEY))
    return joined_df.select(
        *columns,
        F.expr("substring(body, start_byte + 1, end_byte - start_byte) AS body"),
    )


def _extract_passages(
    texts: pa.RecordBatch, widths: Sequence[int], anchor_lengths: Sequence[int]
) -> list:
    unit_batches = (
        texts.filter(pc.equal(texts["unit"], unit).fill_null(True))
        for unit in range(len(widths))
    )
    unit_columns = [
        _extract_unit_passages(unit, batch, widths[unit], anchor_lengths[unit])
        for unit, batch in enumerate(unit_batches)
        if len(batch)
    ]
    return [np.concatenate(values) for values in zip(*unit_columns)]


def _extract_unit_passages(
    unit: int, texts: pa.RecordBatch, width: int, anchor_length: int
) -> list:
    sequences = UNITS[unit](texts["body"])
    passages = split_into_passages(
        sequences.symbols, sequences.offsets, width, anchor_length
    )
    view = memoryview(sequences.symbols)
    starts = sequences.offsets[passages.text] + passages.start
    bounds = zip(starts.tolist(), (starts + passages.length).tolist())
    # Seed the hash with the unit so that a digest identifies a passage across all units.
    digests = [xxh3_128_digest(view[start:end], unit) for start, end in bounds]
    return [
        *(texts[name].to_numpy()[passages.text] for name in (*ROW_KEY, "copies")),
        np.full(len(starts), unit),
        passages.start,
        passages.length,
        *sequences.in_bytes(
            passages.text, passages.start, passages.start + passages.length
        ),
        passages.anchor,
        passages.recurs.astype(np.int32),
        *np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T,
    ]


def _merge_anchors(
    anchors: Iterable[Iterable], widths: Sequence[int]
) -> Iterator[tuple]:
    for unit, anchor_groups in groupby(
        map(list, anchors), lambda shards: shards[0].unit
    ):
        for batch in batch_by_size(
            anchor_groups, lambda shards: shards[0].anchor_bytes, BATCH_BYTES
        ):
            shards = list(chain.from_iterable(batch))
            copies = np.array([shard.copies for shard in shards])
            sequences = UNITS[unit](
                pa.array([shard.body for shard in shards], pa.large_binary())
            )
            matches = find_repeated_ranges(
                sequences.numbered(),
                copies,
                lengths_to_segment_ids(list(map(len, batch))),
                widths[unit],
            )
            for shard_index, start, end in zip(
                *(values.tolist() for values in matches)
            ):
                yield shards[shard_index].digest_a, shards[
                    shard_index
                ].digest_b, start, end


def _word_spans_to_byte_spans(bodies: pa.Array, spans: pa.Array) -> pa.Array:
    span_counts = pc.list_value_length(spans).to_numpy()
    byte_bounds = WordSequences(bodies).in_bytes(
        lengths_to_segment_ids(span_counts),
        *(bound.to_numpy() for bound in spans.flatten().flatten()),
    )
    byte_spans = pa.StructArray.from_arrays(
        [bound.astype(np.int32) for bound in byte_bounds], ["start", "end"]
    )
    return to_list_array(byte_spans, lengths_to_offsets(span_counts))

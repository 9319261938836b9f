"""Deduplicate lines shared by many documents, such as menus and notices.

The first pass aggregates line hashes into a :mod:`line_index`. The second probes the index for each document, so
line text is never joined or shuffled. If the index's measured size is small enough, it is broadcast and probed
map-side. Otherwise it stays sharded, and the 16-byte line hashes are shuffled to their shards.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, functions as F
from xxhash import xxh3_128_digest

from supplytrace.llm.arrays import to_list_array
from supplytrace.llm.line_index import (
    HASH_COLUMNS,
    LINES_PER_SHARD,
    LineIndex,
    Shard,
    build_line_index,
    extract_hashes,
    assign_shard,
)
from supplytrace.llm.rows import (
    ROW_KEY,
    evaluate_once,
    column,
    explode_range,
    build_row_key,
    share,
    unwrap_rows,
    wrap_rows,
)
from supplytrace.llm.workers import map_column, map_texts
from supplytrace.operators.skew import lookup_join
from supplytrace.scratch import materialize, working_tables

BROADCAST_BYTES = 32 << 20
PROBES_PER_LANE = 1 << 19
MIN_ID = -(1 << 63)
PROBE_SCHEMA = "key_a long, key_b long, id long, line int, is_first boolean, hash_a long, hash_b long"


def drop_common_lines(
    documents: DataFrame,
    min_documents: int = 3,
    min_length: int = 20,
    id_column: str = "doc_id",
    text_column: str = "text",
    lines_per_shard: int = LINES_PER_SHARD,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Add ``kept_text``, ``n_lines`` (the original line count) and ``dropped_lines`` (zero-based line numbers).

    Text is split on line feeds; null or empty text counts as one empty line. A line's deduplication key is the
    line with ASCII whitespace trimmed and A-Z lowercased. A key of at least ``min_length`` code points that
    appears in at least ``min_documents`` rows is kept only in those of them with the largest integer id.
    Every row counts as a document, including duplicates, and a null id sorts below all others.

    ``lines_per_shard`` and ``broadcast_bytes`` control how the work is distributed and never change the result.
    """
    doc_id = F.coalesce(column(id_column).cast("long"), F.lit(MIN_ID))
    rows = wrap_rows(documents, id=doc_id, **build_row_key(id_column, text_column))
    text = F.coalesce(F.col("row")[text_column].cast("string"), F.lit(""))
    texts = rows.select(*ROW_KEY, "id", text.cast("binary").alias("body"))
    probes = map_texts(
        texts, partial(_build_probes, min_length=min_length), PROBE_SCHEMA
    )
    index = build_line_index(probes.filter("is_first"), lines_per_shard)

    if index.size_bytes <= broadcast_bytes:
        shards = {
            row.shard: Shard.from_bytes(row.arrays) for row in index.table.collect()
        }
        probe = _BroadcastProbe(
            rows.sparkSession.sparkContext.broadcast(shards),
            index.shards,
            min_documents,
            min_length,
        )
        dropped_lines = map_column(
            rows.sparkSession,
            probe.dropped,
            "array<int>",
            text.cast("binary"),
            F.col("id"),
        )
        rows = rows.withColumn("dropped", dropped_lines)
    else:
        rows = rows.join(
            _probe_sharded_index(probes, index, min_documents), list(ROW_KEY), "left"
        )

    dropped_lines = F.coalesce("dropped", F.array())
    lines = F.split(text, "\n")
    kept_lines = evaluate_once(
        lines,
        lambda doc_lines: F.transform(
            _get_remaining_line_numbers(F.size(doc_lines), dropped_lines),
            lambda i: doc_lines[i],
        ),
    )
    return unwrap_rows(
        rows,
        kept_text=F.array_join(kept_lines, "\n"),
        n_lines=F.size(lines).cast("long"),
        dropped_lines=dropped_lines,
    )


def _get_remaining_line_numbers(line_count: Column, dropped_lines: Column) -> Column:
    return F.array_except(F.sequence(F.lit(0), line_count - 1), dropped_lines)


class _HashedLines(NamedTuple):
    """Parallel arrays of text index, line number, first-occurrence-in-text flag and hash.

    Only lines whose key meets the minimum length are included.
    """

    text: np.ndarray
    number: np.ndarray
    is_first: np.ndarray
    hashes: np.ndarray


def _hash_lines(texts: pa.Array, min_length: int) -> _HashedLines:
    positions, hashes = [], []
    for text_index, body in enumerate(texts.to_pylist()):
        first_seen = {}
        for line_number, line in enumerate(body.lower().split(b"\n")):
            key = line.strip()
            if (
                len(key) >= 4 * min_length
                or len(key.decode(errors="replace")) >= min_length
            ):
                hashes.append(xxh3_128_digest(key))
                positions += (
                    text_index,
                    line_number,
                    first_seen.setdefault(hashes[-1], line_number),
                )
    text_index, line_number, first_occurrence = (
        np.array(positions, np.int32).reshape(-1, 3).T
    )
    return _HashedLines(
        text_index,
        line_number,
        line_number == first_occurrence,
        np.frombuffer(b"".join(hashes), np.int64).reshape(-1, 2),
    )


def _build_probes(texts: pa.RecordBatch, min_length: int) -> list:
    lines = _hash_lines(texts["body"], min_length)
    return [
        *(texts[name].take(lines.text) for name in (*ROW_KEY, "id")),
        lines.number,
        lines.is_first,
        *lines.hashes.T,
    ]


class _BroadcastProbe(NamedTuple):
    """Probes a broadcast line index to find the lines to drop."""

    shards: Broadcast
    shard_count: int
    min_documents: int
    min_length: int

    def dropped(self, texts: pa.Array, ids: pa.Array) -> pa.Array:
        lines = _hash_lines(texts, self.min_length)
        shard_ids = lines.hashes[:, 0] % self.shard_count
        doc_ids = ids.to_numpy()[lines.text]
        drop_mask = np.zeros(len(shard_ids), bool)
        for shard_id, shard in self.shards.value.items():
            in_shard = shard_ids == shard_id
            drop_mask[in_shard] = shard.surplus(
                lines.hashes[in_shard].view(np.uint64),
                doc_ids[in_shard],
                self.min_documents,
            )
        return to_list_array(
            lines.number[drop_mask],
            np.searchsorted(lines.text[drop_mask], np.arange(len(texts) + 1)),
        )


def _probe_sharded_index(
    probes: DataFrame, index: LineIndex, min_documents: int
) -> DataFrame:
    """Return the ``dropped`` line numbers per document.

    To handle skew, probes are salted by ``lane`` and each shard is replicated according to its probe count.
    """

    def probe_shard(shard_probes: pa.Table, shard_table: pa.Table) -> pa.Table:
        drop_mask = np.zeros(len(shard_probes), bool)
        if len(shard_probes) and len(shard_table):
            shard = Shard.from_bytes(shard_table["arrays"][0].as_py())
            drop_mask = shard.surplus(
                extract_hashes(shard_probes),
                shard_probes["id"].to_numpy(),
                min_documents,
            )
        return shard_probes.select([*ROW_KEY, "line"]).filter(drop_mask)

    with working_tables() as store:
        probes = store(
            probes.select(
                *ROW_KEY, "id", "line", *HASH_COLUMNS, assign_shard(index.shards)
            )
        )
        salt_counts = store(
            probes.groupBy("shard").agg(
                F.ceil(F.count("*") / PROBES_PER_LANE).alias("lanes")
            )
        )
        salted_probes = lookup_join(probes, salt_counts, ["shard"]).withColumn(
            "lane", share(F.col("lanes"), *ROW_KEY, "line")
        )
        replicated_shards = index.table.join(salt_counts, "shard").select(
            "shard", explode_range(F.col("lanes")).alias("lane"), "arrays"
        )
        cogrouped = salted_probes.groupBy("shard", "lane").cogroup(
            replicated_shards.groupBy("shard", "lane")
        )
        dropped_lines = cogrouped.applyInArrow(
            probe_shard, "key_a long, key_b long, line int"
        )
        return materialize(
            dropped_lines.groupBy(*ROW_KEY).agg(
                F.sort_array(F.collect_set("line")).alias("dropped")
            )
        )

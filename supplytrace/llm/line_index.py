"""A compact index of the lines that appear in more than one document of a corpus.

Line hashes are partitioned into shards of bounded size. Within a shard, a minimal perfect hash maps each distinct
hash to one slot in three parallel arrays. Line text is not stored, and lines unique to one document are not
indexed: looking one up fails the slot's fingerprint check.
"""

from __future__ import annotations

import io
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from supplytrace.llm.perfect_hash import NO_SLOT, PerfectHash
from supplytrace.llm.workers import configure_workers
from supplytrace.scratch import materialize, working_tables

HASH_COLUMNS = ("hash_a", "hash_b")
LINES_PER_SHARD = 1 << 18


@dataclass(frozen=True)
class Shard:
    """One index shard. Each slot holds a line's fingerprint (half its hash), document count and largest document id."""

    function: PerfectHash
    fingerprints: np.ndarray
    counts: np.ndarray
    keepers: np.ndarray

    @classmethod
    def build(
        cls, hashes: np.ndarray, counts: np.ndarray, max_doc_ids: np.ndarray
    ) -> Shard:
        """Build a shard from distinct ``hashes``. Counts are stored in the smallest dtype that fits them."""
        perfect_hash = PerfectHash.build(hashes)
        order = np.argsort(perfect_hash.slots(hashes))
        return cls(
            perfect_hash,
            hashes[order, 1],
            counts[order].astype(np.min_scalar_type(counts.max())),
            max_doc_ids[order],
        )

    def to_bytes(self) -> bytes:
        """Serialize the shard's arrays in NumPy's ``.npz`` format."""
        buffer = io.BytesIO()
        np.savez(
            buffer,
            self.function.words,
            self.function.level_words,
            self.fingerprints,
            self.counts,
            self.keepers,
        )
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, serialized: bytes) -> Shard:
        """Deserialize a shard written by :meth:`to_bytes`."""
        words, level_words, *arrays = np.load(io.BytesIO(serialized)).values()
        return cls(PerfectHash(words, level_words), *arrays)

    def surplus(
        self, hashes: np.ndarray, doc_ids: np.ndarray, min_documents: int
    ) -> np.ndarray:
        """Return a mask of lines to drop: those in at least ``min_documents`` documents and kept under another id."""
        slots = self.function.slots(hashes)
        is_indexed = (slots != NO_SLOT) & (self.fingerprints[slots] == hashes[:, 1])
        return (
            is_indexed
            & (self.counts[slots] >= min_documents)
            & (self.keepers[slots] != doc_ids)
        )


@dataclass(frozen=True)
class LineIndex:
    """A materialized table of ``shard`` ids and their serialized ``arrays``, with the shard count and total size."""

    table: DataFrame
    shards: int
    size_bytes: int


def assign_shard(shard_count: int) -> Column:
    """Compute a line's shard id from its hash in ``HASH_COLUMNS``."""
    return F.pmod(HASH_COLUMNS[0], F.lit(shard_count)).alias("shard")


def extract_hashes(table: pa.Table) -> np.ndarray:
    """Return ``HASH_COLUMNS`` as a uint64 array of shape ``(n, 2)``."""
    return np.column_stack([table[name].to_numpy() for name in HASH_COLUMNS]).view(
        np.uint64
    )


def build_line_index(
    occurrences: DataFrame, lines_per_shard: int = LINES_PER_SHARD
) -> LineIndex:
    """Index ``occurrences``, which has one row of ``HASH_COLUMNS`` and ``id`` per distinct line in each document."""
    configure_workers(occurrences.sparkSession)
    with working_tables() as store:
        line_stats = occurrences.groupBy(*HASH_COLUMNS).agg(
            F.count("*").alias("documents"), F.max("id").alias("keeper")
        )
        duplicate_lines = store(line_stats.filter("documents > 1"))
        shard_count = duplicate_lines.count() // lines_per_shard + 1
        by_shard = duplicate_lines.select("*", assign_shard(shard_count)).groupBy(
            "shard"
        )
        table = materialize(
            by_shard.applyInArrow(_pack_shard, "shard long, size long, arrays binary")
        )
    return LineIndex(table, shard_count, table.agg(F.sum("size")).first()[0] or 0)


def _pack_shard(lines: pa.Table) -> pa.Table:
    serialized = Shard.build(
        extract_hashes(lines), lines["documents"].to_numpy(), lines["keeper"].to_numpy()
    ).to_bytes()
    return pa.table(
        {"shard": lines["shard"][:1], "size": [len(serialized)], "arrays": [serialized]}
    )

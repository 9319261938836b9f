"""Pack a corpus into fixed-length training sequences with little padding and few document splits.

Documents are hash-partitioned into shards, which also mixes their sources. Each task streams a shard's documents
in a deterministic order, tokenizes them and packs them with :mod:`fill_levels`. Only open windows stay in memory.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame, functions as F

from supplytrace.llm.fill_levels import BinPacker, Piece, Window
from supplytrace.llm.rows import column, select, share, text_or_empty
from supplytrace.llm.tokenizing import ID_TYPE, BatchTokenizer
from supplytrace.llm.workers import batch_by_size, map_groups
from supplytrace.sources.files import FileSystem

PIECE_SCHEMA = "start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
SEQUENCE_BITS = 32
BATCH_CHARACTERS = 8 << 20


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    sequence_length: int = 4096,
    tolerated_gap: int = 8,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_documents: int = 2048,
) -> DataFrame:
    """Tokenize each document in full, append ``end_id`` and pack the tokens, returning one row per piece.

    The columns are the document id, ``start`` (token offset in the document), ``length``, ``doc_tokens``,
    ``sequence_id``, ``offset`` in that sequence, and ``ids`` as little-endian uint32 values. Every token belongs
    to exactly one piece, and a sequence's pieces are contiguous. Sequence ids are unique but not consecutive.

    A document is split only if it is longer than a sequence, or at the end of a shard to fill a sequence that is
    more than ``tolerated_gap`` tokens short. Null text is treated as empty. Every row is packed regardless of its
    id, and the result does not depend on the input partitioning.
    """
    spark = documents.sparkSession
    tokenizer = spark.sparkContext.broadcast(
        BatchTokenizer(FileSystem(spark, tokenizer_path).read_bytes(tokenizer_path))
    )
    num_shards = documents.count() // shard_documents + 1
    df = select(
        documents,
        id=column(id_column),
        text=F.make_valid_utf8(text_or_empty(text_column)),
    )
    df = df.withColumn("lot", F.xxhash64("id", "text")).withColumn(
        "shard", share(num_shards, "lot")
    )
    packer = _ShardPacker(tokenizer, end_id, sequence_length, tolerated_gap)
    schema = f"id {df.schema['id'].dataType.simpleString()}, {PIECE_SCHEMA}"
    pieces = map_groups(
        df, ["shard"], packer.pieces, schema, ["lot", "id"], numbered=num_shards
    )
    return pieces.withColumnRenamed("id", id_column)


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_length: int = 4096
) -> DataFrame:
    """Concatenate pieces into one row per ``sequence_id``, with its ``n_tokens`` and ``ids``.

    The ids are padded to ``sequence_length`` unless ``n_tokens`` is a power of two.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))["ids"]
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), parts.alias("parts")
    )
    pad_length = (
        F.when(F.bit_count("n_tokens") == 1, 0)
        .otherwise(sequence_length - F.col("n_tokens"))
        .cast("int")
    )
    padded = F.concat(
        "parts", F.array_repeat(F.lit(np.array(pad_id, ID_TYPE).tobytes()), pad_length)
    )
    ids = F.array_join(padded.cast("array<string>"), "").cast("binary")
    return sequences.select("sequence_id", "n_tokens", ids.alias("ids"))


@dataclass(frozen=True)
class _ShardPacker:
    tokenizer: Broadcast
    end_id: int
    sequence_length: int
    tolerated_gap: int

    def pieces(self, shards: Iterable[Iterator]) -> Iterator[tuple]:
        for documents in shards:
            first_document = next(documents)
            windows = self._windows(chain([first_document], documents))
            for sequence_id, window in enumerate(
                windows, first_document.shard << SEQUENCE_BITS
            ):
                offset = 0
                for (doc_id, doc_tokens), start, tokens in window:
                    yield doc_id, start, len(
                        tokens
                    ), doc_tokens, sequence_id, offset, tokens.tobytes()
                    offset += len(tokens)

    def _windows(self, documents: Iterable) -> Iterator[Window]:
        packer = BinPacker(self.sequence_length)
        end_token = np.array([self.end_id], ID_TYPE)
        for batch in batch_by_size(
            documents, lambda document: len(document.text), BATCH_CHARACTERS
        ):
            ids, offsets = self.tokenizer.value.encode(
                [document.text for document in batch]
            )
            for document, tokens in zip(batch, np.split(ids, offsets[1:-1])):
                yield from packer.add(
                    Piece(
                        (document.id, len(tokens) + 1),
                        0,
                        np.concatenate((tokens, end_token)),
                    )
                )
        yield from packer.close(self.tolerated_gap)

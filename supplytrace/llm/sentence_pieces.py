"""Encode and decode corpora with a SentencePiece model, using :mod:`piece_viterbi`. No shuffle is required."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, SparkSession, functions as F

from supplytrace.llm.piece_model import PieceModel
from supplytrace.llm.piece_viterbi import Segmenter
from supplytrace.llm.workers import map_column
from supplytrace.sources.files import FileSystem


class SentencePieces:
    """Column functions for a unigram or BPE model file on any file system.

    The file is broadcast, and each worker builds its automaton once.
    """

    def __init__(self, spark: SparkSession, model_path: str):
        self._spark = spark
        self._model = spark.sparkContext.broadcast(
            _ModelFile(FileSystem(spark, model_path).read_bytes(model_path))
        )

    def encode(self, text: Column) -> Column:
        """Encode the full text to the same ids as the SentencePiece library. Null or empty text yields no ids."""
        model = self._model
        text_bytes = F.coalesce(text.cast("string"), F.lit("")).cast("binary")
        return map_column(
            self._spark,
            lambda batch: model.value.segmenter.encode(batch),
            "array<int>",
            text_bytes,
        )

    def decode(self, ids: Column) -> Column:
        """Decode an array of ids to the normalized form of the original text, with U+2581 replaced by a space.

        A null array decodes to the empty string, null or out-of-range ids to the unknown piece, and invalid
        UTF-8 bytes to U+FFFD.
        """
        model = self._model
        return map_column(
            self._spark,
            lambda batch: model.value.segmenter.decode(batch),
            "string",
            ids,
            size=1 << 20,
        )


class _ModelFile:
    def __init__(self, content: bytes):
        self._content = content

    @cached_property
    def segmenter(self) -> Segmenter:
        return Segmenter(PieceModel(self._content))

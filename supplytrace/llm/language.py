"""Language identification using a :mod:`byte_network` trained on the corpus's own labelled documents."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from supplytrace.llm.arrays import unpack_binary_array
from supplytrace.llm.byte_network import ByteNetwork, split_into_windows
from supplytrace.llm.rows import (
    OVERSAMPLING,
    column,
    draw,
    select,
    share,
    text_or_empty,
    unwrap_rows,
    to_utf8_bytes,
    wrap_rows,
)
from supplytrace.llm.workers import map_column

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"
EXCERPT_BYTES = 1024
# Bounds on a window's weight: the minimum for a uniform prediction, the maximum for a confident one.
WINDOW_WEIGHTS = (1e-4, 0.25)


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier: the language labels and a network with one output class per label."""

    languages: tuple[str, ...]
    network: ByteNetwork

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        label_column: str = "lang",
        text_column: str = "text",
        sample_documents: int = 8000,
        filters_per_width: int = 16,
        steps: int = 600,
    ) -> LanguageModel:
        """Train on labelled rows whose text contains a letter. If there are none, the model only predicts ``und``.

        The sample has at most ``sample_documents`` excerpts of ``EXCERPT_BYTES``, stratified evenly by language
        and selected by content hash. This bounds the data collected to the driver regardless of corpus size.
        """
        sample = _sample_excerpts(
            documents, label_column, text_column, sample_documents
        )
        languages, labels = np.unique(
            np.array(sample["label"].to_pylist(), object), return_inverse=True
        )
        rng = np.random.default_rng(0)
        network = ByteNetwork.untrained(max(len(languages), 1), filters_per_width, rng)
        if len(languages) > 1:
            windows = split_into_windows(
                *unpack_binary_array(sample["excerpt"].combine_chunks())
            )
            network.train(windows.data, labels[windows.text], steps, rng)
        return cls(tuple(languages) or (UNDETERMINED,), network)

    def predict(self, documents: DataFrame, text_column: str = "text") -> DataFrame:
        """Add ``lang_pred`` and its ``score``, the weighted mean probability (0 to 1) over the text's windows.

        Uninformative windows get almost no weight, so numbers and boilerplate do not dilute the score.
        Text that is null or has no letters gets ``und`` and a score of 0. Each prediction depends only on the row's text.
        """
        spark = documents.sparkSession
        return_type = "struct<lang: string, score: double>"
        prediction = map_column(
            spark, self._guess, return_type, to_utf8_bytes(text_column)
        )
        rows = wrap_rows(
            documents,
            guess=prediction,
            has_letter=text_or_empty(text_column).rlike(LETTER_PATTERN),
        )
        is_identified = F.col("has_letter") & (F.col("guess.lang") != UNDETERMINED)
        return unwrap_rows(
            rows,
            lang_pred=F.when(is_identified, F.col("guess.lang")).otherwise(
                UNDETERMINED
            ),
            score=F.when(is_identified, F.col("guess.score")).otherwise(0.0),
        )

    def keep_identified(
        self, documents: DataFrame, min_score: float, text_column: str = "text"
    ) -> DataFrame:
        """Keep documents whose language is identified with a score of at least ``min_score``, preserving the schema."""
        predictions = self.predict(wrap_rows(documents, text=column(text_column)))
        return unwrap_rows(
            predictions.filter(
                (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
            )
        )

    def _guess(self, texts: pa.Array) -> pa.Array:
        windows = split_into_windows(*unpack_binary_array(texts))
        probabilities = self.network.probabilities(windows.data)
        confidence = np.clip(
            (probabilities**2).sum(axis=1) - 1 / len(self.languages), *WINDOW_WEIGHTS
        )
        votes = np.zeros((len(texts), len(self.languages)))
        np.add.at(
            votes, windows.text, probabilities * (windows.length * confidence)[:, None]
        )
        scores = votes.max(axis=1) / np.maximum(votes.sum(axis=1), 1e-9)
        languages = pa.array(self.languages).take(votes.argmax(axis=1))
        return pa.StructArray.from_arrays([languages, scores], ["lang", "score"])


def _sample_excerpts(
    documents: DataFrame, label_column: str, text_column: str, limit: int
) -> pa.Table:
    """Sample at most ``limit`` rows of ``label`` and ``excerpt``, in an order independent of partitioning."""
    rows = select(
        documents,
        label=column(label_column).cast("string"),
        text=text_or_empty(text_column),
    )
    rows = rows.filter(
        F.col("label").isNotNull() & F.col("text").rlike(LETTER_PATTERN)
    ).withColumn("lot", draw("text"))
    label_counts = (
        rows.groupBy("label").agg(F.approx_count_distinct("lot")).take(limit + 1)
    )
    if len(label_counts) > limit:
        raise ValueError(
            f"There are more languages than the {limit} documents to learn them from."
        )
    quota = limit // max(len(label_counts), 1)
    fractions = F.create_map(
        *(
            F.lit(item)
            for label, count in label_counts
            for item in (label, OVERSAMPLING * quota / count)
        )
    )
    text_bytes = F.col("text").cast("binary")
    start = share(
        F.greatest(F.length(text_bytes) - EXCERPT_BYTES + 1, F.lit(1)), "text"
    ).cast("int")
    candidates = rows.filter(
        F.col("lot") < fractions.cast("map<string, double>")[F.col("label")]
    )
    candidates = candidates.select(
        "label",
        "lot",
        text_bytes.substr(start + 1, F.lit(EXCERPT_BYTES)).alias("excerpt"),
    ).distinct()
    row_number = F.row_number().over(Window.partitionBy("label").orderBy("lot"))
    sample = candidates.withColumn("number", row_number).filter(
        F.col("number") <= quota
    )
    return sample.toArrow().sort_by([("label", "ascending"), ("number", "ascending")])

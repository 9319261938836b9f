"""Turn raw documents into training sequences: language ID, exact/near/substring deduplication, and packing.

Each stage consumes the previous stage's output. All stages except the last preserve the document schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from supplytrace.llm.exact_dedup import drop_exact_duplicates
from supplytrace.llm.language import LanguageModel
from supplytrace.llm.near_dedup import NearDeduplicator
from supplytrace.llm.queries import PASSAGE_WORDS, build_packing_plan, read_table
from supplytrace.llm.substring_dedup import remove_duplicate_substrings
from supplytrace.scratch import materialize, working_tables

# Set below 0.5 to retain documents with long quotations in a second language.
MIN_LANGUAGE_SCORE = 0.4


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a model on the language labels and drop documents with no letters or no recognized language."""
    return LanguageModel.fit(docs).keep_identified(docs, MIN_LANGUAGE_SCORE)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that are identical apart from whitespace, keeping the smallest id."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return NearDeduplicator().drop(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicated spans of 400 bytes or 50 words, recompute ``n_chars``, and drop empty documents."""
    deduplicated = remove_duplicate_substrings(docs, words=PASSAGE_WORDS)
    return deduplicated.withColumn("n_chars", F.length("text").cast("long")).filter(
        "n_chars > 0"
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their chunks into 4,096-token sequences."""
    return build_packing_plan(docs)


STAGES = [
    ("language_id", identify_languages),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing intermediate Parquet to the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with working_tables() as store:
        for _, stage in filter_stages:
            docs = store(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))

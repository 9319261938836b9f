"""Predefined reports, each applying one operator with production settings to a full table in a corpus directory.

Texts and token ids are reported as digests, so that two runs can be compared without retaining their corpora.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession, functions as F

from supplytrace.llm.exact_dedup import collapse_space, mark_exact_duplicates
from supplytrace.llm.html_extraction import ArticleModel
from supplytrace.llm.language import LanguageModel
from supplytrace.llm.licenses import RESULT_COLUMNS, scan_licenses
from supplytrace.llm.line_dedup import drop_common_lines
from supplytrace.llm.near_dedup import NearDeduplicator
from supplytrace.llm.neighbours import NeighbourIndex
from supplytrace.llm.packing import pack_documents
from supplytrace.llm.rows import text_or_empty, to_utf8_bytes
from supplytrace.llm.sentence_pieces import SentencePieces
from supplytrace.llm.spans import covered_length, remove_spans
from supplytrace.llm.substring_dedup import find_duplicate_substrings

PIECE_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
# A repeated run of this many words counts as a duplicate passage, even though it is often under 400 bytes.
PASSAGE_WORDS = 50


def read_table(
    spark: SparkSession, corpus_dir: str, name: str, *columns: str
) -> DataFrame:
    """Read ``columns`` from ``<name>.parquet``, or all columns if none are given."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet").select(*columns or "*")


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in ``tokenizer_dir``, defaulting to the local ``$TOKENIZER_DIR``."""
    return f"{tokenizer_dir or Path(os.environ['TOKENIZER_DIR']).resolve().as_uri()}/{name}"


def get_reference_sql(report: Callable) -> str | None:
    """Return a report's equivalent DuckDB query, if it can be expressed in SQL. Tests compare the two results."""
    sql_path = Path(__file__).with_name(f"{report.__name__}.sql")
    return sql_path.read_text(encoding="utf-8") if sql_path.exists() else None


def common_lines(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count each document's lines, and those dropped for appearing in at least three documents."""
    return drop_common_lines(
        read_table(spark, corpus_dir, "documents", "doc_id", "text")
    ).select(
        "doc_id",
        "n_lines",
        F.size("dropped_lines").cast("long").alias("n_dropped"),
        F.sha2("kept_text", 256).alias("kept_sha256"),
    )


def nearest_neighbours(
    spark: SparkSession, corpus_dir: str, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Find the top ``k`` neighbours by inner product for each embedding whose id is a multiple of ``query_every``."""
    embeddings = read_table(spark, corpus_dir, "embeddings", "vec_id", "embedding")
    queries = embeddings.filter(F.col("vec_id") % query_every == 0)
    return (
        NeighbourIndex.build(embeddings)
        .search(queries, k)
        .withColumnRenamed("neighbour_id", "vec_id")
    )


def repeated_substrings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count the bytes of each document covered by 400-byte substrings that occur more than once in the corpus.

    The last two columns separately report repeated passages of 50 words or more.
    """
    spans = F.col("spans")
    passages = F.col("word_spans")
    text_bytes = to_utf8_bytes("text")
    return find_duplicate_substrings(
        read_table(spark, corpus_dir, "documents", "doc_id", "text"),
        words=PASSAGE_WORDS,
    ).select(
        "doc_id",
        F.length(text_bytes).cast("long").alias("n_bytes"),
        covered_length(spans).alias("n_removed"),
        F.size(spans).cast("long").alias("n_spans"),
        F.sha2(remove_spans(text_bytes, spans), 256).alias("kept_sha256"),
        F.size(passages).cast("long").alias("n_repeated_passages"),
        covered_length(passages).alias("n_passage_bytes"),
    )


def document_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are ``held_out`` from training."""
    documents = read_table(spark, corpus_dir, "documents", "doc_id", "text", "lang")
    documents = documents.withColumn(
        "held_out", F.expr("crc32(CAST(doc_id AS string)) % 4 <=> 2")
    )
    model = LanguageModel.fit(documents.filter("NOT held_out"))
    return model.predict(documents).select("doc_id", "held_out", "lang_pred", "score")


def sentence_piece_ids(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and check whether they round-trip to the original text."""
    tokenizer = SentencePieces(spark, get_tokenizer_path(PIECE_MODEL, tokenizer_dir))
    text = text_or_empty("text")
    encoded_df = read_table(
        spark, corpus_dir, "documents", "doc_id", "text"
    ).withColumn("ids", tokenizer.encode(text))
    return encoded_df.withColumn("decoded", tokenizer.decode(F.col("ids"))).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        "ids",
        F.sha2("decoded", 256).alias("decoded_sha256"),
        (F.col("decoded") == text).alias("round_trip"),
    )


def page_articles(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_table(spark, corpus_dir, "pages", "page_id", "url", "html")
    articles = ArticleModel.fit(pages).extract(pages)
    return articles.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def exact_copies(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's exact-duplicate group after whitespace normalization, and which member is kept."""
    marked_df = mark_exact_duplicates(
        read_table(spark, corpus_dir, "documents", "doc_id", "text")
    )
    digest = F.sha2(collapse_space(F.col("text")), 256)
    return marked_df.select(
        "doc_id", "keep_id", "group_size", "kept", digest.alias("text_sha256")
    )


def license_findings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report the licence phrases and notices in each document."""
    findings = scan_licenses(
        read_table(spark, corpus_dir, "documents", "doc_id", "text")
    ).select("doc_id", *RESULT_COLUMNS)
    return findings.withColumns(
        {name: F.array_join(name, ",") for name in ("base_labels", "labels")}
    )


def near_copies(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster.

    Clusters are the connected components of pairs with a Jaccard similarity of at least 0.75 on five-word shingles.
    """
    return NearDeduplicator().components(
        read_table(spark, corpus_dir, "documents", "doc_id", "text")
    )


def packed_pieces(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report the position of each document piece in the 4,096-token training sequences."""
    return build_packing_plan(
        read_table(spark, corpus_dir, "documents", "doc_id", "text"), tokenizer_dir
    ).drop("ids")


def build_packing_plan(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack ``documents`` with the production tokenizer and add a checksum of each piece's token ids."""
    pieces = pack_documents(
        documents, get_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir), END_OF_DOCUMENT
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )

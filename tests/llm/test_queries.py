"""Tests for the full-table reports and the pipeline on the sample corpus."""

import re
from hashlib import sha256
from html import unescape
from random import Random
from zlib import crc32

import duckdb
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from supplytrace.llm import queries
from supplytrace.scratch import materialize
from tests.comparing import collect_records, collect_rows, read_input_records
from tests.llm import plainly
from tests.llm.corpora import documents, generate_text

CORPUS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def corpus(corpus_dir):
    return {row["doc_id"]: row for row in read_input_records(corpus_dir, "documents")}


@pytest.mark.parametrize(
    "report", [queries.common_lines, queries.exact_copies, queries.near_copies]
)
def test_report_matches_reference_sql(spark, corpus_dir, report):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{corpus_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(queries.get_reference_sql(report))
        result_df = report(spark, corpus_dir)
        assert result_df.columns == expected.columns and sorted(
            collect_rows(result_df)
        ) == sorted(expected.fetchall())


def test_nearest_neighbours_recall(spark, corpus_dir):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_input_records(corpus_dir, "embeddings")
    }
    expected = plainly.brute_force_knn(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )
    actual = collect_rows(queries.nearest_neighbours(spark, corpus_dir))
    assert sum(
        (neighbour_id, score) in expected[query_id]
        for query_id, _, neighbour_id, score in actual
    ) >= 0.95 * 20 * len(expected)


def test_repeated_substrings_match_reference(spark, corpus_dir, corpus):
    bodies = [row["text"].encode() for row in corpus.values()]
    expected = []
    repeated_spans = plainly.find_repeated_spans(
        bodies, 400
    ), plainly.find_repeated_word_spans(bodies, 50)
    for doc_id, body, spans, passages in zip(corpus, bodies, *repeated_spans):
        deduplicated = bytearray(body)
        for start, end in reversed(spans):
            del deduplicated[start:end]
        passage_stats = len(passages), sum(end - start for start, end in passages)
        expected.append(
            (
                doc_id,
                len(body),
                len(body) - len(deduplicated),
                len(spans),
                sha256(deduplicated).hexdigest(),
                *passage_stats,
            )
        )
    assert sorted(
        collect_rows(queries.repeated_substrings(spark, corpus_dir))
    ) == sorted(expected)


def test_reports_repeated_short_word_passages_separately_from_removed_bytes(
    spark, tmp_path
):
    # The words are synthetic test data.
    passage = " ".join(f"é{i}" for i in range(51))
    rows = [(1, f"one {passage} two"), (2, f"{passage} drei"), (3, "clean"), (4, None)]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    actual = queries.repeated_substrings(spark, str(tmp_path))
    actual = collect_rows(
        actual, "doc_id", "n_removed", "n_repeated_passages", "n_passage_bytes"
    )
    assert sorted(actual) == [
        (1, 0, 1, 244),
        (2, 0, 1, 244),
        (3, 0, 0, 0),
        (4, 0, 0, 0),
    ]


def test_language_accuracy_on_held_out_documents(spark, corpus_dir, corpus):
    predictions = dict(
        collect_rows(
            queries.document_languages(spark, corpus_dir).filter("held_out"),
            "doc_id",
            "lang_pred",
        )
    )
    assert predictions.keys() == {
        doc_id for doc_id in corpus if crc32(str(doc_id).encode()) % 4 == 2
    }
    assert sum(
        lang_pred == corpus[doc_id]["lang"] for doc_id, lang_pred in predictions.items()
    ) >= 0.95 * len(predictions)


def test_sentence_piece_ids_round_trip(spark, corpus_dir, corpus):
    assert collect_rows(
        queries.sentence_piece_ids(spark, corpus_dir), "round_trip"
    ) == [(True,)] * len(corpus)


def test_page_articles_match_article_element_text(spark, corpus_dir):
    expected = []
    for page in read_input_records(corpus_dir, "pages"):
        parts = re.split(
            "</?(?:p|h1)>",
            re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1],
        )
        text = "\n\n".join(
            filter(
                None,
                (
                    " ".join(unescape(re.sub("<.*?>", "", part)).split())
                    for part in parts
                ),
            )
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert sorted(collect_rows(queries.page_articles(spark, corpus_dir))) == sorted(
        expected
    )


def test_license_findings_match_reference(spark, corpus_dir, corpus):
    for doc_id, *match_stats, base_labels, labels, score in collect_rows(
        queries.license_findings(spark, corpus_dir)
    ):
        *expected_stats, expected_labels = plainly.match_base_phrases(
            corpus[doc_id]["text"]
        )
        assert (match_stats, base_labels) == (expected_stats, ",".join(expected_labels))
        assert set(expected_labels) <= set(labels.split(",")) and bool(labels) == (
            0 < score <= 1
        )


def test_pipeline_packs_filtered_and_deduplicated_documents(
    spark, tokenizer_dir, tmp_path
):
    rng = Random(0)
    clean_texts = {
        doc_id: generate_text(rng, 150, lang)
        for doc_id, lang in enumerate(["aa", "bb"] * 4)
    }
    passage = generate_text(rng, 70)
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/{queries.PACKING_TOKENIZER}")
    texts = clean_texts | {
        0: f"{clean_texts[0]}<{passage}",
        2: f"{passage}>{clean_texts[2]}",
    }
    texts |= {
        10: None,
        11: "1 2 3",
        12: clean_texts[4].replace(" ", "\n"),
        13: f"{clean_texts[5]} ung",
        14: passage,
    }
    rows = [
        (doc_id, text, ["aa", "bb"][doc_id % 2], None, None)
        for doc_id, text in texts.items()
    ]
    documents(spark, [*rows, rows[1]], CORPUS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    expected_texts = clean_texts | {0: f"{clean_texts[0]}<", 2: f">{clean_texts[2]}"}
    tokens = {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        for doc_id, text in expected_texts.items()
    }
    plainly.assert_valid_packing(
        collect_records(corpus_pipeline.run(spark, str(tmp_path))), tokens, 4096
    )


def test_pipeline_removes_repeated_short_word_passages(spark):
    # The words are synthetic test data. Both sequences are well below the 400-byte threshold.
    passage, phrase = (
        " ".join(f"{letter}{i}" for i in range(count))
        for letter, count in (("a", 50), ("b", 49))
    )
    texts = [
        f"one {passage} two",
        "drei\n" + passage.replace(" ", "\n"),
        passage,
        f"{phrase} five",
        f"{phrase} six",
    ]
    input_df = documents(
        spark,
        [(doc_id, text, None, None, None) for doc_id, text in enumerate(texts)],
        CORPUS_SCHEMA,
    )
    expected_texts = {0: "one  two", 1: "drei\n", 3: texts[3], 4: texts[4]}
    actual = collect_rows(
        corpus_pipeline.cut_repeats(spark, input_df, ""), "doc_id", "text", "n_chars"
    )
    assert sorted(actual) == [
        (doc_id, text, len(text)) for doc_id, text in expected_texts.items()
    ]


@pytest.mark.parametrize("rows", [[], [(None,) * 5] * 2], ids=["empty", "nulls"])
def test_stages_handle_empty_and_null_input_and_filters_preserve_schema(spark, rows):
    input_df = materialize(documents(spark, rows, CORPUS_SCHEMA))
    *filtered_dfs, packed_df = (
        stage(spark, input_df, "") for _, stage in corpus_pipeline.STAGES
    )
    assert all(df.dtypes == input_df.dtypes for df in filtered_dfs)
    assert [df.count() for df in filtered_dfs] == [
        0,
        bool(rows),
        bool(rows),
        0,
    ] and packed_df.count() == len(rows)

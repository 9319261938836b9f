"""Tests for language identification on synthetic languages."""

from random import Random

import pytest

from supplytrace.llm.language import LanguageModel
from tests.comparing import collect_rows
from tests.llm.corpora import SYLLABLES, documents, generate_text

LABELLED_SCHEMA = "doc_id long, text string, lang string"


def make_labelled_documents(seed, languages):
    rng = Random(seed)
    return [
        (doc_id, generate_text(rng, rng.randint(3, 60), lang), lang)
        for doc_id, lang in enumerate(languages)
    ]


@pytest.fixture(scope="module")
def model(session):
    edge_case_rows = [(None, None, "null"), (1, "12 34", "digits"), (2, "kaki", None)]
    rows = (
        make_labelled_documents(0, ["aa"] * 2000 + ["bb"] * 60 + ["cc"] * 8)
        + edge_case_rows
    )
    return LanguageModel.fit(
        documents(session, rows, LABELLED_SCHEMA), sample_documents=500, steps=120
    )


def test_identifies_common_and_rare_languages_in_held_out_documents(session, model):
    predictions = collect_rows(
        model.predict(
            documents(
                session, make_labelled_documents(1, [*SYLLABLES] * 50), LABELLED_SCHEMA
            )
        ),
        "lang",
        "lang_pred",
    )
    assert model.languages == tuple(SYLLABLES) and all(
        lang == lang_pred for lang, lang_pred in predictions
    )


def test_prediction_uses_full_text_of_long_documents(session, model):
    text = f"{generate_text(Random(0), 5_000, 'aa')} {generate_text(Random(0), 30_000, 'bb')}"
    ((lang_pred, score),) = collect_rows(
        model.predict(documents(session, [(1, text)])), "lang_pred", "score"
    )
    assert lang_pred == "bb" and 0.8 < score < 0.95


def test_prediction_and_score_are_robust_to_shared_boilerplate(session):
    boilerplate = " ".join(f"notice {i}" for i in range(150))
    rows = make_labelled_documents(2, [*SYLLABLES] * 100)
    rows = [
        (
            doc_id,
            f"{text} {boilerplate}" if doc_id % 2 and len(text) > 100 else text,
            lang,
        )
        for doc_id, text, lang in rows
    ]
    input_df = documents(session, rows, LABELLED_SCHEMA)
    predictions = collect_rows(
        LanguageModel.fit(input_df, steps=150).predict(input_df),
        "lang",
        "lang_pred",
        "score",
    )
    assert all(
        lang == lang_pred and score > 0.6 for lang, lang_pred, score in predictions
    )


def test_texts_without_letters_are_undetermined_and_filtered_out(session, model):
    input_df = documents(
        session, [(1, None), (2, ""), (3, "12 ½ !\n"), *[(None, "жало прёв")] * 2]
    )
    assert (
        collect_rows(model.predict(input_df).filter("doc_id > 0"), "lang_pred", "score")
        == [("und", 0)] * 3
    )
    assert collect_rows(model.keep_identified(input_df, 0.5)) == collect_rows(
        input_df.filter("doc_id IS NULL")
    )


@pytest.mark.parametrize(
    ("labels", "answer"), [([], ("und", 0)), ([None], ("und", 0)), (["aa"], ("aa", 1))]
)
def test_predicts_when_trained_on_zero_or_one_language(session, labels, answer):
    train_df = documents(
        session, [(1, "kaki", label) for label in labels], LABELLED_SCHEMA
    )
    degenerate_model = LanguageModel.fit(train_df)
    assert collect_rows(
        degenerate_model.predict(documents(session, [(1, "word")])),
        "lang_pred",
        "score",
    ) == [answer]
    assert degenerate_model.predict(train_df).count() == len(labels)

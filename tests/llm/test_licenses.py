"""Tests for license scanning on synthetic texts."""

import re
from random import Random

from supplytrace.llm.license_templates import NOTICES
from supplytrace.llm.licenses import RESULT_COLUMNS, scan_licenses
from tests.comparing import get_physical_plan, collect_rows
from tests.llm import plainly
from tests.llm.corpora import documents


def test_base_phrases_match_only_consecutive_words(session):
    rng = Random(0)
    parts = "cc CC by BY general public License all rights reserved éall".split() + [
        "all rights",
        "General Public",
    ]
    separators = [" ", " ", "-", "\n", "_", ", ", "", " "]
    texts = [
        "".join(rng.choice(parts) + rng.choice(separators) for _ in range(40))
        for _ in range(150)
    ]
    texts += [None, "", "by", "cc", "license", "cc by", "cc by", "cc by " * 20_000]
    result_df = scan_licenses(documents(session, [(None, text) for text in texts]))
    assert collect_rows(result_df, *RESULT_COLUMNS[:5]) == [
        plainly.match_base_phrases(text) for text in texts
    ]
    assert not re.search("Python|InArrow|Exchange", get_physical_plan(result_df))


def test_every_notice_matches_with_full_score(session):
    rows = [
        (notice.label, f"Some words before. {notice.wording.upper()} And after.")
        for notice in NOTICES
    ]
    actual = collect_rows(
        scan_licenses(documents(session, rows, "label string, text string")),
        "label",
        "labels",
        "score",
    )
    assert all(label in labels and score == 1 for label, labels, score in actual)


def test_requires_all_key_phrases_near_expected_positions(session):
    grant_phrase = "Permission is hereby granted, free of charge,"
    copy_phrase = "obtaining a copy of this software"
    texts = [
        f"{grant_phrase} to you and all your friends {copy_phrase}",
        f"{grant_phrase} to any person",
        f"{grant_phrase} {'word ' * 30} {copy_phrase}",
    ]
    near, missing, far = collect_rows(
        scan_licenses(documents(session, list(enumerate(texts)))), "labels", "score"
    )
    assert near[0] == ["mit"] and 0.5 < near[1] < 1
    assert missing == far == ([], 0)


def test_empty_input_returns_no_findings(session):
    assert scan_licenses(documents(session, [])).isEmpty()

"""Scan documents for licence notices with a positional index of rare words, using only built-in Spark functions.

The first pass computes the document frequency of each template word. Each template is then indexed by the rarest
word of its key phrases (the anchor), along with that phrase's second-rarest word and its offset. The second pass
looks up each document's anchor words, keeps the postings whose second word appears at the expected offset, and
verifies the key phrases only at those positions. Index size depends only on the templates, and documents are
never shuffled.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, functions as F

from supplytrace.llm.license_templates import (
    BASE_PHRASES,
    NOTICES,
    WORD_PATTERN,
    Template,
)
from supplytrace.llm.rows import evaluate_once, text_or_empty, unwrap_rows, wrap_rows

# Maximum distance in words between a key phrase and its expected position, e.g. when a name or year was inserted.
POSITION_TOLERANCE = 8
POSTINGS_TYPE = """map<string, array<struct<
    label: string, is_base: boolean, partner: string, partner_offset: int, phrase: array<string>, phrase_offset: int,
    others: array<struct<text: string, offset: int, length: int>>,
    offset: int, length: int, weights: array<struct<word: string, weight: double>>>>>"""
RESULT_COLUMNS = (
    "n_words",
    "n_base",
    "first_word",
    "last_word",
    "base_labels",
    "labels",
    "score",
)


def split_words(text: Column) -> Column:
    """Tokenize text into words, lowercasing ASCII letters only."""
    return F.regexp_extract_all(
        F.translate(text, ascii_uppercase, ascii_lowercase), F.lit(WORD_PATTERN), 0
    )


def scan_licenses(
    documents: DataFrame,
    text_column: str = "text",
    base_phrases: Sequence[Template] = BASE_PHRASES,
    notices: Sequence[Template] = NOTICES,
) -> DataFrame:
    """Scan each document's full text and add the result columns. Null text is treated as empty; ids are not used.

    ``n_base`` counts occurrences of all ``base_phrases``; ``first_word`` and ``last_word`` are the first and last
    occurrence's position among the ``n_words`` words, or null. ``base_labels`` holds their labels, and ``labels``
    adds those of the matched ``notices``; both are sorted arrays. ``score`` is the coverage of the best match: the
    fraction of its template's words that are present, weighted by inverse document frequency, or 0 without a match.
    """
    words = split_words(text_or_empty(text_column))
    templates = [*base_phrases, *notices]
    idf = compute_idf(
        documents,
        words,
        sorted({word for template in templates for word in template.words}),
    )
    index: dict[str, list[dict]] = {}
    for template in templates:
        word, posting = _build_posting(template, idf)
        index.setdefault(word, []).append(
            posting | {"is_base": template in base_phrases}
        )
    summary = evaluate_once(
        words,
        lambda tokens: evaluate_once(
            _find_matches(tokens, index),
            lambda matches: _summarize_matches(tokens, matches),
        ),
    )
    return unwrap_rows(
        wrap_rows(documents, found=summary),
        *(f"found.{name}" for name in RESULT_COLUMNS),
    )


def compute_idf(
    documents: DataFrame, words: Column, vocabulary: Sequence[str]
) -> dict[str, float]:
    """Compute the smoothed inverse document frequency of each word in ``vocabulary`` over all documents."""
    vocabulary_words = F.array_intersect(
        words, F.lit(list(vocabulary)).cast("array<string>")
    )
    doc_frequencies = dict(
        documents.select(F.explode(vocabulary_words).alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    doc_count = documents.count()
    return {
        word: 1 + math.log((1 + doc_count) / (1 + doc_frequencies.get(word, 0)))
        for word in vocabulary
    }


def _build_posting(template: Template, idf: Mapping[str, float]) -> tuple[str, dict]:
    """Return a template's anchor (its rarest key-phrase word) and posting. Offsets are in words from the anchor."""

    def rarity_key(word: str) -> tuple[float, int]:
        return idf[word], len(word)

    (start, phrase), *other_phrases = sorted(
        template.key_phrases,
        key=lambda key_phrase: max(map(rarity_key, key_phrase[1])),
        reverse=True,
    )
    indices_by_rarity = sorted(
        range(len(phrase)), key=lambda i: rarity_key(phrase[i]), reverse=True
    )
    anchor_index = indices_by_rarity[0]
    partner_index = indices_by_rarity[:2][-1]
    anchor_position = start + anchor_index
    return phrase[anchor_index], {
        "label": template.label,
        "partner": phrase[partner_index],
        "partner_offset": partner_index - anchor_index,
        "phrase": phrase,
        "phrase_offset": -anchor_index,
        "others": [
            {
                "text": f" {' '.join(words)} ",
                "offset": position - anchor_position,
                "length": len(words),
            }
            for position, words in other_phrases
        ],
        "offset": -anchor_position,
        "length": len(template.words),
        "weights": [
            {"word": word, "weight": idf[word]} for word in sorted(set(template.words))
        ],
    }


def _find_matches(words: Column, index: Mapping[str, list[dict]]) -> Column:
    """Return an array with one struct of ``label``, ``is_base``, ``start`` and ``score`` per template match."""
    postings = F.from_json(F.lit(json.dumps(index)), POSTINGS_TYPE)

    def find_matches_at(position: Column) -> Column:
        candidates = F.filter(
            postings[words[position]],
            lambda p: F.get(words, position + p["partner_offset"]) == p["partner"],
        )
        return F.transform(
            F.filter(
                candidates,
                lambda posting: _contains_key_phrases(words, position, posting),
            ),
            lambda posting: F.struct(
                posting["label"].alias("label"),
                posting["is_base"].alias("is_base"),
                (position + posting["phrase_offset"]).cast("long").alias("start"),
                _compute_match_score(
                    _slice_nearby_words(words, position, posting), posting["weights"]
                ).alias("score"),
            ),
        )

    anchor_positions = F.array_compact(
        F.transform(
            words, lambda word, position: F.when(word.isin(list(index)), position)
        )
    )
    return F.flatten(F.transform(anchor_positions, find_matches_at))


def _contains_key_phrases(words: Column, position: Column, posting: Column) -> Column:
    def is_nearby(phrase: Column) -> Column:
        return F.concat(
            F.lit(" "),
            F.array_join(_slice_nearby_words(words, position, phrase), " "),
            F.lit(" "),
        ).contains(phrase["text"])

    start = position + posting["phrase_offset"]
    has_anchor_phrase = F.when(
        start >= 0,
        F.slice(words, start + 1, F.size(posting["phrase"])) == posting["phrase"],
    )
    return has_anchor_phrase & F.forall(posting["others"], is_nearby)


def _slice_nearby_words(words: Column, position: Column, span: Column) -> Column:
    """Slice ``words`` to the span's ``offset`` and ``length``, padded by ``POSITION_TOLERANCE`` on each side."""
    span_start = position + span["offset"]
    slice_start = F.greatest(span_start - POSITION_TOLERANCE, F.lit(0))
    return F.slice(
        words,
        slice_start + 1,
        F.greatest(
            span_start + span["length"] + POSITION_TOLERANCE - slice_start, F.lit(0)
        ),
    )


def _compute_match_score(nearby_words: Column, weights: Column) -> Column:
    def sum_weights(entries: Column) -> Column:
        return F.aggregate(
            entries, F.lit(0.0), lambda acc, entry: acc + entry["weight"]
        )

    return sum_weights(
        F.filter(weights, lambda entry: F.array_contains(nearby_words, entry["word"]))
    ) / sum_weights(weights)


def _summarize_matches(words: Column, matches: Column) -> Column:
    base_matches = F.filter(matches, lambda match: match["is_base"])
    values = (
        F.size(words).cast("long"),
        F.size(base_matches).cast("long"),
        F.array_min(base_matches["start"]),
        F.array_max(base_matches["start"]),
        F.sort_array(F.array_distinct(base_matches["label"])),
        F.sort_array(F.array_distinct(matches["label"])),
        F.coalesce(F.array_max(matches["score"]), F.lit(0.0)),
    )
    return F.struct(
        *(value.alias(name) for name, value in zip(RESULT_COLUMNS, values, strict=True))
    )

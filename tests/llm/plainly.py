"""Reference implementations of the operators, written for clarity rather than speed."""

import re
from collections import Counter, defaultdict
from itertools import combinations
from zlib import crc32

import numpy as np

WHITESPACE = " \t\n\v\f\r"


def lower(text):
    return (text or "").encode().lower().decode()


def deduplicate_lines(rows, min_documents=3, min_length=20):
    """Return the text of each (id, text) row, keeping common lines only in the highest-id document containing them."""
    doc_ids_by_line = defaultdict(list)
    for doc_id, text in rows:
        for key in {line.strip(WHITESPACE) for line in lower(text).split("\n")}:
            doc_ids_by_line[key].append(doc_id)

    def should_keep(doc_id, line):
        ids = doc_ids_by_line[key := lower(line).strip(WHITESPACE)]
        keep_id = max(
            (other_id for other_id in ids if other_id is not None), default=None
        )
        return len(key) < min_length or len(ids) < min_documents or doc_id == keep_id

    return [
        "\n".join(
            line for line in (text or "").split("\n") if should_keep(doc_id, line)
        )
        for doc_id, text in rows
    ]


def find_repeated_spans(bodies, window_size):
    """Return, for each byte string, the maximal ranges covered by windows that occur more than once in the corpus."""
    counts = Counter(
        hash(body[i : i + window_size])
        for body in bodies
        for i in range(len(body) - window_size + 1)
    )
    result = []
    for body in bodies:
        covered = bytearray(len(body))
        for i in range(len(body) - window_size + 1):
            if counts[hash(body[i : i + window_size])] > 1:
                covered[i : i + window_size] = b"x" * window_size
        result.append([run.span() for run in re.finditer(b"x+", covered)])
    return result


def find_repeated_word_spans(bodies, size):
    """Return, for each byte string, the maximal byte ranges covered by repeated n-grams of ``size`` words."""
    tokenized_docs = [body.split() for body in bodies]
    ngram_hashes = [
        [hash(tuple(words[i : i + size])) for i in range(len(words) - size + 1)]
        for words in tokenized_docs
    ]
    counts = Counter(
        ngram_hash for doc_hashes in ngram_hashes for ngram_hash in doc_hashes
    )
    result = []
    for body, doc_hashes in zip(bodies, ngram_hashes):
        words = list(re.finditer(rb"\S+", body))
        covered = bytearray(len(words))
        for i, ngram_hash in enumerate(doc_hashes):
            if counts[ngram_hash] > 1:
                covered[i : i + size] = b"x" * size
        result.append(
            [
                (words[run.start()].start(), words[run.end() - 1].end())
                for run in re.finditer(b"x+", covered)
            ]
        )
    return result


def shingles(text, size=5):
    words = re.findall(f"[^{WHITESPACE}]+", lower(text))
    return (
        {tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))}
        if words
        else set()
    )


def components(rows):
    """Map each id to the smallest id in its connected component, linking pairs with Jaccard similarity >= 0.75."""
    shingle_sets = {doc_id: shingles(text) for doc_id, text in rows}
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for left, right in combinations(shingle_sets, 2):
        if shingle_sets[left] and 100 * len(
            shingle_sets[left] & shingle_sets[right]
        ) >= 75 * len(shingle_sets[left] | shingle_sets[right]):
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return {doc_id: min(group) for doc_id, group in groups.items()}


def brute_force_knn(vectors, query_ids, k):
    """Map each query id to its top ``k`` (id, score) pairs by inner product, excluding the query itself."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), float)
    result = {}
    for query_id in query_ids:
        scores = np.cumsum(matrix * np.array(vectors[query_id], float), axis=1)[:, -1]
        result[query_id] = [
            (ids[i], scores[i])
            for i in np.lexsort((ids, -scores))[: k + 1]
            if ids[i] != query_id
        ][:k]
    return result


def match_base_phrases(text):
    """Return the word count, followed by the count, first position, last position and labels of base phrase matches."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
    phrases = {
        "cc-by": "cc by",
        "gpl": "general public license",
        "reserved": "all rights reserved",
    }
    matches = [
        (position, label)
        for label, phrase in (
            (label, phrase.split()) for label, phrase in phrases.items()
        )
        for position in range(len(words))
        if words[position : position + len(phrase)] == phrase
    ]
    positions = [position for position, _ in matches]
    labels = sorted({label for _, label in matches})
    return (
        len(words),
        len(matches),
        min(positions, default=None),
        max(positions, default=None),
        labels,
    )


def assert_valid_packing(pieces, tokens, capacity):
    """Assert that the pieces cover their documents and sequences without gaps or overlaps. Return the padding ratio."""
    doc_offsets = Counter()
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        doc_tokens = tokens[piece["doc_id"]]
        assert (piece["start"], piece["doc_tokens"]) == (
            doc_offsets[piece["doc_id"]],
            len(doc_tokens),
        ) and piece["length"] > 0
        doc_offsets[piece["doc_id"]] += piece["length"]
        assert piece["ids_crc32"] == crc32(
            np.array(
                doc_tokens[piece["start"] : doc_offsets[piece["doc_id"]]], "<u4"
            ).tobytes()
        )
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert (
        doc_offsets
        == {doc_id: len(doc_tokens) for doc_id, doc_tokens in tokens.items()}
        and max(sequence_lengths.values()) <= capacity
    )
    return 1 - sequence_lengths.total() / (capacity * len(sequence_lengths))

"""Tests for exact deduplication, including data skew and hash collisions."""

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import length, spark_partition_id

from supplytrace.llm.exact_dedup import (
    drop_exact_duplicates,
    hash_128,
    mark_exact_duplicates,
)
from tests.comparing import get_physical_plan, collect_rows
from tests.llm.corpora import documents

TEXTS = [
    "a b",
    "a\t\r\n b",
    "a\vb",
    " a b",
    "A b",
    "a b",
    "a c",
    None,
    "",
    " ",
    "\n\n",
    "long " * 200_000,
]


@pytest.mark.parametrize(
    "content_hash", [hash_128, length], ids=["128 bits", "colliding"]
)
@pytest.mark.parametrize("copies", [0, 400])
def test_groups_identical_texts_after_whitespace_normalization(
    session, content_hash, copies
):
    rows = [
        *enumerate(TEXTS + ["a c"] * copies),
        (0, "a b"),
        (None, "a c"),
        (None, "alone"),
    ]
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub("[ \t-\r]+", " ", text or "")].append(doc_id)
    expected = Counter()
    for ids in groups.values():
        ids.sort(key=lambda doc_id: (doc_id is None, doc_id))
        expected.update(
            (doc_id, ids[0], len(ids), rank == 0) for rank, doc_id in enumerate(ids)
        )
    result_df = mark_exact_duplicates(
        documents(session, rows), content_hash=content_hash
    )
    assert (
        Counter(collect_rows(result_df, "doc_id", "keep_id", "group_size", "kept"))
        == expected
    )
    assert not re.search("Python|InArrow|Broadcast", get_physical_plan(result_df))
    assert len(re.findall(r"Exchange\nInput .*row#", get_physical_plan(result_df))) == 1


def test_skewed_text_is_spread_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_df = session.range(9000).selectExpr(
        "id AS doc_id", "if(id % 3 > 0, 'same', string(id)) AS text"
    )
    partition_counts = Counter(
        collect_rows(
            mark_exact_duplicates(skewed_df).select(spark_partition_id(), "group_size")
        )
    )
    assert max(partition_counts.values()) < 3000


def test_drop_exact_duplicates_preserves_input_columns(session):
    input_df = documents(session, [(2, "x"), (1, "x"), (1, "x")])
    assert collect_rows(drop_exact_duplicates(input_df)) == collect_rows(input_df)[-1:]
    assert drop_exact_duplicates(documents(session, [])).isEmpty()

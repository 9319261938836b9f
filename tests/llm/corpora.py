"""Helpers for building small test corpora. All words and languages are synthetic."""

from random import Random

from supplytrace.session import create_small_df

DOCUMENT_SCHEMA = "doc_id long, text string"

SYLLABLES = {
    "aa": "ka ki ko ma mi mo na ni no".split(),
    "bb": "ber sch ung zü pfl ach tz".split(),
    "cc": "жа ло ни ст пр ёв ую".split(),
}

# Column names that the operators use for intermediate values and results.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "id",
    "key_a",
    "hash",
    "body",
    "lane",
    "kept",
    "score",
    "spans",
    "shard",
    "dotted.name",
)


def words(rng: Random, count: int, language: str = "aa") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 5)))
        for _ in range(count)
    ]


def generate_text(rng: Random, count: int, language: str = "aa") -> str:
    return " ".join(words(rng, count, language))


def documents(spark, rows, schema: str = DOCUMENT_SCHEMA):
    """Create a DataFrame from the rows, with an extra column for each conflicting name."""
    return (
        create_small_df(spark, rows, schema)
        .selectExpr("*", *[f"'own' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES])
        .coalesce(2)
    )

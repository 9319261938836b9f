"""A fuzzy self-join on strings within edit distance 1, whose cost scales with the size of the output."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from supplytrace.operators.skew import lookup_join, task_count

TILE_RECORDS = 256


def find_pairs_within_one_edit(
    df: DataFrame, text: str, record: str, within: str
) -> DataFrame:
    """Return pairs ``a`` < ``b`` of ``record`` values with equal ``within`` and an edit ``distance`` of at most 1.

    Two different strings are one edit apart if and only if they share a single-wildcard pattern, so an
    equi-join on the patterns of distinct strings pairs only true neighbours. Strings and patterns are
    shuffled as hashes; a final comparison of the actual strings removes matches caused by hash collisions.
    """
    entries_df = df.select(
        F.xxhash64(within, text).alias("name"),
        F.struct(within, text, record).alias("entry"),
    )
    text_counts_df = entries_df.groupBy("name").agg(F.count("*").alias("records"))
    patterns_df = _generate_wildcard_patterns(
        df.select(within, text).distinct(), text, within
    )
    neighbours_df = (
        patterns_df.join(patterns_df.withColumnRenamed("name", "other"), "pattern")
        .filter("name <> other")
        .select("name", "other")
        .distinct()
        .unionByName(
            text_counts_df.filter("records > 1").select(
                "name", F.col("name").alias("other")
            )
        )
    )

    # Salt frequent strings into tiles so that their pairs are generated by multiple tasks.
    tile_counts_df = text_counts_df.select(
        "name", F.ceil(F.col("records") / TILE_RECORDS).alias("tiles")
    )
    salt = F.pmod(F.xxhash64("entry"), "tiles")
    all_salts = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    tiled_df = lookup_join(entries_df, tile_counts_df, ["name"])
    salted_neighbours_df = neighbours_df.join(tile_counts_df, "name").select(
        "name", all_salts.alias("lane"), "other"
    )
    left_df = (
        tiled_df.select("name", salt.alias("lane"), "entry")
        .join(
            salted_neighbours_df.join(
                tile_counts_df.withColumnRenamed("name", "other"), "other"
            ),
            ["name", "lane"],
        )
        .select("other", salt.alias("tile"), F.col("entry").alias("a"))
        .repartition(task_count(df), "other", "tile")
    )
    right_df = tiled_df.select(
        F.col("name").alias("other"), all_salts.alias("tile"), F.col("entry").alias("b")
    )
    a, b = F.col("a"), F.col("b")
    is_exact_match = a[text] == b[text]
    is_within_one_edit = is_exact_match | (F.levenshtein(a[text], b[text], 1) == 1)
    return (
        left_df.join(right_df, ["other", "tile"])
        .filter((a[record] < b[record]) & (a[within] == b[within]) & is_within_one_edit)
        .select(
            a[record].alias("a"),
            b[record].alias("b"),
            (~is_exact_match).cast("int").alias("distance"),
        )
    )


def _generate_wildcard_patterns(df: DataFrame, text: str, within: str) -> DataFrame:
    """Generate hashed patterns for each string, with a wildcard at each character and each insertion point."""
    position = F.col("_place")
    wildcard_length = F.col("_covered")
    remaining_text = F.concat(
        F.left(F.col(text), position - 1),
        F.substr(F.col(text), position + wildcard_length),
    )
    return (
        df.withColumn("_covered", F.explode(F.lit([0, 1])))
        .withColumn("_place", F.explode(F.sequence(F.lit(1), F.length(text) + 1)))
        .filter(position + wildcard_length <= F.length(text) + 1)
        .select(
            F.xxhash64(within, text).alias("name"),
            F.xxhash64(within, position, remaining_text).alias("pattern"),
        )
    )

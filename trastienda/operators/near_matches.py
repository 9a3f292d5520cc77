"""Fuzzy matching of strings within Levenshtein distance 1, without an all-pairs comparison in each group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trastienda.runtime import materialize

ROWS_PER_TILE = 1_000


def one_edit_pairs(df: DataFrame, rows_per_tile: int = ROWS_PER_TILE) -> DataFrame:
    """Match ``(id, area, text)`` rows per area, returning ``id_a < id_b``, ``area`` and a ``distance`` of 0 or 1.

    An edit inserts, deletes or substitutes one code point. Matching runs on distinct spellings, and only the matches
    are joined back to the rows. Rows with a very common spelling are salted into tiles, so that generating their
    pairs, all of which belong in the result, is distributed across tasks.
    """
    spellings = materialize(
        df.groupBy("area", "text").agg(
            F.expr("min(id) AS spelling"),
            F.expr("count(*) AS n"),
            F.expr(f"ceil(count(*) / {rows_per_tile}) AS tiles"),
        )
    )
    exact_matches = spellings.filter("n > 1").selectExpr(
        "spelling AS spelling_a", "spelling AS spelling_b"
    )
    matches = _candidate_pairs(spellings).union(exact_matches)
    for side in "ab":
        matches = matches.join(_suffix_columns(spellings, side), f"spelling_{side}")
    matches = matches.selectExpr("*", "levenshtein(text_a, text_b, 1) AS distance")
    matches = matches.filter("area_a = area_b AND distance >= 0")

    salted_ids = df.join(spellings, ["area", "text"]).selectExpr(
        "id", "spelling", "pmod(xxhash64(id), tiles) AS tile"
    )
    for side in "ab":
        matches = matches.selectExpr(
            "*", f"explode(sequence(0, tiles_{side} - 1)) AS tile_{side}"
        )
        matches = matches.join(
            _suffix_columns(salted_ids, side), [f"spelling_{side}", f"tile_{side}"]
        )
    return matches.filter("distance = 1 OR id_a < id_b").selectExpr(
        "least(id_a, id_b) AS id_a",
        "greatest(id_a, id_b) AS id_b",
        "area_a AS area",
        "distance",
    )


def _candidate_pairs(spellings: DataFrame) -> DataFrame:
    """Return pairs of spellings at edit distance 1, plus occasional false positives from hash collisions.

    Each string is hashed along with all its single-character deletion variants. Two strings differ by a substitution
    if they match after deleting the same position, and by an insertion if one equals a deletion variant of the other.
    Spellings that share a hash are therefore similar, and their number does not grow with the size of the area.
    """
    variant_sql = "IF(cut = 0, text, left(text, cut - 1) || substr(text, cut + 1))"
    variants = spellings.selectExpr(
        "*", "explode(sequence(0, char_length(text))) AS cut"
    ).selectExpr("spelling", "cut", f"xxhash64(area, {variant_sql}) AS digest")
    join_condition = "digest_a = digest_b AND spelling_a < spelling_b AND (cut_a = cut_b OR cut_a = 0 OR cut_b = 0)"
    # Force a sort-merge join: the variants are dozens of times larger than Spark estimates and must not be broadcast.
    pairs = _suffix_columns(variants, "a").join(
        _suffix_columns(variants, "b").hint("merge"), F.expr(join_condition)
    )
    return pairs.select("spelling_a", "spelling_b").distinct()


def _suffix_columns(df: DataFrame, suffix: str) -> DataFrame:
    return df.toDF(*(f"{name}_{suffix}" for name in df.columns))

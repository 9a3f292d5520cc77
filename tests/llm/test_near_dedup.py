import random
from fractions import Fraction
from itertools import combinations

import pytest

from tests.llm.support import (
    ascii_lower,
    edge_case_rows,
    corpus,
    sort_rows,
    random_text,
    rank,
    collect_results,
    split_words,
)
from trastienda.llm import near_dedup
from trastienda.llm.near_dedup import (
    drop_near_duplicates,
    group_near_duplicates,
    min_sketch_matches,
)

# Different texts with identical shingle sets: one pair shares an id, the other has null ids.
TIED = [
    (700, "tied on their id"),
    (700, "Tied on their id"),
    (None, "tied without one"),
    (None, "TIED without one"),
]


def reference_near_dedup(rows, threshold, width=5):
    def build_shingles(text):
        words = split_words(ascii_lower(text))
        return {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }

    shingle_sets = [build_shingles(text) for _, text in rows]
    groups = [{i} for i in range(len(rows))]
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if (overlap := len(left & right)) and overlap >= threshold * (
            len(left) + len(right) - overlap
        ):
            merged = groups[i] | groups[j]
            for member in merged:
                groups[member] = merged
    for (doc_id, _), members, shingles in zip(rows, groups, shingle_sets):
        component_id = min((rows[member][0] for member in members), key=rank)
        yield doc_id, len(shingles), component_id, component_id == doc_id


def mutate_text(text, n_edits, rng):
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = random_text(rng.random(), 1)
    return " ".join(words)


def collect_duplicate_groups(spark, rows, *args):
    return collect_results(
        group_near_duplicates(corpus(spark, rows), *args),
        "doc_id",
        "n_shingles",
        "component_id",
        "kept",
    )


def test_matches_brute_force_reference(spark):
    rng = random.Random(1)
    chain_words = random_text("chain", 400).split()
    boundary_words = random_text("exact", 104).split()
    texts = [
        *(
            mutate_text(random_text("family", 150), rng.randrange(5), rng)
            for _ in range(80)
        ),
        *(" ".join(chain_words[start : start + 200]) for start in range(0, 200, 14)),
        *(f"{random_text('boilerplate', 100)} {random_text(n, 25)}" for n in range(30)),
        *(
            " ".join(boundary_words[:89]),
            " ".join(boundary_words),
            " ".join(boundary_words[16:]),
        ),
        *("Few words", "few\tWORDS ", "few words more", "Été", "été", "", ""),
    ]
    rows = [
        *zip(rng.sample(range(-500, 500), len(texts)), texts),
        (None, "few words"),
        *TIED,
        *edge_case_rows(),
    ]
    expected = list(reference_near_dedup(rows, Fraction(85, 100)))
    at_threshold_group, full_text_group, below_threshold_group = (
        row[2] for row in expected[125:128]
    )
    assert at_threshold_group == full_text_group != below_threshold_group
    assert collect_duplicate_groups(spark, rows, 0.85) == sort_rows(expected)


def test_large_bucket_without_hub_document_preserves_connected_components(
    spark, monkeypatch
):
    monkeypatch.setattr(near_dedup, "_AFFORDABLE_COMPARISONS_PER_ENTRY", 1)
    monkeypatch.setattr(near_dedup, "_MEMBERS_PER_BLOCK", 16)
    rng = random.Random(2)
    words = random_text("pool", 22).split()
    rows = [(n, " ".join(rng.sample(words, rng.randint(13, 18)))) for n in range(150)]
    expected = sort_rows(reference_near_dedup(rows, Fraction(4, 5), width=1))
    assert 20 < sum(row[-1] for row in expected) < 140
    assert collect_duplicate_groups(spark, rows, 0.8, 1) == expected


def test_keeps_one_row_when_duplicates_tie_on_lowest_id(spark):
    actual = collect_results(
        drop_near_duplicates(corpus(spark, [*TIED, *TIED, (701, TIED[0][1])])),
        "doc_id",
        "text",
    )
    assert [(doc_id, text.lower()) for doc_id, text in actual] == [TIED[0], TIED[2]]


def test_min_sketch_matches_is_conservative():
    assert [
        min_sketch_matches(Fraction(percent, 100), 64) for percent in (80, 85, 100)
    ] == [30, 34, 64]


def test_rejects_sketch_too_small_for_threshold(spark):
    with pytest.raises(ValueError, match="sketch"):
        group_near_duplicates(corpus(spark, []), threshold=0.3, sketch_size=16)

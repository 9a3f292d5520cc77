import random

import pytest

from tests.llm.support import (
    edge_case_rows,
    corpus,
    sort_rows,
    random_text,
    rank,
    collect_results,
    split_words,
)
from trastienda.llm import bloom
from trastienda.llm.bloom import MAX_BROADCAST_BYTES
from trastienda.llm.substring_dedup import remove_repeated_passages


def reference_substring_dedup(rows, width):
    def enumerate_windows(words):
        return enumerate(
            " ".join(words[i : i + width]) for i in range(len(words) - width + 1)
        )

    min_rank_by_window = {}
    for doc_id, text in sorted(rows, key=lambda row: rank(row[0])):
        for _, window in enumerate_windows(split_words(text)):
            min_rank_by_window.setdefault(window, rank(doc_id))
    for doc_id, text in rows:
        words = split_words(text)
        removed_positions = {
            i + k
            for i, window in enumerate_windows(words)
            if min_rank_by_window[window] < rank(doc_id)
            for k in range(width)
        }
        yield doc_id, len(words), len(removed_positions), [
            word for i, word in enumerate(words) if i not in removed_positions
        ]


def assert_equals_brute_force(
    spark, rows, width, max_broadcast_bytes=MAX_BROADCAST_BYTES
):
    deduped_df = remove_repeated_passages(
        corpus(spark, rows), width, max_broadcast_bytes
    )
    actual = collect_results(
        deduped_df, "doc_id", "n_words", "n_removed", "text", "removed_spans"
    )
    assert sort_rows((*row[:3], split_words(row[3])) for row in actual) == sort_rows(
        reference_substring_dedup(rows, width)
    )
    return {row[0]: row[2:] for row in actual}


def test_detects_minimum_length_passage_at_every_offset(spark):
    min_length_passage = random_text("enough", 50)
    short_passage = random_text("too short", 49)
    rows = [
        (
            n,
            f"{random_text(n, n)}\n{min_length_passage}  {random_text(-n, 3)}\t{short_passage}",
        )
        for n in range(1, 30)
    ]
    results_by_id = assert_equals_brute_force(
        spark,
        [
            *rows,
            (None, min_length_passage),
            (40, min_length_passage.upper()),
            *edge_case_rows(),
        ],
        50,
    )
    assert [results_by_id[doc_id][0] for doc_id in (1, 2, 29, 40)] == [0, 50, 50, 0]
    assert results_by_id[2][1:] == (
        f"{random_text(2, 2)}\n{random_text(-2, 3)}\t{short_passage}",
        [{"start": 2, "end": 52}],
    )
    assert results_by_id[9000] == (0, None, [])


@pytest.mark.parametrize(
    ("width", "max_broadcast_bytes"), [(12, MAX_BROADCAST_BYTES), (11, 0)]
)
def test_handles_frequent_blocks_with_different_continuations(
    spark, width, max_broadcast_bytes
):
    rng = random.Random(width)
    rows = [
        (rng.randrange(-50, 50), " ".join(rng.choices("ab", k=rng.randrange(60))))
        for _ in range(60)
    ]
    rows += [(100, "a " * 500), (101, "a " * 300), (102, rows[0][1])]
    assert_equals_brute_force(spark, rows, width, max_broadcast_bytes)


def test_estimates_false_positive_rate_of_overloaded_bloom_filter(spark):
    inserted_df, absent_df = (
        spark.range(start, start + 400_000).selectExpr("xxhash64(id) AS hash")
        for start in (0, 400_000)
    )
    bloom_filter = bloom.broadcast_filter(
        bloom.build_filters(inserted_df, 1), "once", 1
    ).value
    observed_rate = bloom.might_contain(
        bloom_filter, absent_df.toArrow()["hash"].to_numpy()
    ).mean()
    assert observed_rate > 0.25 and bloom.false_positive_rate(
        400_000, 1
    ) == pytest.approx(observed_rate, abs=0.03)


def test_empty_corpus_returns_no_rows(spark):
    assert (
        collect_results(remove_repeated_passages(corpus(spark, [])), "n_removed") == []
    )

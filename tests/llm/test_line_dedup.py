import random
from collections import defaultdict

import numpy as np
import pytest

from tests.llm.support import (
    ascii_lower,
    edge_case_rows,
    corpus,
    sort_rows,
    random_text,
    rank,
    collect_results,
)
from trastienda.llm import bloom
from trastienda.llm.line_dedup import drop_repeated_lines

_RNG = random.Random(1)
_SHARED_LINES = [
    "Home",
    " home\r",
    "\tHOME\x0b",
    "\xa0home",
    "Été",
    "été",
    "",
    "  ",
    *(random_text(n, 4) for n in range(25)),
]
ROWS = [
    *(
        (
            n,
            "\n".join(
                [*_RNG.choices(_SHARED_LINES, k=4), random_text(f"own {n}", 5)][
                    : _RNG.randint(1, 5)
                ]
            ),
        )
        for n in range(40)
    ),
    (40, "\n".join(["only here"] * 20)),
    *[(41, "one row\nthree times")] * 3,
    (None, "Home\nlast"),
    *edge_case_rows(),
]


def reference_line_dedup(rows, min_documents, keep_first):
    def normalize(line):
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    docs_by_line = defaultdict(set)
    for row in rows:
        for line in (row[1] or "").split("\n"):
            docs_by_line[normalize(line)].add(row)
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = []
        seen = set()
        for line in lines:
            is_first = normalize(line) not in seen and rank(doc_id) == min(
                rank(other_id) for other_id, _ in docs_by_line[normalize(line)]
            )
            if (
                not normalize(line)
                or len(docs_by_line[normalize(line)]) < min_documents
                or keep_first
                and is_first
            ):
                retained_lines.append(line)
            seen.add(normalize(line))
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


@pytest.mark.parametrize(
    ("min_documents", "keep_first", "max_broadcast_bytes"),
    [(3, False, bloom.MAX_BROADCAST_BYTES), (2, True, 0)],
    ids=["broadcast filter", "joined filter, first stays"],
)
def test_matches_brute_force_reference(
    spark, min_documents, keep_first, max_broadcast_bytes
):
    deduped_df = drop_repeated_lines(
        corpus(spark, ROWS), min_documents, keep_first, max_broadcast_bytes
    )
    expected = sort_rows(reference_line_dedup(ROWS, min_documents, keep_first))
    assert sum(row[-1] for row in expected) > 20
    assert (
        collect_results(deduped_df, "doc_id", "text", "n_lines", "n_dropped")
        == expected
    )


def test_empty_corpus_returns_no_rows(spark):
    assert collect_results(drop_repeated_lines(corpus(spark, [])), "n_dropped") == []


def test_bloom_filter_finds_all_cross_partition_duplicates_with_few_false_positives(
    spark,
):
    hashes_df = spark.range(0, 202_000, numPartitions=4).selectExpr(
        "id", "xxhash64(id % 200000) AS hash"
    )
    n_shards = bloom.required_shards(202_000)
    filters = bloom.build_filters(hashes_df, n_shards)
    distinct_df = hashes_df.filter("id < 200000")
    hashes = distinct_df.toArrow()["hash"].to_numpy()

    is_candidate = bloom.might_contain(
        bloom.broadcast_filter(filters, "twice", n_shards).value, hashes
    )
    assert (
        n_shards > 1 and is_candidate[:2000].all() and is_candidate[2000:].mean() < 0.02
    )
    joined_ids = (
        bloom.probe_by_join(distinct_df, filters, "twice", n_shards)
        .toArrow()["id"]
        .to_numpy()
    )
    assert np.array_equal(np.sort(joined_ids), np.flatnonzero(is_candidate))

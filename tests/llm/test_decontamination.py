import random
import re

import pytest

from tests.llm.support import (
    ascii_lower,
    edge_case_rows,
    corpus,
    sort_rows,
    random_text,
    collect_results,
)
from tests.support import make_df
from trastienda.llm.decontamination import flag_contamination

BENCHMARK_SCHEMA = "item_id bigint, text string"
QUESTION = random_text("question", 30).split()

_RNG = random.Random(1)
ITEMS = [
    (1, " ".join(QUESTION)),
    (10, ", ".join(QUESTION[5:16])),
    *[(2, "Short, item!")] * 2,
    (3, "Lone"),
    (4, "?!"),
    (5, None),
    (None, random_text("unnamed", 12)),
    (6, "la " * 15),
    (7, " ".join(_RNG.choices("ab", k=40))),
    *((10 + n, " ".join(_RNG.choices("ab", k=n))) for n in (5, 7, 9)),
]
ROWS = [
    *(
        (n, f"{random_text(n, n)} {'-'.join(QUESTION[n : n + 10 - n % 2])}")
        for n in range(20)
    ),
    *((n, " ".join(_RNG.choices("aB", k=80))) for n in range(20, 30)),
    (30, "a SHORT item; short items, alone, lone"),
    (31, "la " * 200),
    (32, random_text("unnamed", 12)),
    *[(None, "lone")] * 2,
    *edge_case_rows(),
]


def reference_contamination(rows, items):
    def tokenize(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))

    item_ids_by_ngram = {}
    for item_id, text in items:
        words = tokenize(text)
        for i in range(max(len(words) - 9, bool(words))):
            item_ids_by_ngram.setdefault(words[i : i + 10], set()).add(item_id)
    widths = set(map(len, item_ids_by_ngram))
    for doc_id, text in rows:
        words = tokenize(text)
        hit_positions = set()
        item_ids = set()
        for width in widths:
            for i in range(len(words) - width + 1):
                if words[i : i + width] in item_ids_by_ngram:
                    hit_positions.update(range(i, i + width))
                    item_ids |= item_ids_by_ngram[words[i : i + width]]
        yield doc_id, len(words), len(hit_positions), sorted(item_ids - {None}), bool(
            hit_positions
        )


@pytest.mark.parametrize(
    "options",
    [{}, {"gram_words": 3, "max_broadcast_rows": 0}],
    ids=["broadcast", "shuffled"],
)
def test_matches_brute_force_reference(spark, options):
    flagged_df = flag_contamination(
        corpus(spark, ROWS), make_df(spark, BENCHMARK_SCHEMA, ITEMS), **options
    )
    actual = collect_results(
        flagged_df, "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    )
    assert actual == sort_rows(reference_contamination(ROWS, ITEMS))
    hit_counts = {row[0]: row[2] for row in actual}
    assert [hit_counts[doc_id] for doc_id in (0, 1, 30, 31, 32)] == [10, 0, 3, 200, 12]


@pytest.mark.parametrize(
    ("rows", "items"),
    [([], ITEMS[:1]), (ROWS[:2], [])],
    ids=["no documents", "no items"],
)
def test_empty_corpus_or_benchmark_returns_no_hits(spark, rows, items):
    flagged_df = flag_contamination(
        corpus(spark, rows), make_df(spark, BENCHMARK_SCHEMA, items)
    )
    assert collect_results(flagged_df, "contaminated", "hit_spans") == [
        (False, [])
    ] * len(rows)

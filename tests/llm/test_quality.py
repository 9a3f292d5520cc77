from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    edge_case_rows,
    corpus,
    sort_rows,
    random_text,
    collect_results,
    split_words,
)
from trastienda.llm import measures as m
from trastienda.llm.quality import (
    RULES,
    Profile,
    Rule,
    apply_quality_rules,
    order_rules,
    profile_rules,
    run_cascade,
)

TEXTS = st.lists(
    st.sampled_from(["a ", "É ", "b\n", "\n", " \n", "#|", "😀\t", "\xa0"])
).map("".join)
GOOD_TEXT = random_text("good", 60)
# One text per rule, designed to fail that rule.
LOW_QUALITY_TEXTS = {
    "too_short": random_text("short", 49),
    "repetitive": f"{GOOD_TEXT} {'buy it now ' * 21}",
    "symbols": GOOD_TEXT.replace(" ", "# ", 7),
    "word_length": " ".join(word * 4 for word in GOOD_TEXT.split()),
    "few_letters": " ".join(map(str, range(1000, 1060))),
    "shouting": GOOD_TEXT.upper(),
    "duplicate_lines": GOOD_TEXT
    + "".join(f"\nmenu\n{random_text(n, 3)}" for n in range(5)),
    "bullet_list": "\n".join(f"• {random_text(n, 20)}" for n in range(3)),
    "teasers": "\n".join(f"{random_text(n, 20)}…" for n in range(3)),
}


@settings(deadline=None, database=None)
@given(st.lists(TEXTS, min_size=1))
def test_measures_match_reference_counts(texts):
    def compute_reference_counts(text):
        words = split_words(text)
        lines = [line for line in text.split("\n") if split_words(line)]
        trigrams = list(zip(words, words[1:], words[2:]))
        repeated_positions = {
            i + k
            for i, trigram in enumerate(trigrams)
            if Counter(trigrams)[trigram] > 1
            for k in range(3)
        }
        return {
            m.n_words: len(words),
            m.word_chars: sum(map(len, words)),
            m.n_symbols: sum(char in "#|" for char in text),
            m.n_letters: sum(map(str.isalpha, text)),
            m.n_capitals: text.count("É"),
            m.n_lines: len(lines),
            m.n_dup_lines: len(lines) - len(set(lines)),
            m.n_repeat_words: len(repeated_positions),
        }

    expected = list(map(compute_reference_counts, texts))
    for measure in expected[0]:
        assert measure(pa.array(["cut\noff", *texts])[1:]).tolist() == [
            counts[measure] for counts in expected
        ]


def test_each_rule_rejects_only_its_low_quality_example(spark):
    borderline_texts = [random_text("fifty", 50), f"{GOOD_TEXT} {'buy it now ' * 20}"]
    docs = corpus(
        spark, enumerate([*LOW_QUALITY_TEXTS.values(), GOOD_TEXT, *borderline_texts])
    )
    assert collect_results(
        run_cascade(docs, RULES), "doc_id", "rejected_by"
    ) == sort_rows(enumerate([*LOW_QUALITY_TEXTS, None, None, None]))

    profile = profile_rules(docs, RULES, sample_size=100)
    assert profile.failures == {
        frozenset(): 3,
        **{frozenset([name]): 1 for name in LOW_QUALITY_TEXTS},
    }
    assert min(profile.seconds.values()) > 0


def test_edge_case_rows_get_quality_flags_and_word_counts(spark):
    rows = edge_case_rows()
    flagged_df = apply_quality_rules(
        corpus(spark, rows), report=[m.n_words], sample_size=4
    )
    word_counts = [(doc_id, len(split_words(text))) for doc_id, text in rows]
    assert collect_results(flagged_df, "doc_id", "n_words", "kept") == sort_rows(
        (*row, row[1] >= 50) for row in word_counts
    )
    assert collect_results(apply_quality_rules(corpus(spark, [])), "kept") == []


def test_rules_are_ordered_by_additional_rejections_per_marginal_cost():
    measures = {
        "cheap": m.n_words,
        "shadowed": m.n_symbols,
        "dear": m.n_lines,
        "shares_cost": m.n_words,
    }
    rules = [Rule(name, (measure,), np.isnan) for name, measure in measures.items()]
    failures = {("cheap", "shadowed"): 40, ("dear",): 50, ("shares_cost",): 1}
    profile = Profile(
        {m.n_words: 1, m.n_symbols: 2, m.n_lines: 10},
        {frozenset(k): n for k, n in failures.items()},
    )
    assert [rule.name for rule in order_rules(rules, profile)] == [
        "cheap",
        "shares_cost",
        "dear",
        "shadowed",
    ]
    assert order_rules(rules, profile, paid=[m.n_lines])[0].name == "dear"


def test_cascade_short_circuits_for_rejected_documents(spark):
    def fail_on_short_texts(texts):
        if any(len(text) < 10 for text in texts.to_pylist()):
            raise AssertionError("measured a rejected text")
        return np.zeros(len(texts))

    rules = [RULES[0], Rule("later", (fail_on_short_texts,), np.isnan)]
    docs = corpus(spark, enumerate(["short", GOOD_TEXT])).coalesce(1)
    assert collect_results(run_cascade(docs, rules), "kept") == [(False,), (True,)]

import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.support import (
    edge_case_rows,
    corpus,
    sort_rows,
    random_text,
    collect_results,
    read_vocabulary,
)
from trastienda.llm import token_counts
from trastienda.llm.corpus import tokenizer_file
from trastienda.llm.token_counts import (
    DEFAULT_RANKS,
    EDITS_TYPE,
    TokenTree,
    apply_edits,
    count_tokens,
    make_token_counter,
)
from trastienda.runtime import materialize


@pytest.fixture(scope="module")
def count():
    return make_token_counter(read_vocabulary(DEFAULT_RANKS))


@pytest.mark.parametrize("leaf_chars", [1, 4, 256])
def test_token_count_stays_exact_after_random_edits(count, monkeypatch, leaf_chars):
    monkeypatch.setattr(token_counts, "_LEAF_CHARS", leaf_chars)
    rng = random.Random(leaf_chars)
    fragments = [
        *"  \n\t\xa0\x1c's.,é",
        "  ",
        "\n\n",
        "'ll",
        "the",
        "ing",
        "12",
        "語、",
    ]

    def random_string(max_fragments):
        return "".join(rng.choices(fragments, k=rng.randrange(max_fragments)))

    for _ in range(40):
        text = random_string(rng.choice([2, 30, 900]))
        tree = TokenTree.over(text, count)
        for _ in range(25):
            start = rng.randint(0, len(text))
            end = min(len(text), start + rng.choice([0, 1, 3, 400]))
            inserted = random_string(rng.choice([1, 4, 4, 500]))
            tree.edit(text, start, end, inserted, count)
            text = text[:start] + inserted + text[end:]
            assert (tree.chars[1], tree.tokens[1]) == (len(text), count(text))


def test_token_count_matches_hugging_face_tokenizer(count):
    reference_tokenizer = Tokenizer.from_buffer(read_vocabulary("byte_bpe_50k.json"))
    reference_tokenizer.encode_special_tokens = True
    text = f"It's 2024,  señor!\n\n<|endoftext|> {random_text(1, 500)} 😀 "
    assert TokenTree.over(text, count).tokens[1] == len(
        reference_tokenizer.encode(text, add_special_tokens=False)
    )


def test_counts_tokens_in_very_long_whitespace_run(count):
    assert TokenTree.over(f"a{' ' * 1_200_000}b", count).tokens[1] == 1_200_001


def test_apply_edits_updates_stored_trees_incrementally(spark, count):
    rows = edge_case_rows()
    stored_df = materialize(count_tokens(corpus(spark, rows)))
    assert collect_results(stored_df, "doc_id", "n_tokens") == sort_rows(
        (doc_id, count(text or "")) for doc_id, text in rows
    )

    edits_sql = "array((-3, 2, 'New'), NULL, (1000, 5, NULL), (NULL, NULL, '¡'), (99999999, 7, ' end'))"
    edited_df = apply_edits(stored_df, F.expr(edits_sql).cast(EDITS_TYPE))
    expected_texts = [(doc_id, "New" + (text or "")[2:]) for doc_id, text in rows]
    expected_texts = [
        (doc_id, f"¡{text[:1000]}{text[1005:]} end") for doc_id, text in expected_texts
    ]
    actual = collect_results(edited_df, "doc_id", "text", "n_tokens", "n_recounted")
    assert [row[:3] for row in actual] == sort_rows(
        (doc_id, text, count(text)) for doc_id, text in expected_texts
    )
    assert (
        next(
            n_recounted
            for _, text, _, n_recounted in actual
            if text.count(" ") > 50_000
        )
        < 2_500
    )


def test_stale_tree_is_rebuilt_and_null_edits_are_noop(spark, count):
    stale_df = count_tokens(corpus(spark, [(1, "old"), (2, None)])).withColumn(
        "text", F.repeat("text", 9)
    )
    edited_df = apply_edits(stale_df, F.lit(None).cast(EDITS_TYPE))
    assert collect_results(edited_df, "doc_id", "text", "n_tokens") == [
        (1, "old" * 9, count("old" * 9)),
        (2, None, 0),
    ]
    assert collect_results(count_tokens(corpus(spark, [])), "n_tokens") == []


def test_tree_is_invalidated_when_text_or_vocabulary_changes(spark, count):
    text = random_text("tree", 200)
    other_ranks = "byte_bpe_multi_50k.tiktoken"
    other_vocab_count = make_token_counter(read_vocabulary(other_ranks))(text)
    assert count(text) not in (count(text.upper()), other_vocab_count)

    def recount(df, ranks_file=None):
        return collect_results(
            apply_edits(df, F.lit(None).cast(EDITS_TYPE), ranks_file),
            "n_tokens",
            "n_recounted",
        )

    stored_df = materialize(count_tokens(corpus(spark, [(1, text)])))
    assert recount(stored_df) == [(count(text), 0)]
    assert recount(stored_df.withColumn("text", F.upper("text"))) == [
        (count(text.upper()), len(text))
    ]
    assert recount(stored_df, tokenizer_file(other_ranks)) == [
        (other_vocab_count, len(text))
    ]
    edited_df = apply_edits(stored_df, F.expr("array((0, 0, 'New '))").cast(EDITS_TYPE))
    assert recount(edited_df) == [(count(f"New {text}"), 0)]

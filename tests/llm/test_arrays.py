import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import split_words
from trastienda.llm.arrays import (
    WordSpans,
    chunk_slices,
    rolling_hashes,
    rolling_numbers,
)

TEXTS = st.lists(st.none() | st.text("ab é\t\n\x00\xa0", max_size=40), max_size=6)


def is_same_grouping(left, right):
    return len(set(left)) == len(set(right)) == len(set(zip(left, right, strict=True)))


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 7))
def test_window_hashes_and_ids_match_iff_words_match(texts, width):
    spans = WordSpans(pa.array(["cut off", *texts], pa.string())[1:])
    word_lists = [split_words(text) for text in texts]
    assert spans.counts.tolist() == list(map(len, word_lists))

    windows = [
        tuple(words[i : i + width])
        for words in word_lists
        for i in range(len(words) - width + 1)
    ]
    starts = spans.window_starts(width)
    assert is_same_grouping(windows, rolling_hashes(spans.hashes(), width)[starts])
    assert is_same_grouping(windows, rolling_numbers(spans.numbers(), width)[starts])


def test_long_word_hashes_depend_on_every_byte_and_byte_order():
    base = "0123456701234567abcdefgh" * 3
    variants = [
        base,
        base[8:] + base[:8],
        base + "\0",
        *(f"{base[:i]}!{base[i + 1 :]}" for i in range(len(base))),
    ]
    assert len(set(WordSpans(pa.array(variants)).hashes())) == len(variants)


def test_chunks_cover_each_row_once_and_isolate_oversized_rows():
    chunks = chunk_slices(np.array([4, 4, 4, 50, 0, 0, 0, 0]), max_size=10, max_rows=3)
    assert [(chunk.start, chunk.stop) for chunk in chunks] == [
        (0, 2),
        (2, 3),
        (3, 4),
        (4, 7),
        (7, 8),
    ]

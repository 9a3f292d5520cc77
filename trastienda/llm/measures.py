"""Document-level counts used by the quality rules. Each measure maps a batch of texts to one integer per text.

Words are delimited by ASCII whitespace, and lines by ``\\n``.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from trastienda.llm.arrays import (
    WordSpans,
    code_points,
    span_coverage_mask,
    is_not_space,
    factorize,
    rolling_numbers,
    segment_sums,
    sorted_distinct,
    utf8_bytes,
)

Measure = Callable[[pa.Array], np.ndarray]

SYMBOLS = b"#*$%&|<>"
BULLETS = "-•·‣◦"

_NOT_SPACE = r"[^\x20\x09-\x0D]"


def n_words(texts: pa.Array) -> np.ndarray:
    return WordSpans(texts).counts


def word_chars(texts: pa.Array) -> np.ndarray:
    """Count code points, excluding ASCII whitespace."""
    data, offsets = utf8_bytes(texts)
    return segment_sums(is_not_space(data) & (data & 0xC0 != 0x80), offsets)


def n_symbols(texts: pa.Array) -> np.ndarray:
    data, offsets = utf8_bytes(texts)
    return segment_sums(
        np.logical_or.reduce([data == symbol for symbol in SYMBOLS]), offsets
    )


def n_letters(texts: pa.Array) -> np.ndarray:
    """Count Unicode letters and combining marks."""
    return _count_in_categories(texts, ("L", "M"))


def n_capitals(texts: pa.Array) -> np.ndarray:
    return _count_in_categories(texts, ("Lu",))


def n_lines(texts: pa.Array) -> np.ndarray:
    """Count non-blank lines."""
    return np.bincount(_non_blank_lines(texts)[0], minlength=len(texts))


def n_dup_lines(texts: pa.Array) -> np.ndarray:
    """Count non-blank lines that duplicate an earlier line in the same text."""
    rows, lines = _non_blank_lines(texts)
    distinct = sorted_distinct(rows << 32 | factorize(lines))
    return np.bincount(rows, minlength=len(texts)) - np.bincount(
        distinct >> 32, minlength=len(texts)
    )


def n_bullet_lines(texts: pa.Array) -> np.ndarray:
    return _count_matching_lines(texts, rf"^\s*[{BULLETS}]")


def n_cut_off_lines(texts: pa.Array) -> np.ndarray:
    """Count lines that end in an ellipsis."""
    return _count_matching_lines(texts, r"(\.\.\.|…)\s*$")


def n_repeat_words(texts: pa.Array) -> np.ndarray:
    """Count words covered by any word trigram that occurs more than once in the same text."""
    words = WordSpans(texts)
    starts = words.window_starts(3)
    trigram_ids = factorize(
        rolling_numbers(words.numbers(), 3)[starts] * len(texts) + words.rows()[starts]
    )
    repeated_starts = starts[np.bincount(trigram_ids)[trigram_ids] > 1]
    return segment_sums(
        span_coverage_mask(repeated_starts, repeated_starts + 3, len(words)),
        words.offsets,
    )


def _count_in_categories(texts: pa.Array, prefixes: tuple[str, ...]) -> np.ndarray:
    chars, offsets = code_points(texts)
    in_category = np.bincount(chars) > 0
    for code_point in np.flatnonzero(in_category):
        in_category[code_point] = unicodedata.category(chr(code_point)).startswith(
            prefixes
        )
    return segment_sums(in_category[chars], offsets)


def _non_blank_lines(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = lines_per_text.flatten()
    has_word = pc.match_substring_regex(lines, _NOT_SPACE)
    return pc.list_parent_indices(lines_per_text).filter(
        has_word
    ).to_numpy(), lines.filter(has_word)


def _count_matching_lines(texts: pa.Array, pattern: str) -> np.ndarray:
    rows, lines = _non_blank_lines(texts)
    return np.bincount(
        rows[np.asarray(pc.match_substring_regex(lines, pattern), bool)],
        minlength=len(texts),
    )

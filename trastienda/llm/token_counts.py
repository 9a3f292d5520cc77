"""Exact BPE token counts, updated incrementally after edits without re-encoding whole documents.

Tokens never cross pre-token boundaries, so a text's token count is the sum over any split into segments of whole
pre-tokens. Each document has a segment tree that stores the character and token totals under every node. An edit
locates the affected leaves, including one character of context on each side, re-encodes only those, and updates
their ancestors' sums. The tree is an ordinary column, so it can be stored with the text and updated in a later job.
"""

from __future__ import annotations

import base64
import re
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from pathlib import Path

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trastienda.llm.arrays import to_struct_array, record_chunks, text_chunks
from trastienda.llm.corpus import tokenizer_file, text_or_empty, with_struct_fields

DEFAULT_RANKS = "byte_bpe_50k.tiktoken"
EDITS_TYPE = "array<struct<position: int, n_deleted: int, inserted: string>>"

# The pre-tokenization pattern for GPT-2's BPE vocabularies.
PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Positions that are pre-token boundaries regardless of context: before whitespace that follows a word, and
# before punctuation that follows a letter or digit.
_SAFE_BOUNDARY_PATTERN = re.compile(
    r"(?<=\S)[ \t\r\n]|(?<=[0-9A-Za-zぁ-ゖ一-龥])[,.;:/、。，]"
)
_LEAF_CHARS = 256
# tiktoken's regex engine overflows its stack on a million consecutive spaces, so pre-tokenize texts above this length.
_SAFE_CHARS = 100_000
_TREE_FIELDS = "token_tree struct<chars: array<int>, tokens: array<int>, checksum: bigint>, n_tokens bigint"

TokenCounter = Callable[[str], int]
_ChecksumFn = Callable[[str | None], int]


def count_tokens(docs: DataFrame, ranks_file: str | Path | None = None) -> DataFrame:
    """Add ``n_tokens`` and the ``token_tree`` that :func:`apply_edits` updates incrementally.

    ``ranks_file`` is a vocabulary in tiktoken's format. Rows are counted independently, null and empty texts have
    zero tokens, and special token strings are encoded as ordinary text.
    """
    ranks = _read_ranks(ranks_file)

    def build_trees(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count = make_token_counter(ranks)
        checksum = _make_checksum_fn(ranks)
        for chunk in text_chunks(batches):
            texts = chunk.to_pylist()
            yield to_struct_array(
                **_tree_columns(
                    [TokenTree.over(text, count) for text in texts],
                    map(checksum, texts),
                )
            )

    return with_struct_fields(
        docs, F.arrow_udf(build_trees, _TREE_FIELDS)(text_or_empty())
    )


def apply_edits(
    docs: DataFrame, edits: Column | str = "edits", ranks_file: str | Path | None = None
) -> DataFrame:
    """Edit the output of :func:`count_tokens`: update ``text``, ``token_tree`` and ``n_tokens``, add ``n_recounted``.

    ``edits`` has type ``EDITS_TYPE``. Edits are applied in order, each to the previous result. Positions are
    zero-based code point offsets, clamped to the text bounds. Null edits and lists are no-ops, null numbers default
    to 0, and null text is edited as an empty string. ``n_recounted`` is the number of re-encoded characters. A tree
    is rebuilt first if it is null or its checksum does not match the text and vocabulary.
    """
    ranks = _read_ranks(ranks_file)

    def edit_batches(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        count = make_token_counter(ranks)
        checksum = _make_checksum_fn(ranks)
        for batch in record_chunks(
            pa.record_batch(list(columns), ["text", "tree", "edits"])
            for columns in batches
        ):
            texts, trees, n_recounted = zip(
                *(
                    _apply_document_edits(count, checksum, **row)
                    for row in batch.to_pylist()
                )
            )
            columns = _tree_columns(trees, map(checksum, texts))
            yield to_struct_array(
                text=pa.array(texts, pa.string()),
                **columns,
                n_recounted=pa.array(n_recounted),
            )

    edit_udf = F.arrow_udf(
        edit_batches, f"text string, {_TREE_FIELDS}, n_recounted bigint"
    )
    return with_struct_fields(
        docs, edit_udf(F.col("text").cast("string"), "token_tree", edits)
    )


def make_token_counter(ranks: bytes) -> TokenCounter:
    """Build a token counting function from the contents of a tiktoken ranks file."""
    vocabulary = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, ranks.splitlines())
    }

    @cache
    def get_encoder(pattern: str) -> Callable[[str], list[int]]:
        return tiktoken.Encoding(
            "own", pat_str=pattern, mergeable_ranks=vocabulary, special_tokens={}
        ).encode_ordinary

    def count(text: str) -> int:
        if len(text) <= _SAFE_CHARS:
            return len(get_encoder(PRE_TOKEN_PATTERN)(text))
        return sum(
            len(get_encoder("(?s).+")(pre_token))
            for pre_token in regex.findall(PRE_TOKEN_PATTERN, text)
        )

    return count


class TokenTree:
    """Segment tree of character and token counts.

    Nodes are in heap order: node 1 is the root, node ``n`` has children ``2n`` and ``2n + 1``. Leaves may be empty.
    """

    def __init__(self, chars: list[int], tokens: list[int]) -> None:
        self.chars, self.tokens = chars, tokens

    @classmethod
    def over(cls, text: str, count: TokenCounter) -> TokenTree:
        return cls(*map(_build_sum_tree, _build_leaves(text, count)))

    def edit(
        self, text: str, start: int, end: int, inserted: str, count: TokenCounter
    ) -> int:
        """Update counts for replacing ``text[start:end]`` with ``inserted``; return the re-encoded character count."""
        first_leaf, region_start = self._leaf_at(start - 1)
        last_leaf, last_leaf_start = self._leaf_at(end)
        region = (
            text[region_start:start]
            + inserted
            + text[end : last_leaf_start + self.chars[last_leaf]]
        )
        for sums, leaves in zip(
            (self.chars, self.tokens), _build_leaves(region, count)
        ):
            n_unused = last_leaf + 1 - first_leaf - len(leaves)
            if n_unused < 0:
                # The edited region needs more leaves, so rebuild the tree, reusing the unaffected leaves' counts.
                sums[:] = _build_sum_tree(
                    [
                        n
                        for n in sums[len(sums) // 2 : first_leaf]
                        + leaves
                        + sums[last_leaf + 1 :]
                        if n
                    ]
                )
            else:
                sums[first_leaf : last_leaf + 1] = leaves + [0] * n_unused
                _update_ancestor_sums(sums, first_leaf, last_leaf)
        return len(region)

    def _leaf_at(self, position: int) -> tuple[int, int]:
        """Return the index and start offset of the leaf containing the character nearest to ``position``."""
        position = max(min(position, self.chars[1] - 1), 0)
        node, start = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if position >= start + self.chars[node]:
                node, start = node + 1, start + self.chars[node]
        return node, start


def _build_leaves(text: str, count: TokenCounter) -> tuple[list[int], list[int]]:
    """Split ``text`` into segments at pre-token boundaries and return their character and token counts."""
    segments, start = [], 0
    while len(text) - start >= 2 * _LEAF_CHARS and (
        boundary := _SAFE_BOUNDARY_PATTERN.search(text, start + _LEAF_CHARS)
    ):
        segments.append(text[start : boundary.start()])
        start = boundary.start()
    segments.append(text[start:])
    return list(map(len, segments)), list(map(count, segments))


def _build_sum_tree(leaves: list[int]) -> list[int]:
    capacity = 1 << max(len(leaves) - 1, 0).bit_length()
    sums = [0] * capacity + leaves + [0] * (capacity - len(leaves))
    _update_ancestor_sums(sums, capacity, capacity + len(leaves) - 1)
    return sums


def _update_ancestor_sums(sums: list[int], first: int, last: int) -> None:
    """Recompute the sums for all ancestors of leaves ``first`` through ``last``."""
    while first > 1:
        first, last = first // 2, last // 2
        for node in range(first, last + 1):
            sums[node] = sums[2 * node] + sums[2 * node + 1]


def _make_checksum_fn(ranks: bytes) -> _ChecksumFn:
    """Return a function that computes the CRC-32 of the vocabulary followed by a text, used to detect stale trees."""
    ranks_crc = zlib.crc32(ranks)
    return lambda text: zlib.crc32((text or "").encode(), ranks_crc)


def _apply_document_edits(
    count: TokenCounter,
    checksum: _ChecksumFn,
    text: str | None,
    tree: dict | None,
    edits: list[dict | None] | None,
) -> tuple[str | None, TokenTree, int]:
    current_text = text or ""
    if (
        tree
        and tree["checksum"] == checksum(current_text)
        and tree["chars"][1] == len(current_text)
    ):
        token_tree = TokenTree(tree["chars"], tree["tokens"])
        n_recounted = 0
    else:
        token_tree = TokenTree.over(current_text, count)
        n_recounted = len(current_text)
    for edit in filter(None, edits or ()):
        start = min(max(edit["position"] or 0, 0), len(current_text))
        end = min(start + max(edit["n_deleted"] or 0, 0), len(current_text))
        inserted = edit["inserted"] or ""
        n_recounted += token_tree.edit(current_text, start, end, inserted, count)
        text = current_text = current_text[:start] + inserted + current_text[end:]
    return text, token_tree, n_recounted


def _tree_columns(
    trees: Sequence[TokenTree], checksums: Iterable[int]
) -> dict[str, pa.Array]:
    sums_type = pa.list_(pa.int32())
    chars = pa.array([tree.chars for tree in trees], sums_type)
    tokens = pa.array([tree.tokens for tree in trees], sums_type)
    tree_structs = to_struct_array(
        chars=chars, tokens=tokens, checksum=pa.array(checksums, pa.int64())
    )
    return {
        "token_tree": tree_structs,
        "n_tokens": pa.array([tree.tokens[1] for tree in trees]),
    }


def _read_ranks(ranks_file: str | Path | None) -> bytes:
    return Path(ranks_file or tokenizer_file(DEFAULT_RANKS)).read_bytes()

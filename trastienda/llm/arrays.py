"""Vectorized tokenization and hashing of text batches within a task, without allocating a Python object per word."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 19
CHUNK_ROWS = 1 << 10

# The increment and the two multipliers of the SplitMix64 generator.
_STEP, _FIRST, _SECOND = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def chunk_slices(
    sizes: np.ndarray, max_size: int = CHUNK_BYTES, max_rows: int = CHUNK_ROWS
) -> Iterator[slice]:
    """Yield consecutive row slices limited by ``max_size`` and ``max_rows``. An oversized row gets its own chunk."""
    offsets = lengths_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop_by_size = (
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1
        )
        stop = min(max(stop_by_size, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def text_chunks(
    batches: Iterable[pa.Array],
    max_bytes: int = CHUNK_BYTES,
    max_rows: int = CHUNK_ROWS,
) -> Iterator[pa.Array]:
    """Split text batches into smaller chunks so that memory usage does not depend on Spark's batch size."""
    for texts in batches:
        for row_slice in chunk_slices(byte_lengths(texts), max_bytes, max_rows):
            yield texts[row_slice]


def record_chunks(
    batches: Iterable[pa.RecordBatch],
    max_bytes: int = CHUNK_BYTES,
    max_rows: int = CHUNK_ROWS,
) -> Iterator[pa.RecordBatch]:
    """Like :func:`text_chunks`, but for record batches with a ``text`` column."""
    for batch in batches:
        for row_slice in chunk_slices(byte_lengths(batch["text"]), max_bytes, max_rows):
            yield batch[row_slice]


def byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of an integer or boolean array. Segments may be empty, and unsigned sums wrap on overflow."""
    prefix_sums = np.zeros(
        len(values) + 1, np.uint64 if values.dtype == np.uint64 else np.int64
    )
    np.cumsum(values, out=prefix_sums[1:])
    return np.diff(prefix_sums[offsets])


def span_coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking positions covered by at least one half-open span."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:size]
        > 0
    )


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Deduplicate like ``np.unique``, but always by sorting, which is several times faster for hashes."""
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_first[1:])
    return values[is_first]


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and the offset of each text. Nulls are treated as empty strings."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points and the offset of each text."""
    data, _ = utf8_bytes(texts)
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    return points, lengths_to_offsets(pc.utf8_length(texts).fill_null(0).to_numpy())


def strings_from_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    """Build a string array from consecutive offsets into ``data``, without copying ``data``."""
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every input bit affects every output bit."""
    values = values ^ (values >> np.uint64(30))
    values *= _FIRST
    values ^= values >> np.uint64(27)
    values *= _SECOND
    values ^= values >> np.uint64(31)
    return values


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, reading it in 8-byte blocks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    blocks = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    hashes = (
        mix(blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * _STEP
    )

    long_spans = np.flatnonzero(lengths > 8)
    n_tail = (lengths[long_spans] - 1) // 8
    block_idx = ranges(np.ones_like(n_tail), n_tail)
    block_starts = np.repeat(starts[long_spans], n_tail) + 8 * block_idx
    tail = (
        blocks[block_starts]
        & _LOW_BYTE_MASKS[
            np.minimum(np.repeat(ends[long_spans], n_tail) - block_starts, 8)
        ]
    )
    hashes[long_spans] += segment_sums(
        mix(mix(tail) + block_idx.astype(np.uint64) * _STEP), lengths_to_offsets(n_tail)
    )
    return mix(hashes)


def doubling_shifts(width: int) -> Iterator[int]:
    """Yield shifts that grow a window to ``width`` by repeatedly combining each value with the one a shift ahead."""
    current_width = 1
    while current_width < width:
        shift = min(current_width, width - current_width)
        yield shift
        current_width += shift


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` values."""
    for shift in doubling_shifts(width):
        hashes = mix(hashes[:-shift] * _STEP + hashes[shift:])
    return hashes


def factorize(values: np.ndarray | pa.Array) -> np.ndarray:
    """Dictionary-encode values as zero-based ids, in order of first appearance."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def rolling_numbers(numbers: np.ndarray, width: int) -> np.ndarray:
    """Assign an id to each sliding window of ``width`` numbers. Unlike hashes, ids match only for equal windows."""
    for shift in doubling_shifts(width):
        numbers = factorize(
            mix((numbers[:-shift] << 32 | numbers[shift:]).view(np.uint64))
        )
    return numbers


def is_not_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace (space, or tab through carriage return)."""
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


class WordSpans:
    """Spans of the words (maximal runs of word bytes) in a batch of texts, indexed across the whole batch.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` has the words from ``offsets[t]`` to ``offsets[t + 1]``.
    """

    def __init__(
        self,
        texts: pa.Array,
        is_word_byte: Callable[[np.ndarray], np.ndarray] = is_not_space,
    ) -> None:
        self.data, text_offsets = utf8_bytes(texts)
        in_word = np.zeros(len(self.data) + 2, bool)
        in_word[1:-1] = is_word_byte(self.data)
        is_boundary = in_word[1:] != in_word[:-1]
        is_boundary[text_offsets] = True
        self.starts = np.flatnonzero(is_boundary & in_word[1:])
        self.ends = np.flatnonzero(is_boundary & in_word[:-1])
        self.offsets = np.searchsorted(self.starts, text_offsets)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def rows(self) -> np.ndarray:
        """Return the row index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of each window of ``width`` words that fits within a single text."""
        return ranges(self.offsets[:-1], np.maximum(self.counts - width + 1, 0))

    def numbers(self) -> np.ndarray:
        """Return a zero-based id for each word. Two words share an id if and only if they are equal."""
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]).ravel(), len(self.data)
        )
        return factorize(
            strings_from_offsets(self.data, boundaries).take(2 * np.arange(len(self)))
        )

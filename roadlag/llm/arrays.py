"""Arrow and NumPy helpers for processing text within a partition."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19

# Increment and multipliers of the SplitMix64 generator (all odd).
_GAMMA, _MIX_1, _MIX_2 = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most `max_bytes` bytes in `column`, not counting each slice's last row."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        starts = np.flatnonzero(run_start_mask((np.cumsum(sizes) - sizes) // max_bytes))
        for start, stop in pairwise([*starts, len(batch)]):
            yield batch.slice(start, stop - start)


def unpack_strings(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their boundary offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow string array from UTF-8 bytes and `offsets`."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def build_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to offsets: 0 followed by the cumulative sum."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of `counts[i]` consecutive integers starting at each `starts[i]`."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words with per-text offsets."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    is_word = pc.binary_length(word_lists.values).to_numpy() > 0
    return (
        word_lists.values.filter(is_word),
        counts_to_offsets(is_word)[word_lists.offsets.to_numpy()],
    )


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view of the eight bytes at each position as a big-endian uint64, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), ">u8", padded, strides=(1,))


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which each output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * _MIX_1
    values = (values ^ (values >> 27)) * _MIX_2
    return values ^ (values >> 31)


def hash_words(words: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each string. Strings must be non-empty."""
    data, offsets = unpack_strings(words)
    chunk_counts = (np.diff(offsets) + 7) >> 3
    chunk_starts = np.repeat(offsets[:-1], chunk_counts) + 8 * concat_ranges(
        0, chunk_counts
    )
    remaining_bytes = (np.repeat(offsets[1:], chunk_counts) - chunk_starts).view(
        np.uint64
    )
    chunks = sliding_uint64_view(data)[chunk_starts] >> (
        64 - 8 * np.minimum(remaining_bytes, 8)
    )
    return np.add.reduceat(
        mix_hash64(mix_hash64(chunks) + remaining_bytes * _GAMMA),
        counts_to_offsets(chunk_counts)[:-1],
    )


def doubling_steps(width: int) -> Iterator[int]:
    """Yield the shifts that grow a window from one element to `width` by repeatedly merging it with a shifted window."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        yield step
        current_width += step


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` consecutive hashes."""
    for step in doubling_steps(width):
        left_hashes = hashes[:-step]
        hashes = (left_hashes ^ (left_hashes >> 29)) * _GAMMA + hashes[step:]
    return mix_hash64(hashes)

"""Per-partition steps for finding repeated byte windows: assign windows to buckets and radix-sort each bucket."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from roadlag.llm.arrays import (
    doubling_steps,
    sliding_uint64_view,
    hash_windows,
    build_list_array,
    run_start_mask,
    concat_ranges,
    slice_batches,
    unpack_strings,
)
from roadlag.llm.tables import KEY_COLUMNS

CHUNK_KEY = [*KEY_COLUMNS, "offset"]
MAX_RUN_WINDOWS = 1024

_CHUNK_KEY_SCHEMA = "doc_key bigint, text_key bigint, offset int"
_SPANS_TYPE = "array<struct<first: int, count: int>>"
RUNS_SCHEMA = (
    f"{_CHUNK_KEY_SCHEMA}, first int, count int, anchor bigint, is_periodic boolean"
)
SORTED_RUNS_SCHEMA = f"{_CHUNK_KEY_SCHEMA}, repeated {_SPANS_TYPE}, unsettled {_SPANS_TYPE}, bytes binary"

_POSITION_BITS = 24


def anchor_runs(
    batches: Iterator[pa.RecordBatch], length: int, anchor_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split each chunk's windows into runs that share an anchor, yielding `RUNS_SCHEMA` batches.

    A window's anchor is its minimizer: the smallest hash among its substrings of `anchor_bytes`. Equal windows
    share an anchor, as do most adjacent ones. A run can contain duplicate windows only if `is_periodic` is set.
    """
    for chunks in slice_batches(batches, "bytes", 1 << 16):
        data, offsets = unpack_strings(chunks["bytes"])
        hashes = hash_windows(data.astype(np.uint64), anchor_bytes)
        minimizers = (hashes >> _POSITION_BITS << _POSITION_BITS) | np.arange(
            len(hashes), dtype=np.uint64
        )
        for step in doubling_steps(length - anchor_bytes + 1):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])

        anchor_pos = (minimizers & ((1 << _POSITION_BITS) - 1)).view(np.int64)
        changes = np.flatnonzero(run_start_mask(anchor_pos))
        stops = offsets[1:] - length + 1
        bounds = np.union1d(
            changes[run_start_mask(hashes[anchor_pos[changes]])],
            np.concatenate([offsets[:-1], stops]),
        )
        n_splits = -(-np.diff(bounds) // MAX_RUN_WINDOWS)
        starts = np.repeat(bounds[:-1], n_splits) + MAX_RUN_WINDOWS * concat_ranges(
            0, n_splits
        )
        counts, chunk_indices = (
            np.diff(starts, append=bounds[-1]),
            np.searchsorted(offsets, starts, "right") - 1,
        )
        in_bounds = starts < stops[chunk_indices]
        starts, counts, chunk_indices = (
            starts[in_bounds],
            counts[in_bounds],
            chunk_indices[in_bounds],
        )
        columns = {
            **{name: chunks[name].to_numpy()[chunk_indices] for name in CHUNK_KEY},
            "first": (starts - offsets[chunk_indices]).astype(np.int32),
            "count": counts.astype(np.int32),
            "anchor": hashes[anchor_pos[starts]].view(np.int64),
            "is_periodic": anchor_pos[starts] != anchor_pos[starts + counts - 1],
        }
        yield pa.record_batch(columns)


def sort_buckets(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Find the repeated windows in each run's bytes, yielding `SORTED_RUNS_SCHEMA` batches.

    Input must be sorted by bucket. A salted bucket holds only some of its anchor's runs, so one copy of each
    of its windows is marked `unsettled` for the next round.
    """
    for runs in _rebatch_by_bucket(batches):
        encoded = runs["bytes"].dictionary_encode()
        data, offsets = unpack_strings(encoded.dictionary)
        _, first_indices, n_copies = np.unique(
            encoded.indices.to_numpy(), return_index=True, return_counts=True
        )
        counts = np.diff(offsets) - length + 1
        starts = concat_ranges(offsets[:-1], counts)
        duplicate_starts, is_group_start = find_duplicate_windows(data, starts, length)

        is_repeated, is_representative = np.zeros((2, len(data)), bool)
        is_repeated[starts] = np.repeat(n_copies > 1, counts)
        is_repeated[duplicate_starts] = is_representative[starts] = True
        is_representative[duplicate_starts[~is_group_start]] = False
        is_pending = np.zeros(len(runs), bool)
        is_pending[first_indices] = np.asarray(runs["is_share"])[first_indices]
        columns = {
            **{name: runs[name] for name in CHUNK_KEY},
            "repeated": _mask_to_spans(is_repeated, offsets).take(encoded.indices),
            "unsettled": _mask_to_spans(is_representative, offsets).take(
                pc.if_else(is_pending, encoded.indices, None)
            ),
            "bytes": pc.if_else(is_pending, runs["bytes"], None),
        }
        yield pa.record_batch(columns)


def find_duplicate_windows(
    data: np.ndarray, starts: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at `starts` by their first `length` bytes and keep only the duplicates.

    This is a most-significant-digit (MSD) radix sort with eight-byte digits. Each pass reorders only the groups
    that its digit splits, and drops singleton groups. Returns the remaining starts in sorted order, and a
    mask marking the first entry of each group of equal windows.
    """
    digits = sliding_uint64_view(data).astype(np.uint64)
    starts, is_group_start = starts.copy(), np.arange(len(starts)) == 0
    for depth in range(0, length, 8):
        digit = digits[depth:].take(starts) >> 8 * max(depth + 8 - length, 0)
        splits = run_start_mask(digit) & ~is_group_start
        if depth and not splits.any():
            continue
        group_ids = np.cumsum(is_group_start, dtype=np.int32)
        is_split = np.zeros(len(starts) + 1, bool)
        is_split[group_ids[splits]] = True
        indices = np.flatnonzero(is_split[group_ids])
        order = indices[
            (
                np.lexsort((digit[indices], group_ids[indices]))
                if depth
                else np.argsort(digit[indices])
            )
        ]
        starts[indices], digit[indices] = starts[order], digit[order]
        is_group_start |= run_start_mask(digit)
        is_tied = ~(is_group_start & np.roll(is_group_start, -1))
        starts = starts[is_tied]
        is_group_start = is_group_start[is_tied]
    return starts, is_group_start


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup rows into small batches without splitting a bucket across batches."""
    buffered = []
    for batch in slice_batches(batches, "bytes"):
        last_bucket_start = np.flatnonzero(run_start_mask(batch["bucket"].to_numpy()))[
            -1
        ]
        if last_bucket_start or (
            buffered and buffered[-1]["bucket"][-1] != batch["bucket"][0]
        ):
            yield pa.concat_batches([*buffered, batch.slice(0, last_bucket_start)])
            buffered = []
        buffered.append(batch.slice(last_bucket_start))
    if buffered:
        yield pa.concat_batches(buffered)


def _mask_to_spans(mask: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return the (first, count) spans of true values in `mask` for each string delimited by `offsets`."""
    is_run_start = run_start_mask(mask)
    is_run_start[offsets[:-1]] = True
    starts = np.flatnonzero(is_run_start)
    counts = np.diff(starts, append=len(mask))
    starts, counts = starts[mask[starts]], counts[mask[starts]]
    relative_starts = starts - offsets[np.searchsorted(offsets, starts, "right") - 1]
    spans = pa.StructArray.from_arrays(
        [relative_starts.astype(np.int32), counts.astype(np.int32)], ["first", "count"]
    )
    return build_list_array(spans, np.searchsorted(starts, offsets))

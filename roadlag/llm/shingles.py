"""Word shingle sets for comparing documents, represented as sorted 63-bit hashes."""

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from roadlag.llm.arrays import (
    counts_to_offsets,
    hash_windows,
    hash_words,
    build_list_array,
    run_start_mask,
    concat_ranges,
    slice_batches,
    split_words,
)


def compute_shingle_sets(
    texts: DataFrame, shingle_size: int, sample_fraction: float = 1.0
) -> DataFrame:
    """Replace `text` with the `size` and `digest` of its full shingle set, and a sample of its `shingles`.

    The sample keeps hashes in the lowest `sample_fraction` of the hash space. Text is split on ASCII
    whitespace, and only A to Z are lowercased. A text with fewer than `shingle_size` words yields one
    shingle, and a text with no words yields none.
    """
    max_hash = min(int(sample_fraction * 2**63), 2**63 - 1)

    def shingle_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            hashes, offsets = _distinct_shingles(batch["text"], shingle_size)
            digests = [
                hashlib.sha256(hashes[start:stop]).digest()[:16]
                for start, stop in pairwise(offsets.tolist())
            ]
            sampled = np.flatnonzero(hashes <= max_hash)
            yield (
                batch.drop_columns("text")
                .append_column("size", pa.array(np.diff(offsets)))
                .append_column("digest", pa.array(digests, pa.binary()))
                .append_column(
                    "shingles",
                    build_list_array(
                        hashes[sampled], np.searchsorted(sampled, offsets)
                    ),
                )
            )

    passthrough_ddl = texts.drop("text").schema.toNullable().toDDL()
    return texts.mapInArrow(
        shingle_partition,
        f"{passthrough_ddl}, size bigint, digest binary, shingles array<bigint>",
    )


def _distinct_shingles(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    words, offsets = split_words(pc.ascii_lower(texts))
    n_words = np.diff(offsets)
    # Zero-pad each text so that a short text still yields one full shingle.
    padded_offsets = counts_to_offsets(n_words + shingle_size - 1)
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[concat_ranges(padded_offsets[:-1], n_words)] = hash_words(words)
    counts = np.maximum(n_words - shingle_size + 1, n_words > 0)
    hashes = (
        hash_windows(padded, shingle_size)[concat_ranges(padded_offsets[:-1], counts)]
        >> 1
    ).view(np.int64)

    offsets = counts_to_offsets(counts)
    for start, stop in pairwise(offsets.tolist()):
        hashes[start:stop].sort()
    is_first_occurrence = run_start_mask(hashes)
    is_first_occurrence[offsets[:-1][counts > 0]] = True
    return hashes[is_first_occurrence], counts_to_offsets(is_first_occurrence)[offsets]

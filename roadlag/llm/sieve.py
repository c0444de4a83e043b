"""A size-bounded blocked Bloom filter that drops most non-matching rows before the shuffle of an exact join."""

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

# Bounds on log2 of the number of 64-bit blocks (1 MB to 32 MB). Overfilling adds false positives, never false negatives.
BLOOM_FILTER_BITS = (17, 22)

_HASH_SHIFTS = (8, 14, 20)


def build_bloom_filter(df: DataFrame, hash_expr: str, n_rows: int) -> Broadcast:
    """Build and broadcast a Bloom filter of the 64-bit hashes that the SQL expression `hash_expr` yields for `df`."""
    min_bits, max_bits = BLOOM_FILTER_BITS
    blocks = np.zeros(
        1 << min(max(n_rows.bit_length() + 1, min_bits), max_bits), np.int64
    )
    mask_expr = " | ".join(
        f"shiftleft(1L, int(({hash_expr} >> {shift}) & 63))" for shift in _HASH_SHIFTS
    )
    block_masks = (
        df.groupBy(expr(f"({hash_expr} >> 32) & {len(blocks) - 1}"))
        .agg(expr(f"bit_or({mask_expr})"))
        .toArrow()
    )
    blocks[block_masks[0].to_numpy()] = block_masks[1].to_numpy()
    return df.sparkSession.sparkContext.broadcast(blocks.view(np.uint64))


def probe_bloom_filter(sieve: Broadcast, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the unsigned hashes that may be in the Bloom filter `sieve`."""
    blocks = sieve.value[((hashes >> 32) & (len(sieve.value) - 1)).view(np.int64)]
    indices = np.flatnonzero(blocks)
    for shift in _HASH_SHIFTS:
        indices = indices[
            (blocks[indices] >> ((hashes[indices] >> shift) & 63)) & 1 == 1
        ]
    return indices


def apply_bloom_filter(
    probe_df: DataFrame, build_df: DataFrame, hash_expr: str
) -> DataFrame:
    """Keep the rows of `probe_df` whose hash may occur in `build_df`, without shuffling `probe_df`."""
    bloom_filter = build_bloom_filter(build_df, hash_expr, build_df.count())

    @arrow_udf("boolean")
    def might_contain(hashes: pa.Array) -> pa.Array:
        mask = np.zeros(len(hashes), bool)
        mask[probe_bloom_filter(bloom_filter, hashes.to_numpy().view(np.uint64))] = True
        return pa.array(mask)

    return probe_df.filter(might_contain(expr(hash_expr)))

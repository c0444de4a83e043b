"""Exact substring deduplication: remove every long string that repeats in a corpus (cf. Lee et al., 2022).

This does not need a full suffix array. Suffixes only have to be sorted by their first `length` bytes, and
the remaining ties are exactly the repeated windows. The sort starts with a shuffle that buckets windows
by anchor (a minimizer hash). Adjacent windows usually share an anchor and are shuffled as one run of
bytes, and single-run buckets are pruned before any text is shuffled. Tasks then finish each bucket with
an MSD radix sort on the raw bytes, so hash collisions cannot cause false matches.

Skewed buckets are salted into sub-buckets. Each sub-bucket forwards one copy of each distinct window to
another round with longer anchors, which separate windows that only share a frequent phrase.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from roadlag.functions import exprs
from roadlag.llm.suffix_sort import (
    CHUNK_KEY,
    RUNS_SCHEMA,
    SORTED_RUNS_SCHEMA,
    anchor_runs,
    sort_buckets,
)
from roadlag.llm.tables import KEY_COLUMNS, build_key_exprs, settle

WINDOWS_PER_CHUNK = 1 << 16
BUCKET_BYTES = 1 << 17


def remove_repeated_substrings(
    docs: DataFrame, length: int = 200, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Return doc_id, n_bytes, the removed `spans` (start, stop) and the `kept` bytes for each (doc_id, text) row.

    A UTF-8 byte is removed if it lies in a substring of `length` bytes that also occurs at another position,
    in the same or another document. All occurrences are removed, and a span may split a multi-byte character.

    Null and empty texts have zero bytes. Long texts are searched in full, in overlapping chunks. Duplicate
    rows count as repeats, and rows with null or non-unique ids each get the result for their own text.
    Other columns are ignored, and empty input returns no rows.
    """
    if not 0 < length <= WINDOWS_PER_CHUNK:
        raise ValueError(f"length must be between 1 and {WINDOWS_PER_CHUNK}")
    texts = docs.selectExpr(
        "doc_id", *build_key_exprs(), "binary(coalesce(text, '')) AS bytes"
    )
    merged_spans = (
        _find_repeated_windows(texts, length, bucket_bytes)
        .groupBy(*KEY_COLUMNS)
        .agg(expr("collect_set(struct(start, stop)) AS found"))
        # Merge overlapping spans. Sorting starts and stops independently preserves the gaps, even for nested spans.
        .selectExpr(
            *KEY_COLUMNS,
            "sort_array(found.start) AS starts",
            "sort_array(found.stop) AS stops",
        )
        .selectExpr(
            *KEY_COLUMNS,
            "filter(starts, (low, i) -> i = 0 OR stops[i - 1] < low) AS start",
            "filter(stops, (high, i) -> i = size(stops) - 1 OR high < starts[i + 1]) AS stop",
        )
    )
    gaps_expr = "zip_with(array(0) || stop, start || array(n_bytes), (low, high) -> substr(whole, low + 1, high - low))"
    kept_expr = _bind_bytes_column(
        f"binary(concat_ws('', cast({gaps_expr} AS array<string>)))"
    )
    return (
        texts.join(settle(merged_spans, "spans"), KEY_COLUMNS, "left")
        .selectExpr("*", "length(bytes) AS n_bytes")
        .selectExpr(
            "doc_id",
            "bigint(n_bytes) AS n_bytes",
            "coalesce(arrays_zip(start, stop), array()) AS spans",
            f"IF(start IS NULL, bytes, {kept_expr}) AS kept",
        )
    )


def _find_repeated_windows(
    texts: DataFrame, length: int, bucket_bytes: int
) -> DataFrame:
    """Return the document key, start and stop of the byte spans covered by repeated windows. Spans may overlap."""
    chunk_spans_expr = (
        f"transform(sequence(0, length(bytes) - {length}, {WINDOWS_PER_CHUNK}),"
        f" first -> struct(first AS first, {WINDOWS_PER_CHUNK} AS count))"
    )
    chunks = _split_chunks(
        texts.filter(f"length(bytes) >= {length}").selectExpr("*", "0 AS offset"),
        chunk_spans_expr,
        length,
    )
    round_results = []
    for anchor_bytes in (max(length // 5, 1), max(length * 4 // 5, 1), length):
        # The last round needs no salting: each bucket holds one distinct window, and earlier rounds left few copies.
        runs = _run_sort_round(
            chunks,
            length,
            anchor_bytes,
            bucket_bytes if len(round_results) < 2 else None,
        )
        round_results.append(runs.selectExpr(*CHUNK_KEY, "inline(repeated)"))
        if runs.filter("bytes IS NOT NULL").isEmpty():
            break
        chunks = _split_chunks(runs, "unsettled", length)
    return reduce(DataFrame.unionByName, round_results).selectExpr(
        *KEY_COLUMNS,
        "offset + first AS start",
        f"offset + first + count + {length - 1} AS stop",
    )


def _run_sort_round(
    chunks: DataFrame, length: int, anchor_bytes: int, bucket_bytes: int | None
) -> DataFrame:
    """Bucket the chunks' windows by anchor, salt large buckets down to about `bucket_bytes`, and sort each one."""
    chunks = chunks.select(*CHUNK_KEY, "bytes")
    runs = settle(
        chunks.mapInArrow(
            partial(anchor_runs, length=length, anchor_bytes=anchor_bytes), RUNS_SCHEMA
        ),
        "runs",
    )
    n_salts_expr = (
        f"ceil(sum(count + {length - 1}) / {bucket_bytes})" if bucket_bytes else "1"
    )
    candidate_anchors = (
        runs.groupBy("anchor")
        .agg(
            *exprs(
                "sum(IF(is_periodic, 2, 1)) > 1 AS is_contested",
                f"int({n_salts_expr}) AS n_shares",
            )
        )
        .filter("is_contested")
    )
    candidate_runs = (
        runs.join(
            settle(candidate_anchors.select("anchor", "n_shares"), "anchors"), "anchor"
        )
        .groupBy(*CHUNK_KEY)
        .agg(expr("collect_set(struct(first, count, anchor, n_shares)) AS runs"))
    )
    bucketed_runs = _split_chunks(
        chunks.join(settle(candidate_runs, "contested"), CHUNK_KEY), "runs", length
    ).selectExpr(
        *CHUNK_KEY,
        "bytes",
        f"xxhash64(stretch.anchor, pmod(xxhash64({', '.join(CHUNK_KEY)}), stretch.n_shares)) AS bucket",
        "stretch.n_shares > 1 AS is_share",
    )
    partitioned_runs = bucketed_runs.repartition("bucket").sortWithinPartitions(
        "bucket"
    )
    return settle(
        partitioned_runs.mapInArrow(
            partial(sort_buckets, length=length), SORTED_RUNS_SCHEMA
        ),
        "sorted",
    )


def _split_chunks(chunks: DataFrame, spans_expr: str, length: int) -> DataFrame:
    """Explode each chunk into one sub-chunk per (first, count) span of its windows."""
    substr_expr = f"substr(whole, stretch.first + 1, stretch.count + {length - 1})"
    subchunks_expr = _bind_bytes_column(
        f"transform({spans_expr}, stretch -> struct(stretch AS stretch, {substr_expr} AS bytes))"
    )
    return chunks.selectExpr(*CHUNK_KEY, f"inline({subchunks_expr})").selectExpr(
        *KEY_COLUMNS, "offset + stretch.first AS offset", "stretch", "bytes"
    )


def _bind_bytes_column(expression: str) -> str:
    """Bind the `bytes` column to `whole` in a SQL expression, so Spark does not copy it on every reference."""
    return f"transform(array(bytes), whole -> {expression})[0]"

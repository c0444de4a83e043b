"""Tests for repeated substring removal, checked against a brute-force count of all sliding windows."""

import hashlib
import itertools
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roadlag.llm.queries import repeated_passages
from roadlag.llm.repeats import WINDOWS_PER_CHUNK, remove_repeated_substrings
from roadlag.llm.suffix_sort import find_duplicate_windows
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    perturb_text,
    generate_text,
    read_parquet_rows,
    table,
)


def reference_repeats(docs: list[tuple], length: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in docs]
    counts = Counter(
        text[pos : pos + length]
        for text in texts
        for pos in range(len(text) - length + 1)
    )
    rows = []
    for (doc_id, _), text in zip(docs, texts):
        spans = []
        for pos in range(len(text) - length + 1):
            if counts[text[pos : pos + length]] > 1:
                spans.append(
                    (
                        spans.pop()[0] if spans and spans[-1][1] >= pos else pos,
                        pos + length,
                    )
                )
        deduped = b"".join(
            text[start:end]
            for start, end in itertools.batched(
                [0, *itertools.chain(*spans), len(text)], 2
            )
        )
        rows.append((doc_id, len(text), spans, deduped))
    return rows


def assert_matches_reference(spark, docs: list[tuple], length: int, **options) -> None:
    actual = remove_repeated_substrings(table(spark, docs), length, **options).collect()
    rows = [
        (doc_id, size, [tuple(span) for span in spans], bytes(deduped))
        for doc_id, size, spans, deduped in actual
    ]
    assert_same_rows(rows, reference_repeats(docs, length))


@settings(deadline=None)
@given(st.text("ab\0", max_size=120), st.integers(1, 20))
def test_radix_sort_orders_and_groups_duplicate_windows(text, length):
    data = text.encode()
    starts = range(len(text) - length + 1)
    sorted_positions, group_starts = find_duplicate_windows(
        np.frombuffer(data, np.uint8), np.array(starts, int), length
    )
    counts = Counter(data[pos : pos + length] for pos in starts)
    expected = sorted(window for window in counts.elements() if counts[window] > 1)
    assert [data[pos : pos + length] for pos in sorted_positions] == expected
    assert [
        data[pos : pos + length] for pos in sorted_positions[group_starts]
    ] == sorted(set(expected))


@pytest.mark.parametrize(("length", "bucket_bytes"), [(200, 300), (11, 4)])
def test_skewed_buckets_match_reference(spark, length, bucket_bytes):
    rng = random.Random(length)
    line = generate_text(22, "line")
    passage = generate_text(60, "passage")
    texts = [
        f"{generate_text(30, seed)} {rng.choice([line, passage])} {generate_text(30, -seed)}"
        for seed in range(1, 120)
    ]
    texts += [perturb_text(generate_text(150, "copied"), 2, seed) for seed in range(20)]
    texts += ["".join(rng.choices("ab", k=rng.randint(0, 60))) for _ in range(40)]
    texts += ["ab" * 700, "a" * (length + 1), "c" * length]
    assert_matches_reference(
        spark, list(enumerate(texts)), length, bucket_bytes=bucket_bytes
    )


def test_handles_edge_case_rows_boundaries_and_long_texts(spark):
    shared, short = (
        generate_text(80, seed).encode("ascii", "ignore").decode() for seed in (1, 2)
    )
    long = generate_text(30_000, 3).encode("ascii", "ignore").decode()
    docs = [
        (1, None),
        (2, ""),
        (3, f"<{shared[:200]}>"),
        (4, f"[{shared[:200]}]"),
        (5, f"<{short[:199]}>"),
        (6, f"[{short[:199]}]"),
        (7, shared[:100]),
        (8, shared[100:200]),
        (9, long),
        (10, long[WINDOWS_PER_CHUNK - 150 : WINDOWS_PER_CHUNK + 250]),
        (11, "é" * 100_000),
        (12, generate_text(50, 4)),
        (12, generate_text(50, 4)),
        (12, generate_text(50, 5)),
        (None, generate_text(50, 6)),
        (None, f"{generate_text(50, 7)} {generate_text(50, 7)}"),
    ]
    assert_matches_reference(spark, docs, 200)


def test_handles_empty_input_and_rejects_invalid_length(spark):
    assert remove_repeated_substrings(table(spark, [])).count() == 0
    with pytest.raises(ValueError, match="length"):
        remove_repeated_substrings(table(spark, []), 0)


def test_repeated_passages_query_matches_reference(spark, tiny_data):
    expected = [
        (
            doc_id,
            size,
            size - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, size, spans, deduped in reference_repeats(
            read_parquet_rows(tiny_data, "documents", DOCUMENT_SCHEMA), 200
        )
    ]
    assert_same_rows(repeated_passages(spark, tiny_data), expected)

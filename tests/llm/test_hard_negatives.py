"""Tests for hard negative mining against a brute-force reference implementation."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from roadlag.llm.hard_negatives import SortedListIndex, mine_hard_negatives
from tests.compare import assert_same_rows, collect_sorted
from tests.llm.corpus import read_parquet_rows, table

EMBEDDING_SCHEMA = {
    "vec_id": pa.int64(),
    "embedding": pa.list_(pa.float64()),
    "label": pa.int32(),
}
FULL_SCORE_RANGE = np.array([[-(2**63), 2**63 - 1]])


def make_embeddings(spark, rows: list[tuple]):
    conflicting_columns = (
        "row vector is_anchor square shard block windows score rank anchor x".split()
    )
    return table(spark, rows, EMBEDDING_SCHEMA, clashing=False).selectExpr(
        "*", *(f"'extra' AS {name}" for name in conflicting_columns)
    )


def reference_hard_negatives(
    rows: list[tuple], is_anchor, count: int = 5
) -> list[tuple]:
    valid_rows = [
        (vec_id, [math.floor(256 * x) for x in vector], label)
        for vec_id, vector, label in rows
        if label is not None
        and vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    results = []
    for i, (anchor_id, anchor, anchor_label) in enumerate(valid_rows):
        if is_anchor(anchor_id):
            candidates = valid_rows[:i] + valid_rows[i + 1 :]
            scored = [
                (sum(map(int.__mul__, anchor, vector)), vec_id, label)
                for vec_id, vector, label in candidates
            ]
            scored.sort(key=lambda row: (-row[0], row[1] is None, row[1]))
            for positive_score, positive_id, _ in [
                row for row in scored if row[2] == anchor_label
            ][:count]:
                negatives = [
                    row
                    for row in scored
                    if row[2] != anchor_label
                    and 80 * positive_score <= 100 * row[0] <= 100 * positive_score
                ][:count]
                results += [
                    (anchor_id, positive_id, rank, row[1], positive_score, row[0])
                    for rank, row in enumerate(negatives, 1)
                ]
    return results


@pytest.mark.parametrize(
    ("width", "steps", "block_components"),
    [(2, 3, 1 << 22), (3, 50, 60), (24, 50, 1 << 22)],
)
def test_matches_reference_across_block_sizes_and_ties(
    spark, width, steps, block_components
):
    rng = random.Random(width)
    vectors = [
        [rng.randint(-steps, steps) / 100 for _ in range(width)] for _ in range(200)
    ]
    rows = [
        (i, vector, rng.choice([0, 0, 1, 2]))
        for i, vector in enumerate(vectors + vectors[:1] * 100)
    ]
    negatives_df = mine_hard_negatives(
        make_embeddings(spark, rows),
        "vec_id % 7 = 0",
        block_components=block_components,
    )
    assert_same_rows(
        negatives_df, reference_hard_negatives(rows, lambda vec_id: vec_id % 7 == 0)
    )


def test_score_window_bounds_are_inclusive(spark):
    rows = [
        (0, [1 / 256], 0),
        (1, [100 / 256], 0),
        *((score, [score / 256], 1) for score in (79, 80, 100, 101)),
    ]
    assert collect_sorted(
        mine_hard_negatives(make_embeddings(spark, rows), "vec_id = 0")
    ) == [
        (0, 1, 1, 100, 100, 100),
        (0, 1, 2, 80, 100, 80),
    ]


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, 0),
        (2, [1, 1], None),
        (3, [1, None], 0),
        (4, [math.nan, 1], 1),
        (5, [1, -math.inf], 1),
    ]
    rows += [
        (6, [], 0),
        (7, [0, 0], 1),
        (8, [1], 0),
        (8, [1], 0),
        (None, [1, 0], 1),
        (9, [1, 0], 1),
        (10, [-1, 2], 0),
    ]
    rows += [
        (11, [0.9, 0, *[0.001] * 5000], 2),
        (12, [4e6, -1], 0),
        (13, [3.9e6, 0], 1),
        (14, [4e6, 0], 0),
    ]
    assert_same_rows(
        mine_hard_negatives(make_embeddings(spark, rows)),
        reference_hard_negatives(rows, lambda vec_id: True),
    )


def test_handles_empty_input_no_anchors_and_score_overflow(spark):
    assert mine_hard_negatives(make_embeddings(spark, [])).collect() == []
    assert (
        mine_hard_negatives(make_embeddings(spark, [(1, [1], 0)]), "false").collect()
        == []
    )
    with pytest.raises(ValueError, match="64 bits"):
        mine_hard_negatives(make_embeddings(spark, [(1, [1e30], 0)]))


def test_search_terminates_early_at_threshold():
    vectors = np.random.default_rng(1).integers(-1000, 1000, (20_000, 3))
    anchor = np.array([5, -7, 0])
    index = SortedListIndex(vectors)
    ((rows, _),) = index.best(anchor, FULL_SCORE_RANGE, 5, np.ones(len(vectors), bool))
    assert rows.tolist() == np.argsort(-vectors @ anchor, kind="stable")[:5].tolist()
    assert index.n_scored < len(vectors) / 10


def test_search_continues_when_threshold_equals_kth_score():
    ((rows, _),) = SortedListIndex(np.ones((500, 1), int)).best(
        np.array([1]), FULL_SCORE_RANGE, 2, np.ones(500, bool)
    )
    assert rows.tolist() == [0, 1]


def test_matches_reference_on_sample_data(spark, tiny_data):
    negatives_df = mine_hard_negatives(
        spark.read.parquet(f"{tiny_data}/embeddings.parquet"), "vec_id % 20 = 0"
    )
    assert_same_rows(
        negatives_df,
        reference_hard_negatives(
            read_parquet_rows(tiny_data, "embeddings", EMBEDDING_SCHEMA),
            lambda vec_id: vec_id % 20 == 0,
        ),
    )

"""Mine hard negatives for contrastive training with the threshold algorithm (Fagin, Lotem and Naor, 2001).

Rows are hash-partitioned into shards and anchors into blocks, both of bounded size, and every block is searched against
every shard. Each shard has one sorted list of rows per dimension. An anchor scans a list in descending order where its
own component is positive and in ascending order where it is negative, computing the full score of each row it sees. The
components at the current depth give an upper bound on the score of all unseen rows, so the scan can stop once that
threshold is strictly below the k-th score in each of the anchor's score windows. The per-shard top-k results are then
merged, so the result is exact.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from roadlag.functions import real
from roadlag.llm.arrays import concat_ranges
from roadlag.llm.tables import settle
from roadlag.operators.skew import cogroup

# Approximate maximum number of vector components per task, applied separately to rows and anchors.
BLOCK_COMPONENTS = 1 << 22

_LEAST, _GREATEST = -(2**63), 2**63 - 1
_RESULT_COLUMNS = ["anchor", "window", "row", "vec_id", "score"]


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: str = "true",
    n_positives: int = 5,
    n_negatives: int = 5,
    percent_range: tuple[int, int] = (80, 100),
    scale: float = 256,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Mine (anchor, positive, hard negative) triplets from rows of (vec_id, embedding, label).

    Returns anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    Each component x is quantised to floor(`scale` * x), and a row's score is its integer inner product with the anchor.
    Rows are ranked by descending score, and ties go to the smaller vec_id. Anchors are the rows that satisfy the SQL
    condition `is_anchor`. An anchor's positives are its top `n_positives` other rows with the same label. Each positive
    gets the top `n_negatives` rows with a different label that score within `percent_range` (inclusive) of its score,
    ranked from 1. A positive with no such negatives, such as any that scores below 0, produces no output.

    Rows with a null label, a null vector, or a null or non-finite component are excluded. Shorter vectors, including
    empty ones, are zero-padded. Duplicate rows are kept as separate rows, and a null vec_id sorts last in a
    tie. Other columns are ignored, and an empty input returns no rows. Raises ValueError if `scale` makes
    the vector norms so large that a score could overflow 64 bits.
    """
    if min(n_positives, n_negatives) < 1:
        raise ValueError("n_positives and n_negatives must be at least 1")
    quantised = settle(_quantise_embeddings(embeddings, is_anchor, scale), "vectors")
    search = _Search.over(quantised, block_components)
    anchors = quantised.filter("is_anchor")

    full_range_expr = (
        f"array(struct({_LEAST}L AS low, {_GREATEST}L AS high)) AS windows"
    )
    positives = search.best(
        anchors.selectExpr("*", full_range_expr), n_positives, same_label=True
    )
    positives = settle(
        positives.selectExpr("anchor", "rank - 1L AS window", "vec_id", "score"),
        "positives",
    )

    def build_bound_expr(rounding: str, percent: int) -> str:
        return f"bigint(greatest(least({rounding}(score * {percent:d}BD / 100), {_GREATEST}L), {_LEAST}L))"

    bounds_expr = f"struct({build_bound_expr('ceil', percent_range[0])} AS low, {build_bound_expr('floor', percent_range[1])} AS high) AS bounds"
    windows = positives.groupBy(col("anchor").alias("row")).agg(
        expr(
            f"sort_array(collect_list(struct(window, {bounds_expr}))).bounds AS windows"
        )
    )
    positive_pairs = positives.selectExpr(
        "anchor", "window", "vec_id AS positive_id", "score AS positive_score"
    ).join(anchors.selectExpr("row AS anchor", "vec_id AS anchor_id"), "anchor")
    negatives = search.best(anchors.join(windows, "row"), n_negatives, same_label=False)
    return negatives.join(positive_pairs, ["anchor", "window"]).selectExpr(
        "anchor_id",
        "positive_id",
        "rank",
        "vec_id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


class SortedListIndex:
    """An index of integer vectors with one sorted list of row indices per dimension."""

    def __init__(self, vectors: np.ndarray):
        self._vectors = vectors
        self._ascending = np.argsort(vectors.T, axis=1)
        self.n_scored = 0

    def best(
        self,
        anchor: np.ndarray,
        windows: np.ndarray,
        count: int,
        is_eligible: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the top `count` eligible rows and their scores for each window (low, high). Ties go to earlier rows."""
        rows, scores = self._read_to_threshold(anchor, windows, count, is_eligible)
        order = np.lexsort((rows, -scores))
        rows, scores = rows[order], scores[order]
        for low, high in windows:
            top_indices = np.flatnonzero((low <= scores) & (scores <= high))[:count]
            yield rows[top_indices], scores[top_indices]

    def _read_to_threshold(
        self,
        anchor: np.ndarray,
        windows: np.ndarray,
        count: int,
        is_eligible: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Scan the sorted lists, doubling the depth until the stopping condition holds.

        Returns the eligible rows seen that fall within the windows' overall score range, and their scores.
        """
        # An all-zero anchor gives every row the same score, so scanning any single list is enough.
        descending_dims = np.flatnonzero(anchor > 0)
        ascending_dims = np.flatnonzero(anchor < 0) if anchor.any() else [0]
        descending = self._ascending[:, ::-1]
        dimensions = np.arange(len(anchor))
        lows, highs = windows[:, :1], windows[:, 1:]
        rows = np.empty(0, np.int64)
        scores = np.empty(0, np.int64)
        is_unseen, depth = is_eligible.copy(), 0
        while is_unseen.any():
            start = depth
            depth = min(max(2 * depth, count), len(self._vectors))
            is_scanned = np.zeros(len(is_unseen), bool)
            is_scanned[descending[descending_dims, start:depth]] = is_scanned[
                self._ascending[ascending_dims, start:depth]
            ] = True
            new_rows = np.flatnonzero(is_scanned & is_unseen)
            is_unseen[new_rows] = False

            new_scores = np.einsum(
                "ij,j->i", self._vectors.take(new_rows, axis=0), anchor
            )
            self.n_scored += len(new_rows)
            in_range = (lows.min() <= new_scores) & (new_scores <= highs.max())
            rows = np.append(rows, new_rows[in_range])
            scores = np.append(scores, new_scores[in_range])

            frontier = np.where(
                anchor > 0, descending[:, depth - 1], self._ascending[:, depth - 1]
            )
            threshold = sum(
                map(
                    int.__mul__,
                    self._vectors[frontier, dimensions].tolist(),
                    anchor.tolist(),
                )
            )
            n_above_threshold = (
                (scores > threshold) & (lows <= scores) & (scores <= highs)
            ).sum(axis=1, keepdims=True)
            if (
                (n_above_threshold >= count) | (lows > threshold) | (lows > highs)
            ).all():
                break
        return rows, scores


@dataclass(frozen=True)
class _Search:
    """A distributed top-k search, with rows partitioned into `n_shards` shards and anchors into `n_blocks` blocks."""

    rows: DataFrame
    n_shards: int
    n_blocks: int
    integer: type

    @classmethod
    def over(cls, df: DataFrame, block_components: int) -> "_Search":
        n_rows, n_anchors, n_dims, max_squared_norm = df.selectExpr(
            "count(*)",
            "count_if(is_anchor)",
            "greatest(max(size(vector)), 1)",
            "coalesce(max(square), 0)",
        ).first()
        # The maximum squared norm bounds every inner product and all of its partial sums.
        if max_squared_norm >= 2**62:
            raise ValueError(
                "the scores of these vectors may not fit 64 bits: choose a smaller scale"
            )
        rows_per_block = max(block_components // n_dims, 1)
        n_shards = max(
            math.ceil(n_rows / rows_per_block),
            df.sparkSession.sparkContext.defaultParallelism,
        )
        return cls(
            df,
            n_shards,
            max(math.ceil(n_anchors / rows_per_block), 1),
            np.int32 if max_squared_norm < 2**30 else np.int64,
        )

    def best(self, anchors: DataFrame, count: int, same_label: bool) -> DataFrame:
        """Return the top `count` rows per anchor and score window as (anchor, window, row, vec_id, score, rank)."""

        def partition_and_replicate(
            df: DataFrame,
            partition_col: str,
            n_partitions: int,
            replica_col: str,
            n_replicas: int,
        ) -> DataFrame:
            return df.selectExpr(
                "*",
                f"int(pmod(xxhash64(row), {n_partitions})) AS {partition_col}",
                f"explode(sequence(0, {n_replicas - 1})) AS {replica_col}",
            )

        shard_spec = ("shard", self.n_shards)
        block_spec = ("block", self.n_blocks)
        shards = partition_and_replicate(
            self.rows.select("row", "vec_id", "label", "vector"),
            *shard_spec,
            *block_spec,
        )
        blocks = partition_and_replicate(
            anchors.select("row", "label", "vector", "windows"),
            *block_spec,
            *shard_spec,
        )
        search_shard = partial(
            _search_shard, count=count, same_label=same_label, integer=self.integer
        )
        rank_window_spec = (
            "PARTITION BY anchor, window ORDER BY score DESC, vec_id NULLS LAST, row"
        )
        return (
            cogroup(shards, blocks, ["shard", "block"])
            .applyInArrow(
                lambda shard, anchor_block: search_shard(shard, anchor_block),
                ", ".join(f"{name} bigint" for name in _RESULT_COLUMNS),
            )
            .selectExpr("*", f"row_number() OVER ({rank_window_spec}) AS rank")
            .filter(f"rank <= {count:d}")
        )


def _quantise_embeddings(
    embeddings: DataFrame, is_anchor: str, scale: float
) -> DataFrame:
    """Drop invalid rows, quantise the embeddings to integers, and add a `row` ID and the squared norm (`square`)."""
    is_finite = "forall(embedding, x -> abs(x) < double('Infinity'))"
    return (
        embeddings.filter(f"label IS NOT NULL AND {is_finite}")
        .selectExpr(
            "bigint(vec_id) AS vec_id",
            "label",
            f"({is_anchor}) IS TRUE AS is_anchor",
            f"transform(embedding, x -> floor({real(scale)} * double(x))) AS vector",
        )
        .selectExpr(
            "*",
            "monotonically_increasing_id() AS row",
            "aggregate(vector, 0D, (total, x) -> total + double(x) * x) AS square",
        )
    )


def _search_shard(
    shard: pa.Table, anchors: pa.Table, count: int, same_label: bool, integer: type
) -> pa.Table:
    """Search one shard for one block of anchors."""
    shard = shard.sort_by([("vec_id", "ascending"), ("row", "ascending")])
    combined = pa.concat_tables(
        table.select(["label", "vector"]) for table in (shard, anchors)
    )
    vectors, anchor_vectors = np.split(
        _to_matrix(combined["vector"].combine_chunks(), integer), [len(shard)]
    )
    label_codes = np.asarray(
        combined["label"].combine_chunks().dictionary_encode().indices
    )
    labels, anchor_labels = np.split(label_codes, [len(shard)])
    row_ids = shard["row"].to_numpy()
    anchor_row_ids = anchors["row"].to_numpy()
    windows = anchors["windows"].to_pylist()

    # Positives use one index per label; negatives use a single index over the whole shard.
    groups = labels * same_label
    anchor_groups = anchor_labels * same_label
    results = []
    for group in np.intersect1d(groups, anchor_groups):
        member_indices = np.flatnonzero(groups == group)
        index = SortedListIndex(vectors[member_indices])
        member_row_ids = row_ids[member_indices]
        for i in np.flatnonzero(anchor_groups == group):
            is_eligible = (
                member_row_ids != anchor_row_ids[i]
                if same_label
                else labels != anchor_labels[i]
            )
            bounds = np.array(
                [(window["low"], window["high"]) for window in windows[i]], np.int64
            )
            for window, (rows, scores) in enumerate(
                index.best(anchor_vectors[i], bounds, count, is_eligible)
            ):
                results.append(
                    np.stack(
                        np.broadcast_arrays(
                            anchor_row_ids[i], window, member_indices[rows], scores
                        )
                    )
                )
    anchor, window, rows, scores = np.hstack([np.empty((4, 0), np.int64), *results])
    return pa.table(
        [anchor, window, row_ids[rows], shard["vec_id"].take(rows), scores],
        _RESULT_COLUMNS,
    )


def _to_matrix(vectors: pa.Array, integer: type) -> np.ndarray:
    sizes = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), sizes.max(initial=1)), integer)
    matrix[np.repeat(np.arange(len(vectors)), sizes), concat_ranges(0, sizes)] = (
        vectors.flatten().to_numpy()
    )
    return matrix

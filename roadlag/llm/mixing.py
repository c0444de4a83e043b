"""Mix sources to target weights, interleaved so that every prefix of the mix tracks those weights.

Each source's documents are shuffled, concatenated, repeated as needed to reach its target, and split into
fixed-size blocks. The mix has one slot per block. Slot i maps to the point i / golden ratio modulo 1, which
falls in one source's interval of the cumulative weights, and a source's n-th slot is assigned its n-th block.
The points are rounded to a lattice with one point per slot, so each source gets exactly its allocated blocks.
"""

import itertools
import math
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from roadlag.functions import exprs, real
from roadlag.llm.tables import (
    KEY_COLUMNS,
    WORD_PATTERN,
    build_key_exprs,
    to_keyed_rows,
    settle,
)
from roadlag.operators.skew import with_running_total

_CONTENT_COLUMNS = "text, source"

# Within a source, documents are sorted by the bucket of their random key, then by the key itself.
_BUCKET_EXPR = "pmod({}, ceil(sqrt(n_docs)))".format


@dataclass(frozen=True)
class MixPlan:
    """A mapping from word ranges of documents to positions in the mix.

    `documents` has each row's row_id, key, doc_id, source, size and n_bytes, plus per-source statistics:
    n_docs, source_size and target.
    `schedule` has one row per document chunk: its slot, offset within that slot's block, row_id,
    doc_id, epoch, first_word (zero-based) and n_words. Training reads it ordered by slot and offset.
    """

    documents: DataFrame
    schedule: DataFrame
    seed: int

    def usage(self) -> DataFrame:
        """Return `documents` with `taken` (words sampled, including repeats) and `first_slot` added."""
        usage_stats = self.schedule.groupBy("row_id").agg(
            *exprs("sum(n_words) AS taken", "min(slot) AS first_slot")
        )
        return self.documents.join(usage_stats, "row_id", "left").fillna({"taken": 0})

    def repeat_documents(self, docs: DataFrame) -> DataFrame:
        """Return each row of `docs`, untruncated and with all its columns, as many times as the plan samples it.

        The document at which a source reaches its target counts if at least half of it is sampled. Documents that sort
        before that cutoff get one more copy than the rest. Each row's sort key can be computed from the row itself, so
        the texts are joined only with one cutoff per source, and with the keys of duplicate rows if there are any.
        """
        sort_key = _shuffle_sort_key(_random_key(self.seed))
        count_exprs = exprs(
            "int(sum(round(taken / size))) AS copies", "count(*) AS n_rows"
        )
        copy_counts = settle(
            self.usage()
            .filter("size > 0")
            .groupBy(*KEY_COLUMNS, "source", "n_docs")
            .agg(*count_exprs),
            "copies",
        )
        cutoffs = (
            copy_counts.filter("n_rows = 1")
            .groupBy("source", "n_docs")
            .agg(
                *exprs(
                    f"max(struct(copies, {sort_key} AS turn)) AS cut",
                    "min(copies) AS fewest",
                )
            )
        )
        keyed_rows = to_keyed_rows(
            docs.filter(f"text RLIKE {WORD_PATTERN}"), _CONTENT_COLUMNS
        )
        rows_with_counts = keyed_rows.join(
            settle(cutoffs, "cuts"), expr("row.source <=> source")
        ).selectExpr(
            *KEY_COLUMNS,
            "row",
            f"IF({sort_key} <= cut.turn, cut.copies, fewest) AS copies",
        )
        if not (duplicate_keys := copy_counts.filter("n_rows > 1")).isEmpty():
            duplicate_keys = settle(
                duplicate_keys.select(*KEY_COLUMNS, "copies"), "repeated"
            )
            deduplicated_rows = keyed_rows.join(
                duplicate_keys, KEY_COLUMNS
            ).dropDuplicates(KEY_COLUMNS)
            rows_with_counts = rows_with_counts.join(
                duplicate_keys, KEY_COLUMNS, "left_anti"
            ).unionByName(deduplicated_rows)
        return rows_with_counts.selectExpr(
            "row", "explode(array_repeat(0, copies))"
        ).select("row.*")


class InterleavedMix(NamedTuple):
    """An interleaved mix: `rows` has doc_id, text, source and place; `sizes` has only place and n_bytes."""

    rows: DataFrame
    sizes: DataFrame


def interleave_sources(
    docs: DataFrame, block_words: int = 2048, seed: int = 0
) -> InterleavedMix:
    """Add `place`, the position in training order, to each row of an already sampled mix (doc_id, text, source).

    Rows are scheduled for one epoch with each source weighted by its size, so every prefix preserves the source
    proportions to within a few blocks and documents, and copies of a document are spread far apart. Rows without words
    come last, with a null place. Other columns are dropped, and empty input gives empty output.
    """
    plan = plan_mix(
        docs, "source_size", max_epochs=1, block_words=block_words, seed=seed
    )
    start_positions = plan.schedule.filter("first_word = 0").selectExpr(
        "row_id", f"slot * {block_words} + offset AS place"
    )
    positions = settle(
        plan.documents.join(start_positions, "row_id", "left").select(
            *KEY_COLUMNS, "place", "n_bytes"
        ),
        "places",
    )
    keyed_docs = docs.selectExpr(
        *build_key_exprs(content=_CONTENT_COLUMNS), "doc_id", "text", "source"
    )
    return InterleavedMix(
        keyed_docs.dropDuplicates(KEY_COLUMNS)
        .join(positions.drop("n_bytes"), KEY_COLUMNS)
        .drop(*KEY_COLUMNS),
        positions.drop(*KEY_COLUMNS),
    )


def plan_mix(
    docs: DataFrame,
    weight_expr: str,
    fraction: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 2048,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix whose size is `fraction` times the total word count of `docs` (doc_id, text, source).

    `weight_expr` is a SQL expression over source, source_size and source_rank (zero-based, in code point
    order). Null and negative weights are treated as 0. Each target is capped at `max_epochs` times its source's
    size, and any shortfall is redistributed to the other sources by weight.

    A null source is treated as a separate source and ranks last. Null and empty texts have size 0 and are never
    sampled, and long texts span as many blocks as needed. Duplicate rows and rows with null ids are treated as
    ordinary documents. The plan depends only on the rows and `seed`, not on row order or partitioning.
    Other columns are ignored, and empty input gives an empty plan.
    """
    doc_sizes = docs.selectExpr(
        "monotonically_increasing_id() AS row_id",
        *build_key_exprs(content=_CONTENT_COLUMNS),
        "doc_id",
        "source",
        f"bigint(regexp_count(coalesce(text, ''), {WORD_PATTERN})) AS size",
        "octet_length(coalesce(text, '')) AS n_bytes",
    )
    doc_sizes = settle(doc_sizes, "sizes")
    sources = settle(
        _with_block_allocation(
            _compute_source_targets(doc_sizes, weight_expr, fraction, max_epochs),
            block_words,
        ),
        "sources",
    )
    documents = doc_sizes.join(
        sources.withColumnRenamed("source", "listed"), expr("source <=> listed")
    )
    schedule = _pieces(documents, block_words, seed).join(
        _assign_slots(sources), ["source_rank", "block"]
    )
    return MixPlan(
        documents.select(
            "row_id",
            *KEY_COLUMNS,
            "doc_id",
            "source",
            "size",
            "n_bytes",
            "n_docs",
            "source_size",
            "target",
        ),
        schedule.select(
            "slot", "offset", "row_id", "doc_id", "epoch", "first_word", "n_words"
        ),
        seed,
    )


def golden_ratio_stride(n_slots: int) -> int:
    """Return a low-discrepancy stride near `n_slots` / golden ratio that visits every lattice point exactly once.

    The discrepancy is bounded by the sum of the continued fraction coefficients of stride / n_slots.
    """

    def discrepancy_bound(stride: int) -> int:
        total, dividend = 0, n_slots
        while stride:
            total, dividend, stride = (
                total + dividend // stride,
                stride,
                dividend % stride,
            )
        return total

    ideal_stride = round(n_slots * (math.sqrt(5) - 1) / 2)
    candidates = (
        ideal_stride + sign * distance
        for distance in itertools.count()
        for sign in (1, -1)
    )
    coprime_strides = (
        stride for stride in candidates if stride > 0 and math.gcd(stride, n_slots) == 1
    )
    return min(itertools.islice(coprime_strides, 32), key=discrepancy_bound)


def _compute_source_targets(
    doc_sizes: DataFrame, weight_expr: str, fraction: float, max_epochs: int
) -> DataFrame:
    """Return one row per source with its target word count, allocated by water-filling.

    Sources are exhausted in order of supply / weight. Each source's `level` is the words per unit of weight left
    for the remaining sources if all earlier ones are exhausted. The final level is the maximum of these.
    """
    exhaustion_order = "ORDER BY try_divide(supply, weight) NULLS LAST, source_rank"
    remaining_words = f"{real(fraction)} * sum(source_size) OVER () - (sum(supply) OVER ({exhaustion_order}) - supply)"
    remaining_weight = (
        f"sum(weight) OVER () - (sum(weight) OVER ({exhaustion_order}) - weight)"
    )
    return (
        doc_sizes.groupBy("source")
        .agg(*exprs("sum(size) AS source_size", "count(*) AS n_docs"))
        .selectExpr(
            "*", "row_number() OVER (ORDER BY source NULLS LAST) - 1 AS source_rank"
        )
        .selectExpr(
            "*",
            f"greatest(double({weight_expr}), 0) AS weight",
            f"{max_epochs} * source_size AS supply",
        )
        .selectExpr(
            "*",
            f"IF(weight > 0, try_divide({remaining_words}, {remaining_weight}), 0) AS level",
        )
        .selectExpr("*", "least(supply, weight * max(level) OVER ()) AS target")
    )


def _with_block_allocation(sources: DataFrame, block_words: int) -> DataFrame:
    """Add each source's word quota and its lattice interval: n_blocks points starting at first_point."""
    return (
        sources.selectExpr("*", "bigint(round(target)) AS quota")
        .selectExpr("*", f"(quota + {block_words - 1}) div {block_words} AS n_blocks")
        .selectExpr(
            "*", "sum(n_blocks) OVER (ORDER BY source_rank) - n_blocks AS first_point"
        )
    )


def _assign_slots(sources: DataFrame) -> DataFrame:
    """Assign each slot a source_rank and a block index within that source."""
    n_slots = sources.selectExpr("sum(n_blocks)").first()[0] or 1
    bucket_width = math.isqrt(n_slots)
    source_intervals = sources.filter("n_blocks > 0").selectExpr(
        "source_rank",
        "first_point",
        "n_blocks",
        f"explode(sequence(first_point div {bucket_width}, (first_point + n_blocks - 1) div {bucket_width})) AS cell",
    )
    slots = (
        sources.sparkSession.range(n_slots)
        .selectExpr(
            "id AS slot",
            f"bigint(cast(id AS decimal(19)) * {golden_ratio_stride(n_slots)} % {n_slots}) AS point",
        )
        .selectExpr("*", f"point div {bucket_width} AS cell")
        .join(source_intervals, "cell")
        .filter("point - first_point BETWEEN 0 AND n_blocks - 1")
        .select("slot", "source_rank")
    )
    ranked_slots = with_running_total(
        slots, ["source_rank"], ["slot"], bucket=f"slot div {bucket_width}", value="1"
    )
    return ranked_slots.selectExpr("slot", "source_rank", "running_total - 1 AS block")


def _random_key(seed: int, copy_number: str = "1L") -> str:
    """Build the SQL expression for a row's seeded random key. `copy_number` distinguishes duplicate rows."""
    return f"xxhash64({', '.join(KEY_COLUMNS)}, {seed}, nullif({copy_number}, 1))"


def _shuffle_sort_key(random_key_expr: str) -> str:
    return (
        f"struct({_BUCKET_EXPR(random_key_expr)} AS bucket, {random_key_expr} AS lot)"
    )


def _pieces(documents: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Shuffle and repeat each source's documents up to its word quota, then chunk them at block boundaries."""
    non_empty_docs = documents.filter("size > 0").select(
        "row_id", *KEY_COLUMNS, "doc_id", "source_rank", "size", "n_docs", "quota"
    )
    # Number duplicate rows, first within their input partitions, so that each gets its own random key.
    numbered_docs = with_running_total(
        non_empty_docs, KEY_COLUMNS, ["row_id"], bucket="row_id >> 33", value="1"
    )
    random_key_expr = f"{_random_key(seed, 'running_total')} AS lot"
    shuffled_docs = settle(
        numbered_docs.selectExpr(
            f"* EXCEPT ({', '.join(KEY_COLUMNS)}, running_total, total)",
            random_key_expr,
        ),
        "lots",
    )
    docs_with_offsets = with_running_total(
        shuffled_docs,
        ["source_rank"],
        ["lot", "row_id"],
        bucket=_BUCKET_EXPR("lot"),
        value="size",
    )
    return (
        docs_with_offsets.filter("running_total - size < quota")
        .selectExpr(
            "*",
            "explode(sequence(0, (quota - 1 - (running_total - size)) div total)) AS epoch",
        )
        .selectExpr("*", "epoch * total + running_total - size AS start")
        .selectExpr("*", "least(start + size, quota) AS stop")
        .selectExpr(
            "*",
            f"explode(sequence(start div {block_words}, (stop - 1) div {block_words})) AS block",
        )
        .selectExpr("*", f"greatest(start, block * {block_words}) AS cut")
        .selectExpr(
            "*",
            f"cut % {block_words} AS offset",
            "cut - start AS first_word",
            f"least(stop, (block + 1) * {block_words}) - cut AS n_words",
        )
    )

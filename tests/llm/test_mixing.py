"""Tests for source mixing: targets against an iterative redistribution reference, and schedule invariants."""

import math
from collections import Counter, defaultdict

import pytest

from roadlag.llm.mixing import golden_ratio_stride, plan_mix
from roadlag.llm.queries import SOURCE_WEIGHT, source_mix
from roadlag.llm.tables import build_key_exprs, settle
from tests.compare import assert_same_rows, collect_sorted
from tests.llm.corpus import (
    SOURCED_DOCUMENT_SCHEMA,
    generate_text,
    read_parquet_rows,
    table,
    split_words,
)

SKEWED_DOCS = [
    (1000 * rank + i, generate_text(5 + i % 40, i), source)
    for rank, (source, count) in enumerate(
        {"Zeta": 300, "a": 3, "b": 25, "é": 60, None: 80}.items()
    )
    for i in range(count)
]


def compute_capped_targets(docs: list[tuple]) -> tuple[Counter, dict]:
    sizes = Counter()
    for _, text, source in docs:
        sizes[source] += len(split_words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: rank % 3 + 1 for rank, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        words_per_weight = (sizes.total() - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source in weights
            if words_per_weight * weights[source] > 3 * sizes[source]
        ]
        if not capped_sources:
            return sizes, targets | {
                source: words_per_weight * weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3.0 * sizes[source]
            del weights[source]


def assert_meets_targets(usage_df, docs: list[tuple]) -> None:
    sizes, targets = compute_capped_targets(docs)
    rows = usage_df.select("doc_id", "size", "source_size", "target", "taken").collect()
    expected = [
        (doc_id, len(split_words(text)), sizes[source], targets[source])
        for doc_id, text, source in docs
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    assert all(0 <= row.taken <= 3 * row.size for row in rows)
    source_by_doc_id = {doc_id: source for doc_id, _, source in docs}
    sampled_word_counts = Counter()
    for row in rows:
        sampled_word_counts[source_by_doc_id[row.doc_id]] += row.taken
    assert dict(sampled_word_counts) == pytest.approx(targets, abs=0.5)


def test_meets_targets_with_edge_case_rows_and_exhausted_sources(spark):
    docs = SKEWED_DOCS + [
        (-1, None, "empty"),
        (-2, "", "b"),
        (-3, generate_text(30_000, 1), "Zeta"),
        *[(None, "a b c", "b")] * 2,
    ]
    assert_meets_targets(
        plan_mix(table(spark, docs, SOURCED_DOCUMENT_SCHEMA), SOURCE_WEIGHT).usage(),
        docs,
    )


def test_schedule_is_deterministic_with_full_blocks_and_proportional_prefixes(spark):
    def collect_schedule(docs: list[tuple], seed: int = 0) -> list[tuple]:
        mix = plan_mix(
            table(spark, docs, SOURCED_DOCUMENT_SCHEMA),
            SOURCE_WEIGHT,
            block_words=16,
            seed=seed,
        )
        return collect_sorted(
            mix.schedule, "slot", "offset", "doc_id", "epoch", "first_word", "n_words"
        )

    segments = collect_schedule(SKEWED_DOCS)
    assert (
        segments
        == collect_schedule(SKEWED_DOCS[::-1])
        != collect_schedule(SKEWED_DOCS, seed=1)
    )
    slot_sizes = Counter()
    source_by_slot = {}
    word_keys = []
    for slot, offset, doc_id, epoch, first_word, n_words in segments:
        assert (
            offset == slot_sizes[slot]
            and source_by_slot.setdefault(slot, doc_id // 1000) == doc_id // 1000
        )
        slot_sizes[slot] += n_words
        word_keys += [(doc_id, epoch, first_word + i) for i in range(n_words)]
    assert len(set(word_keys)) == len(word_keys)
    assert list(slot_sizes) == list(range(len(slot_sizes)))
    assert sum(size != 16 for size in slot_sizes.values()) <= 5
    total_counts = Counter(source_by_slot.values())
    running_counts = Counter()
    for slot, source in source_by_slot.items():
        running_counts[source] += 1
        assert all(
            abs(running_counts[name] - (slot + 1) * count / len(source_by_slot)) < 4
            for name, count in total_counts.items()
        )


def test_repeats_whole_documents_and_excludes_null_weight_source(spark):
    text = generate_text(10, 1)
    rows = [
        (1, text, "rare"),
        (1, text, "rare"),
        (2, None, "rare"),
        *((doc_id, text, "common") for doc_id in range(10, 19)),
    ]
    docs_df = table(spark, [*rows, (30, text, "unwanted")], SOURCED_DOCUMENT_SCHEMA)
    mixed_df = plan_mix(docs_df, "IF(source = 'unwanted', NULL, 1)").repeat_documents(
        docs_df
    )
    assert mixed_df.columns == docs_df.columns
    counts_df = mixed_df.groupBy("source", "text").agg({"*": "count"})
    assert collect_sorted(counts_df) == [("common", text, 6), ("rare", text, 6)]


@pytest.mark.parametrize("n_repeats", [0, 40])
def test_document_repeat_counts_match_schedule(spark, n_repeats):
    rows = SKEWED_DOCS + [
        (-1, None, "a"),
        (-2, " \n", "b"),
        *[(None, "a b c", "é"), (-3, "d e", "only")] * n_repeats,
    ]
    docs_df = table(spark, rows, SOURCED_DOCUMENT_SCHEMA)
    mix = plan_mix(docs_df, SOURCE_WEIGHT, seed=7)
    expected = Counter()
    for doc_id, size, n_sampled_words in collect_sorted(
        mix.usage().filter("size > 0"), "doc_id", "size", "taken"
    ):
        expected[doc_id] += (2 * n_sampled_words + size) // (2 * size)
    assert {0, 1, 2, 3} <= set(expected.values())
    assert (
        Counter(
            doc_id
            for (doc_id,) in collect_sorted(mix.repeat_documents(docs_df), "doc_id")
        )
        == expected
    )


def test_repeat_documents_uses_single_join_without_shuffle(spark, capsys):
    docs_df = settle(table(spark, SKEWED_DOCS, SOURCED_DOCUMENT_SCHEMA), "docs")
    plan_mix(docs_df, SOURCE_WEIGHT).repeat_documents(docs_df).explain()
    plan = capsys.readouterr().out
    assert plan.count("Join ") == 1 and "Exchange hashpartitioning" not in plan


def test_slot_assignment_matches_sequential_reference(spark):
    block_words, docs_df, (_, targets) = (
        16,
        table(spark, SKEWED_DOCS, SOURCED_DOCUMENT_SCHEMA, clashing=False),
        compute_capped_targets(SKEWED_DOCS),
    )
    keyed_df = docs_df.selectExpr("doc_id", *build_key_exprs(content="text, source"))
    doc_hashes = dict(
        collect_sorted(keyed_df, "doc_id", "xxhash64(doc_key, text_key, 0)")
    )
    quotas = {
        source: int(targets[source] + 0.5) for source in ("Zeta", "a", "b", "é", None)
    }
    block_sources = [
        source
        for source, quota in quotas.items()
        for _ in range(math.ceil(quota / block_words))
    ]
    stride = golden_ratio_stride(len(block_sources))
    slots_by_source = defaultdict(list)
    for slot in range(len(block_sources)):
        slots_by_source[block_sources[slot * stride % len(block_sources)]].append(slot)

    sampled_word_counts, first_slots = Counter(), {}
    for source, quota in quotas.items():
        source_docs = [row for row in SKEWED_DOCS if row[2] == source]
        n_buckets = math.ceil(math.sqrt(len(source_docs)))
        source_docs.sort(
            key=lambda row: (doc_hashes[row[0]] % n_buckets, doc_hashes[row[0]])
        )
        word_doc_ids = [
            doc_id for doc_id, text, _ in source_docs for _ in split_words(text)
        ] * 3
        for position, doc_id in enumerate(word_doc_ids[:quota]):
            sampled_word_counts[doc_id] += 1
            first_slots.setdefault(
                doc_id, slots_by_source[source][position // block_words]
            )
    usage_df = (
        plan_mix(docs_df, SOURCE_WEIGHT, block_words=block_words)
        .usage()
        .select("doc_id", "taken", "first_slot")
    )
    assert_same_rows(
        usage_df,
        [
            (doc_id, sampled_word_counts[doc_id], first_slots.get(doc_id))
            for doc_id, _, _ in SKEWED_DOCS
        ],
    )


@pytest.mark.parametrize("n_slots", [1, 2, 6, 30_030, 10**11])
def test_stride_is_coprime_with_slot_count(n_slots):
    assert math.gcd(golden_ratio_stride(n_slots), n_slots) == 1


@pytest.mark.parametrize("docs", [[], [(1, None, None)]])
def test_handles_empty_input_and_null_text(spark, docs):
    usage_df = plan_mix(
        table(spark, docs, SOURCED_DOCUMENT_SCHEMA), SOURCE_WEIGHT
    ).usage()
    assert collect_sorted(usage_df, "size", "target", "taken") == [(0, 0, 0)] * len(
        docs
    )


def test_meets_targets_on_sample_data(spark, tiny_data):
    assert_meets_targets(
        source_mix(spark, tiny_data),
        read_parquet_rows(tiny_data, "documents", SOURCED_DOCUMENT_SCHEMA),
    )

"""Tests for near-duplicate links and connected components against an all-pairs reference implementation."""

import itertools
import random
from fractions import Fraction

import pytest

from roadlag.llm import near_duplicates
from roadlag.llm.near_duplicates import (
    drop_near_duplicates,
    jaccard_join,
    near_duplicate_components,
)
from roadlag.llm.queries import near_duplicate_groups
from tests.compare import assert_same_rows, collect_sorted
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    perturb_text,
    generate_text,
    read_parquet_rows,
    table,
)

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "component_size")


def make_shingles(text: str | None, width: int) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    )


def are_similar(a: frozenset, b: frozenset, threshold: str) -> bool:
    overlap = len(a & b)
    return overlap > 0 and overlap >= Fraction(threshold) * (len(a) + len(b) - overlap)


def reference_components(docs: list[tuple], width: int, threshold: str) -> list[tuple]:
    shingle_sets = [make_shingles(text, width) for _, text in docs]
    components = [{i} for i in range(len(docs))]
    for a, b in itertools.combinations(range(len(docs)), 2):
        if are_similar(shingle_sets[a], shingle_sets[b], threshold):
            for i in (merged := components[a] | components[b]):
                components[i] = merged
    component_ids = [
        min({docs[i][0] for i in component} - {None}, default=None)
        for component in components
    ]
    return [
        (doc_id, len(shingle_sets[i]), component_ids[i], len(components[i]))
        for i, (doc_id, _) in enumerate(docs)
    ]


def assert_valid_links(
    components_df, docs: list[tuple], width: int, threshold: str
) -> None:
    shingle_sets = {doc_id: make_shingles(text, width) for doc_id, text in docs}
    for doc_id, linked_id, component_size in collect_sorted(
        components_df, "doc_id", "linked_to", "component_size"
    ):
        assert (linked_id is None) == (component_size == 1)
        assert linked_id is None or (
            linked_id != doc_id
            and are_similar(shingle_sets[doc_id], shingle_sets[linked_id], threshold)
        )


def make_edge_case_documents(width: int) -> list[tuple]:
    """Generate a near-duplicate cluster, texts sharing a passage, an edit chain, short texts and unrelated texts."""
    rng = random.Random(width)
    passage = generate_text(70, "common")
    texts = [
        perturb_text(generate_text(120, "crowd"), rng.randint(0, 5), seed)
        for seed in range(150)
    ]
    texts += [
        f"{passage} {generate_text(rng.randint(0, 40), seed)}" for seed in range(80)
    ]
    texts += itertools.accumulate(
        range(40),
        lambda text, seed: perturb_text(text, 1, seed),
        initial=generate_text(90, "chain"),
    )
    texts += [" ".join(rng.choices("abcd", k=rng.randint(1, 9))) for _ in range(150)]
    texts += [generate_text(100, seed) for seed in range(1000, 1020)]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(("width", "threshold"), [(4, "0.85"), (2, "0.5")])
def test_jaccard_join_returns_each_similar_pair_of_distinct_sets_once(
    spark, width, threshold
):
    docs = make_edge_case_documents(width)
    shingle_sets = [make_shingles(text, width) for _, text in docs]
    expected_documents = [
        (
            doc_id,
            len(shingles),
            shingle_sets.index(shingles),
            sum(are_similar(shingles, other, threshold) for other in shingle_sets) - 1,
        )
        for doc_id, shingles in enumerate(shingle_sets)
    ]
    expected_links = [
        (
            shingle_sets.index(a),
            shingle_sets.index(b),
            len(a & b),
            len(a & b) / len(a | b),
        )
        for a, b in itertools.combinations(dict.fromkeys(shingle_sets), 2)
        if are_similar(a, b, threshold)
    ]
    result = jaccard_join(table(spark, docs), width, float(threshold))
    assert_same_rows(result.documents, expected_documents)
    assert_same_rows(result.links, expected_links)


def test_jaccard_join_handles_edge_case_rows(spark):
    words = generate_text(23, 1).split()
    long_doc_words = generate_text(50_003, 2).split()
    full_text = " ".join(words)
    truncated_text = " ".join(words[:20])
    docs = [
        (1, None),
        (2, ""),
        (3, full_text),
        (3, full_text),
        (3, "another text"),
        (None, truncated_text),
    ]
    docs += [(4, " ".join(long_doc_words)), (5, " ".join(long_doc_words[5000:]))]
    documents_df, links_df = jaccard_join(table(spark, docs), 4, 0.85)
    expected_short_docs = [
        (1, 0, 1, 0),
        (2, 0, 2, 0),
        (3, 1, 3, 0),
        (3, 20, 3, 2),
        (3, 20, 3, 2),
        (None, 17, None, 2),
    ]
    assert_same_rows(
        documents_df, [*expected_short_docs, (4, 50_000, 4, 1), (5, 45_000, 5, 1)]
    )
    assert_same_rows(links_df, [(3, None, 17, 0.85), (4, 5, 45_000, 0.9)])


@pytest.mark.parametrize(
    ("width", "threshold", "hub_shingles"),
    [(4, "0.85", 3), (2, "0.5", 3), (4, "0.85", 0)],
)
def test_components_match_reference_with_and_without_hubs(
    spark, monkeypatch, width, threshold, hub_shingles
):
    monkeypatch.setattr(near_duplicates, "HUB_SHINGLES", hub_shingles)
    docs = make_edge_case_documents(width)
    components_df = near_duplicate_components(
        table(spark, docs), width, float(threshold)
    )
    assert_same_rows(
        components_df.select(*RESULT_COLUMNS),
        reference_components(docs, width, threshold),
    )
    assert_valid_links(components_df, docs, width, threshold)


def test_candidate_pairs_scale_linearly_for_distinct_clusters_sharing_prefix_shingles(
    spark, monkeypatch
):
    pair_counts = []
    for func_name in ("_hub_pairs", "_meetings", "_member_pairs"):

        def record_pair_count(*args, original_func=getattr(near_duplicates, func_name)):
            pair_counts.append((pairs_df := original_func(*args)).count())
            return pairs_df

        monkeypatch.setattr(near_duplicates, func_name, record_pair_count)

    def count_candidate_pairs(cluster_size: int) -> int:
        pair_counts.clear()
        texts = [
            f"{generate_text(20, name)} {generate_text(180, 'common')} {name}{i}"
            for name in "ab"
            for i in range(cluster_size)
        ]
        components_df = near_duplicate_components(
            table(spark, enumerate(texts)), 4, 0.85
        )
        assert set(collect_sorted(components_df, "component_id", "component_size")) == {
            (0, cluster_size),
            (cluster_size, cluster_size),
        }
        return sum(pair_counts)

    assert count_candidate_pairs(400) < 5 * count_candidate_pairs(100)


def test_components_handle_edge_case_rows_and_threshold_boundary(spark):
    words = generate_text(23, 1).split()
    long_text = generate_text(150_000, 2)
    docs = [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, "Two\x0bWords"),
        (5, "two  words "),
        (6, "two\xa0words"),
        (7, "É"),
        (8, "é"),
        (10, " ".join(words)),
        (11, " ".join(words[:20])),
        (12, " ".join(words[4:])),
        (20, long_text),
        (21, perturb_text(long_text, 50, 3)),
        (22, long_text[:5000]),
        (30, "a repeated row"),
        (30, "a repeated row"),
        (30, "the same id with another text"),
        (None, "two words"),
        (None, "no id and no copy"),
    ]
    actual = collect_sorted(
        near_duplicate_components(table(spark, docs), 4, 0.85), *RESULT_COLUMNS
    )
    assert_same_rows(actual, reference_components(docs, 4, "0.85"))
    assert {
        (11, 17, 10, 2),
        (12, 16, 12, 1),
        (2, 0, 2, 1),
        (None, 1, 4, 3),
        (None, 2, None, 1),
    } <= set(actual)


def test_deduplication_keeps_one_full_row_per_component(spark):
    text = generate_text(200, 1)
    docs_df = table(
        spark,
        [
            (9, text),
            *[(3, perturb_text(text, 1, 1))] * 2,
            (None, text),
            (5, None),
            (6, None),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted(deduplicated_df, "doc_id", "text") == [
        (3, perturb_text(text, 1, 1)),
        (5, None),
        (6, None),
    ]


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert near_duplicate_components(table(spark, [])).count() == 0
    assert [df.count() for df in jaccard_join(table(spark, []))] == [0, 0]
    with pytest.raises(ValueError, match="threshold"):
        near_duplicate_components(table(spark, []), threshold=0)


def test_matches_reference_on_sample_data(spark, tiny_data):
    docs = read_parquet_rows(tiny_data, "documents", DOCUMENT_SCHEMA)
    components_df = near_duplicate_groups(spark, tiny_data)
    assert_same_rows(
        components_df.select(*RESULT_COLUMNS), reference_components(docs, 4, "0.85")
    )
    assert_valid_links(components_df, docs, 4, "0.85")

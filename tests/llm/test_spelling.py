"""Tests for spelling variants, checked against a brute-force search of all single edits. Misspellings are synthetic."""

import random
from collections import Counter
from collections.abc import Collection

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roadlag.llm import spelling
from roadlag.llm.fm_index import LEFT, RIGHT, BidirectionalIndex, Spelling
from roadlag.llm.spelling import group_spelling_variants, extract_words
from tests.compare import assert_same_rows, collect_sorted
from tests.llm.corpus import table


def reference_neighbours(
    word: str, words: Collection[str], alphabet: Collection[str]
) -> set[str]:
    splits = [
        (word[:pos], word[pos + n_deleted :])
        for pos in range(len(word) + 1)
        for n_deleted in (0, 1)
    ]
    return {
        edit
        for prefix, suffix in splits
        for char in ("", *alphabet)
        if (edit := prefix + char + suffix) in words
    } - {word}


def reference_spelling_groups(counts: Counter, min_length: int = 6) -> list[tuple]:
    counts = {
        word: n for word, n in counts.items() if n >= 5 and len(word) >= min_length
    }
    alphabet = set("".join(counts))
    neighbours = {word: reference_neighbours(word, counts, alphabet) for word in counts}
    top_neighbour = {
        word: min(neighbours[word], key=lambda other: (-counts[other], other))
        for word in counts
        if neighbours[word]
    }
    parents = {
        word: parent
        for word, parent in top_neighbour.items()
        if counts[parent] >= 5 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(parents[word]) if word in parents else word

    return [
        (
            w,
            parents.get(w),
            find_root(w),
            n,
            len(neighbours[w]),
            counts.get(parents.get(w)),
        )
        for w, n in counts.items()
    ]


def make_occurrences(spark, counts: dict):
    words_df = table(spark, counts.items(), {"word": pa.string(), "n": pa.int32()})
    return words_df.selectExpr("*", "explode(sequence(1, n)) AS form")


@settings(deadline=None, max_examples=200)
@given(
    st.dictionaries(
        st.text("abÿ🚌", min_size=1, max_size=6), st.booleans(), min_size=1, max_size=40
    )
)
def test_each_search_scheme_finds_neighbours_with_matching_half_exactly_once(
    index_flags,
):
    words = list(index_flags)
    is_indexed = np.array([True, *list(index_flags.values())[1:]])
    indexed_words = set(np.array(words)[is_indexed])
    index = BidirectionalIndex(Spelling.of(words), is_indexed)
    pairs = [
        (word, other)
        for word in words
        for other in reference_neighbours(word, indexed_words, "abÿ🚌")
    ]
    expected = {
        LEFT: [
            (word, other)
            for word, other in pairs
            if other.startswith(word[: len(word) // 2])
        ],
        RIGHT: [
            (word, other)
            for word, other in pairs
            if other.endswith(word[len(word) // 2 :])
        ],
    }
    for side in (LEFT, RIGHT):
        actual = zip(*index.one_edit_away(np.arange(len(words)), side))
        assert sorted((words[i], words[j]) for i, j in actual) == sorted(expected[side])


@pytest.mark.parametrize(
    ("min_length", "shard_letters"), [(6, spelling.SHARD_LETTERS), (6, 300), (1, 2000)]
)
def test_dense_vocabulary_matches_reference_across_shard_sizes(
    spark, min_length, shard_letters
):
    rng = random.Random(1)
    words = [
        rng.choice(["", "", "aaa"]) + "".join(rng.choices("abé", k=rng.randint(1, 7)))
        for _ in range(2000)
    ]
    counts = Counter(
        {word: rng.choice([4, 5, 5, 6, 25, 25, 30, 125]) for word in words}
    )
    actual_df = group_spelling_variants(
        make_occurrences(spark, counts), min_length, shard_letters=shard_letters
    )
    assert_same_rows(actual_df, reference_spelling_groups(counts, min_length))


def test_skewed_prefix_is_split_into_bounded_tiles(spark):
    vocabulary_df = spark.range(3000).selectExpr(
        "'con' || md5(string(id)) AS word", "5L AS n"
    )
    sharded_df = spelling._shard_vocabulary(
        vocabulary_df.union(spark.sql("SELECT 'conner', 5L")), shard_letters=10_000
    )
    tile_counts_df = (
        sharded_df.filter(f"side = {LEFT}").groupBy("shard", "tile").count()
    )
    assert tile_counts_df.selectExpr("max(count) * 36").first()[0] < 2.5 * 10_000


def test_variants_resolve_to_root_and_ties_break_by_code_point(spark):
    counts = {
        "stations": 5,
        "station": 25,
        "stetion": 125,
        "stetian": 625,
        "stetiam": 3125,
        "stetiams": 626,
    }
    counts |= {
        "ticket": 5,
        "tickÉt": 25,
        "tickzt": 25,
        "harbour": 5,
        "harbor": 24,
        "lonely": 5,
        "lonelx": 4,
    }
    actual = {
        word: rest
        for word, *rest in collect_sorted(
            group_spelling_variants(make_occurrences(spark, counts))
        )
    }
    assert actual["stations"] == ["station", "stetiam", 5, 1, 25]
    assert actual["stetiams"] == [None, "stetiams", 626, 1, None]
    assert actual["ticket"] == ["tickzt", "tickzt", 5, 2, 25]
    assert actual["harbour"] == [None, "harbour", 5, 1, None]
    assert actual["lonely"] == [None, "lonely", 5, 0, None] and "lonelx" not in actual


def test_handles_edge_case_rows_empty_input_and_invalid_dominance(spark):
    long_word = "ab" * 1500
    docs = [
        (1, None),
        (2, ""),
        (3, "12 -"),
        *[(4, f"ÉCOLES,écoles×2 {long_word} {long_word}c")] * 5,
        (None, "Écoles " * 100_000),
    ]
    actual_df = group_spelling_variants(
        extract_words(table(spark, docs)).union(spark.sql("SELECT 5, NULL"))
    )
    assert collect_sorted(actual_df) == [
        (long_word, None, long_word, 5, 1, None),
        (f"{long_word}c", None, f"{long_word}c", 5, 1, None),
        ("Écoles", None, "Écoles", 100_005, 0, None),
        ("écoles×", None, "écoles×", 5, 0, None),
    ]
    assert group_spelling_variants(extract_words(table(spark, []))).collect() == []
    with pytest.raises(ValueError, match="dominance"):
        group_spelling_variants(extract_words(table(spark, [])), dominance=1)

"""Group the spelling variants in a corpus under their canonical forms, using search schemes on an FM-index.

A single edit leaves one half of a word intact, so two searches find all words at edit distance 1: one matches the left
half exactly and extends right allowing one error, and the other does the reverse. Matches from the first share the
word's prefix, and matches from the second share its suffix. The vocabulary is therefore partitioned once by prefix and
once by suffix, and each task indexes and searches only its own shard (see `fm_index`).
"""

import math
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from roadlag.functions import exprs
from roadlag.llm.arrays import build_list_array, run_start_mask
from roadlag.llm.fm_index import LEFT, RIGHT, BidirectionalIndex, Spelling
from roadlag.llm.tables import settle
from roadlag.operators.skew import lookup, spread, get_parallelism

# SQL regex literal matching a run of ASCII letters and characters from À to ÿ.
LETTERS_PATTERN = r"r'[A-Za-zÀ-ÿ]+'"

# Approximate number of code points a task indexes at a time, and the number of query words per search batch.
SHARD_LETTERS = 1 << 20
WORDS_PER_SEARCH = 2048

_NEIGHBOURS_SCHEMA = (
    "word string, side int, near array<struct<word: string, n: bigint>>"
)


def extract_words(docs: DataFrame) -> DataFrame:
    """Return a (doc_id, word) row for every `LETTERS_PATTERN` match in each full text, with A to Z lowercased.

    Null and empty texts yield no rows, duplicate rows are each processed, and other columns are ignored.
    """
    ascii_lower_expr = (
        f"translate(run, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    )
    return docs.selectExpr(
        "doc_id", f"explode(regexp_extract_all(text, {LETTERS_PATTERN}, 0)) AS run"
    ).selectExpr(
        "doc_id",
        f"IF(octet_length(run) = length(run), lower(run), {ascii_lower_expr}) AS word",
    )


def group_spelling_variants(
    occurrences: DataFrame,
    min_length: int = 6,
    min_count: int = 5,
    dominance: int = 5,
    shard_letters: int = SHARD_LETTERS,
) -> DataFrame:
    """Map each distinct `word` to its canonical spelling, returning word, form, root, n, n_near and form_n.

    Only words with at least `min_length` code points and `min_count` occurrences (n) are included. n_near counts a
    word's neighbours: words that differ by one inserted, deleted or substituted code point. form is the most frequent
    neighbour, with ties broken by code point order, if it is at least `dominance` times as frequent; otherwise form
    and form_n are null. root is the end of the chain of forms, or the word itself if it has no form.

    Null and empty values are skipped, and long words are never truncated. Each input row is one occurrence.
    Other columns are ignored, and empty input returns no rows.
    """
    if dominance <= 1 or min_length < 1:
        raise ValueError(
            "dominance must be above 1, or forms could lead in a circle, and min_length at least 1"
        )
    word_counts = (
        occurrences.select("word")
        .filter(f"length(word) >= {min_length:d}")
        .groupBy("word")
        .count()
    )
    vocabulary = settle(
        word_counts.selectExpr("word", "count AS n").filter(f"n >= {min_count:d}"),
        "vocabulary",
    )
    most_frequent_expr = "array_min(transform(near, other -> struct(-other.n AS rarity, other.word AS word)))"
    neighbour_stats = (
        find_edit_neighbours(vocabulary, shard_letters)
        .groupBy("word")
        .agg(*exprs("sum(size(near)) AS n_near", f"min({most_frequent_expr}) AS best"))
    )
    word_forms = vocabulary.join(neighbour_stats, "word", "left").selectExpr(
        "word",
        f"IF(-best.rarity >= {dominance} * n, best.word, NULL) AS form",
        "n",
        "coalesce(n_near, 0) AS n_near",
        "IF(form IS NULL, NULL, -best.rarity) AS form_n",
    )
    word_forms = settle(word_forms, "forms")
    return word_forms.join(_resolve_roots(word_forms), "word", "left").selectExpr(
        "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
    )


def find_edit_neighbours(
    vocabulary: DataFrame, shard_letters: int = SHARD_LETTERS
) -> DataFrame:
    """Return (word, near) rows, where `near` lists words at edit distance 1 along with their counts.

    `vocabulary` must hold (word, n) rows of distinct, non-empty words. A word's neighbours may be split across
    several output rows, but each appears exactly once.
    """
    shards = spread(
        _shard_vocabulary(vocabulary, shard_letters), "side", "shard", "tile"
    ).groupBy("side", "shard", "tile")
    # An edit at the midpoint can leave both halves intact. Deduplicate such pairs by keeping the left search's match.
    dedup_condition = (
        f"side = {LEFT} OR NOT startswith(other.word, left(word, length(word) div 2))"
    )
    return shards.applyInArrow(_search_shard, _NEIGHBOURS_SCHEMA).selectExpr(
        "word", f"filter(near, other -> {dedup_condition}) AS near"
    )


def _shard_vocabulary(vocabulary: DataFrame, shard_letters: int) -> DataFrame:
    """Assign each word to one shard by prefix and one by suffix, to be indexed and queried in both.

    Words with a skewed prefix or suffix that exceeds the shard size are split into slices. Each pair of slices forms
    a separate tile, in which one slice is queried against an index of the other.
    """
    n_letters, min_length = vocabulary.selectExpr(
        "sum(length(word) + 1)", "min(length(word))"
    ).first()
    n_shards = max(
        math.ceil((n_letters or 0) / shard_letters),
        get_parallelism(vocabulary.sparkSession),
    )
    affix_length = (min_length or 0) // 2
    affixes = vocabulary.selectExpr(
        "word",
        "n",
        f"stack(2, {LEFT}, left(word, {affix_length}), {RIGHT}, right(word, {affix_length})) AS (side, end)",
    )
    slice_counts = affixes.groupBy("side", "end").agg(
        expr(f"ceil(sum(length(word) + 1) / {shard_letters:d}) AS n_slices")
    )
    return (
        lookup(affixes, slice_counts.filter("n_slices > 1"), ["end", "side"], "left")
        .fillna({"n_slices": 1})
        .selectExpr(
            "*",
            "pmod(xxhash64(word), n_slices) AS own",
            "explode(sequence(0L, n_slices - 1)) AS other",
        )
        .selectExpr(
            "*",
            "explode(array_distinct(array(array(own, other), array(other, own)))) AS slices",
        )
        .selectExpr(
            "word",
            "n",
            "side",
            f"IF(n_slices > 1, xxhash64(end), pmod(xxhash64(end), {n_shards})) AS shard",
            "IF(n_slices > 1, slices[0] * n_slices + slices[1], -1) AS tile",
            "slices[0] = own AS is_sought",
            "slices[1] = own AS is_indexed",
        )
    )


def _search_shard(shard: pa.Table) -> pa.Table:
    entries = shard.select(["word", "n"]).to_struct_array().combine_chunks()
    query_ids, neighbour_ids = np.hstack(
        [np.empty((2, 0), np.int64), *_find_neighbour_pairs(shard)]
    )
    order = np.argsort(query_ids, kind="stable")
    starts = np.flatnonzero(run_start_mask(query_ids[order]))
    neighbours = build_list_array(
        entries.take(neighbour_ids[order]), np.append(starts, len(order))
    )
    list_type = pa.list_(pa.struct({"word": pa.string(), "n": pa.int64()}))
    return (
        shard.select(["word", "side"])
        .take(query_ids[order][starts])
        .append_column("near", neighbours.cast(list_type))
    )


def _find_neighbour_pairs(shard: pa.Table) -> Iterator[np.ndarray]:
    is_indexed = shard["is_indexed"].to_numpy()
    query_ids = np.flatnonzero(shard["is_sought"].to_numpy())
    if is_indexed.any():
        index = BidirectionalIndex(Spelling.of(shard["word"].to_pylist()), is_indexed)
        for start in range(0, len(query_ids), WORDS_PER_SEARCH):
            yield np.stack(
                index.one_edit_away(
                    query_ids[start : start + WORDS_PER_SEARCH],
                    shard["side"][0].as_py(),
                )
            )


def _resolve_roots(word_forms: DataFrame) -> DataFrame:
    """Resolve the root of each word that has a form, using pointer doubling.

    Counts grow geometrically along a chain, so chains are short.
    """
    links = word_forms.filter("form IS NOT NULL").selectExpr("word", "form AS root")
    while True:
        next_hops = links.selectExpr("word AS root", "root AS beyond")
        joined = settle(lookup(links, next_hops, ["root"], "left"), "roots")
        links = joined.selectExpr("word", "coalesce(beyond, root) AS root")
        if joined.filter("beyond IS NOT NULL").isEmpty():
            return links

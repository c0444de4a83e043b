"""Detect benchmark contamination in documents: exact copies, or copies with different numbers, names and units.

Each text has two token views: a literal view of case-folded words, and a template view in which numbers, names and
units become typed placeholders (slots). Sliding windows (n-grams) of both views are hashed and joined with those of
the benchmark. Aligned template windows count only if their slot values map one to one: a real copy that replaces Ann
with Bob does so throughout the question, whereas a coincidental match fills the slots at random.

A window that is mostly placeholders matches any list of numbers, and one shared by many items, such as a boilerplate
instruction, identifies none of them. Matching therefore uses seed-and-extend: the remaining windows are seeds that
locate candidate alignments, and all of an item's windows are compared only at those alignments.
"""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count_distinct, expr

from roadlag.functions import exprs, real
from roadlag.llm.arrays import (
    counts_to_offsets,
    hash_windows,
    hash_words,
    build_list_array,
    run_start_mask,
    pack_strings,
    concat_ranges,
    mix_hash64,
    slice_batches,
    unpack_strings,
)
from roadlag.llm.lexicon import DIGIT_WORDS, STOP_WORDS
from roadlag.llm.sieve import probe_bloom_filter, build_bloom_filter
from roadlag.llm.tables import KEY_COLUMNS, build_key_exprs, to_keyed_rows, settle
from roadlag.operators.skew import lookup

# English number words other than the single digits.
NUMBER_WORDS = """
    ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen nineteen
    twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()

# Units of length, mass, volume, time, money and others. Plurals in -s are implied.
UNITS = """
    mm cm m km millimeter millimetre centimeter centimetre meter metre kilometer kilometre
    inch inches foot feet ft yard mile
    mg g kg milligram gram kilogram kilo ton tonne ounce oz pound lb
    ml l milliliter millilitre liter litre gallon quart pint cup
    second sec minute min hour hr h day week month year
    cent dollar euro yen rupee peso usd eur gbp
    percent degree celsius fahrenheit mph kph watt volt joule calorie acre hectare
""".split()

# Scripts written without spaces between words, arithmetic operators, and ASCII equivalents of Unicode operators.
UNSPACED_SCRIPTS = "Han Hiragana Katakana Khmer Lao Myanmar Thai".split()
SIGNS = "+-*/=<>^"
SIGN_SPELLINGS = {"×": "*", "÷": "/", "−": "-"}

_WORD, _NUMBER, _NAME, _UNIT = range(4)
_WINDOW_SCHEMA = (
    "doc_key bigint, text_key bigint, window bigint, is_template boolean, width int, at bigint, "
    "first_word bigint, last_word bigint, n_words bigint, slots array<bigint>, is_seed boolean"
)


@dataclass(frozen=True)
class MatchRules:
    """Thresholds that decide whether a document contains a benchmark item.

    An item matches if the windows of one view cover at least `enough_words` of its non-boilerplate words, or the
    fraction `enough_share` of them. A word is boilerplate if it is in a window shared by more than `max_sharing`
    distinct items. An item that is all boilerplate must be fully covered. Each character of a script without spaces
    counts as a word, as does an operator between two numbers. `min_consistency` is the minimum fraction of slot
    substitutions that must be one to one.

    An item shorter than `window` must match in full. If it has fewer than `min_plain_words` non-placeholder words, it
    must also be a complete sentence or line of the document, to avoid coincidental matches.

    A copy with different values must contain a seed: a window in which at least a third of the tokens are not
    placeholders, or the entire template if the item has no such window.
    """

    window: int = 8
    enough_words: int = 13
    enough_share: float = 0.6
    min_plain_words: int = 3
    min_consistency: float = 0.75
    max_sharing: int = 10


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Flag each document (doc_id, text) that contains a benchmark item (item_id, text).

    Returns doc_id, contaminated and n_items, plus item_id, coverage and reparameterised for the item with the highest
    coverage. reparameterised is true if only the item's template matched. Ties go to the smallest item_id, and items
    that differ only in their slot values count as one. Case and punctuation are ignored.

    Null and empty texts never match, on either side. Texts are searched in full regardless of length. Duplicate
    rows and rows with null ids each get a result. An empty benchmark marks all documents as clean, and an empty
    `docs` returns no rows. Other columns are ignored.
    """
    best_match_expr = "min(struct(-coverage AS shortfall, item_id, coverage, reparameterised)) AS best"
    matches = (
        find_item_matches(docs, benchmark, rules)
        .groupBy(*KEY_COLUMNS)
        .agg(*exprs("count(*) AS n_items", best_match_expr))
    )
    return (
        docs.selectExpr("doc_id", *build_key_exprs())
        .join(settle(matches, "contaminated"), KEY_COLUMNS, "left")
        .selectExpr(
            "doc_id",
            "best IS NOT NULL AS contaminated",
            "coalesce(n_items, 0) AS n_items",
            "best.item_id",
            "coalesce(best.coverage, 0) AS coverage",
            "best.reparameterised IS TRUE AS reparameterised",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Drop the rows that `find_contamination` flags, preserving all input columns regardless of their names."""
    contaminated_keys = settle(
        find_item_matches(docs, benchmark, rules).select(*KEY_COLUMNS), "contaminated"
    )
    return (
        to_keyed_rows(docs)
        .join(contaminated_keys, KEY_COLUMNS, "left_anti")
        .select("row.*")
    )


def find_item_matches(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return item_id, coverage and reparameterised for each document key and matched template.

    Among items that share a template, prefer an exact match, then the highest coverage.
    """
    benchmark_windows, items = _build_benchmark_index(benchmark, rules)
    width_exprs = (
        "collect_set(IF(is_template, NULL, width))",
        "collect_set(IF(is_template, width, NULL))",
    )
    *widths, n_windows = benchmark_windows.selectExpr(*width_exprs, "count(*)").first()
    generate_candidates = partial(
        _generate_candidate_windows,
        widths=widths,
        sieve=build_bloom_filter(benchmark_windows, "window", n_windows),
        rules=rules,
    )
    candidates = docs.selectExpr(*build_key_exprs(), "text").mapInArrow(
        generate_candidates, _WINDOW_SCHEMA
    )
    matches = _find_window_matches(
        settle(
            candidates.selectExpr(
                *KEY_COLUMNS, "window", "at AS seen_at", "slots AS fillers"
            ),
            "sifted",
        ),
        benchmark_windows,
    )

    def build_distinct_expr(array_expr: str) -> str:
        return f"array_distinct(flatten(collect_set({array_expr})))"

    substitutions_expr = (
        "zip_with(slots, fillers, (slot, filler) -> xxhash64(slot, filler))"
    )
    alignments = (
        # Also check the seeds on their own, so an adjacent list of random values cannot mask a real copy.
        matches.selectExpr(
            "*",
            "explode(IF(is_template AND is_seed, array(true, false), array(false))) AS seeds_only",
        )
        .groupBy(
            *KEY_COLUMNS, "item", "is_template", "seeds_only", expr("seen_at - at")
        )
        .agg(
            *exprs(
                f"{build_distinct_expr('sequence(first_word, last_word)')} AS covered",
                f"least(size({build_distinct_expr('slots')}), size({build_distinct_expr('fillers')})) AS n_one_to_one",
                f"size({build_distinct_expr(substitutions_expr)}) AS n_swaps",
            )
        )
        .filter(f"n_one_to_one >= {real(rules.min_consistency)} * n_swaps")
    )
    min_covered_expr = f"least({rules.enough_words}, {real(rules.enough_share)} * (n_words - size(stock)))"
    return (
        alignments.selectExpr("*", "explode(covered) AS word")
        .groupBy(*KEY_COLUMNS, "item", "is_template")
        .agg(collect_set("word").alias("covered"))
        .transform(lookup, items, ["item", "is_template"])
        .filter(
            f"size(covered) = n_words OR size(array_except(covered, stock)) >= greatest({min_covered_expr}, 1)"
        )
        .groupBy(*KEY_COLUMNS, "template")
        .agg(
            expr(
                "min(struct(is_template, -size(covered) / n_words AS shortfall, item_id)) AS best"
            )
        )
        .selectExpr(
            *KEY_COLUMNS,
            "best.item_id",
            "-best.shortfall AS coverage",
            "best.is_template AS reparameterised",
        )
    )


def _build_benchmark_index(
    benchmark: DataFrame, rules: MatchRules
) -> tuple[DataFrame, DataFrame]:
    """Return the benchmark windows to search for, and metadata for each item and view.

    The metadata has item_id, template, n_words and `stock`, the positions of boilerplate words. Within each view,
    items with the same tokens and the same pattern of repeated slot values are deduplicated, keeping the first.
    """
    items = benchmark.groupBy("text").agg(F.min("item_id").alias("item_id"))
    items = settle(
        items.selectExpr("*", *build_key_exprs("monotonically_increasing_id()")),
        "items",
    )
    windows = items.select(*KEY_COLUMNS, "text").mapInArrow(
        partial(_generate_item_windows, rules=rules),
        f"{_WINDOW_SCHEMA}, template bigint, form bigint, slot_pattern bigint",
    )
    windows = settle(
        windows.withColumnRenamed("doc_key", "item").drop("text_key"), "windows"
    )
    deduplicated_items = (
        windows.filter("at = 0")
        .join(items.selectExpr("doc_key AS item", "item_id"), "item")
        .groupBy("is_template", "form", "slot_pattern")
        .agg(
            expr("min(struct(item_id IS NULL AS is_nameless, item_id, item)) AS first")
        )
        .select("first.item", "is_template", "first.item_id")
    )
    window_frequencies = windows.groupBy("window").agg(
        count_distinct("form").alias("n_sharing")
    )
    rarest_seed_expr = "min(IF(is_seed, struct(n_sharing, at), NULL)) OVER (PARTITION BY item, is_template)"
    benchmark_windows = (
        lookup(windows, window_frequencies, ["window"])
        .join(deduplicated_items, ["item", "is_template"])
        .withColumn("is_stock", expr(f"n_sharing > {rules.max_sharing:d}"))
        .withColumn(
            "is_seed",
            expr(f"is_seed AND (NOT is_stock OR at = ({rarest_seed_expr}).at)"),
        )
        .transform(settle, "windows")
    )
    boilerplate_expr = "array_distinct(flatten(collect_list(IF(is_stock, sequence(first_word, last_word), NULL)))) AS stock"
    return benchmark_windows, benchmark_windows.groupBy(
        "item", "is_template", "item_id", "template", "n_words"
    ).agg(expr(boilerplate_expr))


def _find_window_matches(
    doc_windows: DataFrame, benchmark_windows: DataFrame
) -> DataFrame:
    """Match seed windows at any position, then match each item's non-seed windows at the same alignment."""
    seed_matches = doc_windows.join(benchmark_windows.filter("is_seed"), "window")
    non_seed_matches = (
        seed_matches.selectExpr(
            *KEY_COLUMNS, "item", "is_template", "seen_at - at AS shift"
        )
        .distinct()
        .join(benchmark_windows.filter("NOT is_seed"), ["item", "is_template"])
        .selectExpr("* EXCEPT (shift)", "at + shift AS seen_at")
        .join(doc_windows, [*KEY_COLUMNS, "seen_at", "window"])
    )
    return seed_matches.unionByName(non_seed_matches)


class _TokenView(NamedTuple):
    """A batch of texts stored as one flat array of token hashes, `symbols`.

    `offsets` delimits the tokens of each text and `word_offsets` the words of each token. `slots` holds the
    hash of each placeholder's original value, or 0 for a plain word. `opens_sentence` has one flag per word,
    plus a trailing sentinel.
    """

    is_template: bool
    symbols: np.ndarray
    slots: np.ndarray
    offsets: np.ndarray
    word_offsets: np.ndarray
    opens_sentence: np.ndarray

    def hashes(self, width: int) -> np.ndarray:
        """Hash the window starting at each token. The lowest bit distinguishes the two views.

        The width is mixed in, since windows of different widths would otherwise collide where tokens repeat.
        """
        return (
            (hash_windows(self.symbols, width) ^ np.uint64(width << 32)) << 1
        ) | np.uint64(self.is_template)

    def text_at(self, starts: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, starts, "right") - 1

    def digests(self, values: np.ndarray) -> np.ndarray:
        """Combine the per-token `values` into one order-sensitive hash per text."""
        positions = concat_ranges(0, np.diff(self.offsets)).view(np.uint64)
        return np.diff(
            counts_to_offsets(
                mix_hash64(mix_hash64(values) + positions).view(np.int64)
            )[self.offsets]
        )

    def slot_pattern(self) -> np.ndarray:
        """Return, for each token, the first position in its text with the same slot value."""
        pattern = np.zeros(len(self.slots), np.uint64)
        for start, stop in pairwise(self.offsets.tolist()):
            _, first_indices, inverse = np.unique(
                self.slots[start:stop], return_index=True, return_inverse=True
            )
            pattern[start:stop] = first_indices[inverse]
        return pattern

    def n_plain(self, starts: np.ndarray, width: int | np.ndarray) -> np.ndarray:
        """Count the non-placeholder tokens in each window."""
        prefix_sums = counts_to_offsets(self.slots == 0)
        return prefix_sums[starts + width] - prefix_sums[starts]

    def are_selective(self, starts: np.ndarray, width: int | np.ndarray) -> np.ndarray:
        """Check whether at most two thirds of each window's tokens are placeholders."""
        return 3 * self.n_plain(starts, width) >= width

    def stand_alone(self, starts: np.ndarray, width: int) -> np.ndarray:
        """Check whether each window starts and ends on a sentence or line boundary."""
        return (
            self.opens_sentence[self.word_offsets[starts]]
            & self.opens_sentence[self.word_offsets[starts + width]]
        )

    def windows(
        self, texts: pa.RecordBatch, width: int, hashes: np.ndarray, starts: np.ndarray
    ) -> pa.RecordBatch:
        """Build a row for each window at `starts` that does not cross a text boundary.

        A window is a seed if it is selective or spans its entire text.
        """
        text_indices = self.text_at(starts)
        in_bounds = starts + width <= self.offsets[text_indices + 1]
        starts, text_indices = starts[in_bounds], text_indices[in_bounds]
        slots = self.slots[starts[:, None] + np.arange(width)]
        text_word_offsets = self.word_offsets[self.offsets[text_indices]]
        columns = {
            **{name: texts[name].take(text_indices) for name in KEY_COLUMNS},
            "window": hashes[starts].view(np.int64),
            "is_template": np.full(len(starts), self.is_template),
            "width": np.full(len(starts), width, np.int32),
            "at": starts - self.offsets[text_indices],
            "first_word": self.word_offsets[starts] - text_word_offsets,
            "last_word": self.word_offsets[starts + width] - text_word_offsets - 1,
            "n_words": self.word_offsets[self.offsets[text_indices + 1]]
            - text_word_offsets,
            "slots": build_list_array(
                slots[slots != 0].view(np.int64),
                counts_to_offsets(np.count_nonzero(slots, axis=1)),
            ),
            "is_seed": self.are_selective(starts, width)
            | (np.diff(self.offsets)[text_indices] == width),
        }
        return pa.record_batch(columns)


def _build_token_views(texts: pa.Array) -> tuple[_TokenView, _TokenView]:
    words, offsets, is_sentence_start = _words(texts)
    encoded = words.dictionary_encode()
    casefolded = pc.utf8_lower(pc.utf8_upper(encoded.dictionary))
    word_ids = encoded.indices.to_numpy()
    hashes = hash_words(pc.replace_substring(casefolded, "ß", "ss"))[word_ids]
    token_types = _classify_words(encoded.dictionary, casefolded)[word_ids]
    literal_view = _TokenView(
        False,
        hashes,
        np.zeros_like(hashes),
        offsets,
        np.arange(len(hashes) + 1),
        is_sentence_start,
    )

    # Merge consecutive placeholders of the same type, so "Mary Ann" and "1,250.50" are one token each.
    is_token_start = np.append(
        run_start_mask(token_types) | (token_types == _WORD), True
    )
    is_token_start[offsets] = True
    word_offsets = np.flatnonzero(is_token_start)
    values = np.add.reduceat(hashes, word_offsets[:-1])
    token_types = token_types[word_offsets[:-1]]
    placeholders = mix_hash64(np.arange(4, dtype=np.uint64))[token_types]
    symbols = np.where(token_types == _WORD, values, placeholders)
    slots = values * (token_types != _WORD)
    return literal_view, _TokenView(
        True,
        symbols,
        slots,
        np.searchsorted(word_offsets, offsets),
        word_offsets,
        is_sentence_start,
    )


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Tokenise texts and return the words, per-text offsets, and sentence-start flags with a trailing sentinel.

    A word is a run of letters and digits, or an operator between numbers. A number is split from an attached unit.
    """
    data, text_offsets = unpack_strings(_normalize_texts(texts))

    def build_byte_mask(characters: str, include_non_ascii: bool = False) -> np.ndarray:
        table = bytes(
            chr(byte) in characters if byte < 128 else include_non_ascii
            for byte in range(256)
        )
        return np.frombuffer(bytearray(data).translate(table), bool)

    def get_adjacent_bytes(positions: np.ndarray, step: int) -> np.ndarray:
        return data[positions + step * (1 + (data[positions + step] == ord(" ")))]

    operator_positions = np.flatnonzero(build_byte_mask(SIGNS))
    operator_positions = operator_positions[
        np.isin(get_adjacent_bytes(operator_positions, -1), list(b"0123456789)"))
        & np.isin(get_adjacent_bytes(operator_positions, 1), list(b"0123456789("))
    ]
    in_word = build_byte_mask(
        string.ascii_letters + string.digits, include_non_ascii=True
    )
    is_word_start = in_word & (
        ~np.roll(in_word, 1)
        | (
            np.roll(build_byte_mask(string.digits), 1)
            & build_byte_mask(string.ascii_letters)
        )
    )
    in_word[operator_positions] = is_word_start[operator_positions] = True

    starts = np.flatnonzero(is_word_start)
    word_bytes = data[in_word]
    is_sentence_start = np.zeros(len(starts) + 1, bool)
    is_sentence_start[
        np.searchsorted(starts, np.append(0, np.flatnonzero(build_byte_mask(".?!:\n"))))
    ] = True
    words = pack_strings(
        word_bytes, np.append(np.flatnonzero(is_word_start[in_word]), len(word_bytes))
    )
    return words, np.searchsorted(starts, text_offsets), is_sentence_start


def _normalize_texts(texts: pa.Array) -> pa.Array:
    """Replace non-ASCII punctuation and symbols, pad characters of unspaced scripts, and append a newline."""
    texts = pc.binary_join_element_wise(
        texts.fill_null(""), pa.scalar("", texts.type), pa.scalar("\n", texts.type)
    )
    for operator, replacement in SIGN_SPELLINGS.items():
        if operator.encode() in unpack_strings(texts)[0].tobytes():
            texts = pc.replace_substring(texts, operator, replacement)
    # These scripts and their punctuation take at least three bytes in UTF-8, so other batches can skip this step.
    if unpack_strings(texts)[0].max() >= 0xE0:
        unspaced_pattern = "".join(rf"\p{{{script}}}" for script in UNSPACED_SCRIPTS)
        texts = pc.replace_substring_regex(texts, f"[{unspaced_pattern}]", r" \0 ")
        texts = pc.replace_substring_regex(texts, "[。？！：]", ".")
    return pc.replace_substring_regex(texts, r"[^\x00-\x7f\pL\pM\pN]+", " ")


def _classify_words(words: pa.Array, casefolded: pa.Array) -> np.ndarray:
    """Classify each word as a number, unit, name or plain word. A name is any capitalised word except a stop word."""

    def is_in(*vocabulary: str) -> np.ndarray:
        return np.asarray(pc.is_in(casefolded, pa.array(vocabulary)))

    is_number = np.asarray(pc.utf8_is_numeric(words)) | is_in(
        *DIGIT_WORDS, *NUMBER_WORDS
    )
    is_unit = is_in(*UNITS, *(f"{unit}s" for unit in UNITS))
    is_name = np.asarray(pc.utf8_is_title(words)) & ~is_in(*STOP_WORDS)
    return np.select(
        [is_number, is_unit, is_name], [_NUMBER, _UNIT, _NAME], _WORD
    ).astype(np.uint8)


def _generate_item_windows(
    batches: Iterator[pa.RecordBatch], rules: MatchRules
) -> Iterator[pa.RecordBatch]:
    """Yield each item's windows with digests of its template, its tokens in that view (`form`) and its slot pattern."""
    for items in slice_batches(batches, "text"):
        _, template_view = views = _build_token_views(items["text"])
        for view in views:
            lengths = np.diff(view.offsets)
            item_starts = view.offsets[:-1][lengths > 0]
            lengths = lengths[lengths > 0]
            widths = np.minimum(lengths, rules.window)
            window_counts = lengths - widths + 1
            starts = concat_ranges(item_starts, window_counts)
            widths = np.repeat(widths, window_counts)
            has_no_seed = (
                np.diff(
                    counts_to_offsets(view.are_selective(starts, widths))[
                        counts_to_offsets(window_counts)
                    ]
                )
                == 0
            )
            # An item without a seed falls back to a single window spanning its entire template.
            keep_mask = np.repeat(~has_no_seed, window_counts)
            starts = np.append(starts[keep_mask], item_starts[has_no_seed])
            widths = np.append(widths[keep_mask], lengths[has_no_seed])
            digests = {
                "template": template_view.digests(template_view.symbols),
                "form": view.digests(view.symbols),
                "slot_pattern": view.digests(view.slot_pattern()),
            }
            for width in np.unique(widths).tolist():
                windows = view.windows(
                    items, width, view.hashes(width), starts[widths == width]
                )
                for name, item_digests in digests.items():
                    windows = windows.append_column(
                        name,
                        pa.array(item_digests[view.text_at(starts[widths == width])]),
                    )
                yield windows


def _generate_candidate_windows(
    batches: Iterator[pa.RecordBatch],
    widths: Sequence[Sequence[int]],
    sieve: Broadcast,
    rules: MatchRules,
) -> Iterator[pa.RecordBatch]:
    """Yield the document windows of each view's `widths` that pass the Bloom filter. Only these are shuffled."""
    for docs in slice_batches(batches, "text"):
        for view, view_widths in zip(_build_token_views(docs["text"]), widths):
            for width in view_widths:
                hashes = view.hashes(width)
                starts = probe_bloom_filter(sieve, hashes)
                if width < rules.window:
                    has_min_plain_words = (
                        view.n_plain(starts, width) >= rules.min_plain_words
                    )
                    starts = starts[
                        has_min_plain_words | view.stand_alone(starts, width)
                    ]
                if len(starts):
                    yield view.windows(docs, width, hashes, starts)

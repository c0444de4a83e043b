"""A bidirectional FM-index (Lam et al., 2009) over one task's partition of a vocabulary, with batched search.

The words are concatenated into a cyclic text, separated by delimiters. A substring is represented by two suffix array
intervals of equal size: the suffixes that start with it, and the suffixes of the reversed text that start with its
reverse. Each Burrows-Wheeler transform (BWT) extends the substring at one end and keeps the other interval in sync, so
a search can start in the middle of a word, extend to one end, and then switch direction.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from roadlag.llm.arrays import counts_to_offsets

LEFT, RIGHT = -1, 1

_DELIMITER = 0


class Spelling(NamedTuple):
    """Words encoded as positive integer symbols, each between two delimiters, with their start offsets and lengths."""

    symbols: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, words: Sequence[str]) -> "Spelling":
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        symbols = (
            np.unique(
                np.frombuffer("".join(words).encode("utf-32-le"), "<u4"),
                return_inverse=True,
            )[1]
            + 1
        )
        return cls(
            np.insert(symbols, counts_to_offsets(lengths), _DELIMITER),
            counts_to_offsets(lengths + 1)[:-1] + 1,
            lengths,
        )


class _Matches(NamedTuple):
    """Partial matches, each with its query word ID, next symbol position, and forward and reverse intervals."""

    word: np.ndarray
    at: np.ndarray
    rank: np.ndarray
    mirror_rank: np.ndarray
    size: np.ndarray

    def take(self, selection: np.ndarray) -> "_Matches":
        return _Matches(*(field[selection] for field in self))

    def skip(self, n_symbols: int) -> "_Matches":
        return self._replace(at=self.at + n_symbols)

    @staticmethod
    def joined(parts: Sequence["_Matches"]) -> "_Matches":
        return _Matches(*map(np.concatenate, zip(*parts)))


class BidirectionalIndex:
    """An FM-index of the words in `spelling` selected by `is_indexed`. Requires one or more words, all distinct."""

    def __init__(self, spelling: Spelling, is_indexed: np.ndarray):
        self._spelling = spelling
        cyclic_text = spelling.symbols[:-1][np.repeat(is_indexed, spelling.lengths + 1)]
        n_bits = int(spelling.symbols.max()).bit_length()
        suffix_array = _build_suffix_array(cyclic_text)
        self._before = _BurrowsWheelerTransform(cyclic_text[suffix_array - 1], n_bits)
        self._after = _BurrowsWheelerTransform(
            cyclic_text[::-1][_build_suffix_array(cyclic_text[::-1]) - 1], n_bits
        )
        self._n_suffixes = len(cyclic_text)
        # Suffixes that start with a delimiter sort first, one per word.
        word_id_by_position = np.flatnonzero(is_indexed)[
            np.cumsum(cyclic_text == _DELIMITER) - 1
        ]
        self._word_of_rank = word_id_by_position[suffix_array[: is_indexed.sum()]]

    def one_edit_away(
        self, word_ids: np.ndarray, exact_side: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (query, indexed) word ID pairs at edit distance 1 where the query's `exact_side` half is unchanged.

        The left half of a word is its first length // 2 symbols. The result has no duplicate pairs.
        """
        midpoints = (self._spelling.starts + self._spelling.lengths // 2)[word_ids]
        zeros = np.zeros(len(word_ids), np.int64)
        initial_matches = _Matches(
            word_ids,
            midpoints - (exact_side == LEFT),
            zeros,
            zeros,
            zeros + self._n_suffixes,
        )
        half_matches = self._to_the_end(initial_matches, exact_side)
        midpoints = (
            self._spelling.starts[half_matches.word]
            + self._spelling.lengths[half_matches.word] // 2
        )
        edited_matches = self._with_one_edit(
            half_matches._replace(at=midpoints - (exact_side == RIGHT)), -exact_side
        )
        full_matches = self._to_the_end(edited_matches, -exact_side)
        return full_matches.word, self._word_of_rank[full_matches.rank]

    def _to_the_end(self, matches: _Matches, direction: int) -> _Matches:
        """Extend matches exactly in `direction`, up to and including the delimiter, dropping any that mismatch."""
        finished = [matches.take(slice(0))]
        while len(matches.word):
            is_finished = self._n_unread(matches, direction) < 0
            finished.append(matches.take(is_finished))
            matches = matches.take(~is_finished)
            matches = self._extended(
                matches, direction, self._spelling.symbols[matches.at]
            )[0].skip(direction)
        return _Matches.joined(finished)

    def _with_one_edit(self, matches: _Matches, direction: int) -> _Matches:
        """Extend matches in `direction`, branching on an insertion, substitution or deletion at each mismatch.

        The edit is always placed at the first mismatch, so adding or removing a repeated letter is found only once.
        """
        symbols = self._spelling.symbols
        branches = [matches.take(slice(0))]
        while len(matches.word):
            extended, actual = self._extended(matches, direction)
            expected = symbols[extended.at]
            expected_next = symbols.take(extended.at + direction, mode="clip")
            is_mismatched_letter = (actual != expected) & (actual != _DELIMITER)
            expects_letter = expected != _DELIMITER
            insertions = extended.take(is_mismatched_letter)
            substitutions = extended.take(is_mismatched_letter & expects_letter).skip(
                direction
            )
            deletions = extended.take(
                (actual != expected) & expects_letter & (actual == expected_next)
            ).skip(2 * direction)
            branches += [insertions, substitutions, deletions]
            matches = extended.take((actual == expected) & expects_letter).skip(
                direction
            )
        return _Matches.joined(branches)

    def _n_unread(self, matches: _Matches, direction: int) -> np.ndarray:
        """Count the letters of each query word remaining in `direction`: 0 at its delimiter, and -1 past it."""
        offset = matches.at - self._spelling.starts[matches.word]
        return (
            offset + 1
            if direction == LEFT
            else self._spelling.lengths[matches.word] - offset
        )

    def _extended(
        self,
        matches: _Matches,
        direction: int,
        target_symbols: np.ndarray | None = None,
    ) -> tuple[_Matches, np.ndarray]:
        """Extend each match by its target symbol, or by every possible symbol if None. Also return those symbols."""
        bwt, active_rank = (
            (self._before, matches.rank)
            if direction == LEFT
            else (self._after, matches.mirror_rank)
        )
        source_indices, symbols, active_rank, size, n_smaller = bwt.steps(
            active_rank, active_rank + matches.size, target_symbols
        )
        word_ids, positions, rank, mirror_rank, _ = matches.take(source_indices)
        ranks = (
            (active_rank, mirror_rank + n_smaller)
            if direction == LEFT
            else (rank + n_smaller, active_rank)
        )
        return _Matches(word_ids, positions, *ranks, size), symbols


class _BurrowsWheelerTransform:
    """A Burrows-Wheeler transform stored as a wavelet matrix (Claude and Navarro, 2012) to support any alphabet."""

    def __init__(self, symbols: np.ndarray, n_bits: int):
        self._zeros_before = {}
        for bit in reversed(range(n_bits)):
            is_zero = (symbols >> bit) & 1 == 0
            self._zeros_before[bit] = counts_to_offsets(is_zero).astype(np.int32)
            symbols = np.concatenate([symbols[is_zero], symbols[~is_zero]])
        self._symbols = symbols
        self._ranks = np.empty(len(symbols), np.int32)
        self._ranks[np.argsort(symbols, kind="stable")] = np.arange(len(symbols))

    def steps(
        self, low: np.ndarray, high: np.ndarray, target_symbols: np.ndarray | None
    ) -> tuple[np.ndarray, ...]:
        """Apply the LF mapping for each distinct symbol in each interval, or only for its target symbol if given.

        Returns the source interval's index, the symbol, the new interval's start rank and size, and the number of
        smaller symbols in the source interval.
        """
        source_indices = np.arange(len(low))
        n_smaller = np.zeros(len(low), np.int32)
        for bit, zeros_before in self._zeros_before.items():
            zero_low = zeros_before[low]
            zero_high = zeros_before[high]
            n_zeros = zero_high - zero_low
            ones_start = zeros_before[-1]
            has_zero = n_zeros > 0
            has_one = n_zeros < high - low
            if target_symbols is not None:
                is_bit_set = (target_symbols[source_indices] >> bit) & 1 == 1
                has_zero = has_zero & ~is_bit_set
                has_one = has_one & is_bit_set
            zero_indices, one_indices = np.flatnonzero(has_zero), np.flatnonzero(
                has_one
            )
            zero_branch = source_indices, n_smaller, zero_low, zero_high
            one_branch = (
                source_indices,
                n_smaller + n_zeros,
                ones_start + low - zero_low,
                ones_start + high - zero_high,
            )
            source_indices, n_smaller, low, high = (
                np.append(zero_field[zero_indices], one_field[one_indices])
                for zero_field, one_field in zip(zero_branch, one_branch)
            )
        return (
            source_indices,
            self._symbols[low],
            self._ranks[low],
            high - low,
            n_smaller,
        )


def _build_suffix_array(cyclic_text: np.ndarray) -> np.ndarray:
    """Build the suffix array of a cyclic text of distinct delimited words.

    Uses prefix doubling (Manber and Myers, 1993).
    """
    ranks = cyclic_text
    n_distinct = 0
    prefix_length = 1
    while n_distinct < len(cyclic_text):
        distinct_keys, ranks = np.unique(
            ranks * (ranks.max() + 1) + np.roll(ranks, -prefix_length),
            return_inverse=True,
        )
        n_distinct = len(distinct_keys)
        prefix_length = 2 * prefix_length
    return np.argsort(ranks)

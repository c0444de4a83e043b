"""A range coder for token ids that mixes order-0, order-1 and order-2 context models.

Order 0 is a static frequency table stored with the encoded ids. Orders 1 and 2 adapt within a block: each
predicts the id that last followed the previous one or two ids. The three models are mixed linearly, with
weights learned online and selected by the recent hit history. The model is reset for every block, and
each block has its own checksum.

Coding within a block is sequential, so many blocks are processed in lockstep and each step is vectorized
across them with NumPy. Internally, an id is represented by its offset in the cumulative frequency table.
"""

import zlib
from typing import NamedTuple

import numpy as np

from roadlag.llm.arrays import counts_to_offsets

BLOCK_IDS = 2048
BLOCKS_IN_STEP = 5000

# The range has at most 62 bits. When it drops below LOW_BITS, renormalize by shifting out a 32-bit word.
WORD_BITS, LOW_BITS = 32, 30
FULL_RANGE = (1 << (WORD_BITS + LOW_BITS)) - 1

CONTEXT_BITS = 10
WEIGHT_BITS = 16
LEARNING_SHIFT = 4

# Probabilities are 32-bit integers with this many more bits of precision than the frequencies, capped at LOW_BITS.
SPARE_BITS = 10

# Reserve at least 1/64 of the probability mass for order 0, so it can always resolve 24-bit frequencies.
MAX_WEIGHT = (1 << WEIGHT_BITS) * 63 // 64
MAX_FREQUENCY_BITS = 24


class CodedIds(NamedTuple):
    """Distinct ids and their frequencies, per-block id count, word count and CRC-32, and encoded words. All uint32."""

    alphabet: np.ndarray
    frequencies: np.ndarray
    block_ids: np.ndarray
    block_words: np.ndarray
    checksums: np.ndarray
    words: np.ndarray


def encode_ids(ids: np.ndarray, block_ids: int = BLOCK_IDS) -> CodedIds:
    """Compress a non-empty array of token ids with a vocabulary size of up to two million."""
    frequencies = _scaled_frequencies(ids)
    blocks = np.split(ids, range(block_ids, len(ids), block_ids))
    step_matrices = (
        _to_step_matrix(blocks[group], len(blocks[0]))
        for group in _group_blocks(len(blocks))
    )
    words, word_counts = zip(
        *(_encode_blocks(step_matrix, frequencies) for step_matrix in step_matrices)
    )
    alphabet = np.flatnonzero(frequencies)
    fields = (
        alphabet,
        frequencies[alphabet],
        [len(block) for block in blocks],
        np.concatenate(word_counts),
        [zlib.crc32(block.astype("<u4")) for block in blocks],
        np.concatenate(words),
    )
    return CodedIds(*(np.asarray(field, "<u4") for field in fields))


def decode_ids(encoded: CodedIds) -> np.ndarray:
    """Decompress token ids. Raises ValueError listing any blocks that fail checksum validation."""
    offsets = counts_to_offsets(encoded.block_words)
    n_steps = int(encoded.block_ids[0])
    ids = np.empty(encoded.block_ids.sum(), "<u4")
    blocks = np.split(ids, counts_to_offsets(encoded.block_ids)[1:-1])
    for group in _group_blocks(len(blocks)):
        for block, ranks in zip(
            blocks[group],
            _decode_blocks(encoded, offsets[group.start : group.stop + 1], n_steps),
        ):
            block[:] = encoded.alphabet.take(ranks[: len(block)])
    if corrupt_blocks := [
        i for i, block in enumerate(blocks) if zlib.crc32(block) != encoded.checksums[i]
    ]:
        raise ValueError(f"the blocks {corrupt_blocks} fail their checksum")
    return ids


class _ContextMixer:
    """Adaptive model state for blocks coded in lockstep. Two-row arrays hold order 1 and order 2."""

    # Number of weight sets, selected by both orders' hits on the last two ids and whether their predictions agree.
    SITUATIONS = 32

    def __init__(self, n_blocks: int, frequencies: np.ndarray):
        self.frequencies = frequencies.astype(np.int32)
        self.starts = counts_to_offsets(frequencies).astype(np.int32)
        self.hashes = (
            (self.starts.view(np.uint32) * np.uint32(0x9E3779B1)) >> (32 - CONTEXT_BITS)
        ).view(np.int32)
        self.frequency_bits = int(self.starts[-1]).bit_length() - 1
        self.probability_bits = min(self.frequency_bits + SPARE_BITS, LOW_BITS)
        self.tables = np.arange(2 * n_blocks, dtype=np.int32).reshape(2, n_blocks)
        self.blocks = self.tables[0]
        self.contexts = np.zeros_like(self.tables)
        self.record = np.zeros(n_blocks, np.uint8)
        # Most blocks use the same few contexts and weight sets, so store each one contiguously for cache locality.
        self.successors = np.zeros(self.tables.size << CONTEXT_BITS, np.int32)
        self.all_weights = np.full(
            (2, self.SITUATIONS * n_blocks), MAX_WEIGHT // 8, np.int32
        )

    def predict(self, width: np.ndarray) -> None:
        """Allocate the range: give each of the two predictions extra probability and split the rest by frequency."""
        self.context_cells = (self.tables + self.contexts * self.tables.size).astype(
            np.intp
        )
        self.guesses = _gather(self.successors, self.context_cells)
        weight_sets = (
            self.record
            + self.record
            + (self.guesses[0] == self.guesses[1]).view(np.uint8)
        )
        self.weight_cells = (
            self.blocks + weight_sets.astype(np.int32) * len(self.blocks)
        ).astype(np.intp)
        self.weights = _gather(self.all_weights, self.weight_cells)
        self.scale, self.extras = width >> self.probability_bits, self.weights << (
            self.probability_bits - WEIGHT_BITS
        )
        self.unit = (
            (1 << self.probability_bits) - self.extras[0] - self.extras[1]
        ) >> self.frequency_bits

    def place_of(self, code: np.ndarray) -> np.ndarray:
        """Map each code value to a cumulative frequency by subtracting the extra probability mass below it."""
        code = (code // self.scale).astype(np.int32)
        distances = code - self.unit * self.guesses
        second_is_lower = self.guesses[1] < self.guesses[0]
        distances[0] -= self.extras[1] * second_is_lower
        distances[1] -= self.extras[0] * ~second_is_lower
        extra_below = np.minimum(np.maximum(distances, 0), self.extras)
        # Float64 division vectorizes and is precise enough to floor the quotient of 32-bit integers correctly.
        return ((code - extra_below[0] - extra_below[1]) / self.unit).astype(np.intp)

    def advance(self, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the subrange offset and width for each frequency table index in `ranks`, and update the model."""
        symbols = _gather(self.starts, ranks)
        frequencies = _gather(self.frequencies, ranks)
        is_hit = (self.guesses == symbols).view(np.uint8)
        hits = is_hit.astype(np.int32)
        below = self.extras * (self.guesses < symbols).view(np.uint8).astype(np.int32)
        boost = self.extras * hits
        offset = self.unit * symbols + below[0] + below[1]
        width = self.unit * frequencies + boost[0] + boost[1]
        self.record = (4 * self.record + is_hit[1] + is_hit[1] + is_hit[0]) & (
            self.SITUATIONS // 2 - 1
        )
        self._learn(symbols, hits, _gather(self.hashes, ranks))
        return self.scale * offset, self.scale * width

    def _learn(
        self, symbols: np.ndarray, hits: np.ndarray, symbol_hashes: np.ndarray
    ) -> None:
        """Shift weight to the highest order that predicted correctly, and record each context's successor."""
        hits[0] &= ~hits[1]
        self.weights += (hits * MAX_WEIGHT - self.weights) >> LEARNING_SHIFT
        for order in range(2):
            self.all_weights[order][self.weight_cells] = self.weights[order]
            self.successors[self.context_cells[order]] = symbols
        self.contexts[1] = (5 * self.contexts[0] + symbol_hashes) & (
            (1 << CONTEXT_BITS) - 1
        )
        self.contexts[0] = symbol_hashes


def _gather(table: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return `table[..., indices]`, skipping NumPy's bounds-checking pass."""
    return table.take(indices, -1, None, "wrap")


def _scaled_frequencies(ids: np.ndarray) -> np.ndarray:
    """Return per-id frequencies that sum to a power of two and are positive for every id that occurs."""
    counts = np.zeros(int(ids.max()) + 1, np.int64)
    np.add.at(counts, ids, 1)
    n_distinct = int(np.count_nonzero(counts))
    bits = max(n_distinct.bit_length() + 3, 18)
    if bits > MAX_FREQUENCY_BITS:
        raise ValueError(
            f"{n_distinct} distinct ids are more than the coder can tell apart"
        )
    frequencies = counts * ((1 << bits) - n_distinct) // len(ids) + (counts > 0)
    frequencies[counts.argmax()] += (1 << bits) - frequencies.sum()
    return frequencies


def _group_blocks(n_blocks: int) -> list[slice]:
    """Split the blocks into evenly sized groups to code in lockstep."""
    n_groups = -(-n_blocks // BLOCKS_IN_STEP)
    return [
        slice(n_blocks * group // n_groups, n_blocks * (group + 1) // n_groups)
        for group in range(n_groups)
    ]


def _to_step_matrix(blocks: list[np.ndarray], n_steps: int) -> np.ndarray:
    """Stack blocks into an (n_steps, n_blocks) matrix, padding a short final block with its last id."""
    last_block = np.pad(blocks[-1], (0, n_steps - len(blocks[-1])), "edge")
    return _tiled_transpose(np.stack([*blocks[:-1], last_block]))


def _encode_blocks(
    step_matrix: np.ndarray, frequencies: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Encode a group of blocks and return their concatenated words and per-block word counts."""
    n_steps, n_blocks = step_matrix.shape
    mixer = _ContextMixer(n_blocks, frequencies)
    low, width = np.zeros(n_blocks, np.int64), np.full(n_blocks, FULL_RANGE)
    words = np.zeros((n_steps + 2, n_blocks), np.int64)
    word_counts = np.zeros(n_blocks, np.int64)

    def renormalize(block_indices: np.ndarray) -> None:
        pending = low[block_indices]
        n_written = word_counts[block_indices]
        words.ravel()[n_written * n_blocks + block_indices] = pending >> LOW_BITS
        low[block_indices], word_counts[block_indices] = (
            pending & ((1 << LOW_BITS) - 1)
        ) << WORD_BITS, n_written + 1
        width[block_indices] <<= WORD_BITS

    for ids in step_matrix:
        mixer.predict(width)
        offset, width = mixer.advance(ids.astype(np.intp))
        low += offset
        renormalize((width < 1 << LOW_BITS).nonzero()[0])
    for _ in range(2):
        renormalize(np.arange(n_blocks))

    del mixer
    max_words = word_counts.max()
    # Propagate carries: any overflow beyond 32 bits is added to the previous word.
    for i in range(max_words - 1, 0, -1):
        words[i - 1] += words[i] >> WORD_BITS
    return (
        _tiled_transpose(words[:max_words].astype("<u4"))[
            np.arange(max_words) < word_counts[:, None]
        ],
        word_counts,
    )


def _decode_blocks(encoded: CodedIds, offsets: np.ndarray, n_steps: int) -> np.ndarray:
    """Decode the blocks delimited by the word `offsets`, returning one row of alphabet indices per block."""
    frequencies = encoded.frequencies.astype(np.int32)
    rank_lookup = np.repeat(
        np.arange(len(frequencies), dtype=np.min_scalar_type(len(frequencies))),
        frequencies,
    )
    words = encoded.words[offsets[0] : offsets[-1]]
    cursors = offsets[:-1] - offsets[0]
    # The range is two bits narrower than two words, so each refill straddles a word boundary.
    refill_words = (words[:-1] << LOW_BITS) | (words[1:] >> (WORD_BITS - LOW_BITS))
    code = (words[cursors].astype(np.int64) << LOW_BITS) | refill_words[cursors]
    mixer = _ContextMixer(len(cursors), frequencies)
    width = np.full(len(cursors), FULL_RANGE)
    ranks = np.empty((n_steps, len(cursors)), rank_lookup.dtype)

    for step in range(n_steps):
        mixer.predict(width)
        ranks[step] = rank_lookup.take(mixer.place_of(code), mode="clip")
        offset, width = mixer.advance(ranks[step].astype(np.intp))
        code -= offset
        to_refill = (width < 1 << LOW_BITS).nonzero()[0]
        cursors[to_refill] = next_cursors = cursors[to_refill] + 1
        code[to_refill] = (code[to_refill] << WORD_BITS) | refill_words.take(
            next_cursors, mode="clip"
        )
        width[to_refill] <<= WORD_BITS
    return _tiled_transpose(ranks)


def _tiled_transpose(matrix: np.ndarray) -> np.ndarray:
    """Return a contiguous transpose, copying in tiles that fit in the CPU cache."""
    result = np.empty(matrix.shape[::-1], matrix.dtype)
    for start in range(0, len(matrix), 16):
        result[:, start : start + 16] = matrix[start : start + 16].T
    return result

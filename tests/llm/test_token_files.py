"""Lossless round-trip tests for the range coder and token files, checked against the reference tokenizer."""

import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from roadlag.llm import token_files
from roadlag.llm.queries import tokenized_documents
from roadlag.llm.range_coder import BLOCK_IDS, decode_ids, encode_ids
from roadlag.llm.token_files import DEFAULT_TOKENIZER, read_tokens, write_tokens
from roadlag.llm.tokenizing import TokenizerDefinition
from tests.compare import collect_sorted
from tests.llm.corpus import DOCUMENT_SCHEMA, generate_text, read_parquet_rows, table

FRAGMENTS = [
    *" \n\t.,'!7aZé\x1c\x85\xa0\u2003\u3000中😀",
    "  ",
    "'s",
    " the",
    " à",
    "×",
    "<|endoftext|>",
]
FRAGMENTS += [*"\r\0#|-í", "\n\n", "\nThe", "\nÉ", "'ll"]


def get_tokenizer_path(name: str = DEFAULT_TOKENIZER) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path())


@pytest.fixture(scope="module")
def encode_by_word():
    definition = TokenizerDefinition.read(get_tokenizer_path())
    assert definition.is_plain
    return definition.load()


def bits_per_id(ids: np.ndarray) -> float:
    return 32 * len(encode_ids(ids.ravel()).words) / ids.size


def reference_token_layout(tokenizer: Tokenizer, docs: list[tuple]) -> list[tuple]:
    rows, offset = [], 0
    for doc_id, text in docs:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        rows.append((doc_id, offset, len(ids), zlib.crc32(np.array(ids, "<u4")), ids))
        offset += len(ids)
    return rows


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 2, 50_256, 200_000]), min_size=1, max_size=300),
    st.integers(1, 100),
)
def test_coder_round_trips_arbitrary_ids(ids, block_size):
    assert decode_ids(encode_ids(np.array(ids), block_size)).tolist() == ids


def test_coder_round_trips_many_blocks_of_common_and_rare_ids():
    ids = np.random.default_rng(1).zipf(1.2, 300_000) % 60_000
    assert np.array_equal(decode_ids(encode_ids(ids, 64)), ids)


def test_coder_round_trips_largest_vocabulary_with_skewed_model():
    rare_ids = np.arange(1, 2_000_001).reshape(-1, 1000)
    ids = np.hstack([np.zeros((len(rare_ids), 200), int), rare_ids]).ravel()
    assert np.array_equal(decode_ids(encode_ids(ids)), ids)


@pytest.mark.parametrize("kind", [np.uint8, np.uint16, np.int64])
def test_encoding_is_independent_of_input_dtype(kind):
    ids = np.random.default_rng(4).integers(0, 256, 1050)
    assert all(
        map(
            np.array_equal,
            encode_ids(ids.astype(kind), 100),
            encode_ids(ids.astype("<u4"), 100),
        )
    )


def test_block_decodes_independently():
    ids = np.random.default_rng(5).zipf(1.5, 500) % 999
    encoded = encode_ids(ids, 100)
    block_metadata = {
        name: getattr(encoded, name)[2:3]
        for name in ("block_ids", "block_words", "checksums")
    }
    words = np.split(encoded.words, np.cumsum(encoded.block_words))[2]
    assert np.array_equal(
        decode_ids(encoded._replace(words=words, **block_metadata)), ids[200:300]
    )


def test_each_context_order_improves_compression():
    rng = np.random.default_rng(2)
    first, second = rng.integers(0, 8, (2, 4096))
    assert bits_per_id(first) == pytest.approx(3, abs=0.15)
    # An order-0 (frequency-only) model would need 4 bits per id for the pairs and 4.6 for the triples.
    assert bits_per_id(np.stack([first, first + 8], axis=1)) < 2.6
    assert (
        bits_per_id(np.stack([first, second + 8, (first + second) % 8 + 16], axis=1))
        < 3.8
    )


def test_corruption_is_detected_and_isolated_to_its_block():
    encoded = encode_ids(np.random.default_rng(3).integers(0, 999, 500), 100)
    # Deliberately corrupt one word of the third block.
    encoded.words[encoded.block_words[:2].sum() + 5] ^= 1 << 20
    with pytest.raises(ValueError, match=r"blocks \[2\] fail"):
        decode_ids(encoded)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=8,
    )
)
@example(texts=["", "end\n\n", "next"])
def test_encoding_by_distinct_word_matches_reference_tokenizer(
    tokenizer, encode_by_word, texts
):
    ids, offsets = encode_by_word(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        tokenizer.encode(text).ids for text in texts
    ]


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_edge_case_documents_round_trip_in_order_across_segments_files_and_shards(
    spark, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(token_files, "SEGMENT_BYTES", 3000)
    docs = [
        (-5, None),
        (0, ""),
        (1, "twice"),
        (1, "twice"),
        (2, generate_text(40_000, 0)),
    ]
    docs += [(doc_id, generate_text(doc_id, doc_id)) for doc_id in range(10, 130)] + [
        (None, "no id")
    ]
    size_options = {"block_ids": 128, "file_bytes": 6000, "shard_bytes": 25_000}
    write_tokens(
        table(spark, docs[::-1]),
        str(tmp_path),
        get_tokenizer_path(name),
        **size_options,
    )
    filenames = [path.name for path in tmp_path.glob("*.tokens")]
    assert len(filenames) > len({filename[:10] for filename in filenames}) > 1
    assert collect_sorted(read_tokens(spark, str(tmp_path))) == reference_token_layout(
        Tokenizer.from_file(get_tokenizer_path(name)), docs
    )


def test_files_are_independent_of_batch_size_and_support_out_of_vocabulary_end_id(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(token_files, "SEGMENT_BYTES", 3000)
    docs_df = table(
        spark,
        [(0, "")]
        + [(doc_id, generate_text(doc_id, doc_id)) for doc_id in range(1, 70)],
    )
    for batch_bytes in (200, 1 << 20):
        monkeypatch.setattr(token_files, "BATCH_BYTES", batch_bytes)
        write_tokens(
            docs_df, str(tmp_path / str(batch_bytes)), end_id=70_000, block_ids=128
        )
    first_output, second_output = (
        [path.read_bytes() for path in sorted(folder.glob("*.tokens"))]
        for folder in tmp_path.iterdir()
    )
    assert first_output == second_output
    assert [
        row.ids[-1] for row in read_tokens(spark, str(tmp_path / "200")).collect()
    ] == [70_000] * 70


def test_empty_input_writes_no_tokens(spark, tmp_path):
    write_tokens(table(spark, []), str(tmp_path))
    assert read_tokens(spark, str(tmp_path)).count() == 0


def test_tokenized_documents_query_matches_reference(spark, tiny_data, tokenizer):
    expected = reference_token_layout(
        tokenizer, sorted(read_parquet_rows(tiny_data, "documents", DOCUMENT_SCHEMA))
    )
    assert collect_sorted(tokenized_documents(spark, tiny_data)) == [
        row[:4] for row in expected
    ]

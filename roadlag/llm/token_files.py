"""Tokenize documents into compressed binary files, sorted by doc_id or a custom key, and read them back.

A file is a sequence of segments, each containing only complete documents:

    "TID2", index bytes, word count     4 bytes and two little-endian uint32
    index                               zlib-compressed NumPy arrays: the document ids, their null mask,
                                        the token counts, and every `CodedIds` field except the last
    words                               the range-coded blocks, as little-endian uint32
"""

import io
import itertools
import os
import struct
import zlib
from collections.abc import Callable, Iterator
from functools import partial
from operator import itemgetter
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from roadlag.llm.arrays import (
    counts_to_offsets,
    build_list_array,
    slice_batches,
    unpack_strings,
)
from roadlag.llm.range_coder import BLOCK_IDS, CodedIds, decode_ids, encode_ids
from roadlag.llm.shards import (
    FILE_BYTES,
    SHARD_BYTES,
    Frame,
    partition_by_key_range,
    read_shards,
    write_shards,
)
from roadlag.llm.tables import KEY_COLUMNS, build_key_exprs, settle
from roadlag.llm.tokenizing import EncodedBatch, TokenizerDefinition
from roadlag.session import overridden

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Approximate text bytes per batch that a task receives and tokenizes, and per range-coded segment.
BATCH_BYTES = 2 << 20
SEGMENT_BYTES = 14 << 20

_MAGIC = b"TID2"
_HEADER_FORMAT = "<4sII"
_DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str | None = None,
    end_id: int = 0,
    block_ids: int = BLOCK_IDS,
    file_bytes: int = FILE_BYTES,
    shard_bytes: int = SHARD_BYTES,
    order: str = "doc_id",
    sizes: DataFrame | None = None,
) -> None:
    """Write each (doc_id, text) row's token ids, followed by `end_id`, sorted ascending by the integer key `order`.

    `tokenizer_file` is a tokenizers JSON file, shipped to the executors; the default is in `$TOKENIZER_DIR`.
    Null and empty texts produce only `end_id`, and long texts are not truncated.
    Null keys sort last. Rows with the same key are all written, with ties broken deterministically by their texts.
    Other columns are ignored, and empty input produces a manifest with no files.

    Shard boundaries are computed in an initial pass over `docs`. If `docs` is expensive to compute, skip that pass by
    supplying `sizes` with each row's `order` and n_bytes. It affects only file boundaries, never the data written.
    """
    tokenizer_path = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER
    )
    texts = docs.selectExpr(
        *build_key_exprs(order),
        "bigint(doc_id) AS doc_id",
        "coalesce(text, '') AS text",
    )
    if sizes is None:
        sizes = settle(
            texts.selectExpr(*KEY_COLUMNS, "octet_length(text) + 16L AS n_bytes"),
            "sizes",
        )
    else:
        sizes = sizes.selectExpr(
            *build_key_exprs(order, content="n_bytes"), "n_bytes + 16L AS n_bytes"
        )
    shards = (
        partition_by_key_range(texts, sizes, shard_bytes)
        .sortWithinPartitions(*KEY_COLUMNS)
        .select("doc_id", "text")
    )
    encode = partial(
        _encode_segments,
        definition=TokenizerDefinition.read(tokenizer_path),
        end_id=end_id,
        block_ids=block_ids,
    )
    with overridden(
        docs.sparkSession,
        "spark.sql.execution.arrow.maxBytesPerBatch",
        str(BATCH_BYTES),
    ):
        write_shards(shards, folder, ".tokens", encode, file_bytes)


def read_tokens(spark: SparkSession, folder: str, with_ids: bool = True) -> DataFrame:
    """Read the output of `write_tokens` as doc_id, start, n_tokens, ids_crc32 and, optionally, ids.

    start is the document's global token offset, and ids_crc32 is the checksum of its token ids as
    little-endian uint32. A corrupt file fails the job.
    """
    schema = f"{_DOCUMENT_SCHEMA}, ids array<int>" if with_ids else _DOCUMENT_SCHEMA
    return read_shards(
        spark, folder, partial(_read_documents, with_ids=with_ids), schema
    )


def _encode_segments(
    batches: Iterator[pa.RecordBatch],
    definition: TokenizerDefinition,
    end_id: int,
    block_ids: int,
) -> Iterator[Frame]:
    tokenize = definition.load()
    for _, numbered_batches in itertools.groupby(
        _assign_segment_numbers(batches), itemgetter(0)
    ):
        yield _encode_segment(
            map(itemgetter(1), numbered_batches), tokenize, end_id, block_ids
        )


def _encode_segment(
    batches: Iterator[pa.RecordBatch],
    tokenize: Callable[[pa.Array], EncodedBatch],
    end_id: int,
    block_ids: int,
) -> Frame:
    """Encode one segment. To save memory, tokenize batch by batch and keep only the ids, in the smallest dtype."""

    def tokenize_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        token_ids, offsets = tokenize(batch["text"])
        token_ids = np.insert(
            token_ids.astype(np.min_scalar_type(token_ids.max(initial=end_id))),
            offsets[1:],
            end_id,
        )
        token_counts = np.diff(offsets) + np.int64(1)
        return (
            np.array(batch["doc_id"].fill_null(0)),
            np.array(batch["doc_id"].is_null()),
            token_counts,
            token_ids,
        )

    *doc_fields, token_ids = map(np.concatenate, zip(*map(tokenize_batch, batches)))
    pa.default_memory_pool().release_unused()
    *coder_fields, words = encode_ids(token_ids, block_ids)
    index_buffer = io.BytesIO()
    for field in (*doc_fields, *coder_fields):
        np.save(index_buffer, np.asarray(field))
    index = zlib.compress(index_buffer.getvalue())
    return Frame(
        struct.pack(_HEADER_FORMAT, _MAGIC, len(index), len(words))
        + index
        + words.tobytes(),
        len(token_ids),
    )


def _assign_segment_numbers(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield (segment number, batch slice) pairs. Segment boundaries are independent of the input batching."""
    segment_number, remaining_bytes = 0, SEGMENT_BYTES
    for batch in slice_batches(batches, "text", BATCH_BYTES):
        while len(batch):
            cumulative_bytes = unpack_strings(batch["text"])[1] + 16 * np.arange(
                len(batch) + 1
            )
            n_rows = min(np.searchsorted(cumulative_bytes, remaining_bytes), len(batch))
            yield segment_number, batch.slice(0, n_rows)
            batch = batch.slice(n_rows)
            remaining_bytes = remaining_bytes - cumulative_bytes[n_rows]
            if remaining_bytes <= 0:
                segment_number = segment_number + 1
                remaining_bytes = SEGMENT_BYTES


def _read_documents(
    stream: BinaryIO, entry: dict, with_ids: bool
) -> Iterator[pa.RecordBatch]:
    segment_offset = entry["first_item"]
    while header := stream.read(struct.calcsize(_HEADER_FORMAT)):
        magic, index_bytes, n_words = struct.unpack(_HEADER_FORMAT, header)
        if magic != _MAGIC:
            raise ValueError(f"{entry['name']} is not a file of token ids")
        index_buffer = io.BytesIO(zlib.decompress(stream.read(index_bytes)))
        doc_ids, is_null, token_counts = (np.load(index_buffer) for _ in range(3))
        coder_fields = [np.load(index_buffer) for _ in CodedIds._fields[:-1]]
        token_ids = decode_ids(
            CodedIds(*coder_fields, np.frombuffer(stream.read(4 * n_words), "<u4"))
        )
        offsets = counts_to_offsets(token_counts)
        columns = {
            "doc_id": pa.array(doc_ids, mask=is_null),
            "start": segment_offset + offsets[:-1],
            "n_tokens": token_counts,
            "ids_crc32": [
                zlib.crc32(token_ids[start:stop])
                for start, stop in itertools.pairwise(offsets.tolist())
            ],
        }
        if with_ids:
            columns["ids"] = build_list_array(token_ids.view(np.int32), offsets)
        yield pa.record_batch(columns)
        segment_offset += len(token_ids)

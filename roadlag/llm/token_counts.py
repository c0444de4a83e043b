"""Count tokens per document, using a persistent cache so that no text is tokenized twice.

Each count is keyed by two digests: one of the normalised text and one of the tokenizer version. A run joins the
document digests against the cache, deduplicates and tokenizes the cache misses, and appends their counts.
Equal digests always have equal counts, so interrupted, repeated and concurrent appends are safe.
"""

import hashlib
import importlib.metadata
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from roadlag.llm.arrays import slice_batches
from roadlag.llm.tables import settle
from roadlag.llm.token_files import DEFAULT_TOKENIZER
from roadlag.llm.tokenizing import TokenizerDefinition
from roadlag.operators.skew import lookup
from roadlag.storage.paths import SharedPath

# Approximate number of text bytes that a task tokenizes at a time.
SLICE_BYTES = 8 << 20

_LIBRARY_BY_EXTENSION = {".json": "tokenizers", ".model": "sentencepiece"}
_COUNTS_SCHEMA = "digest binary, n_tokens bigint"


def count_tokens(
    docs: DataFrame,
    cache_folder: str,
    tokenizer_file: str | None = None,
    content: str = "text",
) -> DataFrame:
    """Return doc_id, n_bytes, n_tokens and was_cached (counted by an earlier run) for each (doc_id, text) row.

    `tokenizer_file` is a tokenizers .json file or a sentencepiece .model file; the default is in `$TOKENIZER_DIR`.
    No special tokens, truncation or padding are applied. `content` is an SQL expression for the training text,
    such as `trim(text)`; rows where it has the same value share one cache entry.
    The cache is plain Parquet with one subfolder per tokenizer version, and is created if it does not exist.

    Nulls are normalised to the empty string, which has 0 tokens, and invalid UTF-8 to replacement characters.
    Long texts are counted in full. Duplicate rows and rows with null ids are preserved. Other columns are ignored,
    and empty input returns no rows.
    """
    tokenizer = _Tokenizer.read(
        tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    cache_path = (
        SharedPath(docs.sparkSession, cache_folder) / f"tokenizer={tokenizer.version()}"
    )
    cache_path.make_folder()

    def read_cache() -> DataFrame:
        return docs.sparkSession.read.schema(_COUNTS_SCHEMA).parquet(str(cache_path))

    texts = docs.selectExpr(
        "doc_id", f"make_valid_utf8(coalesce({content}, '')) AS text"
    )
    texts = texts.selectExpr("*", "unhex(sha2(text, 256)) AS digest")
    doc_digests = settle(
        texts.selectExpr("doc_id", "digest", "bigint(octet_length(text)) AS n_bytes"),
        "digests",
    )
    cache_misses = settle(
        doc_digests.select("digest")
        .distinct()
        .join(read_cache(), "digest", "left_anti"),
        "misses",
    )
    if not cache_misses.isEmpty():
        # Deduplicate before the shuffle. When there are few cache misses, Spark filters the texts first.
        uncached_texts = (
            texts.select("digest", "text")
            .dropDuplicates(["digest"])
            .join(cache_misses, "digest", "left_semi")
        )
        uncached_texts.mapInArrow(
            partial(_count_batch_tokens, tokenizer=tokenizer), _COUNTS_SCHEMA
        ).write.parquet(str(cache_path), mode="append")

    counts = read_cache().join(
        doc_digests.select("digest").distinct(), "digest", "left_semi"
    )
    counts = counts.groupBy("digest").agg(F.min("n_tokens").alias("n_tokens"))
    counts = counts.join(
        cache_misses.selectExpr("digest", "true AS was_missing"), "digest", "left"
    )
    return lookup(doc_digests, counts, ["digest"]).selectExpr(
        "doc_id", "n_bytes", "n_tokens", "was_missing IS NULL AS was_cached"
    )


@dataclass(frozen=True)
class _Tokenizer:
    """The contents of a tokenizer file, shipped to the executors, and the name of the library that loads it."""

    library: str
    data: bytes

    @classmethod
    def read(cls, path: str) -> "_Tokenizer":
        if Path(path).suffix not in _LIBRARY_BY_EXTENSION:
            raise ValueError(f"{path} is neither a .json nor a .model file")
        return cls(_LIBRARY_BY_EXTENSION[Path(path).suffix], Path(path).read_bytes())

    def version(self) -> str:
        """Hash everything that can affect a count: the file contents (not the file name) and the library version."""
        library_version = f"{self.library} {importlib.metadata.version(self.library)}\n"
        return hashlib.sha256(library_version.encode() + self.data).hexdigest()

    def counter(self) -> Callable[[pa.Array], np.ndarray | list[int]]:
        if self.library == "sentencepiece":
            processor = SentencePieceProcessor(model_proto=self.data)
            return lambda texts: [len(processor.encode(text.as_py())) for text in texts]
        encode = TokenizerDefinition.of(self.data.decode()).load()
        return lambda texts: np.diff(encode(texts)[1])


def _count_batch_tokens(
    batches: Iterator[pa.RecordBatch], tokenizer: _Tokenizer
) -> Iterator[pa.RecordBatch]:
    count_fn = None
    for batch in slice_batches(batches, "text", SLICE_BYTES):
        count_fn = count_fn or tokenizer.counter()
        yield pa.record_batch(
            {
                "digest": batch["digest"],
                "n_tokens": pa.array(count_fn(batch["text"]), pa.int64()),
            }
        )

"""Read and write directories of ordered binary shards, with deterministic output and atomic commits.

Tasks write each file to a temporary path and rename it using its content hash, so task retries are
idempotent. A directory is committed once its manifest exists, and readers only open the files it lists.
Tasks access the directory through PyArrow, so it can be a mounted path, HDFS, S3 or GCS.
"""

import hashlib
import itertools
import json
import uuid
from collections.abc import Callable, Iterable, Iterator
from typing import BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import aggregate, expr, from_json, get, lit, struct, when

from roadlag.functions import real
from roadlag.llm.arrays import run_start_mask
from roadlag.llm.tables import KEY_COLUMNS
from roadlag.storage.paths import SharedPath, as_uri

SHARD_BYTES = 48 << 20
FILE_BYTES = 256 << 20

# Shards shrink (down to 1 MB) to reach MIN_SHARDS, and grow to stay within MAX_SHARDS, which bounds the key sample.
MIN_SHARDS, MAX_SHARDS = 4, 1 << 15
SAMPLES_PER_SHARD = 32

MANIFEST_SCHEMA = "shard bigint, part bigint, name string, n_bytes bigint, n_items bigint, sha256 string"


class Frame(NamedTuple):
    """A payload that must not be split across files, and the number of records or ids it holds."""

    data: bytes
    n_items: int


def partition_by_key_range(
    df: DataFrame, row_sizes: DataFrame, shard_bytes: int
) -> DataFrame:
    """Range-partition `df` by ascending key into partitions of about `shard_bytes` each.

    `row_sizes` holds the key columns and n_bytes. Spark's built-in range partitioner resamples on every
    run; sampling by hash instead makes the boundaries depend only on the data.
    """
    boundaries = _sample_shard_boundaries(row_sizes, shard_bytes)[1:]
    boundaries_col = from_json(
        lit(json.dumps(boundaries)), "array<struct<doc_key: bigint, text_key: bigint>>"
    )
    steps = lit([1 << power for power in range(len(boundaries).bit_length(), -1, -1)])

    def bisect(acc: Column, step: Column) -> Column:
        return when(
            get(boundaries_col, acc + step - 1) <= struct(*KEY_COLUMNS), acc + step
        ).otherwise(acc)

    return df.repartitionById(len(boundaries) + 1, aggregate(steps, lit(0), bisect))


def write_shards(
    shards: DataFrame,
    output_dir: str,
    suffix: str,
    encode: Callable[[Iterator[pa.RecordBatch]], Iterable[Frame]],
    file_bytes: int,
    build_header: Callable[[str], bytes] = lambda stem: b"",
) -> None:
    """Encode each partition into frames and write them, rolling over to a new file once one reaches `file_bytes`.

    Raises FileExistsError if the directory is already committed. An interrupted write can be rerun in place.
    """
    output_path = SharedPath(shards.sparkSession, output_dir)
    if (output_path / "manifest").exists():
        raise FileExistsError(f"{output_dir} already holds committed files")
    output_path.make_folder()
    output_uri = as_uri(output_path.absolute())

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        frames = iter(encode(batches))
        for part, first_frame in enumerate(frames):
            stem = f"part-{shard:05d}-{part:05d}"
            frame_with_header = first_frame._replace(
                data=build_header(stem) + first_frame.data
            )
            entry = _write_file(
                output_uri,
                stem,
                suffix,
                itertools.chain([frame_with_header], frames),
                file_bytes,
            )
            yield pa.RecordBatch.from_pylist([{"shard": shard, "part": part, **entry}])

    temp_manifest = output_path / f"_manifest-{uuid.uuid4().hex}.tmp"
    shards.mapInArrow(write_partition, MANIFEST_SCHEMA).write.json(str(temp_manifest))
    temp_manifest.move_to(output_path / "manifest")


def read_manifest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read a committed directory's manifest and add first_item, the total item count of all preceding files."""
    manifest = spark.read.schema(MANIFEST_SCHEMA).json(
        str(SharedPath(spark, input_dir) / "manifest"), mode="FAILFAST"
    )
    return manifest.selectExpr(
        "*", "sum(n_items) OVER (ORDER BY shard, part) - n_items AS first_item"
    )


def read_shards(
    spark: SparkSession,
    input_dir: str,
    decode: Callable[[BinaryIO, dict], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Read the files in the manifest, one task per file, calling `decode` on each stream and its manifest entry."""
    input_uri = as_uri(SharedPath(spark, input_dir).absolute())

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(input_uri)
        for entry in itertools.chain.from_iterable(
            batch.to_pylist() for batch in batches
        ):
            with fs.open_input_file(f"{root}/{entry['name']}") as stream:
                if stream.size() != entry["n_bytes"]:
                    raise ValueError(
                        f"{entry['name']} has {stream.size()} bytes instead of {entry['n_bytes']}"
                    )
                yield from decode(stream, entry)

    manifest = read_manifest(spark, input_dir)
    return manifest.repartition(max(manifest.count(), 1)).mapInArrow(
        read_partition, schema
    )


def _sample_shard_boundaries(row_sizes: DataFrame, shard_bytes: int) -> list[dict]:
    """Return the start key of each shard, estimated from a sample weighted by row size."""
    total_bytes = row_sizes.selectExpr("sum(n_bytes)").first()[0] or 0
    shard_bytes = max(
        min(shard_bytes, max(total_bytes / MIN_SHARDS, 1 << 20)),
        total_bytes / MAX_SHARDS,
    )
    bytes_per_sample = real(shard_bytes / SAMPLES_PER_SHARD)
    sample = (
        row_sizes.filter(
            f"(xxhash64({', '.join(KEY_COLUMNS)}) / {real(2**64)} + 0.5D) * {bytes_per_sample} < n_bytes"
        )
        .groupBy(*KEY_COLUMNS)
        .agg(expr(f"sum(greatest(n_bytes, ceil({bytes_per_sample}))) AS stands_for"))
        .toArrow()
        .sort_by([(name, "ascending") for name in KEY_COLUMNS])
    )
    weights = sample["stands_for"].to_numpy()
    return (
        sample.select(KEY_COLUMNS)
        .filter(run_start_mask((np.cumsum(weights) - weights) // shard_bytes))
        .to_pylist()
    )


def _write_file(
    output_uri: str, stem: str, suffix: str, frames: Iterator[Frame], file_bytes: int
) -> dict:
    """Write frames to a temporary file until it reaches `file_bytes`, rename it, and return its manifest entry."""
    fs, root = FileSystem.from_uri(output_uri)
    temp_path = f"{root}/_{stem}-{uuid.uuid4().hex}.tmp"
    digest, n_bytes, n_items = hashlib.sha256(), 0, 0
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        for frame in frames:
            stream.write(frame.data)
            digest.update(frame.data)
            n_bytes, n_items = n_bytes + len(frame.data), n_items + frame.n_items
            if n_bytes >= file_bytes:
                break
    filename = f"{stem}-{digest.hexdigest()[:16]}{suffix}"
    fs.move(temp_path, f"{root}/{filename}")
    return {
        "name": filename,
        "n_bytes": n_bytes,
        "n_items": n_items,
        "sha256": digest.hexdigest(),
    }

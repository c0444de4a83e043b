"""Convert a table of documents into training tokens: filter, deduplicate, decontaminate, mix and encode.

Each stage consumes the full output of the previous one. All but the last preserve their input columns,
regardless of column names, and empty input produces empty output. See each operator's docstring for how it
handles nulls, blank and long texts, and duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession

from roadlag.llm.decontamination import drop_contaminated
from roadlag.llm.mixing import interleave_sources, plan_mix
from roadlag.llm.near_duplicates import drop_near_duplicates
from roadlag.llm.quality import drop_low_quality
from roadlag.llm.queries import SOURCE_WEIGHT
from roadlag.llm.tables import read_table, settle
from roadlag.llm.token_files import read_tokens, write_tokens
from roadlag.storage.paths import allocate_scratch_folder, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule or come from a source where most documents fail."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest doc_id per near-duplicate cluster, using a 0.8 similarity threshold on 5-word shingles."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from `benchmark.parquet` in `sf_dir`."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. Each document appears zero to three times with the same id."""
    return plan_mix(docs, SOURCE_WEIGHT).repeat_documents(docs)


def encode_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write token files in training order to `folder` (default: scratch space) and return a listing of their contents."""
    folder = folder or str(allocate_scratch_folder(spark, "tokens"))
    ordered = interleave_sources(docs)
    write_tokens(ordered.rows, folder, order="place", sizes=ordered.sizes)
    return read_tokens(spark, folder, with_ids=False)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("source_mix", mix_sources),
    ("token_files", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Take `documents.parquet` through all stages, with a Parquet table between any two, into token files."""
    *filters, (_, encode) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in filters:
        with scratch_scope():
            docs = settle(stage(spark, docs, sf_dir), name, outlives_scope=True)
    return encode(spark, docs, sf_dir, folder)

"""Queries that run the corpus operators on a data directory. Each takes `(spark, data_dir)` and returns flat columns.

The directory contains `documents.parquet` (doc_id, text, source), `pages.parquet` (page_id, url, html) and
`benchmark.parquet` (item_id, text). Output files are written to the cluster's scratch space.
"""

from pyspark.sql import DataFrame, SparkSession

from roadlag.llm.decontamination import find_contamination
from roadlag.llm.html_text import extract_main_text
from roadlag.llm.mixing import plan_mix
from roadlag.llm.near_duplicates import near_duplicate_components
from roadlag.llm.personal_data import PII_TYPES, find_personal_data
from roadlag.llm.quality import SIGNALS, evaluate_documents
from roadlag.llm.repeats import remove_repeated_substrings
from roadlag.llm.tables import read_table
from roadlag.llm.token_counts import count_tokens
from roadlag.llm.token_files import read_tokens, write_tokens
from roadlag.llm.url_filter import ALLOW, BLOCK, classify_urls
from roadlag.llm.warc import read_warc, write_warc
from roadlag.storage.paths import allocate_scratch_folder

URL_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}

# Weights cycle through 1, 2, 3 over the sources sorted by name.
SOURCE_WEIGHT = "source_rank % 3 + 1"

CONTEXT_TOKENS = 1024


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component and one neighbour, using Jaccard >= 0.85 on 4-word shingles."""
    components = near_duplicate_components(
        read_table(spark, data_dir, "documents"), width=4, threshold=0.85
    )
    return components.select(
        "doc_id", "n_shingles", "component_id", "component_size", "linked_to"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files and read back the record metadata."""
    output_dir = str(allocate_scratch_folder(spark, "warc"))
    write_warc(read_table(spark, data_dir, "pages"), output_dir)
    return read_warc(spark, output_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each page as plain text."""
    articles = extract_main_text(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    return articles.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as range-coded token ids and return each document's location in the output files."""
    output_dir = str(allocate_scratch_folder(spark, "tokens"))
    write_tokens(read_table(spark, data_dir, "documents"), output_dir)
    return read_tokens(spark, output_dir, with_ids=False)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with different numbers, names and units."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return find_contamination(read_table(spark, data_dir, "documents"), benchmark)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's unobfuscated PII, plus all spans, including obfuscated ones."""
    serialize_spans = "concat_ws(',', transform({}, span -> concat_ws(':', span.kind, span.start, span.end)))".format
    return (
        find_personal_data(
            read_table(spark, data_dir, "documents").select("doc_id", "text")
        )
        .selectExpr(
            "doc_id", "spans", "filter(spans, span -> NOT span.disguised) AS base"
        )
        .selectExpr(
            "doc_id",
            *(
                f"bigint(size(filter(base, span -> span.kind = '{kind}'))) AS n_{kind}"
                for kind in PII_TYPES
            ),
            f"sha2({serialize_spans('base')}, 256) AS base_sha256",
            f"{serialize_spans('spans')} AS spans",
            "bigint(size(spans) - size(base)) AS n_disguised",
        )
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 200-byte substrings and return per-document removal counts and a digest of the remainder."""
    return remove_repeated_substrings(
        read_table(spark, data_dir, "documents"), length=200
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using `URL_RULES`, falling back to its similarity to URLs that match a rule."""
    return classify_urls(spark.read.parquet(f"{data_dir}/pages.parquet"), URL_RULES)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and whether the document and its source pass the quality checks."""
    return evaluate_documents(read_table(spark, data_dir, "documents")).selectExpr(
        "row.doc_id",
        *SIGNALS,
        "base_failed",
        "kept",
        "concat_ws(',', broken_rules) AS broken_rules",
        "host_rejected",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled from each document under `SOURCE_WEIGHT`, repeating each at most three times."""
    usage = plan_mix(read_table(spark, data_dir, "documents"), SOURCE_WEIGHT).usage()
    return usage.select(
        "doc_id", "size", "source_size", "target", "taken", "first_slot"
    )


def token_counts(
    spark: SparkSession, data_dir: str, cache_folder: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document and flag those over the context length. The default cache starts empty."""
    cache_folder = cache_folder or str(allocate_scratch_folder(spark, "token-counts"))
    return count_tokens(
        read_table(spark, data_dir, "documents"), cache_folder
    ).selectExpr(
        "doc_id", "n_bytes", "n_tokens", f"n_tokens > {CONTEXT_TOKENS} AS over_limit"
    )

"""End-to-end tests checking that the token files reflect every stage of the corpus pipeline."""

from collections import Counter
from itertools import pairwise

import pytest

import corpus_pipeline
from roadlag.llm.token_files import read_tokens
from tests.compare import collect_sorted
from tests.llm.corpus import (
    ITEM_SCHEMA,
    SOURCED_DOCUMENT_SCHEMA,
    perturb_text,
    generate_text,
    table,
)

ITEM = generate_text(30, "item")
DOCS = [
    *((doc_id, generate_text(100, doc_id), "a") for doc_id in range(7)),
    (10, generate_text(100, 10), None),
    (10, generate_text(100, 10), None),
    (None, generate_text(100, 11), None),
    (20, None, "a"),
    (21, "", "a"),
    (22, "spam " * 100_000, None),
    (23, perturb_text(generate_text(100, 10), 1, 1), "a"),
    (24, f"{generate_text(70, 24)} {ITEM}", "a"),
]


@pytest.fixture
def folder_of(spark, tmp_path):
    def write_input_tables(docs: list[tuple]) -> str:
        table(spark, docs, SOURCED_DOCUMENT_SCHEMA).write.parquet(
            str(tmp_path / "documents.parquet")
        )
        table(spark, [(1, ITEM)], ITEM_SCHEMA).write.parquet(
            str(tmp_path / "benchmark.parquet")
        )
        return str(tmp_path)

    return write_input_tables


def test_pipeline_filters_deduplicates_decontaminates_mixes_and_tokenizes(
    spark, folder_of, tmp_path
):
    output_rows = collect_sorted(
        corpus_pipeline.run(spark, folder_of(DOCS), str(tmp_path / "tokens"))
    )
    doc_ids = [doc_id for doc_id, *_ in output_rows]
    assert len(set(doc_ids[:3]) & set(range(7))) == 3
    assert doc_ids[3:] == [10, 10, 10, None, None, None]
    assert output_rows == collect_sorted(
        read_tokens(spark, str(tmp_path / "tokens"), with_ids=False)
    )


def test_stages_handle_empty_input_and_preserve_document_schema(spark, folder_of):
    data_dir = folder_of([])
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    *document_dfs, tokens_df = (
        stage(spark, docs_df, data_dir) for _, stage in corpus_pipeline.STAGES
    )
    assert [(df.dtypes, df.count()) for df in document_dfs] == [(docs_df.dtypes, 0)] * 4
    assert tokens_df.count() == 0


def test_every_token_stream_prefix_matches_source_weights(spark):
    docs_df = table(
        spark,
        [
            (doc_id, generate_text(512, doc_id), "abc"[doc_id % 3])
            for doc_id in range(900)
        ],
        SOURCED_DOCUMENT_SCHEMA,
    )
    tokens_df = corpus_pipeline.encode_tokens(
        spark, corpus_pipeline.mix_sources(spark, docs_df, ""), ""
    )
    doc_ids = [doc_id for _, doc_id in collect_sorted(tokens_df, "start", "doc_id")]
    running_counts = Counter()
    for n_read, doc_id in enumerate(doc_ids, 1):
        running_counts[doc_id % 3] += 1
        # Allow a deviation of up to three blocks of four documents each.
        assert all(
            abs(running_counts[source] - n_read * (source + 1) / 6) <= 3 * 4
            for source in range(3)
        )
    assert len(doc_ids) == 900 and len(set(doc_ids)) == 750
    assert sum(prev_id == next_id for prev_id, next_id in pairwise(doc_ids)) < 5

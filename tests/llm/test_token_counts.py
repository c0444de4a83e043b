"""Tests for token counting and its cache. Counts are checked against the tokenizer libraries."""

import os
import shutil

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from roadlag.llm.queries import token_counts
from roadlag.llm.token_counts import count_tokens
from tests.compare import assert_same_rows, collect_sorted
from tests.llm.corpus import DOCUMENT_SCHEMA, generate_text, read_parquet_rows, table


def get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_counts(
    docs: list[tuple], name: str = "byte_bpe_50k.json"
) -> list[tuple]:
    texts = [text or "" for _, text in docs]
    if name.endswith(".model"):
        encoded = SentencePieceProcessor(model_file=get_tokenizer_path(name)).encode(
            texts
        )
    else:
        encoded = Tokenizer.from_file(get_tokenizer_path(name)).encode_batch(
            texts, add_special_tokens=False
        )
    return [
        (doc_id, len(text.encode()), len(ids))
        for (doc_id, _), text, ids in zip(docs, texts, encoded)
    ]


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_edge_case_token_counts_match_tokenizer_library(spark, tmp_path, name):
    docs = [
        (1, None),
        (2, ""),
        (3, " \n\n "),
        (4, "a<|endoftext|>b <s>"),
        (5, "Café 東京 🚌\x00"),
        (6, "Café"),
    ]
    docs += [
        (7, generate_text(150_000, 7)),
        (8, "twice"),
        (8, "twice"),
        (8, "Twice "),
        (None, "it's 1,250 km\r\n"),
    ]
    counts_df = count_tokens(
        table(spark, docs), str(tmp_path), get_tokenizer_path(name)
    )
    assert_same_rows(counts_df.drop("was_cached"), reference_token_counts(docs, name))


def test_only_distinct_cache_misses_are_encoded_and_appended(spark, tmp_path):
    def run(*texts: str | None) -> tuple[list, int]:
        rows = collect_sorted(
            count_tokens(table(spark, enumerate(texts)), str(tmp_path)),
            "doc_id",
            "was_cached",
        )
        return [was_cached for _, was_cached in rows], spark.read.parquet(
            str(tmp_path)
        ).count()

    assert run("a", "b", "a", "a", None, "") == ([False] * 6, 3)
    assert run("b", "c", "c", "") == ([True, False, False, True], 4)
    cache_files = set(tmp_path.rglob("*"))
    assert run("c", "a") == ([True, True], 4)
    assert set(tmp_path.rglob("*")) == cache_files


def test_cache_hit_returns_cached_count_once_despite_duplicate_entries(spark, tmp_path):
    docs_df = table(spark, [(1, "two words")])
    count_tokens(docs_df, str(tmp_path / "real"))
    # No tokenizer would produce this count, so it can only come from the cache.
    fake_cache_df = spark.read.parquet(str(tmp_path / "real")).selectExpr(
        "tokenizer", "digest", "99L AS n_tokens"
    )
    fake_cache_df.union(fake_cache_df).write.parquet(
        str(tmp_path / "forged"), partitionBy="tokenizer"
    )
    assert collect_sorted(count_tokens(docs_df, str(tmp_path / "forged"))) == [
        (1, 9, 99, True)
    ]


def test_cache_is_keyed_by_tokenizer_content_not_filename(spark, tmp_path):
    def was_cached(source_name: str, target_name: str) -> bool:
        path = shutil.copyfile(get_tokenizer_path(source_name), tmp_path / target_name)
        return (
            count_tokens(
                table(spark, [(1, "text")]), str(tmp_path / "cache"), str(path)
            )
            .first()
            .was_cached
        )

    assert not was_cached("byte_bpe_50k.json", "a.json")
    assert was_cached("byte_bpe_50k.json", "b.json")
    assert not was_cached("word_bpe_49k.json", "a.json")


def test_texts_equal_after_normalisation_share_cache_entry(spark, tmp_path):
    docs_df = table(spark, [(1, " Late "), (2, "late"), (3, "�")], clashing=False)
    invalid_utf8_df = spark.range(4, 5).selectExpr("id", "string(X'FF')")
    counts_df = count_tokens(
        docs_df.union(invalid_utf8_df), str(tmp_path), content="lower(trim(text))"
    )
    assert collect_sorted(counts_df.drop("was_cached")) == reference_token_counts(
        [(1, "late"), (2, "late"), (3, "�"), (4, "�")]
    )
    assert spark.read.parquet(str(tmp_path)).count() == 2


def test_handles_empty_input_and_rejects_unknown_tokenizer_format(spark, tmp_path):
    assert count_tokens(table(spark, []), str(tmp_path)).collect() == []
    with pytest.raises(ValueError, match="neither"):
        count_tokens(table(spark, []), str(tmp_path), "ranks.txt")


def test_token_counts_query_matches_reference(spark, tiny_data):
    expected = [
        (*row, row[2] > 1024)
        for row in reference_token_counts(
            read_parquet_rows(tiny_data, "documents", DOCUMENT_SCHEMA)
        )
    ]
    assert_same_rows(token_counts(spark, tiny_data), expected)

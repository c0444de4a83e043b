"""Tests for detecting and redacting plain and obfuscated PII. All addresses and numbers are synthetic."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roadlag.llm.personal_data import (
    PII_TYPES,
    find_personal_data,
    redact_personal_data,
    find_pii_spans,
)
from roadlag.llm.queries import personal_data_spans
from tests.compare import collect_sorted
from tests.llm.corpus import DOCUMENT_SCHEMA, read_parquet_rows, table

OBFUSCATED_PII = {
    "ann [at] example [dot] org": "email",
    "ann(at)example.org": "email",
    "ann dot lee at mail dot example dot org": "email",
    "ann AT example DOT org": "email",
    "emmet at example dot org": "email",
    "ann dot met at example dot org": "email",
    "us [at] example dot org": "email",
    "ann.lee at example.org": "email",
    "ann_at_example_dot_org": "email",
    "ann @ example.org": "email",
    "ann＠example．org": "email",
    "ann@ex\u0430mple.\u043erg": "email",
    "a\u200bnn\u200b@example.org": "email",
    "one nine two dot zero dot two dot one seven": "ip",
    "192[.]0[.]2[.]17": "ip",
    "four " + " ".join(["one"] * 15): "card",
    "4111 1111 one one one one １１１１": "card",
    "plus one five five five zero one zero nine nine nine nine": "phone",
    "+1 (٥٥٥) 010–9999": "phone",
}
NON_PII_TEXTS = [
    "Look at example.org at one.",
    "one two three",
    "a dot on the map",
    "meet @ noon",
    "привет мир",
    "4 plus 4",
]
NON_PII_TEXTS += ["we met at noon dot com", "Visit us at example dot org"]


def reference_pii_spans(text: str) -> list[tuple[str, int, int]]:
    def extract_digits(match: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def is_luhn_valid(digits: list[int]) -> bool:
        return (
            sum(digits[::-2])
            + sum(2 * digit - 9 * (digit > 4) for digit in digits[-2::-2])
        ) % 10 == 0

    validators_by_pattern = {
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+": bool,
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)": lambda match: max(
            map(int, match.split("."))
        )
        <= 255,
        r"[0-9]([\x20-]?[0-9])+": lambda match: 14 <= len(extract_digits(match)) <= 19
        and is_luhn_valid(extract_digits(match)),
        r"\+[0-9][\x20().0-9-]+[0-9]": lambda match: 10
        <= len(extract_digits(match))
        <= 15,
    }
    spans = [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in zip(
            PII_TYPES, validators_by_pattern.items()
        )
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(max_examples=1000, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"a@._+- (é1",
                "@b.c",
                "1.2",
                ".0255",
                ".256",
                "4111 1111",
                "11111111",
                "+1 555",
            ]
        )
    )
)
def test_unobfuscated_spans_match_regex_reference(fragments):
    text = "".join(fragments)
    assert [
        span[:3] for span in find_pii_spans(text) if not span.disguised
    ] == reference_pii_spans(text)


@pytest.mark.parametrize("disguise", OBFUSCATED_PII)
def test_obfuscated_spans_map_to_original_offsets(disguise):
    text = f"😀 seven \u200b dwarfs (dot) wrote: {disguise}, twice: {disguise}"
    actual = [
        (span.kind, text[span.start : span.end], span.disguised)
        for span in find_pii_spans(text)
    ]
    assert actual == [(OBFUSCATED_PII[disguise], disguise, True)] * 2


def test_reports_both_plain_span_and_enclosing_obfuscated_span():
    assert find_pii_spans("ann dot lee@example.org") == [
        ("email", 0, 23, True),
        ("email", 8, 23, False),
    ]


def test_redacts_obfuscated_pii_and_preserves_other_text(spark):
    texts = [
        *OBFUSCATED_PII,
        *NON_PII_TEXTS,
        None,
        "",
        "to ann dot lee@example.org or 192.0.2.1.",
    ]
    redacted_df = redact_personal_data(table(spark, enumerate(texts)))
    expected = [
        *(f"[{pii_type.upper()}]" for pii_type in OBFUSCATED_PII.values()),
        *NON_PII_TEXTS,
        None,
        "",
        "to [EMAIL] or [IP].",
    ]
    assert collect_sorted(redacted_df, "doc_id", "text") == list(enumerate(expected))


def test_handles_edge_case_rows_and_empty_input(spark):
    long_text = f"{'a' * 300_000} {'1' * 300_000} at {'b_' * 100_000} a@b.c"
    docs_df = table(
        spark, [(1, None), (2, ""), (3, long_text), (None, "a@b.c"), (None, "a@b.c")]
    )
    spans_df = find_personal_data(docs_df)
    assert spans_df.columns == docs_df.columns
    assert collect_sorted(spans_df, "doc_id", "spans.start") == [
        (1, []),
        (2, []),
        (3, [len(long_text) - 5]),
        (None, [0]),
        (None, [0]),
    ]
    expected_redacted = [
        (1, None),
        (2, ""),
        (3, f"{long_text[:-5]}[EMAIL]"),
        (None, "[EMAIL]"),
        (None, "[EMAIL]"),
    ]
    assert (
        collect_sorted(redact_personal_data(docs_df), "doc_id", "text")
        == expected_redacted
    )
    assert (
        find_personal_data(table(spark, [])).collect()
        == redact_personal_data(table(spark, [])).collect()
        == []
    )


def test_matches_reference_on_sample_data(spark, tiny_data):
    expected = []
    for doc_id, text in sorted(
        read_parquet_rows(tiny_data, "documents", DOCUMENT_SCHEMA)
    ):
        serialized_spans = ",".join(
            ":".join(map(str, span)) for span in reference_pii_spans(text)
        )
        expected.append(
            (
                doc_id,
                *map(serialized_spans.count, PII_TYPES),
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
                0,
            )
        )
    assert collect_sorted(personal_data_spans(spark, tiny_data)) == expected

"""Detect and redact PII: email addresses, IP addresses, card numbers and phone numbers, even when obfuscated.

A chain of transducers normalizes homoglyphs, spelled-out digits and spelled-out "at" and "dot". Each one
records its edits, so an identifier found in the normalized text can be mapped back to its exact offsets
in the original.
"""

import re
import string
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from roadlag.llm.lexicon import DIGIT_WORDS

PII_TYPES = ("email", "ip", "card", "phone")

_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "disguised": pa.bool_(),
        }
    )
)

# Map Cyrillic and Greek letters, dashes and dots to the ASCII characters they resemble.
_HOMOGLYPHS = dict(
    zip(
        "асԁеһіјӏорԛѕԝхуАВСЕНІЈКМОРЅТХУαικνορυΑΒΕΗΙΚΜΝΟΡΤΧΥΖ‐‑‒–—−。",
        "acdehijlopqswxyABCEHIJKMOPSTXYaikvopuABEHIKMNOPTXYZ------.",
        strict=True,
    )
)

_EMAIL_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_NON_LATIN_PATTERN = "[^\x00-\x7f\xc0-\u024f]"
_DIGIT_WORD_PATTERN = rf"\b(?:{'|'.join(DIGIT_WORDS)})\b"
_OBFUSCATED_SYMBOL_TEMPLATE = r"(?: ?[\[({{<] ?(?:{0}|{1}) ?[\])}}>] ?|_{0}_)".format
_OBFUSCATED_DOT_PATTERN = rf"(?:{_OBFUSCATED_SYMBOL_TEMPLATE('dot', '[.]')}| dot )"

# Words that commonly precede the preposition "at" in English and are unlikely to be an email local part.
_WORDS_BEFORE_PREPOSITION = (
    "are arrive arrived available be found her him hosted is it located look looked looking looks meet met online "
    "posted published sold starts them there us was were work worked working works"
).split()
_PREPOSITION_CONTEXT_PATTERN = re.compile(
    rf"(?i)(?<![\w.+-])(?<! dot )(?<![\])}}>] )(?:{'|'.join(_WORDS_BEFORE_PREPOSITION)})\Z"
)

# A text that does not match this pattern cannot contain an identifier, so most texts skip the transducers.
_PII_PREFILTER_PATTERN = rf"(?i)[0-9@]|{_NON_LATIN_PATTERN}|{_DIGIT_WORD_PATTERN}|[\[({{<_] ?at| at [\w-]+(?:\.\w|{_OBFUSCATED_DOT_PATTERN})"


class Span(NamedTuple):
    """A PII match from `start` (inclusive) to `end` (exclusive), in code points of the original text."""

    kind: str
    start: int
    end: int
    disguised: bool


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add a `spans` column with (kind, start, end, disguised) for each identifier in `text`, sorted by start and kind.

    Null and empty texts have no spans. Texts are scanned in full, in linear time. Rows are processed
    independently, including duplicates. Other columns are preserved, but an existing `spans` column is replaced.
    Empty input returns no rows.
    """

    @arrow_udf(from_arrow_type(_SPANS_TYPE))
    def detect_pii(texts: pa.Array) -> pa.Array:
        candidate_mask = pc.match_substring_regex(
            texts, _PII_PREFILTER_PATTERN
        ).to_pylist()
        return pa.array(
            [
                find_pii_spans(text.as_py()) if is_candidate else []
                for text, is_candidate in zip(texts, candidate_mask)
            ],
            _SPANS_TYPE,
        )

    return docs.withColumn("spans", detect_pii("text"))


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """Replace each identifier in `text` with a placeholder such as `[EMAIL]`, merging overlapping spans.

    Null and empty texts are unchanged, and long texts are redacted in full. Rows are processed independently,
    including duplicates. Other columns are preserved, and empty input returns no rows.
    """

    @arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        candidate_mask = pc.match_substring_regex(
            texts, _PII_PREFILTER_PATTERN
        ).fill_null(False)
        redacted = [_redact_text(text.as_py()) for text in texts.filter(candidate_mask)]
        return pc.replace_with_mask(
            texts, candidate_mask, pa.array(redacted, texts.type)
        )

    return docs.withColumn("text", redact("text"))


def find_pii_spans(text: str) -> list[Span]:
    """Return the PII spans in the text, marking those found only after normalization as `disguised`."""
    raw_matches = set(_find_identifiers(text))
    normalized, edit_history = text, []
    for transducer in _TRANSDUCERS:
        normalized, edits = transducer.apply(normalized)
        edit_history.append(edits)
    normalized_matches = set()
    for kind, start, end in _find_identifiers(normalized) if normalized != text else ():
        for edits in reversed(edit_history):
            start = _get_source_range(start, edits)[0]
            end = _get_source_range(end - 1, edits)[1]
        normalized_matches.add((kind, start, end))
    spans = [
        Span(*match, disguised=match not in raw_matches)
        for match in raw_matches | normalized_matches
    ]
    return sorted(
        spans, key=lambda span: (span.start, PII_TYPES.index(span.kind), span.end)
    )


class _Edit(NamedTuple):
    start: int
    end: int
    source_start: int
    source_end: int


class _Transducer(NamedTuple):
    """A regex substitution that tracks offsets. A same-length replacement must preserve character positions."""

    pattern: re.Pattern
    replace: Callable[[re.Match], str]

    def apply(self, text: str) -> tuple[str, list[_Edit]]:
        edits = [_Edit(0, 0, 0, 0)]

        def rewrite(match: re.Match) -> str:
            replacement = self.replace(match)
            if len(replacement) != len(match[0]):
                start = match.start() + edits[-1].end - edits[-1].source_end
                edits.append(_Edit(start, start + len(replacement), *match.span()))
            return replacement

        return self.pattern.sub(rewrite, text), edits


def _get_source_range(position: int, edits: list[_Edit]) -> tuple[int, int]:
    """Map a character position in a transducer's output to the input range that produced it."""
    edit = edits[bisect_right(edits, position, key=lambda edit: edit.start) - 1]
    if position < edit.end:
        return edit.source_start, edit.source_end
    source_position = position + edit.source_end - edit.end
    return source_position, source_position + 1


def _fold_to_ascii(character: str) -> str:
    if character.isdecimal():
        return str(int(character))
    normalized = unicodedata.normalize("NFKC", character)
    return (
        normalized
        if len(normalized) == 1 and normalized.isascii()
        else _HOMOGLYPHS.get(normalized, character)
    )


def _replace_bare_at(match: re.Match) -> str:
    """Replace "at" with "@" if it is uppercase before a lowercase domain or follows a likely email local part.

    Ordinary prose such as "look at example.org" is left unchanged.
    """
    has_unusual_case = match[0] == " AT " and match.string[match.end()].islower()
    return (
        "@"
        if has_unusual_case
        or re.search(r"[A-Za-z](?:[0-9]+|[._+][A-Za-z0-9]{2,})\Z", _before(match))
        else match[0]
    )


def _replace_at_before_spelled_dot(match: re.Match) -> str:
    """Ahead of a spelled dot the word is a disguise, unless it reads as a preposition: "we met at noon dot com"."""
    return (
        match[0]
        if match[0] == " at " and _PREPOSITION_CONTEXT_PATTERN.search(_before(match))
        else "@"
    )


def _before(match: re.Match) -> str:
    return match.string[max(match.start() - 64, 0) : match.start()]


def _compile_pattern(pattern: str) -> re.Pattern:
    return re.compile(pattern, re.ASCII | re.IGNORECASE)


_TRANSDUCERS = (
    _Transducer(re.compile("[\xad\u200b-\u200f\u2060\ufeff]+"), lambda match: ""),
    _Transducer(
        re.compile(f"{_NON_LATIN_PATTERN}+"),
        lambda match: "".join(map(_fold_to_ascii, match[0])),
    ),
    _Transducer(
        _compile_pattern(rf"({_DIGIT_WORD_PATTERN})(?:[ -](?={_DIGIT_WORD_PATTERN}))?"),
        lambda match: str(DIGIT_WORDS.index(match[1].lower())),
    ),
    _Transducer(_compile_pattern(r"\bplus ?(?=[0-9])"), lambda match: "+"),
    _Transducer(
        _compile_pattern(
            rf"{_OBFUSCATED_SYMBOL_TEMPLATE('at', '@')}| @ (?=[a-z])| at (?=[a-z][\w-]*?{_OBFUSCATED_DOT_PATTERN}\w)"
        ),
        _replace_at_before_spelled_dot,
    ),
    _Transducer(_compile_pattern(r" at (?=[a-z][\w-]*+\.[a-z]{2})"), _replace_bare_at),
    _Transducer(
        _compile_pattern(rf"(?<=\w){_OBFUSCATED_DOT_PATTERN}(?=\w)"), lambda match: "."
    ),
)


def _find_identifiers(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield each PII type's leftmost matches that pass validation. Substrings of invalid matches are not retried."""
    search_start = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        # Scan backwards from the @ to avoid rescanning a long word from each of its characters.
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_EMAIL_LOCAL_PART_CHARS)
        )
        search_start = domain.start()
        if start < domain.start():
            yield "email", start, domain.end()
            search_start = domain.end()
    for match in _IP_PATTERN.finditer(text):
        if all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match[0].split(".")):
            yield "ip", *match.span()
    for match in _CARD_PATTERN.finditer(text):
        if 14 <= len(digits := re.sub("[^0-9]", "", match[0])) <= 19 and _passes_luhn(
            digits
        ):
            yield "card", *match.span()
    for match in _PHONE_PATTERN.finditer(text):
        if 10 <= len(re.sub("[^0-9]", "", match[0])) <= 15:
            yield "phone", *match.span()


def _passes_luhn(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) << index % 2, 10))
            for index, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def _redact_text(text: str) -> str:
    parts, offset = [], 0
    for span in find_pii_spans(text):
        if span.start >= offset:
            parts += text[offset : span.start], f"[{span.kind.upper()}]"
        offset = max(offset, span.end)
    return "".join(parts) + text[offset:]

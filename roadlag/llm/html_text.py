"""Extract the main text of web pages with a two-pass block classifier (based on Pomikálek, 2011).

The first pass classifies each block by link density, length and stop-word density, then adjusts that label using
hints from the surrounding markup. Short blocks remain undecided. The second pass resolves them from their nearest
good or bad neighbours, so a one-line paragraph is kept with its article and a caption is dropped with its menu.
Classification never depends on a block's share of the page.
"""

import re
from collections import Counter
from dataclasses import dataclass
from enum import Enum, auto
from html.parser import HTMLParser
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from roadlag.llm.lexicon import STOP_WORDS

# HTML tags, grouped by how they affect text flow.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr picture q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li td th".split())
_PROSE_TAGS = (
    _HEADING_TAGS
    | _IMPLICITLY_CLOSED_TAGS
    | set("blockquote caption dl figcaption figure ol p pre tbody thead tr ul".split())
)

# Tags that never contain the article.
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())

# Tokens in a tag, class, id or role that indicate boilerplate or user comments, and generic tokens with no signal.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs complementary consent "
    "contentinfo cookie cookies copyright dialog disclaimer footer form gdpr header masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related search share sidebar signup social sponsor sponsored "
    "subscribe toolbar widget".split()
)
_COMMENT_WORD_PATTERN = re.compile("comment(?!ar|at).*|reply|replies|respond|disqus")
_GENERIC_WORDS = frozenset(
    "area article articles bar block bottom box buttons container entry inner item left links list main page post "
    "posts right section site slot stories text top wrap wrapper".split()
)

# Token sets that identify the article element. A bare "post" or "entry" is excluded because it could be a comment.
_ARTICLE_NAMES = [{"article"}] + [
    {prefix, suffix}
    for prefix in ("article", "entry", "post", "story")
    for suffix in ("body", "content", "text")
]
_LAYOUT_CLASS_PATTERN = re.compile(r"(?<!\S)(?:category|has|no|tag|with)[-_]\S*")
_NAME_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_LATIN_LETTER_PATTERN = re.compile("[A-Za-z]")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(frozen=True)
class BlockRules:
    """Thresholds for block classification.

    Lengths are in characters, and densities are fractions of a block's characters or words. A run of at least
    `running_paragraphs` consecutive paragraphs, none of them short, is treated as if it had article markup.
    """

    short_length: int = 70
    long_length: int = 200
    low_stop_density: float = 0.08
    high_stop_density: float = 0.15
    max_link_density: float = 0.35
    max_link_density_in_article: float = 0.7
    running_paragraphs: int = 3


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Replace the `html` column with `text`: the article's blocks, whitespace-normalized and joined by spaces.

    The text is empty if the HTML is null, empty or has no article. Pages are parsed in full regardless of length
    or nesting depth, and malformed markup is tolerated. Rows are processed independently, including duplicates.
    Other columns pass through, except that an existing `text` column is overwritten. Empty input gives empty output.
    """

    @arrow_udf("string")
    def extract(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            (html_to_main_text(html.as_py() or "", rules) for html in html_batch),
            pa.string(),
            size=len(html_batch),
        )

    return pages.withColumn("text", extract("html")).drop("html")


def html_to_main_text(html: str, rules: BlockRules = BlockRules()) -> str:
    blocks = _BlockParser().blocks_of(html)
    return " ".join(
        block.text
        for block, keep in zip(
            blocks, _classify_by_context(blocks, _classify_blocks(blocks, rules))
        )
        if keep
    )


class _BlockLabel(Enum):
    """A block's classification. An INTRUSION, such as an ad, is dropped without affecting its neighbours."""

    GOOD = auto()
    NEARLY_GOOD = auto()
    SHORT = auto()
    BAD = auto()
    INTRUSION = auto()


_GOOD, _NEARLY_GOOD, _SHORT, _BAD, _INTRUSION = _BlockLabel


class _MarkupHint(Enum):
    """A hint from a block's markup. Each value lists the adjusted labels for GOOD, NEARLY_GOOD, SHORT and BAD."""

    ARTICLE = (_GOOD, _GOOD, _SHORT, _BAD)
    NONE = (_GOOD, _NEARLY_GOOD, _SHORT, _BAD)
    DOUBT = (_GOOD, _SHORT, _SHORT, _BAD)
    ARTICLE_HEADER = (_GOOD, _NEARLY_GOOD, _INTRUSION, _INTRUSION)
    OUTSIDE_ARTICLE = (_SHORT, _SHORT, _SHORT, _BAD)
    FURNITURE = (_INTRUSION,) * 4
    COMMENT = (_BAD,) * 4

    def shifted(self, label: _BlockLabel) -> _BlockLabel:
        return self.value[_MarkupHint.NONE.value.index(label)]


@dataclass(eq=False)
class _Region:
    """A container element, with its own or inherited markup hint and whether it contains the main content."""

    parent: "_Region | None"
    evidence: _MarkupHint = _MarkupHint.NONE
    is_header: bool = False
    holds_core: bool = False

    def weigh_surroundings(self) -> None:
        """Resolve this region's hint against its parent's, which must already be resolved.

        An element that contains the headline or the article is treated as a wrapper rather than boilerplate.
        """
        parent_hint = self.parent.evidence
        is_ambiguous = self.evidence is _MarkupHint.DOUBT
        if self.is_header and parent_hint in (
            _MarkupHint.ARTICLE,
            _MarkupHint.ARTICLE_HEADER,
        ):
            self.evidence = _MarkupHint.ARTICLE_HEADER
        elif (
            parent_hint in (_MarkupHint.COMMENT, _MarkupHint.FURNITURE)
            or self.evidence is _MarkupHint.NONE
            or (is_ambiguous and parent_hint is _MarkupHint.ARTICLE)
            or (
                self.holds_core
                and not self.is_header
                and (is_ambiguous or self.evidence is _MarkupHint.FURNITURE)
            )
        ):
            self.evidence = parent_hint


class _ElementContext(NamedTuple):
    """An open element and the state it inherits from its ancestors."""

    tag: str
    block_tag: str
    container: _Region
    in_article: bool = False
    in_main: bool = False
    in_link: bool = False
    unseen: bool = False


class _Block(NamedTuple):
    text: str
    link_chars: int
    n_words: int
    n_stop_words: int
    place: _ElementContext


def _classify_blocks(blocks: list[_Block], rules: BlockRules) -> list[_BlockLabel]:
    """Label each block (first pass). If none is good, promote the best undecided block to seed the second pass."""
    # Stop-word density is meaningless if the stop-word list does not cover the page's language.
    non_short_blocks = [
        block for block in blocks if len(block.text) >= rules.short_length
    ]
    n_words = sum(block.n_words for block in non_short_blocks)
    n_stop_words = sum(block.n_stop_words for block in non_short_blocks)
    use_stop_words = 2 * n_stop_words >= rules.low_stop_density * n_words
    base_labels = [
        _classify_block(block, use_stop_words, rules.max_link_density, rules)
        for block in blocks
    ]
    labels = []
    for block, label, hint in zip(
        blocks, base_labels, _get_markup_hints(blocks, base_labels, rules)
    ):
        tag = block.place.block_tag
        if hint is _MarkupHint.ARTICLE or (
            hint is _MarkupHint.ARTICLE_HEADER and tag in _HEADING_TAGS
        ):
            label = _classify_block(
                block, False, rules.max_link_density_in_article, rules
            )
            labels.append(_GOOD if tag == "h1" else _MarkupHint.ARTICLE.shifted(label))
        else:
            labels.append(
                hint.shifted(_GOOD if tag == "h1" and label is not _BAD else label)
            )
    if _GOOD not in labels:
        undecided_indices = [
            i for i, label in enumerate(labels) if label in (_NEARLY_GOOD, _SHORT)
        ]
        if undecided_indices:
            labels[
                max(
                    undecided_indices,
                    key=lambda i: (blocks[i].place.in_article, len(blocks[i].text)),
                )
            ] = _GOOD
    return labels


def _classify_block(
    block: _Block, use_stop_words: bool, max_link_density: float, rules: BlockRules
) -> _BlockLabel:
    """Classify a single block by its link density, length and stop-word density."""
    length = len(block.text)
    stop_density = block.n_stop_words / max(block.n_words, 1)
    if block.link_chars > max_link_density * length:
        return _BAD
    if length < rules.long_length and "©" in block.text and not block.place.in_article:
        return _BAD
    if length < rules.short_length:
        return _SHORT
    if (
        stop_density >= rules.high_stop_density
        or not use_stop_words
        or not _is_latin(block.text)
    ):
        return _GOOD if length >= rules.long_length else _NEARLY_GOOD
    if stop_density >= rules.low_stop_density:
        return _NEARLY_GOOD
    return _SHORT if block.place.block_tag in _PROSE_TAGS else _BAD


def _is_latin(text: str) -> bool:
    return 2 * len(_LATIN_LETTER_PATTERN.findall(text)) >= sum(map(str.isalpha, text))


def _get_markup_hints(
    blocks: list[_Block], labels: list[_BlockLabel], rules: BlockRules
) -> list[_MarkupHint]:
    """Return the markup hint for each block.

    Blocks outside an article or main element are penalized only if that element contains good prose.
    """
    hints = [block.place.container.evidence for block in blocks]
    good_indices = [
        i
        for i, label in enumerate(labels)
        if label is _GOOD and hints[i] is not _MarkupHint.COMMENT
    ]
    prose_contexts = [
        blocks[i].place for i in good_indices if hints[i] is not _MarkupHint.FURNITURE
    ]
    has_article = any(context.in_article for context in prose_contexts)
    has_main = any(context.in_main for context in prose_contexts)
    for i, block in enumerate(blocks):
        in_main_content = (
            block.place.in_article
            if has_article
            else block.place.in_main or not has_main
        )
        if not in_main_content and hints[i] in (_MarkupHint.NONE, _MarkupHint.DOUBT):
            hints[i] = _MarkupHint.OUTSIDE_ARTICLE

    def get_paragraph_container(i: int) -> _Region | None:
        is_candidate = (
            len(blocks[i].text) >= rules.short_length and labels[i] is not _BAD
        )
        return (
            blocks[i].place.container
            if is_candidate and blocks[i].place.block_tag == "p"
            else None
        )

    # Consecutive paragraphs override a boilerplate hint only if the page has no other prose.
    fixed_hints = (
        (_MarkupHint.COMMENT, _MarkupHint.FURNITURE)
        if prose_contexts
        else (_MarkupHint.COMMENT,)
    )
    for container, run in groupby(range(len(blocks)), get_paragraph_container):
        if (
            container
            and len(run := list(run)) >= rules.running_paragraphs
            and container.evidence not in fixed_hints
        ):
            hints[run[0] : run[-1] + 1] = [_MarkupHint.ARTICLE] * len(run)
    return hints


def _classify_by_context(blocks: list[_Block], labels: list[_BlockLabel]) -> list[bool]:
    """Return whether to keep each block (second pass). Page boundaries count as bad neighbours.

    An undecided block between a good and a bad neighbour is kept if it is a nearly good paragraph, is a heading
    before the good block, or is in the same container or marked-up article as the good block.
    """

    def find_good_neighbours(indices: range) -> dict[int, _ElementContext | None]:
        neighbours, nearest = {}, None
        for i in indices:
            neighbours[i] = nearest
            if labels[i] in (_GOOD, _BAD):
                nearest = blocks[i].place if labels[i] is _GOOD else None
        return neighbours

    def should_keep(
        context: _ElementContext,
        label: _BlockLabel,
        prev_good: _ElementContext | None,
        next_good: _ElementContext | None,
    ) -> bool:
        if label not in (_NEARLY_GOOD, _SHORT) or not (
            neighbour := prev_good or next_good
        ):
            return label is _GOOD
        return (
            bool(next_good and (prev_good or context.block_tag in _HEADING_TAGS))
            or (label is _NEARLY_GOOD and context.block_tag in _PROSE_TAGS)
            or neighbour.container is context.container
            or (neighbour.in_article and context.in_article)
        )

    indices = range(len(blocks))
    preceding = find_good_neighbours(indices)
    following = find_good_neighbours(indices[::-1])
    return [
        should_keep(blocks[i].place, labels[i], preceding[i], following[i])
        for i in indices
    ]


class _BlockParser(HTMLParser):
    """Splits a single page into blocks of visible text, delimited by block-level tags."""

    def __init__(self) -> None:
        super().__init__()
        self._places = [_ElementContext("", "", _Region(None))]
        self._open_tags = Counter()
        self._regions: list[_Region] = []
        self._blocks: list[_Block] = []
        self._pieces: list[str] = []
        self._link_chars = 0

    def blocks_of(self, html: str) -> list[_Block]:
        """Parse `html` and return its visible text blocks, excluding those inside boilerplate tags."""
        self.feed(html)
        # If the page was truncated mid-tag, the remaining buffer is markup and must not be flushed as text.
        if not re.match("<[A-Za-z/!?]", self.rawdata):
            self.close()
        self._end_block()
        while len(self._places) > 1:
            self._close_innermost()
        for region in reversed(self._regions):
            region.parent.holds_core |= region.holds_core
        for region in self._regions:
            region.weigh_surroundings()
        return self._blocks

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS:
            if tag in ("br", "hr"):
                self.handle_data(" ")
            return
        is_block = tag not in _INLINE_TAGS and tag not in _NON_CONTENT_TAGS
        if is_block and not any(map(self._open_tags.get, _NON_CONTENT_TAGS)):
            self._end_block()
            enclosing_tag = self._places[-1].block_tag
            if enclosing_tag == "p" or (
                enclosing_tag in _IMPLICITLY_CLOSED_TAGS
                and tag in _IMPLICITLY_CLOSED_TAGS
            ):
                self.handle_endtag(enclosing_tag)
        elif tag == "a" and self._places[-1].tag == "a":
            self._close_innermost()
        self._places.append(
            self._place_of(tag, is_block, {name: value or "" for name, value in attrs})
        )
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._close_innermost() != tag:
                pass
        elif tag == "p":
            self._end_block()

    def handle_data(self, data: str) -> None:
        context = self._places[-1]
        if not context.unseen:
            self._pieces.append(data)
            if context.in_link:
                self._link_chars += len(" ".join(data.split()))

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse `<![...>` as a comment, as browsers do; the base class rejects unknown marked sections."""
        return self.parse_bogus_comment(start, report)

    def _place_of(
        self, tag: str, is_block: bool, attributes: dict[str, str]
    ) -> _ElementContext:
        _, block_tag, container, in_article, in_main, in_link, is_excluded = (
            self._places[-1]
        )
        is_excluded |= (
            tag in _NON_CONTENT_TAGS
            or tag in _BOILERPLATE_TAGS
            or "hidden" in attributes
        )
        is_excluded |= bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
        in_link |= tag == "a" and "href" in attributes
        if is_block:
            block_tag = tag
            token_sets = _tokenize_element_names(tag, attributes)
            hint = _infer_hint_from_names(token_sets)
            is_main = tag == "main" or attributes.get("role") == "main"
            if hint is not _MarkupHint.NONE or tag not in _PROSE_TAGS:
                container = _Region(
                    container,
                    hint,
                    is_header=any("header" in tokens for tokens in token_sets),
                )
                self._regions.append(container)
            if container.is_header and in_main:
                container.evidence = _MarkupHint.ARTICLE_HEADER
            in_article = in_article or hint is _MarkupHint.ARTICLE
            in_main = in_main or is_main
            container.holds_core |= (
                is_main or tag == "h1" or hint is _MarkupHint.ARTICLE
            ) and not is_excluded
        return _ElementContext(
            tag, block_tag, container, in_article, in_main, in_link, is_excluded
        )

    def _close_innermost(self) -> str:
        context = self._places[-1]
        if context.tag == context.block_tag and not context.unseen:
            self._end_block()
        self._places.pop()
        self._open_tags[context.tag] -= 1
        return context.tag

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                words = text.lower().replace(",", " ").replace(".", " ").split()
                n_stop_words = sum(map(STOP_WORDS.__contains__, words))
                self._blocks.append(
                    _Block(
                        text,
                        self._link_chars,
                        len(words),
                        n_stop_words,
                        self._places[-1],
                    )
                )
            self._pieces, self._link_chars = [], 0


def _tokenize_element_names(tag: str, attributes: dict[str, str]) -> list[set[str]]:
    """Return a token set for the tag and for each class, id, role and itemprop value.

    Attributes of `html` and `body` are ignored because they only describe the page layout.
    """
    if not attributes or tag in ("html", "body"):
        return [{tag}]
    raw_names = " ".join(
        attributes.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    names = _LAYOUT_CLASS_PATTERN.sub("", raw_names)
    return [
        {tag},
        *(
            set(map(str.lower, _NAME_TOKEN_PATTERN.findall(name)))
            for name in names.split()
        ),
    ]


def _infer_hint_from_names(token_sets: list[set[str]]) -> _MarkupHint:
    """Infer a markup hint from an element's tokenized names.

    A name indicates boilerplate only if all its non-generic tokens are boilerplate words. A partial match,
    such as "social-impact", is ambiguous and yields DOUBT.
    """
    if any(
        _COMMENT_WORD_PATTERN.fullmatch(token)
        for tokens in token_sets
        for token in tokens
    ):
        return _MarkupHint.COMMENT
    if any(tokens in _ARTICLE_NAMES for tokens in token_sets):
        return _MarkupHint.ARTICLE
    boilerplate_candidates = [
        tokens - _GENERIC_WORDS for tokens in token_sets if tokens & _BOILERPLATE_WORDS
    ]
    if any(tokens <= _BOILERPLATE_WORDS for tokens in boilerplate_candidates):
        return _MarkupHint.FURNITURE
    return _MarkupHint.DOUBT if boilerplate_candidates else _MarkupHint.NONE

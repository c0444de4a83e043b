"""Tests for main text extraction from HTML pages with known article content."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from roadlag.llm.html_text import extract_main_text, html_to_main_text
from roadlag.llm.queries import page_main_texts
from tests.compare import collect_sorted
from tests.llm.corpus import PAGE_SCHEMA, read_parquet_rows, table

# All page content in these tests is synthetic.
ENGLISH_PARAGRAPH = " ".join(
    [
        "The bus was late again, and it had been standing in the same jam for most of the morning."
    ]
    * 3
)
GERMAN_PARAGRAPH = " ".join(
    [
        "Der Fahrer hat sich nicht beeilt, und die Leute sind mit der Bahn in die Stadt gefahren."
    ]
    * 3
)
COMMENT_TEXT = " ".join(
    ["I have been on that bus and it is not as bad as you say in this piece of yours."]
    * 3
)
LINKS = "<ul><li><a href='/'>Home</a><li><a href='/news'>All the news</a><li><a href='/us'>About us</a></ul>"
BODY = f"<h1>Late again</h1><p>{ENGLISH_PARAGRAPH}</p><p>Why?</p><h2>Nobody knows</h2><p>{GERMAN_PARAGRAPH}</p><p>The end.</p>"
ARTICLE = (
    f"Late again {ENGLISH_PARAGRAPH} Why? Nobody knows {GERMAN_PARAGRAPH} The end."
)

LAYOUTS = {
    "semantic": f"<header>Daily News</header><nav>{LINKS}</nav><main><article>{BODY}</article>"
    f"<section id=comments><article>{COMMENT_TEXT}</article></section></main><aside>{COMMENT_TEXT}</aside><footer>Us</footer>",
    "named": f"<div class='siteHeader'>Daily News</div><div id='cookie-notice'>{COMMENT_TEXT}</div><div>{BODY}</div>"
    f"<div class='comment-list'><div><p>{COMMENT_TEXT}</div></div><form><p>{COMMENT_TEXT}<input></form>",
    "nameless": f"<div>Daily News</div><div>{LINKS}</div><div>{BODY}</div><div>More to read{LINKS}</div>"
    "<div>bus tram train ferry metro cable car timetable ticket fare zone route stop line depot</div><p>© 2020 Us",
    "table": f"<table><tr><td>{LINKS}<td><div>{BODY}</div><td>Weather: fine</table>",
    "wrapped": f"<form><div class='sidebar-left'><div class=menu>{LINKS}</div><div class=has-ads>{BODY}</div></form>",
    "interrupted": "<article><header><h1>Late again</h1><p>By Us</header>"
    + BODY.removeprefix("<h1>Late again</h1>").replace(
        "<h2>", f"<p class=ad>Buy now<div>{LINKS}</div><h2>"
    ),
    "comment list": f"<div>{BODY}<ol class=commentlist><li><p>{COMMENT_TEXT}<p>{COMMENT_TEXT}<p>{COMMENT_TEXT}</ol></div>",
    "posts": f"<article>{BODY}</article>"
    + f"<div class=post><b>Ann</b><p>{COMMENT_TEXT}</div>" * 9,
    "form": f"<form><article>{BODY.replace('h1>', 'h2>')}</article><p>Send<input></form>",
    "wrapper below the headline": BODY.replace(
        "</h1>", f"</h1>{LINKS}<div class=content-sidebar-wrap>"
    ),
    "section ids": f"<article><h1>Late again</h1><section id=social-impact><p>{ENGLISH_PARAGRAPH}<p>Why?</section>"
    f"<section id=related-work><h2>Nobody knows</h2><p>{GERMAN_PARAGRAPH}<p>The end.</section></article>",
    "opening in the header": "<article><header>"
    + BODY.replace("<p>Why?", "</header><p>Why?"),
    "within main": f"<main><p>You are here<article>{BODY}</article><div>{COMMENT_TEXT}</div></main>",
    "named body": BODY.replace("</h1>", "</h1><div itemprop=articleBody>")
    + f"</div><div>{COMMENT_TEXT}</div>",
    "teaser": f"<div>{BODY}</div>{LINKS}<article>Also: trams</article>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    head = "<!DOCTYPE html><head><title>News</title><style>p{}</style><script>x='</p>'</script></head>"
    assert (
        html_to_main_text(f"{head}<body class='sidebar'><!-- note -->{LAYOUTS[layout]}")
        == ARTICLE
    )


@pytest.mark.parametrize("page", ["<main>{}</main>", "<div>{}</div>", "{}"])
@pytest.mark.parametrize(
    "section", ["<section>{}</section>", "<div>{}</div>", "<div><div>{}</div></div>"]
)
@pytest.mark.parametrize("n_opening", [1, 20])
def test_keeps_all_sections_without_article_markup(page, section, n_opening):
    parts = [
        "<h1>Late again</h1>" + f"<p>{ENGLISH_PARAGRAPH}</p>" * n_opening,
        f"<p>{GERMAN_PARAGRAPH}</p>",
        f"<p>{ENGLISH_PARAGRAPH}</p>",
    ]
    markup = LINKS + page.format("".join(map(section.format, parts))) + LINKS
    assert html_to_main_text(markup) == " ".join(
        [
            "Late again",
            *[ENGLISH_PARAGRAPH] * n_opening,
            GERMAN_PARAGRAPH,
            ENGLISH_PARAGRAPH,
        ]
    )


@pytest.mark.parametrize(
    ("before", "after", "text"),
    [
        (f"<div><p>{GERMAN_PARAGRAPH}</div>", "", f"{GERMAN_PARAGRAPH} {ARTICLE}"),
        (
            "",
            f"<div><b>Later</b><p>{ENGLISH_PARAGRAPH}</div>",
            f"{ARTICLE} Later {ENGLISH_PARAGRAPH}",
        ),
        (
            "",
            f"<div><div><h2>Later</h2><p>{ENGLISH_PARAGRAPH}</div></div>",
            f"{ARTICLE} Later {ENGLISH_PARAGRAPH}",
        ),
        (
            "",
            f"<div><div><b>Later</b><p>{ENGLISH_PARAGRAPH}<p>{GERMAN_PARAGRAPH}</div></div>",
            f"{ARTICLE} Later {ENGLISH_PARAGRAPH} {GERMAN_PARAGRAPH}",
        ),
    ],
    ids=["lead", "bold title", "nested heading", "nested paragraphs"],
)
def test_sections_are_not_misclassified_as_notices_or_comments(before, after, text):
    assert html_to_main_text(f"<div>{before}<div>{BODY}</div>{after}</div>") == text


def test_keeps_lead_paragraph_before_sections():
    assert html_to_main_text(
        f"<div><p>{GERMAN_PARAGRAPH}</div><div><div>{BODY}</div><div><p>{ENGLISH_PARAGRAPH}</div></div>"
    ) == (f"{GERMAN_PARAGRAPH} {ARTICLE} {ENGLISH_PARAGRAPH}")


@pytest.mark.parametrize("part", ["<div>{}</div>", "<section><p>{}</section>"])
@pytest.mark.parametrize(
    "sentence",
    ["Автобус снова опоздал, простояв всё утро в пробке.", "Bussi oli taas myöhässä."],
)
def test_classifies_unknown_language_by_length_and_link_density(part, sentence):
    paragraph = " ".join([sentence] * 9)
    assert html_to_main_text(
        f"{LINKS}<h1>9</h1>{part.format(paragraph) * 3}{LINKS}"
    ) == " ".join(["9", *[paragraph] * 3])


@pytest.mark.parametrize(
    "page", ["{}", f"<main>{{}}</main><div>{COMMENT_TEXT}</div>"], ids=["bare", "main"]
)
@pytest.mark.parametrize("name", ["post-title", "entry", "story-top", "article"])
def test_keeps_body_when_title_has_article_class(page, name):
    markup = f"<div class={name}><h1>Late again</h1><p>By Ann</div><div class=content><p>{ENGLISH_PARAGRAPH}<p>{GERMAN_PARAGRAPH}</div>"
    assert (
        html_to_main_text(page.format(markup))
        == f"Late again By Ann {ENGLISH_PARAGRAPH} {GERMAN_PARAGRAPH}"
    )


@pytest.mark.parametrize(
    "paragraph",
    [ENGLISH_PARAGRAPH, ENGLISH_PARAGRAPH[:88], "bus tram " * 30],
    ids=["long", "medium", "no stop words"],
)
def test_keeps_all_content_when_most_text_is_outside_article_element(paragraph):
    markup = f"<article><h1>Late again</h1><p>{GERMAN_PARAGRAPH}</article>{LINKS}<div>{f'<p>{paragraph}' * 5}</div>"
    assert html_to_main_text(markup) == " ".join(
        ["Late again", GERMAN_PARAGRAPH, *[paragraph.strip()] * 5]
    )


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        (
            "<p>fish &amp;amp; ch<b>ip</b>s&nbsp;&#8364;&#x35; &lt;b&gt;",
            "fish &amp; chips €5 <b>",
        ),
        ("<article><p> a \n\t b<br>c<p><b>d<p>e</article>f", "a b c d e"),
        (
            "<p>seen<b hidden>no</b><i style='display: none'>no</i><button><div>no</div></button> too",
            "seen too",
        ),
        ("plain text, 1 < 2", "plain text, 1 < 2"),
        ("<![odd[ section ]]><p>text</nowhere><a href=", "text"),
        (f"<nav>Menu</nav>{LINKS}", ""),
    ],
)
def test_handles_markup_entities_and_whitespace(markup, text):
    assert html_to_main_text(markup) == text


def test_short_block_is_classified_by_nearest_labelled_neighbours():
    def is_retained(before: str, after: str) -> bool:
        return "Short" in html_to_main_text(
            f"<div>{ENGLISH_PARAGRAPH}</div>{LINKS}<div>{before}</div><div>Short</div><div>{after}</div>"
        )

    assert is_retained(ENGLISH_PARAGRAPH, GERMAN_PARAGRAPH)
    assert not is_retained(LINKS, LINKS)
    assert not is_retained(ENGLISH_PARAGRAPH, LINKS)


RATIOS = st.sampled_from([0, 0.1, 0.3, 0.4])


@given(
    st.lists(
        st.tuples(st.sampled_from([2, 17, 18, 50, 51]), RATIOS, RATIOS), max_size=9
    )
)
def test_two_pass_classification_matches_reference(block_specs):
    texts = [ENGLISH_PARAGRAPH * 9]
    markup = f"<div>{ENGLISH_PARAGRAPH * 9}</div>"
    labels = ["good"]
    for n_words, stopword_ratio, link_ratio in block_specs:
        n_stopwords = round(n_words * stopword_ratio)
        n_link_words = round(n_words * link_ratio)
        words = ["the"] * n_stopwords + [f"bu{len(texts)}"] * (n_words - n_stopwords)
        link_text, text = " ".join(words[:n_link_words]), " ".join(words)
        markup += (
            f"<div><a href=/>{link_text}</a> {' '.join(words[n_link_words:])}</div>"
        )
        texts.append(text)
        is_boilerplate = len(link_text) > 0.35 * len(text) or (
            len(text) >= 70 and n_stopwords < 0.08 * n_words
        )
        labels.append(
            "bad"
            if is_boilerplate
            else "good" if len(text) >= 200 and n_stopwords >= 0.15 * n_words else None
        )

    def find_nearest_label(candidates: list) -> str:
        return next(filter(None, candidates), "bad")

    expected_texts = [
        text
        for i, text in enumerate(texts)
        if find_nearest_label(labels[i::-1]) == find_nearest_label(labels[i:]) == "good"
    ]
    assert html_to_main_text(markup) == " ".join(expected_texts)


@given(
    st.lists(
        st.sampled_from(
            [
                *"<>&/ x",
                "<a href>",
                *"<p> </p> <li> <h1> <nav> </nav> <svg> <![ <!--".split(),
            ]
        )
    )
)
def test_parser_tolerates_malformed_markup(fragments):
    text = html_to_main_text("".join(fragments))
    assert text == " ".join(text.split())


def test_handles_edge_case_rows_and_empty_input(spark):
    nested_html = "<div>" * 5000 + "deep"
    long_html = f"<p>{ENGLISH_PARAGRAPH}" * 5000
    pages_df = table(
        spark,
        [
            (1, "a", None),
            (2, None, ""),
            (None, "b", nested_html),
            (4, "c", long_html),
            (4, "c", long_html),
        ],
        PAGE_SCHEMA,
    )
    extracted_df = extract_main_text(pages_df.selectExpr("*", "0 AS text"))
    long_text = " ".join([ENGLISH_PARAGRAPH] * 5000)
    assert collect_sorted(extracted_df, "page_id", "text") == [
        (1, ""),
        (2, ""),
        (4, long_text),
        (4, long_text),
        (None, "deep"),
    ]
    assert set(extracted_df.columns) == set(pages_df.columns) ^ {"html", "text"}
    assert extract_main_text(table(spark, [], PAGE_SCHEMA)).collect() == []


def article_element(page: str) -> str:
    article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
    return " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())


def test_matches_article_elements_on_sample_data(spark, tiny_data):
    articles = [
        (page_id, url, article_element(page))
        for page_id, url, page in read_parquet_rows(tiny_data, "pages", PAGE_SCHEMA)
    ]
    assert collect_sorted(page_main_texts(spark, tiny_data)) == sorted(
        (*row, len(row[2])) for row in articles
    )


def test_extracts_most_articles_without_semantic_tags_or_attributes(large_data):
    pages = [page for _, _, page in read_parquet_rows(large_data, "pages", PAGE_SCHEMA)]
    layout_tag_pattern = re.compile(
        r"<(/?)(article|aside|div|footer|form|header|main|nav)\b[^>]*>"
    )
    stripped_pages = (layout_tag_pattern.sub(r"<\1div>", page) for page in pages)
    assert all(html_to_main_text(page) == article_element(page) for page in pages)
    assert sum(
        html_to_main_text(stripped_page) == article_element(page)
        for page, stripped_page in zip(pages, stripped_pages)
    ) >= 0.95 * len(pages)

"""Tests for URL rules and character n-gram models, using a Python reference and held-out URLs. All URLs are synthetic."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from roadlag.llm.queries import URL_RULES, url_verdicts
from roadlag.llm.url_filter import (
    ALPHABET_SIZE,
    CALIBRATION_FOLDS,
    classify_urls,
    score_addresses,
)
from tests.compare import assert_same_rows, collect_sorted
from tests.llm.corpus import PAGE_SCHEMA, generate_text, read_parquet_rows, table

URL_RULE_CASES = {
    "https://WWW.Example.ORG/es/a?x=/b#c": (
        "www.example.org",
        "/es/a",
        "example.org/es/",
    ),
    "http://example.org/en/12": ("example.org", "/en/12", "example.org/en/1"),
    "http://example.org/en/21": ("example.org", "/en/21", "org/"),
    "http://example.org/ES/": ("example.org", "/ES/", "org/"),
    "http://notexample.org/es/": ("notexample.org", "/es/", "org/"),
    "x://com/fr/": ("com", "/fr/", "com/fr/"),
    "http://É.com/de/\n://z": ("É.com", "/de/\n://z", "com/de/"),
    "http://example.org?/es/": ("example.org", "", None),
    "http://example.org:80/": ("example.org:80", "/", None),
    "http://borg/" + "a" * 50_000: ("borg", "/" + "a" * 50_000, None),
    "example.org/es/": ("", "", None),
    "": ("", "", None),
    None: ("", "", None),
}


def make_pages(spark, urls):
    return table(
        spark, [(page_id, url, None) for page_id, url in enumerate(urls)], PAGE_SCHEMA
    )


def test_longest_matching_rule_applies_and_edge_case_rows_are_classified(spark):
    duplicates_df = table(spark, [(None, "x://org/", None)] * 2, PAGE_SCHEMA)
    actual = classify_urls(
        make_pages(spark, URL_RULE_CASES).union(duplicates_df), URL_RULES
    ).collect()
    expected = [
        (page_id, *parts) for page_id, parts in enumerate(URL_RULE_CASES.values())
    ] + [(None, "org", "/", "org/")] * 2
    assert_same_rows([row[:4] for row in actual], expected)
    assert all(
        (
            row.verdict == URL_RULES[row.rule]
            if row.rule
            else row.verdict in ("allow", "block")
        )
        for row in actual
    )


def test_scores_match_reference_witten_bell_models(spark):
    rows = [
        (f"{generate_text(1, n)}.😀/{n}", ("allow", "block", None)[n % 3])
        for n in range(60)
    ]
    examples_df = spark.createDataFrame(rows, "address string, verdict string")
    training_rows = examples_df.filter(
        f"verdict IS NOT NULL AND pmod(xxhash64(address), {CALIBRATION_FOLDS}) > 0"
    ).collect()

    def extract_ngrams(address: str) -> list[tuple[str, str]]:
        return [
            (f"##{address}"[pos : pos + 2], character)
            for pos, character in enumerate(f"{address}#")
        ]

    ngram_counts = defaultdict(Counter)
    for address, verdict in training_rows:
        for context, character in extract_ngrams(address):
            for start in range(3):
                ngram_counts[verdict, context[start:]][character] += 1

    def log_probability(verdict: str, context: str, character: str) -> float:
        probability = 1 / ALPHABET_SIZE
        for counts in filter(
            None, (ngram_counts[verdict, context[start:]] for start in (2, 1, 0))
        ):
            probability = (counts[character] + len(counts) * probability) / (
                counts.total() + len(counts)
            )
        return math.log(probability)

    def score(address: str) -> float:
        log_ratios = [
            log_probability("allow", *ngram) - log_probability("block", *ngram)
            for ngram in extract_ngrams(address)
        ]
        return sum(log_ratios) / len(log_ratios)

    actual = dict(
        collect_sorted(score_addresses(examples_df, order=2), "address", "score")
    )
    assert actual == pytest.approx(
        {address: score(address) for address, _ in rows}, abs=1e-8
    )


def test_unmatched_urls_get_accurate_verdicts_and_calibrated_probabilities(spark):
    rng = random.Random(1)
    topics = {
        "allow": "library museum school science transit history garden health".split(),
        "block": "casino jackpot pills winbig lotto payday bonus xxx".split(),
    }

    def make_url(label: str, domain: str) -> str:
        return f"http://{'-'.join(rng.sample(topics[label], 2))}.{domain}/{rng.choice(topics[label])}/{rng.random()}"

    labels = rng.choices(list(topics), k=300)
    training_urls = [
        make_url(label, domain)
        for label, domain in (("allow", "org"), ("block", "biz"))
        for _ in range(300)
    ]
    classified_df = classify_urls(
        make_pages(spark, [make_url(label, "net") for label in labels] + training_urls),
        {"org/": "allow", "biz/": "block"},
    )
    unmatched_rows = classified_df.filter("rule IS NULL").collect()
    assert len(unmatched_rows) == len(labels)
    assert sum(
        row.verdict == labels[row.page_id] for row in unmatched_rows
    ) > 0.97 * len(labels)
    assert sum(
        (row.p_allow - (labels[row.page_id] == "allow")) ** 2 for row in unmatched_rows
    ) < 0.03 * len(labels)


def test_models_use_query_string_and_fragment(spark):
    suffixes = {
        "org": ["?topic=library", "#museum", "?\nschool"],
        "biz": ["?topic=casino", "#jackpot", "?\npills"],
    }
    unmatched_urls = [
        f"x://a.net/page{suffix}" for domain in suffixes for suffix in suffixes[domain]
    ]
    training_urls = [
        f"x://{n}.{domain}/page{suffix}"
        for domain in suffixes
        for suffix in suffixes[domain]
        for n in range(30)
    ]
    classified_df = classify_urls(
        make_pages(spark, unmatched_urls + training_urls),
        {"org/": "allow", "biz/": "block"},
    )
    assert collect_sorted(
        classified_df.filter("rule IS NULL"), "page_id", "verdict"
    ) == [*enumerate(["allow"] * 3 + ["block"] * 3)]


def test_unmatched_urls_default_to_allow_without_examples_of_both_classes(spark):
    classified_df = classify_urls(
        make_pages(spark, ["x://a.biz/", "x://b.biz/", "x://a.net/"]), {"biz/": "block"}
    )
    assert collect_sorted(
        classified_df.filter("p_allow IS NULL"), "page_id", "verdict"
    ) == [(0, "block"), (1, "block"), (2, "allow")]


def test_handles_empty_input_and_rejects_unknown_verdict(spark):
    assert classify_urls(make_pages(spark, []), {}).collect() == []
    with pytest.raises(ValueError, match="maybe"):
        classify_urls(make_pages(spark, []), {"org/": "maybe"})


def test_block_takes_precedence_among_equal_length_rules(spark):
    rules = {"a.org/": "allow", "org/xy": "block", "b.org/": "block", "org/uv": "allow"}
    classified_df = classify_urls(
        make_pages(spark, ["x://a.org/xy", "x://b.org/uv"]), rules
    )
    assert collect_sorted(classified_df, "page_id", "rule", "verdict") == [
        (0, "org/xy", "block"),
        (1, "b.org/", "block"),
    ]


def test_large_rule_table_matches_brute_force_search(spark):
    rng = random.Random(2)

    def generate_host_and_path(max_parts: int) -> tuple[str, str]:
        host = ".".join(
            rng.choices(["a", "b", "ab", "é", ""], k=rng.randint(1, max_parts))
        )
        return (
            host,
            "".join(["/", *rng.choices("xy/", k=max_parts)])[
                : rng.randint(0, max_parts + 1)
            ],
        )

    rules = [
        (*generate_host_and_path(3), rng.choice(["allow", "block"])) for _ in range(60)
    ]
    rules += [
        ("b.a", "/x/xy", "allow"),
        ("b.a", "/x/xy", "block"),
        ("b.a", "/x/xy", "allow"),
    ]
    url_parts = [
        *(generate_host_and_path(5) for _ in range(300)),
        ("a." * 2_000 + "b.a", "/x/xyz"),
    ]
    expected = []
    for page_id, (host, path) in enumerate(url_parts):
        matches = [
            (h + p, v)
            for h, p, v in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        if matches:
            expected.append(
                (
                    page_id,
                    *min(
                        matches,
                        key=lambda match: (
                            -len(match[0]),
                            match[1] != "block",
                            match[0],
                        ),
                    ),
                )
            )
    assert 50 < len(expected) < len(url_parts)

    rules_df = spark.createDataFrame(
        [*((h + p, v) for h, p, v in rules), (None, "block")],
        "rule string, verdict string",
    )
    bulk_rules_df = spark.range(300_000).selectExpr(
        "IF(id % 3 = 0, 'video.net/v' || id, id || '.biz/') AS rule", "'block'"
    )
    urls = [
        *(f"x://{host}{path}" for host, path in url_parts),
        "x://m.video.net/v1231",
        "x://www.77.biz/",
    ]
    classified_df = classify_urls(
        make_pages(spark, urls),
        rules_df.union(bulk_rules_df).selectExpr("*", "1 AS domain", "2 AS host"),
    )
    expected += [
        (len(url_parts), "video.net/v123", "block"),
        (len(url_parts) + 1, "77.biz/", "block"),
    ]
    assert (
        collect_sorted(
            classified_df.filter("rule IS NOT NULL"), "page_id", "rule", "verdict"
        )
        == expected
    )


def test_url_verdicts_query_applies_rule_or_falls_back_to_probability(spark, tiny_data):
    rows_by_id = {
        row.page_id: row
        for row in url_verdicts(spark, tiny_data)
        .filter("p_allow BETWEEN 0 AND 1")
        .collect()
    }
    expected = []
    for page_id, url in read_parquet_rows(tiny_data, "pages", ["page_id", "url"]):
        host, path = re.match("([^/?#]*)([^?#]*)", url.partition("://")[2]).groups()
        suffixes = [host.lower().split(".", n)[-1] for n in range(host.count(".") + 1)]
        matching_rules = [
            rule
            for rule in URL_RULES
            for suffix in suffixes
            if f"{suffix}{path}".startswith(rule)
        ]
        rule = max(matching_rules, key=len, default=None)
        verdict = URL_RULES.get(
            rule, "block" if rows_by_id[page_id].p_allow < 0.5 else "allow"
        )
        expected.append((page_id, host.lower(), path, rule, verdict))
    assert_same_rows([row[:5] for row in rows_by_id.values()], expected)

"""Allow or block URLs by rule, and classify unmatched URLs with models trained on the rule-labelled ones.

Allowed and blocked addresses each train a character-level Markov model, whose orders are interpolated with
Witten-Bell smoothing, so long contexts are weighted by how often they were observed. An address's score is
the mean log-likelihood ratio per character, which is calibrated into a probability on held-out
addresses. The models are DataFrames, and everything runs in built-in SQL functions.
"""

import json
import math
import string
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, from_json, lit

from roadlag.functions import exprs, real
from roadlag.llm.tables import settle
from roadlag.operators.skew import lookup

ALLOW, BLOCK = "allow", "block"

# With no observations, a model falls back to a uniform distribution over this many characters.
ALPHABET_SIZE = 128

# One in this many labelled addresses is held out of training to calibrate the scores.
CALIBRATION_FOLDS = 5


def classify_urls(
    pages: DataFrame,
    rules: DataFrame | Mapping[str, str],
    order: int = 4,
    min_probability: float = 0.5,
) -> DataFrame:
    """Classify each row's `url`, returning page_id, host, path, rule, verdict, and the models' score and p_allow.

    `rules` is a (rule, verdict) DataFrame of any size, or a mapping from `host/path` to 'allow' or 'block'; any other
    verdict raises ValueError. A rule matches its host and all subdomains by path prefix, and null rules are ignored.
    The longest match takes precedence, with ties resolved to 'block'. An unmatched URL is blocked if p_allow is below
    `min_probability`. `order` is the maximum context length in characters. The models score a URL's address:
    everything after `://`, including the query and fragment.

    A null URL, or one without `://`, is classified with an empty host and path. Long URLs are not
    truncated. Duplicate rows are preserved, but addresses are deduplicated for training. Unless
    both verdicts have training examples, p_allow is null and unmatched URLs are allowed.
    Other columns are ignored, and empty input returns no rows.
    """
    url_part_expr = (
        "coalesce(regexp_extract(url, '://([^/?#]*)([^?#]*)((?s).*)', {}), '')".format
    )
    urls = pages.selectExpr(
        "page_id",
        f"translate({url_part_expr(1)}, '{string.ascii_uppercase}', '{string.ascii_lowercase}') AS host",
        f"{url_part_expr(2)} AS path",
        f"{url_part_expr(3)} AS rest",
    )
    rule_matches = _find_longest_rule_matches(
        urls,
        (
            rules
            if isinstance(rules, DataFrame)
            else _build_rule_table(pages.sparkSession, rules)
        ),
    )
    labelled_urls = lookup(urls, rule_matches, ["host", "path"], "left")
    labelled_urls = settle(
        labelled_urls.selectExpr("* EXCEPT (rest)", "host || path || rest AS address"),
        "urls",
    )
    return lookup(
        labelled_urls, score_addresses(labelled_urls, order), ["address"]
    ).selectExpr(
        "page_id",
        "host",
        "path",
        "rule",
        f"coalesce(verdict, IF(p_allow < {real(min_probability)}, '{BLOCK}', '{ALLOW}')) AS verdict",
        "score",
        "p_allow",
    )


def score_addresses(examples: DataFrame, order: int = 4) -> DataFrame:
    """Train on the labelled (address, verdict) rows and return score and p_allow for every distinct address."""
    addresses = (
        examples.groupBy("address")
        .agg(F.max("verdict").alias("verdict"))
        .selectExpr(
            "*", f"pmod(xxhash64(address), {CALIBRATION_FOLDS}) = 0 AS held_out"
        )
    )
    ngrams = _extract_char_ngrams(settle(addresses, "addresses"), order)
    ngram_counts = ngrams.groupBy("gram").agg(
        *exprs(
            *(
                f"count_if(verdict = '{label}' AND NOT held_out) AS n_{label}"
                for label in (ALLOW, BLOCK)
            )
        )
    )
    log_ratios = settle(
        _compute_log_likelihood_ratios(settle(ngram_counts, "url-grams"), order),
        "url-model",
    )
    scores = (
        ngrams.join(log_ratios, "gram").groupBy("address_id")
        # Decimal sums are order-independent, so verdicts near the threshold are deterministic across reruns.
        .agg(
            *exprs(
                "double(avg(cast(log_ratio AS decimal(14, 9)))) AS score",
                "max(address) AS address",
            )
        )
    )
    scores = settle(scores.selectExpr("address.*", "score"), "url-scores")
    return scores.selectExpr(
        "address",
        "score",
        f"round(1 / (1 + exp(-({_log_odds(scores)}))), 9) AS p_allow",
    )


def _build_rule_table(spark: SparkSession, rules: Mapping[str, str]) -> DataFrame:
    rule_map = from_json(lit(json.dumps(dict(rules))), "map<string, string>")
    return spark.range(1, numPartitions=1).select(
        explode(rule_map).alias("rule", "verdict")
    )


def _find_longest_rule_matches(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the longest matching rule and its verdict for each (host, path) that has a match.

    Each URL is expanded into candidate rules: every host suffix that has rules, with the path truncated to each of that
    domain's rule path lengths. This keeps both joins many-to-one, however many rules and URLs share a domain.
    """
    rules = rules.filter("rule IS NOT NULL").selectExpr(
        "rule", "verdict", "substring_index(rule, '/', 1) AS domain"
    )
    n_labels_expr = "regexp_count({}, '[.]') + 1".format
    max_domain_labels, invalid_row = rules.selectExpr(
        f"coalesce(max({n_labels_expr('domain')}), 1)",
        f"min(IF(verdict IN ('{ALLOW}', '{BLOCK}'), NULL, struct(rule, verdict)))",
    ).first()
    if invalid_row:
        raise ValueError(
            f"the rule {invalid_row.rule!r} must be {ALLOW!r} or {BLOCK!r}, not {invalid_row.verdict!r}"
        )
    domains = rules.groupBy("domain").agg(
        expr("collect_set(length(rule) - length(domain)) AS path_lengths")
    )
    verdicts = rules.groupBy("rule").agg(F.max("verdict").alias("verdict"))
    host_suffixes = (
        urls.select("host", "path")
        .distinct()
        .selectExpr(
            "*",
            f"explode(sequence(1, least({n_labels_expr('host')}, {max_domain_labels}))) AS n_labels",
        )
        .selectExpr("host", "path", "substring_index(host, '.', -n_labels) AS domain")
    )
    candidates = (
        lookup(host_suffixes, domains, ["domain"])
        .selectExpr("host", "path", "domain", "explode(path_lengths) AS path_length")
        .selectExpr("host", "path", "domain || left(path, path_length) AS rule")
    )
    best_match_expr = (
        f"min(struct(-length(rule), verdict != '{BLOCK}', rule, verdict)) AS fit"
    )
    matches = (
        lookup(candidates, verdicts, ["rule"])
        .groupBy("host", "path")
        .agg(expr(best_match_expr))
    )
    return matches.select("host", "path", "fit.rule", "fit.verdict")


def _extract_char_ngrams(addresses: DataFrame, order: int) -> DataFrame:
    """Emit one n-gram per character and end marker of each address. Only its first row includes the address."""
    padding_char = "chr(0)"
    return (
        addresses.selectExpr(
            "*",
            "unhex(md5(address)) AS address_id",
            f"split(repeat({padding_char}, {order}) || address || {padding_char}, '') AS padded",
        )
        .selectExpr("*", f"explode(sequence(1, size(padded) - {order})) AS at")
        .selectExpr(
            "address_id",
            "verdict",
            "held_out",
            "IF(at = 1, struct(address, verdict, held_out), NULL) AS address",
            f"concat_ws('', slice(padded, at, {order + 1})) AS gram",
        )
    )


def _compute_log_likelihood_ratios(ngram_counts: DataFrame, order: int) -> DataFrame:
    """Compute the allow/block log-likelihood ratio of each n-gram's last character given its context."""
    labels = (ALLOW, BLOCK)
    suffixes = ngram_counts.selectExpr(
        "*", f"explode(sequence(0, {order})) AS depth"
    ).selectExpr(
        "*",
        "right(gram, depth + 1) AS suffix",
        "left(right(gram, depth + 1), depth) AS context",
    )
    suffix_counts = suffixes.groupBy("suffix", "context").agg(
        *(F.sum(f"n_{label}").alias(f"n_{label}") for label in labels)
    )
    context_counts = suffix_counts.groupBy("context").agg(
        *exprs(*(f"sum(n_{label}) AS total_{label}" for label in labels)),
        *exprs(
            *(
                f"greatest(count_if(n_{label} > 0), 1) AS kinds_{label}"
                for label in labels
            )
        ),
    )
    counts_by_order = lookup(
        suffixes.select("gram", "depth", "suffix"),
        lookup(suffix_counts, context_counts, ["context"]),
        ["suffix"],
    )
    fields = ", ".join(
        f"{name}_{label}" for name in ("n", "total", "kinds") for label in labels
    )

    def build_probability_expr(label: str) -> str:
        interpolation = f"(level.n_{label} + level.kinds_{label} * shorter) / (level.total_{label} + level.kinds_{label})"
        return f"aggregate(levels, {real(1 / ALPHABET_SIZE)}, (shorter, level) -> {interpolation})"

    return (
        counts_by_order.groupBy("gram")
        .agg(expr(f"sort_array(collect_list(struct(depth, {fields}))) AS levels"))
        .selectExpr(
            "gram",
            f"ln({build_probability_expr(ALLOW)} / {build_probability_expr(BLOCK)}) AS log_ratio",
        )
    )


def _log_odds(scores: DataFrame) -> str:
    """Build SQL for the log-odds of 'allow', linear in `score`, assuming Gaussian classes with equal variance.

    Falls back to the raw score if there are too few held-out addresses or the models do not separate them.
    """
    moments = exprs(
        "count(*) AS n", "avg(score) AS mean", "var_pop(score) * count(*) AS scatter"
    )
    group_stats = (
        scores.filter("verdict IS NOT NULL")
        .groupBy("verdict", "held_out")
        .agg(*moments)
        .head(4)
    )
    if sum(not row.held_out for row in group_stats) < 2:
        return "double(NULL)"
    held_out_stats = {row.verdict: row for row in group_stats if row.held_out}
    allow = held_out_stats.get(ALLOW)
    block = held_out_stats.get(BLOCK)
    if not (
        allow
        and block
        and allow.mean > block.mean
        and allow.scatter + block.scatter > 0
    ):
        return "score"
    slope = (
        (allow.mean - block.mean)
        * (allow.n + block.n - 2)
        / (allow.scatter + block.scatter)
    )
    return f"{real(slope)} * (score - {real((allow.mean + block.mean) / 2)}) + {real(math.log(allow.n / block.n))}"

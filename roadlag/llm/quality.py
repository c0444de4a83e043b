"""Rule-based quality filtering for documents and the hosts that publish them.

A document that passes every rule can still be rejected if most of its host's documents fail. Raw failure
rates would penalize a small host for one bad page, so each rate is shrunk towards the corpus mean using a beta
prior whose mean and strength are estimated from all hosts. Only built-in SQL functions are used.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from roadlag.functions import exprs, real
from roadlag.llm.tables import (
    KEY_COLUMNS,
    WORD_PATTERN,
    build_key_exprs,
    to_keyed_rows,
    settle,
)

SIGNALS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

# Lower and upper bounds on the prior's effective sample size, in documents.
PRIOR_STRENGTH = (4.0, 10_000.0)


@dataclass(frozen=True)
class QualityRules:
    """Document quality thresholds, and the minimum host pass rate as a fraction of the corpus pass rate."""

    min_words: int = 50
    max_repeat_share: float = 0.5
    max_symbols_per_word: float = 0.1
    max_dup_line_share: float = 0.5
    max_capital_share: float = 0.5
    word_length: tuple[float, float] = (2.0, 15.0)
    min_host_yield: float = 0.5

    def violations(self) -> dict[str, str]:
        """Map each rule name to a SQL predicate that is true when the rule is violated."""
        min_length, max_length = map(real, self.word_length)
        return {
            "too_short": f"n_words < {self.min_words}",
            "repetitive": f"n_repeat_words > {real(self.max_repeat_share)} * n_words",
            "symbols": f"n_symbols > {real(self.max_symbols_per_word)} * n_words",
            "repeated_lines": f"n_dup_lines > {real(self.max_dup_line_share)} * n_lines",
            "shouting": f"n_capitals > {real(self.max_capital_share)} * word_chars",
            "word_length": f"word_chars NOT BETWEEN {min_length} * n_words AND {max_length} * n_words",
        }


def evaluate_documents(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    host_expr: str = "source",
    passthrough_columns: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Evaluate the quality of each row's `text` and of its host, given by the SQL expression `host_expr`.

    Returns `passthrough_columns` in the `row` struct, the `SIGNALS`, broken_rules, base_failed (too short or
    repetitive), host_failure_rate, host_rejected and kept (no rule is violated and the host is not rejected).

    Null and empty texts have no words and fail as too short. Long texts are not truncated.
    Duplicate rows are each counted and returned. Rows with a null host are evaluated on the rules alone.
    Other columns are ignored, and empty input returns no rows.
    """
    violations_expr = ", ".join(
        f"IF({condition}, '{name}', NULL)"
        for name, condition in rules.violations().items()
    )
    texts = docs.select(
        struct(*passthrough_columns).alias("row"),
        *exprs(f"{host_expr} AS host", "coalesce(text, '') AS text"),
    )
    doc_metrics = _with_signals(texts).selectExpr(
        "*", f"array_compact(array({violations_expr})) AS broken_rules"
    )
    doc_metrics = settle(
        doc_metrics.selectExpr("*", "size(broken_rules) > 0 AS failed"), "quality"
    )
    host_stats = settle(evaluate_hosts(doc_metrics, rules.min_host_yield), "hosts")
    return doc_metrics.join(host_stats, "host", "left").selectExpr(
        "row",
        *SIGNALS,
        "broken_rules",
        "arrays_overlap(broken_rules, array('too_short', 'repetitive')) AS base_failed",
        "host_failure_rate",
        "host_rejected IS TRUE AS host_rejected",
        "NOT failed AND host_rejected IS NOT TRUE AS kept",
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), host_expr: str = "source"
) -> DataFrame:
    """Return the rows that pass `evaluate_documents`, preserving all input columns regardless of name."""
    content_expr = f"text, {host_expr}"
    results = evaluate_documents(
        docs.selectExpr(
            *build_key_exprs(content=content_expr), "text", f"{host_expr} AS host"
        ),
        rules,
        "host",
        KEY_COLUMNS,
    )
    return (
        to_keyed_rows(docs, content_expr)
        .join(results.filter("NOT kept").select("row.*"), KEY_COLUMNS, "left_anti")
        .select("row.*")
    )


def evaluate_hosts(doc_results: DataFrame, min_relative_pass_rate: float) -> DataFrame:
    """Aggregate (host, failed) rows into n_docs, n_failed, smoothed host_failure_rate and host_rejected per host.

    A host is rejected if its smoothed pass rate is below `min_relative_pass_rate` times the pooled rate of all hosts.
    """
    host_counts = (
        doc_results.filter("host IS NOT NULL")
        .groupBy("host")
        .agg(*exprs("count(*) AS n_docs", "count_if(failed) AS n_failed"))
    )
    mean, strength = _fit_beta_prior(host_counts)
    return host_counts.selectExpr(
        "*",
        f"(n_failed + {real(mean * strength)}) / (n_docs + {real(strength)}) AS host_failure_rate",
    ).selectExpr(
        "*",
        f"1 - host_failure_rate < {real(min_relative_pass_rate * (1 - mean))} AS host_rejected",
    )


def _fit_beta_prior(host_counts: DataFrame) -> tuple[float, float]:
    """Estimate the prior mean and strength of host failure rates by the method of moments (Kleinman, 1973)."""
    min_strength, max_strength = PRIOR_STRENGTH
    n_hosts, n_docs, n_failed, sum_squared_docs, weighted_sum_squared_rates = (
        host_counts.selectExpr(
            "count(*)",
            "sum(n_docs)",
            "sum(n_failed)",
            "sum(pow(n_docs, 2))",
            "sum(pow(n_failed, 2) / n_docs)",
        ).first()
    )
    if not n_hosts:
        return 0.0, max_strength
    mean = n_failed / n_docs
    variance = mean * (1 - mean)
    overdispersion = (
        weighted_sum_squared_rates - n_docs * mean**2 - variance * (n_hosts - 1)
    )
    max_overdispersion = variance * (n_docs - sum_squared_docs / n_docs - (n_hosts - 1))
    if overdispersion <= 0 or max_overdispersion <= 0:
        return mean, max_strength
    return mean, min(
        max(max_overdispersion / overdispersion - 1, min_strength), max_strength
    )


def _with_signals(texts: DataFrame) -> DataFrame:
    """Replace `text` with its quality signal columns, without a shuffle.

    Repeated word trigrams are found by sorting integers that pack each trigram's hash into the high bits and its
    position into the low bits. Only the few trigrams with a duplicate hash are then compared as text.
    """
    trigram_template = "words[{0}], words[{0} + 1], words[{0} + 2]".format
    hashes_expr = f"transform(sequence(0, size(words) - 3), at -> shiftleft(xxhash64({trigram_template('at')}), 31) | at)"
    candidates_expr = "filter(hashed, (key, i) -> key >> 31 IN (get(hashed, i - 1) >> 31, get(hashed, i + 1) >> 31))"
    positions_expr = f"transform({candidates_expr}, key -> int(key & {2**31 - 1}))"
    trigrams_expr = f"transform({positions_expr}, at -> struct(concat_ws(' ', {trigram_template('at')}) AS words, at AS at))"
    duplicates_expr = "filter(spelled, (own, i) -> own.words IN (get(spelled, i - 1).words, get(spelled, i + 1).words))"
    return (
        texts.selectExpr(
            "*",
            f"regexp_extract_all(text, {WORD_PATTERN}, 0) AS words",
            rf"filter(split(text, '\n'), line -> line RLIKE {WORD_PATTERN}) AS lines",
        )
        .selectExpr(
            "*", f"IF(size(words) < 3, array(), sort_array({hashes_expr})) AS hashed"
        )
        .selectExpr("*", f"sort_array({trigrams_expr}) AS spelled")
        .selectExpr(
            "row",
            "host",
            "bigint(size(words)) AS n_words",
            "bigint(length(concat_ws('', words))) AS word_chars",
            "bigint(regexp_count(text, '[#*$%&|<>]')) AS n_symbols",
            r"regexp_count(text, r'\p{Lu}') AS n_capitals",
            "size(lines) AS n_lines",
            "bigint(size(lines) - size(array_distinct(lines))) AS n_dup_lines",
            f"bigint(size(array_distinct(flatten(transform({duplicates_expr}, own -> sequence(own.at, own.at + 2))))))"
            " AS n_repeat_words",
        )
    )

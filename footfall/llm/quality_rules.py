"""Rule-based quality filtering, with results stored as a failure bitmask per document.

Scanning the text is the expensive part, so every rule is evaluated once and the results table stores
one bit per rule alongside the text metrics. A policy is a versioned pair of bitmasks. Applying a policy,
comparing two or running rule ablations then reads one integer per document and no text.
"""

import operator
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_and,
    bit_count,
    bit_get,
    bit_or,
    bitwise_not,
    col,
    count,
    expr,
    inline,
    lit,
    shiftleft,
    struct,
    when,
)

from footfall.llm.measurements import measure_text
from footfall.storage import materialize


@dataclass(frozen=True)
class Rule:
    """A quality rule. A document fails it when ``fails``, a SQL predicate on the text metrics, is true."""

    bit: int
    name: str
    fails: str


# Stored results depend on these bit positions. To change a rule, add it under a new bit and create a new policy.
RULES = (
    Rule(0, "too_short", "n_words < 50"),
    Rule(1, "repetitive", "100 * n_repeat_words > 50 * n_words"),
    Rule(2, "too_long", "n_words > 100000"),
    Rule(3, "odd_word_length", "word_chars < 2 * n_words OR word_chars > 15 * n_words"),
    Rule(4, "symbol_heavy", "10 * n_symbols > n_words"),
    Rule(5, "few_letter_words", "10 * n_letter_words < 8 * n_words"),
    Rule(6, "duplicate_lines", "10 * n_dup_lines > 3 * n_lines"),
    Rule(7, "mostly_bullets", "10 * n_bullet_lines > 9 * n_lines"),
    Rule(8, "trailing_off", "10 * n_ellipsis_lines > 3 * n_lines"),
    Rule(9, "shouting", "2 * n_capitals > n_letters"),
    Rule(10, "one_word_dominates", "4 * top_word_count > n_words"),
    Rule(11, "stuttering", "5 * n_stutters > n_words"),
    Rule(12, "digit_heavy", "4 * n_digits > word_chars"),
    Rule(13, "garbled", "100 * n_unprintable > word_chars"),
    Rule(14, "no_sentences", "n_stops = 0"),
    Rule(15, "giant_word", "longest_word > 1000"),
)


def rule_mask(names: Iterable[str]) -> int:
    bit_by_name = {rule.name: rule.bit for rule in RULES}
    return sum({1 << bit_by_name[name] for name in names})


@dataclass(frozen=True)
class Policy:
    """A filter policy that keeps documents failing no ``fatal`` rules and at most ``tolerance`` ``minor`` rules."""

    version: int
    fatal: tuple[str, ...]
    minor: tuple[str, ...] = ()
    tolerance: int = 0

    def keeps(self, failures: Column | str = "failures") -> Column:
        failure_mask = col(failures) if isinstance(failures, str) else failures
        n_minor_failures = bit_count(failure_mask.bitwiseAND(rule_mask(self.minor)))
        return (failure_mask.bitwiseAND(rule_mask(self.fatal)) == 0) & (
            n_minor_failures <= self.tolerance
        )


MINIMAL_POLICY = Policy(1, fatal=("too_short", "repetitive"))
STRICT_POLICY = Policy(2, fatal=tuple(rule.name for rule in RULES[:16]))
STANDARD_POLICY = Policy(
    3,
    fatal=(
        *MINIMAL_POLICY.fatal,
        "odd_word_length",
        "symbol_heavy",
        "few_letter_words",
        "shouting",
        "stuttering",
        "garbled",
    ),
    minor=(
        "too_long",
        "duplicate_lines",
        "mostly_bullets",
        "trailing_off",
        "one_word_dominates",
        "digit_heavy",
        "no_sentences",
        "giant_word",
    ),
    tolerance=1,
)
POLICIES = {
    policy.version: policy
    for policy in (MINIMAL_POLICY, STRICT_POLICY, STANDARD_POLICY)
}


def build_rule_results(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Write and return one row per input row: ``doc_id``, metrics over its full text, and the ``failures`` bitmask.

    Results are written to ``path``, which must not exist, or to the shared folder by default. Null or
    empty text has all metrics set to 0 and fails as too short. Null ids and duplicate rows are preserved,
    other columns are ignored, and empty input produces empty output.
    """
    failure_bits = (
        shiftleft(expr(rule.fails).cast("bigint"), rule.bit) for rule in RULES
    )
    metrics = docs.select("doc_id", measure_text("text").alias("counts")).select(
        "doc_id", "counts.*"
    )
    rule_results = metrics.withColumn("failures", reduce(operator.add, failure_bits))
    if path is None:
        return materialize(rule_results, "rule-ledger")
    rule_results.write.parquet(path)
    return docs.sparkSession.read.schema(rule_results.schema).parquet(path)


def apply_policy(
    rule_results: DataFrame, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Add ``kept``, ``policy_version`` and ``failed_rules`` (the names of all failed rules) to the rule results."""
    failed_names = (
        when(bit_get("failures", lit(rule.bit)) == 1, rule.name) for rule in RULES
    )
    failed_rules = array_compact(array(*failed_names))
    return rule_results.withColumns(
        {
            "kept": policy.keeps(),
            "policy_version": lit(policy.version),
            "failed_rules": failed_rules,
        }
    )


def compute_rule_ablations(
    rule_results: DataFrame, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Measure the effect of disabling each rule. Returns one row per ``rule``, or no rows for empty input.

    ``failing_docs`` fail the rule; ``regained_docs`` and ``regained_words`` would be recovered by disabling it.
    ``always_with`` and ``ever_with`` are the bitwise AND and OR of the failing documents' failure bitmasks.
    """
    rules = array(
        *(
            struct(lit(rule.name).alias("rule"), lit(1 << rule.bit).alias("mask"))
            for rule in RULES
        )
    )
    mask = col("mask").cast("bigint")
    failures = col("failures")
    fails_rule = failures.bitwiseAND(mask) != 0
    is_regained = ~policy.keeps() & policy.keeps(failures.bitwiseAND(bitwise_not(mask)))
    return (
        _aggregate_by_failure_mask(rule_results)
        .select("*", inline(rules))
        .groupBy("rule")
        .agg(
            F.sum(when(fails_rule, col("docs")).otherwise(0)).alias("failing_docs"),
            F.sum(when(is_regained, col("docs")).otherwise(0)).alias("regained_docs"),
            F.sum(when(is_regained, col("words")).otherwise(0)).alias("regained_words"),
            bit_and(when(fails_rule, failures)).alias("always_with"),
            bit_or(when(fails_rule, failures)).alias("ever_with"),
        )
    )


def compare_policies(rule_results: DataFrame, old: Policy, new: Policy) -> DataFrame:
    """Count ``docs`` and ``words`` for each observed combination of ``kept_before`` and ``kept_after``."""
    by_outcome = _aggregate_by_failure_mask(rule_results).groupBy(
        old.keeps().alias("kept_before"), new.keeps().alias("kept_after")
    )
    return by_outcome.agg(F.sum("docs").alias("docs"), F.sum("words").alias("words"))


def _aggregate_by_failure_mask(rule_results: DataFrame) -> DataFrame:
    """Count documents and words per failure bitmask, which has low cardinality."""
    return rule_results.groupBy("failures").agg(
        count("*").alias("docs"), F.sum("n_words").alias("words")
    )

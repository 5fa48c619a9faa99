"""Rule-based quality filtering, with failures stored as a bitmask in a metrics table.

Texts are scanned once to compute metrics and set one bit per failed rule. A policy is a pair of
bitmasks, so changing it or running a rule ablation reads only the metrics table.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    concat_ws,
    count,
    expr,
    inline,
    lit,
    struct,
    when,
)

from wireloom.llm.frames import stored, make_text_udf
from wireloom.llm.measurements import MEASUREMENTS, measure_texts

# Failure condition for each rule. Append only: a rule's index is its bit position in stored tables.
RULES = {
    "too_few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "symbol_heavy": "100 * n_symbols > 10 * n_words",
    "few_letter_words": "100 * n_letter_words < 80 * n_words",
    "shouting": "n_upper > n_lower AND 100 * n_upper > 25 * word_chars",
    "garbled": "100 * n_garbled > word_chars",
    "dominant_word": "100 * n_top_word > 30 * n_words",
    "odd_word_length": "word_chars < 3 * n_words OR word_chars > 10 * n_words",
    "duplicate_lines": "100 * n_dup_line_words > 20 * n_words",
    "unpunctuated": "100 * n_closed_lines < 12 * n_lines",
    "bullet_list": "100 * n_bullet_lines > 90 * n_lines",
    "cut_off_lines": "100 * n_ellipsis_lines > 30 * n_lines",
}


def rule_mask(*names: str) -> int:
    return sum(1 << list(RULES).index(name) for name in set(names))


@dataclass(frozen=True)
class Policy:
    """A document is kept if it fails no ``fatal`` rule and at most ``tolerated`` ``minor`` ones."""

    version: str
    fatal: int
    minor: int = 0
    tolerated: int = 0

    def keeps(self, failures: Column) -> Column:
        within_tolerance = bit_count(failures.bitwiseAND(self.minor)) <= self.tolerated
        return (failures.bitwiseAND(self.fatal) == 0) & within_tolerance

    def without(self, mask: int) -> "Policy":
        return replace(self, fatal=self.fatal & ~mask, minor=self.minor & ~mask)


_NOISE_RULES = rule_mask(
    "symbol_heavy", "few_letter_words", "shouting", "garbled", "dominant_word"
)
_LAYOUT_RULES = rule_mask(
    "odd_word_length", "duplicate_lines", "unpunctuated", "bullet_list", "cut_off_lines"
)
BASE = Policy("base-1", rule_mask("too_few_words", "repeated_phrases"))
STANDARD = Policy("standard-1", BASE.fatal | _NOISE_RULES, _LAYOUT_RULES, tolerated=1)
STRICT = Policy("strict-1", STANDARD.fatal | _LAYOUT_RULES)


def build_quality_metrics(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Write and return a table of ``doc_id``, all text metrics and the ``failures`` bitmask.

    The table is written to ``path``, or to the shared scratch space by default. Null or empty text
    has all-zero metrics and fails only ``too_few_words``. Long texts are not truncated. A value
    exactly at a threshold passes. Each input row yields one output row, even if its ID is null or
    duplicated. Other columns are ignored, and empty input produces empty output.
    """
    schema = ", ".join(f"{name} long" for name in MEASUREMENTS)
    counts = docs.select(
        "doc_id", make_text_udf(measure_texts, schema)("text").alias("counts")
    )
    mask_sql = " | ".join(
        f"if({condition}, {rule_mask(name)}L, 0L)" for name, condition in RULES.items()
    )
    metrics = counts.select("doc_id", "counts.*").withColumn("failures", expr(mask_sql))
    return stored(metrics, "ledger", path)


def apply_policy(metrics: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Add the ``kept`` flag, ``policy`` version and ``failed_rules`` to the metrics table."""
    failures = col("failures")
    failed_rules = [
        when(failures.bitwiseAND(rule_mask(name)) != 0, name) for name in RULES
    ]
    return metrics.withColumns(
        {
            "kept": policy.keeps(failures),
            "policy": lit(policy.version),
            "failed_rules": concat_ws(",", *failed_rules),
        }
    )


def ablate_rules(metrics: DataFrame, *policies: Policy) -> DataFrame:
    """Report the effect of removing each ``rule`` from each ``policy``.

    ``failing`` counts documents that fail the rule, and ``kept`` those that pass the policy.
    ``regained`` and ``regained_words`` count the rejected documents and words that would be kept
    without the rule. Metrics are pre-aggregated by failure bitmask. Empty input produces empty
    output.
    """
    failures = col("failures")
    counts_by_mask = metrics.groupBy("failures").agg(
        count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    ablations = [
        struct(
            lit(policy.version).alias("policy"),
            lit(name).alias("rule"),
            (failures.bitwiseAND(rule_mask(name)) != 0).alias("fails"),
            policy.keeps(failures).alias("passes"),
            policy.without(rule_mask(name)).keeps(failures).alias("would_pass"),
        )
        for policy in policies
        for name in RULES
    ]
    return (
        counts_by_mask.select("documents", "words", inline(array(*ablations)))
        .groupBy("policy", "rule")
        .agg(
            expr("sum(if(fails, documents, 0)) AS failing"),
            expr("sum(if(passes, documents, 0)) AS kept"),
            expr("sum(if(would_pass AND NOT passes, documents, 0)) AS regained"),
            expr("sum(if(would_pass AND NOT passes, words, 0)) AS regained_words"),
        )
    )

"""Rule-based quality filtering that computes text metrics once and evaluates policies with bitwise operations.

The metrics table stores each document's metrics and one bit for each rule it fails. A policy is a bitmask
over those bits, so changing the policy or measuring a rule's impact never rescans the text.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    count,
    expr,
    inline,
    lit,
    struct,
    when,
)

from spreadscan.llm.batches import sanitize_text, with_computed_columns
from spreadscan.llm.ragged import Ragged, prefix_sums
from spreadscan.llm.words import mixed
from spreadscan.workspace import materialize

QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_doubled_words",
    "n_letters",
    "n_capitals",
)
SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 5

# Failure condition for each rule. A rule's position determines its bit in stored tables, so append new rules at the end.
RULES = {
    "too_few_words": "n_words < 10",
    "repeated_passages": "100 * n_repeat_words > 20 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "stuttering": "100 * n_doubled_words > 30 * n_words",
    "shouting": "100 * n_capitals > 70 * n_letters",
    "few_letters": "100 * n_letters < 40 * word_chars",
    "odd_word_length": "word_chars NOT BETWEEN 2 * n_words AND 15 * n_words",
    "mostly_repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "many_repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "many_non_letters": "100 * n_letters < 80 * word_chars",
    "too_many_words": "n_words > 100000",
}
RULE_BITS = {name: 1 << position for position, name in enumerate(RULES)}


@dataclass(frozen=True)
class QualityPolicy:
    """A versioned set of rules, all of which a document must pass."""

    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum({RULE_BITS[rule] for rule in self.rules})

    def failures(self) -> Column:
        return col("failure_bits").bitwiseAND(self.mask)


BASE_POLICY = QualityPolicy(1, ("too_few_words", "repeated_passages"))
STANDARD_POLICY = QualityPolicy(
    2,
    (
        *BASE_POLICY.rules,
        "many_symbols",
        "stuttering",
        "shouting",
        "few_letters",
        "odd_word_length",
        "mostly_repeated_lines",
    ),
)
STRICT_POLICY = QualityPolicy(
    3,
    (
        *STANDARD_POLICY.rules,
        "many_repeated_lines",
        "many_non_letters",
        "too_many_words",
    ),
)


def with_quality_metrics(docs: DataFrame) -> DataFrame:
    """Add the ``QUALITY_METRICS`` columns and ``failure_bits`` in a single scan without a shuffle.

    Words are split on ASCII whitespace and lines on line feeds; blank lines are ignored. ``n_repeat_words``
    counts words covered by a 5-gram that occurs more than once in the text, ``n_doubled_words`` counts words
    equal to the previous word, and ``n_dup_lines`` counts lines that duplicate an earlier line.

    A null or empty text has all-zero metrics and fails only ``too_few_words``. Long texts are never truncated.
    A value exactly at a rule's threshold passes. Duplicate rows are preserved, existing columns with the same
    names are replaced, and empty input produces empty output.
    """
    schema = ", ".join(f"{name} long" for name in QUALITY_METRICS)
    failure_bits = sum(
        expr(RULES[name]).cast("long") * bit for name, bit in RULE_BITS.items()
    )
    return with_computed_columns(
        docs, sanitize_text(), _compute_metrics, schema
    ).withColumn("failure_bits", failure_bits)


def write_quality_metrics(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Write the metrics table, without the text, and read it back.

    ``path`` must be a new directory. If it is omitted, the table is written to the shared workspace.
    """
    metrics_df = with_quality_metrics(docs).select(
        "doc_id", *QUALITY_METRICS, "failure_bits"
    )
    if path is None:
        return materialize(metrics_df, "ledger")
    metrics_df.write.parquet(path)
    return docs.sparkSession.read.schema(metrics_df.schema).parquet(path)


def apply_policy(
    metrics_df: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Add a ``kept`` flag for whether each document passes ``policy``, along with the ``policy_version``."""
    return metrics_df.withColumns(
        {"kept": policy.failures() == 0, "policy_version": lit(policy.version)}
    )


def compute_rule_ablations(
    metrics_df: DataFrame,
    policies: Sequence[QualityPolicy] = (BASE_POLICY, STANDARD_POLICY, STRICT_POLICY),
) -> DataFrame:
    """Compute each rule's marginal impact, with one row per (policy, rule) pair and no rows for empty input.

    ``failing_docs`` counts the documents that fail the rule. ``decided_docs`` and ``decided_words`` cover those
    that fail no other rule in the policy: they would be kept if the rule were removed (when ``in_policy``), or
    dropped if it were added. ``companion_bits`` is a bitmask of the other rules that fail together with it on
    at least one document.
    """
    pattern_counts = metrics_df.groupBy("failure_bits").agg(
        count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    policy_rule_pairs = array(
        *[
            struct(*map(lit, (p.version, p.mask, rule, bit)))
            for p in policies
            for rule, bit in RULE_BITS.items()
        ]
    )
    failure_bits = col("failure_bits")
    bit = col("rule_bit")
    mask = col("mask")
    fails_rule = failure_bits.bitwiseAND(bit) != 0
    other_failures = failure_bits.bitwiseXOR(bit)
    is_sole_failure = fails_rule & (other_failures.bitwiseAND(mask) == 0)
    return (
        pattern_counts.select(
            "*",
            inline(policy_rule_pairs).alias(
                "policy_version", "mask", "rule", "rule_bit"
            ),
        )
        .groupBy(
            "policy_version",
            "rule",
            "rule_bit",
            (mask.bitwiseAND(bit) != 0).alias("in_policy"),
        )
        .agg(
            F.sum(when(fails_rule, col("docs")).otherwise(0)).alias("failing_docs"),
            F.sum(when(is_sole_failure, col("docs")).otherwise(0)).alias(
                "decided_docs"
            ),
            F.sum(when(is_sole_failure, col("words")).otherwise(0)).alias(
                "decided_words"
            ),
            bit_or(when(fails_rule, other_failures).otherwise(0)).alias(
                "companion_bits"
            ),
        )
    )


def drop_low_quality(
    docs: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Return the rows that pass ``policy``, with all columns unchanged."""
    metrics_df = with_quality_metrics(docs.select(struct("*").alias("row"), "text"))
    return apply_policy(metrics_df, policy).filter("kept").select("row.*")


def _compute_metrics(texts: pa.Array) -> dict[str, np.ndarray]:
    words, distinct_words = _dictionary_encode(pc.ascii_split_whitespace(texts))
    lines, distinct_lines = _dictionary_encode(pc.split_pattern(texts, "\n"))
    text_indices = words.owners
    stride = len(distinct_lines) + 1
    distinct_line_counts = np.bincount(
        np.unique(lines.owners * stride + lines.values) // stride, minlength=lines.size
    )
    is_doubled = (np.diff(words.values, prepend=-1) == 0) & (
        np.diff(text_indices, prepend=-1) == 0
    )
    return {
        "n_words": words.lengths,
        "n_lines": lines.lengths,
        "n_dup_lines": lines.lengths - distinct_line_counts,
        "n_repeat_words": words.sums(_in_repeated_window(words.values, text_indices)),
        "n_doubled_words": words.sums(is_doubled),
        **{
            name: words.sums(counts[words.values])
            for name, counts in _count_characters(distinct_words).items()
        },
    }


def _dictionary_encode(tokens: pa.ListArray) -> tuple[Ragged, pa.Array]:
    """Dictionary-encode each text's non-blank tokens and return the indices and the dictionary."""
    non_blank = pc.not_equal(pc.ascii_ltrim_whitespace(tokens.values), "")
    encoded = tokens.values.filter(non_blank).dictionary_encode()
    offsets = prefix_sums(non_blank.to_numpy(zero_copy_only=False))[
        tokens.offsets.to_numpy()
    ]
    return Ragged(encoded.indices.to_numpy(), offsets), encoded.dictionary


def _count_characters(words: pa.Array) -> dict[str, np.ndarray]:
    code_points = np.frombuffer(
        Ragged.from_arrow(words).values.tobytes().decode().encode("utf-32-le"), "<u4"
    )
    characters = Ragged(code_points, prefix_sums(pc.utf8_length(words).to_numpy()))
    alphabet = np.flatnonzero(np.bincount(code_points, minlength=1))
    alphabet_chars = pa.array(map(chr, alphabet.tolist()), pa.string())

    def count_matches(pattern: str) -> np.ndarray:
        matches = np.zeros(alphabet.max(initial=0) + 1, bool)
        matches[alphabet] = pc.match_substring_regex(alphabet_chars, pattern)
        return characters.sums(matches[code_points])

    return {
        "word_chars": characters.lengths,
        "n_symbols": count_matches(f"[{SYMBOLS}]"),
        "n_letters": count_matches(r"[\pL\pM]"),
        "n_capitals": count_matches(r"\p{Lu}"),
    }


def _in_repeated_window(words: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by a window that is repeated within the same text.

    Candidate windows are found by hash, then compared word by word to rule out collisions.
    """
    num_windows = max(len(words) - WINDOW_WORDS + 1, 0)
    hashes = text_indices[:num_windows].astype(np.uint64)
    for shift in range(WINDOW_WORDS):
        hashes = mixed(hashes) + words[shift : shift + num_windows].astype(np.uint64)
    sorted_hashes = np.sort(hashes)
    is_repeated = pc.is_in(
        hashes, pa.array(sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]])
    ).to_numpy(zero_copy_only=False)
    candidates = np.flatnonzero(
        is_repeated & (text_indices[:num_windows] == text_indices[WINDOW_WORDS - 1 :])
    )

    # Two candidates share a group id only while they come from the same text and all words compared so far match.
    group_ids = text_indices[candidates]
    for shift in range(WINDOW_WORDS):
        group_ids = np.unique(
            group_ids << 32 | words[candidates + shift], return_inverse=True
        )[1]
    confirmed = candidates[np.bincount(group_ids)[group_ids] > 1]
    covered = np.zeros(len(words), bool)
    for shift in range(WINDOW_WORDS):
        covered[confirmed + shift] = True
    return covered

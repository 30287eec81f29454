import random
import re
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from spreadscan.llm import queries
from spreadscan.llm.quality import (
    BASE_POLICY,
    RULE_BITS,
    STANDARD_POLICY,
    STRICT_POLICY,
    compute_rule_ablations,
    apply_policy,
    drop_low_quality,
    write_quality_metrics,
    with_quality_metrics,
)
from spreadscan.llm.quality_sql import QUALITY_METRICS_SQL
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text, read_sample_rows
from tests.support import arrow_table, assert_same_rows, collect_sorted_rows

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

# Synthetic low-quality texts, keyed by the rule each one must fail.
LOW_QUALITY_TEXTS = {
    "too_few_words": generate_text(1, 9),
    "repeated_passages": f"{generate_text(2, 20)} " * 3,
    "many_symbols": " | ".join(generate_text(3, 40).split()),
    "stuttering": " ".join(f"{word} {word}" for word in generate_text(4, 20).split()),
    "shouting": generate_text(5, 40).upper(),
    "few_letters": " ".join(str(1000 + n) for n in range(40)),
    "odd_word_length": " ".join(
        generate_text(n, 9).replace(" ", "").replace("\n", "") for n in range(12)
    ),
    "mostly_repeated_lines": "".join(
        f"menu\nhome\nback\n{generate_text(n, 1)}x{n}ab\n" for n in range(12)
    ),
}


def reference_metrics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [
        line
        for line in (text or "").split("\n")
        if re.search(r"[^\x20\x09-\x0D]", line)
    ]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(0)
    fragments = [
        "a ",
        "a ",
        "b ",
        "é🙂 ",
        "#",
        "<",
        "\n",
        "\n",
        "\r",
        "\x0b",
        "\x0c",
        "\xa0",
        "\x1c",
        "\x00",
        "A\n",
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *[
            (100 + n, "".join(rng.choices(fragments[: 3 + n % 13], k=n % 70)))
            for n in range(600)
        ],
    ]
    metrics_df = with_quality_metrics(documents(spark, rows, "n_words failure_bits"))
    assert_same_rows(
        metrics_df.select(*BASE_COLUMNS),
        [(doc_id, *reference_metrics(text)) for doc_id, text in rows],
    )


def test_each_rule_sets_its_failure_bit_and_blank_texts_only_fail_word_count(spark):
    texts = [*LOW_QUALITY_TEXTS.values(), generate_text(0, 300), None, "", " \n"]
    failure_bits = [
        bits
        for _, bits in collect_sorted_rows(
            with_quality_metrics(documents(spark, enumerate(texts))),
            "doc_id",
            "failure_bits",
        )
    ]
    assert [
        rule
        for rule, bits in zip(LOW_QUALITY_TEXTS, failure_bits)
        if bits & RULE_BITS[rule]
    ] == list(LOW_QUALITY_TEXTS)
    assert failure_bits[len(LOW_QUALITY_TEXTS) :] == [
        0,
        *[RULE_BITS["too_few_words"]] * 3,
    ]


def test_policies_and_ablations_are_computed_from_stored_failure_bits(spark, output):
    texts = [
        *LOW_QUALITY_TEXTS.values(),
        LOW_QUALITY_TEXTS["many_symbols"].upper(),
        generate_text(0, 50),
        f"{generate_text(0, 12)} 12345678901234567890",
    ]
    metrics_df = write_quality_metrics(documents(spark, enumerate(texts)), output)
    assert "text" not in spark.read.parquet(output).columns
    metric_rows = collect_sorted_rows(metrics_df, "failure_bits", "n_words")

    def get_passing_word_counts(mask):
        return [n_words for bits, n_words in metric_rows if not bits & mask]

    policies = {
        policy.version: policy
        for policy in (BASE_POLICY, STANDARD_POLICY, STRICT_POLICY)
    }
    assert [
        apply_policy(metrics_df, policy).filter("kept").count()
        for policy in policies.values()
    ][1:] == [2, 1]
    ablations = collect_sorted_rows(
        compute_rule_ablations(metrics_df),
        "policy_version",
        "rule",
        "failing_docs",
        "decided_docs",
        "decided_words",
    )
    assert len(ablations) == len(policies) * len(RULE_BITS)
    for version, rule, failing_docs, decided_docs, decided_words in ablations:
        mask, bit = policies[version].mask, RULE_BITS[rule]
        without_rule = get_passing_word_counts(mask & ~bit)
        with_rule = get_passing_word_counts(mask | bit)
        assert failing_docs == len(metric_rows) - len(get_passing_word_counts(bit))
        assert (decided_docs, decided_words) == (
            len(without_rule) - len(with_rule),
            sum(without_rule) - sum(with_rule),
        )


def test_filter_preserves_passing_rows_and_input_columns(spark):
    filtered_df = drop_low_quality(documents(spark, EDGE_CASE_ROWS, "kept n_words row"))
    assert_same_rows(
        filtered_df,
        [
            (*row, "own", "own", "own")
            for row in EDGE_CASE_ROWS
            if reference_metrics(row[1])[0] >= 10
        ],
    )
    assert drop_low_quality(documents(spark, [])).collect() == []
    assert (
        compute_rule_ablations(write_quality_metrics(documents(spark, []))).collect()
        == []
    )


def test_query_agrees_with_quality_labels(spark, data_root):
    result = queries.quality_ledger(spark, str(data_root / "sf0.01")).toArrow()
    assert_same_rows(
        result.select(BASE_COLUMNS),
        [
            (r["doc_id"], *reference_metrics(r["text"]))
            for r in read_sample_rows(data_root)
        ],
    )
    results_by_id = {row["doc_id"]: row for row in result.to_pylist()}
    for row in results_by_id.values():
        assert row["base_failed"] == (
            row["n_words"] < 10 or 100 * row["n_repeat_words"] > 20 * row["n_words"]
        )
        assert not (row["base_failed"] and row["kept"])
    labelled_results = [
        (results_by_id[row["doc_id"]], row["quality"])
        for row in read_sample_rows(data_root, "labels")
    ]
    misclassified = [
        row
        for row, quality in labelled_results
        if not row["base_failed"] and row["kept"] != quality
    ]
    assert len(misclassified) <= 0.01 * len(labelled_results)


def test_query_matches_reference_sql(spark, data_root, tmp_path):
    sample_rows = [(row["doc_id"], row["text"]) for row in read_sample_rows(data_root)]
    table = arrow_table(
        "doc_id long, text string",
        [*EDGE_CASE_ROWS, *enumerate(LOW_QUALITY_TEXTS.values()), *sample_rows],
    )
    pq.write_table(table, tmp_path / "documents.parquet")
    with duckdb.connect() as conn:
        conn.register("documents", table)
        expected = pa.table(conn.sql(QUALITY_METRICS_SQL))
    result_df = queries.quality_ledger(spark, str(tmp_path))
    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, expected)

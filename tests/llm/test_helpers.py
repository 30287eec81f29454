from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import count, spark_partition_id

from spreadscan.llm.batches import (
    iter_slice_bounds,
    sanitize_text,
    with_computed_columns,
)
from spreadscan.llm.sampling import stratified_sample
from spreadscan.llm.skew import skew_aware_join
from spreadscan.llm.words import Words
from spreadscan.session import temporary_settings
from tests.support import frame, collect_sorted_rows


def test_slice_bounds_respect_size_and_row_limits_without_splitting_rows():
    assert list(iter_slice_bounds(np.array([4, 6, 50, 0, 0, 0, 0, 1]), 10, 3)) == [
        (0, 2),
        (2, 3),
        (3, 6),
        (6, 8),
    ]


def test_words_ignore_case_and_punctuation_in_any_script():
    equivalent_texts = ["«Déjà»-VU, жЖ… 中文", "déjà vu\nжж 中 文"]
    words = Words.of(
        pa.array([*equivalent_texts, "", "?!", "abcdefgh abcdefghi abcdefghj"])
    ).by_text
    assert words.lengths.tolist() == [5, 5, 0, 0, 3]
    assert (words.at(0) == words.at(1)).all() and len(set(words.values.tolist())) == 8


def test_invalid_utf8_reaches_udf_as_replacement_characters(spark):
    df = frame(spark, "text binary", [(b"a\xffb",), (None,)]).selectExpr(
        "string(text) AS text", "1 AS `a.b`"
    )
    result_df = with_computed_columns(
        df, sanitize_text(), lambda texts: {"seen": texts.to_pylist()}, "seen string"
    )
    assert collect_sorted_rows(result_df.drop("text")) == [(1, ""), (1, "a�b")]


def test_stratified_sample_is_bounded_distinct_and_independent_of_partitioning(spark):
    df = spark.range(30_000).selectExpr(
        "nullif(id % 3, 2) AS label", "if(id % 2 = 0, 'hot', string(id)) AS text"
    )
    sample = collect_sorted_rows(stratified_sample(df, "label", "text", 100))
    assert sample == collect_sorted_rows(
        stratified_sample(df.repartition(3), "label", "text", 100)
    )
    assert len({row[:2] for row in sample}) == len(sample)
    assert Counter(label for label, *_ in sample) == {0: 100, 1: 100}
    assert sum(
        len(text)
        for _, text, _ in collect_sorted_rows(
            stratified_sample(df, "label", "text", 100, 60)
        )
    ) in range(100, 121)


def test_duplicate_texts_do_not_reduce_sample_size(spark):
    df = spark.range(200_000).selectExpr(
        "'rare' AS label", "if(id < 300, string(id), 'copy') AS text"
    )
    assert stratified_sample(df, "label", "text", 100).count() == 100
    assert stratified_sample(df, "label", "text", 1000).count() == 301


def test_skew_aware_join_spreads_hot_key_across_partitions(spark):
    df = spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, -1, id) AS key"
    )
    key_counts_df = df.groupBy("key").agg(count("*").alias("members"))
    no_aqe_or_broadcast_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with temporary_settings(spark, no_aqe_or_broadcast_conf):
        partition_sizes = Counter(
            skew_aware_join(df, key_counts_df, "key")
            .select(spark_partition_id())
            .toArrow()[0]
            .to_pylist()
        )
    assert partition_sizes.total() == 90_000 and max(partition_sizes.values()) < 10_000

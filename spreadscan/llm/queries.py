"""Named queries, ``(spark, data_dir) -> DataFrame``, that run each corpus operator on the full ``documents`` table.

Large outputs such as token ids are reduced to digests so that runs are cheap to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    transform,
    unhex,
)

from spreadscan.llm import quality
from spreadscan.llm.batches import sanitize_text
from spreadscan.llm.chunk_reuse import encode_documents
from spreadscan.llm.credentials import STRONG_KINDS, find_secrets
from spreadscan.llm.decontamination import with_contamination
from spreadscan.llm.language import fit_language_model, identify_language
from spreadscan.llm.sharding import pack_shards
from spreadscan.llm.simhash import near_duplicate_groups
from spreadscan.llm.tables import is_held_out, read_corpus_table
from spreadscan.llm.token_counts import count_tokens
from spreadscan.llm.token_store import read_token_store, write_token_store
from spreadscan.llm.toxicity import score_toxicity
from spreadscan.llm.vocabulary import BYTE_BPE, WORD_BPE, get_tokenizer_path
from spreadscan.workspace import new_output_path

EOS_TOKEN_ID = 2
NUM_SHARDS = 16
CONTEXT_TOKENS = 2048


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and filter result.

    For a document rejected by exactly one rule, also return that rule and the number of documents that only it rejects.
    """
    metrics_df = quality.write_quality_metrics(_read_documents(spark, data_dir))
    # One row per rule, so it is small enough to broadcast.
    ablations_df = quality.compute_rule_ablations(
        metrics_df, [quality.STANDARD_POLICY]
    ).select(
        "rule_bit",
        col("rule").alias("sole_rule"),
        col("decided_docs").alias("sole_rule_rejects"),
    )
    flagged_df = quality.apply_policy(metrics_df, quality.STANDARD_POLICY)
    return flagged_df.join(
        broadcast(ablations_df),
        quality.STANDARD_POLICY.failures() == col("rule_bit"),
        "left",
    ).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        (quality.BASE_POLICY.failures() != 0).alias("base_failed"),
        *("kept", "failure_bits", "policy_version", "sole_rule", "sole_rule_rejects"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans as ``kind:start:end``, with counts and a digest for ``STRONG_KINDS``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_secrets(
        _read_documents(spark, data_dir).select("doc_id", "text"), whole_matches=True
    ).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in STRONG_KINDS
        ],
        sha2(format_spans(filter_spans(*STRONG_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return encode_documents(
        _read_documents(spark, data_dir), get_tokenizer_path(BYTE_BPE), round_trip=True
    ).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "n_shared_chunks",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the 25% held-out split."""
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    scored_df = score_toxicity(_read_documents(spark, data_dir), train_labels)
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted", "language"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and return the evidence for the strongest match."""
    flagged_df = with_contamination(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return flagged_df.select(
        "doc_id",
        "contaminated",
        "n_items",
        "item_id",
        "cosine",
        "lcs_share",
        "answer_found",
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% held-out split."""
    docs = _read_documents(spark, data_dir)
    predictions_df = identify_language(
        docs, fit_language_model(docs.filter(~is_held_out()))
    )
    return predictions_df.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "family"
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hexadecimal and the smallest id in its near-duplicate group."""
    groups_df = near_duplicate_groups(_read_documents(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def token_store_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to a token store and read back each document's offset, length and checksum."""
    path = new_output_path(spark, "tokens")
    write_token_store(
        _read_documents(spark, data_dir),
        path,
        get_tokenizer_path(BYTE_BPE),
        EOS_TOKEN_ID,
    )
    return read_token_store(spark, path).select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 16 shards balanced by byte size. Identical texts share a shard."""
    text = sanitize_text().cast("binary")
    sizes_df = _read_documents(spark, data_dir).select(
        "doc_id",
        (octet_length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
        unhex(sha2(text, 256)).alias("digest"),
    )
    return pack_shards(sizes_df, col("size"), col("digest"), shards=NUM_SHARDS).select(
        *("doc_id", "size", "text_crc32"),
        lit("bytes").alias("law"),
        *("shard", "slot"),
        lit(None).cast("int").alias("grown_shard"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds the context window."""
    counts_df = count_tokens(
        _read_documents(spark, data_dir), get_tokenizer_path(WORD_BPE)
    )
    return counts_df.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")

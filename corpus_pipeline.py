"""Convert raw documents to training tokens: filter, deduplicate, decontaminate, redact and encode.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables. All but the
last preserve the input schema, including extra columns. Every stage processes the full text, accepts nulls in
any column, treats duplicate rows identically unless documented otherwise, and returns no rows for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit

from spreadscan.llm.chunk_reuse import encode_documents
from spreadscan.llm.credentials import redact_secrets
from spreadscan.llm.decontamination import drop_contaminated
from spreadscan.llm.quality import drop_low_quality
from spreadscan.llm.simhash import drop_near_duplicates
from spreadscan.llm.tables import read_corpus_table
from spreadscan.llm.vocabulary import BYTE_BPE, get_tokenizer_path
from spreadscan.session import get_session
from spreadscan.workspace import ScratchFolder, scratch_scope, get_shared_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the standard quality policy. Null and empty texts are dropped."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each group of near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute ``n_chars``. All rows are kept and null text stays null."""
    return redact_secrets(docs).withColumn("n_chars", length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's packed token ids (no tokens for null text) and whether the round trip is lossless."""
    encoded = encode_documents(docs, get_tokenizer_path(BYTE_BPE), round_trip=True)
    is_lossless = col("decoded") == coalesce("text", lit(""))
    return encoded.select(
        "doc_id",
        "lang",
        "source",
        "n_tokens",
        "token_ids",
        is_lossless.alias("lossless"),
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scans", redact),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is written to the shared folder as Parquet and read by the next stage. Its intermediate
    data and the previous stage's output are then deleted, so at most two copies of the corpus exist.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_folder = None
    for name, stage in STAGES:
        folder = ScratchFolder(get_shared_folder(spark), name)
        folder.discard_at_exit()
        with scratch_scope():
            result = stage(spark, docs, sf_dir)
            result.write.parquet(folder.path, mode="append")
        if previous_folder is not None:
            previous_folder.discard()
        docs = spark.read.schema(result.schema).parquet(folder.path)
        previous_folder = folder
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument(
        "data", help="folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the tokens")
    arguments = parser.parse_args()
    run(get_session("corpus pipeline"), arguments.data).write.parquet(arguments.output)

"""Corpus tables, each stored in the data directory as a Parquet file or directory named ``<name>.parquet``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, struct, xxhash64

CORPUS_TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(CORPUS_TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def identity() -> Column:
    """Return a compact, non-null document join key that distinguishes texts with duplicate or null ids."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"), xxhash64("text").alias("text_hash")
    )


def is_held_out() -> Column:
    """Return a predicate for the 25% of ids held out from training. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)

"""Store a corpus as grammar-compressed shards of token ids, with random access to any token range.

A store is a directory with two Parquet tables:

* ``shards`` has one row per group of consecutive documents: their ids and token counts, and the four little-endian
  arrays of the shard's grammar. ``offset`` is the shard's token offset within its ``part`` (one Spark partition).
* ``parts`` has each part's start offset in the global token stream. It is written last.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    greatest,
    least,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from spreadscan.llm.batches import map_batches, iter_slice_bounds, sanitize_text
from spreadscan.llm.byte_bpe import TOKEN_ID_DTYPE, broadcast_byte_bpe, load_byte_bpe
from spreadscan.llm.grammar import Grammar, compress, get_symbol_dtype
from spreadscan.llm.ragged import Ragged, prefix_sums
from spreadscan.operators.ordered import total, with_running_aggregates
from spreadscan.operators.sizing import with_join_hint

SHARD_TEXT_BYTES = 4 << 20
_MAX_SHARD_DOCS = 65_536
_PARTS_PER_RANGE = 1024

_SHARD_SCHEMA = (
    "part int, offset long, n_tokens long, doc_ids array<long>, doc_tokens array<long>,"
    " terminals binary, rules binary, expansions binary, sequence binary"
)
_PART_SCHEMA = "part int, part_start long"
# Each row is about 1 MB, so the Parquet writer must check its buffer sizes after every row.
_LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.enable.dictionary": "false",
}


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    eos_token_id: int,
    shard_text_bytes: int = SHARD_TEXT_BYTES,
) -> None:
    """Write each document's token ids plus ``eos_token_id`` to the new directory ``path``, in ascending ``doc_id`` order.

    Null and empty texts produce only the EOS token. Ties on id are broken by text hash, null ids sort last,
    and other columns are ignored. A text longer than ``shard_text_bytes`` gets its own shard. Empty input
    gives an empty store. Texts are shuffled once, to range-partition them by id.
    """
    spark = docs.sparkSession
    broadcast_definition = broadcast_byte_bpe(spark, tokenizer_path)

    def encode_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        tokenizer = load_byte_bpe(broadcast_definition.value)
        offset = 0
        for batch in batches:
            text_sizes = pc.binary_length(batch["text"]).to_numpy()
            for start, stop in iter_slice_bounds(
                text_sizes, shard_text_bytes, _MAX_SHARD_DOCS
            ):
                token_ids = tokenizer.encode(
                    Ragged.from_arrow(batch["text"][start:stop])
                )
                stream = np.insert(
                    token_ids.values, token_ids.offsets[1:], eos_token_id
                )
                shard = {
                    "part": batch["part"][start].as_py(),
                    "offset": offset,
                    "n_tokens": len(stream),
                    "doc_ids": batch["doc_id"][start:stop].to_pylist(),
                    "doc_tokens": token_ids.lengths + 1,
                    **{
                        name: array.tobytes()
                        for name, array in compress(stream)._asdict().items()
                    },
                }
                yield {name: [value] for name, value in shard.items()}
                offset += len(stream)

    sort_keys = [col("doc_id").asc_nulls_last(), col("tie")]
    sorted_docs = (
        docs.select(col("doc_id").cast("long"), "text", xxhash64("text").alias("tie"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select(
            spark_partition_id().alias("part"), "doc_id", sanitize_text().alias("text")
        )
    )
    map_batches(sorted_docs, encode_shards, _SHARD_SCHEMA).write.options(
        **_LARGE_ROW_PARQUET_OPTIONS
    ).parquet(f"{path}/shards")

    part_sizes = (
        spark.read.schema(_SHARD_SCHEMA)
        .parquet(f"{path}/shards")
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("size"))
    )
    part = col("part")
    aggregates = {"part_start": total(col("size"))}
    parts = with_running_aggregates(
        part_sizes, [], part, aggregates, ranges=floor(part / _PARTS_PER_RANGE)
    )
    parts.select("part", "part_start").write.parquet(f"{path}/parts")


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Return each document's ``doc_id``, global ``start`` offset, ``n_tokens`` and packed ``token_ids``."""

    def decode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for shard, grammar in _iter_shard_grammars(batches):
            token_ids = Ragged(grammar.decode(), prefix_sums(shard["doc_tokens"]))
            yield {
                "doc_id": shard["doc_ids"],
                "start": shard["start"] + token_ids.offsets[:-1],
                "n_tokens": token_ids.lengths,
                "token_ids": token_ids.to_arrow(),
            }

    return map_batches(
        read_shards(spark, path),
        decode_documents,
        "doc_id long, start long, n_tokens long, token_ids binary",
    )


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Read the tokens in ``[start, stop)`` as one row of ``start`` and packed ``token_ids`` per overlapping shard.

    Only the parts that overlap the range are read, and only the grammar rules within it are expanded.
    """

    def decode_range(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for shard, grammar in _iter_shard_grammars(batches):
            token_ids = grammar.decode(start - shard["start"], stop - shard["start"])
            yield {
                "start": [max(start, shard["start"])],
                "token_ids": [token_ids.tobytes()],
            }

    parts = spark.read.schema(_PART_SCHEMA).parquet(f"{path}/parts")
    first_part, last_part = parts.agg(
        *[
            F.max(when(col("part_start") <= offset, col("part")))
            for offset in (start, stop)
        ]
    ).first()
    overlaps = greatest("start", lit(start)) < least(
        col("start") + col("n_tokens"), lit(stop)
    )
    overlapping_shards = read_shards(spark, path).filter(
        col("part").between(first_part or 0, last_part or 0) & overlaps
    )
    return map_batches(overlapping_shards, decode_range, "start long, token_ids binary")


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored shards, adding each one's ``start`` offset in the global token stream."""
    parts = with_join_hint(spark.read.schema(_PART_SCHEMA).parquet(f"{path}/parts"))
    shards = (
        spark.read.schema(_SHARD_SCHEMA).parquet(f"{path}/shards").join(parts, "part")
    )
    return shards.withColumn("start", col("part_start") + col("offset")).drop(
        "part_start", "offset"
    )


def _iter_shard_grammars(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, Grammar]]:
    for batch in batches:
        for index in range(len(batch)):
            (shard,) = batch.slice(index, 1).to_pylist()
            terminals, expansions = (
                np.frombuffer(shard[name], TOKEN_ID_DTYPE)
                for name in ("terminals", "expansions")
            )
            symbol_dtype = get_symbol_dtype(len(terminals) + len(expansions))
            rules, sequence = (
                np.frombuffer(shard[name], symbol_dtype)
                for name in ("rules", "sequence")
            )
            yield shard, Grammar(terminals, rules.reshape(-1, 2), expansions, sequence)

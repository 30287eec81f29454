"""Read input tables from a data directory, each stored as a Parquet file or directory named ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, unix_millis

from spreadscan.sources.schemas import INPUT_TABLES
from spreadscan.workspace import Folder, new_output_path

_BATCH_BYTES_PER_CORE = 64 << 20
_SORTED_FILES_PER_BATCH = 4


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_files(
    spark: SparkSession, path: str, schema: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream Parquet files as they arrive, oldest first, in micro-batches of at most ``batch_bytes``.

    The default limit scales with cluster parallelism. A file that exceeds the limit gets its own micro-batch.
    """
    # Raise maxFileAge: by default Spark ignores files with a modification time over a week older than the newest file.
    options = {"maxBytesPerTrigger": _limit(spark, batch_bytes), "maxFileAge": "36500d"}
    return spark.readStream.schema(schema).options(**options).parquet(path)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream an input table with its declared schema. See ``stream_files``."""
    # The file source accepts a single file only if its path is a glob pattern.
    return stream_files(
        spark, f"{data_dir}/{{{name}.parquet}}", INPUT_TABLES[name], batch_bytes
    )


def stream_backlog(
    spark: SparkSession,
    data_dir: str,
    name: str,
    order: str,
    batch_bytes: int | None = None,
    work_dir: str = "",
) -> DataFrame:
    """Stream a static table in size-limited micro-batches, ordered across batches by the ``order`` column.

    If the existing file layout does not allow this, the table is first range-partitioned into small files in
    ``work_dir``, by default a new shared directory. To resume a job, pass the same ``work_dir`` again.
    """
    max_bytes = _limit(spark, batch_bytes)
    table_bytes = Folder(spark, f"{data_dir}/{name}.parquet").total_bytes()
    work_dir = work_dir or new_output_path(spark, "backlog")
    sorted_dir = Folder(spark, work_dir) / f"{name}.parquet"
    if not sorted_dir.exists() and (
        table_bytes <= max_bytes
        or _can_stream_in_order(read_table(spark, data_dir, name), order, max_bytes)
    ):
        return stream_table(spark, data_dir, name, max_bytes)

    def write_sorted(staging_dir: Folder) -> None:
        num_files = (
            table_bytes
            // min(_BATCH_BYTES_PER_CORE, max_bytes // _SORTED_FILES_PER_BATCH + 1)
            + 1
        )
        read_table(spark, data_dir, name).repartitionByRange(
            num_files, order
        ).write.parquet(staging_dir.path, mode="append")
        staging_dir.age_in_name_order()

    sorted_dir.fill_once(write_sorted)
    return stream_table(spark, work_dir, name, max_bytes)


def _limit(spark: SparkSession, batch_bytes: int | None) -> int:
    return batch_bytes or _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism


def _can_stream_in_order(rows: DataFrame, order: str, max_bytes: int) -> bool:
    """Check that each file fits in a micro-batch and strictly follows the previous one in mtime and ``order`` range."""
    written_at = unix_millis("_metadata.file_modification_time").alias("written_at")
    file_stats = rows.groupBy(
        "_metadata.file_path", "_metadata.file_size", written_at
    ).agg(F.min(order).alias("first"), F.max(order).alias("last"))
    mtime_window = Window.orderBy("written_at")
    has_conflict = (lag("written_at").over(mtime_window) == col("written_at")) | (
        lag("last").over(mtime_window) >= col("first")
    )
    return (
        file_stats.withColumn("clash", has_conflict | (col("file_size") > max_bytes))
        .filter("clash")
        .isEmpty()
    )

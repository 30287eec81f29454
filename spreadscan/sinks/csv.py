"""Read and write ticks and spreads as UTF-8 CSV files with a header row.

Each writer creates a new folder of part files and fails if the path exists. Empty input writes nothing.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spreadscan.functions.prices import finite_or_null
from spreadscan.session import empty_dataframe
from spreadscan.sources import schemas
from spreadscan.sources.captures import CSV_DIALECT
from spreadscan.workspace import Folder

_CSV_OPTIONS = {
    **CSV_DIALECT,
    "header": "true",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ssX",
}


def write_ticks_csv(
    ticks: DataFrame, path: str, order_by: Sequence[str] = ("seq",)
) -> None:
    """Write ticks as a CSV capture, globally sorted by ``order_by`` when part files are read in name order."""
    if not ticks.isEmpty():
        _write_csv(
            _prepare_sorted_ticks(ticks, order_by).select(*schemas.TICK_FIELDS), path
        )


def write_captures_csv(ticks: DataFrame, path: str, order_by: Sequence[str]) -> None:
    """Write one capture per ``file_id``, each in its own ``file_id=N`` partition folder."""
    if not ticks.isEmpty():
        _write_csv(
            _prepare_sorted_ticks(ticks, ["file_id", *order_by]).select(
                "file_id", *schemas.TICK_FIELDS
            ),
            path,
            "file_id",
        )


def write_spreads_csv(
    spreads: DataFrame, path: str, leading: Sequence[str] = ()
) -> None:
    """Write all matches regardless of spread size, with the ``leading`` columns first."""
    if not spreads.isEmpty():
        _write_csv(spreads.select(*leading, *schemas.SPREAD_FIELDS), path)


def read_written_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the output of one of this module's writers, or return an empty DataFrame if nothing was written."""
    if not Folder(spark, path).exists():
        return empty_dataframe(spark, schema)
    return spark.read.schema(schema).options(**_CSV_OPTIONS, multiLine="true").csv(path)


def _prepare_sorted_ticks(ticks: DataFrame, order_by: Sequence[str]) -> DataFrame:
    return ticks.withColumn("price", finite_or_null(col("price"))).orderBy(*order_by)


def _write_csv(rows: DataFrame, path: str, *partition_columns: str) -> None:
    rows.write.partitionBy(*partition_columns).options(**_CSV_OPTIONS).csv(path)

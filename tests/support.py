"""Test data builders and order-insensitive result comparison helpers."""

import json
import math
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spreadscan.plans.sql import load_statement
from spreadscan.session import temporary_settings
from spreadscan.sources.schemas import INPUT_TABLES

START = datetime(2026, 2, 2, tzinfo=UTC)


def at(seconds: float | None) -> datetime | None:
    """Return the timestamp ``seconds`` after ``START`` (midnight UTC)."""
    return None if seconds is None else START + timedelta(seconds=seconds)


def arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(INPUT_TABLES.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def frame(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from ``rows``; ``schema`` is a DDL string or the name of an input table."""
    return spark.createDataFrame(arrow_table(schema, rows))


def write_table(data_dir: Path, name: str, rows: Iterable[Sequence] | pa.Table) -> None:
    """Append a Parquet file to an input table atomically, so a stream can safely read the table concurrently."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        rows if isinstance(rows, pa.Table) else arrow_table(name, rows),
        table_dir / ".incoming",
    )
    (table_dir / ".incoming").rename(
        table_dir / f"{len(list(table_dir.glob('*.parquet'))):04}.parquet"
    )


def list_data_files(table_dir: Path | str) -> set[Path]:
    """List a table's data files. Every write generates new file names, so comparing listings detects rewrites."""
    return set(Path(table_dir).rglob("part-*"))


def with_read_counter(rows: DataFrame, read_counter: Accumulator) -> DataFrame:
    """Return ``rows`` unchanged, incrementing ``read_counter`` each time a row is evaluated."""

    def increment_counter() -> bool:
        read_counter.add(1)
        return True

    return rows.where(udf(increment_counter, "boolean").asNondeterministic()())


def count_scanned_rows(rows: DataFrame) -> int:
    """Execute ``rows`` and return the number of rows its file scans read after data skipping."""
    with temporary_settings(rows.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        plan = rows.select("*")._jdf.queryExecution().executedPlan()
        plan.execute().count()
    scans = plan.collectLeaves()
    return sum(
        scans.apply(index).longMetric("numOutputRows").value()
        for index in range(scans.size())
    )


def tick(
    seq: int,
    exchange: str,
    price: float | None,
    second: float | None,
    symbol: str | None = "AAA",
) -> tuple:
    return (
        seq,
        exchange,
        symbol,
        price,
        "USDT" if exchange == "binance" else "KRW",
        at(second),
    )


def ticker_frame(seq: int, exchange: str, price: float, second: float) -> tuple:
    """Build a ``feed_frames`` row that parses into ``tick(seq, exchange, price, second)``."""
    binance_message = {"e": "24hrMiniTicker", "s": "AAAUSDT", "c": str(price)}
    message = (
        binance_message
        if exchange == "binance"
        else {"type": "ticker", "code": "KRW-AAA", "trade_price": price}
    )
    return seq, exchange, at(second), json.dumps(message).encode()


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order, with timestamps in UTC."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    column_values = [table[name].to_pylist() for name in columns or table.column_names]
    return sorted(zip(*column_values), key=_sort_key)


def _sort_key(row: Sequence) -> tuple:
    """Sort by non-float values first, so that floating-point error can't reorder rows."""
    ordered = sorted(row, key=lambda value: isinstance(value, float))
    return tuple(
        (
            type(value).__name__,
            value if value == value and value is not None else math.inf,
        )
        for value in ordered
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | Iterable[Sequence]
) -> None:
    """Assert that the rows are equal, ignoring order and comparing floats with a tolerance."""
    actual_rows = collect_sorted_rows(actual)
    expected_rows = (
        collect_sorted_rows(expected)
        if isinstance(expected, DataFrame | pa.Table)
        else sorted(expected, key=_sort_key)
    )
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_is_close, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def _is_close(value, expected) -> bool:
    if isinstance(value, float) and isinstance(expected, float | int):
        return math.isclose(value, expected, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(value) and math.isnan(expected)
        )
    return value == expected


def run_sql(name: str, data_dir: Path | str) -> pa.Table:
    """Run the library's SQL statement ``name`` in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in INPUT_TABLES:
            path = Path(data_dir) / f"{table}.parquet"
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table)
        return pa.table(connection.sql(load_statement(name)))

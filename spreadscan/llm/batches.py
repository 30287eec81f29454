"""Run NumPy and Arrow code over a text column, in slices of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from importlib import resources
from importlib.resources.abc import Traversable
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spreadscan.llm.ragged import prefix_sums
from spreadscan.workspace import ScratchFolder, get_shared_folder

Columns = Mapping[str, pa.Array | np.ndarray | list]

SLICE_BYTES = 1 << 20
SLICE_ROWS = 1024

_contexts_with_package: WeakSet = WeakSet()


def sanitize_text(name: str = "text") -> Column:
    """Return a text column as valid UTF-8 with nulls replaced by empty strings, as the operators expect."""
    return coalesce(make_valid_utf8(col(name).cast("string")), lit(""))


def unique_column_name(rows: DataFrame, base_name: str) -> str:
    """Return a temporary column name that doesn't collide with any column in ``rows``."""
    existing_names = {name.lower() for name in rows.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def iter_slice_bounds(
    sizes: np.ndarray, max_size: int, max_rows: int
) -> Iterator[tuple[int, int]]:
    """Yield ``(start, stop)`` row ranges within both limits. A row larger than ``max_size`` gets its own slice."""
    offsets = prefix_sums(sizes)
    start = 0
    while start < len(sizes):
        max_stop = int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1
        stop = min(max(max_stop, start + 1), start + max_rows)
        yield start, stop
        start = stop


def with_computed_columns(
    rows: DataFrame,
    source: Column,
    compute: Callable[[pa.Array], Columns],
    schema: str,
    scale: int = 1,
) -> DataFrame:
    """Add the ``schema`` columns by applying ``compute`` to slices of ``source``, the only column sent to Python."""
    ship_package(rows.sparkSession)
    struct_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(struct_type)

    def compute_slices(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in iter_slices(arrays, scale):
            yield build_record_batch(compute(chunk), arrow_schema).to_struct_array()
        _release_memory()

    # Mark the UDF nondeterministic so Catalyst doesn't re-evaluate it for every filter on its result.
    compute_udf = arrow_udf(compute_slices, struct_type).asNondeterministic()
    result_col = unique_column_name(rows, "computed")
    new_columns = {name: col(result_col)[name] for name in struct_type.names}
    return (
        rows.withColumn(result_col, compute_udf(source))
        .withColumns(new_columns)
        .drop(result_col)
    )


def scan_texts(
    docs: DataFrame,
    scan: Callable[[Iterator[pa.Array]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``scan`` to each partition's iterator of text slices and return the rows it produces."""
    return map_batches(
        docs.select(sanitize_text().alias("text")),
        lambda batches: scan(iter_slices(b["text"] for b in batches)),
        schema,
    )


def map_batches(
    rows: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields column mappings instead of record batches."""
    ship_package(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def transform_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from (
            build_record_batch(columns, arrow_schema) for columns in transform(batches)
        )
        _release_memory()

    return rows.mapInArrow(transform_partition, schema)


def build_record_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    def to_arrow_array(values, data_type: pa.DataType) -> pa.Array:
        return (
            values.cast(data_type)
            if isinstance(values, pa.Array)
            else pa.array(values, data_type)
        )

    return pa.record_batch(
        [to_arrow_array(columns[field.name], field.type) for field in arrow_schema],
        arrow_schema,
    )


def iter_slices(arrays: Iterable[pa.Array], scale: int = 1) -> Iterator[pa.Array]:
    """Split string or binary arrays into slices limited to ``scale`` times ``SLICE_BYTES`` and ``SLICE_ROWS``."""
    for array in arrays:
        for start, stop in iter_slice_bounds(
            pc.binary_length(array).to_numpy(), scale * SLICE_BYTES, scale * SLICE_ROWS
        ):
            yield array[start:stop]


def ship_package(spark: SparkSession) -> None:
    """Ship this package to executors via the shared folder, once per context, so they don't need it installed."""
    context = spark.sparkContext
    if context in _contexts_with_package:
        return
    package = __name__.partition(".")[0]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, source in _iter_source_files(resources.files(package), package):
            archive.writestr(name, source)
    folder = ScratchFolder(get_shared_folder(spark), package)
    folder.discard_at_exit()
    zip_path = folder / f"{folder.name}.zip"
    zip_path.write_bytes(buffer.getvalue())
    context.addPyFile(zip_path.uri)
    _contexts_with_package.add(context)


def _release_memory() -> None:
    """Release freed memory to the OS. Python workers are reused and would otherwise stay at peak memory usage."""
    # The system pool is the C heap, which NumPy and the tokenizers use.
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def _iter_source_files(folder: Traversable, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()

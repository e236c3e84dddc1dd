"""Run vectorised Python functions over a text column in size-bounded slices."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from threading import Lock
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    explode,
    expr,
    lit,
    make_valid_utf8,
    octet_length,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rotorwatch.cluster import new_scratch_dir
from rotorwatch.sources.storage import Storage

SLICE_BYTES = 1 << 20
# Range partitioning adds one padding row per this many bytes of each text.
PADDING_ROW_BYTES = 2048
_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_ARCHIVE_NAME = f"{_PACKAGE_DIR.name}.zip"
_SHIP_PACKAGE_LOCK = Lock()

# Equal-length Arrow arrays, NumPy arrays or lists, in schema field order.
Columns = Sequence[Sequence]


def sanitize_text(name: str) -> Column:
    """Cast a column to a valid UTF-8 string, replacing null with an empty string."""
    return make_valid_utf8(coalesce(col(name).cast("string"), lit("")))


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with an input column."""
    return f"_{uuid4().hex}"


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing any columns with the same names."""
    temp_col = temp_column_name()
    df = df.withColumn(temp_col, struct_col)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def annotate(
    df: DataFrame,
    text_col: str,
    compute: Callable[[pa.Array], Columns],
    columns: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `compute` to each slice of `text_col` and add the resulting `columns` (a DDL schema).

    Only the text column is serialised to Python; all other columns stay in the JVM.
    """
    ship_package(df.sparkSession)
    return_type = StructType.fromDDL(columns)
    schema = to_arrow_schema(return_type)

    def evaluate(texts: pa.Array) -> pa.Array:
        batches = [
            _to_record_batch(compute(texts[row_slice]), schema)
            for row_slice in iter_slices(texts, slice_bytes)
        ]
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    # Mark the UDF nondeterministic so the optimiser does not rerun it for a filter on its result.
    udf = arrow_udf(evaluate, return_type).asNondeterministic()
    return expand_struct(df, udf(sanitize_text(text_col)))


def map_batches(
    df: DataFrame,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    columns: str,
) -> DataFrame:
    """Apply `compute` to each partition's Arrow batches; `columns` is the output DDL schema."""
    ship_package(df.sparkSession)
    return_type = StructType.fromDDL(columns)
    schema = to_arrow_schema(return_type)
    return df.mapInArrow(
        lambda batches: (
            _to_record_batch(result, schema) for result in compute(batches)
        ),
        return_type,
    )


def range_partition_texts(df: DataFrame, *sort_cols: str) -> DataFrame:
    """Sort rows into range partitions balanced by `text` bytes, to read with `iter_sorted_slices`.

    Ties are broken by text hash. Spark balances partitions by row count, which causes skew where
    long texts cluster, so each long text is weighted with padding rows whose text is null.
    """
    copy_indices = sequence(
        lit(0), (octet_length("text") / PADDING_ROW_BYTES).cast("int")
    )
    padded = df.withColumn("tie", xxhash64("text")).withColumn(
        "copy", explode(copy_indices)
    )
    padded = padded.withColumn("text", expr("IF(copy = 0, text, NULL)")).drop("copy")
    return padded.repartitionByRange(*sort_cols, "tie").sortWithinPartitions(
        *sort_cols, "tie"
    )


def iter_sorted_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield size-bounded slices of a `range_partition_texts` partition, dropping padding rows."""
    for batch in batches:
        rows = batch.filter(batch["text"].is_valid())
        yield from (
            rows[row_slice] for row_slice in iter_slices(rows["text"]) if len(rows)
        )


def iter_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices, each within `slice_bytes` when its last text is excluded."""
    lengths = pc.binary_length(texts).to_numpy()
    slice_ids = (np.cumsum(lengths) - lengths) // slice_bytes
    bounds = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(texts)]
    return (slice(start, stop) for start, stop in pairwise(bounds))


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes."""
    return texts.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()


def buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and zero-based offsets of a string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def binary_array(items: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack the `items` between each pair of consecutive `bounds` into one binary value."""
    offsets = (bounds * items.itemsize).astype(np.int64)
    arrow_buffers = [None, pa.py_buffer(offsets), pa.py_buffer(items)]
    return pa.Array.from_buffers(
        pa.large_binary(), len(bounds) - 1, arrow_buffers
    ).cast(pa.binary())


def boundaries(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ship_package(spark: SparkSession) -> None:
    """Make this library importable on the executors, unless it was submitted as an archive."""
    sc = spark.sparkContext
    with _SHIP_PACKAGE_LOCK:
        if _PACKAGE_DIR.is_dir() and not any(
            path.endswith(_ARCHIVE_NAME) for path in sc.listFiles
        ):
            archive_path = f"{new_scratch_dir(spark, 'code')}/{_ARCHIVE_NAME}"
            Storage(spark, archive_path).write_bytes(archive_path, _zip_package())
            sc.addPyFile(archive_path)


def _zip_package() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(_PACKAGE_DIR.rglob("*.py")):
            name = source.relative_to(_PACKAGE_DIR.parent).as_posix()
            archive.writestr(zipfile.ZipInfo(name), source.read_bytes())
    return buffer.getvalue()


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        pa.array(values, field.type)
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)

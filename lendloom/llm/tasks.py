"""Helpers for running NumPy code on text inside Spark tasks, in size-bounded chunks."""

import ctypes
import io
import sys
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterator, Mapping, Sequence
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

import lendloom
from lendloom import filesystem
from lendloom.scratch import application_folder

# Sized so that the intermediate arrays for one chunk of text fit in the CPU cache.
CHUNK_BYTES = 1 << 18

# Minimum size counted for each text, which caps the number of rows per chunk.
_MIN_TEXT_BYTES = 256

# Each running task holds several off-heap copies of its Arrow batch, in the JVM and in Python.
# Spark's default 64 MB limit is fine for narrow rows, which never reach it, but text rows do.
BATCH_BYTES = 4_000_000
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

_LIBC = ctypes.CDLL(None) if sys.platform == "linux" else None

_SHIP_LOCK = threading.Lock()
_SUPPLIED: WeakSet[SparkContext] = WeakSet()

TextFunction = Callable[[list[str]], Mapping[str, Sequence]]
Batches = Iterator[pa.RecordBatch]


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on every executor, including those that start later."""
    with _SHIP_LOCK:
        if spark.sparkContext not in _SUPPLIED:
            _add_library_py_file(spark)
            _SUPPLIED.add(spark.sparkContext)


def _add_library_py_file(spark: SparkSession) -> None:
    package_dir = Path(lendloom.__file__).parent
    archive = io.BytesIO()
    if not package_dir.is_dir():
        return  # The package was submitted as an archive, which Spark already distributes.
    with zipfile.ZipFile(archive, "w") as zip_file:
        for module in package_dir.rglob("*.py"):
            zip_file.writestr(
                str(module.relative_to(package_dir.parent)), module.read_bytes()
            )
    archive_path = f"{application_folder(spark)}/lendloom-{uuid.uuid4().hex}.zip"
    filesystem.write_bytes(spark, archive_path, archive.getvalue())
    spark.sparkContext.addPyFile(filesystem.qualified_uri(spark, archive_path))


def _prepare_session(spark: SparkSession) -> None:
    """Ship the library and cap the Arrow batch size, unless a limit is already configured.

    The setting is not restored, because Spark only reads it when the caller triggers an action.
    """
    ship_library(spark)
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def _release_memory() -> None:
    """Release freed memory to the OS, since Spark reuses Python workers across jobs.

    Arrow and NumPy use separate allocators, so neither can reuse memory retained by the other.
    """
    pa.default_memory_pool().release_unused()
    if hasattr(_LIBC, "malloc_trim"):
        _LIBC.malloc_trim(ctypes.c_size_t(0))


def map_batches(
    df: DataFrame, compute: Callable[[Batches], Batches], fields: str
) -> DataFrame:
    """Run ``mapInArrow`` on small batches, releasing unused memory at the end of each task."""
    _prepare_session(df.sparkSession)

    def process_partition(batches: Batches) -> Batches:
        yield from compute(batches)
        _release_memory()

    return df.mapInArrow(process_partition, fields)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    compute: Callable[[pa.Table], pa.Table],
    fields: str,
) -> DataFrame:
    """Run ``applyInArrow`` grouped by ``keys``, releasing unused memory after each large group."""
    _prepare_session(df.sparkSession)

    def process_group(group: pa.Table) -> pa.Table:
        result = compute(group)
        if group.get_total_buffer_size() > CHUNK_BYTES:
            _release_memory()
        return result

    return df.groupBy(*keys).applyInArrow(process_group, fields)


def chunk_texts(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield whole texts in order, in chunks of about ``chunk_bytes``. Nulls become empty strings."""
    texts = texts.fill_null("")
    sizes = np.maximum(
        pc.binary_length(texts).to_numpy().astype(np.int64), _MIN_TEXT_BYTES
    )
    starts = np.flatnonzero(
        np.diff((sizes.cumsum() - sizes) // chunk_bytes, prepend=-1)
    )
    for start, end in zip(starts, [*starts[1:], len(texts)]):
        yield texts[start:end]


def text_udf(
    spark: SparkSession, compute: TextFunction, fields: str
) -> Callable[..., Column]:
    """Build a UDF that maps a text column to a struct with the schema ``fields``.

    ``compute`` returns the values keyed by field name. Only the text is sent to Python, so all
    other columns stay in the JVM regardless of their names.
    """
    _prepare_session(spark)
    schema = StructType.fromDDL(fields)
    arrow_fields = list(to_arrow_type(schema))

    def compute_structs(texts: list[str]) -> pa.StructArray:
        columns = compute(texts)
        arrays = [pa.array(columns[field.name], field.type) for field in arrow_fields]
        return pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    @F.arrow_udf(schema)
    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [compute_structs(chunk.to_pylist()) for chunk in chunk_texts(texts)]
        )

    # Mark the UDF nondeterministic so Spark does not duplicate it in every filter on its result.
    return apply.asNondeterministic()

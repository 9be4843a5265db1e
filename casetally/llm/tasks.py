"""Helpers for running Python on executors over Arrow batches of bounded byte size."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterator
from importlib.resources import files
from importlib.resources.abc import Traversable
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from casetally.sources.scratch import ScratchFolder, get_shared_root
from casetally.sources.tables import Columns, to_ddl

BATCH_BYTES = 1 << 20

# Spark's default 64 MB batches would be buffered several times, off-heap and in each Python worker.
_TRANSFER_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_TRANSFER_BYTES = 4_000_000

_PACKAGE_NAME = __name__.partition(".")[0]
_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Distribute this package so that executors can import it even where it is not installed."""
    context = spark.sparkContext
    if context in _shipped_contexts:
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for name, source in _iter_source_files(files(_PACKAGE_NAME), _PACKAGE_NAME):
            archive.writestr(name, source)
    folder = ScratchFolder(get_shared_root(spark), _PACKAGE_NAME)
    folder.remove_at_exit()
    fs, path = (folder.location / f"{_PACKAGE_NAME}-{uuid.uuid4().hex}.zip").resolve()
    stream = fs.create(path)
    try:
        stream.write(zip_buffer.getvalue())
    finally:
        stream.close()
    context.addPyFile(fs.makeQualified(path).toString())
    _shipped_contexts.add(context)


def _iter_source_files(folder: Traversable, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()


def slice_by_size(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most ``budget``. Oversized items get their own slice."""
    end_offsets = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(end_offsets):
        limit = end_offsets[start] - sizes[start] + budget
        stop = max(start + 1, int(np.searchsorted(end_offsets, limit, side="right")))
        yield slice(start, stop)
        start = stop


def batch_by_size(values: pa.Array, budget: int = BATCH_BYTES) -> Iterator[pa.Array]:
    """Split an array of strings or lists into consecutive batches of about ``budget`` bytes."""
    if pa.types.is_nested(values.type):
        sizes = (
            pc.list_value_length(values).to_numpy() * values.type.value_type.byte_width
        )
    else:
        sizes = pc.binary_length(values).to_numpy()
    return (values[batch_slice] for batch_slice in slice_by_size(sizes, budget))


def as_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_pylist()


def as_strings(texts: pa.Array) -> list[str]:
    """Decode the texts, replacing invalid UTF-8 (which Spark strings may contain) with U+FFFD."""
    return [text.decode(errors="replace") for text in as_bytes(texts)]


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    compute: Callable[[pa.Array], dict[str, pa.Array]],
    output_schema: Columns,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add the ``output_schema`` columns by applying ``compute`` to each batch of ``input_col``.

    ``input_col`` must be non-null. It is the only column sent to Python, and no shuffle is needed.
    If the session has no Arrow batch byte limit configured, a small one is set.
    """
    spark = df.sparkSession
    ship_library(spark)
    if spark.conf.get(_TRANSFER_CONF, None) is None:
        spark.conf.set(_TRANSFER_CONF, _TRANSFER_BYTES)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for sub_batch in batch_by_size(batch, batch_bytes):
                columns = compute(sub_batch)
                yield pa.StructArray.from_arrays(
                    [columns[name] for name in output_schema], list(output_schema)
                )
        pa.default_memory_pool().release_unused()

    result = arrow_udf(process_batches, to_ddl(output_schema))(input_col)
    return df.withColumns({name: result[name] for name in output_schema})

"""Helpers for running this package's NumPy code in Spark tasks on size-bounded batches."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import salesflow
from salesflow.settings import shuffle_partitions
from salesflow.storage.filesystem import write_bytes_atomically
from salesflow.storage.scratch import scratch_folder

# Vectorised text processing needs a few dozen bytes of working memory per byte of text.
CHUNK_BYTES = 1 << 20
# Each batch has several off-heap copies across the JVM and Python, and their allocators retain
# that memory afterwards. Spark's default limit is 64 MB.
BATCH_BYTES = 2 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Sequence[pa.Array | np.ndarray | list]

_contexts_with_library: WeakSet[SparkContext] = WeakSet()


def prepare_session(spark: SparkSession) -> None:
    """Prepare a session for Python tasks: ship the library and limit the Arrow batch size.

    The limit stays set because evaluation is lazy. A user-configured limit is not overridden.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    """Make the library importable on the executors, unless it was submitted as an archive."""
    package_dir = Path(salesflow.__file__).parent
    if spark.sparkContext in _contexts_with_library or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    folder = scratch_folder(spark)
    write_bytes_atomically(
        spark, folder, "salesflow-modules.zip", zip_buffer.getvalue()
    )
    spark.sparkContext.addPyFile(f"{folder}/salesflow-modules.zip")
    _contexts_with_library.add(spark.sparkContext)


def text_or_empty(column: str = "text") -> Column:
    """Return a text column Python can decode, replacing null with "" and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit(""))).alias(column)


def keyed_schema(df: DataFrame, key: str, columns_ddl: str) -> StructType:
    """Build a schema from the `key` field of `df`, keeping its type, followed by `columns_ddl`."""
    return StructType([df.schema[key], *StructType.fromDDL(columns_ddl)])


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Apply `func` to each partition's Arrow batches. It must yield columns in `schema` order."""
    prepare_session(df.sparkSession)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(_iter_batches_releasing_memory(batches)):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame, keys: Sequence[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply `func` to each group as a single Arrow table. The caller must bound the group size."""
    prepare_session(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_group(group: pa.Table) -> pa.Table:
        return pa.table(list(func(group)), schema=arrow_schema)

    # Groups are small but expensive to process, so their partitions must not be coalesced.
    num_partitions = shuffle_partitions(df.sparkSession)
    return (
        df.repartition(num_partitions, *keys)
        .groupBy(*keys)
        .applyInArrow(process_group, schema)
    )


def with_text_columns(
    df: DataFrame,
    func: Callable[[pa.Array], Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in `schema`, computed by applying `func` to chunks of non-null texts.

    Existing columns with the same names are replaced. All others, including `text`, are unchanged.
    """
    prepare_session(df.sparkSession)
    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)

    @arrow_udf(output_schema)
    def compute_columns(texts: pa.Array) -> pa.Array:
        chunks = iter_text_chunks(
            _iter_batches_releasing_memory([pa.record_batch({"text": texts})]),
            chunk_bytes,
        )
        batches = [
            pa.record_batch(list(func(chunk["text"])), schema=arrow_schema)
            for chunk in chunks
        ]
        return (
            pa.Table.from_batches(batches, arrow_schema)
            .to_struct_array()
            .combine_chunks()
        )

    result = compute_columns(text_or_empty())
    return df.withColumns({name: result[name] for name in output_schema.names})


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into chunks of at most `chunk_bytes` of `text` plus one row."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
        chunk_starts = np.unique(
            (np.cumsum(sizes) - sizes) // chunk_bytes, return_index=True
        )[1]
        for start, end in zip(chunk_starts, [*chunk_starts[1:], batch.num_rows]):
            yield batch.slice(start, end - start)


def _iter_batches_releasing_memory(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield non-empty batches, releasing unused memory to the OS after each is processed.

    Switches Arrow to the system allocator, which NumPy also uses. Separate allocators would each
    retain their peak memory across all later jobs on this Python worker.
    """
    pa.set_memory_pool(pool := pa.system_memory_pool())
    for batch in batches:
        if batch.num_rows:
            yield batch
            pool.release_unused()

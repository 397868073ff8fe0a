"""File stream sources, and helpers that replay stored tables as file streams for backfills."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from salesflow.sources.archive import restore_sales_files
from salesflow.storage import filesystem

DEFAULT_BATCHES = 3

# Spark silently skips files more than maxFileAge older than the newest file seen, which can drop
# late deliveries. It also tracks every file name for that long, so use a shorter age for landing
# directories whose files are timestamped on arrival.
UNLIMITED_FILE_AGE = "36500d"


def stream_lines(
    spark: SparkSession,
    folder: str,
    files_per_batch: int,
    max_file_age: str = UNLIMITED_FILE_AGE,
) -> DataFrame:
    """Stream the UTF-8 files arriving in `folder` as line_text rows, oldest file first."""
    text_df = _file_reader(spark, files_per_batch, max_file_age).text(folder)
    return text_df.selectExpr("value AS line_text")


def stream_rows(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    files_per_batch: int,
    max_file_age: str = UNLIMITED_FILE_AGE,
) -> DataFrame:
    """Stream the Parquet files arriving in `folder`, oldest file first."""
    return (
        _file_reader(spark, files_per_batch, max_file_age)
        .schema(schema)
        .parquet(folder)
    )


def replay_rows(
    df: DataFrame, folder: str, batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Replay `df` in received_at order through a new `folder`, in about `batches` micro-batches.

    Raises `ConfigurationError` if the storage does not support setting file modification times.
    """
    spark = df.sparkSession
    # Break ties by source partition id so that a skewed timestamp can span several files.
    tagged_df = df.withColumn("_source", spark_partition_id())
    ranged_df = tagged_df.repartitionByRange(
        _file_count(df, batches), "received_at", "_source"
    )
    ranged_df.drop("_source").write.parquet(folder)
    # Spark pads part numbers to only five digits, so longer names must sort later.
    names = sorted(filesystem.list_names(spark, folder), key=len)
    filesystem.set_ascending_mtimes(spark, [f"{folder}/{name}" for name in names])
    return stream_rows(spark, folder, df.schema, max(1, ceil(len(names) / batches)))


def replay_lines(
    lines_df: DataFrame, folder: str, batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Replay archived sale lines as text files in a new `folder`, in about `batches` micro-batches.

    Sale lines are independent of their file and position, so neither lines nor files are ordered.
    """
    spark = lines_df.sparkSession
    restore_sales_files(
        lines_df, folder, ceil(lines_df.count() / _file_count(lines_df, batches))
    )
    num_files = len(filesystem.list_names(spark, folder))
    return stream_lines(spark, folder, max(1, ceil(num_files / batches)))


def _file_reader(
    spark: SparkSession, files_per_batch: int, max_file_age: str
) -> DataStreamReader:
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=max_file_age
    )


def _file_count(df: DataFrame, batches: int) -> int:
    """Return the file count that gives each micro-batch the same read parallelism as `df`."""
    return batches * max(1, df.rdd.getNumPartitions())

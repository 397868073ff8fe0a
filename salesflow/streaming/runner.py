"""Base class for streaming jobs, and idempotent sinks that tolerate batch replays."""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, shiftright
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from salesflow.operators.joins import prefilter
from salesflow.settings import limit_listing_parallelism, default_settings
from salesflow.storage import filesystem
from salesflow.storage.frames import conform_to_schema, empty_frame

# Per-customer or per-product state outgrows the executor heap used by the default state store.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# A block covers about four million consecutive keys. Block numbers wrap around, which bounds the
# number of partitions even if the keys are sparse.
_BLOCK_BITS, _MAX_BLOCKS = 22, 16_384


class StreamJob(ABC):
    """A streaming query whose micro-batches are written by `write_batch`."""

    output_mode = "append"
    has_large_state = False

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that Spark runs incrementally."""
        return stream

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the transformed stream. Must be idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the output the job has written so far."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger `interval` (e.g. "1 minute"), or availableNow if unset."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.transform(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.path}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(self.write_batch)
        )
        # A query copies the session's settings when it starts.
        with default_settings(
            self.spark, _ROCKSDB_STATE_SETTINGS if self.has_large_state else {}
        ):
            return writer.start()

    def catch_up(self, stream: DataFrame) -> None:
        """Process all available data, blocking until the query terminates."""
        self.start(stream).awaitTermination()


class BatchLog:
    """An append-only Parquet log partitioned by batch ID. A replay overwrites its own partition."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write the rows of one batch."""
        conform_to_schema(df, self.schema).write.mode("overwrite").parquet(
            self._folder(batch_id)
        )

    def batch_ids(self) -> list[int]:
        """Return the batch IDs that have a partition, in ascending order."""
        names = filesystem.list_names(self.spark, self.path)
        return sorted(int(name.removeprefix("batch_id=")) for name in names)

    def is_complete(self, batch_id: int) -> bool:
        """Return whether a batch was fully written, based on its _SUCCESS marker."""
        return filesystem.exists(self.spark, f"{self._folder(batch_id)}/_SUCCESS")

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read one batch, returning an empty DataFrame if it was never written."""
        return self._read(self._folder(batch_id), self.schema)

    def read(self, before: int | None = None) -> DataFrame:
        """Read all batches, or only those with an ID less than `before`."""
        df = self._read(self.path, StructType([*self.schema]).add("batch_id", "long"))
        if before is not None:
            df = df.filter(col("batch_id") < before)
        return df.drop("batch_id")

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch_id={batch_id}"

    def _read(self, path: str, schema: StructType) -> DataFrame:
        if not filesystem.exists(self.spark, path):
            return empty_frame(self.spark, schema)
        with limit_listing_parallelism(self.spark):
            return self.spark.read.schema(schema).parquet(path)


class RangePartitionedLog:
    """An append-only Parquet log that supports lookups by a sequential integer `key`.

    It is partitioned by key range (block), then by batch ID. A replay overwrites its own
    partitions. A lookup lists and reads only the blocks it needs, regardless of history length.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, key: str):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self.key = key

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write the rows of one batch."""
        batch_id_col = lit(batch_id).alias("batch_id")
        output = conform_to_schema(df, self.schema).select(
            "*", self._block(), batch_id_col
        )
        writer = output.hint("rebalance", "block").write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.mode("overwrite").partitionBy("block", "batch_id").parquet(self.path)

    def read(self) -> DataFrame:
        """Read all batches."""
        return self._read([self.path]).select(*self.schema.names)

    def near(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Return a superset of the rows whose key appears in `keys_df`.

        If `before` is given, only batches with a lower ID are included.
        """
        bounds = F.min(self.key).alias("lowest"), F.max(self.key).alias("highest")
        blocks = (
            keys_df.dropna(subset=self.key)
            .groupBy(self._block())
            .agg(*bounds)
            .collect()
        )
        df = self._read([f"{self.path}/block={row.block}" for row in blocks])
        if blocks:
            min_key = min(row.lowest for row in blocks)
            max_key = max(row.highest for row in blocks)
            df = df.filter(col(self.key).between(min_key, max_key))
        if before is not None:
            df = df.filter(col("batch_id") < before)
        return prefilter(df, keys_df, [self.key]).select(*self.schema.names)

    def _block(self) -> Column:
        return pmod(shiftright(self.key, _BLOCK_BITS), lit(_MAX_BLOCKS)).alias("block")

    def _read(self, paths: list[str]) -> DataFrame:
        schema = StructType([*self.schema]).add("block", "long").add("batch_id", "long")
        paths = [path for path in paths if filesystem.exists(self.spark, path)]
        if not paths:
            return empty_frame(self.spark, schema)
        with limit_listing_parallelism(self.spark):
            return (
                self.spark.read.schema(schema)
                .option("basePath", self.path)
                .parquet(*paths)
            )

"""A date-partitioned Parquet table with crash-safe partition overwrites."""

import logging
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, struct
from pyspark.sql.types import StructType

from salesflow.operators.joins import lookup_join
from salesflow.settings import limit_listing_parallelism
from salesflow.storage import filesystem
from salesflow.storage.frames import conform_to_schema, empty_frame
from salesflow.storage.journal import Journal

log = logging.getLogger(__name__)

DEFAULT_ROWS_PER_FILE = 1_000_000

# A row's output file index within its date partition. Without it, one task writes the whole day.
_FILE_SPLIT = "_piece"


class DatePartitionedTable:
    """A table partitioned by day, readable as plain Parquet. Supports one writer at a time.

    Spark overwrites a partition by deleting its directory and renaming another into place, so a
    crash between the two steps would lose data. New data is therefore staged next to the table
    and recorded in a journal first. The next reader or writer completes any interrupted rewrite.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, day: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = StructType.fromDDL(schema)
        self.day = day
        self._pieced_schema = StructType([*self.schema]).add(_FILE_SPLIT, "long")
        # The latest entry points to the staging directory of a pending rewrite, or is empty.
        self._journal = Journal(spark, f"{self.path}/_journal")

    def read(self, days: Collection[date | None] | None = None) -> DataFrame:
        """Read the table. If `days` is given, only those partitions are listed and scanned."""
        self.recover()
        return self._scan(days).select(*self.schema.names)

    def days(self) -> set[date | None]:
        """Return the dates of the existing partitions."""
        self.recover()
        return set(self._folders())

    def append(self, df: DataFrame) -> None:
        """Append rows as new files without modifying existing ones."""
        self.recover()
        rebalanced_df = conform_to_schema(df, self.schema).hint("rebalance", self.day)
        rebalanced_df.write.mode("append").partitionBy(self.day).parquet(self.path)

    def replace_days(self, df: DataFrame, rows_per_file: int = 0) -> None:
        """Overwrite the partitions present in `df`, which may itself be read from this table.

        If `rows_per_file` is set, each partition gets the fewest files that respect that limit.
        """
        self.recover()
        parent, _, name = filesystem.qualify_path(self.spark, self.path).rpartition("/")
        staging_dir = filesystem.OwnedFolder(self.spark, parent, f"_{name}-rewrite")
        schema = self._pieced_schema if _FILE_SPLIT in df.columns else self.schema
        try:
            conform_to_schema(df, schema).write.parquet(f"{staging_dir.path}/rows")
        except Exception:
            staging_dir.discard()
            raise
        entry = {"copy": staging_dir.path, "rows_per_file": rows_per_file}
        self._journal.add(self._journal.last()[0] + 1, entry)
        self._finish_rewrite()
        staging_dir.discard()

    def compact(
        self, rows_per_file: int = DEFAULT_ROWS_PER_FILE, sizes: DataFrame | None = None
    ) -> set[date | None]:
        """Rewrite partitions with too many or oversized files, and return their dates.

        Pass a staged, up-to-date `file_sizes` result as `sizes` to avoid recounting.
        """
        if rows_per_file < 1:
            raise ValueError("a file holds at least one row")
        sizes = self.file_sizes() if sizes is None else sizes
        min_files = ceil(col("rows") / rows_per_file)
        needs_rewrite = (col("files") > min_files) | (
            col("largest_file") > rows_per_file
        )
        # Safe to collect: at most one row per calendar day.
        rows_by_day = dict(
            self.file_counts(sizes)
            .filter(needs_rewrite)
            .select(self.day, "rows")
            .collect()
        )
        if rows_by_day:
            df = self.read(rows_by_day)
            if max(rows_by_day.values()) > rows_per_file:
                df = self._in_full_files(df, sizes, rows_per_file)
            self.replace_days(df, rows_per_file)
        log.info("%d days of %s compacted", len(rows_by_day), self.path)
        return set(rows_by_day)

    def file_sizes(self) -> DataFrame:
        """Return each data file's partition date, name (`_file`) and row count (`count`)."""
        self.recover()
        return self._scan(None).groupBy(self.day, "_file").count()

    def file_counts(self, sizes: DataFrame | None = None) -> DataFrame:
        """Return each partition's number of `files`, total `rows` and rows in its `largest_file`.

        Uses `sizes` (a `file_sizes` result) if given; otherwise scans the current table.
        """
        sizes = self.file_sizes() if sizes is None else sizes
        return sizes.groupBy(self.day).agg(
            count("*").alias("files"),
            F.sum("count").alias("rows"),
            F.max("count").alias("largest_file"),
        )

    def recover(self) -> None:
        """Complete any rewrite left pending by an interrupted run."""
        if staging_path := self._finish_rewrite():
            log.warning(
                "finished a stopped rewrite; its copy %s can now be removed",
                staging_path,
            )

    def _finish_rewrite(self) -> str | None:
        """Apply the pending rewrite, if any, and return its staging path."""
        version, entry = self._journal.last()
        if not entry:
            return None
        staging_path = entry["copy"]
        max_rows = entry["rows_per_file"]
        df = self.spark.read.schema(self._pieced_schema).parquet(f"{staging_path}/rows")
        df = (
            df.repartition(self.day, _FILE_SPLIT)
            if max_rows
            else df.hint("rebalance", self.day)
        )
        df = df.drop(_FILE_SPLIT)
        writer = df.write.options(
            partitionOverwriteMode="dynamic", maxRecordsPerFile=max_rows
        )
        writer.mode("overwrite").partitionBy(self.day).parquet(self.path)
        self._journal.add(version + 1, {})
        return staging_path

    def _in_full_files(
        self, df: DataFrame, sizes: DataFrame, rows_per_file: int
    ) -> DataFrame:
        """Assign stored rows to splits of `rows_per_file`, with at most one partial split per day.

        A row's position is its index within its file plus the row count of the partition's
        preceding files, so only the file list needs sorting.
        """
        day_window = Window.partitionBy(self.day).orderBy("_file")
        offset = (F.sum("count").over(day_window) - col("count")).alias("_start")
        offsets = sizes.select(struct(self.day, "_file").alias("_source"), offset)
        file_key = struct(self.day, col("_metadata.file_name").alias("_file")).alias(
            "_source"
        )
        indexed = df.select("*", file_key, col("_metadata.row_index").alias("_row"))
        split = floor((col("_start") + col("_row")) / rows_per_file).alias(_FILE_SPLIT)
        return lookup_join(indexed, offsets, ["_source"], even_keys=True).select(
            *df.columns, split
        )

    def _folders(self) -> dict[date | None, str]:
        names = filesystem.list_names(self.spark, self.path)
        values = (name.removeprefix(f"{self.day}=") for name in names)
        days = (
            None if value.startswith("_") else date.fromisoformat(value)
            for value in values
        )
        return {day: f"{self.path}/{name}" for day, name in zip(days, names)}

    def _scan(self, days: Collection[date | None] | None) -> DataFrame:
        """Read the given partitions (all if None), adding the source file name as `_file`."""
        if days is None:
            paths = [self.path] if filesystem.exists(self.spark, self.path) else []
        else:
            paths = [path for day, path in self._folders().items() if day in days]
        if not paths:
            return empty_frame(
                self.spark, StructType([*self.schema]).add("_file", "string")
            )
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        with limit_listing_parallelism(self.spark):
            return reader.parquet(*paths).withColumn(
                "_file", col("_metadata.file_name")
            )

"""A keyed Parquet table with atomic upserts and overwrites."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, field
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct
from pyspark.sql.types import StructType

from salesflow.operators.joins import lookup_join
from salesflow.settings import limit_listing_parallelism
from salesflow.storage import filesystem
from salesflow.storage.frames import conform_to_schema, empty_frame
from salesflow.storage.journal import Journal

# Join keys are wrapped in a struct for null-safe equality.
_KEY = "_key"
_MAX_LAYERS = 8


@dataclass(frozen=True)
class Snapshot:
    """A committed table version: row counts per layer, oldest first, and the loads applied."""

    number: int = 0
    layers: dict[str, int] = field(default_factory=dict)
    loads: list[str] = field(default_factory=list)


class SnapshotTable:
    """A merge-on-read table of Parquet directories (layers) and a manifest of the active ones.

    Each write adds a layer, and reads take each key's rows from the latest layer containing it.
    The manifest is committed with a single rename, so a job that fails before then leaves the
    previous snapshot readable. Data is never deleted. Only one writer at a time is supported.
    If set, `partition_by` must be one of the keys, and every layer is partitioned by it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        partition_by: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self.keys = list(keys)
        self.partition_by = partition_by
        self._snapshots = Journal(spark, f"{path}/snapshots")

    def snapshot(self) -> Snapshot:
        """Return the latest committed snapshot, numbered 0 if the table was never written."""
        return Snapshot(**self._snapshots.last()[1])

    def read(self, where: Column | None = None) -> DataFrame:
        """Read the current snapshot, optionally filtered on keys. Later commits are not visible."""
        return self._resolve(list(self.snapshot().layers), where)

    def rows_of(self, keys_df: DataFrame, where: Column | None = None) -> DataFrame:
        """Return the rows from `read` whose keys appear in `keys_df`."""
        stored_df = self._with_key(self.read(where))
        keys_df = self._with_key(keys_df)
        return lookup_join(stored_df, keys_df, [_KEY], "left_semi").drop(_KEY)

    def obsolete_folders(self) -> list[str]:
        """List the data directories that the current snapshot does not reference.

        The table's owner can delete them once no job is writing or reading an older snapshot.
        """
        in_use = set(map(self._folder, self.snapshot().layers))
        names = filesystem.list_names(self.spark, f"{self.path}/data")
        return [
            folder
            for name in names
            if (folder := f"{self.path}/data/{name}") not in in_use
        ]

    def overwrite(self, df: DataFrame) -> None:
        """Replace the table's contents with `df`."""
        version = self.snapshot().number + 1
        self._publish(Snapshot(version, self._write(df, version)))

    def upsert(self, df: DataFrame, loads: Sequence[str] | None = None) -> None:
        """Upsert `df`, replacing all stored rows with the same keys. Key matching is null-safe.

        New `loads` are recorded in the same commit, so a restarted job can tell whether a
        non-idempotent change was already applied.
        """
        previous = self.snapshot()
        version = previous.number + 1
        loads = previous.loads if loads is None else list(loads)
        added = self._write(df, version)
        if added or loads != previous.loads:
            self._publish(
                Snapshot(version, self._folded(previous.layers | added, version), loads)
            )

    def _folded(self, layers: dict[str, int], version: int) -> dict[str, int]:
        """Compact the newest layers to keep reads cheap once there are more than `_MAX_LAYERS`.

        Compaction starts at the oldest layer followed by at least half as many newer rows, so
        small updates never rewrite a large table.
        """
        names, sizes = list(layers), list(layers.values())
        candidates = [
            i for i, size in enumerate(sizes) if size <= 2 * sum(sizes[i + 1 :])
        ]
        if len(layers) <= _MAX_LAYERS or not candidates:
            return layers
        retained_layers = {name: layers[name] for name in names[: candidates[0]]}
        return retained_layers | self._write(
            self._resolve(names[candidates[0] :]), version
        )

    def _resolve(self, layers: list[str], where: Column | None = None) -> DataFrame:
        if not layers:
            return empty_frame(self.spark, self.schema)
        df = self._scan(layers, where)
        if len(layers) > 1:
            latest = (
                self._scan(layers[1:], where)
                .groupBy(_KEY)
                .agg(F.max("layer").alias("_last"))
            )
            df = lookup_join(df, latest, [_KEY]).filter(
                "_last IS NULL OR _last = layer"
            )
        return df.select(*self.schema.names)

    def _scan(self, layers: list[str], where: Column | None) -> DataFrame:
        schema = StructType([*self.schema]).add("layer", "string")
        reader = self.spark.read.schema(schema).option("basePath", f"{self.path}/data")
        with limit_listing_parallelism(self.spark):
            df = reader.parquet(*map(self._folder, layers))
        return self._with_key(df if where is None else df.filter(where))

    def _write(self, df: DataFrame, version: int) -> dict[str, int]:
        """Write a layer that sorts by version. Return {name: row count}, or {} if it is empty."""
        layer = f"{version:012d}_{uuid4().hex}"
        observation = Observation()
        partition_cols = [self.partition_by] if self.partition_by else []
        df = conform_to_schema(df, self.schema)
        if partition_cols:
            df = df.hint("rebalance", *partition_cols)
        observed_df = df.observe(observation, count("*").alias("rows"))
        observed_df.write.partitionBy(*partition_cols).parquet(self._folder(layer))
        return {layer: observation.get["rows"]} if observation.get["rows"] else {}

    def _publish(self, snapshot: Snapshot) -> None:
        self._snapshots.add(snapshot.number, asdict(snapshot))

    def _folder(self, layer: str) -> str:
        return f"{self.path}/data/layer={layer}"

    def _with_key(self, df: DataFrame) -> DataFrame:
        return df.withColumn(_KEY, struct(*self.keys))

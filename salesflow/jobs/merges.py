"""Merge late, duplicate and out-of-order change records into a stored table."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, expr, lit

from salesflow.operators.ranking import get_latest_per_key
from salesflow.sinks.snapshots import SnapshotTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ChangeFeed:
    """Column mapping for a CDC feed in which each record is a full row image or a delete."""

    key: str
    value_types: dict[str, str]
    changed_at: str
    change_id: str
    removed: str

    def winners(self, changes: DataFrame) -> DataFrame:
        """Return each key's latest change (key, values, `version`, `removed`), by time then id."""
        versioned = changes.selectExpr(
            self.key,
            *self.value_types,
            f"struct({self.changed_at} AS at, {self.change_id} AS id) AS version",
            f"{self.removed} AS removed",
        )
        return get_latest_per_key(versioned, [self.key], ["version"])


CUSTOMER_UPDATES = ChangeFeed(
    key="cliente_id",
    value_types={"nome": "string", "data_nascimento": "date"},
    changed_at="changed_at",
    change_id="update_id",
    removed="is_deleted",
)

SALE_FIXES = ChangeFeed(
    key="venda_id",
    value_types={
        "cliente_id": "bigint",
        "produto_id": "bigint",
        "valor": "decimal(10,2)",
        "data_venda": "date",
    },
    changed_at="fixed_at",
    change_id="fix_id",
    removed="is_cancelled",
)


@dataclass(frozen=True)
class MergeCounts:
    """The number of keys updated, inserted and deleted by a merge."""

    updated: int = 0
    inserted: int = 0
    removed: int = 0


class MergedTable:
    """A stored table kept in sync with a change feed.

    Each changed key stores its latest version, and a deleted key is retained as a hidden
    tombstone. Changes no newer than the stored version are ignored, so merges are idempotent and
    the result does not depend on how the changes are ordered or batched.
    """

    def __init__(self, spark: SparkSession, path: str, feed: ChangeFeed):
        self.feed = feed
        value_ddl = ", ".join(
            f"{name} {dtype}" for name, dtype in feed.value_types.items()
        )
        self.table = SnapshotTable(
            spark,
            path,
            f"{feed.key} bigint, {value_ddl}, action string, "
            "version struct<at: timestamp_ntz, id: bigint>, removed boolean",
            keys=[feed.key],
        )

    def exists(self) -> bool:
        """Return whether anything has been stored or merged yet."""
        return self.table.snapshot().number > 0

    def store(self, df: DataFrame) -> None:
        """Overwrite the table with `df`, which may contain null and duplicate keys."""
        metadata = {"action": lit("kept"), "version": lit(None), "removed": lit(False)}
        self.table.overwrite(df.withColumns(metadata))

    def read(self) -> DataFrame:
        """Return the current rows. `action` is kept, updated or inserted since the initial load."""
        return self.table.read().filter("NOT removed").drop("version", "removed")

    def merge(self, changes: DataFrame) -> MergeCounts:
        """Apply a batch of changes atomically. A key's latest change replaces all of its rows."""
        present = col("present")
        removed = col("removed")
        observation = Observation()
        new_changes = self._newer_than_stored(changes).observe(
            observation,
            count_if(present & ~removed).alias("updated"),
            count_if(~present & ~removed).alias("inserted"),
            count_if(present & removed).alias("removed"),
        )
        self.table.upsert(new_changes)
        counts = MergeCounts(**observation.get)
        log.info("merged into %s: %s", self.table.path, counts)
        return counts

    def _newer_than_stored(self, changes: DataFrame) -> DataFrame:
        """Return each key's latest change if newer than stored; `present` flags existing keys."""
        key = self.feed.key
        stored = (
            self.table.rows_of(changes)
            .groupBy(key)
            .agg(
                F.max("version").alias("stored_version"),
                bool_or(~col("removed")).alias("present"),
                bool_or(col("action") != "inserted").alias("original"),
            )
        )
        return (
            self.feed.winners(changes)
            .join(stored, key, "left")
            .filter("stored_version IS NULL OR version > stored_version")
            .withColumn("action", expr("if(original, 'updated', 'inserted')"))
            .fillna({"present": False})
        )

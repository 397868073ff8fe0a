"""An append-only journal of small JSON files, where the latest entry is the current state."""

import json
from typing import Any

from pyspark.sql import SparkSession

from salesflow.storage import filesystem


class Journal:
    """A log of immutable, atomically written entries, versioned consecutively from 1."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def last(self) -> tuple[int, dict[str, Any]]:
        """Return the latest entry's version and content, or `(0, {})` if the journal is empty.

        Uses binary search, since listing the directory gets slower as the journal grows.
        """
        low, high = 0, 1
        while self._exists(high):
            low, high = high, 2 * high
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (mid, high) if self._exists(mid) else (low, mid)
        if not low:
            return 0, {}
        return low, json.loads(
            filesystem.read_text(self.spark, f"{self.folder}/{_entry_filename(low)}")
        )

    def add(self, version: int, entry: dict[str, Any]) -> None:
        """Append the next entry. Raises `FileExistsError` if another writer committed it first."""
        filesystem.publish_text(
            self.spark, self.folder, _entry_filename(version), json.dumps(entry)
        )

    def _exists(self, version: int) -> bool:
        return filesystem.exists(
            self.spark, f"{self.folder}/{_entry_filename(version)}"
        )


def _entry_filename(version: int) -> str:
    return f"{version:012d}.json"

"""Replace stored data atomically by publishing a version record that points to the new copy."""

import uuid
from bisect import bisect_left
from dataclasses import dataclass
from itertools import count

from pyspark.sql import SparkSession

from tripflow.sources import storage


@dataclass(frozen=True)
class VersionStore:
    """Versioned JSON records under ``root``; the highest number is the current version.

    Writers stage data in a ``new_folder`` and then publish it. If a writer fails before publishing,
    readers still see the previous version intact. Old versions are kept for comparison and rollback.
    """

    spark: SparkSession
    root: str

    def new_folder(self) -> str:
        return storage.qualify_path(self.spark, f"{self.root}/data/{uuid.uuid4().hex}")

    def latest(self) -> int:
        """Find the current version number by binary search, returning 0 if none is published."""

        def is_unpublished(version: int) -> bool:
            return not storage.exists(self.spark, self._record_path(version))

        upper_bound = next(
            2**exponent for exponent in count() if is_unpublished(2**exponent)
        )
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_unpublished
            )
            - 1
        )

    def record(self, version: int) -> dict:
        return storage.read_json(self.spark, self._record_path(version))

    def publish(self, record: dict, after: int | None = None) -> dict:
        """Publish a new version. Fails if ``after`` is given and is no longer the latest version."""
        version = (self.latest() if after is None else after) + 1
        record = record | {"version": version}
        storage.write_json_atomic(self.spark, self._record_path(version), record)
        return record

    def _record_path(self, version: int) -> str:
        return f"{self.root}/versions/{version:08d}.json"

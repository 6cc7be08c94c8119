"""A keyed table on plain Parquet, merged by upsert and published atomically.

Each merge writes a complete new snapshot ``v=<version>.<attempt>`` next to the
old ones. It counts once Spark has written its success marker, the last file of
a write, so readers see either the old or the new snapshot and always find one.
The version number is chosen by the caller (a batch id or scan number).
Re-running a merge makes another attempt at its version and leaves the files of
the earlier one to those who still read them. The winner per key is decided by
data columns (``order``), which makes a merge idempotent and independent of how
the input was cut into batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from inkstream.operators.documents import latest_by_key


class KeyedTable:
    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], order: Sequence[str]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.order = list(order)

    def _snapshots(self) -> dict[tuple[int, int], bool]:
        """(version, attempt) of every snapshot folder, and whether it is complete."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        root = path(self.path)
        fs = root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(root):
            return {}
        names = [status.getPath().getName() for status in fs.listStatus(root)]
        return {tuple(map(int, name[2:].split("."))): fs.exists(path(f"{self.path}/{name}/_SUCCESS"))
                for name in names if name.startswith("v=")}

    def read(self, before: int | None = None) -> DataFrame | None:
        """The newest snapshot (of the versions ``before`` the given one); None if there is none."""
        complete = [at for at, done in self._snapshots().items() if done and (before is None or at[0] < before)]
        return self.spark.read.parquet("{}/v={}.{}".format(self.path, *max(complete))) if complete else None

    def merge(self, updates: DataFrame, version: int) -> DataFrame:
        """Upsert ``updates`` (later ``order`` wins per key) and publish them as ``version``."""
        current = self.read(before=version)
        base = updates if current is None else current.unionByName(updates, allowMissingColumns=True)
        attempt = 1 + max((n for v, n in self._snapshots() if v == version), default=0)
        latest_by_key(base, self.keys, self.order).write.parquet(f"{self.path}/v={version}.{attempt}")
        return self.read()

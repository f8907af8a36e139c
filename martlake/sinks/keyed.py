"""A table that keeps the newest row of each key while changes arrive in batches.

A batch adds its changes as one small folder of few files.  After some batches
they are merged into the base, which is kept in buckets; only those that changed
are written anew.
So the work of a batch does not grow with the number of earlier ones.

Nothing that a reader may be using is ever changed.  A pointer names the folders
of the current version.  It is written to two places in turn, so that one of
them is always whole.
"""

from __future__ import annotations

import uuid

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .files import overwrite_batch, read_batches

POINTER = "version long, base array<string>, changes array<string>"
SEQUENCE = ["_seq", "_part"]


def newest_per_key(rows: DataFrame, key: str) -> DataFrame:
    """The row of each key with the highest ``_seq`` and ``_part``; combined before the shuffle."""
    others = [c for c in rows.columns if c not in (key, *SEQUENCE)]
    newest = rows.groupBy(key).agg(F.max(F.struct(*SEQUENCE, *others)).alias("_row"))
    return newest.select(*[F.col(key) if c == key else F.col(f"_row.{c}").alias(c) for c in rows.columns])


class KeyedTable:
    """Rows ``_seq``, ``_part`` and ``columns``, the newest for each ``key``.

    ``schema`` holds all of them.  One job may write at a time; any number may
    read.  Folders that no version needs any more stay until someone removes
    them.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, key: str, buckets: int = 64,
                 merge_after: int = 20):
        self.spark, self.path, self.schema, self.key = spark, path, schema, key
        self.buckets, self.merge_after = buckets, merge_after

    def version(self) -> tuple[int, list[str], list[str]]:
        """Number and folders of the current version: those of its base, and those with changes since."""
        for attempt in range(3):
            try:
                slots = read_batches(self.spark, f"{self.path}/pointer", POINTER).collect()
                break
            except PySparkException:  # the older place was replaced while it was read
                if attempt == 2:
                    raise
        newest = max(slots, key=lambda r: r["version"], default=None)
        return (newest["version"], newest["base"], newest["changes"]) if newest else (0, [], [])

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.path}/{folder}" for folder in folders])

    def rows(self) -> DataFrame:
        """The newest row of each key in the current version."""
        _, base, changes = self.version()
        return newest_per_key(self._read(base + changes), self.key)

    def upsert(self, changes: DataFrame) -> None:
        """Take in changes in any order; doing it again changes nothing.  Rows without a key are left out."""
        version, base, recent = self.version()
        changes = newest_per_key(changes.where(F.col(self.key).isNotNull()).select(*self.schema.names), self.key)
        added = f"part=changes-{uuid.uuid4().hex[:12]}"
        changes.write.parquet(f"{self.path}/{added}")
        if self._read([added]).isEmpty():
            return
        recent = recent + [added]
        if len({folder.split("/")[0] for folder in recent}) >= self.merge_after:
            base, recent = self._merged(base, recent), []
        pointer = self.spark.range(0, 1, 1, 1).select(
            F.lit(version + 1).cast("long").alias("version"),
            *[F.array(*map(F.lit, folders)).cast("array<string>").alias(name)
              for name, folders in (("base", base), ("changes", recent))])
        overwrite_batch(pointer, f"{self.path}/pointer", (version + 1) % 2)

    def _merged(self, base: list[str], changes: list[str]) -> list[str]:
        """Folders of the base after the changes; the buckets that have any are written to a new folder."""
        bucket = F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int").alias("bucket")
        touched = {f"bucket={r['bucket']}" for r in self._read(changes).select(bucket).distinct().collect()}
        old = [folder for folder in base if folder.split("/")[1] in touched]
        name = f"part=merged-{uuid.uuid4().hex[:12]}"
        rows = newest_per_key(self._read(old + changes), self.key).select("*", bucket)
        rows.repartition("bucket").write.partitionBy("bucket").parquet(f"{self.path}/{name}")
        return [folder for folder in base if folder not in old] + sorted(f"{name}/{b}" for b in touched)

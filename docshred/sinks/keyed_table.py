"""A Parquet table that supports streaming upserts by key."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, rank, regexp_extract

from docshred.sinks.parquet import write_table
from docshred.storage import ScratchFolder, Storage, join

PARTITION = "part"
_VERSIONS = "_versions"

type Version = dict[str, list[str]]


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table: each batch writes its changes to a new folder, and reads return the latest rows per key.

    A small manifest per batch, its *version*, lists the folders of each partition. Writing the manifest commits
    the batch, so a replay only replaces its own earlier attempt. If the table is ``partitioned``, rows must include
    a ``part`` column, a plain label derived from their key. Upsert cost then scales with the batch size, and lookup
    cost with the size of the partitions read.

    Every ``snapshot_every``-th batch compacts only the partitions that span more than one folder.
    Folders written by this instance are deleted once neither of the last two versions references them. Folders
    from earlier runs are retained and reported by ``superseded``.
    """

    folder: str
    keys: Sequence[str]
    schema: str
    partitioned: bool = False
    snapshot_every: int = 32
    _written: dict[str, ScratchFolder] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def _version(self, spark: SparkSession, batch_id: int) -> Version:
        path = join(self.folder, _VERSIONS, f"{batch_id}.json")
        return (
            json.loads(Storage(spark, self.folder).read_text(path))
            if batch_id >= 0
            else {}
        )

    def _last_batch(self, spark: SparkSession) -> int:
        version_files = Storage(spark, self.folder).matching(
            join(self.folder, _VERSIONS), "[0-9]*.json"
        )
        return max(
            (int(name.removesuffix(".json")) for name in version_files), default=-1
        )

    def _in_use(self, spark: SparkSession, batch_id: int) -> set[str]:
        """Return the folders required to read or replay this batch."""
        versions = self._version(spark, batch_id), self._version(spark, batch_id - 1)
        return {
            name for version in versions for names in version.values() for name in names
        }

    def _merged(
        self, spark: SparkSession, version: Version, only: DataFrame | None = None
    ) -> DataFrame:
        paths = [
            join(self.folder, name, f"{PARTITION}={part}")
            for part, names in version.items()
            for name in names
        ]
        df = spark.read.schema(f"{self.schema}, batch bigint").parquet(
            *paths, recursiveFileLookup=True
        )
        df = df.withColumn(
            PARTITION,
            regexp_extract("_metadata.file_path", rf"/{PARTITION}=([^/]*)/[^/]*\z", 1),
        )
        if only is not None:
            df = df.join(only, list(self.keys), "left_semi")
        if len(paths) > len(version):
            latest_first = Window.partitionBy(*self.keys).orderBy(desc("batch"))
            df = df.withColumn("_rank", rank().over(latest_first)).filter(
                col("_rank") == 1
            )
        return df.drop("batch", "_rank")

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        """Replace all rows for the keys in ``changes``. Must be called for every batch, as ``foreachBatch`` does."""
        spark = changes.sparkSession
        storage = Storage(changes.sparkSession, self.folder)
        version = self._version(spark, batch_id - 1)
        if not self.partitioned:
            changes = changes.withColumn(PARTITION, lit("all"))
        to_compact = {part: names for part, names in version.items() if len(names) > 1}
        if to_compact and batch_id % self.snapshot_every == 0:
            changes = changes.unionByName(
                self._merged(spark, to_compact).join(
                    changes, list(self.keys), "left_anti"
                )
            )
            version |= {part: [] for part in to_compact}

        target = storage.scratch_folder(self.folder, f"batch-{batch_id}")
        batch_df = changes.withColumn("batch", lit(batch_id).cast("bigint")).hint(
            "rebalance", PARTITION
        )
        write_table(batch_df, self.folder, target.name, "append", [PARTITION])
        target.keep()
        self._written[target.name] = target
        for partition_folder in storage.matching(target.path, f"{PARTITION}=*"):
            version.setdefault(partition_folder.partition("=")[2], []).append(
                target.name
            )
        storage.publish_bytes(
            join(self.folder, _VERSIONS, f"{batch_id}.json"),
            json.dumps(version).encode(),
        )
        for name in self._written.keys() - self._in_use(spark, batch_id):
            self._written.pop(name).remove()

    def as_of(
        self, spark: SparkSession, batch_id: int, only: DataFrame | None = None
    ) -> DataFrame:
        """Read the table as of the given batch.

        If ``only`` is given, scan only its partitions and return only its keys, including their ``part`` column.
        """
        version = self._version(spark, batch_id)
        if only is None or not self.partitioned:
            return self._merged(spark, version, only).drop(PARTITION)
        partitions_to_read = [
            part
            for (part,) in only.select(PARTITION).distinct().collect()
            if part in version
        ]
        return self._merged(
            spark, {part: version[part] for part in partitions_to_read}, only
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table as of the last committed batch."""
        return self.as_of(spark, self._last_batch(spark))

    def superseded(self, spark: SparkSession) -> list[str]:
        """List the folders that are no longer needed and can be deleted while no writer is running."""
        names = set(Storage(spark, self.folder).matching(self.folder, "batch-*"))
        return [
            join(self.folder, name)
            for name in sorted(names - self._in_use(spark, self._last_batch(spark)))
        ]

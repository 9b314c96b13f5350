"""Keyed tables on Parquet: append, delete by key, upsert and slice replace.

A table is partitioned by one column (the date for feature and prediction tables,
the market type for the watch list).  A change reads only the partitions that hold
affected keys, and writes their new content to a folder of its own::

    table/change=00000007-5f0c/date=2024-12-31/part-....parquet
    table/_versions/00000007

The version file names the partition folders that make up the table.  It appears
under its name in one step, after all data is written, so a change that fails at
any point leaves the table as it was.  Reading writes nothing, and a DataFrame that
was read before a change still shows the table of that time.  Folders that no later
version names stay until someone deletes them; ``unused_folders`` lists them.  One
writer per table at a time is assumed; of two, the second fails.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class KeyViolation(ValueError):
    """A batch breaks the key or required-value rules of a table."""


class ParquetTable:
    """A keyed table stored as Parquet partitioned by ``partition``."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, key: list,
                 partition: str, required: list | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.key = list(key)
        self.partition = partition
        self.required = list(required or key)
        self.columns = [f.name for f in schema.fields]

    # -- versions ---------------------------------------------------------
    def _at(self, path: str):
        where = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{path}")
        return where, where.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _names(self, path: str) -> list:
        where, fs = self._at(path)
        return sorted(s.getPath().getName() for s in fs.listStatus(where)) if fs.exists(where) else []

    def _current(self) -> tuple[int, list]:
        """The latest version, 0 if there is none, and its partition folders."""
        versions = [n for n in self._names("_versions") if n.isdigit()]
        if not versions:
            return 0, []
        where, fs = self._at(f"_versions/{versions[-1]}")
        stream = fs.open(where)
        try:
            text = self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return int(versions[-1]), text.split("\n") if text else []

    def _commit(self, version: int, folders: list) -> None:
        temporary, fs = self._at(f"_versions/.{uuid.uuid4().hex}")
        stream = fs.create(temporary)
        stream.write("\n".join(folders).encode())
        stream.close()
        final, _ = self._at(f"_versions/{version:08d}")
        if fs.exists(final) or not fs.rename(temporary, final):
            raise RuntimeError(f"{self.path} was changed by another writer")

    def _folder(self, value) -> str:
        """Folder name of a partition value."""
        escaped = self.spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.getPartitionPathString
        return escaped(self.partition, None if value is None else str(value))

    def _change(self, rows: DataFrame, replaced: list) -> None:
        """Add ``rows`` and leave out what the partitions of the ``replaced`` values held."""
        version, folders = self._current()
        name = f"change={version + 1:08d}-{uuid.uuid4().hex[:8]}"
        self._clustered(rows).write.partitionBy(self.partition).parquet(f"{self.path}/{name}")
        gone = {self._folder(v) for v in replaced}
        added = [f"{name}/{n}" for n in self._names(name) if n.startswith(f"{self.partition}=")]
        self._commit(version + 1, [f for f in folders if f.split("/")[1] not in gone] + added)

    def unused_folders(self) -> list:
        """Folders of data that the current version doesn't name: replaced, or left by changes that failed."""
        used = set(self._current()[1])
        every = [f"{c}/{p}" for c in self._names("") if c.startswith("change=") for p in self._names(c) if p.startswith(f"{self.partition}=")]
        return [f"{self.path}/{f}" for f in every if f not in used]

    # -- reading ----------------------------------------------------------
    def exists(self) -> bool:
        return bool(self._names("_versions"))

    def _read(self, folders: list) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*[f"{self.path}/{f}" for f in folders]).select(*self.columns)

    def read(self) -> DataFrame:
        return self._read(self._current()[1])

    def read_partitions(self, values: list) -> DataFrame:
        """The rows of some partition values; only their folders are listed and read."""
        wanted = {self._folder(v) for v in values}
        return self._read([f for f in self._current()[1] if f.split("/")[1] in wanted])

    # -- helpers ----------------------------------------------------------
    def _conform(self, batch: DataFrame) -> DataFrame:
        return batch.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields])

    @contextmanager
    def _kept(self, batch: DataFrame):
        """The batch in this table's columns, computed once although checks and the write each read it."""
        batch = self._conform(batch).persist()
        try:
            yield batch
        finally:
            batch.unpersist()

    def _clustered(self, df: DataFrame) -> DataFrame:
        """Rows side by side by partition value, so that not every task writes a file for each.

        Adaptive execution deals a value with very many rows out to several tasks.
        """
        return df.hint("rebalance", F.col(self.partition))

    def _touched(self, batch: DataFrame) -> list:
        return [r[0] for r in batch.select(self.partition).distinct().collect()]

    # -- checks -----------------------------------------------------------
    def check_batch(self, batch: DataFrame) -> None:
        """Raise unless the batch has no null required value and no repeated key."""
        cond = F.lit(False)
        for c in self.required:
            cond = cond | F.col(c).isNull()
        if not batch.where(cond).limit(1).isEmpty():
            raise KeyViolation(f"batch has a null in a required column {self.required}")
        dup = batch.groupBy(*self.key).count().where("count > 1")
        if not dup.limit(1).isEmpty():
            raise KeyViolation(f"batch repeats a key {self.key}")

    # -- operations -------------------------------------------------------
    def create(self, df: DataFrame) -> "ParquetTable":
        """Write a new table from ``df``."""
        if self.exists():
            raise ValueError(f"{self.path} exists")
        self._change(self._conform(df), [])
        return self

    def append(self, batch: DataFrame) -> None:
        """Append rows; a null required value or a key already present fails the whole batch."""
        with self._kept(batch) as batch:
            self.check_batch(batch)
            clash = batch.join(self.read().select(*self.key), self.key, "left_semi")
            if not clash.limit(1).isEmpty():
                raise KeyViolation("batch key already stored")
            self._change(batch, [])

    def upsert(self, batch: DataFrame) -> None:
        """Incoming rows replace stored rows with the same key; idempotent."""
        with self._kept(batch) as batch:
            self.check_batch(batch)
            touched = self._touched(batch)
            if touched:
                kept = self.read_partitions(touched).join(batch.select(*self.key), self.key, "left_anti")
                self._change(kept.unionByName(batch), touched)

    def merge_latest(self, batch: DataFrame, version_cols: list) -> None:
        """Per key keep the row with the greatest ``version_cols`` among stored and incoming.

        Order-independent and idempotent, so replaying a batch (after a restart)
        or receiving an older late row changes nothing.
        """
        batch = self._conform(batch)
        touched = self._touched(batch)
        if not touched:
            return
        rest = [c for c in self.columns if c not in self.key and c not in version_cols]
        latest = self.read_partitions(touched).unionByName(batch).groupBy(*self.key).agg(
            F.max(F.struct(*version_cols, *rest)).alias("_v"))
        rows = latest.select(*self.key, *[F.col(f"_v.{c}").alias(c) for c in version_cols + rest])
        self._change(rows.select(*self.columns), touched)

    def delete_keys(self, keys: DataFrame) -> None:
        """Remove the rows whose full key is listed; unknown keys are ignored."""
        keys = keys.select(*self.key).distinct()
        stored = self.read_partitions(self._touched(keys)) if self.partition in self.key else self.read()
        touched = self._touched(stored.join(keys, self.key, "left_semi"))
        if touched:
            self._change(self.read_partitions(touched).join(keys, self.key, "left_anti"), touched)

    def replace_partition(self, value, batch: DataFrame) -> None:
        """All rows with ``partition == value`` become ``batch`` (which may be empty)."""
        with self._kept(batch) as batch:
            stray = batch.where(~F.col(self.partition).eqNullSafe(F.lit(value)))
            if not stray.limit(1).isEmpty():
                raise KeyViolation(f"batch rows outside {self.partition} = {value}")
            self.check_batch(batch)
            self._change(batch, [value])

"""Tables of a corpus folder, and intermediate tables of one run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketfold.session import workspace


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a corpus folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def small_side(table: DataFrame, row_bytes: int, limit: int = 64 << 20) -> DataFrame:
    """``table``, to be broadcast in a join if its rows take at most ``limit`` bytes.

    Larger tables are joined as Spark sees fit, with the same result.
    """
    return F.broadcast(table) if table.count() * row_bytes <= limit else table


def open_folder(uri: str, create: bool = True):
    """File system and path of a folder or file on shared storage, for use inside tasks."""
    from pyarrow import fs

    store, path = fs.FileSystem.from_uri(uri)
    if create:
        store.create_dir(path, recursive=True)
    return store, path.rstrip("/")


class Scratch:
    """Intermediate tables of one run, written under the shared checkpoint folder.

    A written table cuts the lineage: what reads it survives lost executors
    without repeating the work before it.  ``drop`` removes a table that this
    object wrote, once nothing reads it any more.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.root, self.made = spark, workspace(spark, name), {}

    def write(self, df: DataFrame, name: str, **options: str) -> DataFrame:
        path = f"{self.root}/{name}-{len(self.made)}"
        df.write.options(**options).parquet(path)
        self.made[path] = table = self.spark.read.schema(df.schema).parquet(path)
        return table

    def write_by(self, df: DataFrame, name: str, column: str) -> str:
        """Write ``df`` with a folder for each value of ``column``, and return the table's path."""
        path = f"{self.root}/{name}-by-{column}"
        df.write.partitionBy(column).parquet(path)
        return path

    def drop(self, *tables: DataFrame) -> None:
        jvm = self.spark._jvm
        for path in [p for p, t in self.made.items() if any(t is x for x in tables)]:
            where = jvm.org.apache.hadoop.fs.Path(path)
            where.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(where, True)
            self.made[path] = None

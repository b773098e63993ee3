"""Reading the document table and keeping intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from moodweave.session import new_work_dir


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ``documents`` table of a folder of Parquet tables."""
    return spark.read.parquet(f"{root}/documents.parquet")


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back, so that later steps don't repeat its work."""
    return WorkTables(df.sparkSession).write(df, name)


class WorkTables:
    """Intermediate tables of one job in the shared folder, deleted once nothing reads them any more."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self.paths: dict[int, tuple[DataFrame, str]] = {}

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """Write a table and read it back."""
        path = f"{new_work_dir(self.spark, name)}/table"
        df.write.parquet(path)
        table = self.spark.read.schema(df.schema).parquet(path)
        self.paths[id(table)] = table, path
        return table

    def write_narrow(self, df: DataFrame, name: str) -> DataFrame:
        """Write a table of ids and other short values, which needs fewer files than there are shuffle partitions."""
        partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        return self.write(df.coalesce(max(self.spark.sparkContext.defaultParallelism, partitions // 8)), name)

    def drop(self, *tables: DataFrame | None) -> None:
        """Delete tables that ``write`` returned; others are left alone. No unfinished plan may still read them."""
        for table in tables:
            if id(table) in self.paths:
                path = self.spark._jvm.org.apache.hadoop.fs.Path(self.paths.pop(id(table))[1]).getParent()
                path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def strings(texts: pa.Array) -> Iterator[str]:
    """Texts of an Arrow column as Python strings: null is empty, and bytes that aren't UTF-8 are replaced.

    Few of them exist at a time, so that a batch of long texts isn't held twice.
    """
    for at in range(0, len(texts), 64):
        part = texts[at:at + 64]
        try:
            yield from (text or "" for text in part.to_pylist())
        except UnicodeDecodeError:
            yield from ((text or b"").decode("utf-8", "replace") for text in part.cast(pa.binary()).to_pylist())


def unused_name(df: DataFrame, name: str) -> str:
    """A column name that the table doesn't have, in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name

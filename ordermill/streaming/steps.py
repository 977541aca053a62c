"""Numbered steps of a stream job: each step's rows become visible at once, and once.

A job that carries its own state between micro-batches writes everything a batch
produces, results and state, as one step.  The rows first go to a folder that
readers ignore; renaming it to ``step=N`` publishes them.  A batch that runs again
after a failure finds its step published and does nothing, so results are never
repeated and state never advances twice.

The output folder must be on a file system that renames folders atomically, such as
HDFS or a local or network disk.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def numbered_folders(spark: SparkSession, folder: str, name: str) -> list[int]:
    """The numbers N of all folders ``name=N`` in ``folder``, in ascending order."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    if not files.exists(path):
        return []
    names = [status.getPath().getName() for status in files.listStatus(path)]
    return sorted(int(found.removeprefix(f"{name}=")) for found in names if found.startswith(f"{name}="))


class Steps:
    """The steps in ``folder``, whose rows have a common ``schema`` (DDL)."""

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self.spark, self.folder, self.schema = spark, folder, schema

    def last(self) -> int:
        """The number of the latest step, -1 if there is none."""
        return max(numbered_folders(self.spark, self.folder, "step"), default=-1)

    def read(self, number: int, *kinds: str) -> DataFrame:
        """A step's rows of some kinds, with ``kind``; no rows for a step before the first."""
        if number < 0:
            return self.spark.createDataFrame([], self.schema)
        step = f"{self.folder}/step={number}"
        return self.spark.read.schema(self.schema).parquet(step).where(F.col("kind").isin(*kinds))

    def publish(self, number: int, rows: DataFrame, *parts: str) -> None:
        """Write the rows, parted by some columns, as step ``number``, which must not exist yet."""
        attempt = f"{self.folder}/_attempt-{uuid.uuid4().hex}"
        rows.write.partitionBy(*parts).parquet(attempt)
        path = self.spark._jvm.org.apache.hadoop.fs.Path
        files = path(attempt).getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf())
        if not files.rename(path(attempt), path(f"{self.folder}/step={number}")):
            raise OSError(f"step {number} of {self.folder} could not be published")

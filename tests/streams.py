"""Staging a table as a sequence of files for stream tests."""

from __future__ import annotations

import glob
import os
import shutil
import time

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def stage_files(df: DataFrame, folder: str, files: int, order: list[str], part: list[str]) -> list[str]:
    """Write ``df`` as ``files`` parquet files in ``folder``, each part's rows in ``order`` across files.

    Returns the file paths, oldest first; a file stream reads them in that order.
    """
    os.makedirs(folder, exist_ok=True)
    rank = F.percent_rank().over(Window.partitionBy(*part).orderBy(*order))
    bucketed = df.withColumn("_file", F.least(F.floor(rank * files), F.lit(files - 1)).cast("int"))
    bucketed = bucketed.cache()
    paths = []
    work = folder + "-work"
    for i in range(files):
        out = os.path.join(work, str(i))
        bucketed.where(F.col("_file") == i).drop("_file").coalesce(1).write.parquet(out)
        part_file = glob.glob(os.path.join(out, "part-*.parquet"))[0]
        target = os.path.join(folder, f"batch-{i:03d}.parquet")
        shutil.copyfile(part_file, target)
        stamp = time.time() - 1000 + i
        os.utime(target, (stamp, stamp))
        paths.append(target)
    bucketed.unpersist()
    return paths


def hold_back(paths: list[str], keep: int, parking: str) -> list[str]:
    """Move all but the first ``keep`` staged files aside; return where they went."""
    os.makedirs(parking, exist_ok=True)
    moved = []
    for path in paths[keep:]:
        target = os.path.join(parking, os.path.basename(path))
        os.replace(path, target)
        moved.append(target)
    return moved


def release(moved: list[str], folder: str) -> None:
    """Put held-back files into the stream folder, oldest first."""
    for i, path in enumerate(moved):
        target = os.path.join(folder, os.path.basename(path))
        os.replace(path, target)
        stamp = time.time() + i
        os.utime(target, (stamp, stamp))

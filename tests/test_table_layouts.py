"""Stream jobs read a table alike whether it is one file or a folder of part files."""

import os
import shutil

import pytest

from ordermill.streaming import processing_time, tables


@pytest.fixture(scope="module")
def layouts(spark, tmp_path_factory):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    files, folders = tmp_path_factory.mktemp("files"), tmp_path_factory.mktemp("folders")
    for name in ("order_log.parquet", "offset_commits.parquet"):
        shutil.copy(os.path.join(source, name), files / name)
        spark.read.parquet(os.path.join(source, name)).repartition(3).write.parquet(str(folders / name))
    return str(files), str(folders)


def test_processing_time_windows_count_the_same_orders(spark, layouts):
    counts = [
        processing_time.processing_time_window_average_from_tables(spark, folder).groupBy().sum("order_count").first()[0]
        for folder in layouts
    ]
    assert counts[0] == counts[1] > 0

import sys
import zipfile
from pathlib import Path
from urllib.parse import urlparse

import pytest

from landfall.runtime import (
    new_scratch_path,
    send_package,
    get_shared_dir,
    run_concurrently,
    staged,
)
from tests.compare import get_physical_plan, collect_sorted_rows
from tests.data import Stop


def test_scratch_path_uses_configured_checkpoint_dir(spark, tmp_path, monkeypatch):
    get_shared_dir(spark)
    monkeypatch.setattr(spark.conf, "get", {"spark.checkpoint.dir": str(tmp_path)}.get)
    assert new_scratch_path(spark, "trial").startswith(f"{tmp_path}/")


def test_cluster_without_shared_dir_raises(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", {}.get)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(spark)


def test_staged_data_supports_partition_pruning_and_is_cleaned_up(spark):
    with staged(
        spark.range(4).selectExpr("id", "id % 2 AS part"), divided_by="part"
    ) as staged_df:
        partition_df = staged_df.filter("part = 1")
        assert collect_sorted_rows(partition_df) == [
            (1, 1),
            (3, 1),
        ] and "PartitionFilters" in get_physical_plan(partition_df)
        files = [Path(urlparse(file).path) for file in staged_df.inputFiles()]
        assert files and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)


def test_package_archive_is_on_executor_python_path(spark):
    send_package(spark)
    search_path = (
        spark.sparkContext.parallelize([0], 1).flatMap(lambda _: sys.path).collect()
    )
    (archive,) = {entry for entry in search_path if Path(entry).match("landfall-*.zip")}
    assert "landfall/sources/files.py" in zipfile.ZipFile(archive).namelist()


def test_concurrent_actions_all_finish_before_error_is_raised(spark):
    counts = []

    def raise_stop():
        raise Stop

    with pytest.raises(Stop):
        run_concurrently(
            spark, [raise_stop, lambda: counts.append(spark.range(3).count())]
        )
    assert counts == [3]

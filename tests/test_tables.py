from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from landfall.runtime import create_summary_df
from landfall.schemas import Layout
from landfall.sources.formats import TEXT_CODEC_SETTING, EmptyTableError
from landfall.sources.tables import Table
from tests.compare import collect_sorted_rows

CODES = Layout("codes", {"id": "int", "label": "varchar(3)"})
DAYS = Layout("days", {"day": "date"}, month_of="day")
APRIL = date(2016, 4, 30)
MAY = date(2016, 5, 1)
JUNE = date(2016, 6, 1)


def make_codes_df(spark, *labels):
    return create_summary_df(spark, enumerate(labels), "id int, label string")


def days(spark, *dates):
    return create_summary_df(spark, ([day] for day in dates), "day date")


def test_missing_table_raises_and_new_table_is_empty(spark, warehouse):
    with pytest.raises(FileNotFoundError):
        warehouse.read(CODES)
    table = warehouse.table(CODES).create_if_missing()
    assert (
        table.read().dtypes == [("id", "int"), ("label", "string")]
        and table.read().isEmpty()
    )
    assert not table.is_loaded()
    table.replace(make_codes_df(spark, "a"))
    assert table.create_if_missing().read().count() == 1 and table.is_loaded()


def test_varchar_truncates_excess_spaces_and_rejects_other_overflow(spark, warehouse):
    table = warehouse.table(CODES)
    table.replace(make_codes_df(spark, "Ab  ", None, "😀😀😀"))
    with pytest.raises(Exception, match="more than 3 characters"):
        table.replace(make_codes_df(spark, "ok", "Toolong"))
    assert collect_sorted_rows(table.read()) == [(0, "Ab "), (1, None), (2, "😀😀😀")]


def test_failed_and_empty_loads_preserve_data_and_leave_no_orphan_files(
    spark, warehouse
):
    table = warehouse.table(CODES)
    assert table.reload(make_codes_df(spark, "a", "b")) == 2
    failing_df = spark.range(100, numPartitions=4).selectExpr(
        "int(id)", "if(id < 99, 'x', raise_error('lost')) AS label"
    )
    with pytest.raises(Exception, match="lost"):
        table.reload(failing_df)
    with pytest.raises(EmptyTableError):
        table.reload(make_codes_df(spark))
    assert table.read().count() == 2 and table.unused_folders() == []


def test_uncommitted_files_are_not_read(spark, warehouse):
    table = warehouse.table(CODES)
    table.replace(make_codes_df(spark, "a"))
    orphan_path = f"{table.folder.path}/v00000002-000000000000"
    table.save_files(make_codes_df(spark, "b"), orphan_path)
    table.append(make_codes_df(spark, "c"))
    assert collect_sorted_rows(table.read()) == [
        (0, "a"),
        (0, "c"),
    ] and table.unused_folders() == [orphan_path]


def test_concurrent_write_conflict_fails_later_commit(spark, warehouse, monkeypatch):
    slow_writer = warehouse.table(CODES)
    fast_writer = warehouse.table(CODES)

    def save_after_concurrent_commit(df, path):
        fast_writer.append(make_codes_df(spark, "b"))
        fast_writer.save_files(df, path)

    monkeypatch.setattr(slow_writer, "save_files", save_after_concurrent_commit)
    with pytest.raises(FileExistsError):
        slow_writer.append(make_codes_df(spark, "a"))
    assert collect_sorted_rows(slow_writer.read()) == [(0, "b")]


def test_replace_months_overwrites_or_clears_only_listed_partitions(spark, warehouse):
    table = warehouse.table(DAYS)
    table.replace(days(spark, APRIL, MAY, JUNE, None))
    april_files = table.read(["2016-04"]).inputFiles()
    replaced_paths = table.paths(["2016-05", "2016-06"])
    table.replace_months(days(spark, MAY, MAY), ["2016-05", "2016-06"])
    assert collect_sorted_rows(table.read()) == [(None,), (APRIL,), (MAY,), (MAY,)]
    assert table.read(["2016-04"]).inputFiles() == april_files
    assert table.unused_folders() == replaced_paths and all(
        Path(folder).exists() for folder in replaced_paths
    )
    with pytest.raises(ValueError, match="2016-04"):
        table.replace_months(days(spark, APRIL), ["2016-05"])


def test_writes_one_file_per_small_partition_despite_many_tasks(spark, warehouse):
    table = warehouse.table(DAYS)
    table.replace(
        spark.range(400, numPartitions=40).selectExpr(
            "date_add(DATE '2016-04-26', int(id % 10)) AS day"
        )
    )
    assert len(table.files()) == 2


def test_compaction_preserves_rows_and_commit_metadata(spark, warehouse):
    table = warehouse.table(DAYS)
    for batch_id, dates in enumerate([(APRIL, MAY), (MAY,), ()]):
        table.append(days(spark, *dates), {"batch": batch_id})
    april_paths = table.paths(["2016-04"])
    Table.open(spark, table.folder.path).compact()
    assert collect_sorted_rows(table.read()) == [
        (APRIL,),
        (MAY,),
        (MAY,),
    ] and table.version().notes == {"batch": 2}
    assert len(table.paths()) == 2 and table.paths(["2016-04"]) == april_paths


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_text_tables_can_be_compressed(spark, warehouse, settings, file_format):
    settings(TEXT_CODEC_SETTING, "gzip")
    table = warehouse.table(replace(CODES, file_format=file_format))
    assert table.reload(
        make_codes_df(spark, "a\nb", None)
    ) == 2 and collect_sorted_rows(table.read()) == [(0, "a\nb"), (1, None)]
    assert all(file.endswith(".gz") for file in table.read().inputFiles())


def test_append_rejects_mismatched_layout(spark, warehouse):
    warehouse.table(CODES).replace(make_codes_df(spark, "a"))
    with pytest.raises(ValueError, match="declared differently"):
        warehouse.table(replace(CODES, file_format="json")).append(
            make_codes_df(spark, "b")
        )


def test_catalog_table_has_declared_types_and_reflects_reloads(spark, warehouse):
    for labels in (["a"], ["b", "c"]):
        warehouse.table(CODES).reload(make_codes_df(spark, *labels))
        warehouse.register(CODES, "registered")
        assert collect_sorted_rows(spark.sql("SELECT * FROM registered.codes")) == list(
            enumerate(labels)
        )
    assert (
        "label VARCHAR(3)" in spark.sql("SHOW CREATE TABLE registered.codes").first()[0]
    )

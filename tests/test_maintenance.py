import json
import os
import random
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from landfall.jobs import history, incremental, merges
from landfall.jobs.republishing import monthly_store, republish
from landfall.operators.cleaning import clean
from landfall.operators.documents import home_scores, make_documents
from landfall.operators.star import Dimensions
from landfall.operators.versions import filter_active_rows
from landfall.plans import maintenance
from landfall.plans.common import get_fact, read_raw_arrivals
from landfall.schemas import FACT_COLUMNS, MONTHLY_FACT
from landfall.sources.tables import Table
from tests import data
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    read_gzipped_lines,
    get_physical_plan,
    collect_sorted_rows,
)
from tests.data import (
    APRIL_1,
    Stop,
    make_arrival,
    to_sas_date,
    write_input_files,
    make_input_df,
    lookups,
    make_edge_case_tables,
    make_revision,
    make_failing_save_files,
    utc,
)

MAY = {"arrdate": APRIL_1 + 30, "depdate": APRIL_1 + 32}
JUNE = {"arrdate": APRIL_1 + 61, "depdate": APRIL_1 + 62}


def make_shuffled_batches(spark, table_name):
    """Shuffle a table's edge-case rows and split them into three overlapping batches."""
    rows = make_edge_case_tables()[table_name]
    random.Random(2).shuffle(rows)
    midpoint = len(rows) // 2
    return [
        make_input_df(spark, table_name, batch)
        for batch in (rows[midpoint:], rows[:midpoint], rows[midpoint // 2 :])
    ]


def test_reload_month_overwrites_only_target_partition(spark, warehouse):
    december_1 = to_sas_date(date(2015, 12, 1))
    records = [
        make_arrival(cicid=days, arrdate=december_1 + days)
        for days in (-0.5, 0, 30.5, 31)
    ]
    table = incremental.store_by_month(
        make_input_df(spark, "arrivals", records), warehouse
    )
    other_month_paths = table.paths(["2015-11", "2016-01"])
    incremental.reload_month(
        make_input_df(spark, "arrivals", [r | {"i94bir": 31} for r in records]),
        warehouse,
        "2015-12",
    )
    assert [
        age
        for _, age in collect_sorted_rows(table.read().select("arrival_date", "age"))
    ] == [30, 31, 31, 30]
    assert table.paths(["2015-11", "2016-01"]) == other_month_paths


def test_daily_load_catches_up_and_includes_late_arriving_records(
    spark, warehouse, tmp_path
):
    def load(day):
        table = incremental.load_morning(
            read_raw_arrivals(spark, str(tmp_path)), warehouse, date(2016, 4, day)
        )
        return collect_sorted_rows(table.read().selectExpr("id", "day(due_date)"))

    filing_times = [
        None,
        utc(2016, 4, 2, 6, 59, 59, 999_999),
        utc(2016, 4, 2, 7),
        utc(2016, 4, 8, 23),
    ]
    records = [
        make_arrival(cicid=record_id, filed_at=filed_at)
        for record_id, filed_at in enumerate(filing_times)
    ]
    write_input_files(tmp_path, arrivals=records)
    assert load(2) == [(0, None), (1, 2)]
    assert load(5) == load(5) == load(1) == [(0, None), (1, 2), (2, 3)]
    write_input_files(
        tmp_path,
        arrivals=[
            records[2],
            records[3],
            make_arrival(cicid=7, filed_at=utc(2016, 4, 4)),
        ],
    )
    assert load(6) == [(0, None), (1, 2), (2, 3), (2, 3), (7, 4)]
    write_input_files(tmp_path, arrivals=[records[0]])
    assert (
        load(9)
        == load(9)
        == [(0, None), (0, None), (1, 2), (2, 3), (2, 3), (3, 9), (3, 9), (7, 4)]
    )


@pytest.mark.parametrize("age", [0, 3600])
def test_late_file_with_same_or_older_mtime_is_loaded_exactly_once(
    spark, warehouse, tmp_path, age
):
    landing_dir = tmp_path / "landing zone"
    for i, mtime in enumerate([10**9, 10**9 - age]):
        write_input_files(
            landing_dir, arrivals=[make_arrival(cicid=i), make_arrival(cicid=9)]
        )
        os.utime(landing_dir / "arrivals.parquet" / f"part-{i}.parquet", (mtime, mtime))
        for _ in range(2):
            table = incremental.load_morning(
                read_raw_arrivals(spark, str(landing_dir)), warehouse, date(2016, 4, 5)
            )
    assert (
        collect_sorted_rows(table.read().select("id")) == [(0,), (1,), (9,), (9,)]
        and table.version().number == 2
    )


def test_redelivered_file_appends_only_new_rows(spark, warehouse, tmp_path):
    records = [make_arrival(), make_arrival(), make_arrival(cicid=None, filed_at=None)]
    for dir_name, batch in (
        ("first", records),
        ("second", [*records, make_arrival(), make_arrival(cicid=2)]),
    ):
        raw_df = read_raw_arrivals(
            spark, write_input_files(tmp_path / dir_name, arrivals=batch)
        )
        table = incremental.load_morning(raw_df, warehouse, date(2016, 4, 5))
    assert collect_sorted_rows(table.read().select("id")) == [
        (None,),
        (1,),
        (1,),
        (1,),
        (2,),
    ]


def test_daily_load_recovers_after_failed_run(spark, warehouse, tmp_path, monkeypatch):
    write_input_files(
        tmp_path,
        arrivals=[
            make_arrival(cicid=day, filed_at=utc(2016, 4, day)) for day in (1, 2, 3)
        ],
    )
    raw_df = read_raw_arrivals(spark, str(tmp_path))
    table = incremental.load_morning(raw_df, warehouse, date(2016, 4, 1))
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(Table, "save_files", make_failing_save_files(Table.save_files))
        incremental.load_morning(raw_df, warehouse, date(2016, 4, 2))
    incremental.load_morning(raw_df, warehouse, date(2016, 4, 3))
    assert collect_sorted_rows(table.read().select("id")) == [(1,), (2,), (3,)]


def test_upserts_do_not_depend_on_batching_or_order(spark, odd_dir, warehouse):
    for batch_df in make_shuffled_batches(spark, "arrivals"):
        merges.upsert_filings(batch_df, warehouse)
    current_df = warehouse.read(merges.CURRENT_FACT).select(*FACT_COLUMNS)
    assert_matches_sql(current_df, maintenance.LATEST_FILINGS_SQL, odd_dir)


def test_revised_fact_and_summary_do_not_depend_on_batching_or_order(
    spark, odd_dir, warehouse
):
    fact_table = merges.store_revisable_fact(
        read_raw_arrivals(spark, odd_dir), warehouse
    )
    summary_table = merges.store_summary(get_fact(spark, odd_dir), warehouse)
    for batch_df in make_shuffled_batches(spark, "arrival_revisions"):
        merges.apply_revisions(batch_df, fact_table)
        merges.revise_summary(get_fact(spark, odd_dir), batch_df, warehouse)
    assert_matches_sql(
        filter_active_rows(fact_table.read()).select(*FACT_COLUMNS),
        maintenance.REVISED_FACT_SQL,
        odd_dir,
    )
    assert_matches_sql(summary_table.read(), maintenance.REVISED_SUMMARY_SQL, odd_dir)


def test_merge_is_atomic_and_rewrites_only_affected_partitions(
    spark, warehouse, monkeypatch
):
    records = [
        make_arrival(),
        make_arrival(),
        make_arrival(cicid=2, **JUNE),
        make_arrival(cicid=None, **JUNE),
    ]
    table = merges.store_revisable_fact(
        make_input_df(spark, "arrivals", records), warehouse
    )
    rows_before = collect_sorted_rows(table.read())
    june_paths = table.paths(["2016-06"])
    revisions_df = make_input_df(
        spark,
        "arrival_revisions",
        [make_revision(1, **MAY), make_revision(2, cicid=None)],
    )
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(Table, "save_files", make_failing_save_files(Table.save_files))
        merges.apply_revisions(revisions_df, table)
    assert collect_sorted_rows(table.read()) == rows_before
    merges.apply_revisions(revisions_df, table)
    assert collect_sorted_rows(
        table.read().selectExpr("id", "month(arrival_date)")
    ) == [(None, 6), (1, 5), (2, 6)]
    assert table.paths(["2016-06"]) == june_paths


def test_single_revision_rewrites_one_file_in_its_partition(spark, warehouse, settings):
    settings("spark.sql.files.maxRecordsPerFile", "10")
    table = merges.store_revisable_fact(
        make_input_df(spark, "arrivals", [make_arrival(cicid=n) for n in range(60)]),
        warehouse,
    )
    for record_id in (25, 45):
        files_before = table.files()
        merges.apply_revisions(
            make_input_df(
                spark,
                "arrival_revisions",
                [make_revision(record_id, cicid=record_id, i94bir=70)],
            ),
            table,
        )
        assert (
            len(files_before),
            len(files_before - table.files()),
            len(table.files() - files_before),
        ) == (6, 1, 1)
    assert collect_sorted_rows(table.read().select("id", "age")) == [
        (n, 70 if n in (25, 45) else 30) for n in range(60)
    ]
    files_on_disk = {str(file) for file in Path(table.folder.path).rglob("part-*")}
    assert files_on_disk - set(table.unused_folders()) == {
        f"{table.folder.path}/{name}" for name in table.files()
    }


def test_upsert_appends_new_ids_without_rewriting_partition(spark, warehouse):
    april_paths = merges.upsert_filings(
        make_input_df(spark, "arrivals", [make_arrival()]), warehouse
    ).paths()
    table = merges.upsert_filings(
        make_input_df(spark, "arrivals", [make_arrival(cicid=2)] * 2), warehouse
    )
    assert (
        collect_sorted_rows(table.read().select("id")) == [(1,), (2,)]
        and table.paths()[:1] == april_paths
    )


def test_documents_are_republished_when_partitions_or_lookups_change(spark, warehouse):
    records = [
        make_arrival(),
        make_arrival(cicid=2, **MAY),
        make_arrival(cicid=None, **JUNE),
    ]
    fact_table = merges.store_revisable_fact(
        make_input_df(spark, "arrivals", records), warehouse
    )

    def publish(lookup_tables, home_country="United States"):
        dimensions = Dimensions.from_lookups(lookup_tables)
        home_country_scores = home_scores(lookup_tables.happiness, home_country)
        months = republish(fact_table, dimensions, home_country_scores, warehouse)
        assert_same_rows(
            monthly_store(warehouse).read(),
            make_documents(
                filter_active_rows(fact_table.read()), dimensions, home_country_scores
            ),
        )
        return months

    assert publish(lookups(spark)) == ["2016-04", "2016-05", "2016-06"]
    assert publish(lookups(spark)) == []
    revisions = [
        make_revision(1, withdrawn=True),
        make_revision(2, cicid=2, i94bir=70, **MAY),
    ]
    merges.apply_revisions(
        make_input_df(spark, "arrival_revisions", revisions), fact_table
    )
    assert publish(lookups(spark)) == ["2016-04", "2016-05"]
    updated_lookups = lookups(spark, visa_codes=[{"id": 1, "visa": "Business"}])
    assert (
        publish(updated_lookups)
        == publish(updated_lookups, "Aland")
        == ["2016-05", "2016-06"]
    )


def test_monthly_documents_are_compressed_and_never_shuffled(
    spark, warehouse, monkeypatch
):
    fact_table = incremental.store_by_month(
        make_input_df(
            spark, "arrivals", [make_arrival(), make_arrival(cicid=2, **MAY)]
        ),
        warehouse,
    )
    lookup_tables = lookups(spark)
    written_dfs = []
    original_save = DataFrameWriter.save

    def save_spy(writer, *args):
        written_dfs.append(writer._df)
        original_save(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "save", save_spy)
    republish(
        fact_table,
        Dimensions.from_lookups(lookup_tables),
        home_scores(lookup_tables.happiness),
        warehouse,
    )
    assert written_dfs and not any(
        "hashpartitioning" in get_physical_plan(df) for df in written_dfs
    )
    store_dir = Path(monthly_store(warehouse).path)
    ids_by_partition = {
        month_dir.name: [
            json.loads(line)["id"] for line in read_gzipped_lines(month_dir)
        ]
        for month_dir in store_dir.iterdir()
    }
    assert ids_by_partition == {"month=2016-04-01": [1], "month=2016-05-01": [2]}


def test_republish_includes_null_dates_and_omits_empty_partitions(spark, warehouse):
    def publish(*records):
        cleaned_df = clean(make_input_df(spark, "arrivals", records))
        undated_df = cleaned_df.filter("id = 1").drop("arrival_date")
        fact_table = warehouse.table(MONTHLY_FACT)
        lookup_tables = lookups(spark)
        fact_table.replace(cleaned_df.unionByName(undated_df, allowMissingColumns=True))
        return republish(
            fact_table,
            Dimensions.from_lookups(lookup_tables),
            home_scores(lookup_tables.happiness),
            warehouse,
        )

    assert publish(make_arrival(), make_arrival(cicid=2, **MAY)) == [
        "2016-04",
        "2016-05",
        "none",
    ]
    unmatched_records = [
        make_arrival(cicid=2, i94visa=4, **MAY),
        make_arrival(cicid=3, i94visa=4, **JUNE),
    ]
    assert publish(make_arrival(), *unmatched_records) == ["2016-05", "2016-06"]
    store = monthly_store(warehouse)
    assert store.folder.names("*") == [
        "month=2016-04-01",
        "month=__HIVE_DEFAULT_PARTITION__",
    ]
    assert collect_sorted_rows(store.read().select("id", "arrival_date")) == [
        (1, None),
        (1, "2016-04-01T00:00:00"),
    ]


def test_backfilling_one_feed_preserves_other_feeds_after_compaction(spark, warehouse):
    def make_extracts_df(*lines):
        return make_input_df(
            spark,
            "arrival_lines",
            data.make_numbered_lines("a.txt", [*data.EXTRACT_HEADERS, *lines]),
        )

    staged_df = make_input_df(
        spark,
        "fact_lines",
        data.make_numbered_lines("a.csv", [*data.GOOD_FACT_LINES, "cut"]),
    )
    raw_df = make_input_df(
        spark, "arrivals", [make_arrival(arrdate=20820, depdate=20821)]
    )
    table = history.backfill(
        warehouse,
        staged=staged_df,
        raw=raw_df,
        extracts=make_extracts_df(*data.GOOD_EXTRACT_LINES),
    )
    assert collect_sorted_rows(table.read().groupBy("feed").count()) == [
        ("extracts", 3),
        ("raw", 1),
        ("staged", 2),
    ]
    table.compact()
    history.backfill(warehouse, extracts=make_extracts_df(data.GOOD_EXTRACT_LINES[0]))
    assert collect_sorted_rows(table.read().groupBy("feed").count()) == [
        ("extracts", 1),
        ("raw", 1),
        ("staged", 2),
    ]
    assert collect_sorted_rows(
        warehouse.read(history.bad_lines_layout("staged")).select(
            "file_name", "line_no"
        )
    ) == [("a.csv", 8)]


def test_summary_recovers_after_failure_and_drops_empty_groups(
    spark, warehouse, monkeypatch
):
    fact_df = clean(
        make_input_df(
            spark,
            "arrivals",
            [make_arrival(), make_arrival(), make_arrival(cicid=2, **JUNE)],
        )
    )
    summary_table = merges.store_summary(fact_df, warehouse)
    june_paths = summary_table.paths(["2016-06"])
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(
            Table,
            "save_files",
            make_failing_save_files(Table.save_files, merges.TREND_SUMMARY),
        )
        merges.revise_summary(
            fact_df,
            make_input_df(
                spark, "arrival_revisions", [make_revision(5, withdrawn=True)]
            ),
            warehouse,
        )
    next_batch = [make_revision(4), make_revision(6, cicid=3, **MAY)]
    merges.revise_summary(
        fact_df, make_input_df(spark, "arrival_revisions", next_batch), warehouse
    )
    assert collect_sorted_rows(summary_table.read()) == [
        ("2016-05", 10, 1, 1, 2),
        ("2016-06", 10, 1, 1, 1),
    ]
    assert summary_table.paths(["2016-06"]) == june_paths


def test_merge_editions_is_incremental_and_idempotent_but_rejects_out_of_order_input(
    spark, odd_dir, warehouse
):
    countries_df = lookups(spark).countries
    editions_df = make_input_df(
        spark, "happiness_editions", make_edge_case_tables()["happiness_editions"]
    )
    for condition in ("edition <= 2015", "edition = 2015", "true"):
        history_table = merges.merge_editions(
            countries_df, editions_df.filter(condition), warehouse
        )
    assert_matches_sql(history_table.read(), maintenance.COUNTRY_HISTORY_SQL, odd_dir)
    validity_periods_df = (
        history_table.read()
        .filter("id = 10")
        .select("valid_from", "valid_to", "is_current")
    )
    assert collect_sorted_rows(validity_periods_df) == [
        (2014, 2017, False),
        (2019, 2019, True),
    ]
    with pytest.raises(ValueError, match="2016"):
        merges.merge_editions(
            countries_df, editions_df.replace(2015, 2016, "edition"), warehouse
        )

import json
import shlex

import pytest

from landfall import cli, schemas
from landfall.plans import dashboard
from landfall.sources.formats import EmptyTableError
from landfall.sources.tables import Table
from tests import data
from tests.compare import assert_matches_sql, read_gzipped_lines, collect_sorted_rows


@pytest.fixture
def run(spark):
    return lambda command: cli.main(shlex.split(command))


@pytest.fixture
def lookup_files(tmp_path):
    lookup_dir = tmp_path / "lookups"
    lookup_dir.mkdir()
    report_lines = [
        "header",
        data.make_report_line("Aland", score="7.5"),
        data.make_report_line("Homeland", score="7"),
    ]
    for name, lines in {
        "country.csv": ["\ufeffid,country", "10,Aland ", "0,Homeland"],
        "mode.csv": ["\ufeffid,mode", "1,Air"],
        "visa.csv": ["\ufeffid,visa", "1,Work"],
        "report.csv": report_lines,
    }.items():
        (lookup_dir / name).write_text("\n".join(lines), "utf-8")
    return lookup_dir


def test_monthly_run_with_csv_lookups_resumes_after_partial_run(
    spark, run, lookup_files, warehouse, tmp_path, capsys
):
    data.write_input_files(
        tmp_path, arrivals=[data.make_arrival(), data.make_arrival(i94res=99)]
    )
    command = (
        f"monthly-run --arrivals {tmp_path}/arrivals.parquet --lookups {lookup_files} --csv-lookups "
        f"--report-file report.csv --warehouse {warehouse.path} --export {tmp_path}/out --home Homeland "
        "--run-id 2016-04 --catalog-database arrivals"
    )
    run(f"{command} --stop-after immigration_fact")
    assert json.loads(capsys.readouterr().out) == {"immigration_fact": 2}
    run(command)
    assert json.loads(capsys.readouterr().out)["documents"] == 1
    assert collect_sorted_rows(
        spark.read.json(f"{warehouse.path}/documents").select("is_more_happy")
    ) == [("True",)]
    assert len(read_gzipped_lines(f"{warehouse.path}/documents")) == 1
    assert collect_sorted_rows(
        spark.sql("SELECT country, visa FROM arrivals.result")
    ) == [("Aland ", "Work")]
    run(f"check --warehouse {warehouse.path} --export {tmp_path}/out")
    assert json.loads(capsys.readouterr().out)["result_export"] == 1
    run(f"files --table {warehouse.path}/result")
    assert len(json.loads(capsys.readouterr().out)["current"]) == 1
    run(
        f"reconcile --outputs {warehouse.path}/result {tmp_path}/out {warehouse.path}/documents --save {tmp_path}/diff"
    )
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/diff")) == [
        ("2016-04", 1, 1, 1, 0, 0, 0, 0, True)
    ]
    with pytest.raises(EmptyTableError, match="^lost is missing$"):
        run(
            f"check-targets --target export {tmp_path}/out --target lost {tmp_path}/lost"
        )


def test_load_fact_supports_custom_delimiter_and_header_lines(run, warehouse, tmp_path):
    (tmp_path / "fact.txt").write_text(
        "".join(f"{line.replace(',', ';')}\n" for line in data.GOOD_FACT_LINES[:3])
    )
    run(
        f"load-fact --files {tmp_path}/fact.txt --delimiter ';' --header-lines 1 --warehouse {warehouse.path}"
    )
    assert collect_sorted_rows(warehouse.read(schemas.FACT).select("id")) == [
        (None,),
        (1,),
    ]


def test_read_and_watch_commands_load_text_extracts(spark, run, warehouse, tmp_path):
    extract_dir = tmp_path / "landing" / "2017-01-02"
    extract_dir.mkdir(parents=True)
    (extract_dir / "a.txt").write_text(
        "\n".join(data.EXTRACT_HEADERS + data.GOOD_EXTRACT_LINES), "utf-8"
    )
    run(
        f"read-extracts --template {extract_dir.parent}/{{run_date}} --run-date 2017-01-02 --warehouse {warehouse.path}"
    )
    assert (
        Table.open(spark, f"{warehouse.path}/extracts/2017-01-02/arrival_extracts")
        .read()
        .count()
        == 6
    )
    run(f"watch-extracts --files {extract_dir.parent} --warehouse {warehouse.path}")
    assert warehouse.read(schemas.MONTHLY_FACT).count() == 3


def test_stream_processes_only_files_added_since_last_run(run, warehouse, tmp_path):
    for record_id in (1, 2):
        data.write_input_files(tmp_path, arrivals=[data.make_arrival(cicid=record_id)])
        run(f"stream --job clean --input {tmp_path} --warehouse {warehouse.path}")
    assert collect_sorted_rows(warehouse.read(schemas.MONTHLY_FACT).select("id")) == [
        (1,),
        (2,),
    ]


def test_runs_query_by_name_and_rejects_unknown_names(spark, run, odd_dir, tmp_path):
    run(
        f"query --name dashboard_panels --input {odd_dir} --tables {tmp_path}/tables --save {tmp_path}/result"
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/result"), dashboard.PANELS_SQL, odd_dir
    )
    assert (tmp_path / "tables" / "dashboard_panels").exists()
    with pytest.raises(SystemExit, match="gender_share"):
        run(f"query --name nothing --input {odd_dir}")

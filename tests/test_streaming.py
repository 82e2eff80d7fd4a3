import logging
import random
from datetime import date, timedelta
from pathlib import Path

import pytest

from landfall.plans import streams
from landfall.runtime import get_shared_dir
from landfall.schemas import MONTHLY_FACT
from landfall.sources.inputs import stream_input
from landfall.sources.tables import Table
from landfall.streaming import arrivals, extracts, revisions
from landfall.streaming.sinks import StreamOptions
from tests import data
from tests.compare import collect_sorted_rows
from tests.data import make_arrival, write_input_files, make_revision, utc

FEEDS = ("arrivals", "arrival_revisions", "arrival_lines")


def remove_last_commit(warehouse):
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    last_commit = max(
        Path(warehouse.path).glob("_streams/*/commits/[0-9]*"),
        key=lambda commit: int(commit.name),
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def test_backlog_is_processed_in_bounded_micro_batches(spark, warehouse, tmp_path):
    for _ in range(3):
        write_input_files(
            tmp_path,
            arrivals=[
                make_arrival(),
                make_arrival(),
                make_arrival(cicid=None),
                make_arrival(airline="ab"),
            ],
        )
    raw_df = stream_input(spark, str(tmp_path), "arrivals", batch_bytes=1)
    arrivals.append_distinct(
        raw_df, warehouse, StreamOptions.of("distinct", warehouse)
    ).awaitTermination()
    table = warehouse.table(arrivals.DISTINCT_FACT)
    assert table.version().number == 3
    assert collect_sorted_rows(table.read().select("id", "airline")) == [
        (None, "AB")
    ] * 3 + [(1, "AB"), (1, "ab")]


def test_running_query_ingests_new_files(spark, warehouse, tmp_path):
    raw_df = stream_input(
        spark, write_input_files(tmp_path, arrivals=[make_arrival()]), "arrivals"
    )
    query = arrivals.append_clean(
        raw_df,
        warehouse,
        StreamOptions.of("clean", warehouse, interval="100 milliseconds"),
    )
    try:
        query.processAllAvailable()
        write_input_files(tmp_path, arrivals=[make_arrival(cicid=2)])
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(warehouse.read(MONTHLY_FACT).select("id")) == [
        (1,),
        (2,),
    ]


def test_alerts_once_when_rejection_rate_exceeds_one_third(
    spark, warehouse, tmp_path, caplog
):
    invalid_record = make_arrival(gender=None)
    for batch, expected_alerts in (
        ([make_arrival(), make_arrival(), invalid_record], 0),
        ([invalid_record], 1),
        ([invalid_record], 1),
    ):
        with caplog.at_level(logging.WARNING, "landfall"):
            streams.stream_quality_monitor(
                spark, write_input_files(tmp_path, arrivals=batch), warehouse.path
            )
        assert caplog.text.count("filed on 2016-04-01") == expected_alerts


def test_close_open_stays_uses_inclusive_window_and_recovers_from_partial_write(
    spark, warehouse, tmp_path, monkeypatch
):
    filed_at = utc(2016, 9, 1)
    window = timedelta(days=90)
    epsilon = timedelta(microseconds=1)
    revision_times = [
        filed_at - epsilon,
        filed_at,
        filed_at + window,
        filed_at + window + epsilon,
    ]
    write_input_files(
        tmp_path,
        arrivals=[],
        arrival_revisions=[
            make_revision(n, revised_at=time) for n, time in enumerate(revision_times)
        ],
    )
    streams.stream_close_open_stays(spark, str(tmp_path), warehouse.path)
    write_input_files(
        tmp_path, arrivals=[make_arrival(depdate=None, filed_at=filed_at)] * 2
    )
    with monkeypatch.context() as patch, pytest.raises(Exception, match="Stop"):
        patch.setattr(
            Table,
            "save_files",
            data.make_failing_save_files(Table.save_files, revisions.STAY_EVENTS),
        )
        streams.stream_close_open_stays(spark, str(tmp_path), warehouse.path)
    closed_stays_df = streams.stream_close_open_stays(
        spark, str(tmp_path), warehouse.path
    )
    assert collect_sorted_rows(closed_stays_df.select("revision_id", "stay_days")) == [
        (1, 5),
        (2, 5),
    ]


def test_text_files_are_ingested_exactly_once_after_partial_write(
    warehouse, tmp_path, monkeypatch
):
    def write_and_ingest_extract(day, lines):
        (tmp_path / "landing" / day).mkdir(parents=True)
        (tmp_path / "landing" / day / "a [1].txt").write_text(
            "\n".join([*data.EXTRACT_HEADERS, *lines]), "utf-8"
        )
        options = StreamOptions(str(tmp_path / "state"))
        extracts.load_extract_files(
            str(tmp_path / "landing"), warehouse, options
        ).awaitTermination()

    with monkeypatch.context() as patch, pytest.raises(Exception, match="Stop"):
        patch.setattr(
            Table,
            "save_files",
            data.make_failing_save_files(Table.save_files, extracts.EXTRACT_LOG),
        )
        write_and_ingest_extract(
            "2017-01-02", data.GOOD_EXTRACT_LINES + data.BAD_EXTRACT_LINES
        )
    scratch_dir = Path(get_shared_dir(warehouse.spark).removeprefix("file:"))
    files_before = set(scratch_dir.rglob("part-*"))
    write_and_ingest_extract("2017-01-03", [])
    assert set(scratch_dir.rglob("part-*")) <= files_before
    file_log_df = extracts.read_file_log(warehouse).drop("file_name")
    assert collect_sorted_rows(file_log_df) == [
        (date(2017, 1, 2), 14, 8, 3),
        (date(2017, 1, 3), 0, 0, 0),
    ]
    assert warehouse.read(MONTHLY_FACT).count() == 3
    assert collect_sorted_rows(
        warehouse.read(MONTHLY_FACT.bad_lines()).select("line_no")
    ) == [(line_no,) for line_no in range(9, 17)]

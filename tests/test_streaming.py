"""Streaming jobs: results once all events have arrived, across a stop and restart."""

from __future__ import annotations

import datetime as dt
import tempfile
from concurrent.futures import ThreadPoolExecutor

from casebook.sources import read_table
from casebook.streaming import page_activity
from oracle import assert_same_rows


def _split_events(spark, root: str, folder: str) -> None:
    """Write the event log as two files, the second holding late copies and late events."""
    events = read_table(spark, root, "page_events")
    first, second = events.randomSplit([0.6, 0.4], seed=3)
    first.coalesce(1).write.parquet(f"{folder}/part1")
    # Repeat some early events in the second file, as a source that re-sends data would.
    second.unionByName(first.limit(200)).coalesce(1).write.parquet(f"{folder}/part2")


def _resume_twice(spark, build, keys, source: str, work: str):
    rows = build(page_activity.read_event_stream(spark, f"{source}/part1"))
    page_activity.stream_to_table(spark, rows, keys, f"{work}/table", f"{work}/checkpoint", "first_half")
    # Restart on the same checkpoint and table with more files in the source folder.
    rows = build(page_activity.read_event_stream(spark, f"{source}/part*"))
    return page_activity.stream_to_table(spark, rows, keys, f"{work}/table", f"{work}/checkpoint", "second_half")


def test_hourly_activity_survives_restart(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    source = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _split_events(spark, root, source)
    table = _resume_twice(spark, page_activity.hourly_page_activity, ["window_start", "page_id"], source, work)
    assert_same_rows(table, page_activity.STREAM_PAGE_ACTIVITY_HOURLY_SQL, root)


def test_visit_summary_survives_restart(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    source = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _split_events(spark, root, source)
    table = _resume_twice(spark, page_activity.visit_summary, ["visit_id"], source, work)
    assert_same_rows(table, page_activity.STREAM_VISIT_SUMMARY_SQL, root)


def test_compacted_table_equals_current_rows(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    source = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _split_events(spark, root, source)
    table = _resume_twice(spark, page_activity.visit_summary, ["visit_id"], source, work)
    compacted = page_activity.compact_upserted(spark, f"{work}/table", ["visit_id"], table.schema, f"{work}/compacted")
    assert sorted(map(tuple, compacted.collect())) == sorted(map(tuple, table.collect()))


def test_registered_streams_run_together_and_resume(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    jobs = [page_activity.run_stream_page_activity_hourly, page_activity.run_stream_visit_summary]
    folders = [tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in jobs]
    for _ in range(2):
        with ThreadPoolExecutor(2) as pool:
            hourly, visits = pool.map(lambda job, folder: job(spark, root, folder), jobs, folders)
        assert_same_rows(hourly, page_activity.STREAM_PAGE_ACTIVITY_HOURLY_SQL, root)
        assert_same_rows(visits, page_activity.STREAM_VISIT_SUMMARY_SQL, root)
    assert hourly.schema["window_start"].dataType.simpleString() == "timestamp_ntz"


def test_stream_counts_worked_out_by_hand(spark):
    # Made-up visit: the second event is sent twice, once in each of two files, and comes late.
    source, work = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    columns = "visit_id string, cookie_id string, page_id int, event_type int, sequence_number int, event_time timestamp_ntz"
    view, cart = ("v", "c", 3, 1, 1, dt.datetime(2021, 1, 1, 9, 59)), ("v", "c", 3, 2, 2, dt.datetime(2021, 1, 1, 10, 0))
    spark.createDataFrame([cart], columns).write.parquet(f"{source}/part1")
    spark.createDataFrame([cart, view], columns).write.parquet(f"{source}/part2")
    visits = _resume_twice(spark, page_activity.visit_summary, ["visit_id"], source, f"{work}/visits")
    assert [tuple(r) for r in visits.collect()] == [("v", "c", view[5], cart[5], 2, 1, 1, False)]
    hours = _resume_twice(spark, page_activity.hourly_page_activity, ["window_start", "page_id"], source, f"{work}/hours")
    assert sorted(map(tuple, hours.collect())) == [(dt.datetime(2021, 1, 1, 9), 3, 1, 0, 0), (dt.datetime(2021, 1, 1, 10), 3, 0, 1, 0)]


def test_hours_do_not_depend_on_the_time_zone(spark):
    # Clocks in New York skipped the hour from 2:00 on this day.
    columns = "visit_id string, page_id int, event_type int, sequence_number int, event_time timestamp_ntz"
    events = spark.createDataFrame([("v", 3, 1, 1, dt.datetime(2021, 3, 14, 2, 30, 5, 7))], columns)
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert [r.window_start for r in page_activity.hourly_page_activity(events).collect()] == [dt.datetime(2021, 3, 14, 2)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)

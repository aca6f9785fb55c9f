"""The live feed: stream results equal the same computation over the whole table.

Replays split the feed into files in seq order, one file per micro-batch, stop
part-way and restart from the checkpoint, and re-deliver a message in a later batch.
"""

from __future__ import annotations

import os
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from flightdesk import jobs
from flightdesk.operators.routes import top_routes_per_date
from flightdesk.plans.storage import fresh_dir
from flightdesk.streaming import board
from flightdesk.streaming import lateness
from flightdesk.streaming.board import run_feed
from flightdesk.streaming.feed import read_feed_stream
from flightdesk.streaming.running import route_running_delay
from tests.conftest import assert_same_rows, data_dir, duck, rows_of_duck, rows_of_spark


def _expected(scale: str):
    con = duck(data_dir(scale))
    return {
        name: rows_of_duck(con, getattr(board, name))
        for name in [
            "FEED_VALID_SQL",
            "FEED_CORRUPT_SQL",
            "ROUTE_TOTALS_SQL",
            "TOP_ROUTES_SQL",
            "CURRENT_DAY_SQL",
            "LIVE_BOARD_SQL",
            "RUNNING_DELAY_SQL",
        ]
    }


def _follow(spark, feed, root, files=1):
    """Log what has arrived in the folder ``feed`` and publish the boards, some files at a time."""
    log = run_feed(spark, read_feed_stream(spark, feed, "*.parquet", max_files_per_trigger=files), root)
    board.publish_boards(spark, root, files_per_trigger=files).awaitTermination()
    return log


def _check_feed(spark, root, expected):
    log = board.feed_log(spark, root)
    assert_same_rows(rows_of_spark(log), expected["FEED_VALID_SQL"])
    assert_same_rows(rows_of_spark(board.feed_quarantine(spark, root)), expected["FEED_CORRUPT_SQL"])
    totals = board.route_totals(log)
    assert_same_rows(rows_of_spark(totals), expected["ROUTE_TOTALS_SQL"])
    assert_same_rows(rows_of_spark(top_routes_per_date(totals, 10)), expected["TOP_ROUTES_SQL"])
    assert_same_rows(rows_of_spark(board.current_day(log)), expected["CURRENT_DAY_SQL"])
    assert_same_rows(rows_of_spark(board.live_board(spark, root)), expected["LIVE_BOARD_SQL"])
    assert_same_rows(rows_of_spark(route_running_delay(log)), expected["RUNNING_DELAY_SQL"])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_feed_jobs_match_sql(spark, scale):
    folder = data_dir(scale)
    expected = _expected(scale)
    assert_same_rows(rows_of_spark(jobs.stream_parse_flights(spark, folder)), expected["FEED_VALID_SQL"])
    assert_same_rows(rows_of_spark(jobs.stream_corrupt_records(spark, folder)), expected["FEED_CORRUPT_SQL"])
    assert_same_rows(rows_of_spark(jobs.live_delay_board(spark, folder)), expected["LIVE_BOARD_SQL"])
    assert_same_rows(rows_of_spark(jobs.route_running_delay(spark, folder)), expected["RUNNING_DELAY_SQL"])


def _write_parts(table: pa.Table, folder: str, parts: list[pa.Table]) -> None:
    os.makedirs(folder, exist_ok=True)
    for i, part in enumerate(parts):
        pq.write_table(part, os.path.join(folder, f"part-{i:03d}.parquet"))
        time.sleep(0.05)  # distinct modification times keep the files in arrival order


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_replay_in_batches_with_restart(spark, scratch_dir, scale):
    table = pq.read_table(os.path.join(data_dir(scale), "feed_messages.parquet")).sort_by("seq")
    n = table.num_rows
    cuts = [0, n // 7, 2 * n // 7, 3 * n // 7, 4 * n // 7, 5 * n // 7, 6 * n // 7, n]
    parts = [table.slice(a, b - a) for a, b in zip(cuts, cuts[1:])]
    # Deliver the last message of the second part again at the start of the third.
    parts[2] = pa.concat_tables([parts[1].slice(parts[1].num_rows - 1, 1), parts[2]])
    feed = os.path.join(scratch_dir, f"feed-{scale}")
    root = fresh_dir(spark, "test-replay")

    _write_parts(table, feed, parts[:3])
    _follow(spark, feed, root)
    for i, part in enumerate(parts[3:], start=3):
        pq.write_table(part, os.path.join(feed, f"part-{i:03d}.parquet"))
        time.sleep(0.05)
    _follow(spark, feed, root)
    boards = spark.read.schema(board.BOARD_SCHEMA).parquet(f"{root}/boards")
    triggers = boards.select("trigger").distinct().count()
    assert triggers >= len(parts)
    _check_feed(spark, root, _expected(scale))
    # A restart with nothing new changes nothing.
    _follow(spark, feed, root)
    assert spark.read.schema(board.BOARD_SCHEMA).parquet(f"{root}/boards").select("trigger").distinct().count() == triggers
    _check_feed(spark, root, _expected(scale))


def test_late_record_resets_current_day_but_counts_for_its_date(spark, scratch_dir):
    # Made-up feed: two records of 2018-03-02, then one late record of 2018-03-01.
    def rec(date, origin, dest, delay):
        return (
            f"{date},W2,1,{origin},{dest},900,900.0,{delay},10.0,910.0,1010.0,5.0,1015,1015.0,"
            "0.0,0.0,,0.0,75.0,75.0,60.0,300.0,,,,,,"
        )

    rows = [
        (1, rec("2018-03-01", "AAA", "BBB", "5.0")),
        (2, rec("2018-03-02", "AAA", "BBB", "7.9")),
        (3, rec("2018-03-02", "AAA", "BBB", "-2.5")),
        (4, rec("2018-03-01", "AAA", "BBB", "4.0")),
    ]
    folder = os.path.join(scratch_dir, "late-feed")
    os.makedirs(folder)
    for seq, payload in rows:
        pq.write_table(
            pa.table({"seq": [seq], "sent_at": pa.array([seq * 1000], pa.timestamp("us", "UTC")), "payload": [payload]}),
            os.path.join(folder, f"m{seq}.parquet"),
        )
        time.sleep(0.05)
    root = fresh_dir(spark, "t")
    log = _follow(spark, folder, root, files=2)
    totals = {(str(r.fl_date), r.dep_delay_sum) for r in board.route_totals(log).collect()}
    assert totals == {("2018-03-01", 9), ("2018-03-02", 5)}
    current = [(str(r.fl_date), r.dep_delay_sum) for r in board.current_day(log).collect()]
    assert current == [("2018-03-01", 4)]
    board_rows = [(str(r.fl_date), r.dep_delay_sum, r.rank) for r in board.live_board(spark, root).collect()]
    assert board_rows == [("2018-03-01", 9, 1)]


@pytest.mark.parametrize("bucket", [1, 2, 100_000])
def test_records_too_late_are_dropped_by_order_of_arrival(spark, monkeypatch, bucket):
    monkeypatch.setattr(lateness, "SEQ_BUCKET", bucket)
    # Made-up log: the third record is two days late, the fourth ten.
    rows = [(1, "2018-03-10", 5.0), (2, "2018-03-20", 7.0), (3, "2018-03-18", 2.0), (4, "2018-03-10", 100.0), (5, "2018-03-20", 1.0)]
    log = spark.createDataFrame(rows, "seq bigint, d string, DEP_DELAY double").selectExpr(
        "seq", "CAST(d AS DATE) AS FL_DATE", "'AAA' AS ORIGIN", "'BBB' AS DEST", "DEP_DELAY"
    )
    got = sorted((str(r.fl_date), r.dep_delay_sum) for r in lateness.route_delay_with_lateness(log, 3).collect())
    assert got == [("2018-03-10", 5), ("2018-03-18", 2), ("2018-03-20", 8)]
    assert lateness.route_delay_with_lateness(log.limit(0), 3).collect() == []
    undated = log.union(log.selectExpr("seq + 10", "CAST(NULL AS DATE)", "ORIGIN", "DEST", "DEP_DELAY"))
    assert (None, 115) in {(r.fl_date, r.dep_delay_sum) for r in lateness.route_delay_with_lateness(undated, 3).collect()}


def test_feed_reads_one_file_and_a_folder_of_parts_alike(spark, scratch_dir):
    table = pq.read_table(os.path.join(data_dir("sf0.001"), "feed_messages.parquet")).slice(0, 90)
    folders = [os.path.join(scratch_dir, name) for name in ("one-file", "parts")]
    os.makedirs(folders[0])
    os.makedirs(os.path.join(folders[1], "feed_messages.parquet"))
    pq.write_table(table, os.path.join(folders[0], "feed_messages.parquet"))
    for k in range(3):
        pq.write_table(table.slice(30 * k, 30), os.path.join(folders[1], "feed_messages.parquet", f"part-{k}.parquet"))
    one, parts = (rows_of_spark(jobs.stream_parse_flights(spark, folder)) for folder in folders)
    assert one
    assert_same_rows(one, parts)
    # The table is read again each time, so a changed one gives a changed result.
    pq.write_table(table.slice(0, 10), os.path.join(folders[0], "feed_messages.parquet"))
    assert 0 < jobs.stream_parse_flights(spark, folders[0]).count() <= 10


def test_running_delay_across_seq_buckets(spark):
    # Made-up log: one busy route-day spread over many small seq buckets, plus NULL keys.
    rows = [(seq, "2018-03-01", "AAA", "BBB", float(seq % 7) - 3.5) for seq in range(0, 200)]
    rows += [(1000 + i, None, None, "BBB", 1.0) for i in range(5)]
    log = spark.createDataFrame(rows, "seq bigint, d string, ORIGIN string, DEST string, DEP_DELAY double")
    log = log.selectExpr("seq", "CAST(d AS DATE) AS FL_DATE", "ORIGIN", "DEST", "DEP_DELAY")
    got = {r.seq: r.dep_delay_sum for r in route_running_delay(log, bucket_width=16).collect()}
    total, expected = 0, {}
    for seq, _, _, _, delay in rows[:200]:
        total += int(delay)
        expected[seq] = total
    for i in range(5):
        expected[1000 + i] = i + 1
    assert got == expected


def test_records_without_a_date_form_their_own_group(spark, scratch_dir):
    # Made-up feed: a record with an empty date field is valid and counts under a NULL date.
    def rec(date, delay):
        return (
            f"{date},W2,1,AAA,BBB,900,900.0,{delay},10.0,910.0,1010.0,5.0,1015,1015.0,"
            "0.0,0.0,,0.0,75.0,75.0,60.0,300.0,,,,,,"
        )

    messages = [(1, rec("", "5.0")), (2, rec("2018-03-02", "1.0")), (3, rec("", "7.0")), (4, rec("", "2.0"))]
    folder = os.path.join(scratch_dir, "null-date-feed")
    os.makedirs(folder)
    for seq, payload in messages:
        pq.write_table(
            pa.table({"seq": [seq], "sent_at": pa.array([seq * 1000], pa.timestamp("us", "UTC")), "payload": [payload]}),
            os.path.join(folder, f"m{seq}.parquet"),
        )
        time.sleep(0.05)
    root = fresh_dir(spark, "nd")
    log = _follow(spark, folder, root)
    totals = sorted((str(r.fl_date), r.dep_delay_sum) for r in board.route_totals(log).collect())
    assert totals == [("2018-03-02", 1), ("None", 14)]
    board_rows = sorted((str(r.fl_date), r.dep_delay_sum, r.rank) for r in top_routes_per_date(board.route_totals(log), 10).collect())
    assert board_rows == [("2018-03-02", 1, 1), ("None", 14, 1)]
    assert [(str(r.fl_date), r.dep_delay_sum) for r in board.current_day(log).collect()] == [("None", 9)]
    assert [(str(r.fl_date), r.dep_delay_sum) for r in board.live_board(spark, root).collect()] == [("None", 14)]


def test_an_empty_feed(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "empty-feed")
    os.makedirs(folder)
    table = pq.read_table(os.path.join(data_dir("sf0.001"), "feed_messages.parquet"))
    pq.write_table(table.slice(0, 0), os.path.join(folder, "feed_messages.parquet"))
    for job in (jobs.stream_parse_flights, jobs.stream_corrupt_records, jobs.stream_current_day, jobs.live_delay_board):
        assert job(spark, folder).collect() == []

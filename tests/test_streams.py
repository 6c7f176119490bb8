"""Streaming jobs: stop, restart and re-delivered input give the batch result exactly once."""

import os
import shutil

import pyarrow.parquet as pq

from courselake.operators.usage import gap_sessions
from courselake.oracle import oracle_queries, run_reference
from courselake.sources.raw import RAW_TABLES, Tables
from courselake.streaming import enrollment_feed, log_feed, session_feed, submission_feed
from tests.builders import log, make_tables
from tests.compare import assert_same

SQL = oracle_queries()


def split_feed(data_dir, table, order, parts, landing):
    """Write the table as ``parts`` files in arrival order; returns their paths (not yet in ``landing``)."""
    frame = pq.read_table(os.path.join(data_dir, f"{table}.parquet")).to_pandas().sort_values(order)
    staged = os.path.join(landing + "-staged")
    os.makedirs(staged, exist_ok=True)
    os.makedirs(landing, exist_ok=True)
    paths, size = [], -(-len(frame) // parts)
    schema = pq.read_schema(os.path.join(data_dir, f"{table}.parquet"))
    import pyarrow as pa
    for i in range(parts):
        chunk = pa.Table.from_pandas(frame.iloc[i * size:(i + 1) * size], schema=schema, preserve_index=False)
        path = os.path.join(staged, f"{table}-{i:02d}.parquet")
        pq.write_table(chunk, path)
        paths.append(path)
    return paths


def deliver(paths, landing, suffix=""):
    for p in paths:
        name = os.path.basename(p).replace(".parquet", f"{suffix}.parquet")
        shutil.copy(p, os.path.join(landing, name))


def test_log_ingest_restarts_without_loss_or_repeat(spark, sf001, scratch):
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    files = split_feed(sf001, "interaction_logs", ["received_at", "log_id"], 4, landing)
    deliver(files[:2], landing)
    log_feed.ingest_logs(spark, landing, out, max_files_per_trigger=1)
    deliver(files[2:], landing)
    log_feed.ingest_logs(spark, landing, out, max_files_per_trigger=1)
    log_feed.ingest_logs(spark, landing, out)  # nothing new: no change
    cols, rows = run_reference(SQL["log_stream_ingest"], sf001)
    assert_same(log_feed.ingest_summary(spark, out), cols, rows, "log_stream_ingest")
    written = spark.read.parquet(os.path.join(out, "logs"))
    assert written.count() == written.select("log_id").distinct().count()


def test_daily_usage_stream_within_tolerance(spark, sf001, scratch):
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    files = split_feed(sf001, "interaction_logs", ["received_at", "log_id"], 3, landing)
    deliver(files[:1], landing)
    log_feed.stream_daily_usage(spark, landing, out)
    deliver(files[1:], landing)
    log_feed.stream_daily_usage(spark, landing, out, max_files_per_trigger=1)
    got = {r.event_date: r for r in log_feed.daily_usage_result(spark, out).collect()}
    exact_sql = """
        WITH l AS (SELECT DISTINCT * FROM interaction_logs WHERE received_at <= created_at + INTERVAL 1 HOUR)
        SELECT CAST(created_at AS DATE), count(*), sum(COALESCE(duration_sec, 0)), count(DISTINCT user_id),
               count(DISTINCT session_id)
        FROM l GROUP BY 1"""
    _, exact = run_reference(exact_sql, sf001, ["interaction_logs"])
    assert set(got) == {r[0] for r in exact}
    for day, actions, duration, users, sessions in exact:
        r = got[day]
        assert (r.actions, r.total_duration_sec) == (actions, duration)
        for approx, true in ((r.approx_active_users, users), (r.approx_sessions, sessions)):
            assert abs(approx - true) <= (1 if true < 20 else 0.05 * true)


def test_submission_stream_restart(spark, sf001, scratch):
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    files = split_feed(sf001, "submissions", ["submission_id"], 3, landing)
    t = Tables(spark, sf001)
    deliver(files[:1], landing)
    submission_feed.stream_submissions(spark, landing, t, out)
    deliver(files[1:], landing)
    submission_feed.stream_submissions(spark, landing, t, out, max_files_per_trigger=1)
    cols, rows = run_reference(SQL["submission_stream"], sf001)
    assert_same(submission_feed.routed_result(spark, out), cols, rows, "submission_stream")


def test_enrollment_stream_exactly_once_with_redelivery(spark, sf001, scratch):
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    files = split_feed(sf001, "enrollments", ["enroll_date", "enrollment_id"], 3, landing)
    deliver(files[:2], landing)
    enrollment_feed.stream_enrollments(spark, landing, out, max_files_per_trigger=1)
    deliver(files[2:], landing)
    enrollment_feed.stream_enrollments(spark, landing, out)
    deliver(files[:1], landing, suffix="-again")  # the same rows delivered a second time
    enrollment_feed.stream_enrollments(spark, landing, out)
    cols, rows = run_reference(SQL["enrollment_stream"], sf001)
    assert_same(enrollment_feed.target_rows(spark, out), cols, rows, "enrollment_stream")


def test_log_files_in_any_order_late_or_twice_lose_nothing(spark, sf001, scratch):
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    files = split_feed(sf001, "interaction_logs", ["received_at", "log_id"], 3, landing)
    for i, chosen in enumerate((files[2:], files[:1], files[2:], files[1:2])):
        deliver(chosen, landing, suffix=f"-{i}")
        log_feed.stream_daily_usage(spark, landing, out)
    cols, rows = run_reference(SQL["log_stream_ingest"], sf001)
    assert_same(log_feed.ingest_summary(spark, out), cols, rows, "log_stream_ingest")
    whole = log_feed.daily_usage_stream(spark, sf001, os.path.join(scratch, "whole"))
    assert_same(log_feed.daily_usage_result(spark, out), whole.columns, whole.collect())


def test_feed_whose_rows_are_all_late(spark, scratch):
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    rows = [log(i, 1, "2026-01-01 10:00:00", received="2026-01-02 10:00:00") for i in (1, 2, 2)]
    make_tables(spark, interaction_logs=rows).logs_all.write.parquet(landing)
    log_feed.stream_daily_usage(spark, landing, out, glob="*.parquet")
    assert [tuple(r)[1:] for r in log_feed.ingest_summary(spark, out).collect()] == [(0, 2)]
    assert log_feed.daily_usage_result(spark, out).count() == 0


def test_sessions_stay_open_across_batches_and_restarts(spark, sf001, scratch):
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    files = split_feed(sf001, "interaction_logs", ["received_at", "log_id"], 4, landing)
    deliver(files[:2], landing)
    session_feed.stream_sessions(spark, landing, out, max_files_per_trigger=1)
    first = {(r.user_id, r.session_start) for r in session_feed.session_rows(spark, out).collect()}
    deliver(files[2:], landing)
    session_feed.stream_sessions(spark, landing, out, max_files_per_trigger=1)
    session_feed.stream_sessions(spark, landing, out, close=True)
    t = Tables(spark, sf001)
    on_time = t.logs_all.where("received_at <= created_at + INTERVAL 1 HOUR")
    want = gap_sessions(t.with_tables(interaction_logs=on_time))
    got = session_feed.session_rows(spark, out)
    assert_same(got, want.columns, want.collect())
    assert 0 < len(first) < got.count() and first <= {(r.user_id, r.session_start) for r in got.collect()}
    late = spark.read.parquet(os.path.join(out, "late_logs"))
    assert sorted(r.log_id for r in late.collect()) == sorted(
        r.log_id for r in t.logs_all.where("received_at > created_at + INTERVAL 1 HOUR").select("log_id").distinct().collect())


def test_a_pause_of_exactly_the_gap_continues_a_session(spark, scratch):
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    for i, rows in enumerate([[log(1, 1, "2026-01-01 10:00:00.500000"), log(2, None, "2026-01-01 10:10:00")],
                              [log(3, 1, "2026-01-01 10:30:00.500000"), log(3, 1, "2026-01-01 10:30:00.500000")],
                              [log(4, 1, "2026-01-01 11:00:00.500001")]]):
        make_tables(spark, interaction_logs=rows).logs_all.coalesce(1).write.mode("append").parquet(landing)
        session_feed.stream_sessions(spark, landing, out, glob="*.parquet", close=i == 2)
    assert sorted((r.session_start.minute, r.actions, r.length_sec) for r in session_feed.session_rows(spark, out).collect()) == [
        (0, 1, 0), (0, 2, 1800)]


def test_a_day_is_written_once_for_each_batch_that_adds_to_it(spark, sf001, scratch):
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    files = split_feed(sf001, "interaction_logs", ["received_at", "log_id"], 2, landing)
    for i in range(2):
        deliver(files[i:i + 1], landing)
        log_feed.stream_daily_usage(spark, landing, out)
        deliver(files[i:i + 1], landing, suffix="-again")
        log_feed.stream_daily_usage(spark, landing, out)
    parts = spark.read.parquet(os.path.join(out, "usage"))
    shared = {r.event_date for r in parts.where("batch_id = 0").collect()} & {r.event_date for r in parts.where("batch_id = 2").collect()}
    assert parts.where("batch_id in (1, 3)").count() == 0
    assert parts.count() == log_feed.daily_usage_result(spark, out).count() + len(shared)


def test_tables_stored_as_folders_of_files_stream_whole(spark, sf001, scratch):
    queries = {"enrollments": [enrollment_feed.enrollment_stream], "submissions": [submission_feed.submission_stream],
               "interaction_logs": [log_feed.log_stream_ingest, log_feed.daily_usage_stream, session_feed.session_stream]}
    for name in RAW_TABLES:
        df = Tables(spark, sf001).raw(name)
        df.repartition(3 if name in queries else 1).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    for query in (q for found in queries.values() for q in found):
        want = query(spark, sf001)
        assert want.count() > 0
        assert_same(query(spark, scratch), want.columns, want.collect())

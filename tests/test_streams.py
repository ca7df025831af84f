"""Compare streaming and batch results across multiple input files, late data and restarts."""

import os
from datetime import timedelta
from pathlib import Path
from shutil import copytree, ignore_patterns

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from spanwise.functions.dates import OPEN_END
from spanwise.jobs.event_log import LOG, LogKey
from spanwise.jobs.hourly_counts import FINAL_HOURS, hourly_counts
from spanwise.jobs.incremental import QUARANTINE
from spanwise.jobs.plan_history import HISTORY
from spanwise.jobs.revenue import TOTALS
from spanwise.jobs.sessions import SESSIONS
from spanwise.jobs.snapshots import RESOLVED
from spanwise.operators.islands import with_duration
from spanwise.plans import streams_sql
from spanwise.settings import SORT_TASK_BYTES
from spanwise.sources import schemas
from spanwise.sources.store import Store
from spanwise.sources.tables import table_path
from spanwise.streaming import tables
from spanwise.streaming.drops import Pace, largest_batch_bytes, read_file_stream
from spanwise.streaming.session_windows import (
    LATE_LOGINS_TABLE,
    PROGRESS_TABLE,
    stream_session_log,
)
from tests.awkward_tables import to_arrow_table
from tests.support import assert_rows, assert_same_table, at, configured, day

ONE_FILE_PER_TRIGGER = Pace(max_files=1)


def drop(directory, arrow_table):
    """Write a Parquet file with a later modification time than any previously written."""
    Path(directory).mkdir(exist_ok=True)
    file_index = len(os.listdir(directory))
    path = Path(directory, f"drop-{file_index}.parquet")
    pq.write_table(arrow_table, path)
    os.utime(path, (1e9 + file_index, 1e9 + file_index))


@pytest.fixture
def drops(tmp_path):
    return str(tmp_path / "drops")


@pytest.fixture
def stream_with_a_crash(spark, awkward, drops, output, as_if_large):
    """Stream a table as three files, crashing once between the store and checkpoint commits."""

    def run(start_stream, table_name, order="rowid", **stream_kwargs):
        def write_chunk(chunk_index):
            chunk_expr = f"least(floor(3 * percent_rank() OVER (ORDER BY {order})), 2)"
            drop(
                drops,
                awkward.sql(f"FROM {table_name} QUALIFY {chunk_expr} = {chunk_index}"),
            )

        def commit_and_crash(store, batch, commit=Store.commit):
            commit(store, batch)
            raise ConnectionError("crashed on purpose")

        write_chunk(0)
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(Store, "commit", commit_and_crash)
            with pytest.raises(StreamingQueryException, match="on purpose"):
                start_stream(
                    spark, drops, output=output, **stream_kwargs
                ).awaitTermination()
        write_chunk(1)
        write_chunk(2)
        start_stream(
            spark, drops, output=output, pace=ONE_FILE_PER_TRIGGER, **stream_kwargs
        ).awaitTermination()
        store = Store(spark, output)
        assert (store.version, store.last_batch) == (3, 2)
        return store

    return run


def test_stream_events_matches_batch(awkward, stream_with_a_crash):
    store = stream_with_a_crash(
        tables.stream_events, "staging_events", order="polled_at"
    )
    assert_same_table(store.read(LOG), awkward.sql(streams_sql.STREAM_INGEST_EVENTS))
    reasons_df = store.read(QUARANTINE).select("reason")
    assert_rows(reasons_df, [("null_event_id",), ("null_payload",)] * 4)


def test_stream_hourly_counts_matches_batch(awkward, stream_with_a_crash):
    store = stream_with_a_crash(
        tables.stream_hourly_counts, "staging_events", order="polled_at"
    )
    assert_same_table(
        hourly_counts(store), awkward.sql(streams_sql.STREAM_HOURLY_EVENT_COUNTS)
    )


def test_finalized_hour_is_written_once_and_later_arrivals_count_as_late(
    spark, drops, output
):
    def ingest_poll(polled_at, *events):
        staging_rows = [
            ("e", user_id, "tap", at(time), "{}", at(polled_at))
            for user_id, time in events
        ]
        drop(drops, to_arrow_table("staging_events", staging_rows))
        tables.stream_hourly_counts(spark, drops, output).awaitTermination()
        return Store(spark, output)

    first_event = (1, "2024-09-01 08:10")
    future_event = (1, "2024-09-09 00:00")
    assert_rows(
        ingest_poll("2024-09-01 09:00", first_event, future_event).read(FINAL_HOURS), []
    )
    ingest_poll(
        "2024-09-02 09:00",
        first_event,
        (1, "2024-09-01 08:20"),
        (2, "2024-09-02 09:00"),
    )
    store = ingest_poll(
        "2024-09-02 10:00",
        first_event,
        (3, "2024-09-01 08:59"),
        (3, "2024-09-01 09:00"),
    )
    assert_rows(store.read(FINAL_HOURS), [(at("2024-09-01 08:00"), "tap", 2, 1)])
    assert_rows(
        hourly_counts(store),
        [
            (at("2024-09-01 08:00"), "tap", 2, 1, 1, True),
            (at("2024-09-01 09:00"), "tap", 1, 1, 0, False),
            (at("2024-09-02 09:00"), "tap", 1, 1, 0, False),
            (at("2024-09-09 00:00"), "tap", 1, 1, 0, False),
        ],
    )


def test_stream_sessions_matches_batch(awkward, stream_with_a_crash):
    store = stream_with_a_crash(tables.stream_sessions, "login_events")
    expected = awkward.sql(streams_sql.STREAM_LOGIN_SESSIONS)
    assert_same_table(with_duration(store.read(SESSIONS)), expected)


def test_stream_roster_lines_matches_batch(awkward, stream_with_a_crash):
    store = stream_with_a_crash(tables.stream_roster_lines, "enrollment_file_lines")
    expected = awkward.sql(streams_sql.STREAM_RESOLVE_ENROLLMENT_FILES)
    resolved_df = store.read(RESOLVED).withColumnRenamed(
        "file_received_date", "resolved_from_file"
    )
    assert_same_table(resolved_df.select(expected.column_names), expected)


def test_stream_changes_matches_batch(awkward, stream_with_a_crash):
    history_path = table_path(awkward.path, "customer_plan_history")
    store = stream_with_a_crash(
        tables.stream_changes, "plan_changes", "change_id", history=history_path
    )
    assert_same_table(store.read(HISTORY), awkward.sql(streams_sql.STREAM_PLAN_CHANGES))


def test_stream_profiles_matches_batch(awkward, stream_with_a_crash):
    store = stream_with_a_crash(tables.stream_profiles, "profile_polls")
    assert_same_table(
        store.read(HISTORY), awkward.sql(streams_sql.STREAM_PROFILE_HISTORY)
    )


def test_stream_revenue_matches_batch(awkward, stream_with_a_crash):
    history_path = table_path(awkward.path, "customer_plan_history")
    store = stream_with_a_crash(
        tables.stream_revenue, "revenue_events", history=history_path
    )
    assert_same_table(
        store.read(TOTALS), awkward.sql(streams_sql.STREAM_REVENUE_BY_PLAN)
    )


def test_ingest_stream_accepts_any_schema_and_adds_ingestion_time(spark, drops, output):
    first_login = (1, at("2024-05-01 08:00"))
    second_login = (2, at("2001-01-01 08:00"))
    for logins in ([first_login], [first_login, second_login]):
        drop(drops, to_arrow_table("login_events", logins))
    stream_df = read_file_stream(
        spark, drops, schemas.LOGIN_EVENTS, ONE_FILE_PER_TRIGGER
    )
    tables.ingest_stream(
        stream_df, output, LogKey(stream_df.columns)
    ).awaitTermination()
    ingested_df = Store(spark, output).read(LOG).where("first_seen_at IS NOT NULL")
    assert_rows(ingested_df.select(stream_df.columns), [first_login, second_login])


def test_late_arriving_roster_file_does_not_overwrite_newer_records(
    spark, drops, output
):
    lines_by_date = {
        "2024-04-10": ["1,2024-01-01,,NEW"],
        "2024-02-10": ["1,2024-01-01,,OLD", "2,2024-01-01,,OLD"],
    }
    for received_date, lines in lines_by_date.items():
        partition_dir = Path(drops, f"file_received_date={received_date}")
        partition_dir.mkdir(parents=True)
        (partition_dir / "roster.csv").write_text("\n".join(["header", *lines]))
        tables.stream_roster_files(spark, drops, output).awaitTermination()
    resolved_df = Store(spark, output).read(RESOLVED)
    assert_rows(
        resolved_df.select(
            "member_id", "enrollment_end", "plan_code", "file_received_date"
        ),
        [
            (1, OPEN_END, "NEW", day("2024-04-10")),
            (2, OPEN_END, "OLD", day("2024-02-10")),
        ],
    )


def test_store_rejects_restart_without_checkpoint(spark, drops, output, tmp_path):
    drop(drops, to_arrow_table("login_events", [(1, at("2024-05-01 08:00"))]))
    tables.stream_sessions(spark, drops, output).awaitTermination()
    restored_path = copytree(
        output, tmp_path / "restored", ignore=ignore_patterns("_checkpoint")
    )
    with pytest.raises(StreamingQueryException, match="built with streaming_query"):
        tables.stream_sessions(spark, drops, str(restored_path)).awaitTermination()


def test_running_stream_processes_new_csv_files(spark, tmp_path, output):
    input_dir = tmp_path / "logins.csv"
    input_dir.mkdir()
    trigger = Pace(every=timedelta(seconds=0.2))
    query = tables.stream_sessions(spark, str(input_dir), output, pace=trigger)
    try:
        for minute in (10, 20):
            hidden_file = input_dir / f".{minute}"
            hidden_file.write_text(
                f"user_id,logged_in_at\n1,2024-05-01 08:{minute}:00\n"
            )
            hidden_file.rename(input_dir / f"{minute}.csv")
            query.processAllAvailable()
    finally:
        query.stop()
    expected_session = (1, at("2024-05-01 08:10"), at("2024-05-01 08:20"), 2)
    assert_rows(Store(spark, output).read(SESSIONS), [expected_session])


def test_open_session_survives_restart_and_is_emitted_once(spark, drops, output):
    def run_stream(*logins):
        drop(
            drops,
            to_arrow_table(
                "login_events", [(user_id, at(time)) for user_id, time in logins]
            ),
        )
        stream_session_log(spark, drops, output).awaitTermination()
        return Store(spark, output).read(SESSIONS)

    assert_rows(run_stream((1, "2024-03-10 01:50")), [])
    closed_sessions_df = run_stream((1, "2024-03-10 02:20"), (2, "2024-03-10 09:00"))
    assert_rows(
        closed_sessions_df,
        [(1, at("2024-03-10 01:50"), at("2024-03-10 02:20"), 2, 30.0)],
    )


def test_emitted_open_and_late_login_counts_reconcile_with_input(spark, drops, output):
    # The first file advances the watermark to 11:00. A 10:30 session ends exactly then, so is late.
    logins_per_file = [
        [(1, "08:00"), (1, "08:20"), (2, "12:00:00.000900")],
        [
            (1, "08:10"),
            (3, "10:30"),
            (4, "10:30:00.000001"),
            (None, "11:00"),
            (2, "12:10"),
        ],
        [(5, "01:00"), (5, "01:00"), (6, "13:00")],
    ]
    for logins in logins_per_file:
        login_rows = [(user_id, at(f"2024-05-01 {time}")) for user_id, time in logins]
        drop(drops, to_arrow_table("login_events", login_rows))
    stream_session_log(
        spark, drops, output, pace=ONE_FILE_PER_TRIGGER
    ).awaitTermination()
    store = Store(spark, output)
    assert_rows(
        store.read(LATE_LOGINS_TABLE).select("user_id"), [(1,), (3,), (5,), (5,)]
    )
    assert_rows(
        store.read(SESSIONS).select("user_id", "event_count"),
        [(1, 2), (4, 1), (None, 1)],
    )
    open_sessions_df = spark.read.format("statestore").load(f"{output}/_checkpoint")
    assert_rows(
        open_sessions_df.select("value.user_id", "value.count"), [(2, 2), (6, 1)]
    )
    assert_rows(store.read(PROGRESS_TABLE).select("logins"), [(4 + 3,)])


def test_sort_task_count_scales_with_size_of_single_skewed_file(spark, drops, output):
    timestamps = [
        at("2024-05-01 08:00") + n * timedelta(minutes=20) for n in range(500)
    ]
    logins = [(1, timestamp) for timestamp in timestamps] + [(2, at("2024-06-01"))]
    drop(drops, to_arrow_table("login_events", logins))
    bytes_per_task = Path(drops, "drop-0.parquet").stat().st_size // 11 + 1
    with configured(
        spark, {SORT_TASK_BYTES.name: bytes_per_task, "spark.sql.shuffle.partitions": 2}
    ):
        query = stream_session_log(spark, drops, output)
        query.awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "2"
    assert_rows(
        Store(spark, output).read(SESSIONS),
        [(1, timestamps[0], timestamps[-1], 500, 499 * 20.0)],
    )

    tracker = spark.sparkContext.statusTracker()
    first_job = tracker.getJobInfo(min(tracker.getJobIdsForGroup(query.runId)))
    scan_stage, merge_stage, *_ = map(tracker.getStageInfo, sorted(first_job.stageIds))
    assert (scan_stage.numTasks, merge_stage.numTasks) == (1, 11)
    state_operator = query.lastProgress.stateOperators[0]
    assert (
        state_operator.numShufflePartitions == 11
        and "rocksdbSstFileSize" in state_operator.customMetrics
    )


def test_largest_batch_bytes_sums_largest_files_up_to_trigger_limit(spark, tmp_path):
    assert largest_batch_bytes(spark, str(tmp_path)) == 0
    for name, size in (("a", 10), ("b", 300), ("c", 20), (".unfinished", 4000)):
        (tmp_path / name).write_bytes(bytes(size))
    assert largest_batch_bytes(spark, str(tmp_path)) == 330
    assert largest_batch_bytes(spark, str(tmp_path), Pace(max_files=2)) == 320
    assert largest_batch_bytes(spark, f"{tmp_path}/c") == 20
    assert largest_batch_bytes(spark, f"{tmp_path}/*.parquet") == 0


def stream_logins(spark, drops, output, *logins_per_file):
    for logins in logins_per_file:
        login_rows = [(user_id, at(f"2024-05-01 {time}")) for user_id, time in logins]
        drop(drops, to_arrow_table("login_events", login_rows))
    stream_session_log(spark, drops, output).awaitTermination()
    return Store(spark, output)


def test_late_logins_are_excluded_from_sessions_after_restart(spark, drops, output):
    stream_logins(spark, drops, output, [(1, "12:00")])
    logins_per_file = [(2, "10:20"), (2, "10:40"), (3, "10:20")], [
        (3, "10:40"),
        (1, "15:00"),
    ]
    store = stream_logins(spark, drops, output, *logins_per_file)
    assert_rows(store.read(LATE_LOGINS_TABLE).select("user_id"), [(2,), (3,)])
    assert_rows(
        store.read(SESSIONS).select("user_id", "event_count"), [(1, 1), (2, 1), (3, 1)]
    )


def test_replayed_batch_is_not_marked_late_by_its_own_watermark(spark, drops, output):
    def commit_and_crash(store, batch, commit=Store.commit):
        commit(store, batch)
        raise ConnectionError("crashed on purpose")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Store, "commit", commit_and_crash)
        with pytest.raises(StreamingQueryException, match="on purpose"):
            stream_logins(spark, drops, output, [(1, "08:00"), (2, "12:00")])
    store = stream_logins(spark, drops, output, [(3, "15:00")])
    assert_rows(store.read(SESSIONS).select("user_id", "event_count"), [(1, 1), (2, 1)])

"""Tests for content hashing and the event log keyed by content hash."""

import hashlib

import pytest
from pyspark.sql.functions import col

from spanwise.jobs.event_log import LOG, KeyViolation, ingest, load_polls
from spanwise.jobs.incremental import QUARANTINE
from spanwise.jobs.publishing import publish_for_sql
from spanwise.jobs.whole_polls import load_whole_polls
from spanwise.operators.replays import HASH, with_content_hash
from spanwise.sources import schemas
from spanwise.sources.store import Store
from spanwise.sources.tables import create_local_dataframe
from tests.support import assert_rows, at, configured, rows

PAYLOAD_FIELDS = ["id", "text"]
MONDAY = at("2024-09-02 08:00")
TUESDAY = at("2024-09-03 08:00")


def batch(spark, *records):
    return create_local_dataframe(spark, records, "id string, text string")


def read_event_log(spark, output):
    return Store(spark, output).read(LOG).drop(HASH)


@pytest.mark.parametrize("algo", ["md5", "sha256"])
def test_content_hash_matches_digest_of_concatenated_fields(spark, algo):
    record = ("é", 2**40, at("2024-03-10 02:30:08.250"))
    df = create_local_dataframe(spark, [record], "a string, b bigint, c timestamp_ntz")
    digest = hashlib.new(
        algo, "é|1099511627776|2024-03-10 02:30:08.25".encode()
    ).hexdigest()
    assert_rows(with_content_hash(df, df.columns, algo=algo), [(*record, digest)])


def test_only_json_encoding_avoids_separator_and_null_collisions(spark):
    ambiguous_df = batch(
        spark, ("a|b", "c"), ("a", "b|c"), ("a", None), (None, "a"), ("a", "null")
    )
    for encoding, distinct_count in (("delimited", 3), ("json", 5)):
        hashes_df = with_content_hash(
            ambiguous_df, PAYLOAD_FIELDS, encoding=encoding
        ).select(HASH)
        assert len(set(rows(hashes_df))) == distinct_count


def test_replay_preserves_first_seen_timestamp_and_edit_inserts_row(spark, output):
    assert ingest(batch(spark, ("1", "a")), output, PAYLOAD_FIELDS, MONDAY) == 1
    next_batch_df = batch(spark, ("1", "a"), ("1", "a"), ("1", "b"))
    assert ingest(next_batch_df, output, PAYLOAD_FIELDS, TUESDAY) == 1
    version = Store(spark, output).version
    assert ingest(next_batch_df, output, PAYLOAD_FIELDS) == 0
    assert Store(spark, output).version == version
    assert_rows(
        read_event_log(spark, output), [("1", "a", MONDAY), ("1", "b", TUESDAY)]
    )


@pytest.mark.parametrize(
    ("odd", "violation"), [(("1", "a"), "repeated_key"), (("2", None), "null_key")]
)
def test_key_violation_aborts_batch_by_default(spark, output, odd, violation):
    batch_df = batch(spark, ("1", "a"), odd)
    with pytest.raises(KeyViolation, match=violation):
        ingest(batch_df, output, PAYLOAD_FIELDS)
    assert Store(spark, output).version == 0
    assert ingest(batch_df, output, PAYLOAD_FIELDS, on_conflict="ignore") == 1


def test_log_rejects_mismatched_hash_encoding(spark, output):
    ingest(batch(spark, ("1", "a")), output, PAYLOAD_FIELDS)
    with pytest.raises(ValueError, match="built with encoding=delimited"):
        ingest(batch(spark, ("1", "a")), output, PAYLOAD_FIELDS, encoding="json")


@pytest.mark.usefixtures("as_if_large")
def test_large_log_deduplicates_colliding_hashes_across_partitions(spark, output):
    # The last two events have different timestamps but concatenate to the same hash input.
    events = [
        ("old", 1, "tap", at("2020-01-01"), "p", MONDAY),
        ("twin", 1, "tap", MONDAY, f"{TUESDAY}|p", MONDAY),
        ("twin", 1, f"tap|{MONDAY}", TUESDAY, "p", TUESDAY),
    ]
    load_polls(
        spark, create_local_dataframe(spark, events[:2], schemas.STAGING_EVENTS), output
    )
    colliding_df = create_local_dataframe(spark, events[2:], schemas.STAGING_EVENTS)
    assert_rows(load_polls(spark, colliding_df, output).drop(HASH), events[:2])


def test_concurrent_ingest_does_not_lose_or_duplicate_rows(spark, output, monkeypatch):
    def commit_after_concurrent_write(store):
        monkeypatch.undo()
        ingest(
            batch(spark, ("2", "b"), ("3", "c"), ("5", None)),
            output,
            PAYLOAD_FIELDS,
            MONDAY,
            "ignore",
        )
        store.commit()

    monkeypatch.setattr(Store, "commit", commit_after_concurrent_write)
    batch_df = batch(
        spark, ("1", "a"), ("2", "b"), ("5", None), (None, "d"), (None, "d")
    )
    assert ingest(batch_df, output, PAYLOAD_FIELDS, TUESDAY, "ignore") == 1
    expected = [("1", "a", TUESDAY), ("2", "b", MONDAY), ("3", "c", MONDAY)]
    assert_rows(read_event_log(spark, output), expected)
    assert_rows(
        Store(spark, output).read(QUARANTINE).drop("row_hash"),
        [("5", None, "null_text", 1), (None, "d", "null_id", 2)],
    )


def test_rejected_polls_write_no_events_and_report_reason(spark, output):
    polls = [["a", "a"], ["a", "b", None], ["a"], ["a", "a", "c"], ["b", "b"]]
    staged_rows = [
        (event_id, 1, "tap", MONDAY, "{}", MONDAY.replace(hour=hour))
        for hour, event_ids in enumerate(polls)
        for event_id in event_ids
    ]
    staging_df = create_local_dataframe(spark, staged_rows, schemas.STAGING_EVENTS)
    for _ in range(2):
        audit_df = load_whole_polls(spark, staging_df, output)
        assert [row[3:] for row in sorted(rows(audit_df))] == [
            (0, 0, "repeated_key"),
            (0, 0, "null_key"),
            (1, 1, None),
            (1, 2, None),
            (0, 2, "repeated_key"),
        ]
    assert_rows(
        read_event_log(spark, output).select("event_id", "first_seen_at"),
        [("a", MONDAY.replace(hour=2)), ("c", MONDAY.replace(hour=3))],
    )


@pytest.mark.usefixtures("either_size")
def test_replay_is_idempotent_with_null_in_any_field(spark, output):
    event = ("e", 1, "tap", MONDAY, "{}")
    staged_rows = [(*event[:n], None, *event[n + 1 :], TUESDAY) for n in range(5)] + [
        (*event, TUESDAY)
    ]
    for batch_rows in (staged_rows, staged_rows, staged_rows[3:4]):
        staging_df = create_local_dataframe(spark, batch_rows, schemas.STAGING_EVENTS)
        assert_rows(
            load_polls(spark, staging_df, output, "sha256", "json").drop(HASH),
            staged_rows,
        )
    assert Store(spark, output).version == 1


@pytest.mark.usefixtures("either_size")
@pytest.mark.parametrize("encoding", ["delimited", "json"])
def test_dst_overlap_timestamps_stay_distinct_in_any_session_time_zone(
    spark, output, encoding
):
    raw_df = batch(spark, ("1", "2024-11-03 05:30:00Z"), ("1", "2024-11-03 06:30:00Z"))
    events_df = raw_df.withColumn("text", col("text").cast("timestamp"))
    for time_zone, expected_inserts in (
        ("America/New_York", 2),
        ("America/New_York", 0),
        ("Pacific/Honolulu", 0),
    ):
        with configured(spark, {"spark.sql.session.timeZone": time_zone}):
            assert (
                ingest(
                    events_df,
                    output,
                    PAYLOAD_FIELDS,
                    encoding=encoding,
                    event_time="text",
                )
                == expected_inserts
            )


@pytest.mark.usefixtures("as_if_large")
def test_batch_with_old_event_reads_only_affected_partitions(
    spark, output, monkeypatch
):
    def load_events(*event_times):
        staged_rows = [
            ("e", 1, "tap", event_time, "{}", TUESDAY) for event_time in event_times
        ]
        load_polls(
            spark,
            create_local_dataframe(spark, staged_rows, schemas.STAGING_EVENTS),
            output,
        )

    def spy_read(store, table, parts=None, original_read=Store.read):
        partitions_read.append(parts)
        return original_read(store, table, parts)

    days = [MONDAY.replace(day=day_number) for day_number in range(1, 9)]
    partitions_read = []
    load_events(*days)
    monkeypatch.setattr(Store, "read", spy_read)
    load_events(days[0], days[7], days[7].replace(hour=9))
    assert [parts for parts in partitions_read if parts] == [
        {"none", "2024-09-01", "2024-09-08"}
    ]
    assert read_event_log(spark, output).count() == 9


@pytest.mark.usefixtures("either_size")
def test_unhashed_columns_keep_first_seen_values_with_custom_separator(spark, output):
    def ingest_records(*records):
        df = create_local_dataframe(
            spark, records, "id string, text string, tags map<string, int>"
        )
        return ingest(
            df, output, PAYLOAD_FIELDS, MONDAY, "ignore", event_time="text", sep="-"
        )

    assert (
        ingest_records(
            ("a|b", "c", {"n": 2}), ("a|b", "c", {"n": 1}), (None, "c", {"n": 0})
        )
        == 1
    )
    assert (
        ingest_records(
            ("a", "b|c", {}), ("a|b", "c", {"n": 0}), ("x", "2024-09-02", None)
        )
        == 2
    )
    assert ingest_records(("x-2024", "09-02", None)) == 0
    assert_rows(
        read_event_log(spark, output).select(*PAYLOAD_FIELDS, "tags.n"),
        [("a|b", "c", 1), ("a", "b|c", None), ("x", "2024-09-02", None)],
    )


@pytest.mark.usefixtures("either_size")
def test_published_views_are_queryable_and_exclude_ambiguous_events(spark, output):
    staged_rows = [
        ("in|side", 1, "tap", MONDAY, "p", TUESDAY),
        ("after", 1, "tap", TUESDAY, "p", TUESDAY),
        ("am;biguous", 1, "tap", MONDAY, "p", TUESDAY),
        ("unknown", None, "tap", MONDAY, "p", TUESDAY),
    ]
    monday = MONDAY.date()
    snapshot_rows = [
        (monday, 1, monday.replace(day=1), monday, "OAK"),
        (monday, 1, monday, monday, None),
    ]
    polls_df = create_local_dataframe(spark, staged_rows, schemas.STAGING_EVENTS)
    snapshots_df = create_local_dataframe(
        spark, snapshot_rows, schemas.ENROLLMENT_SNAPSHOTS
    )
    for _ in range(2):
        result_df = publish_for_sql(
            spark, polls_df, snapshots_df, output, "log", "spans", ";", True
        )
    expected = [("in|side", True, None), ("after", False, None)]
    assert_rows(result_df.select("event_id", "enrolled", "plan_code"), expected)
    assert_rows(
        spark.sql("SELECT count(*) FROM log JOIN spans ON user_id = member_id"), [(4,)]
    )
    reasons_df = Store(spark, output).read(QUARANTINE).select("reason")
    assert_rows(reasons_df, [("separator_in_field",), ("null_user_id",)])

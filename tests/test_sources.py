"""Tests for versioned output tables, CSV I/O, roster files and the shared scratch directory."""

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from itertools import product
from unittest.mock import Mock

import pytest
from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, nullif

from spanwise.functions.dates import OPEN_END
from spanwise.jobs.maintenance import compact_table, create_view, export_table
from spanwise.jobs.roster_files import load_roster_files
from spanwise.sources import schemas
from spanwise.sources.csv_files import read_csv, write_csv
from spanwise.sources.roster_lines import ROSTER_FIELDS, parse_roster_lines
from spanwise.sources.scratch import scratch_location, get_checkpoint_dir
from spanwise.sources.store import CommitConflict, Store, publish
from spanwise.sources.tables import create_local_dataframe, read_input
from tests.support import assert_rows, configured, day


def test_writes_become_visible_atomically_on_commit(spark, output):
    publish(spark.range(1), output, "a")
    store = Store(spark, output)
    store.replace("a", spark.range(5, 6))
    store.append("b", spark.range(7, 8))
    assert_rows(Store(spark, output).read("a"), [(0,)])
    assert "b" not in Store(spark, output)
    store.commit()
    assert_rows(
        Store(spark, output).read("a").union(Store(spark, output).read("b")),
        [(5,), (7,)],
    )


def test_table_can_be_repeatedly_overwritten_from_itself(spark, output):
    df = publish(spark.range(1), output, "a")
    for version in range(2, 7):
        df = publish(df.withColumn("id", col("id") + 1), output, "a")
        assert Store(spark, output).version == version
    assert_rows(df, [(5,)])
    assert len(Store(spark, output).unused_folders()) == 5


def test_exactly_one_concurrent_commit_succeeds(spark, output):
    stores = [Store(spark, output) for _ in range(4)]
    for i, store in enumerate(stores):
        store.append("a", spark.range(i, i + 1))
    with ThreadPoolExecutor(len(stores)) as pool:
        errors = [
            future.exception()
            for future in [pool.submit(store.commit) for store in stores]
        ]
    assert sum(isinstance(error, CommitConflict) for error in errors) == 3
    assert_rows(Store(spark, output).read("a"), [(errors.index(None),)])


def test_partition_overwrite_preserves_files_of_other_partitions(spark, output):
    store = Store(spark, output)
    partition_expr = nullif(col("id") % 3, lit(2))
    store.replace("a", spark.range(6), partition_expr)
    initial_files = store.read("a", ["0"]).inputFiles()
    store.replace_parts("a", spark.range(9, 11), partition_expr, ["1", "none"])
    assert_rows(store.read("a"), [(0,), (3,), (10,)])
    assert store.read("a", ["0"]).inputFiles() == initial_files


def test_store_rejects_incompatible_writes_and_unknown_tables(spark, output):
    store = Store(spark, output)
    store.append("a", spark.range(1))
    with pytest.raises(ValueError, match="holds"):
        store.append("a", spark.range(1).toDF("other"))
    with pytest.raises(ValueError, match="not stored in parts"):
        store.replace_parts("a", spark.range(1), col("id"), ["0"])
    with pytest.raises(LookupError):
        store.read("b")


def test_output_can_be_compacted_exported_and_read_as_input(spark, output, tmp_path):
    store = Store(spark, output)
    for start in (0, 1, 2):
        store.append("a", spark.range(start, start + 1))
    store.commit()
    assert len(compact_table(spark, output, "a").inputFiles()) == 1
    export_paths = [str(tmp_path / "plain"), str(tmp_path / "plain.csv")]
    for export_path in export_paths:
        export_table(spark, output, "a", export_path)
    for input_path in (*export_paths, f"{output}/a"):
        assert_rows(read_input(spark, input_path, "id bigint"), [(0,), (1,), (2,)])


@pytest.mark.parametrize("parts", [1, 2])
def test_directory_count_stays_bounded_over_many_appends(spark, output, parts):
    def count_directories(df):
        return len({path.rpartition("/")[0] for path in df.inputFiles()})

    store = Store(spark, output)
    partition_expr = col("id") % 2 if parts > 1 else None
    for start in range(0, 40, 2):
        store.append("a", spark.range(start, start + 2, 1, 1), partition_expr)
        assert count_directories(store.read("a")) <= 8 * parts
    store.commit()
    assert count_directories(compact_table(spark, output, "a")) == parts
    partition_df = Store(spark, output).read("a", ["1"] if parts > 1 else None)
    assert_rows(partition_df, [(n,) for n in range(parts - 1, 40, parts)])


def test_view_reads_committed_snapshot_and_ignores_later_writes(spark, output):
    store = Store(spark, output)
    store.replace("a", spark.range(0), col("id") % 2)
    store.commit()
    assert_rows(create_view(spark, output, "a", "shown", temporary=True), [])
    store.append("a", spark.range(3), col("id") % 2)
    with pytest.raises(RuntimeError, match="committed"):
        store.create_view("a", "shown", temporary=True)
    store.commit()
    store.create_view("a", "shown", temporary=True)
    store.append("a", spark.range(9), col("id") % 2)
    assert_rows(spark.sql("SELECT * FROM shown"), [(0,), (1,), (2,)])


# Synthetic text built from characters that CSV dialects often mishandle.
SPECIAL_CHARS = ',"\\\r\n\t #\x00\ufeffN'
TEXT_STRATEGY = st.none() | st.text(
    st.sampled_from(SPECIAL_CHARS) | st.characters(codec="utf-8")
)
SHORT_TEXTS = [
    None,
    *["".join(chars) for n in range(4) for chars in product(SPECIAL_CHARS, repeat=n)],
]


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.tuples(TEXT_STRATEGY, st.none() | st.datetimes(), TEXT_STRATEGY),
        min_size=40,
        max_size=60,
    )
)
@example(
    [(text, ts, text) for text in SHORT_TEXTS for ts in (datetime.min, datetime.max)]
)
def test_csv_round_trip_preserves_values(spark, records):
    schema = "a string, time timestamp_ntz, b string"
    path = scratch_location(spark, "csv")
    write_csv(create_local_dataframe(spark, records, schema), path)
    assert_rows(read_csv(spark, path, schema), records)


def test_write_csv_rejects_row_that_serializes_to_blank_line(spark, output):
    with pytest.raises(PySparkException, match="blank line"):
        write_csv(
            create_local_dataframe(spark, [("a",), (None,)], "only string"), output
        )


def test_invalid_roster_lines_have_rejection_reasons(spark):
    # Synthetic lines, most of them intentionally invalid.
    start = day("2024-02-29")
    valid_lines = {
        '007,"2024-02-29",,"A, ""B"""': (7, start, OPEN_END, 'A, "B"'),
        '7,2024-02-29,2024-01-01,""': (7, start, day("2024-01-01"), None),
    }
    invalid_lines = {
        "": "malformed_line",
        "7,2024-02-29,,A,B": "malformed_line",
        '7,2024-02-29,,"A': "malformed_line",
        '7,2024-02-29,,"A"\n': "malformed_line",
        "7\n,2024-02-29,,A": "bad_member_id",
        '"77,2024-02-29,,A",b,c,d': "bad_member_id",
        '7,2024-02-29,",",A': "bad_enrollment_end",
        "7,2023-02-29,,A": "bad_enrollment_start",
        "7,2024-02-29, ,A": "bad_enrollment_end",
    }
    lines = [("a.csv", start, 2, text) for text in (*valid_lines, *invalid_lines)]
    parsed = parse_roster_lines(
        create_local_dataframe(spark, lines, schemas.ENROLLMENT_FILE_LINES)
    )
    assert_rows(
        parsed.select("line_text", *ROSTER_FIELDS, "reason"),
        [(text, *fields, None) for text, fields in valid_lines.items()]
        + [
            (text, None, None, None, None, reason)
            for text, reason in invalid_lines.items()
        ],
    )


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path, output):
    partition_dir = tmp_path / "drops" / "file_received_date=2024-02-10"
    partition_dir.mkdir(parents=True)
    member_lines = [f"{n},2024-01-01,,OAK" for n in range(2, 200)]
    lines = [",".join(ROSTER_FIELDS), *member_lines, ""]
    (partition_dir / "roster.csv").write_text("\r\n".join(lines) + "\r\n")
    with configured(spark, {"spark.sql.files.maxPartitionBytes": 700}):
        loaded = load_roster_files(spark, str(partition_dir.parent), output)
    assert_rows(
        loaded.select("file_name", "line_no", "member_id"),
        [("roster.csv", n, n if n < 200 else None) for n in range(2, 201)],
    )


def mock_cluster_session(checkpoint_dir):
    spark_context = Mock(master="yarn", getCheckpointDir=lambda: None)
    return Mock(
        conf={"spark.checkpoint.dir": checkpoint_dir}, sparkContext=spark_context
    )


def test_cluster_requires_shared_checkpoint_dir():
    assert scratch_location(mock_cluster_session("hdfs:///shared/"), "a").startswith(
        "hdfs:///shared/"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(mock_cluster_session(None))

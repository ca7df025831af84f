"""Test that results are unchanged when workers crash mid-task.

A crashed worker doesn't close files or run cleanup. The shared session doesn't retry tasks, so
fault injection runs in a separate process with its own Spark session.
"""

import os
from concurrent.futures import ProcessPoolExecutor
from datetime import UTC, datetime
from multiprocessing import get_context
from unittest.mock import patch

import pytest
from pyspark import TaskContext

from spanwise.llm import queries
from spanwise.llm.blocks import Blocks
from spanwise.llm.corpus import read_table
from spanwise.llm.warc import catalog_warc, read_warc, write_warc
from spanwise.session import build_session
from spanwise.sources.scratch import scratch_location
from tests.llm.corpora import get_sample_data_dir
from tests.support import assert_rows, rows


def archived_pages(spark, folder):
    """Write an archive and read back its whole directory to expose files left by failed tasks."""
    pages_df = read_table(spark, folder, "pages")
    location = scratch_location(spark, "archive")
    write_warc(pages_df, location, datetime(2024, 1, 1, tzinfo=UTC), file_bytes=30_000)
    return read_warc(catalog_warc(spark, location), location).drop("headers")


def run_losing_workers(query, folder, losses):
    """Return the query's rows, crashing each task's first attempt after its first output.

    Each crash leaves a marker file in the ``losses`` directory.
    """
    spark = build_session("local[2,2]", {"spark.sql.shuffle.partitions": "2"})
    spark.sparkContext.setLogLevel("OFF")
    dataframe_cls = type(spark.range(0))
    map_in_arrow = dataframe_cls.mapInArrow
    map_buckets = Blocks.map_buckets

    def crash_on_first_attempt(result):
        task_context = TaskContext.get()
        if task_context.attemptNumber() == 0:
            (losses / str(task_context.taskAttemptId())).touch()
            os._exit(1)
        return result

    def failing_map_in_arrow(df, func, schema):
        return map_in_arrow(
            df, lambda batches: map(crash_on_first_attempt, func(batches)), schema
        )

    def failing_map_buckets(blocks, df, func):
        return map_buckets(
            blocks, df, lambda bucket_data: crash_on_first_attempt(func(bucket_data))
        )

    with (
        patch.object(dataframe_cls, "mapInArrow", failing_map_in_arrow),
        patch.object(Blocks, "map_buckets", failing_map_buckets),
    ):
        return rows(query(spark, folder))


@pytest.fixture(scope="module")
def other_process():
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        yield pool


@pytest.mark.parametrize(
    "query",
    [
        archived_pages,
        queries.stored_tokens,
        queries.repeated_substrings,
        queries.near_copy_groups,
        queries.exact_copies,
        queries.quality_sample,
        queries.document_languages,
        queries.token_round_trip,
    ],
)
def test_results_are_unchanged_after_worker_crashes(
    spark, other_process, tmp_path, query
):
    data_dir = get_sample_data_dir("sf0.001")
    recovery_future = other_process.submit(
        run_losing_workers, query, data_dir, tmp_path
    )
    assert_rows(query(spark, data_dir), recovery_future.result())
    assert recovery_future.result()
    assert any(tmp_path.iterdir())

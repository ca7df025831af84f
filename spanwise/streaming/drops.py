"""Streaming file sources and exactly-once micro-batch writes to a store."""

import json
from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc
from pyspark.sql.streaming import StreamingQuery

from spanwise.functions.clock import format_interval
from spanwise.sources.csv_files import read_options
from spanwise.sources.files import HadoopFileSystem
from spanwise.sources.store import Store
from spanwise.sources.tables import is_csv


@dataclass(frozen=True)
class Pace:
    """Trigger and rate limit settings for a streaming query.

    ``every`` sets a processing-time trigger that polls for new files at that interval. By default
    the query processes all available files and stops. ``max_files`` limits files per micro-batch.
    """

    every: timedelta | None = None
    max_files: int | None = None


AVAILABLE_NOW = Pace()

_CHECKPOINT = "_checkpoint"


def read_file_stream(
    spark: SparkSession,
    location: str,
    schema: str,
    trigger: Pace = AVAILABLE_NOW,
    as_text: bool = False,
) -> DataFrame:
    """Stream Parquet, CSV or text from a folder or a single file, regardless of file age."""
    reader = (
        spark.readStream.schema(schema).format("parquet").option("maxFileAge", "36500d")
    )
    if as_text:
        reader = reader.format("text")
    elif is_csv(location):
        reader = reader.format("csv").options(**read_options())
    if trigger.max_files:
        reader = reader.option("maxFilesPerTrigger", trigger.max_files)
    if HadoopFileSystem(spark, location).is_file(location):
        # The file source only accepts directories and glob patterns.
        parent, separator, file_name = location.rpartition("/")
        location = f"{parent}{separator}{{{file_name}}}"
    return reader.load(location)


def largest_batch_bytes(
    spark: SparkSession, location: str, trigger: Pace = AVAILABLE_NOW
) -> int:
    """Return the maximum micro-batch size in bytes for the existing files, without opening them."""
    try:
        files_df = spark.read.load(location, "binaryFile", recursiveFileLookup=True)
    except AnalysisException as error:
        # A stream's glob pattern may not match any files yet.
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0
    sizes_df = files_df.select("length")
    if trigger.max_files:
        sizes_df = sizes_df.orderBy(desc("length")).limit(trigger.max_files)
    return sizes_df.agg(F.sum("length")).first()[0] or 0


def is_last_batch_committed(store: Store) -> bool:
    """Return whether the store's last batch is in Spark's commit log and so won't be replayed."""
    commit_path = f"{store.location}/{_CHECKPOINT}/commits/{store.last_batch}"
    return HadoopFileSystem(store.spark, commit_path).exists(commit_path)


def start_foreach_batch_query(
    stream_df: DataFrame,
    output: str,
    process_batch: Callable[[Store, DataFrame], object],
    trigger: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` on each micro-batch and commits atomically.

    Each commit records the batch ID, so a batch that Spark replays after stopping before updating
    its own checkpoint is skipped. The checkpoint is kept under the store's location. If it is lost,
    the store rejects the new query, which would otherwise reprocess every file.
    """
    checkpoint_dir = f"{output}/{_CHECKPOINT}"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        store = Store(batch_df.sparkSession, output)
        metadata = HadoopFileSystem(batch_df.sparkSession, checkpoint_dir).read_text(
            f"{checkpoint_dir}/metadata"
        )
        store.pin(streaming_query=json.loads(metadata)["id"])
        if batch_id > store.last_batch:
            process_batch(store, batch_df)
            store.commit(batch_id)
        else:
            # The batch is already stored, but a stateful query must run it to commit its state.
            batch_df.write.format("noop").mode("overwrite").save()

    writer = stream_df.writeStream.foreachBatch(commit_batch).option(
        "checkpointLocation", checkpoint_dir
    )
    if trigger.every is None:
        return writer.trigger(availableNow=True).start()
    return writer.trigger(processingTime=format_interval(trigger.every)).start()

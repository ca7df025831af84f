"""Run an incremental job over a table's full backlog in batches."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from spanwise.jobs.incremental import split_into_batches
from spanwise.sources.scratch import scratch_location

# Number of polls or deliveries per commit. The batch size does not affect the result; larger
# batches reduce commit overhead but require more reprocessing after an interruption.
BATCH_SIZE = 8


def process_backlog(
    job: Callable[[SparkSession, DataFrame, str], DataFrame],
    backlog: DataFrame,
    arrival_col: str,
    batch_size: int,
) -> DataFrame:
    """Run a job on each batch in arrival order, starting from empty state.

    Returns the result of the last batch.
    """
    spark = backlog.sparkSession
    output_path = scratch_location(spark, "backlog")
    for batch in split_into_batches(backlog, arrival_col, batch_size):
        result = job(spark, batch, output_path)
    return result

"""Materialize intermediate results and free the disk space used by their shuffle files."""

from pyspark.sql import DataFrame

from spanwise.sources.scratch import materialize


def stage(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame and clean up the shuffle files that only it depends on.

    These files would otherwise remain on the executors until the next garbage collection.
    """
    materialized = materialize(df)
    df._jdf.queryExecution().toRdd().cleanShuffleDependencies(True)
    return materialized

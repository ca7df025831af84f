"""Maintenance utilities for stored tables."""

from pyspark.sql import DataFrame, SparkSession

from spanwise.sources.csv_files import write_csv
from spanwise.sources.store import Store
from spanwise.sources.tables import is_csv


def read_table(spark: SparkSession, location: str, table: str) -> DataFrame:
    """Read the latest committed version of a table."""
    return Store(spark, location).read(table)


def export_table(
    spark: SparkSession, location: str, table: str, folder: str
) -> DataFrame:
    """Export a table to a new folder as plain Parquet, or as CSV if the folder is ``*.csv``."""
    df = read_table(spark, location, table)
    if is_csv(folder):
        write_csv(df, folder)
    else:
        df.write.parquet(folder)
    return df


def create_view(
    spark: SparkSession, location: str, table: str, name: str, temporary: bool = False
) -> DataFrame:
    """Create a SQL view over the latest committed version of a table, without copying data."""
    Store(spark, location).create_view(table, name, temporary)
    return spark.table(name)


def compact_table(spark: SparkSession, location: str, table: str) -> DataFrame:
    """Compact the small data folders created by appends. Run this between loads."""
    store = Store(spark, location)
    store.compact(table)
    store.commit()
    return store.read(table)


def unused_folders(spark: SparkSession, location: str) -> list[str]:
    """List unreferenced data folders, which are safe to delete once no job or reader uses them."""
    return Store(spark, location).unused_folders()

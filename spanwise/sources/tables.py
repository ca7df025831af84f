"""Readers for input sources with explicit schemas."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spanwise.sources import schemas
from spanwise.sources.csv_files import read_csv
from spanwise.sources.files import HadoopFileSystem
from spanwise.sources.store import VERSIONS, Store

Source = str | DataFrame


def is_csv(location: str) -> bool:
    """Return whether a file or folder is named ``*.csv``. Other paths are treated as Parquet."""
    return location.rstrip("/").lower().endswith(".csv")


def read_input(spark: SparkSession, source: Source, schema: str) -> DataFrame:
    """Read job input from a DataFrame, Parquet, CSV, or another job's ``<output>/<table>``."""
    if isinstance(source, DataFrame):
        spark_schema = StructType.fromDDL(schema)
        return source.select(
            *[col(field.name).cast(field.dataType) for field in spark_schema]
        )
    source = str(source)
    if is_csv(source):
        return read_csv(spark, source, schema)
    parent, _, table = source.rstrip("/").rpartition("/")
    if parent and HadoopFileSystem(spark, source).exists(f"{parent}/{VERSIONS}"):
        return read_input(spark, Store(spark, parent).read(table), schema)
    return spark.read.schema(schema).parquet(source)


def table_path(source_dir: str, table: str) -> str:
    """Return the path of a table under ``source_dir``."""
    return f"{str(source_dir).rstrip('/')}/{table}.parquet"


def load(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Load an input table from ``source_dir`` using its declared schema."""
    return spark.read.schema(schemas.BY_TABLE[table]).parquet(
        table_path(source_dir, table)
    )


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from Python rows, using Arrow to avoid starting Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )

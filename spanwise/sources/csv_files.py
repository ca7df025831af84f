"""CSV reader and writer that round-trip values losslessly."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, raise_error
from pyspark.sql.types import StructType

# RFC 4180 quoting, preserving whitespace and microsecond precision.
_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    # Defaults to NUL, which would make the reader drop NUL characters adjacent to a quote.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}

# Multiline CSV files are not splittable, so each file must fit in a single task.
_ROWS_PER_FILE = 500_000


def read_options() -> dict[str, str]:
    """Return batch and streaming reader options that fail on a malformed record or header."""
    return _DIALECT | {
        "multiLine": "true",
        "mode": "FAILFAST",
        "enforceSchema": "false",
        # An unquoted empty field is always null. A null sentinel that matches no real value stops
        # Spark from also reading a quoted empty string as null.
        "nullValue": uuid4().hex,
    }


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files to a new directory, with nulls as empty fields and empty strings quoted."""
    if len(df.columns) == 1:
        (col_name,) = df.columns
        error = raise_error(
            "a null in the only column would be a blank line, which readers skip"
        )
        df = df.select(coalesce(col_name, error).alias(col_name))
    df.write.options(**_DIALECT, maxRecordsPerFile=_ROWS_PER_FILE).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV files with headers using an explicit schema."""
    return spark.read.schema(schema).options(**read_options()).csv(path)

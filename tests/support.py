"""Helpers for setting up test tables and comparing results."""

from collections import Counter
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path
from threading import Lock

import duckdb
import numpy as np
import pyarrow as pa

from spanwise.settings import MAX_KEY_ROWS, MAX_KEY_SPANS, SMALL_TABLE_BYTES
from spanwise.sources import schemas

# Low thresholds force small test inputs to use the plans for skewed keys and large tables.
LARGE_TABLE_CONF = {
    MAX_KEY_ROWS.name: 40,
    MAX_KEY_SPANS.name: 4,
    SMALL_TABLE_BYTES.name: 0,
    # AQE would coalesce such small inputs into one partition, hiding cross-partition bugs.
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.shuffle.partitions": 3,
}

day = date.fromisoformat
at = datetime.fromisoformat


class SourceFolder:
    """A directory of Parquet source tables, each also loaded into DuckDB under the same name."""

    def __init__(self, path):
        self.path = path
        self._duckdb = duckdb.connect()
        self._in_use = Lock()
        for name in schemas.BY_TABLE:
            table_path = Path(path, f"{name}.parquet")
            pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
            self._duckdb.execute(
                f"CREATE TABLE {name} AS FROM read_parquet(?)", [str(pattern)]
            )

    def sql(self, statement):
        with self._in_use:
            return self._duckdb.sql(statement).to_arrow_table()


@contextmanager
def configured(spark, settings):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def rows(df):
    """Collect a DataFrame's rows as a list of tuples."""
    return list(
        zip(*[column.to_pylist() for column in df.toArrow().columns], strict=True)
    )


def assert_rows(df, expected):
    assert Counter(rows(df)) == Counter(expected)


def assert_same_table(df, expected):
    """Assert that columns, types and rows match, ignoring row order and float rounding error."""
    actual = df.toArrow()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [name for name in actual.column_names if name not in float_cols]
    actual_counts, expected_counts = (
        Counter(zip(*[table[name].to_pylist() for name in exact_cols], strict=True))
        for table in (actual, expected)
    )
    assert {
        "surplus": actual_counts - expected_counts,
        "missing": expected_counts - actual_counts,
    } == {"surplus": {}, "missing": {}}
    sort_keys = [(name, "ascending") for name in exact_cols + float_cols]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in float_cols:
        np.testing.assert_allclose(
            actual[name].to_numpy(), expected[name].to_numpy(), rtol=1e-12, err_msg=name
        )


def last_if_null(value):
    """Return a sort key that orders nulls last."""
    return (value is None, value)

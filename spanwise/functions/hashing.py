"""Content hashes that identify a row consistently across redeliveries."""

from collections.abc import Collection, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, md5, sha2, struct, to_json

from spanwise.functions.clock import to_utc_ntz

Algorithm = Literal["md5", "sha256"]
Encoding = Literal["delimited", "json"]

SEPARATOR = "|"


def zoned_timestamp_columns(df: DataFrame) -> list[str]:
    """Return the names of the ``timestamp`` columns, excluding ``timestamp_ntz``."""
    return [name for name, dtype in df.dtypes if dtype == "timestamp"]


def serialize_fields(
    fields: Sequence[str],
    encoding: Encoding = "delimited",
    sep: str = SEPARATOR,
    zoned: Collection[str] = (),
) -> Column:
    """Serialize a row's fields to a string.

    The ``delimited`` encoding does not escape separators, so different rows can collide, and it
    returns null if any field is null. The ``json`` encoding has neither limitation. ``zoned``
    fields are written in UTC, which is independent of the session and has no ambiguous DST hours.
    """
    # Cast to string first, because to_json would truncate timestamps to milliseconds.
    values = {
        name: to_utc_ntz(name) if name in zoned else F.col(name) for name in fields
    }
    str_cols = [values[name].cast("string").alias(name) for name in fields]
    if encoding == "json":
        return to_json(struct(*str_cols), {"ignoreNullFields": "false"})
    if encoding == "delimited":
        return concat(
            str_cols[0], *[part for col in str_cols[1:] for part in (lit(sep), col)]
        )
    raise ValueError(f"unknown encoding {encoding!r}; use 'delimited' or 'json'")


def content_hash(
    fields: Sequence[str],
    algo: Algorithm = "md5",
    encoding: Encoding = "delimited",
    sep: str = SEPARATOR,
    zoned: Collection[str] = (),
) -> Column:
    """Return the lowercase hex digest of the ``serialize_fields`` output."""
    serialized = serialize_fields(fields, encoding, sep, zoned)
    if algo == "md5":
        return md5(serialized)
    if algo == "sha256":
        return sha2(serialized, 256)
    raise ValueError(f"unknown algorithm {algo!r}; use 'md5' or 'sha256'")


def fingerprint(fields: Sequence[str]) -> Column:
    """Return a non-null, collision-resistant hash to shuffle in place of the full fields."""
    return content_hash(fields, "sha256", "json")

"""Lookup join helpers that guard against key skew and oversized broadcasts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length, zeroifnull

from spanwise.functions.columns import all_of
from spanwise.settings import MAX_BROADCAST_BYTES


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size of a DataFrame with a flat schema. Triggers a Spark job."""
    row_bytes = lit(8 * (len(df.columns) + 1))
    for name, dtype in df.dtypes:
        if dtype in ("string", "binary"):
            row_bytes += zeroifnull(octet_length(name))
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a flat DataFrame fits within ``MAX_BROADCAST_BYTES``. Triggers a Spark job."""
    return estimate_size_bytes(df) <= MAX_BROADCAST_BYTES.of(df.sparkSession)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame fits the size limit; otherwise the join shuffles."""
    return broadcast(df) if fits_broadcast(df) else df


def never_broadcast(df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint to force a shuffle regardless of Spark's size estimate."""
    return df.hint("merge")


def join_on_keys(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    extra_condition: Column | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per key, using null-safe key equality.

    Null-safe join keys also force a separate shuffle of ``lookup_df``, even if it was just
    aggregated on those keys. Adaptive query execution (AQE) needs that shuffle to split a hot key
    of ``df`` across tasks.
    """
    key_aliases = {key: f"_other_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    if extra_condition is not None:
        conditions.append(extra_condition)
    joined = df.join(lookup_df.withColumnsRenamed(key_aliases), all_of(conditions), how)
    return joined.drop(*key_aliases.values())

"""Content-based deduplication and replay detection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lag,
    lit,
    when,
)

from spanwise.functions.columns import (
    all_not_null,
    any_of,
    min_or_max_struct,
    drop_null_rows,
)
from spanwise.functions.hashing import (
    SEPARATOR,
    Algorithm,
    Encoding,
    content_hash,
    fingerprint,
    zoned_timestamp_columns,
)
from spanwise.operators.lookups import broadcast_if_small
from spanwise.sources.scratch import materialize

HASH = "event_hash"


def with_content_hash(
    df: DataFrame,
    fields: Sequence[str],
    sep: str = SEPARATOR,
    algo: Algorithm = "md5",
    encoding: Encoding = "delimited",
) -> DataFrame:
    """Add ``event_hash``. Include the source ID in ``fields``, or identical events share a hash."""
    return df.withColumn(
        HASH, content_hash(fields, algo, encoding, sep, zoned_timestamp_columns(df))
    )


def deduplicate_by_hash(
    hashed_df: DataFrame, fields: Sequence[str], seen_at_col: str
) -> DataFrame:
    """Return the earliest row per ``event_hash``, with ``seen_at_col`` as ``first_seen_at``.

    Different rows can share a hash. Timestamp ties are broken by ``fields`` and then by the
    remaining columns, in ascending order.
    """
    content_cols = [*fields, *hashed_df.drop(HASH, seen_at_col, *fields).columns]
    timestamped = hashed_df.withColumn("first_seen_at", col(seen_at_col))
    earliest_row = min_or_max_struct(
        timestamped, ["first_seen_at", *content_cols], greatest=False
    )
    deduplicated = (
        timestamped.groupBy(HASH)
        .agg(earliest_row.alias("_first"))
        .select(HASH, "_first.*")
    )
    return deduplicated.select(HASH, *content_cols, "first_seen_at")


def unseen_rows(batch: DataFrame, target: DataFrame, key: str = HASH) -> DataFrame:
    """Anti-join ``batch`` against ``target``, reading only the target's key column."""
    return batch.join(target.select(key), key, "left_anti").select(*batch.columns)


def key_violations(
    df: DataFrame, keys: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Return primary key violations, labelled ``null_key`` or ``repeated_key``.

    Each ``within`` group is checked independently.
    """
    violation = when(~all_not_null(keys), "null_key").when(
        col("row_count") > 1, "repeated_key"
    )
    return (
        df.groupBy(*within, *keys)
        .agg(count("*").alias("row_count"))
        .select(*within, *keys, violation.alias("violation"), "row_count")
        .where(isnotnull("violation"))
    )


def find_separator_collisions(
    df: DataFrame, fields: Sequence[str], sep: str = SEPARATOR
) -> DataFrame:
    """Return distinct records with ``sep`` in a string field, and how many share each hash."""
    string_cols = [
        name for name, dtype in df.select(*fields).dtypes if dtype == "string"
    ]
    has_separator = any_of(col(name).contains(sep) for name in string_cols)
    candidates = drop_null_rows(df.select(*fields)).where(has_separator).distinct()
    # Each window partition is bounded by the number of ways to split the hashed string into fields.
    return with_content_hash(candidates, fields, sep).withColumn(
        "contents_with_hash", count("*").over(Window.partitionBy(HASH))
    )


def audit_polls(
    staged: DataFrame,
    fields: Sequence[str],
    poll_col: str,
    source_id_col: str,
    event_time_col: str,
) -> DataFrame:
    """Count each poll's invalid, new and replayed rows, and the new rows that are edited or late.

    A new record is an edit if its source ID appeared in an earlier poll, and late-arriving if its
    event time is before the previous poll.
    """
    is_valid = all_not_null(fields)
    polls = materialize(
        staged.groupBy(poll_col)
        .agg(count("*").alias("staged_rows"), count_if(~is_valid).alias("invalid_rows"))
        .withColumn("_previous", lag(poll_col).over(Window.orderBy(poll_col)))
    )
    distinct_records = (
        staged.where(is_valid)
        .groupBy(source_id_col, event_time_col, fingerprint(fields))
        .agg(F.min(poll_col).alias(poll_col))
        .join(broadcast_if_small(polls.select(poll_col, "_previous")), poll_col)
    )
    counts_by_id = distinct_records.groupBy(source_id_col, poll_col).agg(
        count("*").alias("new_rows"),
        count_if(col(event_time_col) < col("_previous")).alias("late_rows"),
    )
    is_known_id = col(poll_col) > F.min(poll_col).over(
        Window.partitionBy(source_id_col)
    )
    count_cols = ("staged_rows", "invalid_rows", "new_rows", "edited_rows", "late_rows")
    replayed_count = col("staged_rows") - col("invalid_rows") - col("new_rows")
    return (
        counts_by_id.withColumn("edited_rows", when(is_known_id, col("new_rows")))
        .unionByName(polls, allowMissingColumns=True)
        .groupBy(poll_col)
        .agg(*[coalesce(F.sum(name), lit(0)).alias(name) for name in count_cols])
        .select(
            poll_col,
            *count_cols[:3],
            replayed_count.alias("replayed_rows"),
            *count_cols[3:]
        )
    )

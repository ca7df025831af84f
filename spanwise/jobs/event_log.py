"""An append-only event log, deduplicated by content hash so that loads are idempotent."""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_set,
    explode,
    lit,
    localtimestamp,
    nullif,
    regexp_extract,
    regexp_extract_all,
)

from spanwise.functions.clock import timestamp_ntz_lit
from spanwise.functions.columns import any_of
from spanwise.functions.hashing import (
    SEPARATOR,
    Algorithm,
    Encoding,
    serialize_fields,
    zoned_timestamp_columns,
)
from spanwise.jobs.incremental import is_large, quarantine, quarantine_nulls
from spanwise.operators.lookups import estimate_size_bytes, never_broadcast
from spanwise.operators.replays import (
    HASH,
    deduplicate_by_hash,
    key_violations,
    unseen_rows,
    with_content_hash,
)
from spanwise.settings import MAX_BROADCAST_BYTES
from spanwise.sources import schemas
from spanwise.sources.names import EVENT_FIELDS, POLL
from spanwise.sources.scratch import materialize
from spanwise.sources.store import DEFAULT_PARTITION, CommitConflict, Store
from spanwise.sources.tables import Source, read_input

LOG = "event_log"

_DAY = r"\d{4}-\d\d-\d\d"

# A broadcast goes through the driver on every load, so it is only worthwhile when the hash set is
# tiny or when it avoids shuffling a much larger log.
_SMALL_HASH_SET_BYTES = 1024 * 1024
_MIN_LOG_TO_HASHES_RATIO = 256


class KeyViolation(ValueError):
    """Raised, before any write, when a batch would add a null or duplicate hash to the log."""


@dataclass(frozen=True)
class LogKey:
    """The deduplication key of an event log.

    ``event_time`` optionally names a date or timestamp in ``fields``. A large log is then
    partitioned by day, and a batch is compared only with the relevant partitions. ``refuse_sep``
    quarantines rows with the separator in a field, since they could cause hash collisions.
    """

    fields: Sequence[str]
    algo: Algorithm = "md5"
    encoding: Encoding = "delimited"
    event_time: str | None = None
    sep: str = SEPARATOR
    refuse_sep: bool = False

    def __post_init__(self) -> None:
        if self.event_time not in (None, *self.fields):
            raise ValueError(
                f"the event time {self.event_time} must be one of the hashed fields"
            )

    def hashed(self, df: DataFrame) -> DataFrame:
        """Add the ``event_hash`` column."""
        return with_content_hash(df, self.fields, self.sep, self.algo, self.encoding)

    def day(self, df: DataFrame) -> Column:
        """Return the date prefix of the serialized event time, or null if there is none."""
        text = serialize_fields([self.event_time], zoned=zoned_timestamp_columns(df))
        return nullif(regexp_extract(text, f"^{_DAY}", 0), lit(""))

    def possible_days(self, df: DataFrame) -> Column:
        """Return every ``day`` partition that could contain a row with the same hash."""
        if self.encoding == "json":
            return array(self.day(df))
        # A row with different field boundaries can serialize to the same string.
        text = serialize_fields(
            self.fields, sep=self.sep, zoned=zoned_timestamp_columns(df)
        )
        return regexp_extract_all(
            text, lit(f"(?<=^|{re.escape(self.sep)})(?=({_DAY}))")
        )


DELIMITED_KEY = LogKey(EVENT_FIELDS, event_time="occurred_at")
JSON_KEY = replace(DELIMITED_KEY, algo="sha256", encoding="json")


def append_new_events(
    store: Store, batch: DataFrame, key: LogKey, seen_at: str | datetime | None = POLL
) -> DataFrame:
    """Append a batch's new events to the log without committing, and return the appended rows.

    Every row must be hashable; see ``quarantine_unhashable_rows``. Columns outside the hash keep
    the values from the event's first occurrence.
    """
    store.pin(
        algo=key.algo,
        encoding=key.encoding,
        fields=",".join(key.fields),
        sep=repr(key.sep),
    )
    events = batch.withColumn("first_seen_at", _seen_at_column(seen_at))
    if isinstance(seen_at, str) and seen_at not in (*key.fields, "first_seen_at"):
        events = events.drop(seen_at)

    def deduplicate(df: DataFrame) -> DataFrame:
        return deduplicate_by_hash(df, key.fields, "first_seen_at")

    return _append(
        store, aggregate_new_events(store, key.hashed(events), key, deduplicate), key
    )


def aggregate_new_events(
    store: Store,
    hashed_df: DataFrame,
    key: LogKey,
    aggregate: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``aggregate``, which must group by ``event_hash``, to rows not already in the log.

    A large log is pruned to the candidate day partitions. If the batch's hash set is small, it is
    broadcast so that replayed rows are dropped before any shuffle. Otherwise a shuffle join is
    used, and no hashes pass through the driver.
    """
    if LOG not in store:
        return aggregate(hashed_df)
    if not is_large(store, LOG):
        return unseen_rows(aggregate(hashed_df), never_broadcast(store.read(LOG)))
    hashed_df = materialize(hashed_df)
    partitions = None
    if store.has_parts(LOG) and key.event_time:
        candidate_days = hashed_df.select(
            explode(key.possible_days(hashed_df)).alias("day")
        )
        stored_days = candidate_days.where(col("day").isin(*store.parts(LOG)))
        partitions = {
            DEFAULT_PARTITION,
            *stored_days.agg(collect_set("day")).first()[0],
        }
    log_hashes = store.read(LOG, partitions).select(HASH)
    batch_hashes = hashed_df.select(HASH)
    threshold_bytes = max(
        _SMALL_HASH_SET_BYTES, store.size(LOG) // _MIN_LOG_TO_HASHES_RATIO
    )
    if estimate_size_bytes(batch_hashes) > min(
        threshold_bytes, MAX_BROADCAST_BYTES.of(store.spark)
    ):
        return unseen_rows(aggregate(hashed_df), never_broadcast(log_hashes))
    replayed_hashes = log_hashes.join(broadcast(batch_hashes), HASH, "left_semi")
    return aggregate(unseen_rows(hashed_df, broadcast(replayed_hashes)))


def quarantine_unhashable_rows(
    store: Store, batch: DataFrame, key: LogKey
) -> DataFrame:
    """Quarantine rows that have no usable hash under ``key``, and return the valid rows."""
    if key.encoding != "delimited":
        return batch
    non_null_df = quarantine_nulls(store, batch, key.fields)
    if not key.refuse_sep:
        return non_null_df
    has_sep = any_of(col(name).cast("string").contains(key.sep) for name in key.fields)
    quarantine(
        store,
        non_null_df.where(has_sep).withColumn("reason", lit("separator_in_field")),
    )
    return non_null_df.where(~has_sep)


def ingest(
    batch: DataFrame,
    location: str,
    fields: Sequence[str],
    seen_at: str | datetime | None = None,
    on_conflict: Literal["error", "ignore"] = "error",
    algo: Algorithm = "md5",
    encoding: Encoding = "delimited",
    event_time: str | None = None,
    sep: str = SEPARATOR,
) -> int:
    """Append new rows from a batch of any schema to a log, and return the number appended.

    ``seen_at`` is the column or timestamp to store as ``first_seen_at`` and defaults to the current
    time. Rows already in the log are always skipped. A null hash, or a new hash duplicated within
    the batch, raises ``KeyViolation``. With ``on_conflict="ignore"``, rows with a null hash are
    quarantined and the rest are deduplicated. Columns outside ``fields`` keep their first-seen
    values. Concurrent writers are supported.
    """
    if on_conflict not in ("error", "ignore"):
        raise ValueError(
            f"unknown on_conflict {on_conflict!r}; use 'error' or 'ignore'"
        )
    store = Store(batch.sparkSession, location)
    key = LogKey(fields, algo, encoding, event_time, sep)
    if on_conflict == "error":
        _check_key(store, batch, key)
    return commit_events(store, batch, key, seen_at).count()


def load_polls(
    spark: SparkSession,
    polls: Source,
    output: str,
    algo: Algorithm = "md5",
    encoding: Encoding = "delimited",
    sep: str = SEPARATOR,
) -> DataFrame:
    """Load staged polls into ``event_log``, recording when each distinct event was first polled."""
    batch = read_input(spark, polls, schemas.STAGING_EVENTS)
    key = replace(DELIMITED_KEY, algo=algo, encoding=encoding, sep=sep)
    commit_events(Store(spark, output), batch, key, POLL)
    return Store(spark, output).read(LOG)


def commit_events(
    store: Store, batch: DataFrame, key: LogKey, seen_at: str | datetime | None
) -> DataFrame:
    """Append a batch's new events to the log, commit, and return the appended rows.

    On a commit conflict, the pending rows are deduplicated against the updated log and the commit
    is retried. Each conflict means another writer succeeded, so all writers eventually finish.
    """
    new_events = append_new_events(
        store, quarantine_unhashable_rows(store, batch, key), key, seen_at
    )
    while True:
        try:
            store.commit()
            return new_events
        except CommitConflict:
            store = Store(store.spark, store.location)
            quarantine_unhashable_rows(store, batch, key)
            new_events = append_new_events(store, new_events, key, "first_seen_at")


def _append(store: Store, df: DataFrame, key: LogKey) -> DataFrame:
    """Append to the log, partitioning it by day once it is large if the key has an event time."""
    if store.has_parts(LOG):
        store.pin(event_time=key.event_time)
        return store.append(LOG, df, key.day(df))
    appended_df = store.append(LOG, df)
    if key.event_time and is_large(store, LOG):
        store.pin(event_time=key.event_time)
        store.replace(LOG, store.read(LOG), key.day(df))
    return appended_df


def _seen_at_column(seen_at: str | datetime | None) -> Column:
    if seen_at is None:
        return localtimestamp()
    return col(seen_at) if isinstance(seen_at, str) else timestamp_ntz_lit(seen_at)


def _check_key(store: Store, batch: DataFrame, key: LogKey) -> None:
    hashed_df = key.hashed(batch.select(*key.fields))
    if row := aggregate_new_events(
        store, hashed_df, key, lambda df: key_violations(df, [HASH])
    ).first():
        raise KeyViolation(
            f"{row.violation}: {row.row_count} row(s) with hash {row[HASH]}"
        )

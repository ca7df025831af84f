"""Shared helpers for jobs that load batches incrementally into stored tables."""

from collections.abc import Callable, Iterator, Sequence
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    first,
    isnull,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from spanwise.functions.columns import all_not_null, drop_null_rows
from spanwise.functions.hashing import fingerprint
from spanwise.operators.lookups import (
    broadcast_if_small,
    fits_broadcast,
    join_on_keys,
    never_broadcast,
)
from spanwise.operators.replays import unseen_rows
from spanwise.settings import SMALL_TABLE_BYTES
from spanwise.sources.scratch import materialize
from spanwise.sources.store import Store, partition_name

QUARANTINE = "quarantine"

_MIN_BUCKETS = 4
_MAX_BUCKETS = 4096
_MIN_BUCKET_BYTES = 32 * 1024


def split_into_batches(
    df: DataFrame, arrival_col: str, batch_size: int
) -> Iterator[DataFrame]:
    """Split a backlog into batches of ``batch_size`` complete polls or deliveries, oldest first.

    Each batch maps to one commit and serves as a checkpoint. Rows with a null arrival time go into
    the first batch. An empty backlog yields one empty batch.
    """
    arrival = col(arrival_col)
    arrival_type = df.schema[arrival_col].dataType
    arrivals = drop_null_rows(df.select(arrival_col)).distinct().collect()
    *cutoffs, _ = [group[-1] for group in batched(sorted(arrivals), batch_size)] or [
        None
    ]
    remaining = df
    for (cutoff,) in cutoffs:
        upper_bound = lit(cutoff.isoformat()).cast(arrival_type)
        yield remaining.where(arrival.isNull() | (arrival <= upper_bound))
        remaining = df.where(arrival > upper_bound)
    yield remaining


def is_large(store: Store, table: str) -> bool:
    """Return whether a table is too large to fully scan or rewrite on every batch."""
    return store.size(table) > SMALL_TABLE_BYTES.of(store.spark)


def read_candidate_rows(
    store: Store, table: str, keys: Sequence[str], batch: DataFrame
) -> DataFrame:
    """Read a superset of the stored rows that match the batch on ``keys``.

    Large tables are pruned by bucket, or by key range if they aren't bucketed. If the batch's keys
    fit in a broadcast, a semi join also drops non-matching rows before any shuffle.
    """
    if not is_large(store, table):
        return store.read(table)
    batch_keys = batch.select(*keys)
    leading_key = col(keys[0])
    if _has_buckets(store, table):
        candidates = _read_matching_buckets(store, table, keys, batch_keys)
    else:
        bounds = batch_keys.agg(
            F.min(leading_key).cast("string"), F.max(leading_key).cast("string")
        ).first()
        min_key, max_key = (
            lit(bound).cast(batch_keys.schema[0].dataType) for bound in bounds
        )
        candidates = store.read(table).where(leading_key.between(min_key, max_key))
    if fits_broadcast(batch_keys):
        return candidates.join(broadcast(batch_keys), list(keys), "left_semi")
    return candidates


def filter_new_rows(store: Store, table: str, df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key is not already in the table."""
    if table not in store:
        return df
    return unseen_rows(
        df, never_broadcast(read_candidate_rows(store, table, [key], df)), key
    )


def append_new_rows(store: Store, table: str, df: DataFrame, key: str) -> DataFrame:
    """Append and return the rows whose key is not in the table. Expects one row per key."""
    return store.append(table, filter_new_rows(store, table, df, key))


def quarantine(store: Store, rejected: DataFrame, table: str = QUARANTINE) -> None:
    """Quarantine distinct rows with their ``reason`` and ``copies`` count. Idempotent on replay."""
    if table in store and rejected.isEmpty():
        return
    deduplicated = rejected.groupBy(
        fingerprint(rejected.columns).alias("row_hash")
    ).agg(first(struct(*rejected.columns)).alias("_row"), count("*").alias("copies"))
    append_new_rows(
        store, table, deduplicated.select("_row.*", "copies", "row_hash"), "row_hash"
    )


def quarantine_nulls(
    store: Store, df: DataFrame, required_cols: Sequence[str]
) -> DataFrame:
    """Quarantine rows with a null required column as ``null_<column>`` and return the rest."""
    reason = coalesce(*[when(isnull(name), f"null_{name}") for name in required_cols])
    quarantine(
        store, df.where(~all_not_null(required_cols)).withColumn("reason", reason)
    )
    return drop_null_rows(df, *required_cols)


def recompute_table(
    store: Store,
    table: str,
    keys: Sequence[str],
    touched: DataFrame,
    recompute: Callable[[DataFrame], DataFrame],
    period: Column,
    initial: DataFrame,
    reach: Column | None = None,
) -> None:
    """Apply ``recompute`` to a table, or to ``initial`` on the first load, and store the result.

    Small tables are recomputed in full. Large tables are partitioned (see ``partition_table``), so
    only the buckets of the keys in ``touched`` are read, only those keys are recomputed, and only
    partitions with changed rows are rewritten. ``reach`` is an optional join condition between the
    stored rows and the non-key columns of ``touched`` that further limits the affected rows.
    ``recompute`` must return unaffected rows unchanged.
    """
    if _has_buckets(store, table):
        partition_expr = _part(period, keys, store.buckets[table])
        touched = materialize(touched)
        candidates = _read_matching_buckets(store, table, keys, touched)
        touched = broadcast_if_small(touched)
        before = join_on_keys(candidates, touched, keys, "left_semi", reach)
        after = materialize(recompute(before))
        if changed_partitions := _changed_partitions(before, after, partition_expr):
            unaffected = join_on_keys(
                store.read(table, changed_partitions), touched, keys, "left_anti", reach
            )
            store.replace_parts(
                table, unaffected.unionByName(after), partition_expr, changed_partitions
            )
    else:
        store.replace(
            table, recompute(store.read(table) if table in store else initial)
        )
    partition_table(store, table, keys, period)


def partition_table(
    store: Store, table: str, keys: Sequence[str], period: Column
) -> None:
    """Partition a large table by calendar ``period`` and hash bucket of its keys.

    The target bucket size is the small-table threshold. The table is repartitioned each time it
    doubles in size.
    """
    bucket_bytes = max(SMALL_TABLE_BYTES.of(store.spark), _MIN_BUCKET_BYTES)
    target_buckets = min(
        max(store.size(table) // bucket_bytes, _MIN_BUCKETS), _MAX_BUCKETS
    )
    current_buckets = store.buckets[table] if _has_buckets(store, table) else 0
    if is_large(store, table) and target_buckets >= 2 * current_buckets:
        store.buckets[table] = target_buckets
        store.replace(table, store.read(table), _part(period, keys, target_buckets))


def _has_buckets(store: Store, table: str) -> bool:
    return table in store.buckets and store.has_parts(table)


def _bucket(keys: Sequence[str], num_buckets: int) -> Column:
    """Return the bucket ID. Keys are cast to string so equal int and bigint values hash alike."""
    return pmod(xxhash64(*[col(key).cast("string") for key in keys]), lit(num_buckets))


def _part(period: Column, keys: Sequence[str], num_buckets: int) -> Column:
    return concat_ws("_", partition_name(period), _bucket(keys, num_buckets))


def _read_matching_buckets(
    store: Store, table: str, keys: Sequence[str], df: DataFrame
) -> DataFrame:
    bucket_ids = set(
        df.agg(collect_set(_bucket(keys, store.buckets[table]))).first()[0]
    )
    return store.read(
        table,
        {p for p in store.parts(table) if int(p.rpartition("_")[2]) in bucket_ids},
    )


def _changed_partitions(
    before: DataFrame, after: DataFrame, partition_expr: Column
) -> list[str]:
    changed_rows = (
        before.withColumn("_sign", lit(-1))
        .unionByName(after.withColumn("_sign", lit(1)))
        .groupBy(*before.columns)
        .agg(F.sum("_sign").alias("_sign"))
        .where(col("_sign") != 0)
    )
    return changed_rows.agg(collect_set(partition_name(partition_expr))).first()[0]

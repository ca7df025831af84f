"""Load each poll atomically, enforcing a primary key on the content hash.

Whether a poll violates the key depends on which earlier polls were accepted, so polls must be
evaluated in order. Loading them one at a time would scan the log once per poll. Instead, one pass
counts each poll's new hashes, grouped by the set of earlier polls that also contain them. These
counts determine the result of every poll, and a second pass writes the accepted polls.
"""

from collections import defaultdict
from collections.abc import Sequence
from datetime import datetime
from itertools import batched
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql.functions import (
    array,
    array_position,
    bit_or,
    bool_and,
    bool_or,
    call_function,
    coalesce,
    col,
    count,
    lit,
)

from spanwise.functions.clock import timestamp_ntz_lit
from spanwise.functions.columns import all_not_null
from spanwise.jobs.event_log import (
    DELIMITED_KEY,
    LOG,
    append_new_events,
    aggregate_new_events,
)
from spanwise.operators.replays import HASH
from spanwise.sources import schemas
from spanwise.sources.names import EVENT_FIELDS, POLL
from spanwise.sources.store import Store
from spanwise.sources.tables import Source, create_local_dataframe, read_input

VERDICTS = "poll_verdicts"

# Sets of earlier polls are encoded as bitmasks, so each commit collects fewer than 2^16 counts.
_POLLS_PER_COMMIT = 16

_VERDICT_SCHEMA = (
    "polled_at timestamp_ntz, staged_rows bigint, accepted boolean, inserted_rows bigint, "
    "log_rows bigint, reason string"
)


class _PollResult(NamedTuple):
    polled_at: datetime
    staged_rows: int
    accepted: bool
    inserted_rows: int
    log_rows: int
    reason: str | None


def load_whole_polls(spark: SparkSession, polls: Source, output: str) -> DataFrame:
    """Append valid polls to ``event_log``, oldest first, and log all results in ``poll_verdicts``.

    A poll is rejected if it contains a row with a null field (``null_key``) or duplicates of a hash
    that is not yet in the log (``repeated_key``). Polls with a recorded result are skipped.
    """
    store = Store(spark, output)
    staged = read_input(spark, polls, schemas.STAGING_EVENTS)
    pending = staged.groupBy(POLL).agg(
        count("*").alias("staged_rows"),
        bool_and(all_not_null(EVENT_FIELDS)).alias("complete"),
    )
    log_rows = store.read(LOG).count() if LOG in store else 0
    if VERDICTS in store:
        pending = pending.join(store.read(VERDICTS), POLL, "left_anti")
    for batch in batched(pending.orderBy(POLL).toLocalIterator(), _POLLS_PER_COMMIT):
        results = _evaluate_polls(
            batch, _count_new_hashes(store, staged, batch), log_rows
        )
        accepted_events = _filter_by_polls(
            staged, [result.polled_at for result in results if result.accepted]
        )
        append_new_events(store, accepted_events, DELIMITED_KEY)
        store.append(VERDICTS, create_local_dataframe(spark, results, _VERDICT_SCHEMA))
        store.commit()
        log_rows = results[-1].log_rows
    return (
        store.read(VERDICTS)
        if VERDICTS in store
        else create_local_dataframe(spark, [], _VERDICT_SCHEMA)
    )


def _filter_by_polls(staged: DataFrame, poll_times: Sequence[datetime]) -> DataFrame:
    return staged.where(
        col(POLL).isin([timestamp_ntz_lit(time) for time in poll_times])
    )


def _count_new_hashes(
    store: Store, staged: DataFrame, batch: Sequence[Row]
) -> dict[int, list[Row]]:
    """Count new hashes per poll index, grouped by the bitmask of earlier polls that contain them."""
    poll_index = (
        array_position(
            array(*[timestamp_ntz_lit(poll[POLL]) for poll in batch]), col(POLL)
        )
        - 1
    )
    events = _filter_by_polls(staged, [poll[POLL] for poll in batch if poll.complete])

    def count_occurrences(hashed: DataFrame) -> DataFrame:
        return hashed.groupBy(HASH, poll_index.cast("int").alias("poll")).count()

    window = (
        Window.partitionBy(HASH)
        .orderBy("poll")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    earlier_mask = bit_or(call_function("shiftleft", lit(1), col("poll"))).over(window)
    counts = (
        aggregate_new_events(
            store, DELIMITED_KEY.hashed(events), DELIMITED_KEY, count_occurrences
        )
        .withColumn("earlier", coalesce(earlier_mask, lit(0)))
        .groupBy("poll", "earlier")
        .agg(count("*").alias("hashes"), bool_or(col("count") > 1).alias("repeated"))
    )
    counts_by_poll = defaultdict(list)
    for row in counts.collect():
        counts_by_poll[row.poll].append(row)
    return counts_by_poll


def _evaluate_polls(
    batch: Sequence[Row], counts: dict[int, list[Row]], log_rows: int
) -> list[_PollResult]:
    results, accepted_mask = [], 0
    for index, poll in enumerate(batch):
        new_counts = [row for row in counts[index] if not row.earlier & accepted_mask]
        reason, inserted_rows = None, 0
        if not poll.complete:
            reason = "null_key"
        elif any(row.repeated for row in new_counts):
            reason = "repeated_key"
        else:
            accepted_mask |= 1 << index
            inserted_rows = sum(row.hashes for row in new_counts)
        log_rows += inserted_rows
        results.append(
            _PollResult(
                poll[POLL],
                poll.staged_rows,
                reason is None,
                inserted_rows,
                log_rows,
                reason,
            )
        )
    return results

"""Bitemporal histories: valid time (when a value applied) and system time (when it was known)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lead,
    least,
    lit,
    sequence,
    struct,
)

from spanwise.functions.clock import OPEN_END_TIMESTAMP, timestamp_ntz_lit
from spanwise.functions.columns import all_not_null, explode_rows
from spanwise.operators.dimensions import VALIDITY
from spanwise.operators.lookups import join_on_keys
from spanwise.operators.ordered import OrderedRows
from spanwise.operators.timelines import to_versions, resolve_overlapping_versions
from spanwise.sources.scratch import materialize

_MOMENTS_PER_ROW = 256


def bitemporal_history(
    claims: DataFrame,
    keys: Sequence[str],
    attrs: Sequence[str],
    known_col: str,
    rank_col: str,
) -> DataFrame:
    """Return every version with its system-time interval, ``[known_from, known_to)``.

    A claim asserts that ``attrs`` apply from ``valid_from`` through ``valid_to``, as of the system
    time in ``known_col``. Overlapping claims are resolved per day by latest start, then by highest
    ``rank_col`` and ``attrs``. A version is a maximal run of days with the same resolved values.
    Claims with a null in anything but ``rank_col`` are ignored.

    A key's timeline is recomputed at each of its distinct system times. These revisions are
    distributed across the cluster, and the cost per key is the number of revisions times the
    number of distinct validity intervals.
    """
    claims = claims.where(all_not_null([*keys, *attrs, *VALIDITY, known_col]))
    revisions = OrderedRows.of(
        materialize(claims.select(*keys, known_col).distinct()), keys, [known_col]
    )
    revisions = materialize(revisions.running({"_moment": (F.sum, lit(1))}).rows())
    numbered_claims = claims.withColumn("_claim", struct(rank_col, *attrs)).join(
        revisions, [*keys, known_col]
    )
    revision_keys = [*keys, "_moment"]
    timelines = resolve_overlapping_versions(
        _best_claims_as_of(numbered_claims, revisions, keys), revision_keys, ["_claim"]
    )
    versions = to_versions(
        timelines.select(*revision_keys, "since", "_claim.*"), revision_keys, attrs
    )

    # If a version appears in consecutive revisions, its -1 and +1 deltas cancel out.
    version_keys = [*keys, *attrs, *VALIDITY]
    revision = col("_moment")
    deltas = explode_rows(
        {"_moment": revision, "_step": 1}, {"_moment": revision + 1, "_step": -1}
    )
    change_points = materialize(
        versions.where(all_not_null(attrs))
        .select(*version_keys, deltas)
        .groupBy(*version_keys, "_moment")
        .agg(F.sum("_step").alias("_step"))
        .where(col("_step") != 0)
        .join(revisions, revision_keys, "left")
    )
    known_to = coalesce("_next", timestamp_ntz_lit(OPEN_END_TIMESTAMP)).alias(
        "known_to"
    )
    return (
        OrderedRows.of(change_points, version_keys, ["_moment"])
        .nearby(lambda window: {"_next": lead(known_col).over(window)}, following=1)
        .rows()
        .where(col("_step") > 0)
        .select(*version_keys, col(known_col).alias("known_from"), known_to)
    )


def _best_claims_as_of(
    claims: DataFrame, revisions: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the top-ranked claim per key and validity interval as of each revision (``_moment``)."""
    validity_keys = [*keys, *VALIDITY]
    best_claims = materialize(
        claims.groupBy(*validity_keys, "_moment").agg(F.max("_claim").alias("_claim"))
    )
    claim_ranges = (
        OrderedRows.of(best_claims, validity_keys, ["_moment"])
        .running({"_claim": (F.max, "_claim")})
        .nearby(lambda window: {"_next": lead("_moment").over(window)}, following=1)
        .rows()
    )
    claim_ranges = join_on_keys(
        claim_ranges,
        revisions.groupBy(*keys).agg(F.max("_moment").alias("_last")),
        keys,
    )
    last_revision = coalesce(col("_next") - 1, "_last")
    revision = col("_moment")

    def explode_revisions(last: Column, step: int) -> Column:
        return explode(sequence(revision, last, lit(step)))

    return (
        claim_ranges.withColumn(
            "_moment", explode_revisions(last_revision, _MOMENTS_PER_ROW)
        )
        .hint("rebalance", *keys, "_moment")
        .withColumn(
            "_moment",
            explode_revisions(least(last_revision, revision + _MOMENTS_PER_ROW - 1), 1),
        )
    )

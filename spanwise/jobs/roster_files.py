"""Jobs that ingest CSV roster files from sponsors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, when, year

from spanwise.jobs.incremental import (
    QUARANTINE,
    quarantine,
    recompute_table,
    read_candidate_rows,
)
from spanwise.jobs.snapshots import RESOLVED
from spanwise.operators.snapshots import resolve_snapshots
from spanwise.sources import schemas
from spanwise.sources.names import DELIVERY, SPAN_KEY
from spanwise.sources.roster_lines import (
    RAW_LINE_SCHEMA,
    ROSTER_FIELDS,
    number_lines,
    parse_roster_lines,
    with_file_metadata,
)
from spanwise.sources.scratch import materialize
from spanwise.sources.store import Store
from spanwise.sources.tables import Source, read_input

SNAPSHOTS = "snapshots"

_LINE_KEY = ["file_name", DELIVERY, "line_no"]


def load_roster_files(spark: SparkSession, drops: str, output: str) -> DataFrame:
    """Load the CSV files under ``<drops>/file_received_date=<day>/``; a reload adds nothing."""
    lines = number_lines(
        with_file_metadata(spark.read.schema(RAW_LINE_SCHEMA).text(drops))
    )
    return load_roster_lines(spark, lines, output)


def load_roster_lines(spark: SparkSession, lines: Source, output: str) -> DataFrame:
    """Append valid lines to ``snapshots`` and invalid lines to ``quarantine``.

    Reloads are idempotent. Returns all lines loaded so far, with an ``accepted`` flag and their
    parsed fields.
    """
    store = Store(spark, output)
    accepted = _validate_lines(
        store, read_input(spark, lines, schemas.ENROLLMENT_FILE_LINES)
    )
    if SNAPSHOTS in store:
        file_names = accepted.select("file_name").distinct()
        existing = read_candidate_rows(store, SNAPSHOTS, ["file_name"], file_names)
        accepted = accepted.join(existing, _LINE_KEY, "left_anti")
    store.append(SNAPSHOTS, accepted)
    store.commit()
    rejected = store.read(QUARANTINE).select(*_LINE_KEY, lit(False).alias("accepted"))
    return (
        store.read(SNAPSHOTS)
        .select(*_LINE_KEY, lit(True).alias("accepted"), *ROSTER_FIELDS)
        .unionByName(rejected, allowMissingColumns=True)
    )


def fold_roster_lines(store: Store, lines: DataFrame) -> None:
    """Upsert valid lines into ``resolved_spans``, keeping the latest by delivery, file and line.

    Each span retains this source metadata, so lines may arrive out of order.
    """
    accepted = _validate_lines(store, lines)

    def merge_lines(existing: DataFrame) -> DataFrame:
        combined = existing.unionByName(accepted)
        return resolve_snapshots(
            combined, SPAN_KEY, DELIVERY, tie_break=["file_name", "line_no"]
        )

    affected_keys = accepted.select(*SPAN_KEY).distinct()
    period = year("enrollment_start")
    recompute_table(
        store,
        RESOLVED,
        SPAN_KEY,
        affected_keys,
        merge_lines,
        period,
        initial=accepted.limit(0),
    )


def _validate_lines(store: Store, lines: DataFrame) -> DataFrame:
    """Quarantine invalid lines with their raw text and return the parsed valid lines."""
    is_invalid = isnotnull("reason")
    parsed = materialize(
        parse_roster_lines(lines).withColumn(
            "line_text", when(is_invalid, col("line_text"))
        )
    )
    quarantine(
        store, parsed.where(is_invalid).select(*_LINE_KEY, "line_text", "reason")
    )
    return parsed.where(~is_invalid).select(*_LINE_KEY, *ROSTER_FIELDS)

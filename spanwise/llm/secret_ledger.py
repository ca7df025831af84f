"""Incrementally scan all document versions for secrets, skipping previously scanned content.

Each text is a *blob*, content-addressed by its SHA-256. The ledger has two tables: ``scanned``
tracks the rule versions applied to each blob, and ``findings`` records the matches. Only positions
are stored, never the secrets themselves. The scan uses only built-in Spark expressions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    concat,
    element_at,
    flatten,
    inline,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    regexp_like,
    sha2,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from spanwise.llm.corpus import sanitized_text
from spanwise.llm.secret_rules import DEFAULT_RULES, SecretRule
from spanwise.operators.lookups import broadcast_if_small, join_on_keys
from spanwise.sources.scratch import materialize
from spanwise.sources.store import Store

SCANNED = "scanned"
FINDINGS = "findings"


def scan_versions(
    versions: DataFrame,
    ledger_location: str,
    path_cols: Sequence[str] = ("doc_id",),
    rules: Sequence[SecretRule] = DEFAULT_RULES,
) -> DataFrame:
    """Scan the (blob, rule) pairs missing from the ledger and return findings for every version.

    ``versions`` has a ``text`` column and the ``path_cols`` that identify its source, such as
    repository, commit and file name. Returns one row per input row with those columns, ``blob``
    and ``spans``. Each span has a ``kind``, a ``start`` and an exclusive ``end`` in code points.
    Spans are sorted by start, then rule order. Findings from rules not in ``rules`` are excluded.

    Null text is treated as empty, null paths are valid, and duplicate rows are preserved. Both
    tables are committed atomically, so an interrupted run is safe to retry.
    """
    rules = list(dict.fromkeys(rules))
    if not rules:
        raise ValueError("give at least one rule")
    store = Store(versions.sparkSession, ledger_location)
    contents = versions.select(
        struct(*path_cols).alias("path"), sanitized_text().alias("text")
    )
    contents = contents.withColumn("copy", xxhash64("path", "text"))
    blob_refs = materialize(contents.select("path", "copy", _blob_hash()))
    unscanned = materialize(_find_unscanned_blobs(blob_refs, store, rules))
    if SCANNED not in store or not unscanned.isEmpty():
        scans = materialize(_scan(contents, unscanned, rules))
        store.append(
            SCANNED, scans.select("blob", col("scans.rule").alias("rules")).distinct()
        )
        store.append(FINDINGS, _extract_findings(scans))
        store.commit()
    with_spans = join_on_keys(
        blob_refs, _spans_per_blob(store.read(FINDINGS), rules), ["blob"]
    )
    return with_spans.select(
        "path.*",
        lower(F.hex("blob")).alias("blob"),
        coalesce("spans", array()).alias("spans"),
    )


def _blob_hash() -> Column:
    return unhex(sha2("text", 256)).alias("blob")


def _find_unscanned_blobs(
    blob_refs: DataFrame, store: Store, rules: list[SecretRule]
) -> DataFrame:
    """Return one ``copy`` per blob to scan, with a 1 in ``due`` for each pending rule."""
    blobs = blob_refs.groupBy("blob").agg(F.min("copy").alias("copy"))
    if SCANNED not in store:
        return blobs.select("copy", lit("1" * len(rules)).alias("due"))
    scanned = (
        store.read(SCANNED)
        .groupBy("blob")
        .agg(flatten(collect_set("rules")).alias("rules"))
    )
    flags = [
        when(array_contains("rules", rule.version), "0").otherwise("1")
        for rule in rules
    ]
    pending = blobs.join(scanned, "blob", "left").select(
        "copy", concat(*flags).alias("due")
    )
    return pending.where(col("due").contains("1"))


def _scan(
    contents: DataFrame, unscanned: DataFrame, rules: list[SecretRule]
) -> DataFrame:
    """Apply pending rules to each blob, returning the lengths of matches and preceding gaps."""

    def get_lengths(substrings: Column, name: str) -> Column:
        return transform(substrings, lambda substring: F.length(substring)).alias(name)

    def apply_rule(rule_idx: int, rule: SecretRule) -> Column:
        pattern = lit(rule.pattern)
        matches = arrays_zip(
            get_lengths(split("text", pattern), "gap"),
            get_lengths(regexp_extract_all("text", pattern, 0), "whole"),
            get_lengths(regexp_extract_all("text", pattern, rule.group), "secret"),
        )
        result = struct(
            lit(rule.version).alias("rule"),
            lit(rule.min_length).alias("min_length"),
            lit(rule.whole_match).alias("whole_match"),
            when(regexp_like("text", pattern), matches).alias("matches"),
        )
        return when(F.substring("due", rule_idx, 1) == "1", result)

    scans = array_compact(
        array(*[apply_rule(i, rule) for i, rule in enumerate(rules, 1)])
    )
    pending_contents = contents.join(broadcast_if_small(unscanned), "copy")
    return pending_contents.select(_blob_hash(), scans.alias("scans"))


def _extract_findings(scans: DataFrame) -> DataFrame:
    """Compute start and end offsets from a cumulative sum of gap and match lengths."""
    matched = (
        scans.select("blob", inline("scans")).where("matches IS NOT NULL").distinct()
    )
    exploded = posexplode("matches").alias("n", "m")
    matches = matched.select("blob", "rule", "min_length", "whole_match", exploded)
    window = Window.partitionBy("blob", "rule").orderBy("n")
    with_end = matches.withColumn(
        "end", F.sum(col("m.gap") + col("m.whole")).over(window)
    )
    length = when(col("whole_match"), col("m.whole")).otherwise(col("m.secret"))
    start = (col("end") - length).alias("start")
    return with_end.where("m.secret >= min_length").select("blob", "rule", start, "end")


def _spans_per_blob(findings: DataFrame, rules: list[SecretRule]) -> DataFrame:
    rule_idx = array_position(lit([rule.version for rule in rules]), col("rule")).cast(
        "int"
    )
    kinds = lit([rule.kind for rule in rules])
    sorted_spans = sort_array(
        collect_set(struct("start", rule_idx.alias("number"), "end"))
    )

    def label_span(span: Column) -> Column:
        kind = element_at(kinds, span["number"]).alias("kind")
        return struct(kind, span["start"].alias("start"), span["end"].alias("end"))

    active_findings = findings.where(rule_idx > 0)
    return active_findings.groupBy("blob").agg(
        transform(sorted_spans, label_span).alias("spans")
    )

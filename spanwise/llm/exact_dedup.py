"""Exact deduplication using a minimal perfect hash index of previously seen texts.

The index has one row per shard of distinct digests. Each slot stores a full digest and the locator
of the canonical row to keep (``winner``). Lookups compare the full digest, and a row is only marked
as a duplicate after its text has been verified against the canonical row's. Texts that are not in
the index are deduplicated against each other.

Texts are compared after collapsing each run of ASCII whitespace to a single space. Null text is
treated as empty.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    lower,
    pmod,
    regexp_replace,
    sha2,
    unhex,
    xxhash64,
)

from spanwise.llm.arrays import byte_view, list_array
from spanwise.llm.corpus import (
    LOCATOR,
    filter_and_deduplicate,
    locator,
    filter_by_locators,
    sanitized_text,
    with_doc_id,
)
from spanwise.llm.perfect_hash import PerfectHash
from spanwise.operators.lookups import join_on_keys
from spanwise.settings import Setting
from spanwise.sources.scratch import materialize

# Target number of digests per index shard and per lookup batch.
SHARD_DIGESTS = Setting("spark.spanwise.llm.shardDigests", 20_000)

_INDEX = (
    "shard long, shards long, levels array<long>, words binary, digests binary, "
    f"winners array<{LOCATOR}>"
)


def build_index(history: DataFrame) -> DataFrame:
    """Index each distinct text to its row with the smallest id. Can be saved as a regular table."""
    canonical = materialize(_min_locator_per_key(_digests(history), "digest"))
    shards = max(
        1, math.ceil(canonical.count() / SHARD_DIGESTS.of(history.sparkSession))
    )

    def build_shard(rows: pa.Table) -> pa.Table:
        keys = _digests_as_uint64(rows["digest"].combine_chunks())
        perfect_hash = PerfectHash.of(keys)
        slot_order = np.argsort(perfect_hash.slots(keys))
        slot_locators = rows["winner"].combine_chunks().take(slot_order)
        return pa.table(
            {
                "shard": rows["shard"][:1],
                "shards": [shards],
                "levels": [perfect_hash.levels],
                "words": [perfect_hash.words.tobytes()],
                "digests": [keys[slot_order].tobytes()],
                "winners": list_array(slot_locators, np.array([0, len(slot_locators)])),
            }
        )

    sharded = canonical.withColumn("shard", _shard(shards)).groupBy("shard")
    return materialize(sharded.applyInArrow(build_shard, _INDEX))


def mark_exact_duplicates(
    docs: DataFrame, index: DataFrame | None = None, history: DataFrame | None = None
) -> DataFrame:
    """Map each row to the canonical row for its text: the indexed row, or else the smallest id.

    Pass ``history`` if the indexed rows are not in ``docs``; a canonical row missing from both is
    treated as not indexed. If no index is given, one is built from the lower half of the id range.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size`` (rows in ``docs`` with
    the same text), ``kept``, ``text_sha256``, ``known`` (found in the index) and ``locator``. A
    null id is chosen only if the group has no other id. Identical rows are each counted and get
    the same result.
    """
    index = build_index(_lower_id_half(docs)) if index is None else index
    doc_digests = materialize(_digests(docs))
    matched = _look_up(doc_digests, index)
    unmatched = _min_locator_per_key(doc_digests, "digest").join(
        matched, "digest", "left_anti"
    )
    canonical = matched.withColumn("known", lit(True)).unionByName(
        unmatched.withColumn("known", lit(False))
    )
    candidates = materialize(join_on_keys(doc_digests, canonical, ["digest"], "inner"))
    sources = [docs] if history is None else [docs, history]
    verified = candidates.join(
        _find_false_duplicates(candidates, sources), "locator", "left"
    ).select(
        "locator",
        "digest",
        coalesce("true_winner", "winner").alias("winner"),
        (col("known") & col("true_winner").isNull()).alias("known"),
    )
    group_sizes = verified.groupBy("winner").agg(count("*").alias("group_size"))
    return with_doc_id(
        join_on_keys(verified, group_sizes, ["winner"], "inner").select(
            "locator",
            col("winner.doc_id").alias("keep_id"),
            "group_size",
            (col("locator") == col("winner")).alias("kept"),
            lower(F.hex("digest")).alias("text_sha256"),
            "known",
        )
    )


def drop_exact_duplicates(
    docs: DataFrame, index: DataFrame | None = None, history: DataFrame | None = None
) -> DataFrame:
    """Return the rows kept by ``mark_exact_duplicates``, with identical rows deduplicated."""
    return filter_and_deduplicate(
        docs, mark_exact_duplicates(docs, index, history), col("kept")
    )


def _normalized_text() -> Column:
    """Collapse whitespace. The regex skips single spaces, which is several times faster."""
    return regexp_replace(sanitized_text(), r"[ \t-\r](?:[ \t-\r]+|(?<! ))", " ")


def _digest() -> Column:
    return unhex(sha2(_normalized_text(), 256))


def _digests(docs: DataFrame) -> DataFrame:
    return docs.select(locator().alias("locator"), _digest().alias("digest"))


def _lower_id_half(docs: DataFrame) -> DataFrame:
    doc_id = col("doc_id").cast("long")
    min_id, max_id = docs.agg(F.min(doc_id), F.max(doc_id)).first()
    return docs.where(doc_id <= ((min_id or 0) + (max_id or 0)) // 2)


def _min_locator_per_key(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(F.min("locator").alias("winner"))


def _shard(shards: int) -> Column:
    return pmod(xxhash64("digest"), lit(shards))


def _digests_as_uint64(digests: pa.Array) -> np.ndarray:
    return byte_view(digests)[0].view("<u8").reshape(-1, 4)


def _look_up(df: DataFrame, index: DataFrame) -> DataFrame:
    """Return ``digest`` and ``winner`` for each distinct digest found in the index."""
    shards = index.agg(F.max("shards")).first()[0] or 1
    batches_per_shard = max(
        1, math.ceil(df.count() / shards / SHARD_DIGESTS.of(df.sparkSession))
    )
    batch_number = pmod(F.hash("digest"), lit(batches_per_shard))
    queries = (
        df.select("digest")
        .distinct()
        .groupBy(_shard(shards).alias("shard"), batch_number.alias("batch"))
        .agg(collect_list("digest").alias("asked"))
    )

    def probe_index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for digests, levels, words, stored, locators in zip(
                *batch.columns, strict=True
            ):
                keys = _digests_as_uint64(digests.values)
                perfect_hash = PerfectHash(
                    levels.as_py(), np.frombuffer(words.as_buffer(), "<u8")
                )
                slots = perfect_hash.slots(keys)
                stored_keys = np.frombuffer(stored.as_buffer(), "<u8").reshape(-1, 4)
                found = (slots >= 0) & (stored_keys[slots] == keys).all(axis=1)
                yield pa.record_batch(
                    [digests.values.filter(found), locators.values.take(slots[found])],
                    ["digest", "winner"],
                )

    joined = queries.join(index, "shard").select(
        "asked", "levels", "words", "digests", "winners"
    )
    return materialize(
        joined.mapInArrow(probe_index, f"digest binary, winner {LOCATOR}")
    )


def _find_false_duplicates(
    candidates: DataFrame, sources: list[DataFrame]
) -> DataFrame:
    """Return ``locator`` and ``true_winner`` for rows whose text differs from the canonical one."""
    pairs = candidates.where("locator != winner").select("locator", "winner").distinct()
    locators = pairs.select(
        explode(array("locator", "winner")).alias("locator")
    ).distinct()
    locators = materialize(locators)
    first, *others = [
        filter_by_locators(docs, locators).select(
            locator().alias("locator"), _normalized_text().alias("text")
        )
        for docs in sources
    ]
    texts = materialize((first.union(*others) if others else first).distinct())
    text_pairs = pairs.join(texts, "locator")
    text_pairs = text_pairs.join(texts.toDF("winner", "other"), "winner", "left")
    mismatched = materialize(
        text_pairs.where("NOT text <=> other").select("locator", "text")
    )
    regrouped = join_on_keys(
        mismatched, _min_locator_per_key(mismatched, "text"), ["text"], "inner"
    )
    return regrouped.select("locator", col("winner").alias("true_winner"))

"""Queries that run the operators on a source directory's tables, hashing large output values."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    col,
    concat_ws,
    crc32,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
)

from spanwise.llm import bpe
from spanwise.llm.corpus import read_table
from spanwise.llm.exact_dedup import mark_exact_duplicates
from spanwise.llm.importance import fit_log_ratios, resample
from spanwise.llm.jaccard import similarity_groups
from spanwise.llm.language import identify_languages, fit_language_profiles
from spanwise.llm.secret_ledger import scan_versions
from spanwise.llm.secret_rules import BASE_RULES
from spanwise.llm.substring_dedup import remove_repeated_substrings
from spanwise.llm.token_store import read_tokens, write_tokens
from spanwise.llm.winnowing import find_contamination
from spanwise.operators.lookups import broadcast_if_small
from spanwise.sources.scratch import scratch_location

END_OF_DOCUMENT = 2


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scan each document for secrets using a new ledger and return the matching spans."""
    docs = read_table(spark, sf_dir, "documents")
    scanned = scan_versions(docs, scratch_location(spark, "ledger"))
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return scanned.select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def quality_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Importance-resample toward high-quality documents, at the rate they occur in the labels."""
    docs = read_table(spark, sf_dir, "documents")
    labels = read_table(spark, sf_dir, "labels")
    is_high_quality = (col("quality") == 1) & ~col("toxic").eqNullSafe(1)
    fraction = labels.agg(avg(is_high_quality.cast("double"))).first()[0]
    target_ids = broadcast_if_small(labels.where(is_high_quality).select("doc_id"))
    log_ratios = fit_log_ratios(docs.join(target_ids, "doc_id", "left_semi"), docs)
    sample_size = round(docs.count() * (1 if fraction is None else fraction))
    return resample(docs, log_ratios, sample_size).drop("locator")


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's word overlap with the benchmark and the items it matches."""
    contamination = find_contamination(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )
    item_ids = array_join(sort_array(col("items").cast("array<string>")), ",")
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(item_ids, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def repeated_substrings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each document after removing 50-byte substrings found in an earlier document."""
    return remove_repeated_substrings(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def stored_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write a new token store, read it back, and return each document's position and checksum."""
    location = scratch_location(spark, "tokens")
    write_tokens(read_table(spark, sf_dir, "documents"), location, END_OF_DOCUMENT)
    tokens = read_tokens(spark, location, packed=True)
    return tokens.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def near_copy_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard threshold of 0.75 on five-word shingles."""
    return similarity_groups(read_table(spark, sf_dir, "documents")).drop("locator")


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each document to the canonical document retained by exact deduplication."""
    return mark_exact_duplicates(read_table(spark, sf_dir, "documents")).drop(
        "known", "locator"
    )


def held_out() -> Column:
    """Return a predicate for the 25% of documents held out from language profile training."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language using profiles fitted on the training split."""
    docs = read_table(spark, sf_dir, "documents")
    predictions = identify_languages(
        docs, fit_language_profiles(docs.where(~held_out()))
    )
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def token_digests(docs: DataFrame) -> DataFrame:
    """Return each document's packed ``ids`` with digests of the ids and the decoded text."""
    return bpe.encode(docs, packed=True, decoded=True).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests."""
    return token_digests(read_table(spark, sf_dir, "documents")).drop("ids")

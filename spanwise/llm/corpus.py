"""Helpers for reading a corpus, identifying its rows, and filtering them."""

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from spanwise.llm.memory import limit_arrow_batches
from spanwise.operators.lookups import broadcast_if_small
from spanwise.sources.scratch import materialize
from spanwise.sources.tables import table_path

LOCATOR = "struct<anonymous: boolean, doc_id: bigint, text_hash: bigint>"


def read_table(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from a source directory."""
    return spark.read.parquet(table_path(source_dir, table))


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls as empty strings and invalid UTF-8 as U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def locator() -> Column:
    """Build a row key that tolerates null or duplicate ids. It sorts by id, with nulls last."""
    doc_id = col("doc_id").cast("long")
    return struct(
        doc_id.isNull().alias("anonymous"),
        doc_id.alias("doc_id"),
        xxhash64(col("text").cast("string")).alias("text_hash"),
    ).cast(LOCATOR)


def select_texts(docs: DataFrame, *columns: Column) -> DataFrame:
    """Select ``columns`` and a sanitized, non-null ``text`` column as input for a Python UDF."""
    limit_arrow_batches(docs.sparkSession)
    return docs.select(*columns, sanitized_text().alias("text"))


def texts_with_locator(docs: DataFrame) -> DataFrame:
    """Select each row's ``locator`` and sanitized ``text``."""
    return select_texts(docs, locator().alias("locator"))


def with_doc_id(df: DataFrame) -> DataFrame:
    """Extract ``doc_id`` from ``locator`` as the first column and move ``locator`` to the end."""
    other_columns = [name for name in df.columns if name != "locator"]
    return df.select("locator.doc_id", *other_columns, "locator")


def filter_by_locators(docs: DataFrame, locators: DataFrame) -> DataFrame:
    """Keep the rows that match the ``locator`` column of a materialized table."""
    return _join_on_locators(docs, locators, "left_semi")


def exclude_by_locators(docs: DataFrame, locators: DataFrame) -> DataFrame:
    """Drop the rows that match the ``locator`` column of a materialized table."""
    return _join_on_locators(docs, locators, "left_anti")


def filter_and_deduplicate(
    docs: DataFrame, results: DataFrame, condition: Column
) -> DataFrame:
    """Keep the rows whose ``results`` satisfy ``condition``, deduplicated by id and text."""
    rejected_or_duplicated = materialize(
        results.groupBy("locator")
        .agg(count("*").alias("rows"), bool_and(condition).alias("stays"))
        .where("rows > 1 OR NOT stays")
    )
    unique_docs = exclude_by_locators(docs, rejected_or_duplicated)
    duplicates = rejected_or_duplicated.where("stays")
    if duplicates.isEmpty():
        return unique_docs
    key_col = _temp_column_name()
    deduplicated = (
        filter_by_locators(docs, duplicates)
        .withColumn(key_col, locator())
        .dropDuplicates([key_col])
        .drop(key_col)
    )
    return unique_docs.union(deduplicated)


def _join_on_locators(docs: DataFrame, locators: DataFrame, how: str) -> DataFrame:
    """Join on locator, broadcasting ``locators`` if small enough to avoid shuffling the texts."""
    doc_id_col = _temp_column_name()
    text_hash_col = _temp_column_name()
    join_keys = locators.select("locator.doc_id", "locator.text_hash").toDF(
        doc_id_col, text_hash_col
    )
    doc_key = locator()
    condition = doc_key["doc_id"].eqNullSafe(col(doc_id_col)) & (
        doc_key["text_hash"] == col(text_hash_col)
    )
    return docs.join(broadcast_if_small(join_keys), condition, how)


def _temp_column_name() -> str:
    return f"_{uuid4().hex}"

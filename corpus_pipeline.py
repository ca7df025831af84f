"""Corpus pipeline: language identification, deduplication, decontamination and tokenization.

Each stage takes the session, the previous stage's output and the source directory. All but the
last only filter rows and leave the columns unchanged. The first stage drops null texts and texts
without letters, and the second drops duplicate rows. Deduplication prefers non-null ids.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from spanwise.llm.corpus import read_table
from spanwise.llm.exact_dedup import drop_exact_duplicates
from spanwise.llm.jaccard import drop_near_duplicates
from spanwise.llm.language import drop_unidentified, fit_language_profiles
from spanwise.llm.queries import held_out, token_digests
from spanwise.llm.winnowing import drop_contaminated
from spanwise.session import build_session
from spanwise.sources.scratch import scratch_location


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the corpus's labelled languages."""
    return drop_unidentified(docs, fit_language_profiles(docs.where(~held_out())))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the smallest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicate texts, keeping the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share ten consecutive words, or a whole item, with the benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, with digests of the ids and of the decoded text."""
    return token_digests(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("bpe_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the documents in ``sf_dir``, staging results as Parquet in scratch."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = scratch_location(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the encoded documents")
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()

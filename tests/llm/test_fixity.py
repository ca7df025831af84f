"""Test WARC round trips and replica audits with simulated corruption."""

import shutil
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import array_join, col, lit, when

from spanwise.llm.fixity import audit_replicas, build_merkle_trees, locate_damage
from spanwise.llm.warc import catalog_warc, read_warc, write_warc
from spanwise.sources.tables import create_local_dataframe
from tests.support import assert_rows, rows

CAPTURED_AT = datetime(2024, 5, 6, 7, 8, 9, tzinfo=UTC)
PAGES = [
    (n, f"https://example.org/{n}", f"<p>page {n}</p>" * (n % 9)) for n in range(600)
]


def archive(spark, pages, location, **options):
    pages_df = create_local_dataframe(
        spark, pages, "page_id long, url string, html string"
    ).coalesce(1)
    return write_warc(
        pages_df.withColumn("offset", lit("clash")), location, CAPTURED_AT, **options
    )


def test_edge_case_pages_round_trip(spark, output):
    pages = [
        (1, "https://example.org/a: b\r\nX: é", "WARC/1.1\r\n\r\nnot a header\r\n\r\n"),
        (2, None, None),
        (2, None, None),
        (None, "https://example.org/", "".join(f"漢{n}" for n in range(200_000))),
    ]
    written_df = archive(spark, pages, output, file_bytes=400)
    assert written_df.select("file").distinct().count() == 2
    catalog_df = catalog_warc(spark, output)
    assert_rows(catalog_df, rows(written_df.select("file", "offset", "length")))
    assert_rows(
        read_warc(catalog_df, output).select(
            col("headers")["WARC-Target-URI"], "content"
        ),
        [
            ("https://example.org/a:%20b%0D%0AX:%20%C3%A9", pages[0][2].encode()),
            ("about:blank", b""),
            ("about:blank", b""),
            ("https://example.org/", pages[3][2].encode()),
        ],
    )


@pytest.fixture
def replicated(spark, tmp_path):
    replicas = {name: str(tmp_path / name) for name in "abc"}
    catalog_df = archive(spark, PAGES, replicas["a"], file_bytes=100_000)
    for name in "bc":
        shutil.copytree(replicas["a"], replicas[name])
    return catalog_df, replicas, {row.page_id: row for row in catalog_df.collect()}


def corrupt_record(replica_dir, record, byte_offset=0):
    path = Path(replica_dir, record.file)
    data = bytearray(path.read_bytes())
    data[record.offset + byte_offset] ^= 1
    path.write_bytes(data)


def select_damaged_replicas(audit_df):
    return audit_df.where("NOT intact").select(
        "page_id", array_join("damaged_replicas", "")
    )


def test_audit_locates_bit_flips_truncation_and_trailing_bytes(replicated):
    catalog_df, replicas, records = replicated
    assert_rows(select_damaged_replicas(audit_replicas(catalog_df, replicas)), [])
    corrupt_record(replicas["a"], records[0])
    corrupt_record(replicas["b"], records[17], records[17].length - 1)
    corrupt_record(replicas["b"], records[300], 1)
    corrupt_record(replicas["c"], records[300], 2)
    with open(Path(replicas["c"], records[598].file), "r+b") as file:
        file.truncate(records[598].offset + 5)
    with open(Path(replicas["b"], records[0].file), "ab") as file:
        file.write(b"trailing")
    audit_df = audit_replicas(catalog_df, replicas)
    assert audit_df.count() == 601
    assert_rows(
        select_damaged_replicas(audit_df),
        [(0, "a"), (17, "b"), (300, "abc"), (598, "c"), (599, "c"), (None, "b")],
    )


def test_traverses_only_mismatched_merkle_branches(replicated):
    catalog_df, replicas, records = replicated
    corrupt_record(replicas["c"], records[3])
    # Alter leaves under matching parents so that they are reported if the traversal visits them.
    is_pruned_leaf = col("is_leaf") & (col("position") >= 16) & (col("replica") == "a")
    digest = when(is_pruned_leaf, lit(b"")).otherwise(col("digest"))
    damage_df = locate_damage(
        build_merkle_trees(catalog_df, replicas).withColumn("digest", digest)
    )
    assert_rows(
        damage_df.select("file", "start"), [(records[3].file, records[3].offset)]
    )


def test_audit_handles_missing_replica_and_edge_case_catalog_rows(
    spark, replicated, tmp_path
):
    catalog_df, replicas, _ = replicated
    null_offset_df = catalog_df.where("page_id = 1").withColumn(
        "offset", lit(None).cast("long")
    )
    edge_case_df = (
        catalog_df.union(catalog_df.where("page_id = 0"))
        .union(null_offset_df)
        .withColumn("start", lit(0))
    )
    audit_df = audit_replicas(edge_case_df, replicas | {"b": str(tmp_path / "nowhere")})
    counts_df = audit_df.groupBy("intact", array_join("damaged_replicas", "")).count()
    assert_rows(counts_df, [(False, "b", 601), (None, "", 1)])


def test_audit_handles_empty_archive(spark, output):
    assert_rows(
        audit_replicas(archive(spark, [], output), {"a": output, "b": output}), []
    )

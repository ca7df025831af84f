"""Integrity checks for the replicas of a WARC archive, using Merkle trees.

Each file of each replica is hashed into a tree. A leaf covers one cataloged record, or the bytes
between or after records. An inner node covers the ordered offset ranges of its children. Comparison
starts at the roots and only descends into mismatched nodes. Leaf boundaries come from the catalog
rather than the file, so corrupt framing in one record does not affect adjacent records.
"""

import hashlib
import struct
from collections.abc import Mapping
from functools import reduce
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    lit,
    nullif,
    size,
    sort_array,
    when,
)

from spanwise.functions.columns import integer_divide, drop_null_rows
from spanwise.llm.shared_files import Folder, partition_by_file, shared_uri
from spanwise.operators.lookups import broadcast_if_small
from spanwise.sources.scratch import materialize, scratch_location

FANOUT = 16

# Sentinel end offset of the last leaf, which covers any bytes after the last record.
END_OF_FILE = 2**63 - 1

_NODE_SCHEMA = (
    "replica string, file string, depth long, position long, start long, end long, "
    "is_leaf boolean, digest binary"
)
_BUFFER_BYTES = 1 << 20

Node = tuple[int, int, bytes]


def audit_replicas(catalog: DataFrame, replicas: Mapping[str, str]) -> DataFrame:
    """Return the catalog with ``intact`` and a sorted list of ``damaged_replicas`` per record.

    ``replicas`` maps names to locations. A replica is damaged where its bytes differ from the
    strict majority; if there is no majority, all replicas are reported. Records lost to a missing
    or truncated file count as damaged. Mismatches outside any record produce an extra row, with a
    null ``length`` if they follow the last record. Duplicate catalog rows get the same result, and
    rows with a null file, offset or length get a null ``intact``.
    """
    spark = catalog.sparkSession
    join_keys = ["file", "offset", "length"]
    trees = build_merkle_trees(catalog, replicas)
    trees_path = scratch_location(spark, "trees")
    trees.write.partitionBy("depth").parquet(trees_path)
    damaged_ranges = locate_damage(
        spark.read.schema(trees.schema).parquet(trees_path)
    ).select(
        "file",
        col("start").alias("offset"),
        (nullif("end", lit(END_OF_FILE)) - col("start")).alias("length"),
        "damaged_replicas",
    )
    joined = catalog.drop("intact", "damaged_replicas").join(
        damaged_ranges, join_keys, "full"
    )
    has_location = col("file").isNotNull() & (col("offset") + col("length")).isNotNull()
    intact = when(col("damaged_replicas").isNotNull(), False).when(has_location, True)
    damaged_replicas = coalesce("damaged_replicas", array())
    return joined.withColumns({"intact": intact, "damaged_replicas": damaged_replicas})


def build_merkle_trees(catalog: DataFrame, replicas: Mapping[str, str]) -> DataFrame:
    """Return the Merkle tree nodes for every file in every replica. Records must not overlap.

    A root has ``depth`` 0, and a node's parent is at ``position // FANOUT`` one level up. Trees can
    be built where each replica is stored, or reused from an earlier audit, and compared elsewhere.
    """
    uris = {
        name: shared_uri(catalog.sparkSession, location)
        for name, location in replicas.items()
    }
    if not uris:
        raise ValueError("give at least one replica")

    def build_file_trees(records: pa.Table) -> pa.Table:
        file_name = records["file"][0].as_py()
        starts = records["offset"].to_numpy()
        offsets = np.concatenate(
            [[0, END_OF_FILE], starts, starts + records["length"].to_numpy()]
        )
        bounds, rows = np.unique(offsets).tolist(), []
        for replica, uri in uris.items():
            levels = _build_levels(_hash_leaves(Folder.at(uri), file_name, bounds))
            rows += [
                (
                    replica,
                    file_name,
                    depth,
                    position,
                    start,
                    end,
                    level is levels[-1],
                    digest,
                )
                for depth, level in enumerate(levels)
                for position, (start, end, digest) in enumerate(level)
            ]
        column_names = [field.split()[0] for field in _NODE_SCHEMA.split(", ")]
        return pa.table(list(zip(*rows, strict=True)), column_names)

    records = partition_by_file(
        drop_null_rows(catalog.select("file", "offset", "length"))
    )
    return records.groupBy("file").applyInArrow(build_file_trees, _NODE_SCHEMA)


def locate_damage(trees: DataFrame) -> DataFrame:
    """Return ``file``, ``start``, ``end`` and ``damaged_replicas`` for each mismatched leaf."""
    depth = 0
    nodes = trees.where("depth = 0")
    leaves = []
    while True:
        mismatched = materialize(_find_mismatched_nodes(nodes))
        leaves.append(mismatched.where("is_leaf"))
        parents = mismatched.where("NOT is_leaf").select(
            "file", col("position").alias("parent")
        )
        if parents.isEmpty():
            return reduce(DataFrame.union, leaves).select(
                "file", "start", "end", "damaged_replicas"
            )
        depth += 1
        level = trees.where(col("depth") == depth)
        level = level.withColumn("parent", integer_divide("position", FANOUT))
        nodes = level.join(broadcast_if_small(parents), ["file", "parent"], "left_semi")


def _find_mismatched_nodes(nodes: DataFrame) -> DataFrame:
    def lacks_majority(replica: Column) -> Column:
        matching = F.filter(
            "copies", lambda other: other["digest"] == replica["digest"]
        )
        return 2 * size(matching) <= size("copies")

    return (
        nodes.groupBy("file", "position", "start", "end", "is_leaf")
        .agg(collect_list(F.struct("replica", "digest")).alias("copies"))
        .withColumn(
            "damaged_replicas",
            sort_array(F.filter("copies", lacks_majority)["replica"]),
        )
        .where(size("damaged_replicas") > 0)
        .drop("copies")
    )


def _hash_prefix(is_inner: bool, start: int, end: int) -> bytes:
    """Encode a prefix that binds a digest to its range and separates leaves from inner nodes."""
    return struct.pack(">?QQ", is_inner, start, end)


def _hash_leaves(folder: Folder, file_name: str, bounds: list[int]) -> list[Node]:
    leaves = []
    with (
        folder.open(file_name) if folder.has(file_name) else pa.BufferReader(b"")
    ) as file:
        stream = pa.BufferedInputStream(file, _BUFFER_BYTES)
        for start, end in pairwise(bounds):
            hasher, remaining = (
                hashlib.sha256(_hash_prefix(False, start, end)),
                end - start,
            )
            while remaining and (data := stream.read(min(remaining, _BUFFER_BYTES))):
                hasher.update(data)
                remaining -= len(data)
            leaves.append((start, end, hasher.digest()))
    return leaves


def _build_levels(leaves: list[Node]) -> list[list[Node]]:
    """Return all levels of the tree, ordered from root to leaves."""
    levels = [leaves]
    while len(levels[0]) > 1:
        levels.insert(
            0, [_build_parent(children) for children in batched(levels[0], FANOUT)]
        )
    return levels


def _build_parent(children: tuple[Node, ...]) -> Node:
    start, end = children[0][0], children[-1][1]
    content = _hash_prefix(True, start, end) + b"".join(
        digest for *_, digest in children
    )
    return start, end, hashlib.sha256(content).digest()

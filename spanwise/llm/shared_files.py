"""Direct binary file I/O from Spark tasks on shared storage."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct

from spanwise.llm.arrays import chunk_bounds

_READ_BYTES = 1 << 20


def shared_uri(spark: SparkSession, location: str) -> str:
    """Resolve a location with Spark's Hadoop configuration into an Arrow-compatible URI."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(location))
    hadoop_fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return re.sub(
        r"^s3a:", "s3:", hadoop_fs.makeQualified(path).toUri().toASCIIString()
    )


class Folder(NamedTuple):
    """A folder on any file system that Arrow supports: POSIX, HDFS, S3, GCS or Azure."""

    system: fs.FileSystem
    path: str

    @classmethod
    def at(cls, uri: str) -> "Folder":
        """Return the folder for a URI produced by ``shared_uri``."""
        return cls(*fs.FileSystem.from_uri(uri))

    def make(self) -> "Folder":
        """Create the folder if it is missing."""
        self.system.create_dir(self.path)
        return self

    def has(self, name: str) -> bool:
        """Return whether the named file exists."""
        return self.system.get_file_info(f"{self.path}/{name}").is_file

    def open(self, name: str) -> pa.NativeFile:
        """Open a file for reading."""
        return self.system.open_input_file(f"{self.path}/{name}")

    def read(self, name: str) -> bytes:
        """Read a small file fully into memory."""
        with self.open(name) as file:
            return file.read()

    def create(self, name: str, buffer_size: int | None = None) -> pa.NativeFile:
        """Open a file for writing without inferring compression from its extension."""
        return self.system.open_output_stream(f"{self.path}/{name}", None, buffer_size)


class Tape:
    """A per-task scratch file that each pass reads from the start and rewrites."""

    def __init__(self, parent: Folder) -> None:
        self._folder = Folder(parent.system, f"{parent.path}/{uuid4().hex}")
        self._passes = 0

    def __enter__(self) -> "Tape":
        self._folder.make().create("0").close()
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folder.system.delete_dir(self._folder.path)

    @contextmanager
    def rewrite(self) -> Iterator[tuple[pa.NativeFile, pa.NativeFile]]:
        """Yield a reader for the current contents and a writer for their replacement."""
        old_name, self._passes = str(self._passes), self._passes + 1
        with self._folder.open(old_name) as source, self._folder.create(
            str(self._passes)
        ) as sink:
            yield source, sink
        self._folder.system.delete_file(f"{self._folder.path}/{old_name}")

    def read(self) -> bytes:
        """Read the output of the latest pass."""
        return self._folder.read(str(self._passes))


def partition_by_file(index: DataFrame) -> DataFrame:
    """Repartition byte-range rows to about one file per task, sorted by ``file`` and ``offset``."""
    n_files = index.agg(count_distinct("file")).first()[0]
    return index.repartition(max(n_files, 1), "file").sortWithinPartitions(
        "file", "offset"
    )


def read_byte_ranges(
    batches: Iterator[pa.RecordBatch], folder: Folder
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Yield slices of ``partition_by_file`` rows with their bytes, coalescing adjacent reads."""
    for batch in batches:
        filenames = batch["file"].to_numpy(zero_copy_only=False)
        starts = batch["offset"].to_numpy()
        sizes = batch["length"].to_numpy()
        is_boundary = (filenames[1:] != filenames[:-1]) | (
            starts[1:] != (starts + sizes)[:-1]
        )
        for run_rows in np.split(
            np.arange(len(batch)), np.flatnonzero(is_boundary) + 1
        ):
            for low, high in chunk_bounds(sizes[run_rows], _READ_BYTES, len(run_rows)):
                rows = run_rows[low:high]
                with folder.open(filenames[rows[0]]) as file:
                    data = file.read_at(sizes[rows].sum(), starts[rows[0]])
                ranges = zip(starts[rows] - starts[rows[0]], sizes[rows], strict=True)
                yield batch.slice(rows[0], len(rows)), [
                    data[pos : pos + n] for pos, n in ranges
                ]

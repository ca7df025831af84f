"""Small synthetic corpora and edge-case rows for tests."""

import os
import random

from pyspark.sql.functions import lit

from spanwise.sources.tables import create_local_dataframe

# Null, empty, blank, very long and non-ASCII texts, then duplicate rows, a reused ID and null IDs.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n"),
    (9004, "x"),
    (9005, " ".join(f"long{n % 9973}" for n in range(30_000))),
    (9006, "z" * 20_000),
    (9007, "Ünï cödé 漢字かな 🙂🙃 İstanbul ΟΔΟΣ \x00 nul   and   spaces " * 3),
    (9008, "the very same row occurs twice in this table, id and text and everything"),
    (9008, "the very same row occurs twice in this table, id and text and everything"),
    (
        9008,
        "another text altogether under an id that is taken already, long enough to count",
    ),
    (None, "the very same row occurs twice in this table, id and text and everything"),
    (None, "a text without any id at all, which nothing else resembles in the least"),
    (None, None),
    (-(2**63), "the smallest id that there is"),
]

# Column names that the operators use internally.
_CONFLICTING_COLUMN_NAMES = "locator digest winner size label words block score kept spans length rows ids".split()


def corpus(spark, rows, num_partitions=3):
    """Build a partitioned (doc_id, text) DataFrame with extra columns to test name collisions."""
    df = create_local_dataframe(spark, rows, "doc_id long, text string").repartition(
        num_partitions
    )
    return df.withColumns({name: lit(name) for name in _CONFLICTING_COLUMN_NAMES})


def generate_words(seed, count, vocab_size=2000):
    """Generate a reproducible list of synthetic words."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def get_sample_data_dir(scale="sf0.01"):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)

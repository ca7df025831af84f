"""Use just enough partitions to expose cross-partition bugs, since every task starts Python."""

import pytest

from tests.support import configured


@pytest.fixture(scope="module", autouse=True)
def few_partitions(spark):
    with configured(spark, {"spark.sql.shuffle.partitions": 3}):
        yield

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from spintally.operators.joins import MAX_BROADCAST_ROWS
from spintally.session import configured


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Simulate large inputs by disabling broadcast joins and splitting each partition into many Arrow batches."""
    conf = {
        MAX_BROADCAST_ROWS: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with configured(spark, conf):
        yield

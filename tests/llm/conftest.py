import pytest

from tests.support import settings


@pytest.fixture
def small_batches(spark):
    """Reduce the Arrow batch size so that each task processes many batches."""
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        yield

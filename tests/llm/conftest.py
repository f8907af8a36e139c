import pytest


@pytest.fixture(scope="session")
def make(spark):
    """Build a small table in several partitions from rows and a schema text."""
    return lambda rows, schema: spark.createDataFrame(rows, schema).repartition(3)

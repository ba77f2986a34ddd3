import pytest


@pytest.fixture()
def table(spark):
    """Make a small DataFrame from rows and a schema, spread over a few partitions."""
    return lambda rows, schema: spark.createDataFrame(rows, schema).repartition(3)

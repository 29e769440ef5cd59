"""Reduce Spark parallelism for these tests, since their corpora are small."""

import pytest

from tests.helpers import settings


@pytest.fixture(autouse=True, scope="module")
def few_tasks(spark):
    overrides = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.leafNodeDefaultParallelism": "2",
    }
    spark.conf.set(
        "spark.sql.leafNodeDefaultParallelism", spark.sparkContext.defaultParallelism
    )
    with settings(spark, overrides):
        yield
    spark.conf.unset("spark.sql.leafNodeDefaultParallelism")

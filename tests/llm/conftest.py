"""Small made-up documents that all corpus tests share."""

import pytest

from tests.llm.made_up import SCHEMA, made_up_rows


@pytest.fixture(scope="module")
def rows():
    return made_up_rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()

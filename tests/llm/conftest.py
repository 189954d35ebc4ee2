"""The made-up corpus as tables: with odd rows, and without any row."""

from __future__ import annotations

import pytest

from tests.llm.made_up import SCHEMA, corpus


@pytest.fixture(scope="package")
def rows():
    return corpus()


@pytest.fixture(scope="package")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="package")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)

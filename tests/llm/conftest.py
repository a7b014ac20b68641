import pytest
from pyspark.sql import DataFrame

from tests.llm.corpora import documents, edge_case_rows, with_conflicting_columns


@pytest.fixture
def odd_docs(spark) -> DataFrame:
    return with_conflicting_columns(documents(spark, edge_case_rows()))


@pytest.fixture
def no_docs(spark) -> DataFrame:
    return documents(spark, [])
